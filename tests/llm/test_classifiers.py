import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from laplake.llm import queries
from laplake.llm.learning import sample_rows
from laplake.llm.quality import ABSTAIN, fit_label_model, fit_quality, quality
from laplake.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    compute_risk_gradients,
    toxicity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus,
    make_edge_case_corpus,
    random_text,
    stored,
)
from tests.support import values

# Nonsense words used as placeholders for insults.
INSULTS = ["zork", "wuzzle", "quux"]


def make_comment(seed, insults=0):
    rng = random.Random(seed)
    return " ".join(
        rng.choices(random_text(0, 300).split(), k=40) + rng.choices(INSULTS, k=insults)
    )


@pytest.fixture(scope="module")
def larger_source(sample_source):
    return str(Path(sample_source).with_name("sf0.1"))


def assert_precision_and_recall(predicted, actual, threshold):
    true_positives = (predicted & actual).sum()
    assert (
        true_positives >= threshold * predicted.sum()
        and true_positives >= threshold * actual.sum() > 0
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(doc_id, "text") for doc_id in range(500)]
    for seed in range(3):
        first, second = (
            values(sample_rows(make_corpus(spark, rows, n), 50, seed), "doc_id")
            for n in (1, 4)
        )
        assert first == second and 30 < len(first) <= 50
    assert sample_rows(make_corpus(spark, rows), 500, 0).count() == 500


def test_label_model_recovers_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    true_labels = rng.random((50_000, 1)) < 0.7
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, ~true_labels
    ).astype(int)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.priors == pytest.approx([0.3, 0.7], abs=0.02)


def test_detects_low_quality_documents_without_labels(spark, larger_source):
    scored = queries.quality_scores(spark, larger_source).toPandas()
    assert (
        len(scored) == len(stored(larger_source)) and scored.score.between(0, 1).all()
    )
    scored = scored.merge(stored(larger_source, "labels"))
    assert_precision_and_recall(scored.predicted == 0, scored.quality == 0, 0.9)


def test_gradients_reverse_when_clean_class_risk_is_negative():
    is_confirmed = np.array([True, False, False])
    baseline = compute_risk_gradients(
        np.zeros(3), is_confirmed, prior=0.3, forgiveness=1
    )
    overfitted = compute_risk_gradients(
        np.array([4.0, -4.0, -4.0]), is_confirmed, prior=0.3, forgiveness=1
    )
    assert np.sign(baseline).tolist() == [-1, 1, 1]
    assert np.sign(overfitted).tolist() == [1, -1, -1]


def test_detects_held_out_toxic_documents(spark, larger_source):
    scored = queries.toxicity_scores(spark, larger_source).toPandas()
    assert (
        len(scored) == len(stored(larger_source)) and scored.score.between(0, 1).all()
    )
    scored = scored[scored.held_out].merge(stored(larger_source, "labels"))
    assert_precision_and_recall(scored.predicted == 1, scored.toxic == 1, 0.9)


@pytest.mark.parametrize("form", ["%s", "%s %d"], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_do_not_degrade_detection(
    spark, larger_source, tmp_path, form
):
    labelled = stored(larger_source).merge(stored(larger_source, "labels"))
    longest = max(labelled[labelled.toxic == 1].text, key=len)
    duplicates = spark.range(10**9, 10**9 + 500).toDF("doc_id")
    extra_rows_by_table = {
        "documents": duplicates.withColumn(
            "text", format_string(form, lit(longest), "doc_id")
        ),
        "labels": duplicates.where("doc_id % 5 < 2").withColumn("toxic", lit(1)),
    }
    for name, extra_df in extra_rows_by_table.items():
        original_df = queries.read_table(spark, larger_source, name).select(
            extra_df.columns
        )
        original_df.union(extra_df).write.parquet(f"{tmp_path}/{name}.parquet")
    scored = queries.toxicity_scores(spark, str(tmp_path)).toPandas()
    scored = scored[scored.held_out].merge(stored(larger_source, "labels"))
    assert_precision_and_recall(scored.predicted == 1, scored.toxic == 1, 0.9)


def test_retains_all_qualifying_features(spark):
    words = [f"x{n}" for n in range(6_000)]
    confirmed = make_corpus(
        spark, [(-1, " ".join(words)), (-2, " ".join(reversed(words)))]
    )
    unlabelled = make_corpus(spark, [(n, make_comment(n)) for n in range(50)])
    assert len(fit_toxicity(confirmed, unlabelled, prior=0.1).weights) >= 6_000


def test_training_sample_is_deduplicated(spark):
    rows = [(n, make_comment(n, insults=3 * (n < 60))) for n in range(300)]
    duplicates = [(n, rows[0][1]) for n in range(300, 2_000)]
    baseline, with_duplicates = (
        fit_toxicity(
            make_corpus(spark, rows[:30] + extra),
            make_corpus(spark, rows + extra),
            0.2,
            max_rows=200,
        )
        for extra in ([], duplicates)
    )
    assert (
        baseline.weights.any()
        and baseline.weights.tolist() == with_duplicates.weights.tolist()
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_source):
    docs, labels = (
        queries.read_table(spark, sample_source, name)
        for name in ("documents", "labels")
    )
    flipped = labels.withColumn(
        "toxic", F.abs(col("toxic") - queries.is_held_out().cast("int"))
    )
    first, second = (
        queries.train_toxicity_model(docs, labels_df) for labels_df in (labels, flipped)
    )
    assert first.weights.any() and first.weights.tolist() == second.weights.tolist()


def test_unlabelled_toxic_texts_are_not_classified_as_clean(spark):
    confirmed = make_corpus(
        spark, [(n, make_comment(n, insults=3)) for n in range(-60, 0)]
    )
    unlabelled = make_corpus(
        spark, [(n, make_comment(n, insults=3 * (n < 400))) for n in range(1_000)]
    )
    model = fit_toxicity(confirmed, unlabelled, prior=0.4, max_rows=800)
    assert values(drop_toxic(unlabelled, model, 0.7), "doc_id") == [
        (n,) for n in range(400, 1_000)
    ]
    long_text = " ".join(make_comment(n) for n in range(2_000, 2_100))
    clean_score, toxic_score = model.scores(
        pa.array([long_text, f"{long_text} ZORK! Quux, wuzzle."])
    )
    assert clean_score < 0.7 <= toxic_score


@pytest.mark.parametrize("n_toxic", [600, 800])
def test_detects_toxicity_when_toxic_is_majority_class(spark, n_toxic):
    docs = make_corpus(
        spark, [(n, make_comment(n, insults=3 * (n < n_toxic))) for n in range(1_000)]
    )
    model = fit_toxicity(docs.where("doc_id < 300"), docs, prior=n_toxic / 1_000)
    assert values(drop_toxic(docs, model, 0.7), "doc_id") == [
        (n,) for n in range(n_toxic, 1_000)
    ]


def test_handles_edge_case_rows(cluster_spark):
    docs = make_edge_case_corpus(cluster_spark)
    model = fit_toxicity(docs.where("doc_id IN (1, 5)"), docs, prior=0.3)
    scored = docs.select(
        "text", toxicity(docs.text, model), quality(docs.text, fit_quality(docs))
    )
    scores = scored.collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for row in scores for score in row[1:]
    )
    blank_scores = {tuple(row[1:]) for row in scores if not (row.text or "").strip()}
    assert blank_scores == {(min(row[1] for row in scores), 0)}
    assert_extra_columns_preserved(drop_toxic(docs, model, 0.7))
    prior_only_model = fit_toxicity(docs.limit(0), docs, prior=0.25)
    assert prior_only_model.scores(pa.array(["any", None])) == pytest.approx(
        [0.25, 0.25]
    )
