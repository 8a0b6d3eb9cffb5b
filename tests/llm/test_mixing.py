from collections import Counter

import pytest

from laplake.llm import queries
from laplake.llm.mixing import apply_mix, cycle_weights, plan_mix, round_pivotally
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_native_plan,
    make_corpus,
    make_edge_case_corpus,
    stored,
)
from tests.support import values


def brute_force_targets(sizes, weights, share, max_copies):
    targets, word_budget = {}, share * sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        scale = (word_budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = [
            source
            for source in uncapped
            if weights[source] * scale > max_copies * sizes[source]
        ]
        if not capped:
            return targets | {source: weights[source] * scale for source in uncapped}
        targets |= {source: max_copies * sizes[source] for source in capped}


def test_source_mix_is_close_to_target_for_every_source(cluster_spark, sample_source):
    report_df = queries.source_mix(cluster_spark, sample_source)
    assert_native_plan(report_df)
    mix = report_df.toPandas().sort_values("doc_id")
    docs = stored(sample_source).sort_values("doc_id")
    assert mix["size"].tolist() == [len(text.encode().split()) for text in docs.text]
    sizes = mix.groupby("source")["size"].sum().to_dict()
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = brute_force_targets(sizes, weights, 1.5, 2)
    for source, group in mix.groupby("source"):
        assert set(group.source_size) == {sizes[source]}
        assert group.target.unique() == pytest.approx([targets[source]])
        assert abs(group.taken.sum() - targets[source]) <= group["size"].max() / 2
        assert (group.copies - targets[source] / sizes[source]).abs().max() < 1


def test_pivotal_rounding_preserves_stratum_totals_and_inclusion_probabilities(spark):
    num_strata, stratum_size = 400, 30
    items_df = spark.range(num_strata * stratum_size).selectExpr(
        f"id DIV {stratum_size} AS stratum",
        "id AS ticket",
        "id % 7 AS node",
        "1 + id % 2 AS size",
        "(1 + id % 2) * array(0.1D, 0.5D, 0.8D)[int(id % 3)] AS mass",
    )
    sampled = round_pivotally(items_df, leaves=7, fan_in=3, seed=0).toPandas().ticket
    assert sampled.is_unique
    assert (
        (1 + sampled % 2).groupby(sampled // stratum_size).sum() - 21
    ).abs().max() <= 1
    inclusion_rates = (sampled % 6).value_counts().sort_index() / (
        num_strata * stratum_size / 6
    )
    assert inclusion_rates.tolist() == pytest.approx([0.1, 0.5, 0.8] * 2, abs=0.04)


def test_mix_plan_is_independent_of_partitioning(spark, cluster_spark):
    rows = [
        (doc_id, "word " * (1 + doc_id % 9), "ab"[doc_id % 5 == 0])
        for doc_id in range(600)
    ]

    def collect_plan(docs):
        return values(plan_mix(docs, cycle_weights(docs, (1, 1))), "doc_id", "copies")

    assert collect_plan(make_corpus(spark, rows, 1)) == collect_plan(
        make_corpus(cluster_spark, rows[::-1], 7)
    )


def test_source_without_weight_is_excluded_even_with_unused_budget(spark):
    docs = make_corpus(
        spark, [(1, "a b", "wanted"), (2, "c d e", "other"), (3, "f", None)]
    )
    weights_df = spark.createDataFrame(
        [("wanted", 1), (None, 5)], "source string, weight int"
    )
    assert values(plan_mix(docs, weights_df, share=9), "doc_id", "copies") == [
        (1, 2),
        (2, 0),
        (3, 2),
    ]


def test_handles_edge_case_rows(cluster_spark):
    docs = make_edge_case_corpus(cluster_spark)
    weights_df = cycle_weights(docs, (3, 1, 2))
    assert dict(weights_df.collect()) == {
        "Z": 3,
        "a": 1,
        "b": 2,
        "c": 3,
        "d": 1,
        "é": 2,
        None: 3,
    }
    plan_df = plan_mix(docs, weights_df, share=1.4)
    assert plan_df.count() == len(EDGE_CASE_ROWS)
    mixed_df = apply_mix(docs, plan_df)
    assert mixed_df.columns == docs.columns
    copy_counts = Counter(doc_id for (doc_id,) in values(mixed_df, "doc_id"))
    assert copy_counts == {4: 2, 5: 4, 6: 2, 7: 4, None: 2, -8: 1, 9: 2, 2**62: 2}
    assert_extra_columns_preserved(mixed_df)
