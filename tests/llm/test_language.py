import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laplake.llm import queries
from laplake.llm.language import LanguageModel, fit_languages, identify_languages
from laplake.llm.lattice import MAX_UNIT, Lattice, build_vocabulary, split_units
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus,
    make_edge_case_corpus,
    random_text,
    stored,
)
from tests.support import values

PIECES = [
    b"a",
    b"b",
    b" ",
    b"\xc3",
    b"\xa9",
    b"ab",
    b"aba",
    b" a",
    b"bb",
    b"aaaa",
    "éa".encode(),
]
VOCABULARY = build_vocabulary(PIECES)
LOG_PROBS = np.log(np.random.default_rng(0).dirichlet(np.ones(VOCABULARY.size), 2).T)


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


@settings(deadline=None)
@given(st.lists(st.text("ab é", max_size=12), min_size=1, max_size=4))
def test_forward_algorithm_sums_over_all_segmentations(texts):
    model = LanguageModel(VOCABULARY, ["x", "y"], np.zeros(2), LOG_PROBS)
    expected = [
        np.logaddexp.reduce(
            [
                LOG_PROBS[piece_ids].sum(axis=0)
                for piece_ids in enumerate_segmentations(text.encode())
            ]
        )
        for text in texts
    ]
    assert model.log_likelihoods(pa.array(texts)) == pytest.approx(np.array(expected))


def test_expected_counts_weight_segmentations_by_probability():
    units = {b"ababa": 2, b" aaaab": 5, b"b": 1}
    expected = np.zeros(VOCABULARY.size)
    for unit, weight in units.items():
        segmentations = [
            (piece_ids, math.exp(LOG_PROBS[piece_ids, 0].sum()))
            for piece_ids in enumerate_segmentations(unit)
        ]
        for piece_ids, prob in segmentations:
            for piece_id, count in Counter(piece_ids).items():
                expected[piece_id] += (
                    weight * count * prob / sum(prob for _, prob in segmentations)
                )
    lattice = Lattice(pa.array(list(units)), VOCABULARY)
    counts = lattice.expected_counts(LOG_PROBS[:, 0], np.array(list(units.values())))
    assert counts == pytest.approx(expected)


def test_long_word_is_split_into_bounded_units_without_truncation():
    units, offsets = split_units(pa.array(["b", "a" * 3_000_000]), VOCABULARY)
    assert b"".join(units[offsets[1] :].to_pylist()) == b"a" * 3_000_000
    assert max(map(len, units.to_pylist())) == MAX_UNIT


def test_predicts_language_of_held_out_documents(spark, sample_source):
    predictions = queries.document_languages(spark, sample_source).toPandas()
    predictions = predictions.merge(stored(sample_source), how="outer", validate="1:1")
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.99
    assert predictions.score.between(0, 1).all()


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    train_df = make_corpus(
        spark,
        [
            (1, random_text(1, 99, "ab"), "", "x"),
            (2, random_text(2, 99, "cd"), "", "y"),
        ],
    )
    mostly_y = f"{random_text(3, 5_000, 'ab')} {random_text(4, 9_000, 'CD')}"
    docs = make_corpus(spark, enumerate([None, "", "12 + 3!", "abba", mostly_y]))
    predictions = values(
        identify_languages(docs, fit_languages(train_df, VOCABULARY)),
        "doc_id",
        "lang_pred",
    )
    assert [language for _, language in predictions] == ["und", "und", "und", "x", "y"]
    untrained_predictions_df = identify_languages(docs, fit_languages(docs, VOCABULARY))
    assert set(values(untrained_predictions_df, "lang_pred", "score")) == {("und", 0)}


def test_handles_edge_case_rows(cluster_spark):
    docs = make_edge_case_corpus(cluster_spark)
    model = fit_languages(docs, VOCABULARY, steps=1)
    assert model.languages == ["de", "en"]
    predictions_df = identify_languages(docs, model)
    assert predictions_df.where("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(predictions_df)
