import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row

from laplake.llm import arrays, contamination, queries
from laplake.llm.contamination import decontaminate, find_contamination
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    assert_extra_columns_preserved,
    make_corpus,
    sort_rows,
    make_edge_case_corpus,
    random_text,
)
from tests.support import get_physical_plan, values


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(text, items, width):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(width, len(item))
        ngrams = [
            item[start : start + size] for start in range(len(item) - size + 1) if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id int, text string").coalesce(1)


def test_benchmark_overlap_matches_sql_without_shuffle(cluster_spark, sample_source):
    assert_matches_sql(queries.benchmark_overlap, cluster_spark, sample_source)
    assert "Exchange" not in get_physical_plan(
        queries.benchmark_overlap(cluster_spark, sample_source)
    )


@pytest.mark.parametrize("broadcast_bytes", [100, 10_000])
def test_random_texts_match_brute_force_for_any_broadcast_size(
    cluster_spark, broadcast_bytes
):
    rng = random.Random(1)

    def make_text(max_words):
        words = rng.choices(["a", "A", "b", "é", "É", "7"], k=rng.randint(2, max_words))
        return "".join(word + rng.choice([" ", "_", ", ", "\n"]) for word in words)

    items = [(i % 12, make_text(7)) for i in range(14)]
    items += [(None, make_text(7)), (20, None), (21, "?!"), items[0]]
    rows = [(i, make_text(25)) for i in range(200)]
    docs = make_corpus(cluster_spark, rows)
    benchmark_df = benchmark(cluster_spark, items)
    result_df = find_contamination(
        docs, benchmark_df, width=4, broadcast_bytes=broadcast_bytes
    )
    expected = [(doc_id, *brute_force(text, items, 4)) for doc_id, text in rows]
    assert values(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        arrays.WordSpans, "hashes", lambda words: np.ones(len(words.starts), np.uint64)
    )
    items = [
        Row(item_id="1", text="a b c"),
        Row(item_id="2", text="x y"),
        Row(item_id="3", text="a b"),
    ]
    null_spans = pa.nulls(
        2, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )
    result = contamination._scan(
        pa.array(["q a b q", "b a"]),
        null_spans,
        contamination._build_ngram_index(items, 2),
    )
    assert result.field("n_hit").to_pylist() == [2, 0]
    assert result.field("item_ids").to_pylist() == [["1", "3"], []]


def test_decontaminate_removes_spans_or_whole_documents(spark):
    docs = make_corpus(
        spark, [(1, "Né: The QUICK, brown fox; So."), (2, "The quick dog."), (3, None)]
    )
    benchmark_df = benchmark(spark, [(1, "the quick brown fox")])
    assert values(decontaminate(docs, benchmark_df, width=3), "doc_id") == [(2,), (3,)]
    cleaned_df = decontaminate(docs, benchmark_df, "spans", width=3)
    assert values(cleaned_df, "doc_id", "text") == [
        (1, "Né: ; So."),
        (2, "The quick dog."),
        (3, None),
    ]
    assert decontaminate(docs, benchmark(spark, [])).count() == 3


def test_handles_edge_case_rows(cluster_spark):
    docs = make_edge_case_corpus(cluster_spark)
    leaked_texts = [random_text(1, 60), random_text(4, 150_000)]
    benchmark_df = benchmark(cluster_spark, [(1, text[-150:]) for text in leaked_texts])
    cleaned_df = decontaminate(docs, benchmark_df)
    assert cleaned_df.columns == docs.columns
    expected = [row[:2] for row in EDGE_CASE_ROWS if row[1] not in leaked_texts]
    assert values(cleaned_df, "doc_id", "text") == sort_rows(expected)
    assert_extra_columns_preserved(cleaned_df)
    assert_extra_columns_preserved(find_contamination(docs, benchmark_df))
