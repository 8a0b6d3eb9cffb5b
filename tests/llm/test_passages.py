import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laplake.llm import queries
from laplake.llm.passages import remove_duplicate_passages
from laplake.llm.suffix_index import TieredSuffixIndex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_corpus,
    sort_rows,
    make_edge_case_corpus,
    random_text,
    stored,
)
from tests.support import values


def brute_force_deduplicate(rows, length):
    """Return the removed spans and retained bytes, keyed by ``(doc_id, text)``."""
    seen, results = set(), {}
    for doc_id, text in sort_rows({(row[0], row[1]) for row in rows}):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        kept_bytes = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", duplicate_mask)
        )
        results[doc_id, text] = spans, kept_bytes
    return results


def assert_matches_brute_force(cleaned_df, rows, length):
    expected = brute_force_deduplicate(rows, length)
    actual = values(cleaned_df, "doc_id", "text", "removed_spans", "kept_bytes")
    assert actual == sort_rows((*row[:2], *expected[row[:2]]) for row in rows)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\xff", b"a", b"aaaaaaaaa"])).map(b"".join)
    ),
    st.integers(1, 14),
)
def test_suffix_index_detects_all_previously_added_windows(batches, length):
    index, seen, indexed_batches = TieredSuffixIndex(length), set(), 0
    for batch in batches:
        expected = []
        for start in range(len(batch) - length + 1):
            expected.append(batch[start : start + length] in seen)
            seen.add(batch[start : start + length])
        actual = index.add(np.frombuffer(batch, np.uint8), np.arange(len(expected)))
        assert actual.tolist() == expected
        indexed_batches += not all(expected)
    assert len(index) == len(seen)
    assert index.level_batches == [
        2**bit for bit in range(9, -1, -1) if indexed_batches >> bit & 1
    ]


def test_repeated_passages_matches_brute_force(spark, sample_source):
    results = brute_force_deduplicate(stored(sample_source).values.tolist(), 100)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in results.items()
    ]
    assert values(queries.repeated_passages(spark, sample_source), "*") == expected


@pytest.mark.parametrize(
    "length, shard_pieces", [(1, 9), (7, 10_000), (30, 4), (100, 6), (150, 10_000)]
)
def test_spliced_texts_match_brute_force_across_shards(
    cluster_spark, length, shard_pieces
):
    session = cluster_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    rng = random.Random(length)
    base_texts = [random_text(n, 80, "abcé\0") for n in range(5)] + ["ab" * 200]

    def make_fragment():
        start = rng.randrange(300)
        return rng.choice(base_texts)[start : start + rng.randrange(250)] + random_text(
            rng.random(), 3
        )

    doc_ids = rng.sample(range(-99, 999), 150)
    rows = [
        (doc_id, "".join(make_fragment() for _ in range(rng.randrange(4))))
        for doc_id in doc_ids
    ]
    assert_matches_brute_force(
        remove_duplicate_passages(make_corpus(session, rows), length, shard_pieces),
        rows,
        length,
    )


def test_matches_respect_document_boundaries_and_minimum_length(spark):
    text = random_text(0, 100)
    rows = [
        (1, text[:60]),
        (2, text[60:120]),
        (3, text[:200]),
        (4, text[:99] + "!"),
        (5, f"!{text[:100]}!"),
    ]
    cleaned_df = remove_duplicate_passages(make_corpus(spark, rows, 1))
    assert values(
        cleaned_df.where("size(removed_spans) > 0"), "doc_id", "kept_bytes"
    ) == [(5, b"!!")]


def test_long_text_is_searched_without_truncation(spark):
    text = random_text(0, 120_000)
    rows = [(1, text), (2, f"{text[300_000:]}!{text[:140_000]}")]
    assert_matches_brute_force(
        remove_duplicate_passages(make_corpus(spark, rows)), rows, 100
    )


def test_handles_edge_case_rows(cluster_spark):
    cleaned_df = remove_duplicate_passages(make_edge_case_corpus(cluster_spark))
    assert_matches_brute_force(cleaned_df, EDGE_CASE_ROWS, 100)
    assert_extra_columns_preserved(cleaned_df)
