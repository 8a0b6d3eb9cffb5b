import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import lit

from laplake.llm import recurrence, rows
from laplake.llm.arrays import NOT_SPACE, find_words, offsets_to_group_ids
from tests.llm.support import make_corpus
from tests.support import values


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.text("a\0é \n\x0b\xa0").map(lambda text: text.replace("aa", "a" * 70))
    )
)
def test_words_respect_text_boundaries_and_hashes_match_only_for_equal_words(texts):
    words = find_words(pa.array(["cut off", *texts], pa.string())[1:], NOT_SPACE)
    expected = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


@pytest.mark.parametrize(
    "max_bits, most_passing", [(2**30, 3_000), (2**15, 4_000), (1, 20_000)]
)
def test_prefilter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_bits, most_passing
):
    monkeypatch.setattr(rows, "MAX_SIEVE_BITS", max_bits)
    keys_df = spark.range(20_000).toDF("key")
    filtered_df = rows.prefilter_by_key(keys_df, keys_df.where("key % 10 = 0"))
    assert filtered_df.where("key % 10 = 0").count() == 2_000
    assert filtered_df.count() <= most_passing


def test_duplicate_index_is_contiguous_for_many_identical_rows(spark):
    indexed_df = rows.add_duplicate_index(
        spark.range(9_000).select(lit(None).cast("int").alias("same"))
    )
    assert values(indexed_df, "repeat") == [(i,) for i in range(9_000)]


def test_hot_hash_is_distributed_across_buckets():
    bucket_sizes = np.zeros(16)
    hot_hashes = np.full(100, 7, np.uint64)
    for start in range(0, 20_000, 100):
        for row in recurrence._pack_hash_buckets(
            np.arange(start, start + 100), hot_hashes, 16
        ).to_pylist():
            bucket_sizes[row["bucket"]] += len(row["hashes"])
    assert (
        bucket_sizes.sum() == 20_000 and bucket_sizes.max() < 2.5 * bucket_sizes.mean()
    )


def test_finds_duplicate_hashes_when_every_task_is_retried(spark):
    def flaky_word_hashes(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        words = find_words(texts, NOT_SPACE)
        yield offsets_to_group_ids(words.bounds), words.hashes()

    texts = [(doc_id, f"all own{doc_id} pair{doc_id // 2}") for doc_id in range(41)]
    duplicates_df = recurrence.find_duplicate_hashes(
        make_corpus(spark, texts).select("doc_id", "text"), flaky_word_hashes, 123
    )
    assert values(duplicates_df.groupBy("doc_id").count(), "*") == [
        (n, 1 + (n < 40)) for n in range(41)
    ]
