"""Find hashes that occur more than once in a large corpus.

With one hash for every few words, shuffling a row per hash would be too expensive. Tasks instead
pack hashes into one array per bucket, and each bucket is sorted as a whole.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from laplake.llm.arrays import to_list_array, mix64, concat_ranges, runs
from laplake.operators.sizing import max_shuffle_partitions

_HASHES_PER_BUCKET = 1_000_000

Hasher = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]


def _pack_hash_buckets(
    doc_ids: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    order = np.argsort(hashes)
    counts = np.diff(runs(hashes[order]))
    # Salt hashes that are frequent in this batch to avoid bucket skew. Two occurrences stay
    # unsalted; the rest (at least two) share a per-batch salt, so they still match as duplicates.
    needs_salt = (concat_ranges(np.zeros_like(counts), counts) >= 2) & np.repeat(
        counts >= 4, counts
    )
    bucket_keys = hashes.copy()
    bucket_keys[order[needs_salt]] += mix64(doc_ids[:1].view(np.uint64))
    bucket = (mix64(bucket_keys) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    bounds = runs(bucket[order])
    columns = {
        "bucket": bucket[order[bounds[:-1]]].astype(np.int32),
        "ids": to_list_array(doc_ids[order], bounds),
        "hashes": to_list_array(hashes[order].view(np.int64), bounds),
    }
    return pa.record_batch(columns)


def _filter_duplicate_hashes(bucket: pa.Table) -> pa.Table:
    doc_ids, hashes = (
        bucket[name].combine_chunks().flatten().to_numpy() for name in ("ids", "hashes")
    )
    order = np.argsort(hashes)
    counts = np.diff(runs(hashes[order]))
    duplicate_idx = np.sort(order[np.repeat(counts > 1, counts)])
    return pa.table({"doc_id": doc_ids[duplicate_idx], "hash": hashes[duplicate_idx]})


def find_duplicate_hashes(
    docs: DataFrame, hasher: Hasher, estimated_hashes: int
) -> DataFrame:
    """Return a (``doc_id``, ``hash``) row for every occurrence of a duplicated hash.

    ``docs`` must contain only a non-null ``doc_id`` and a ``text``. Given a batch of texts,
    ``hasher`` yields parallel arrays of text indices and hashes. ``estimated_hashes`` is the
    approximate total number of hashes.
    """
    num_partitions = max_shuffle_partitions(docs)
    num_buckets = num_partitions * max(
        1, math.ceil(estimated_hashes / _HASHES_PER_BUCKET / num_partitions)
    )

    def hash_and_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if hash_chunks := list(hasher(batch["text"])):
                text_idx, hashes = map(np.concatenate, zip(*hash_chunks, strict=True))
                yield _pack_hash_buckets(
                    batch["doc_id"].to_numpy()[text_idx], hashes, num_buckets
                )

    # Sort so that a retried task sees the same batches and produces the same bucket assignments.
    sorted_docs = docs.sortWithinPartitions("doc_id", "text")
    bucketed = sorted_docs.mapInArrow(
        hash_and_bucket, "bucket int, ids array<bigint>, hashes array<bigint>"
    )
    partitioned = bucketed.repartitionById(num_partitions, "bucket")
    return partitioned.groupBy("bucket").applyInArrow(
        _filter_duplicate_hashes, "doc_id bigint, hash bigint"
    )
