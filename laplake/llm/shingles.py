"""Word shingle sets as sorted 64-bit hashes (*tokens*), and prefix filtering for similarity joins.

Two sets with Jaccard similarity ``t`` overlap in at least ``t`` times the size of either. This
bounds how many tokens of one set can be missing from the other, so under any fixed global token
order, their first common token falls in a short prefix of both. Tokens are ordered rarest first
using a fixed-size frequency sketch. Sketch errors affect performance but never lose a match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least

from laplake.llm.arrays import (
    NOT_SPACE,
    to_list_array,
    find_words,
    mix64,
    hash_ngrams,
    concat_ranges,
    sum_by_group,
    value_counts_by_group,
    iter_text_chunks,
    make_text_udf,
)
from laplake.llm.recurrence import find_duplicate_hashes
from laplake.llm.rows import join_with_prefilter, text_key
from laplake.operators.joins import join_lookup
from laplake.storage.scratch import materialize

Sizes = TypeVar("Sizes", np.ndarray, Column)

_COUNTERS_PER_SLICE = 1024
_SET_SUMMARY_SCHEMA = (
    "key struct<doc_id: bigint, version: bigint>, size bigint, digest binary"
)


@dataclass(frozen=True)
class JaccardCriterion:
    """Sets of ``width``-word shingles match if their Jaccard similarity is at least ``threshold``.

    The bounds accept sizes as NumPy arrays or Spark columns and are computed from integers only.
    """

    width: int
    threshold: Fraction

    def misses(self, size: Sizes) -> Sizes:
        """Return the maximum number of a set's tokens that can be missing from a matching set."""
        return _floor_multiply(size, 1 - self.threshold)

    def least_overlap(self, size: Sizes, other_size: Sizes) -> Sizes:
        """Return the minimum number of tokens two sets must share to match."""
        return -_floor_multiply(
            -(size + other_size), self.threshold / (1 + self.threshold)
        )


def _floor_multiply(count: Sizes, factor: Fraction) -> Sizes:
    scaled = count * factor.numerator
    if isinstance(scaled, np.ndarray):
        return scaled // factor.denominator
    return floor(scaled / factor.denominator)


def _build_token_sets(
    texts: pa.Array, width: int, token_order: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct tokens in ascending order, and the per-text offsets.

    If given, ``token_order`` remaps the tokens one-to-one by permuting the values of their top bits.
    """
    words = find_words(pc.ascii_lower(texts), NOT_SPACE)
    tokens, ngram_starts, _ = hash_ngrams(words.hashes(), words.bounds, width)
    if token_order is not None:
        shift = np.uint64(65 - len(token_order).bit_length())
        top_bits = tokens >> shift
        tokens ^= (top_bits ^ token_order[top_bits.view(np.int64)]) << shift
    tokens, _, offsets = value_counts_by_group(
        tokens, np.searchsorted(ngram_starts, words.bounds)
    )
    return tokens, offsets


def _summarise_batches(
    batches: Iterator[pa.RecordBatch], width: int, sketch_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield rows with either a set summary (``outline``) or a slice of this task's ``sketch``."""
    counts = np.zeros(2**sketch_bits, np.int32)
    sketch_type = pa.struct({"slice": pa.int64(), "counts": pa.list_(pa.int32())})
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            tokens, offsets = _build_token_sets(batch["text"][chunk], width)
            np.add.at(
                counts,
                (tokens >> np.uint64(64 - sketch_bits)).view(np.int64),
                np.int32(1),
            )
            digests = np.column_stack(
                [sum_by_group(tokens, offsets), sum_by_group(mix64(tokens), offsets)]
            )
            digests = pa.array(digests.view("S16").ravel(), pa.binary(16)).cast(
                pa.binary()
            )
            columns = {
                "key": batch["key"][chunk],
                "size": np.diff(offsets),
                "digest": digests,
            }
            summaries = pa.record_batch(columns).to_struct_array()
            yield pa.record_batch(
                {"outline": summaries, "sketch": pa.nulls(len(summaries), sketch_type)}
            )
    if counts.any():
        offsets = np.arange(0, len(counts) + 1, _COUNTERS_PER_SLICE)
        columns = {
            "slice": np.arange(len(offsets) - 1),
            "counts": to_list_array(counts, offsets),
        }
        sketch = pa.record_batch(columns).to_struct_array()
        yield pa.record_batch(
            {"outline": pa.nulls(len(sketch), summaries.type), "sketch": sketch}
        )


def _sum_sketch_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        counts = batch["counts"].flatten().to_numpy().reshape(-1, _COUNTERS_PER_SLICE)
        for slice_id, row in zip(
            batch["slice"].to_pylist(), counts.astype(np.int64), strict=True
        ):
            totals[slice_id] = totals.get(slice_id, 0) + row
    if totals:
        yield pa.record_batch({"slice": list(totals), "counts": list(totals.values())})


def summarise_sets(
    docs: DataFrame, width: int, sketch_bits: int
) -> tuple[DataFrame, Broadcast]:
    """Return set summaries (``key``, ``size``, ``digest``) and a rarest-first token order."""
    combined = docs.select(text_key().alias("key"), "text").mapInArrow(
        lambda batches: _summarise_batches(batches, width, sketch_bits),
        f"outline struct<{_SET_SUMMARY_SCHEMA}>, sketch struct<slice: bigint, counts: array<int>>",
    )
    combined = materialize(combined, "shingle-outlines")
    slices = (
        combined.where("sketch IS NOT NULL").select("sketch.*").repartition("slice")
    )
    totals = slices.mapInArrow(
        _sum_sketch_slices, "slice bigint, counts array<bigint>"
    ).toArrow()
    counts = np.zeros(
        (2**sketch_bits // _COUNTERS_PER_SLICE, _COUNTERS_PER_SLICE), np.int64
    )
    flat_totals = totals["counts"].combine_chunks().flatten().to_numpy()
    counts[totals["slice"].to_numpy()] = flat_totals.reshape(-1, _COUNTERS_PER_SLICE)
    token_order = np.empty(counts.size, np.uint32)
    token_order[np.argsort(counts.ravel(), kind="stable")] = np.arange(counts.size)
    summaries = combined.where("outline IS NOT NULL").select("outline.*")
    return summaries, docs.sparkSession.sparkContext.broadcast(token_order)


def _prefix_margin(criterion: JaccardCriterion, size: Sizes) -> Sizes:
    """Return how many tokens a set's prefix includes beyond its allowed number of misses."""
    return _floor_multiply(criterion.misses(size), Fraction(1, 2)) + 1


def _count_shared_prefix_tokens(
    docs: DataFrame,
    summaries: DataFrame,
    criterion: JaccardCriterion,
    token_order: Broadcast,
) -> DataFrame:
    """Count, as ``shared``, each ``doc_id``'s prefix tokens that also occur in another prefix."""

    def iter_prefix_tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in iter_text_chunks(texts):
            tokens, offsets = _build_token_sets(
                texts[chunk], criterion.width, token_order.value
            )
            sizes = np.diff(offsets)
            counts = np.minimum(
                sizes, criterion.misses(sizes) + _prefix_margin(criterion, sizes)
            )
            text_indices = np.repeat(
                np.arange(chunk.start, chunk.stop, dtype=np.int32), counts
            )
            yield text_indices, tokens[concat_ranges(offsets[:-1], counts)]

    prefix_length = criterion.misses(col("size")) + _prefix_margin(
        criterion, col("size")
    )
    texts = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), "text"
    )
    duplicates = find_duplicate_hashes(
        texts, iter_prefix_tokens, summaries.agg(F.sum(prefix_length)).first()[0] or 0
    )
    return duplicates.groupBy("doc_id").agg(F.count("*").alias("shared"))


def group_identical_sets(summaries: DataFrame) -> DataFrame:
    """Add ``first``, the smallest key among identical sets, dropping null ids and empty sets."""
    valid = summaries.where("key.doc_id IS NOT NULL AND size > 0")
    first_keys = valid.groupBy("digest").agg(F.min("key").alias("first"))
    return materialize(
        join_lookup(valid, first_keys, ["digest"]).drop("digest"), "shingle-classes"
    )


def find_candidate_sets(
    docs: DataFrame,
    set_groups: DataFrame,
    criterion: JaccardCriterion,
    token_order: Broadcast,
) -> DataFrame:
    """Return the first ``key`` and the ``tokens`` of each distinct set passing the prefix filter.

    The filter bounds a set's overlap with the rest of the corpus as a whole. The prefixes of two
    matching sets share at least as many tokens as the smaller set's prefix margin.
    """
    representatives = (
        set_groups.where("key = first").select("key", "key.doc_id", "size").distinct()
    )
    overlaps = representatives.join(
        _count_shared_prefix_tokens(docs, set_groups, criterion, token_order), "doc_id"
    )
    min_match_size = col("size") - criterion.misses(col("size"))
    min_shared = least(min_match_size, _prefix_margin(criterion, min_match_size))
    candidate_keys = materialize(
        overlaps.where(col("shared") >= min_shared).select("key"), "shingle-wanted"
    )

    def build_token_lists(texts: pa.Array) -> pa.Array:
        tokens, offsets = _build_token_sets(texts, criterion.width, token_order.value)
        # Flip the top bit to preserve sort order when the tokens are read as signed integers.
        return to_list_array((tokens ^ np.uint64(2**63)).view(np.int64), offsets)

    texts = join_with_prefilter(
        docs.select(text_key().alias("key"), "text"), candidate_keys
    ).dropDuplicates(["key"])
    tokens = make_text_udf(build_token_lists, "array<bigint>")("text")
    return materialize(texts.select("key", tokens.alias("tokens")), "shingle-sets")
