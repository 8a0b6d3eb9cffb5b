"""Deduplicate passages using tiered suffix array indexes.

A *window* is a substring of ``length`` bytes. A global window index would have to be shared by all
tasks, so it is sharded by content: each window selects an *anchor* (a minimizer), a substring that
depends only on the window's bytes, so identical windows are routed to the same shard. Adjacent
windows usually share an anchor and are shuffled together as one *piece* of text.

1. Exact duplicate texts are handled separately, and windows with a unique anchor are skipped.
2. Windows are deduplicated within each batch using a :class:`TieredSuffixIndex`, so only new
   windows are shuffled. Frequent anchors are salted by window hash to avoid skew.
3. Each shard inserts its pieces into a single index, batch by batch, in corpus order.

Hashes are used only for routing; duplicate windows require an exact byte match in a suffix array.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from laplake.llm.arrays import (
    GOLDEN_RATIO_64,
    HashSet,
    to_binary_array,
    to_byte_buffer,
    counts_to_offsets,
    hash_spans,
    mix64,
    offsets_to_group_ids,
    concat_ranges,
    runs,
    sliding_view,
    make_text_udf,
)
from laplake.llm.recurrence import find_duplicate_hashes
from laplake.llm.rows import (
    attach_decisions,
    join_with_prefilter,
    unique_column_name,
    text_key,
)
from laplake.llm.spans import (
    SPANS_TYPE,
    remove_spans,
    spans_to_lists,
    merge_spans,
    spans_from_lists,
)
from laplake.llm.suffix_index import TieredSuffixIndex
from laplake.operators.joins import join_lookup
from laplake.operators.sizing import max_shuffle_partitions
from laplake.storage.scratch import materialize_and_clean_up, materialize

_WINDOWS_PER_PIECE = 64
_WINDOWS_PER_BATCH = 2**17
_PIECES_PER_BATCH = 2**12
_WINDOWS_PER_TASK = 2**20
_SHARDS_PER_TASK = 8
_POSITION_MASK = np.uint64(2**32 - 1)

# A piece carries its bytes and a bitmask of its windows. Both are null for an already resolved span.
_SPAN_SCHEMA = "doc_id bigint, version bigint, start bigint, end bigint"
_PIECE_SCHEMA = f"{_SPAN_SCHEMA}, shard bigint, data binary, windows bigint"
_SPAN_COLUMNS = ["doc_id", "version", "start", "end"]


class _WindowChunk(NamedTuple):
    """Consecutive windows from a batch of texts, grouped into runs that share an anchor.

    Run ``n`` contains ``counts[n]`` windows starting at ``firsts[n]`` in ``data``, which
    corresponds to byte ``offsets[n]`` of text ``owners[n]``.
    """

    data: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    anchors: np.ndarray


def _count_anchor_positions(length: int) -> int:
    """Return the number of candidate anchor positions in a window, always a power of two."""
    return min(_WINDOWS_PER_PIECE, 2 ** int(math.log2(max(1, length * 2 / 3))))


def _iter_window_chunks(texts: pa.Array, length: int) -> Iterator[_WindowChunk]:
    """Yield all windows in chunks of bounded size, regardless of text length."""
    data, bounds = to_byte_buffer(texts)
    num_positions = _count_anchor_positions(length)
    anchor_length = length - num_positions + 1
    for base in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        chunk = data[base : base + _WINDOWS_PER_BATCH + length - 1]
        num_windows = len(chunk) - length + 1
        # The anchor starts at the position with the lowest prefix hash; ties go to the earliest.
        prefixes = sliding_view(np.pad(chunk, (0, 8)), "<u8")[
            : num_windows + num_positions - 1
        ]
        minimizers = (
            prefixes << np.uint64(8 * max(0, 8 - anchor_length))
        ) * GOLDEN_RATIO_64 & ~_POSITION_MASK
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        for step in 2 ** np.arange(int(math.log2(num_positions))):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])

        first, last = np.searchsorted(bounds, [base + 1, base + len(chunk) + 1])
        text_ends = bounds[first:last] - base
        run_bounds = np.concatenate(
            [runs(minimizers), text_ends, text_ends - length + 1]
        )
        run_bounds = np.unique(run_bounds.clip(0, num_windows))
        text_idx = np.searchsorted(bounds, base + run_bounds[:-1], "right") - 1
        in_bounds = base + run_bounds[:-1] + length <= bounds[text_idx + 1]
        run_starts = run_bounds[:-1][in_bounds]
        counts = np.diff(run_bounds)[in_bounds]
        text_idx = text_idx[in_bounds]
        anchor_starts = (minimizers[run_starts] & _POSITION_MASK).astype(np.int64)
        anchors = hash_spans(chunk, anchor_starts, anchor_starts + anchor_length)
        yield _WindowChunk(
            chunk,
            run_starts,
            counts,
            text_idx,
            base + run_starts - bounds[text_idx],
            anchors,
        )


def _build_span_columns(
    batch: pa.RecordBatch, row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    keys = {name: batch[name].to_numpy()[row_idx] for name in ("doc_id", "version")}
    return {**keys, "start": starts, "end": ends}


def _windows_to_spans(
    batch: pa.RecordBatch, row_idx: np.ndarray, starts: np.ndarray, length: int
) -> dict:
    """Merge each run of consecutive windows into a single span."""
    run_bounds = runs(row_idx, starts - np.arange(len(starts)))
    first, last = run_bounds[:-1], run_bounds[1:] - 1
    return _build_span_columns(
        batch, row_idx[first], starts[first], starts[last] + length
    )


def _build_resolved_batch(spans: dict, num_shards: int) -> pa.RecordBatch:
    num_spans = len(spans["start"])
    shard_ids = mix64((spans["version"] ^ spans["start"]).view(np.uint64)) % np.uint64(
        num_shards
    )
    null_columns = {
        "data": pa.nulls(num_spans, pa.binary()),
        "windows": pa.nulls(num_spans, pa.int64()),
    }
    return pa.record_batch({**spans, "shard": shard_ids.view(np.int64), **null_columns})


def _iter_recurring_runs(
    batch: pa.RecordBatch, length: int
) -> Iterator[tuple[_WindowChunk, np.ndarray, np.ndarray]]:
    """Iterate over window chunks, keeping only runs whose anchor occurs more than once.

    Each run comes with its anchor's salt count and a flag for whether it recurs in this batch.
    """
    hashes, salt_counts = (
        field.to_numpy() for field in batch["anchors"].flatten().flatten()
    )
    hashes, unique_idx = np.unique(hashes.view(np.uint64), return_index=True)
    duplicate_anchors, salt_counts = HashSet.of(hashes), salt_counts[unique_idx].astype(
        np.uint64
    )
    chunks = []
    counts = np.zeros(len(hashes), np.int64)
    for chunk in _iter_window_chunks(batch["text"], length):
        run_idx, anchor_idx = duplicate_anchors.find(chunk.anchors)
        np.add.at(counts, anchor_idx, 1)
        chunks.append(
            (
                _WindowChunk(chunk.data, *[values[run_idx] for values in chunk[1:]]),
                anchor_idx,
            )
        )
    return (
        (chunk, salt_counts[anchor_idx], counts[anchor_idx] > 1)
        for chunk, anchor_idx in chunks
    )


def _split_into_pieces(
    batch: pa.RecordBatch, length: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch-local duplicate spans and the pieces to shuffle. Texts must be in corpus order."""
    index = TieredSuffixIndex(length)
    for chunk, salt_counts, recurs_in_batch in _iter_recurring_runs(batch, length):
        if len(index) > _WINDOWS_PER_TASK:
            index = TieredSuffixIndex(length)
        run_idx = offsets_to_group_ids(counts_to_offsets(chunk.counts))
        starts = concat_ranges(chunk.firsts, chunk.counts)
        text_idx = chunk.owners[run_idx]
        offsets = concat_ranges(chunk.offsets, chunk.counts)
        seen = recurs_in_batch[run_idx]
        seen[seen] = index.add(chunk.data, starts[seen])
        yield _build_resolved_batch(
            _windows_to_spans(batch, text_idx[seen], offsets[seen], length), num_shards
        )

        shard_keys = chunk.anchors[run_idx]
        salted_idx = np.flatnonzero(salt_counts[run_idx] > 1)
        window_hashes = hash_spans(
            chunk.data, starts[salted_idx], starts[salted_idx] + length
        )
        shard_keys[salted_idx] += window_hashes % salt_counts[run_idx[salted_idx]]
        new_idx = np.flatnonzero(~seen)
        new_idx = (
            new_idx[np.lexsort([shard_keys[new_idx], run_idx[new_idx]])]
            if len(salted_idx)
            else new_idx
        )
        piece_bounds = runs(run_idx[new_idx], shard_keys[new_idx])
        first = new_idx[piece_bounds[:-1]]
        last = new_idx[piece_bounds[1:] - 1]
        sizes = starts[last] - starts[first] + length
        window_bits = np.int64(1) << (
            starts[new_idx] - starts[first][offsets_to_group_ids(piece_bounds)]
        )
        pieces = {
            **_build_span_columns(
                batch, text_idx[first], offsets[first], offsets[first] + sizes
            ),
            "shard": (mix64(shard_keys[first]) % np.uint64(num_shards)).view(np.int64),
            "data": to_binary_array(
                chunk.data[concat_ranges(starts[first], sizes)],
                counts_to_offsets(sizes),
            ),
            "windows": np.bitwise_or.reduceat(window_bits, piece_bounds[:-1]),
        }
        yield pa.record_batch(pieces)


def _match_pieces(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from pieces sorted by shard and then in corpus order."""
    current_shard = index = None
    for batch in batches:
        yield batch.filter(batch["data"].is_null()).select(_SPAN_COLUMNS)
        batch = batch.filter(batch["data"].is_valid())
        shard_ids = batch["shard"].to_numpy()
        slice_bounds = runs(shard_ids, np.arange(len(batch)) // _PIECES_PER_BATCH)
        for first, end in zip(slice_bounds[:-1], slice_bounds[1:], strict=True):
            if shard_ids[first] != current_shard:
                current_shard = shard_ids[first]
                index = TieredSuffixIndex(length)
            pieces = batch[first:end]
            data, bounds = to_byte_buffer(pieces["data"])
            window_bits = np.unpackbits(
                pieces["windows"].to_numpy().view(np.uint8), bitorder="little"
            )
            piece_idx, offsets = np.divmod(
                np.flatnonzero(window_bits), _WINDOWS_PER_PIECE
            )
            seen = index.add(data, bounds[piece_idx] + offsets)
            starts = pieces["start"].to_numpy()[piece_idx] + offsets
            yield pa.record_batch(
                _windows_to_spans(pieces, piece_idx[seen], starts[seen], length)
            )


def _find_duplicate_texts(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the exact duplicate texts and the total input size in bytes.

    A text is a duplicate if it also appears under a smaller id. Each is returned as its ``key``,
    with its byte length as ``value``.
    """
    digests = texts.select(
        text_key().alias("key"),
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").cast("bigint").alias("value"),
    )
    digests = materialize(digests, "passage-digests")
    digest_stats = digests.groupBy("digest").agg(
        F.min("key.doc_id").alias("first"), count("*").alias("n")
    )
    duplicates = join_lookup(digests, digest_stats.where("n > 1"), ["digest"]).where(
        "key.doc_id > first"
    )
    duplicates = materialize(
        duplicates.select("key", "value").distinct(), "passage-copies"
    )
    return duplicates, digests.agg(F.sum("value")).first()[0] or 0


def _find_duplicate_spans(
    docs: DataFrame, length: int, pieces_per_shard: int
) -> DataFrame:
    """Return each ``key`` with duplicate windows and, as ``value``, its possibly overlapping spans."""
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    texts = texts.where(col("doc_id").isNotNull() & (octet_length("text") >= length))
    duplicate_texts, total_bytes = _find_duplicate_texts(texts)
    originals = (
        attach_decisions(texts, duplicate_texts, "copy")
        .where("copy IS NULL")
        .drop("copy")
    )

    def iter_anchors(batch: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (chunk.owners, chunk.anchors)
            for chunk in _iter_window_chunks(batch, length)
        )

    duplicate_anchors = find_duplicate_hashes(
        originals, iter_anchors, 2 * total_bytes // _count_anchor_positions(length)
    )
    duplicate_anchors = materialize(duplicate_anchors, "passage-anchors")
    salt_counts = duplicate_anchors.groupBy("hash").agg(
        ceil(count("*") / pieces_per_shard).alias("ways")
    )
    hot_anchors = materialize(salt_counts.where("ways > 1"), "passage-frequent")
    anchors_by_doc = (
        join_lookup(duplicate_anchors, hot_anchors, ["hash"], "left")
        .fillna({"ways": 1})
        .groupBy(col("doc_id").alias("key"))
        .agg(collect_set(struct("hash", "ways")).alias("anchors"))
    )
    num_partitions = max_shuffle_partitions(docs)
    num_shards = num_partitions * max(
        _SHARDS_PER_TASK,
        math.ceil(duplicate_anchors.count() / pieces_per_shard / num_partitions),
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _split_into_pieces(batch, length, num_shards)

    keyed_texts = texts.withColumns({"key": col("doc_id"), "version": xxhash64("text")})
    spans = (
        join_with_prefilter(keyed_texts, materialize(anchors_by_doc, "passage-texts"))
        .dropDuplicates(["key", "version"])
        .sortWithinPartitions("key", "version")
        .mapInArrow(split_batches, _PIECE_SCHEMA)
        .repartitionById(num_partitions, (col("shard") % num_partitions).cast("int"))
        .sortWithinPartitions("shard", "doc_id", "version", "start")
        .mapInArrow(lambda batches: _match_pieces(batches, length), _SPAN_SCHEMA)
        .selectExpr("struct(doc_id, version) AS key", "struct(start, end) AS span")
    )
    spans = spans.union(
        duplicate_texts.selectExpr("key", "struct(0L AS start, value AS end) AS span")
    )
    return spans.groupBy("key").agg(collect_list("span").alias("value"))


def _strip_spans(texts: pa.Array, lists: pa.Array) -> pa.Array:
    data, bounds = to_byte_buffer(texts)
    spans = merge_spans(spans_from_lists(lists, bounds))
    columns = {
        "spans": spans_to_lists(spans, bounds),
        "rest": remove_spans(spans, data, bounds),
    }
    return pa.record_batch(columns).to_struct_array()


def remove_duplicate_passages(
    docs: DataFrame, length: int = 100, pieces_per_shard: int = 30_000
) -> DataFrame:
    """Add ``removed_spans`` (duplicate UTF-8 byte ranges) and ``kept_bytes`` (the rest) to each row.

    A byte is removed if it is part of a ``length``-byte substring that also starts earlier in the
    input, either under a smaller ``doc_id`` or in the same text. Spans are maximal and sorted. They
    may split a multi-byte character, so ``kept_bytes`` is binary. Each shard is indexed by a single
    task and receives about ``pieces_per_shard`` pieces of up to 64 windows.

    Null texts are treated as empty, and long texts are not truncated. Duplicate rows are treated as
    the same document and get the same result. Different texts sharing an id are ordered by hash.
    Rows with a null id are left intact and do not affect other rows. Empty input returns no rows.
    """
    if length < 1:
        raise ValueError("a repeat must be at least one byte long")
    spans = materialize_and_clean_up(
        docs.sparkSession,
        "spans",
        lambda: _find_duplicate_spans(docs, length, pieces_per_shard),
    )

    result_col = unique_column_name(docs, "found")
    strip_udf = make_text_udf(_strip_spans, f"spans {SPANS_TYPE}, rest binary")
    stripped = attach_decisions(
        docs,
        spans,
        result_col,
        lambda joined: joined.withColumn(result_col, strip_udf("text", result_col)),
    )
    output_columns = {
        "removed_spans": coalesce(col(result_col).spans, array()),
        "kept_bytes": coalesce(
            col(result_col).rest, col("text").cast("binary"), lit(b"")
        ),
    }
    return stripped.withColumns(output_columns).drop(result_col)
