"""Benchmark decontamination using a broadcast hash set of the test items' n-grams.

Each document n-gram is looked up by hash, and each match is verified word by word. The corpus is
scanned without a shuffle. A benchmark too large for a single broadcast is split into batches, with
one scan per batch, and produces the same result.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    first,
    lit,
    sort_array,
    struct,
)

from laplake.llm.arrays import (
    ALPHANUMERIC,
    HashSet,
    WordSpans,
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    changes,
    find_words,
    hash_ngrams,
    offsets_to_group_ids,
    concat_ranges,
    sum_by_group,
    make_text_udf,
)
from laplake.llm.rows import attach_decisions, unique_column_name, text_key
from laplake.llm.spans import (
    SPANS_TYPE,
    Spans,
    remove_spans,
    spans_to_lists,
    merge_spans,
    spans_from_lists,
)
from laplake.storage.scratch import materialize

_PREVIOUS_MATCHES_SCHEMA = f"struct<item_ids: array<string>, spans: {SPANS_TYPE}>"
_SCAN_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {SPANS_TYPE}, rest binary"


class _NgramIndex(NamedTuple):
    """Inverted index from distinct n-grams, sorted by hash, to the items that contain them."""

    hashes: np.ndarray
    occupied: np.ndarray
    spelling: pa.Array
    firsts: np.ndarray
    lengths: np.ndarray
    widths: list[int]
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def _tokenise(texts: pa.Array) -> WordSpans:
    return find_words(pc.ascii_lower(texts), ALPHANUMERIC)


def _interleave_gaps_and_words(words: WordSpans) -> pa.Array:
    """Return a zero-copy array of alternating gaps and words, with word ``n`` at ``2 * n + 1``."""
    return to_binary_array(
        words.data, np.append(0, np.column_stack([words.starts, words.ends]))
    )


def _ngrams_equal(
    left: pa.Array,
    left_starts: np.ndarray,
    right: pa.Array,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Compare pairs of n-grams word by word, given their first word indices and lengths."""
    is_equal = np.ones(len(left_starts), bool)
    for step in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > step)
        left_idx = 2 * (left_starts[active] + step) + 1
        right_idx = 2 * (right_starts[active] + step) + 1
        is_equal[active] &= np.asarray(
            pc.equal(left.take(left_idx), right.take(right_idx))
        )
    return is_equal


def _build_ngram_index(items: list[Row], width: int) -> _NgramIndex:
    words = _tokenise(pa.array([item.text for item in items], pa.string()))
    tokens = _interleave_gaps_and_words(words)
    hashes, starts, lengths = hash_ngrams(words.hashes(), words.bounds, width)
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = starts[order]
    lengths = lengths[order]
    is_new = changes(hashes, lengths)
    hash_ties = np.flatnonzero(~is_new)
    is_new[hash_ties] = ~_ngrams_equal(
        tokens, starts[hash_ties], tokens, starts[hash_ties - 1], lengths[hash_ties]
    )
    return _NgramIndex(
        *HashSet.of(hashes[is_new]),
        spelling=tokens,
        firsts=starts[is_new].astype(np.int32),
        lengths=lengths[is_new].astype(np.int32),
        widths=np.unique(lengths).tolist(),
        item_bounds=np.append(np.flatnonzero(is_new), len(is_new)).astype(np.int32),
        items=offsets_to_group_ids(words.bounds)[starts].astype(np.int32),
        item_ids=pa.array([item.item_id for item in items], pa.string()),
    )


def _find_verified_matches(
    words: WordSpans, index: _NgramIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return each match's first word position in the documents and its n-gram ID in the index."""
    word_hashes = words.hashes()
    tokens = _interleave_gaps_and_words(words)
    matches = [np.zeros((2, 0), np.int64)]
    for width in index.widths:
        ngram_hashes, starts, lengths = hash_ngrams(word_hashes, words.bounds, width)
        query_idx, ngram_ids = HashSet(index.hashes, index.occupied).find(ngram_hashes)
        has_width = (lengths[query_idx] == width) & (index.lengths[ngram_ids] == width)
        doc_starts = starts[query_idx[has_width]]
        ngram_ids = ngram_ids[has_width]
        benchmark_starts = index.firsts[ngram_ids]
        is_equal = _ngrams_equal(
            tokens,
            doc_starts,
            index.spelling,
            benchmark_starts,
            index.lengths[ngram_ids],
        )
        matches.append(np.stack([doc_starts[is_equal], ngram_ids[is_equal]]))
    return tuple(np.concatenate(matches, axis=1))


def _group_item_ids_by_text(
    text_indices: np.ndarray, ngram_ids: np.ndarray, index: _NgramIndex, num_texts: int
) -> pa.Array:
    text_indices, ngram_ids = np.divmod(
        np.unique(text_indices * 2**32 + ngram_ids), 2**32
    )
    counts = index.item_bounds[ngram_ids + 1] - index.item_bounds[ngram_ids]
    item_indices = index.items[concat_ranges(index.item_bounds[ngram_ids], counts)]
    text_indices, item_indices = np.divmod(
        np.unique(np.repeat(text_indices, counts) * 2**32 + item_indices), 2**32
    )
    return to_list_array(
        index.item_ids.take(item_indices),
        np.searchsorted(text_indices, np.arange(num_texts + 1)),
    )


def _scan(texts: pa.Array, previous_spans: pa.Array, index: _NgramIndex) -> pa.Array:
    words = _tokenise(texts)
    match_starts, ngram_ids = _find_verified_matches(words, index)
    text_indices = np.searchsorted(words.bounds, match_starts, "right") - 1
    new_spans = Spans(
        text_indices,
        words.starts[match_starts],
        words.ends[match_starts + index.lengths[ngram_ids] - 1],
    )
    spans = merge_spans(new_spans, spans_from_lists(previous_spans, words.byte_bounds))
    words_per_span = words.starts.searchsorted(spans.ends) - words.starts.searchsorted(
        spans.starts
    )
    columns = {
        "n_words": np.diff(words.bounds),
        "n_hit": sum_by_group(
            words_per_span, np.searchsorted(spans.owners, np.arange(len(texts) + 1))
        ),
        "item_ids": _group_item_ids_by_text(text_indices, ngram_ids, index, len(texts)),
        "spans": spans_to_lists(spans, words.byte_bounds),
        "rest": remove_spans(spans, *to_byte_buffer(texts)),
    }
    return pa.record_batch(columns).to_struct_array()


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield one or more batches of items, each within ``max_bytes`` unless it is a single item."""
    items = benchmark.where("text != ''").selectExpr(
        "cast(item_id AS string) AS item_id", "text", "octet_length(text) AS size"
    )
    batch, batch_bytes = [], 0
    for item in items.toLocalIterator():
        if batch and batch_bytes + item.size > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(item)
        batch_bytes += item.size
    yield batch


def _make_scan_udf(broadcast_index: Broadcast) -> Callable[[Column, Column], Column]:
    return make_text_udf(
        lambda texts, spans: _scan(texts, spans, _NgramIndex(*broadcast_index.value)),
        _SCAN_RESULT_SCHEMA,
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, broadcast_bytes: int = 2**24
) -> DataFrame:
    """Annotate each document with its n-gram overlap with benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased.
    An n-gram is ``width`` consecutive words of an item, or the entire item if it is shorter. Adds
    ``n_words``; ``n_hit``, the number of words covered by a matching n-gram; ``item_ids``, the
    matched items as sorted distinct strings; ``spans``, the matched byte ranges; and
    ``clean_text``, the text with those spans removed. Each broadcast holds the n-grams of at most
    ``broadcast_bytes`` of item text.

    Null and empty texts have no words in either input, and long texts are scanned in full. Items
    with a null ID are matched but omitted from ``item_ids``, and duplicate items count once.
    Duplicate documents and those with a null ID are treated like any other. An empty benchmark
    produces no matches.
    """
    previous_col = unique_column_name(docs, "earlier")
    result_col = unique_column_name(docs, "found")
    all_ids = concat(
        coalesce(col(previous_col).item_ids, array()), col(result_col).item_ids
    )
    item_ids = sort_array(array_distinct(array_compact(all_ids)))

    scan_input = docs.withColumn(previous_col, lit(None).cast(_PREVIOUS_MATCHES_SCHEMA))
    scanned = None
    broadcast_index = None
    for batch in _split_benchmark(benchmark, broadcast_bytes):
        if scanned is not None:
            match_struct = struct(
                item_ids.alias("item_ids"), col(result_col).spans.alias("spans")
            )
            matches = scanned.where(col(result_col).n_hit > 0).groupBy(
                text_key().alias("key")
            )
            matches = materialize(
                matches.agg(first(match_struct).alias("value")), "benchmark-hits"
            )
            scan_input = attach_decisions(docs, matches, previous_col)
            broadcast_index.destroy()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            tuple(_build_ngram_index(batch, width))
        )
        scanned = scan_input.withColumn(
            result_col,
            _make_scan_udf(broadcast_index)(col("text"), col(previous_col).spans),
        )

    output_columns = {
        "n_words": col(result_col).n_words,
        "n_hit": col(result_col).n_hit,
        "item_ids": item_ids,
        "spans": col(result_col).spans,
        "clean_text": coalesce(col(result_col).rest.cast("string"), col("text")),
    }
    return scanned.withColumns(output_columns).drop(previous_col, result_col)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, remove: str = "documents", **kwargs
) -> DataFrame:
    """Remove contaminated ``"documents"`` or only contaminated ``"spans"``, as set by ``remove``.

    See :func:`find_contamination` for the supported ``kwargs`` and edge case handling.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"can remove 'documents' or 'spans', not {remove!r}")
    packed = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    annotated = find_contamination(packed, benchmark, **kwargs)
    retained_docs = annotated.where("n_hit = 0") if remove == "documents" else annotated
    clean_row = col("row").withField("text", col("clean_text"))
    return retained_docs.select(clean_row.alias("row")).select("row.*")
