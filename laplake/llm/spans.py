"""Utilities for merging and removing half-open ``[start, end)`` byte ranges in texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from laplake.llm.arrays import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    changes,
    sum_by_group,
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


class Spans(NamedTuple):
    """Byte ranges in a buffer of concatenated texts. ``owners`` holds each range's text index."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def spans_from_lists(span_lists: pa.Array, offsets: np.ndarray) -> Spans:
    """Convert per-text span lists to buffer-relative spans, treating null lists as empty."""
    counts = pc.list_value_length(span_lists).fill_null(0).to_numpy()
    text_indices = np.repeat(np.arange(len(span_lists)), counts)
    starts, ends = (
        field.to_numpy() + offsets[text_indices]
        for field in span_lists.flatten().flatten()
    )
    return Spans(text_indices, starts, ends)


def merge_spans(*span_sets: Spans) -> Spans:
    """Merge overlapping or adjacent spans within each text and return them sorted by start."""
    text_indices, starts, ends = map(np.concatenate, zip(*span_sets, strict=True))
    order = np.argsort(starts)
    text_indices = text_indices[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = changes(text_indices) | (starts > np.roll(max_ends, 1))
    return Spans(
        text_indices[is_new_span],
        starts[is_new_span],
        max_ends[np.roll(is_new_span, -1)],
    )


def spans_to_lists(merged: Spans, offsets: np.ndarray) -> pa.Array:
    """Convert merged spans to one list per text. Inverse of :func:`spans_from_lists`."""
    fields = [field - offsets[merged.owners] for field in (merged.starts, merged.ends)]
    spans = pa.StructArray.from_arrays(fields, ["start", "end"])
    return to_list_array(spans, np.searchsorted(merged.owners, np.arange(len(offsets))))


def remove_spans(merged: Spans, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each text with its spans removed, or null if it has no spans."""
    span_offsets = np.searchsorted(merged.owners, np.arange(len(offsets)))
    has_spans = np.diff(span_offsets) > 0
    sizes = np.diff(offsets)
    edges = np.concatenate(
        [[0], np.column_stack([merged.starts, merged.ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(
        np.arange(len(edges) - 1) % 2 == 0, np.diff(edges)
    ) & np.repeat(has_spans, sizes)
    new_sizes = (
        sizes - sum_by_group(merged.ends - merged.starts, span_offsets)
    ) * has_spans
    return pc.if_else(
        has_spans, to_binary_array(data[keep_mask], counts_to_offsets(new_sizes)), None
    )
