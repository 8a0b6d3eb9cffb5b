"""Bytes, words and hashes of many texts at once, as NumPy arrays inside a task."""

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Working arrays are some tens of times as large as their texts, so a batch is taken in chunks.
CHUNK_BYTES = 2**19

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 128

# Two meanings of "word", as the bytes that a word may hold.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of the given sizes begin, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """The group of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts`` consecutive numbers from each of ``starts``, end to end."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each element is the first, or differs from the one before in any of the columns."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return differs


def runs(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of elements that are equal in all the columns."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def sum_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each group of whole numbers; 0 for an empty one."""
    running = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, running.dtype), running])[bounds])


def value_counts_by_group(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's distinct values in ascending order, their counts, and the new bounds."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        values[start:end].sort()
    edges = runs(values, offsets_to_group_ids(bounds))
    return values[edges[:-1]], np.diff(edges), np.searchsorted(edges, bounds)


def iter_chunks(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices whose sizes, without the last one's, add up to less than ``limit``."""
    edges = runs(counts_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, edges[:-1], edges[1:])


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """:func:`chunks` of texts by their bytes."""
    return iter_chunks(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def make_text_udf(
    function: Callable[..., pa.Array], returns: str, limit: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """A column function that applies ``function`` to chunks of texts and of any further columns."""

    def apply(*columns: pa.Array) -> pa.Array:
        parts = iter_text_chunks(columns[0], limit)
        return pa.concat_arrays(
            [function(*[each[part] for each in columns]) for part in parts]
        )

    # Marked so only to keep a filter on the result from computing it a second time.
    return arrow_udf(apply, returns).asNondeterministic()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all the texts end to end, and their bounds. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of :func:`as_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """One list per group."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """A view of the value of type ``dtype`` that begins at each byte."""
    count = max(0, len(data) - np.dtype(dtype).itemsize + 1)
    return np.ndarray(count, dtype, data, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes."""
    blocks = sliding_view(np.pad(data, (0, 8)), "<u8")
    lengths = ends - starts
    first = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(lengths.astype(np.uint64) * GOLDEN_RATIO_64 ^ first)
    unfinished = np.flatnonzero(lengths > 8)
    for done in range(8, min(_LONG_SPAN_BYTES, lengths.max(initial=0)), 8):
        left = lengths[unfinished] - done
        block = blocks[starts[unfinished] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        hashes[unfinished] = mix64(hashes[unfinished] ^ block)
        unfinished = unfinished[left > 8]
    for span in unfinished:
        digest = hashlib.blake2b(
            data[starts[span] : ends[span]], digest_size=8
        ).digest()
        hashes[span] = int.from_bytes(digest, "little")
    return hashes


class WordSpans(NamedTuple):
    """Where words start and end in ``data``, and the bounds of each text's words and bytes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    byte_bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> WordSpans:
    """The longest stretches of ``word_bytes`` in each text."""
    data, bounds = to_byte_buffer(texts)
    inside = word_bytes.take(data)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[bounds] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, bounds), bounds)


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, first word and length of every ``width`` consecutive words of a text.

    A text with fewer words, but not none, is one n-gram.
    """
    counts = np.diff(bounds)
    left = np.repeat(bounds[1:], counts) - np.arange(len(hashes))
    factors = mix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    combined = hashes.copy()
    for step in range(1, width):
        combined[:-step] += hashes[step:] * factors[step] * (left[:-step] > step)
    lengths = np.repeat(np.minimum(counts, width), counts)
    firsts = np.flatnonzero(left >= lengths)
    return mix64(combined[firsts]), firsts, lengths[firsts]


class HashSet(NamedTuple):
    """Sorted hashes, behind a table of their low bits that turns most misses away at once."""

    hashes: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, sorted_hashes: np.ndarray) -> "HashSet":
        occupied = np.zeros(max(2**16, 8 << len(sorted_hashes).bit_length()), bool)
        occupied[sorted_hashes.view(np.int64) & (len(occupied) - 1)] = True
        return cls(sorted_hashes, occupied)

    def find(self, needles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every match, as its place among the needles and its place in the set."""
        likely = np.flatnonzero(
            self.occupied[needles.view(np.int64) & (len(self.occupied) - 1)]
        )
        first = np.searchsorted(self.hashes, needles[likely])
        counts = np.searchsorted(self.hashes, needles[likely], "right") - first
        return np.repeat(likely, counts), concat_ranges(first, counts)
