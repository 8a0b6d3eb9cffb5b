"""A per-task index of previously seen strings, stored as tiered suffix arrays.

Suffixes are sorted by their first ``length`` bytes (their *window*), as longer matches are not needed.
"""

from typing import NamedTuple

import numpy as np

from laplake.llm.arrays import changes, sliding_view


class _SuffixArrayLevel(NamedTuple):
    """A suffix array of distinct windows, their 8-byte prefixes (``heads``), and a batch count."""

    suffixes: np.ndarray
    heads: np.ndarray
    batches: int


class TieredSuffixIndex:
    """Size-tiered suffix arrays holding 1, 2, 4, ... batches each.

    Each new batch gets its own array, which is deduplicated against every level. The remaining
    suffixes form a new level, and levels with equal batch counts are merged. So ``n`` batches
    produce at most ``log2(n) + 1`` levels, and each suffix is moved at most that many times.
    """

    def __init__(self, length: int):
        self._length = length
        self._text = np.zeros(2**16, np.uint8)
        self._used = 0
        self._levels: list[_SuffixArrayLevel] = []

    @property
    def level_batches(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [level.batches for level in self._levels]

    def __len__(self) -> int:
        return sum(len(level.suffixes) for level in self._levels)

    def add(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Index the windows of ``data`` at ascending ``starts`` and return a mask of duplicates.

        A window is a duplicate if it occurred in a previous batch or earlier in this one.
        """
        base = self._append(data)
        suffixes, prefixes = self._sort(starts + base)
        for level in self._levels:
            is_new = ~self._scan(level, suffixes, prefixes)[1]
            suffixes = suffixes[is_new]
            prefixes = prefixes[is_new]
        is_duplicate = np.ones(len(data), bool)
        is_duplicate[suffixes - base] = False
        if len(suffixes):
            self._push(_SuffixArrayLevel(self._compact(base, suffixes), prefixes, 1))
        else:
            self._used = base
        return is_duplicate[starts]

    def _windows(self, suffixes: np.ndarray) -> np.ndarray:
        return sliding_view(self._text, f"S{self._length}")[suffixes]

    def _append(self, data: np.ndarray) -> int:
        base, self._used = self._used, self._used + len(data)
        if self._used + 8 > len(self._text):
            self._text = np.pad(self._text[:base], (0, self._used + len(data) + 8))
        self._text[base : self._used] = data
        return base

    def _compact(self, base: int, suffixes: np.ndarray) -> np.ndarray:
        """Drop the last batch's bytes outside these windows and return the new suffix offsets."""
        coverage_deltas = np.zeros(self._used - base + 1, np.int32)
        coverage_deltas[suffixes - base] += 1
        coverage_deltas[suffixes - base + self._length] -= 1
        is_covered = np.cumsum(coverage_deltas[:-1]) > 0
        covered_bytes = self._text[base : self._used][is_covered]
        self._used = base
        self._append(covered_bytes)
        return base + np.cumsum(is_covered)[suffixes - base] - 1

    def _sort(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's suffix array and prefixes, keeping each window's first occurrence."""
        unused_bits = np.uint64(8 * max(0, 8 - self._length))
        prefixes = (
            sliding_view(self._text, ">u8")[suffixes].astype(np.uint64) >> unused_bits
        )
        order = np.argsort(prefixes)
        suffixes = suffixes[order]
        prefixes = prefixes[order]
        is_first = changes(prefixes)
        tied = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        windows = self._windows(suffixes[tied])
        order = np.argsort(windows, kind="stable")
        suffixes[tied], is_first[tied] = suffixes[tied[order]], changes(windows[order])
        group_starts = np.flatnonzero(is_first)
        return np.minimum.reduceat(suffixes, group_starts), prefixes[group_starts]

    def _scan(
        self, level: _SuffixArrayLevel, suffixes: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sorted suffix's insertion point in a level and whether it is already present.

        One ordered pass over the prefixes aligns the two arrays. Full windows are compared, using
        binary search, only where the prefixes are equal.
        """
        low, high = (
            np.searchsorted(level.heads, prefixes, side) for side in ("left", "right")
        )
        found = np.zeros(len(suffixes), bool)
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) // 2
            queries = self._windows(suffixes[pending])
            pivots = self._windows(level.suffixes[middle])
            is_greater = queries > pivots
            is_equal = queries == pivots
            low[pending[is_greater]] = middle[is_greater] + 1
            high[pending[~is_greater]] = middle[~is_greater]
            found[pending[is_equal]] = True
            pending = pending[~is_equal & (low[pending] < high[pending])]
        return low, found

    def _push(self, level: _SuffixArrayLevel) -> None:
        while self._levels and self._levels[-1].batches == level.batches:
            older = self._levels.pop()
            insertion_points, _ = self._scan(older, level.suffixes, level.heads)
            level = _SuffixArrayLevel(
                np.insert(older.suffixes, insertion_points, level.suffixes),
                np.insert(older.heads, insertion_points, level.heads),
                2 * level.batches,
            )
        self._levels.append(level)
