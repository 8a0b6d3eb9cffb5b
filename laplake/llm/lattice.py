"""Segmentation lattices over a fixed byte-level vocabulary, with forward-backward inference."""

import base64
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from laplake.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    offsets_to_group_ids,
    runs,
)

MAX_UNIT = 1024


class Vocabulary(NamedTuple):
    """A trie of subword pieces.

    ``pieces[n]`` is the piece id of node ``n``, or -1 if it has none. A node's children are stored
    contiguously, and ``steps[step_rows[n], byte]`` is the 1-based index of the child for a byte, or
    0 if there is no transition. ``joins`` marks the byte pairs that are adjacent in some piece.
    """

    size: int
    pieces: np.ndarray
    first_child: np.ndarray
    step_rows: np.ndarray
    steps: np.ndarray
    joins: np.ndarray


def build_vocabulary(pieces: Sequence[bytes]) -> Vocabulary:
    """Build a vocabulary of ``pieces`` plus all single bytes, so any text can be segmented."""
    pieces = list(
        dict.fromkeys([*filter(None, pieces), *(bytes([byte]) for byte in range(256))])
    )
    prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
    nodes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
    node_ids = {prefix: node for node, prefix in enumerate(nodes)}
    node_pieces = np.full(len(nodes), -1, np.int32)
    node_pieces[[node_ids[piece] for piece in pieces]] = range(len(pieces))

    first_child = np.zeros(len(nodes), np.int32)
    child_labels = [b""] * len(nodes)
    is_adjacent = np.zeros((256, 256), bool)
    for node, prefix in enumerate(nodes[1:], 1):
        parent = node_ids[prefix[:-1]]
        first_child[parent] = node - len(child_labels[parent])
        child_labels[parent] += prefix[-1:]
        if len(prefix) > 1:
            is_adjacent[prefix[-2], prefix[-1]] = True

    # Nodes with the same outgoing bytes share a row of the transition table.
    rows = {labels: row for row, labels in enumerate(dict.fromkeys(child_labels))}
    transitions = np.zeros((len(rows), 256), np.uint16)
    for labels, row in rows.items():
        transitions[row, list(labels)] = range(1, len(labels) + 1)
    node_rows = np.array([rows[labels] for labels in child_labels], np.int32)
    return Vocabulary(
        len(pieces), node_pieces, first_child, node_rows, transitions, is_adjacent
    )


def read_vocabulary(path: str | Path) -> Vocabulary:
    """Read a vocabulary from a local rank file with a Base64 piece and its rank on each line."""
    lines = Path(path).read_bytes().splitlines()
    return build_vocabulary(
        [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    )


def split_units(texts: pa.Array, vocabulary: Vocabulary) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries no piece can span, and return the units and per-text offsets.

    Every segmentation has these boundaries, so a text's probability is the product over its units.
    Units are roughly words and repeat often, so each distinct one is scored only once. Long spans
    without a boundary are also split every ``MAX_UNIT`` bytes, which bounds the lattice depth.
    """
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joins.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    oversized = np.flatnonzero(np.diff(boundaries) > MAX_UNIT)
    if len(oversized):
        for unit in oversized:
            is_boundary[boundaries[unit] : boundaries[unit + 1] : MAX_UNIT] = True
        boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class Lattice:
    """A lattice over a batch of units: a node per byte boundary and an edge per matching piece."""

    def __init__(self, units: pa.Array, vocabulary: Vocabulary):
        data, offsets = to_byte_buffer(units)
        unit_ids = offsets_to_group_ids(offsets)
        starts = np.arange(len(data))
        limits = offsets[unit_ids + 1]
        nodes, edges = np.zeros(len(data), np.int32), []
        while len(starts):
            ends = starts + len(edges) + 1
            transitions = vocabulary.steps[
                vocabulary.step_rows[nodes], data.take(ends - 1, mode="clip")
            ]
            active = np.flatnonzero((transitions > 0) & (ends <= limits))
            starts, limits = starts[active], limits[active]
            nodes = vocabulary.first_child[nodes[active]] + transitions[active] - 1
            matches = np.flatnonzero(vocabulary.pieces[nodes] >= 0)
            edges.append(
                (
                    starts[matches],
                    ends[active[matches]],
                    vocabulary.pieces[nodes[matches]],
                )
            )
        starts, ends, self.pieces = map(np.concatenate, zip(*edges, strict=True))
        self.units = unit_ids[starts]
        self._tails, self._heads = starts + self.units, ends + self.units
        self._firsts = offsets[:-1] + np.arange(len(units))
        self._lasts = self._firsts + np.diff(offsets)

    def _sweep(
        self,
        origins: np.ndarray,
        tails: np.ndarray,
        heads: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Return each node's log total probability over all paths from its unit's origin."""
        totals = np.full((self._lasts[-1] + 1, *log_probs.shape[1:]), -np.inf)
        totals[origins] = 0
        depths = np.abs(tails - origins[self.units])
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        # Edges starting at the same depth have distinct targets, so their updates cannot collide.
        for edges in np.split(order, runs(depths[order])[1:-1]):
            targets = heads[edges]
            path_scores = totals.take(tails[edges], 0) + log_probs.take(
                self.pieces[edges], 0
            )
            totals[targets] = np.logaddexp(totals.take(targets, 0), path_scores)
        return totals

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each unit's log-likelihood per column of ``log_probs`` (forward algorithm)."""
        return self._sweep(self._firsts, self._tails, self._heads, log_probs)[
            self._lasts
        ]

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations of the weighted units."""
        forward = self._sweep(self._firsts, self._tails, self._heads, log_probs)
        backward = self._sweep(self._lasts, self._heads, self._tails, log_probs)
        edge_scores = (
            forward[self._tails] + log_probs[self.pieces] + backward[self._heads]
        )
        posteriors = np.exp(edge_scores - forward[self._lasts][self.units])
        return np.bincount(
            self.pieces, posteriors * weights[self.units], len(log_probs)
        )
