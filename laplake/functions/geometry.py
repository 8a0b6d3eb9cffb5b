"""Arrow UDFs for 2D geometry on array columns, where each array holds one lap's points.

Points are structs with ``x`` and ``y`` fields, represented internally as complex numbers.
"""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from laplake.functions.columns import ColumnOrName

# Point-to-segment distances computed per chunk; small enough to fit in the CPU cache.
_CHUNK_SIZE = 16_384

# A cone is the range of angles, ``low`` to ``high`` radians from ``axis``, in which a ray from
# ``anchor`` is within tolerance of all points visited since. ``reach`` is the distance to the farthest.
_CONE_DTYPE = np.dtype(
    [("anchor", int), *[(name, float) for name in ("axis", "low", "high", "reach")]]
)


def _flatten_paths(paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's points as a flat array, along with the row offsets into it."""
    points = paths.flatten()
    x, y = (points.field(axis).to_numpy(zero_copy_only=False) for axis in "xy")
    return x + 1j * y, np.concatenate([[0], np.cumsum(pc.list_value_length(paths))])


def _project_onto_segments(points, starts, vectors) -> tuple[np.ndarray, np.ndarray]:
    """Return the closest point on each segment as a fraction along it, and its squared distance."""
    dx = points.real - starts.real
    dy = points.imag - starts.imag
    sq_lengths = np.maximum(vectors.real**2 + vectors.imag**2, np.finfo(float).tiny)
    fractions = np.clip((dx * vectors.real + dy * vectors.imag) / sq_lengths, 0, 1)
    return (
        fractions,
        (dx - fractions * vectors.real) ** 2 + (dy - fractions * vectors.imag) ** 2,
    )


def project_onto_loop(path: ColumnOrName, loop: ColumnOrName) -> Column:
    """Project each point of ``path`` onto a closed polyline, returning ``distance`` and ``station``.

    The station is the projection's position as a zero-based, fractional vertex index of ``loop``.
    """

    @arrow_udf("array<struct<distance:double,station:double>>")
    def project(paths: pa.Array, loops: pa.Array) -> pa.Array:
        (points, offsets), (vertices, loop_offsets) = _flatten_paths(
            paths
        ), _flatten_paths(loops)
        indexes_by_loop = defaultdict(list)
        for row, (start, end) in enumerate(pairwise(loop_offsets)):
            indexes_by_loop[vertices[start:end].tobytes()].append(
                np.arange(offsets[row], offsets[row + 1])
            )
        distance, station = np.empty((2, len(points)))
        for loop_bytes, index_ranges in indexes_by_loop.items():
            indexes = np.concatenate(index_ranges)
            starts = np.frombuffer(loop_bytes, complex)
            vectors = np.diff(starts, append=starts[0])
            for chunk in np.array_split(
                indexes, len(indexes) * len(starts) // _CHUNK_SIZE + 1
            ):
                fractions, sq_distances = _project_onto_segments(
                    points[chunk, None], starts, vectors
                )
                row = np.arange(len(chunk))
                segment = sq_distances.argmin(axis=1)
                distance[chunk] = np.sqrt(sq_distances[row, segment])
                station[chunk] = segment + fractions[row, segment]
        projections = pa.StructArray.from_arrays(
            [distance, station], ["distance", "station"]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), projections)

    return project(path, loop)


def _init_cones(anchors: np.ndarray) -> np.ndarray:
    cones = np.zeros(len(anchors), _CONE_DTYPE)
    cones["anchor"], cones["low"], cones["high"] = anchors, -np.inf, np.inf
    return cones


def _check_and_narrow_cones(
    cones: np.ndarray, targets: np.ndarray, points: np.ndarray, tolerance: float
):
    """Return a mask of valid anchor-to-target shortcuts, and narrow each cone in place."""
    anchors = cones["anchor"]
    vectors = points[targets] - points[anchors]
    length = np.abs(vectors)
    cones["axis"] = np.where(
        cones["reach"] > tolerance, cones["axis"], np.angle(vectors)
    )
    bearing = np.angle(vectors * np.exp(-1j * cones["axis"]))
    is_valid = (cones["low"] <= bearing) & (bearing <= cones["high"])
    # The cone test only covers a ray. Where the path doubles back, check the segment itself.
    for i in np.flatnonzero(
        is_valid & (cones["reach"] > np.maximum(length, tolerance))
    ):
        skipped_points = points[anchors[i] + 1 : targets[i]]
        _, sq_distances = _project_onto_segments(
            skipped_points, points[anchors[i]], vectors[i]
        )
        is_valid[i] = sq_distances.max() <= tolerance**2

    half_angle = np.arcsin(tolerance / np.maximum(length, tolerance))
    half_angle[length <= tolerance] = np.inf
    cones["low"] = np.maximum(cones["low"], bearing - half_angle)
    cones["high"] = np.minimum(cones["high"], bearing + half_angle)
    cones["reach"] = np.maximum(cones["reach"], length)
    return is_valid


def _find_shortest_path_predecessors(
    points: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return each point's predecessor on a shortest chain of valid shortcuts from its path's start.

    Uses the Chan and Chin cone method, vectorised across all paths. An earlier point remains a
    candidate anchor until its cone is empty, which takes only a few steps on a curved path.
    """
    predecessors = np.arange(len(points))
    hop_counts = np.zeros(len(points), int)
    path_starts = offsets[:-1]
    sizes = np.diff(offsets)
    path_ids = np.repeat(np.arange(len(sizes)), sizes)
    cones = _init_cones(path_starts[:0])
    for step in range(1, sizes.max(initial=0)):
        is_active = (cones["low"] <= cones["high"]) & (
            sizes[path_ids[cones["anchor"]]] > step
        )
        cones = np.concatenate(
            [cones[is_active], _init_cones(path_starts[sizes > step] + step - 1)]
        )
        targets = path_starts[path_ids[cones["anchor"]]] + step
        is_valid = _check_and_narrow_cones(cones, targets, points, tolerance)
        anchors = cones["anchor"][is_valid]
        targets = targets[is_valid]

        hop_order = np.argsort(hop_counts[anchors], kind="stable")
        reached, best_indexes = np.unique(targets[hop_order], return_index=True)
        predecessors[reached] = anchors[hop_order[best_indexes]]
        hop_counts[reached] = hop_counts[predecessors[reached]] + 1
    return predecessors


def simplify_path(path: ColumnOrName, tolerance: float) -> Column:
    """Simplify a non-empty path, returning a boolean mask of the points to keep.

    Keeps the fewest points, including both endpoints, such that every dropped point is within
    ``tolerance`` of the segment that replaces it.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be above 0")

    @arrow_udf("array<boolean>")
    def simplify(paths: pa.Array) -> pa.Array:
        points, offsets = _flatten_paths(paths)
        predecessors = _find_shortest_path_predecessors(points, offsets, tolerance)
        keep_mask = np.zeros(len(points), bool)
        cursors = offsets[1:] - 1
        while len(cursors):
            keep_mask[cursors] = True
            cursors = predecessors[cursors[predecessors[cursors] != cursors]]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), keep_mask)

    return simplify(path)
