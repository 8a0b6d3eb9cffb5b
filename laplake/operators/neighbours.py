"""Exact k-nearest-neighbour search within groups of any size.

Each group is recursively split along its highest-variance dimension into leaves of bounded size.
A point first searches its own leaf, which gives an upper bound on the distance to its neighbours.
It then searches only the other leaves whose bounding boxes are closer than that bound.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    ceil,
    col,
    element_at,
    explode,
    expr,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    stddev_pop,
    when,
    xxhash64,
    zeroifnull,
)

from laplake.functions.columns import div
from laplake.operators.joins import join_lookup
from laplake.storage.scratch import materialize

LEAF_SIZE = 3_000

_NODE_KEY = ["group", "node"]
_FAN_OUT = 4
_QUERY_BATCH_SIZE = 256
_QUERIES_PER_LEAF_POINT = 8
_MATCH_SCHEMA = "id bigint, match_id bigint, distance double"


def _build_tree(
    points: DataFrame, dimensions: int, leaf_size: int
) -> tuple[DataFrame, int]:
    """Assign each point a leaf ``node`` ID, whose digits encode the path from the root."""
    points = points.withColumn("node", lit(0).cast("bigint"))
    depth = 0
    stddevs = array(*[stddev_pop(col("vector")[index]) for index in range(dimensions)])
    split_axis = array_position(stddevs, array_max(stddevs)).cast("int")
    value = element_at("vector", col("widest"))
    # Jitter breaks ties. Bounding boxes use the original values, so the search stays exact.
    jittered = value + (1 + F.abs(value)) * xxhash64("id") * 2.0**-90
    quantiles = [branch / _FAN_OUT for branch in range(1, _FAN_OUT)]
    while True:
        nodes = points.groupBy(*_NODE_KEY).agg(
            F.count("*").alias("size"), split_axis.alias("widest")
        )
        oversized_nodes = nodes.where(col("size") > leaf_size)
        if oversized_nodes.isEmpty():
            return points, depth
        splits = (
            join_lookup(points, oversized_nodes, _NODE_KEY)
            .groupBy(*_NODE_KEY, "widest")
            .agg(percentile_approx(jittered, quantiles, 1_000).alias("cuts"))
        )
        branch = zeroifnull(
            array_size(F.filter("cuts", lambda split: split < jittered))
        )
        next_level = join_lookup(points, splits, _NODE_KEY, "left").withColumn(
            "node", col("node") * _FAN_OUT + branch
        )
        points = materialize(next_level.select(*points.columns), "tree-level")
        depth = depth + 1


def _route_queries(
    queries: DataFrame, points: DataFrame, dimensions: int, depth: int
) -> DataFrame:
    """Route each query to every other leaf whose bounding box is within its ``radius``."""
    axes = range(dimensions)
    pos, low, high = (
        [f"{name}{axis}" for axis in axes] for name in ("at", "low", "high")
    )
    coordinates = {pos[axis]: col("vector")[axis] for axis in axes}
    leaves = points.groupBy(*_NODE_KEY).agg(
        *[F.min(coordinates[pos[axis]]).alias(low[axis]) for axis in axes],
        *[F.max(coordinates[pos[axis]]).alias(high[axis]) for axis in axes],
    )
    leaves = materialize(leaves, "leaf-boxes")
    squares = [
        f"pow(greatest({low[a]} - {pos[a]}, {pos[a]} - {high[a]}, 0D), 2)" for a in axes
    ]
    within_radius = expr(" + ".join(squares)) < col("radius") ** 2

    initial_state = {"home": col("node"), "node": lit(0).cast("bigint")}
    queries = queries.withColumns({**initial_state, **coordinates}).drop("vector")
    for levels_below in reversed(range(depth)):
        boxes = (
            leaves.groupBy("group", div("node", _FAN_OUT**levels_below).alias("child"))
            .agg(*[F.min(n).alias(n) for n in low], *[F.max(n).alias(n) for n in high])
            .withColumn("node", div("child", _FAN_OUT))
        )
        candidates = join_lookup(queries, boxes, _NODE_KEY).where(within_radius)
        queries = candidates.withColumn("node", col("child")).select(*queries.columns)
    return queries.where(col("node") != col("home")).select(
        *_NODE_KEY, "id", "owner", array(*pos).alias("vector")
    )


def _cogroup_query_batches(
    queries: DataFrame, leaf_points: DataFrame, batch_size: int
) -> PandasCogroupedOps:
    """Split each leaf's queries into bounded batches, each cogrouped with all the leaf's points."""
    batch_counts = queries.groupBy(*_NODE_KEY).agg(
        ceil(F.count("*") / batch_size).alias("shifts")
    )
    batch_counts = materialize(batch_counts, "shifts")

    def group_by_batch(points: DataFrame, batch_id: Column) -> GroupedData:
        columns = [col(name).alias(name) for name in points.columns]
        batched = join_lookup(points, batch_counts, _NODE_KEY).select(
            *columns, batch_id.alias("shift")
        )
        return batched.groupBy(*_NODE_KEY, "shift")

    query_batch = pmod(xxhash64("id"), col("shifts"))
    all_batches = explode(sequence(lit(0), col("shifts") - 1))
    return group_by_batch(queries, query_batch).cogroup(
        group_by_batch(leaf_points, all_batches)
    )


def _search(queries: pd.DataFrame, leaf: pd.DataFrame, count: int) -> pd.DataFrame:
    """Find each query's nearest neighbours in one leaf, excluding points with the same owner."""
    results = [
        pd.DataFrame({"id": np.int64([]), "match_id": np.int64([]), "distance": []})
    ]
    vectors = np.stack(leaf["vector"])
    owners = leaf["owner"].values
    ids = leaf["id"].values
    centroid = vectors.mean(axis=0)
    offsets = vectors - centroid
    half_squared_norms = (offsets**2).sum(axis=1) / 2
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.iloc[start : start + _QUERY_BATCH_SIZE]
        query_vectors = np.stack(batch["vector"])
        rows = np.arange(len(batch))
        distance_scores = half_squared_norms - (query_vectors - centroid) @ offsets.T
        distance_scores[batch["owner"].values[:, None] == owners] = np.inf
        for _ in range(count):
            nearest = distance_scores.argmin(axis=1)
            distance = np.linalg.norm(query_vectors - vectors[nearest], axis=1)
            match = {
                "id": batch["id"].values,
                "match_id": ids[nearest],
                "distance": distance,
            }
            results.append(
                pd.DataFrame(match)[np.isfinite(distance_scores[rows, nearest])]
            )
            distance_scores[rows, nearest] = np.inf
    return pd.concat(results)


def nearest_neighbours(
    points: DataFrame, dimensions: int, count: int, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Find each point's ``count`` nearest neighbours in its group by Euclidean distance.

    Points with the same owner are excluded. The input has ``group``, ``vector``, and ``bigint``
    columns ``id`` and ``owner``. The result has ``id``, a 1-based ``match_rank``, ``match_id`` and
    ``distance``.
    """
    points = points.select("group", "id", "owner", "vector")
    points, depth = _build_tree(points, dimensions, leaf_size)
    leaves = points.groupBy(*_NODE_KEY)
    matches = leaves.applyInPandas(
        lambda leaf: _search(leaf, leaf, count), _MATCH_SCHEMA
    )
    if depth:
        matches = materialize(matches, "own-leaf-matches")
        radii = matches.groupBy("id").agg(
            when(F.count("*") == count, F.max("distance")).alias("radius")
        )
        queries = points.join(radii, "id", "left").fillna({"radius": float("inf")})
        routed_queries = materialize(
            _route_queries(queries, points, dimensions, depth), "visitors"
        )
        cogrouped = _cogroup_query_batches(
            routed_queries, points, leaf_size * _QUERIES_PER_LEAF_POINT
        )
        matches = matches.unionByName(
            cogrouped.applyInPandas(
                lambda batch, leaf: _search(batch, leaf, count), _MATCH_SCHEMA
            )
        )
    match_rank = row_number().over(
        Window.partitionBy("id").orderBy("distance", "match_id")
    )
    return matches.withColumn("match_rank", match_rank).where(
        col("match_rank") <= count
    )
