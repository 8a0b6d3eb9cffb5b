"""Connected components of a graph with integer node ids, using star contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count

from laplake.operators.joins import join_lookup
from laplake.storage.scratch import materialize

EDGES_PER_TASK = 500_000


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges into stars that connect each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    is_leaf = nodes != nodes[parent]
    return nodes[is_leaf], nodes[parent[is_leaf]]


def _contract_edges(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars, about ``chunk_size`` edges at a time."""
    buffer = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in buffer) >= chunk_size:
            yield pa.record_batch(list(stars(*np.hstack(buffer))), ["node", "root"])
            buffer = []
    if buffer:
        yield pa.record_batch(list(stars(*np.hstack(buffer))), ["node", "root"])


def _min_neighbours(links: DataFrame, name: str) -> DataFrame:
    return links.groupBy(col("node").alias(name)).agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = join_lookup(links, _min_neighbours(links, "root"), ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = join_lookup(links, _min_neighbours(links, "node"), ["node"])
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _are_stars(links: DataFrame) -> bool:
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    is_invalid_leaf = (bool_or("is_leaf") & (count("*") > 1)).alias("tangled")
    return endpoints.groupBy("node").agg(is_invalid_leaf).where("tangled").isEmpty()


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` of the edges (``a``, ``b``) to its component's minimum, ``root``.

    Large-star and small-star steps alternate, so the iteration count is logarithmic in the longest
    path length. Between iterations, each task locally contracts about ``edges_per_task`` edges.
    """
    links = links.where("a != b").selectExpr(
        "bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS root"
    )
    while True:
        links = materialize(links, "links")
        coalesced = links.coalesce(max(1, math.ceil(links.count() / edges_per_task)))
        contracted = coalesced.mapInArrow(
            lambda batches: _contract_edges(batches, edges_per_task), links.schema
        )
        links = materialize(contracted, "stars")
        if _are_stars(links):
            return links
        links = _small_star(_large_star(links)).distinct()
