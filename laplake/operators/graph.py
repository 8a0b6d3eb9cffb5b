"""Graphs represented as clique memberships: rows of an integer ``member`` and a ``clique`` name.

All members of a clique are adjacent. Large cliques are never expanded into edges.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_set,
    count_distinct,
    explode,
    sort_array,
    when,
    zeroifnull,
)

from laplake.functions.batches import rebatch_by_group
from laplake.operators.components import EDGES_PER_TASK, connected_components
from laplake.operators.frames import with_constants
from laplake.operators.joins import join_lookup
from laplake.operators.sizing import prune_scan
from laplake.storage.scratch import materialize, save, scratch_folder

_MAX_SMALL_CLIQUE_SIZE = 16
_LABEL_SCHEMA = "member bigint, root bigint, hops int"


def _bfs_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run an in-memory breadth-first search over each complete component, from its root."""
    for batch in rebatch_by_group(batches, ["root"]):
        cliques_by_member, members_by_clique, labels = (
            defaultdict(list),
            defaultdict(list),
            {},
        )
        for member, clique, root in zip(*batch.to_pydict().values(), strict=True):
            cliques_by_member[member].append(clique)
            members_by_clique[clique].append(member)
            labels[root] = root, 0
        queue = deque(labels)
        while queue:
            root, hops = labels[queue[0]]
            for clique in cliques_by_member[queue.popleft()]:
                unvisited = [
                    member
                    for member in members_by_clique.pop(clique, ())
                    if member not in labels
                ]
                labels |= dict.fromkeys(unvisited, (root, hops + 1))
                queue += unvisited
        roots, hops = zip(*labels.values(), strict=True)
        columns = {
            "member": list(labels),
            "root": roots,
            "hops": pa.array(hops, "int32"),
        }
        yield pa.record_batch(columns)


def _bfs_distributed(memberships: DataFrame) -> DataFrame:
    """Run a distributed BFS on components too large for one task, one frontier pass per hop."""
    by_member = materialize(memberships.orderBy("member"), "seats-by-member")
    by_clique = materialize(memberships.orderBy("clique"), "seats-by-clique")
    levels_path = scratch_folder(memberships.sparkSession, "graph-levels")
    frontier = by_member.where("member = root").select("member", "root").distinct()
    prev_frontier = frontier.limit(0)
    for hops in count():
        frontier = save(
            with_constants(frontier, hops=hops), f"{levels_path}/{hops}"
        ).drop("hops")
        if frontier.isEmpty():
            return memberships.sparkSession.read.schema(_LABEL_SCHEMA).parquet(
                f"{levels_path}/*"
            )
        cliques = prune_scan(by_member, frontier, "member").join(
            frontier, "member", "left_semi"
        )
        cliques = cliques.select("clique").distinct()
        neighbours = join_lookup(
            prune_scan(by_clique, cliques, "clique"), cliques, ["clique"], "left_semi"
        )
        # Any visited neighbour must be in the current or previous frontier.
        unvisited = neighbours.select("member", "root").join(
            frontier.union(prev_frontier), "member", "left_anti"
        )
        prev_frontier = frontier
        frontier = unvisited.distinct()


def bfs_from_roots(
    cliques: DataFrame, rows_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``member`` with its component's minimum, ``root``, and its distance in ``hops``.

    A component of up to ``rows_per_task`` rows is traversed in one task, regardless of its depth.
    """
    min_members = cliques.groupBy("clique").agg(F.min("member").alias("b"))
    edges = join_lookup(cliques, min_members, ["clique"]).selectExpr("member AS a", "b")
    roots = connected_components(edges).withColumnRenamed("node", "member")
    memberships = join_lookup(cliques, roots, ["member"], "left")
    memberships = materialize(
        memberships.selectExpr("member", "clique", "nvl(root, member) AS root"), "seats"
    )

    large_roots = (
        memberships.groupBy("root").count().where(col("count") > rows_per_task)
    )
    large_roots = materialize(large_roots, "large-components")
    small_components = join_lookup(
        memberships, large_roots, ["root"], "left_anti"
    ).repartition("root")
    labels = small_components.sortWithinPartitions("root").mapInArrow(
        _bfs_in_task, _LABEL_SCHEMA
    )
    if not large_roots.isEmpty():
        labels = labels.union(
            _bfs_distributed(
                join_lookup(memberships, large_roots, ["root"], "left_semi")
            )
        )
    return materialize(labels, "graph-labels")


def count_neighbours(
    cliques: DataFrame, small: int = _MAX_SMALL_CLIQUE_SIZE
) -> DataFrame:
    """Count the distinct ``neighbours`` that share a clique with each ``member``.

    Edges are enumerated only for cliques of up to ``small`` members. Members of the same set of
    larger cliques share the same neighbourhood through them, so it is counted once per set.
    """
    with_sizes = join_lookup(cliques, cliques.groupBy("clique").count(), ["clique"])
    is_large = col("count") > small
    members = with_sizes.groupBy("member").agg(
        sort_array(collect_set(when(is_large, col("clique")))).alias("large")
    )
    members = materialize(members, "graph-members")

    clique_sets = (
        members.select("large").distinct().withColumn("clique", explode("large"))
    )
    large_counts = clique_sets.join(cliques, "clique").groupBy("large")
    large_counts = large_counts.agg((count_distinct("member") - 1).alias("by_large"))

    left = with_sizes.where(~is_large).join(members, "member")
    right = left.selectExpr("clique", "member AS other", "large AS other_large")
    small_counts = (
        left.join(right, "clique")
        .where(
            (col("member") != col("other")) & ~arrays_overlap("large", "other_large")
        )
        .groupBy("member")
        .agg(count_distinct("other").alias("by_small"))
    )
    counts = join_lookup(members, large_counts, ["large"], "left").join(
        small_counts, "member", "left"
    )
    neighbour_count = zeroifnull("by_large") + zeroifnull("by_small")
    return counts.select("member", neighbour_count.alias("neighbours"))
