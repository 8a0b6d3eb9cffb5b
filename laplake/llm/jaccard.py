"""Exact n-gram Jaccard similarity join using a token-group matrix.

Similar documents are partitioned into groups of bounded size, and each group is stored with the
union of its members' tokens. The sparse matrix maps tokens to the groups that contain them. It
indexes only each member's prefix (its rarest tokens), since any two matching sets must share a
prefix token. A document is compared with a group in three steps: look up candidate groups in the
matrix, use the overlap with a group's union as an upper bound on the overlap with each member, and
compute exact overlaps only for the groups that still qualify.

Connected components do not need every edge, so a document skips groups that are already in its
component. The cost of a large near-duplicate cluster is thus roughly linear, not quadratic.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from laplake.llm.arrays import offsets_to_group_ids, sum_by_group
from laplake.llm.rows import join_with_prefilter, filter_by_decisions, prefilter_by_key
from laplake.llm.shingles import (
    JaccardCriterion,
    find_candidate_sets,
    group_identical_sets,
    summarise_sets,
)
from laplake.operators.components import connected_components, stars
from laplake.operators.joins import join_lookup
from laplake.storage.scratch import materialize_and_clean_up, materialize

_GROUP_TOKENS = 2**18
_BLOCK_CELLS = 2**22


class _Sets(NamedTuple):
    ids: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, members: pa.ListScalar) -> "_Sets":
        ids, tokens = members.values.flatten()
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        return cls(ids.to_numpy(), tokens.flatten().to_numpy(), offsets - offsets[0])


def _compute_intersection_sizes(
    left: tuple, right: tuple, shape: tuple[int, int], columns: int
) -> np.ndarray:
    """Compute ``left @ right.T`` in dense blocks, for binary matrices given as COO indices."""
    overlaps = np.zeros(shape, np.int64)
    width = min(columns, _BLOCK_CELLS // max(shape))
    for start in range(0, columns, width):
        blocks = [np.zeros((height, width), np.float32) for height in shape]
        for block, (rows, cols) in zip(blocks, (left, right), strict=True):
            in_block = (cols >= start) & (cols < start + width)
            block[rows[in_block], cols[in_block] - start] = 1
        overlaps += (blocks[0] @ blocks[1].T).astype(np.int64)
    return overlaps


def _search_group(
    queries: _Sets, members: _Sets, union: np.ndarray, rule: JaccardCriterion
) -> np.ndarray:
    """Return matches as a 4-row array: query id, member id, intersection size and union size."""
    positions = np.searchsorted(union, queries.tokens).clip(max=len(union) - 1)
    in_union = union[positions] == queries.tokens
    sizes = np.diff(queries.bounds)
    member_sizes = np.diff(members.bounds)
    min_sizes = np.maximum(member_sizes.min(), sizes - rule.misses(sizes))
    is_candidate = sum_by_group(in_union, queries.bounds) >= rule.least_overlap(
        sizes, min_sizes
    )
    if not is_candidate.any():
        return np.zeros((4, 0), np.int64)

    token_rows = offsets_to_group_ids(queries.bounds)
    token_mask = in_union & is_candidate[token_rows]
    query_coords = (np.cumsum(is_candidate) - 1)[token_rows[token_mask]], positions[
        token_mask
    ]
    member_coords = offsets_to_group_ids(members.bounds), np.searchsorted(
        union, members.tokens
    )
    ids = queries.ids[is_candidate]
    sizes = sizes[is_candidate]
    overlaps = _compute_intersection_sizes(
        query_coords, member_coords, (len(ids), len(member_sizes)), len(union)
    )
    query_idx, member_idx = np.nonzero(
        overlaps >= rule.least_overlap(sizes[:, None], member_sizes)
    )
    intersection_sizes = overlaps[query_idx, member_idx]
    union_sizes = sizes[query_idx] + member_sizes[member_idx] - intersection_sizes
    return np.stack(
        [ids[query_idx], members.ids[member_idx], intersection_sizes, union_sizes]
    )


def _search(
    visits: DataFrame, rule: JaccardCriterion, every_link: bool = False
) -> DataFrame:
    """Find edges ``a``, ``b`` from rows of ``queries``, ``members`` and ``union``.

    Returns all edges if ``every_link`` is set, otherwise only enough to preserve connectivity.
    """
    names = ["a", "b", "intersection", "union"] if every_link else ["a", "b"]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges, buffer_size = [], 0
            for row_num, (queries, members, union) in enumerate(
                zip(*batch.columns, strict=True), 1
            ):
                matches = _search_group(
                    _Sets.of(queries), _Sets.of(members), union.values.to_numpy(), rule
                )
                edges.append(matches if every_link else np.stack(stars(*matches[:2])))
                buffer_size += edges[-1].size
                if buffer_size > _BLOCK_CELLS or row_num == len(batch):
                    yield pa.record_batch(list(np.hstack(edges)), names)
                    edges, buffer_size = [], 0

    schema = ", ".join(f"`{name}` bigint" for name in names)
    return visits.select("queries", "members", "union").mapInArrow(
        search_partition, schema
    )


def _partition_sets(
    sets: DataFrame, rule: JaccardCriterion, group_size: int
) -> DataFrame:
    """Return each set's matrix ``cells``, ``group``, and its family's ``parts`` and ``lead`` group.

    Sets with the same most frequent prefix token form a family, which is hash-partitioned into
    ``parts`` groups. This keeps each token in few groups. Sets that share no prefix token cannot
    match, so they are dropped.
    """
    size = F.size("tokens").cast("bigint")
    prefix = F.slice("tokens", 1, (rule.misses(size) + 1).cast("int"))
    cells = sets.select("key", size.alias("size"), prefix.alias("rarest"))
    cells = cells.select("key", "size", posexplode("rarest").alias("place", "token"))
    shared = join_lookup(
        cells, cells.groupBy("token").count().where("count > 1"), ["token"]
    )
    members = shared.groupBy("key", "size").agg(
        F.max(struct("count", "token")).token.alias("family"),
        collect_list(struct("token", "place")).alias("cells"),
    )
    members = materialize(members, "jaccard-families")
    n_parts = ceil(greatest(count("*") / group_size, F.sum("size") / _GROUP_TOKENS))
    with_parts = join_lookup(
        members, members.groupBy("family").agg(n_parts.alias("parts")), ["family"]
    )
    group_cols = {
        "group": xxhash64("family", pmod(xxhash64("key"), col("parts"))),
        "lead": xxhash64("family", lit(0).cast("bigint")),
    }
    return materialize(
        with_parts.withColumns(group_cols).drop("family"), "jaccard-members"
    )


class TokenGroupMatrix:
    """An index that groups the documents of a corpus for a similarity self-join.

    Each document is represented by its set of ``width``-word shingles, compared by 64-bit hashes.
    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words is a
    single shingle, and long texts are not truncated. Two documents match if the Jaccard similarity
    of their sets is at least ``threshold``.

    Null, empty and blank texts have an empty set and never match; nor do rows with a null id. Rows
    with the same id count as one document, which has the matches of all their texts. ``group_size``
    and the ``2 ** sketch_bits`` token frequency counters affect only performance; use at least one
    counter per thousand words in the corpus, as far as the broadcast size allows.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        group_size: int = 256,
        sketch_bits: int = 20,
    ):
        if width < 1 or not 0 < threshold <= 1 or not 10 <= sketch_bits <= 26:
            raise ValueError(
                "need width >= 1, 0 < threshold <= 1 and 10 <= sketch_bits <= 26"
            )
        self._rule = JaccardCriterion(
            width, Fraction(threshold).limit_denominator(10_000)
        )
        self._outlines, token_order = summarise_sets(docs, width, sketch_bits)
        self._classes = group_identical_sets(self._outlines)
        sets = find_candidate_sets(docs, self._classes, self._rule, token_order)
        token_order.destroy()

        self._members = _partition_sets(sets, self._rule, group_size)
        groups = sets.join(self._members.select("key", "group"), "key").groupBy("group")
        groups = groups.agg(
            collect_list(struct("key.doc_id", "tokens")).alias("members")
        )
        union = sort_array(array_distinct(flatten("members.tokens")))
        self._groups = materialize(groups.withColumn("union", union), "jaccard-groups")

    def membership(self) -> DataFrame:
        """Map each non-blank ``doc_id`` to its ``representative``, the first with the same set."""
        return self._classes.selectExpr("key.doc_id", "first.doc_id AS representative")

    def pairs(self) -> DataFrame:
        """Return every matching pair of representatives ``a`` < ``b``, with its ``similarity``."""
        cells = self._cells(self._members.withColumn("component", col("key.doc_id")))
        probes = self._probes(cells, cells).where("group < target")
        comparisons = self._home_visits().unionByName(self._visits(probes))
        edges = _search(comparisons, self._rule, every_link=True)
        pair_cols = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        similarity = F.max(col("intersection") / col("union")).alias("similarity")
        return edges.where("a != b").groupBy(*pair_cols).agg(similarity)

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, the number of other documents it matches.

        Identical sets are counted by the size of their equivalence class, without generating pairs.
        If an id has several texts, the counts for it and its matches are upper bounds.
        """
        members = self.membership().distinct()
        sizes = materialize(
            members.groupBy("representative").count(), "jaccard-class-sizes"
        )
        edges = self.pairs().selectExpr("stack(2, a, b, b, a) AS (own, representative)")
        neighbour_sizes = join_lookup(edges, sizes, ["representative"]).select(
            "own", "count"
        )
        match_counts = sizes.withColumn("count", col("count") - 1).union(
            neighbour_sizes
        )
        totals = match_counts.groupBy("representative").agg(
            F.sum("count").alias("count")
        )
        counts = join_lookup(members, totals, ["representative"]).select(
            "doc_id", "count"
        )
        zero_counts = self._outlines.selectExpr("key.doc_id", "0L AS count")
        return (
            counts.union(zero_counts)
            .groupBy("doc_id")
            .agg(F.sum("count").alias("n_links"))
        )

    def components(self) -> DataFrame:
        """Return each row's ``key``, ``doc_id``, ``n_shingles`` and ``component_id``.

        The component id is the smallest document id in the connected component.
        """
        comparisons = self._home_visits().unionByName(
            self._visits(self._probes_of_leads())
        )
        initial_components = connected_components(_search(comparisons, self._rule))

        # Any missing edge spans two components that share its first common token, so at least one
        # endpoint is outside that token's largest component.
        cells = self._cells(
            _with_component(self._members, initial_components, "component")
        )
        by_token = cells.groupBy("token", "component").count().groupBy("token")
        largest = F.max(struct("count", "component")).component.alias("largest")
        shared_tokens = by_token.agg(largest, count("*").alias("rivals")).where(
            "rivals > 1"
        )
        cells = materialize(
            join_lookup(cells, shared_tokens, ["token"]), "jaccard-cells"
        )
        probes = self._probes(cells.where("component != largest"), cells)
        edges = _search(self._visits(probes), self._rule)

        roots = connected_components(
            edges.union(initial_components).union(self.membership())
        )
        labelled = _with_component(self._outlines, roots, "component_id")
        return labelled.selectExpr(
            "key", "key.doc_id", "size AS n_shingles", "component_id"
        )

    @staticmethod
    def _cells(members: DataFrame) -> DataFrame:
        return members.select(
            "key.doc_id", "size", "group", "component", inline("cells")
        )

    def _probes_of_leads(self) -> DataFrame:
        """Build up to two probes per member, enough to connect most members of large families.

        Each probes the lead groups of its own family and of the largest family sharing a token.
        """
        large_families = self._members.where("parts > 1")
        cells = large_families.select(
            "key.doc_id", "group", "parts", "lead", inline("cells")
        )
        largest = cells.groupBy("token").agg(
            F.max(struct("parts", "lead")).alias("largest")
        )
        members = join_lookup(cells, largest, ["token"]).groupBy(
            "doc_id", "group", "lead"
        )
        leads = members.agg(array("lead", F.max("largest")["lead"]).alias("leads"))
        return leads.withColumn("target", explode("leads")).where("group != target")

    def _probes(self, queries: DataFrame, cells: DataFrame) -> DataFrame:
        """Join the cells in ``queries`` to the matrix to find their candidate ``target`` groups."""
        size = col("size")
        remaining = col("size") - col("place")
        matrix = cells.groupBy("token", col("group").alias("target")).agg(
            F.min("size").alias("least_size"),
            F.max(remaining).alias("most_remaining"),
            when(F.min("component") == F.max("component"), F.min("component")).alias(
                "only"
            ),
        )
        min_size = greatest("least_size", size - self._rule.misses(size))
        min_overlap = self._rule.least_overlap(size, min_size)
        return queries.join(matrix, "token").where(
            (col("group") != col("target"))
            & ~col("component").eqNullSafe(col("only"))
            & (least(remaining, "most_remaining") >= min_overlap)
        )

    def _home_visits(self) -> DataFrame:
        groups = self._groups.where(F.size("members") > 1)
        return groups.selectExpr("members AS queries", "members", "`union`")

    def _visits(self, probes: DataFrame) -> DataFrame:
        """Batch probing members by source and target group, and join each batch to its target."""
        batches = probes.groupBy("group", "target").agg(
            collect_set("doc_id").alias("ids")
        )
        batches = materialize(batches, "jaccard-probes")
        groups = self._groups.withColumnRenamed("group", "key")
        sources = join_with_prefilter(groups, batches.withColumnRenamed("group", "key"))
        queries = F.filter(
            "members", lambda member: array_contains("ids", member["doc_id"])
        )
        query_batches = sources.select(
            col("target").alias("key"), queries.alias("queries")
        )
        targets = prefilter_by_key(groups, batches.selectExpr("target AS key"))
        return query_batches.join(targets, "key").select("queries", "members", "union")


def _with_component(rows: DataFrame, components: DataFrame, name: str) -> DataFrame:
    joined = join_lookup(
        rows.withColumn("node", col("key.doc_id")), components, ["node"], "left"
    )
    return joined.withColumn(name, coalesce("root", "node")).drop("root", "node")


def find_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Return the connected components of a temporary :class:`TokenGroupMatrix`."""
    spark = docs.sparkSession
    return materialize_and_clean_up(
        spark, "near-copies", lambda: TokenGroupMatrix(docs, **settings).components()
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep the document with the smallest id in each component from :func:`find_near_duplicates`.

    Unmatched documents are all kept, but rows with the same id and text are deduplicated.
    """
    components = find_near_duplicates(docs, **settings)
    return filter_by_decisions(
        docs, components.selectExpr("key", "doc_id <=> component_id AS kept")
    )
