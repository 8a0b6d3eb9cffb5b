"""Ordered window functions over groups too large for one task.

A standard window sorts a whole group in one task. :func:`with_blockwise_windows` splits each group
into consecutive *blocks* in sort order, aggregates each block to one summary row, and runs a prefix
scan over the summaries to compute each block's *carry* from the preceding blocks. The blocks are
then evaluated independently, giving exactly the same result as a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    last,
    least,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from laplake.functions.columns import ColumnOrName, as_column
from laplake.operators.joins import join_lookup
from laplake.operators.sizing import is_small
from laplake.storage.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A window function decomposed into three phases.

    ``summarise`` aggregates a block, given its sort key. ``combine`` merges the summaries of
    preceding blocks into a carry, which is null for the first block. ``finish`` computes a row's
    value from the carry and the window over the row's own block.
    """

    summarise: Callable[[Column], Column]
    combine: Callable[[Column], Column]
    finish: Callable[[Column, WindowSpec], Column]


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _ranking_aggregate(rank_fn: Callable[[], Column]) -> RunningAggregate:
    return RunningAggregate(
        summarise=lambda order: count("*"),
        combine=F.sum,
        finish=lambda carry, block: zeroifnull(carry)
        + rank_fn().over(block).cast("bigint"),
    )


def row_number() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within each group."""
    return _ranking_aggregate(F.row_number)


def rank() -> RunningAggregate:
    """Return an aggregate for the 1-based rank within each group, with gaps after ties."""
    return _ranking_aggregate(F.rank)


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the sum of ``value`` through the current row, or 0 if all null."""
    return RunningAggregate(
        summarise=lambda order: F.sum(value),
        combine=F.sum,
        finish=lambda carry, block: (
            zeroifnull(carry)
            + zeroifnull(F.sum(value).over(_cumulative_window(block, 0)))
        ),
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the minimum ``value`` through the current row."""
    return RunningAggregate(
        summarise=lambda order: F.min(value),
        combine=F.min,
        finish=lambda carry, block: least(
            carry, F.min(value).over(_cumulative_window(block, 0))
        ),
    )


def previous_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the last non-null ``value`` before the current row."""
    value = as_column(value)
    return RunningAggregate(
        summarise=lambda order: max_by(value, when(value.isNotNull(), order)),
        combine=lambda summary: last(summary, ignorenulls=True),
        finish=lambda carry, block: coalesce(
            last(value, ignorenulls=True).over(_cumulative_window(block, -1)), carry
        ),
    )


def _with_block_carry(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry_aggs: dict[str, RunningAggregate],
) -> DataFrame:
    """Add one column per entry in ``carry_aggs``, holding the carry from the preceding blocks."""
    block_key = [*keys, "_block"]
    summaries = (
        rows.where(col("_block").isNotNull())
        .groupBy(*block_key)
        .agg(
            *[
                agg.summarise(struct(*order)).alias(name)
                for name, agg in carry_aggs.items()
            ]
        )
    )
    preceding = _cumulative_window(Window.partitionBy(*keys).orderBy("_block"), -1)
    carries = summaries.select(
        *block_key,
        *[
            agg.combine(col(name)).over(preceding).alias(name)
            for name, agg in carry_aggs.items()
        ],
    )
    return rows.join(
        carries.dropna(how="all", subset=list(carry_aggs)), block_key, "left"
    )


def with_blockwise_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    rescan: bool = False,
    **outputs: RunningAggregate,
) -> DataFrame:
    """Add window function columns, partitioned by non-null ``keys`` in ascending ``order``.

    ``block`` must be non-decreasing in sort order, e.g. the first order column divided by a
    constant. Rows with a null block are excluded from the window and get nulls. Small inputs are
    not split. Large inputs are read twice, so they are materialized first; set ``rescan`` to skip
    this when the input is cheap to recompute.
    """
    carry_aggs = {f"_before_{name}": agg for name, agg in outputs.items()}
    if not (rescan or is_small(rows)):
        rows = materialize(rows, "window-input")
    if is_small(rows):
        null_carries = dict.fromkeys(carry_aggs, lit(None))
        blocks = rows.withColumns(
            {"_block": when(block.isNotNull(), 0), **null_carries}
        )
    else:
        blocks = _with_block_carry(
            rows.withColumn("_block", block), keys, order, carry_aggs
        )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    has_block = col("_block").isNotNull()
    values = [
        when(has_block, agg.finish(col(f"_before_{name}"), block_window)).alias(name)
        for name, agg in outputs.items()
    ]
    return blocks.select(
        *[f"`{name}`" for name in rows.drop(*outputs).columns], *values
    )


def rank_by_score(
    rows: DataFrame, keys: Sequence[str], scores: Sequence[str], rank_col: str
) -> DataFrame:
    """Rank the rows in each group by descending ``scores``, optimised for data with many ties.

    Only the distinct scores of a group are sorted, along with their counts.
    """
    preceding = _cumulative_window(
        Window.partitionBy(*keys).orderBy(*map(desc, scores)), -1
    )
    rank_expr = (zeroifnull(F.sum("count").over(preceding)) + 1).cast("int")
    ranks = (
        rows.groupBy(*keys, *scores)
        .count()
        .select(*keys, *scores, rank_expr.alias(rank_col))
    )
    return join_lookup(rows, ranks, [*keys, *scores])
