"""Size-based partitioning, broadcasting and scan pruning. None of these affect query results."""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, lit
from pyspark.sql.types import IntegralType

MAX_BROADCAST_ROWS = 200_000
# A larger broadcast is worthwhile if it keeps columns out of a sort or shuffle of all samples.
MAX_SAMPLE_LOOKUP_ROWS = 1_000_000
_MAX_LISTED_KEYS = 5_000
_MAX_RANGES = 24

# Samples expand to about 20 times their on-disk size when sorted or hashed.
BYTES_PER_TASK = 4 * 2**20
_TASK_SIZE_FACTOR = 8
# Beyond this many partitions, Spark by default sorts a shuffle's output in memory, and may spill.
_UNSORTED_PARTITIONS = 200
_MAX_PASSES = 4
_UNKNOWN_BYTES = 2**63 - 1


def input_bytes(rows: DataFrame) -> int:
    """Return Spark's estimate of the total input size of ``rows``, in bytes."""
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(inputs.apply(n).stats().sizeInBytes())) for n in range(inputs.size())
    )


def is_small(rows: DataFrame, growth_factor: int = 1) -> bool:
    """Return whether the total input size of ``rows`` is within Spark's broadcast threshold.

    A single task can sort such an input, so skew handling would cost more than it saves. Always
    false when ``spark.sql.autoBroadcastJoinThreshold`` is -1. ``growth_factor`` is how much the
    data is expected to expand.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return input_bytes(rows) * growth_factor <= threshold


def max_shuffle_partitions(rows: DataFrame) -> int:
    """Return the Spark session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(rows: DataFrame) -> int:
    """Estimate a partition count for ``rows`` that bounds the input size per partition.

    Within a fixed factor, partitions shrink to use all cores or grow to keep the shuffle cheap.
    """
    size = input_bytes(rows)
    if size >= _UNKNOWN_BYTES:
        return max_shuffle_partitions(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = size / BYTES_PER_TASK
    preferred = max(
        cores, min(num_tasks, max(_UNSORTED_PARTITIONS, max_shuffle_partitions(rows)))
    )
    return math.ceil(
        max(
            1,
            num_tasks / _TASK_SIZE_FACTOR,
            min(preferred, num_tasks * _TASK_SIZE_FACTOR),
        )
    )


def plan_shuffle_passes(rows: DataFrame) -> tuple[int, int]:
    """Return the number of shuffle passes, and partitions per pass, to sort ``rows`` in memory.

    Partitions stay within twice ``BYTES_PER_TASK``. If that requires more partitions than a shuffle
    can write without spilling, they are split across a few passes over the input.
    """
    size = input_bytes(rows)
    max_per_pass = max(_UNSORTED_PARTITIONS, max_shuffle_partitions(rows))
    min_partitions = (
        0 if size >= _UNKNOWN_BYTES else math.ceil(size / (2 * BYTES_PER_TASK))
    )
    if max_per_pass < min_partitions <= max_per_pass * _MAX_PASSES:
        return math.ceil(min_partitions / max_per_pass), max_per_pass
    return 1, max(
        max_shuffle_partitions(rows), estimate_partitions(rows), min_partitions
    )


def repartition_by_size(
    rows: DataFrame, *keys: str, sized_as: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys`` for a step that holds a whole partition in memory.

    By default, Spark never exceeds the configured partition count and coalesces partitions by
    compressed size. Pass ``sized_as`` to estimate from one input when the others only filter it.
    """
    source = rows if sized_as is None else sized_as
    if is_small(source):
        return rows.repartition(*keys)
    return rows.repartition(estimate_partitions(source), *keys)


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of up to ``max_rows``; otherwise defer to Spark."""
    if is_small(rows) or rows.limit(max_rows + 1).count() > max_rows:
        return rows
    return broadcast(rows)


def _collect_literals(rows: DataFrame, limit: int) -> list[Column]:
    """Collect up to ``limit`` values of a single-column DataFrame as literals.

    Values are collected as strings to avoid time zone conversion.
    """
    (field,) = rows.schema
    string_rows = rows.select(col(field.name).cast("string")).take(limit)
    return [lit(value).cast(field.dataType) for (value,) in string_rows]


def _build_bounds_filter(
    column: str, rows: DataFrame, low_col: str, high_col: str
) -> Column:
    bounds = rows.agg(array(F.min(low_col), F.max(high_col)).alias("bounds"))
    return col(column).between(*_collect_literals(bounds.select(explode("bounds")), 2))


def _build_range_filter(column: str, intervals: list[tuple[int, int]]) -> Column:
    """Build a filter that covers sorted intervals with a few ranges, excluding the widest gaps."""
    gaps = sorted(
        range(1, len(intervals)), key=lambda i: intervals[i - 1][1] - intervals[i][0]
    )
    splits = [0, *sorted(gaps[: _MAX_RANGES - 1]), len(intervals)]
    bounds = [
        (intervals[first][0], intervals[end - 1][1]) for first, end in pairwise(splits)
    ]
    predicates = [
        f"`{column}` >= {low} AND `{column}` <= {high}" for low, high in bounds
    ]
    return expr(" OR ".join(predicates))


def build_pushdown_filter(column: str, rows: DataFrame) -> Column:
    """Build a bounded-size predicate matching all ``column`` values in ``rows`` and few others.

    Integer columns get range predicates, which skip Parquet pages. Up to ``_MAX_LISTED_KEYS``
    distinct values also get an ``IN`` list, which prunes partitions and row groups and filters out
    all remaining non-matching rows.
    """
    if not isinstance(rows.schema[column].dataType, IntegralType):
        return _build_bounds_filter(column, rows, column, column)
    values = rows.select(column).dropna()
    distinct_values = sorted(
        value for (value,) in values.distinct().take(_MAX_LISTED_KEYS + 1)
    )
    if not distinct_values:
        return lit(False)
    if len(distinct_values) <= _MAX_LISTED_KEYS:
        in_filter = expr(f"`{column}` IN ({', '.join(map(str, distinct_values))})")
        return in_filter & _build_range_filter(
            column, [(value, value) for value in distinct_values]
        )
    low, high = values.agg(F.min(column), F.max(column)).first()
    buckets = values.groupBy(
        expr(f"`{column}` DIV {(high - low) // _MAX_LISTED_KEYS + 1}")
    )
    buckets = buckets.agg(F.min(column), F.max(column)).collect()
    return _build_range_filter(column, sorted(bucket[1:] for bucket in buckets))


def prune_scan(table: DataFrame, lookup_keys: DataFrame, *columns: str) -> DataFrame:
    """Add pushdown filters so a large scan skips data that cannot match ``lookup_keys``.

    Each of ``columns`` gets a filter simple enough to check against Parquet statistics.
    Non-matching rows may still pass, so this reduces I/O but does not replace a join.
    """
    if not is_small(table):
        for column in columns:
            table = table.where(build_pushdown_filter(column, lookup_keys))
    return table


def prune_scan_to_spans(
    table: DataFrame, column: str, spans: DataFrame, low_col: str, high_col: str
) -> DataFrame:
    """Like :func:`prune_scan`, for a column that must fall within one of the ``spans``."""
    return (
        table
        if is_small(table)
        else table.where(_build_bounds_filter(column, spans, low_col, high_col))
    )
