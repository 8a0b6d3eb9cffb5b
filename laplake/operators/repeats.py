"""Handling of duplicate feed rows, which match on ``session_ref``, ``seq`` and all other columns.

Duplicates are usually rare and need no dedicated shuffle. However, a stuck source can emit one row
often enough to overload the task that receives it. Jobs that sort a feed probe for this skew and,
if it is found, reduce the duplicates map-side first. The probe affects only the query plan, never
the result.
"""

from collections.abc import Sequence
from functools import lru_cache
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    shiftright,
)

from laplake.operators.sizing import input_bytes, is_small, max_shuffle_partitions

HOT_REPEATS = 1_000_000
_PROBED_REPEATS = 20
_COPIES_PER_CHUNK = 10_000


@lru_cache(maxsize=64)
def _get_probe_cache_entry(*identity) -> tuple[Lock, list[bool]]:
    """Return the lock that guards a probe and the list that caches its result."""
    return Lock(), []


def _probe(feed: DataFrame, keys: Sequence[str]) -> bool:
    sample = feed.sample(fraction=min(1.0, _PROBED_REPEATS / HOT_REPEATS), seed=0)
    return (
        not sample.groupBy(*keys)
        .count()
        .where(col("count") >= _PROBED_REPEATS)
        .isEmpty()
    )


def has_hot_duplicates(
    feed: DataFrame, keys: Sequence[str] = ("session_ref", "seq")
) -> bool:
    """Estimate from a small sample whether ``HOT_REPEATS`` or more rows share the same ``keys``.

    The probe reads only the key columns, and its result is cached per query plan and input size.
    """
    if is_small(feed):
        return False
    lock, cached = _get_probe_cache_entry(
        feed.semanticHash(), input_bytes(feed), HOT_REPEATS, *keys
    )
    with lock:
        if not cached:
            cached.append(_probe(feed, keys))
    return cached[0]


def drop_hot_duplicates(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed only if it has hot duplicates, for jobs that ignore duplicates anyway."""
    return feed.distinct() if has_hot_duplicates(feed) else feed


def collapse_duplicates(rows: DataFrame, count_col: str) -> DataFrame:
    """Return the distinct rows, with the number of occurrences of each in ``count_col``."""
    return rows.groupBy(*[f"`{name}`" for name in rows.columns]).agg(
        count("*").alias(count_col)
    )


def expand_duplicates(rows: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Reverse :func:`collapse_duplicates`, distributing heavily duplicated rows across tasks.

    On input, ``index_col`` is the running total of ``count_col``. On output, it is the 0-based
    index of each copy.
    """
    start = col("_chunk")
    last = col(index_col) - 1
    starts = sequence(col(index_col) - col(count_col), last, lit(_COPIES_PER_CHUNK))
    chunks = rows.withColumn("_chunk", explode(starts)).repartition(
        max_shuffle_partitions(rows)
    )
    indices = sequence(start, least(start + (_COPIES_PER_CHUNK - 1), last))
    return chunks.withColumn(index_col, explode(indices)).drop("_chunk", count_col)


def compute_partial_counts(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute partial ``row_count`` and ``distinct_rows`` values, to be summed by ``keys``.

    Each range of 64 ``seq`` values is aggregated into one bitmask before the shuffle, which moves
    far less data than a distinct count would. ``keys`` must include ``session_ref``.
    """
    bit_position = col("seq").bitwiseAND(63).cast("int")
    bit = call_function("shiftleft", lit(1).cast("bigint"), bit_position)
    partial_counts = feed.groupBy(*keys, shiftright("seq", 6)).agg(
        count("*").alias("row_count"), bit_count(bit_or(bit)).alias("distinct_rows")
    )
    return partial_counts.select(*keys, "row_count", "distinct_rows")
