"""Window functions and as-of (point-in-time) joins over time-ordered logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from laplake.functions.clock import to_tick
from laplake.functions.columns import div
from laplake.operators.frames import union_by_name, with_constants
from laplake.operators.latest import get_latest_records
from laplake.operators.repeats import has_hot_duplicates
from laplake.operators.timeline import SLICE
from laplake.operators.windows import (
    RunningAggregate,
    previous_non_null,
    with_blockwise_windows,
)


def with_log_windows(
    log_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str] = ("ts", "seq"),
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add window aggregates per key in timestamp order, parallelised by time slice."""
    return with_blockwise_windows(
        log_df, keys, order_cols, div(to_tick(order_cols[0]), SLICE), **aggregates
    )


def join_asof(
    df: DataFrame,
    time_col: str,
    log_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` from the latest log entry (by ``ts``, ``seq``) at or before ``time_col``.

    The lookback is unbounded, and all values come from the same entry, including nulls. The columns
    are null if no entry matches or ``time_col`` is null. Both inputs are unioned and processed by
    time slice, which avoids join fan-out and spreads a hot key across tasks.
    """
    entries = log_df.select(
        *keys,
        col("ts").alias("_at"),
        col("seq").alias("_seq"),
        struct(*columns).alias("_entry"),
    )
    if has_hot_duplicates(entries, [*keys, "_at"]):
        entries = get_latest_records(
            entries, [*keys, "_at"], ["_seq", "_entry"], by="_seq"
        )
    combined = union_by_name(
        [
            with_constants(entries, _is_row=False),
            with_constants(df.withColumn("_at", col(time_col)), _is_row=True),
        ]
    )
    filled = with_log_windows(
        combined, keys, ["_at", "_is_row", "_seq"], _found=previous_non_null("_entry")
    )
    return filled.where("_is_row").select(*df.columns, "_found.*")
