"""Lap-by-lap running order and overtake detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lag,
    least,
    sequence,
    struct,
    when,
)

from laplake.functions.clock import SECOND, to_tick
from laplake.functions.columns import div
from laplake.keys import CAR, LAP_KEY
from laplake.operators.windows import (
    RunningAggregate,
    previous_non_null,
    row_number,
    running_min,
    with_blockwise_windows,
)
from laplake.sources.feeds import Feeds
from laplake.sources.views import (
    current_laps_by_car,
    filter_by_sessions,
    filter_by_session_type,
    visits_pits,
)
from laplake.storage.scratch import materialize

_SESSION_LAP_KEY = ["session_ref", "lap_number"]
_ORDER_BLOCK_MICROS = 5 * SECOND
_POSITIONS_PER_BUCKET = 8


def apply_running_order_window(
    laps: DataFrame, *tick_cols: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add window aggregates per session and lap, ordered by ``tick_cols`` and then car number."""
    block = div(tick_cols[0], _ORDER_BLOCK_MICROS)
    return with_blockwise_windows(
        laps, _SESSION_LAP_KEY, [*tick_cols, "driver_number"], block, **aggregates
    )


def _select_finished_laps(laps: DataFrame, *columns: str) -> DataFrame:
    finished_laps = current_laps_by_car(laps, "lap_end", *columns).dropna(
        subset="lap_end"
    )
    return finished_laps.select(
        *LAP_KEY, *columns, to_tick("lap_end").alias("end_tick")
    )


def _previous_lap_value(column: str) -> Column:
    lap_window = Window.partitionBy(*CAR).orderBy("lap_number")
    is_consecutive = lag("lap_number").over(lap_window) + 1 == col("lap_number")
    return when(is_consecutive, lag(column).over(lap_window))


def build_lap_chart(laps: DataFrame) -> DataFrame:
    """Compute the running position, gaps in microseconds and places gained per finished lap."""
    running_order = apply_running_order_window(
        _select_finished_laps(laps),
        "end_tick",
        place=row_number(),
        leader=running_min("end_tick"),
        ahead=previous_non_null("end_tick"),
    )
    return running_order.select(
        *LAP_KEY,
        col("place").cast("int").alias("running_position"),
        (col("end_tick") - col("leader")).alias("gap_to_leader"),
        (col("end_tick") - col("ahead")).alias("gap_to_ahead"),
        (_previous_lap_value("place") - col("place"))
        .cast("int")
        .alias("places_gained"),
    )


def find_overtakes(laps: DataFrame) -> DataFrame:
    """Find pairs of cars whose order at the line strictly reverses between consecutive laps.

    Uses a bucketed range join on the interval between each car's old and new position. Two cars can
    only swap if one interval starts within the other, and the total interval length is at most
    twice the number of overtakes, so the join cost scales with output size rather than field size.
    """
    lap_ticks = _select_finished_laps(laps, "pit_in", "pit_out").select(
        *LAP_KEY,
        _previous_lap_value("end_tick").alias("start_tick"),
        "end_tick",
        visits_pits().alias("in_pits"),
    )
    # Each ordering uses the other as its tie-breaker, so equal times never count as a swap.
    lap_ticks = apply_running_order_window(
        lap_ticks.dropna(), "start_tick", "end_tick", old=row_number()
    )
    lap_ticks = apply_running_order_window(
        lap_ticks, "end_tick", "start_tick", new=row_number()
    )
    interval_bounds = {"top": least("old", "new"), "bottom": greatest("old", "new")}
    intervals = materialize(
        lap_ticks.drop("start_tick", "end_tick").withColumns(interval_bounds), "sweeps"
    )

    car_struct = struct("driver_number", "in_pits", "old", "new", "top")
    first_bucket = div("top", _POSITIONS_PER_BUCKET)
    last_bucket = div("bottom", _POSITIONS_PER_BUCKET)
    position_changes = intervals.where(col("old") != col("new")).select(
        *_SESSION_LAP_KEY,
        explode(sequence(first_bucket, last_bucket)).alias("bucket"),
        car_struct.alias("a"),
    )
    candidates = intervals.select(
        *_SESSION_LAP_KEY, first_bucket.alias("bucket"), car_struct.alias("b")
    )
    a, b = col("a"), col("b")
    a_starts_first = (a.top < b.top) | ((a.top == b.top) & (a.old < b.old))
    swaps = position_changes.join(candidates, [*_SESSION_LAP_KEY, "bucket"]).where(
        a_starts_first & ((a.old < b.old) != (a.new < b.new))
    )
    a_overtakes = a.new < b.new
    return swaps.select(
        *_SESSION_LAP_KEY,
        when(a_overtakes, a.driver_number)
        .otherwise(b.driver_number)
        .alias("passing_number"),
        when(a_overtakes, b.driver_number)
        .otherwise(a.driver_number)
        .alias("passed_number"),
        (a.in_pits | b.in_pits).alias("in_pits"),
    )


def race_lap_chart(spark: SparkSession, source: str) -> DataFrame:
    """Return the lap-by-lap running order of every race and sprint."""
    feeds = Feeds(spark, source)
    return build_lap_chart(
        filter_by_sessions(feeds.laps, filter_by_session_type(feeds.sessions, "R", "S"))
    )


def position_swaps(spark: SparkSession, source: str) -> DataFrame:
    """Return overtakes per lap in every race and sprint, marking those involving a pit stop."""
    feeds = Feeds(spark, source)
    return find_overtakes(
        filter_by_sessions(feeds.laps, filter_by_session_type(feeds.sessions, "R", "S"))
    )
