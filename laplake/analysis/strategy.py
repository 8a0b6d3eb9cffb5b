"""Tyre stints, pit stops and undercuts. All times are in microseconds."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lead, min_by, struct, when

from laplake.analysis.lap_times import rank_in_session
from laplake.analysis.running_order import apply_running_order_window
from laplake.functions.clock import micros_between, to_tick
from laplake.functions.columns import count_if
from laplake.keys import CAR, LAP_KEY
from laplake.operators.windows import previous_non_null
from laplake.sources.feeds import Feeds
from laplake.sources.views import (
    current_laps_by_car,
    has_compound,
    is_timed,
    filter_by_sessions,
    filter_by_session_type,
    visits_pits,
)

# A stop counts as an undercut if the car ahead pits within this many laps after it.
UNDERCUT_LAPS = 3


def _car_lap_window() -> WindowSpec:
    return Window.partitionBy(*CAR).orderBy("lap_number")


def split_stints(laps: DataFrame) -> DataFrame:
    """Split each car's laps into stints at pit visits, with compound and mean flying-lap time."""
    is_stint_start = (
        lag("lap_number").over(_car_lap_window()).isNull()
        | lag("pit_in").over(_car_lap_window()).isNotNull()
        | col("pit_out").isNotNull()
    )
    return (
        current_laps_by_car(laps, "lap_time", "pit_in", "pit_out", "compound")
        .withColumn("begins", is_stint_start)
        .withColumn(
            "stint_number", count_if("begins").over(_car_lap_window()).cast("int")
        )
        .groupBy(*CAR, "stint_number")
        .agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            count("*").alias("lap_count"),
            min_by("compound", when(has_compound(), col("lap_number"))).alias(
                "compound"
            ),
            avg(when(is_timed() & ~visits_pits(), col("lap_time"))).alias("mean_time"),
        )
    )


def list_pit_stops(laps: DataFrame) -> DataFrame:
    """Return one row per in-lap, with its pit-lane time, session rank and tyre compounds."""
    has_out_lap = lead("lap_number").over(_car_lap_window()) - 1 == col("lap_number")
    lane_time = micros_between("pit_in", lead("pit_out").over(_car_lap_window()))
    stops = current_laps_by_car(laps, "pit_in", "pit_out", "compound").select(
        *LAP_KEY,
        count("pit_in").over(_car_lap_window()).cast("int").alias("stop_number"),
        "pit_in",
        when(has_out_lap & (lane_time > 0), lane_time).alias("lane_time"),
        col("compound").alias("compound_before"),
        when(has_out_lap, lead("compound").over(_car_lap_window())).alias(
            "compound_after"
        ),
    )
    return rank_in_session(
        stops.where(col("pit_in").isNotNull()), "lane_time", "session_rank"
    )


def evaluate_undercuts(laps: DataFrame) -> DataFrame:
    """Find stops made shortly before the car directly ahead pits, and whether they succeeded.

    The gap to the rival is measured on the lap before the stop and the lap after the rival's stop.
    """
    lap_number = col("lap_number")
    reverse_lap_window = Window.partitionBy(*CAR).orderBy(lap_number.desc())
    next_stop = F.min(when(col("pit_in").isNotNull(), lap_number)).over(
        reverse_lap_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    lap_ends = current_laps_by_car(laps, "lap_end", "pit_in").select(
        *LAP_KEY, to_tick("lap_end").alias("end_tick"), next_stop.alias("next_stop")
    )
    car_ahead = previous_non_null(struct("driver_number", "end_tick", "next_stop"))
    running_order = apply_running_order_window(lap_ends, "end_tick", rival=car_ahead)
    stop_lap = col("next_stop")
    rival = col("rival")
    attempts = running_order.where(
        (stop_lap - 1 == lap_number)
        & (rival.next_stop - stop_lap).between(1, UNDERCUT_LAPS)
    ).select(
        *CAR,
        stop_lap.alias("lap_number"),
        rival.driver_number.alias("rival_number"),
        rival.next_stop.alias("rival_lap"),
        (col("end_tick") - rival.end_tick).alias("gap_before"),
    )

    next_lap_ends = lap_ends.select(
        *CAR, (lap_number - 1).alias("rival_lap"), "end_tick"
    )
    rival_next_lap_ends = next_lap_ends.withColumnsRenamed(
        {"driver_number": "rival_number", "end_tick": "rival_tick"}
    )
    gap_after = col("end_tick") - col("rival_tick")
    return (
        attempts.join(next_lap_ends, [*CAR, "rival_lap"], "left")
        .join(rival_next_lap_ends, ["session_ref", "rival_number", "rival_lap"], "left")
        .select(
            *attempts.columns,
            gap_after.alias("gap_after"),
            (gap_after < 0).alias("succeeded"),
        )
    )


def tyre_stints(spark: SparkSession, source: str) -> DataFrame:
    """Return each driver's stints between pit stops in every session."""
    return split_stints(Feeds(spark, source).laps)


def pit_stops(spark: SparkSession, source: str) -> DataFrame:
    """Return all pit stops in every race and sprint."""
    feeds = Feeds(spark, source)
    return list_pit_stops(
        filter_by_sessions(feeds.laps, filter_by_session_type(feeds.sessions, "R", "S"))
    )


def undercut_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Return all undercut attempts in every race, with their outcomes."""
    feeds = Feeds(spark, source)
    return evaluate_undercuts(
        filter_by_sessions(feeds.laps, filter_by_session_type(feeds.sessions, "R"))
    )
