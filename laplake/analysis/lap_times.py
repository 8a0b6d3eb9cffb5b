"""Best laps, best sectors and race pace. All times are in microseconds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    lag,
    median,
    stddev_samp,
    struct,
    when,
)

from laplake.functions.clock import MILLISECOND
from laplake.keys import CAR
from laplake.operators.joins import join_lookup
from laplake.operators.windows import (
    RunningAggregate,
    rank,
    running_min,
    with_blockwise_windows,
)
from laplake.sources.feeds import Feeds
from laplake.sources.views import (
    current_laps,
    current_laps_by_car,
    is_timed,
    filter_by_sessions,
    filter_by_session_type,
    visits_pits,
    with_circuit,
)

# A lap is representative if its time is at most this percentage of the best comparable lap time.
REPRESENTATIVE_PERCENT = 107

_RANK_BLOCK_MICROS = 50 * MILLISECOND


def rank_in_session(
    df: DataFrame, time_col: str, rank_col: str, **extra_aggregates: RunningAggregate
) -> DataFrame:
    """Rank rows per session by ascending ``time_col``. Ties share a rank; nulls are unranked."""
    block = floor(col(time_col) / _RANK_BLOCK_MICROS)
    ranked = with_blockwise_windows(
        df, ["session_ref"], [time_col], block, **{rank_col: rank()}, **extra_aggregates
    )
    return ranked.withColumn(rank_col, col(rank_col).cast("int"))


def min_positive_time(column: str) -> Column:
    """Return an aggregate expression for the minimum positive time in a group."""
    return F.min(when(col(column) > 0, col(column)))


def filter_representative_laps(laps: DataFrame, *group_cols: str) -> DataFrame:
    """Keep timed flying laps within the threshold of the best lap per car and ``group_cols``."""
    flying_laps = laps.where(is_timed() & (col("lap_number") > 1) & ~visits_pits())
    lap_time = col("lap_time").cast("decimal(20,0)")
    best_time = F.min(lap_time).over(Window.partitionBy(*CAR, *group_cols))
    marked = flying_laps.withColumn(
        "is_close", lap_time * 100 <= best_time * REPRESENTATIVE_PERCENT
    )
    return marked.where("is_close").drop("is_close")


def rank_best_laps(laps: DataFrame) -> DataFrame:
    """Return each car's best current lap (earliest on ties) with its session rank and gap."""
    best_laps = (
        current_laps(laps, "lap_time", "compound")
        .where(is_timed())
        .groupBy(*CAR)
        .agg(F.min(struct("lap_time", "lap_number", "compound")).alias("best"))
        .select(*CAR, "best.lap_number", "best.lap_time", "best.compound")
    )
    ranked = rank_in_session(
        best_laps, "lap_time", "session_rank", fastest=running_min("lap_time")
    )
    return ranked.withColumn("gap_to_best", col("lap_time") - col("fastest")).drop(
        "fastest"
    )


def compute_theoretical_best_laps(laps: DataFrame) -> DataFrame:
    """Sum the best sector times into a theoretical best lap for each car and each session."""
    sector_cols = {
        f"best_sector{sector}": f"sector{sector}_time" for sector in (1, 2, 3)
    }
    time_cols = {**sector_cols, "best_lap": "lap_time"}
    car_bests = (
        current_laps(laps, *time_cols.values())
        .groupBy(*CAR)
        .agg(
            *[
                min_positive_time(column).alias(name)
                for name, column in time_cols.items()
            ]
        )
        .withColumn("ideal_lap", sum(map(col, sector_cols)))
        .withColumn("unused_time", col("best_lap") - col("ideal_lap"))
    )
    session_bests = car_bests.groupBy("session_ref").agg(
        sum(map(F.min, sector_cols)).alias("session_ideal")
    )
    return join_lookup(car_bests, session_bests, ["session_ref"])


def compute_pace_stats(laps: DataFrame) -> DataFrame:
    """Compute each car's lap-time statistics over representative laps, ranked by median."""
    representative_laps = filter_representative_laps(
        current_laps_by_car(laps, "lap_time", "pit_in", "pit_out")
    )
    pace_stats = representative_laps.groupBy(*CAR).agg(
        count("*").alias("lap_count"),
        median("lap_time").alias("median_time"),
        avg("lap_time").alias("mean_time"),
        stddev_samp("lap_time").alias("stddev_time"),
    )
    return rank_in_session(pace_stats, "median_time", "pace_rank")


def compute_circuit_records(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute the best lap time in ``sessions`` per series, circuit and year.

    Each row includes the change from the previous year with data.
    """
    by_session = (
        current_laps(filter_by_sessions(laps, sessions), "lap_time")
        .where(is_timed())
        .groupBy("session_ref")
        .agg(F.min("lap_time").alias("best_time"), count("*").alias("lap_count"))
    )
    by_year = (
        with_circuit(by_session, sessions, "series_id", "year")
        .groupBy("series_id", "circuit", "year")
        .agg(
            F.min("best_time").alias("best_time"), F.sum("lap_count").alias("lap_count")
        )
    )
    year_window = Window.partitionBy("series_id", "circuit").orderBy("year")
    return by_year.withColumns(
        {
            "previous_year": lag("year").over(year_window),
            "time_change": col("best_time") - lag("best_time").over(year_window),
        }
    )


def fastest_laps(spark: SparkSession, source: str) -> DataFrame:
    """Rank the drivers in every session by their best lap."""
    return rank_best_laps(Feeds(spark, source).laps)


def ideal_laps(spark: SparkSession, source: str) -> DataFrame:
    """Return each driver's theoretical best lap and its gap to their actual best lap."""
    return compute_theoretical_best_laps(Feeds(spark, source).laps)


def race_pace(spark: SparkSession, source: str) -> DataFrame:
    """Return each driver's pace and consistency in every race and sprint."""
    feeds = Feeds(spark, source)
    return compute_pace_stats(
        filter_by_sessions(feeds.laps, filter_by_session_type(feeds.sessions, "R", "S"))
    )


def circuit_year_on_year(spark: SparkSession, source: str) -> DataFrame:
    """Return the year-on-year change in the best qualifying lap at each circuit."""
    feeds = Feeds(spark, source)
    return compute_circuit_records(
        feeds.laps, filter_by_session_type(feeds.sessions, "Q")
    )
