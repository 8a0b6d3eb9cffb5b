"""Detect laps whose boundaries or times would segment telemetry incorrectly."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lag,
    lit,
    struct,
    when,
)

from laplake.functions.clock import MILLISECOND, micros_between
from laplake.keys import CAR, LAP_KEY
from laplake.sources.feeds import Feeds
from laplake.sources.views import current_laps_by_car

TIME_TOLERANCE = 100 * MILLISECOND


def _problem_struct(
    name: str, condition: Column, amount: Column | None = None
) -> Column:
    magnitude = F.abs(lit(amount).cast("bigint"))
    return when(
        condition, struct(lit(name).alias("problem"), magnitude.alias("amount"))
    )


def find_lap_problems(laps: DataFrame) -> DataFrame:
    """Return one row per current lap and ``problem``, with any ``amount`` in microseconds."""
    window = Window.partitionBy(*CAR).orderBy("lap_number")
    is_consecutive = (lag("lap_number").over(window) + 1).eqNullSafe(col("lap_number"))
    lap_metrics = current_laps_by_car(
        laps, "lap_time", "lap_start", "lap_end"
    ).withColumns(
        {
            "follows": is_consecutive,
            "span": micros_between("lap_start", "lap_end"),
            "pause": when(
                is_consecutive, micros_between(lag("lap_end").over(window), "lap_start")
            ),
        }
    )
    duration, gap = col("span"), col("pause")
    time_error = col("lap_time") - duration
    problems = array(
        _problem_struct("missing_bound", duration.isNull()),
        _problem_struct("missing_previous", (col("lap_number") > 1) & ~col("follows")),
        _problem_struct("backwards", duration < 0, duration),
        _problem_struct(
            "time_mismatch", F.abs(time_error) > TIME_TOLERANCE, time_error
        ),
        _problem_struct("overlap", gap < 0, gap),
        _problem_struct("gap", gap > 0, gap),
    )
    return lap_metrics.select(*LAP_KEY, inline(array_compact(problems)))


def lap_continuity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report missing laps or bounds, negative durations, time mismatches, overlaps and gaps."""
    return find_lap_problems(Feeds(spark, source).laps)
