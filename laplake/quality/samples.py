"""Detect dropouts and sensor faults in the sample feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat_ws, lag, lead, lit, nullif, when

from laplake.functions.clock import SECOND
from laplake.keys import CAR
from laplake.operators.frames import union_by_name
from laplake.operators.timeline import car_slot_window, is_original, latest_samples
from laplake.sources.feeds import Feeds
from laplake.sources.schemas import table_name
from laplake.sources.views import FULL_THROTTLE, MAX_GEAR, MAX_RPM, MAX_SPEED
from laplake.storage.scratch import scratch_folder

MAX_SAMPLE_GAP = 3 * SECOND

# Maximum valid value for each channel. The minimum is always 0.
SENSOR_LIMITS = {
    "speed": MAX_SPEED,
    "rpm": MAX_RPM,
    "gear": MAX_GEAR,
    "throttle": FULL_THROTTLE,
}


def find_dropouts(samples: DataFrame, max_gap: int = MAX_SAMPLE_GAP) -> DataFrame:
    """Find gaps longer than ``max_gap`` between consecutive samples of each car.

    Only samples at a gap boundary are shuffled by car to pair each gap's start with its end.
    """
    tick = col("tick")
    slot_window = car_slot_window()
    near_previous = (tick - lag("tick").over(slot_window) <= max_gap).eqNullSafe(True)
    near_next = (lead("tick").over(slot_window) - tick <= max_gap).eqNullSafe(True)
    boundaries = (
        latest_samples(samples, [], margin=max_gap)
        .withColumns({"resumes": ~near_previous, "falls_silent": ~near_next})
        .where(is_original() & (col("resumes") | col("falls_silent")))
    )
    car_window = Window.partitionBy(*CAR).orderBy("tick")
    gaps = boundaries.select(
        *CAR,
        "falls_silent",
        col("ts").alias("gap_start"),
        lead("ts").over(car_window).alias("gap_end"),
        (lead("tick").over(car_window) - tick).alias("duration"),
    )
    return gaps.where(col("falls_silent") & col("gap_end").isNotNull()).drop(
        "falls_silent"
    )


def validate_samples(car_data: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Deduplicate car samples and split them into clean and quarantined DataFrames.

    Both are written to ``folder`` in one pass, as the partitions ``verdict=clean`` and
    ``verdict=quarantine``, then read back. ``bad_channels`` lists the out-of-range channels.
    Null values pass validation.
    """
    faults = [
        when(~col(name).between(0, limit), name)
        for name, limit in SENSOR_LIMITS.items()
    ]
    checked_df = car_data.distinct().withColumn(
        "bad_channels", nullif(concat_ws(",", *faults), lit(""))
    )
    verdict = when(col("bad_channels").isNull(), "clean").otherwise("quarantine")
    classified_df = checked_df.withColumn("verdict", verdict)
    sorted_df = classified_df.sortWithinPartitions("verdict", "session_ref", "seq")
    sorted_df.write.partitionBy("verdict").parquet(folder)
    stored_df = car_data.sparkSession.read.schema(classified_df.schema).parquet(folder)
    return (
        stored_df.where(col("verdict") == "clean").drop("verdict", "bad_channels"),
        stored_df.where(col("verdict") == "quarantine").drop("verdict"),
    )


def sample_dropouts(spark: SparkSession, source: str) -> DataFrame:
    """Return the dropouts in each car's telemetry and position feeds."""
    feeds = Feeds(spark, source)
    return union_by_name(
        find_dropouts(feeds[feed]).select(lit(table_name(feed)).alias("feed"), "*")
        for feed in ("car_data", "pos_data")
    )


def telemetry_validation(spark: SparkSession, source: str) -> DataFrame:
    """Return the car samples quarantined for out-of-range channel values."""
    car_data = Feeds(spark, source).car_data
    _, quarantined_df = validate_samples(car_data, scratch_folder(spark, "validated"))
    return quarantined_df.select(
        "session_ref", "seq", "driver_number", "ts", *SENSOR_LIMITS, "bad_channels"
    )
