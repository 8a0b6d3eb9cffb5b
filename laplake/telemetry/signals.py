"""Time series processing of car telemetry channels, independent of lap boundaries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    col,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from laplake.functions.clock import MINUTE, SECOND, from_tick
from laplake.functions.columns import div, count_if
from laplake.keys import CAR
from laplake.operators.timeline import (
    SLICE,
    car_slot_window,
    is_original,
    latest_samples,
)
from laplake.sources.feeds import Feeds
from laplake.sources.views import MAX_GEAR, MAX_RPM, speed_samples

# A longer gap between samples is treated as a dropout, and no values are inferred across it.
MAX_STEP = 3 * SECOND


def resample(car_data: DataFrame, period: int = SECOND) -> DataFrame:
    """Resample each car to multiples of ``period``: interpolate speed, forward-fill the rest."""
    tick = col("tick")
    speed = col("speed")
    grid_tick = col("grid_tick")
    step = lead("tick").over(car_slot_window()) - tick
    samples = speed_samples(
        car_data, "gear", "brake", "drs", margin=MAX_STEP
    ).withColumns(
        {
            "step": when(step <= MAX_STEP, step),
            "change": lead("speed").over(car_slot_window()) - speed,
        }
    )
    # A sample is valid until the next one, or only at its own timestamp if a dropout follows.
    first_tick = div(tick + (period - 1), period) * period
    last_tick = tick + zeroifnull(col("step") - 1)
    resampled = samples.where(is_original() & (first_tick <= last_tick)).withColumn(
        "grid_tick", explode(sequence(first_tick, last_tick, lit(period)))
    )
    interpolated_speed = speed + col("change") * (grid_tick - tick) / col("step")
    return resampled.select(
        *CAR,
        from_tick(grid_tick).alias("grid_ts"),
        when(grid_tick == tick, speed).otherwise(interpolated_speed).alias("speed"),
        "gear",
        "brake",
        "drs",
    )


def find_braking_zones(car_data: DataFrame) -> DataFrame:
    """Return one row per contiguous run of samples in which a moving car is braking.

    Zones are pre-aggregated within their existing partitions. Only those that cross a time slice
    boundary are then merged per car.
    """
    tick = col("tick")
    braking = col("braking")
    window = car_slot_window()
    continues_from_prev = lag(braking).over(window) & (
        tick - lag(tick).over(window) <= MAX_STEP
    )
    continues_to_next = lead(braking).over(window) & (
        lead(tick).over(window) - tick <= MAX_STEP
    )
    samples = (
        speed_samples(car_data, "brake", margin=MAX_STEP)
        .withColumn("braking", col("brake") & (col("speed") > 0))
        .withColumns(
            {
                "opens": ~continues_from_prev.eqNullSafe(True),
                "closes": ~continues_to_next.eqNullSafe(True),
            }
        )
        .where(is_original() & braking)
        .withColumn("zone", count_if("opens").over(window))
    )
    partial_aggs = samples.groupBy(*CAR, "slot", div(tick, SLICE), "zone").agg(
        F.min(tick).alias("start_tick"),
        F.max(tick).alias("end_tick"),
        count("*").alias("samples"),
        min_by("speed", tick).alias("entry_speed"),
        F.min("speed").alias("min_speed"),
        bool_or("opens").alias("opens"),
        when(bool_or("opens") & bool_or("closes"), F.min(tick)).alias("whole_from"),
    )
    merge_window = Window.partitionBy(*CAR, "whole_from").orderBy("start_tick")
    return (
        partial_aggs.withColumn("zone", count_if("opens").over(merge_window))
        .groupBy(*CAR, "whole_from", "zone")
        .agg(
            from_tick(F.min("start_tick")).alias("zone_start"),
            from_tick(F.max("end_tick")).alias("zone_end"),
            F.sum("samples").alias("sample_count"),
            min_by("entry_speed", "start_tick").alias("entry_speed"),
            F.min("min_speed").alias("min_speed"),
        )
        .drop("whole_from", "zone")
    )


def summarise_gear_usage(car_data: DataFrame) -> DataFrame:
    """Aggregate time in gear (microseconds), upshifts and mean upshift RPM per car and gear."""
    gear, rpm = col("gear"), col("rpm")
    samples = latest_samples(car_data, ["gear", "rpm"], margin=MAX_STEP).withColumns(
        {
            "step": lead("tick").over(car_slot_window()) - col("tick"),
            "next_gear": lead("gear").over(car_slot_window()),
        }
    )
    is_upshift = (col("next_gear") > gear) & (col("next_gear") <= MAX_GEAR)
    gear_stats = (
        samples.where(
            is_original() & (col("step") <= MAX_STEP) & gear.between(0, MAX_GEAR)
        )
        .groupBy(*CAR, "gear")
        .agg(
            F.sum("step").alias("time_in_gear"),
            count_if(is_upshift).alias("upshifts"),
            avg(when(is_upshift & rpm.between(0, MAX_RPM), rpm)).alias(
                "mean_upshift_rpm"
            ),
        )
    )
    time_share = col("time_in_gear") / F.sum("time_in_gear").over(
        Window.partitionBy(*CAR)
    )
    return gear_stats.select(
        *CAR,
        "gear",
        "time_in_gear",
        time_share.alias("time_share"),
        "upshifts",
        "mean_upshift_rpm",
    )


def downsample_for_charts(car_data: DataFrame) -> DataFrame:
    """Keep the first, last, slowest and fastest sample per car and minute (M4 downsampling).

    Ties are broken by earliest timestamp.
    """
    tick, speed = col("tick"), col("speed")
    # A minute never spans time slices, so this window needs no extra shuffle.
    window = Window.partitionBy(*CAR, "slot", "minute")
    samples = (
        speed_samples(car_data)
        .withColumn("minute", div(tick, MINUTE))
        .withColumns(
            {"lowest": F.min(speed).over(window), "highest": F.max(speed).over(window)}
        )
    )
    point_aggs = [
        (F.min(tick), min_by(speed, tick)),
        (F.max(tick), max_by(speed, tick)),
        (F.min(when(speed == col("lowest"), tick)), F.min(speed)),
        (F.min(when(speed == col("highest"), tick)), F.max(speed)),
    ]
    points = array(
        *[
            struct(time.alias("tick"), value.alias("speed"))
            for time, value in point_aggs
        ]
    )
    by_minute = samples.groupBy(*CAR, "slot", "minute").agg(
        array_distinct(points).alias("points")
    )
    return by_minute.select(*CAR, inline("points")).select(
        *CAR, from_tick(tick).alias("ts"), "speed"
    )


def resample_telemetry(spark: SparkSession, source: str) -> DataFrame:
    """Resample all cars to a common one-second grid, leaving dropouts unfilled."""
    return resample(Feeds(spark, source).car_data)


def braking_zones(spark: SparkSession, source: str) -> DataFrame:
    """Return each braking event with its time range, entry speed and minimum speed."""
    return find_braking_zones(Feeds(spark, source).car_data)


def gear_usage(spark: SparkSession, source: str) -> DataFrame:
    """Return each driver's time in each gear and mean upshift RPM."""
    return summarise_gear_usage(Feeds(spark, source).car_data)


def chart_downsample(spark: SparkSession, source: str) -> DataFrame:
    """Downsample speed traces for charting long sessions."""
    return downsample_for_charts(Feeds(spark, source).car_data)
