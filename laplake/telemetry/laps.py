"""Per-lap car telemetry: summary statistics, distance traces and split time deltas."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lag,
    last,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from laplake.functions.clock import SECOND
from laplake.functions.columns import div, explode_literals, count_if
from laplake.keys import CAR, LAP_KEY
from laplake.operators.joins import join_lookup
from laplake.operators.timeline import SLICE, join_spans
from laplake.sources.feeds import Feeds
from laplake.sources.views import (
    DRS_OPEN,
    FULL_THROTTLE,
    KMH_PER_METRE_A_SECOND,
    MAX_GEAR,
    in_current_laps,
    is_timed,
    speed_samples,
)
from laplake.storage.scratch import materialize

# Number of evenly spaced distance marks at which best laps are compared.
NUM_MARKS = 20


def summarise_laps(car_data: DataFrame, laps: DataFrame) -> DataFrame:
    """Aggregate speed, gear changes and full-throttle, brake and DRS shares for each lap.

    Samples are pre-aggregated by time slice within their existing partitions, so only the partial
    aggregates are shuffled.
    """
    samples = in_current_laps(
        speed_samples(car_data, "gear", "throttle", "brake", "drs"), laps
    )
    gear = col("gear")
    samples = samples.withColumns(
        {"slice": div("tick", SLICE), "gear": when(gear.between(0, MAX_GEAR), gear)}
    )
    conditions = {
        "full_throttle": col("throttle") >= FULL_THROTTLE,
        "brake": col("brake"),
        "drs": col("drs") >= DRS_OPEN,
    }
    slice_key = [*CAR, "slot", "lap_number", "slice"]
    valid_gear_tick = when(gear.isNotNull(), col("tick"))
    partial_aggs = (
        samples.withColumn(
            "gear_before", last(gear, True).over(_preceding_window(slice_key, "tick"))
        )
        .groupBy(*slice_key)
        .agg(
            count("*").alias("samples"),
            F.max("speed").alias("top_speed"),
            F.sum("speed").alias("speed_sum"),
            *[
                count_if(condition).alias(f"{name}_held")
                for name, condition in conditions.items()
            ],
            *[
                count(condition).alias(f"{name}_known")
                for name, condition in conditions.items()
            ],
            count_if(gear != col("gear_before")).alias("changes"),
            min_by(gear, valid_gear_tick).alias("first_gear"),
            max_by(gear, valid_gear_tick).alias("last_gear"),
        )
        .withColumn(
            "gear_before",
            last("last_gear", True).over(_preceding_window(LAP_KEY, "slice")),
        )
    )
    gear_changes = F.sum("changes") + count_if(col("first_gear") != col("gear_before"))
    return partial_aggs.groupBy(*LAP_KEY).agg(
        F.sum("samples").alias("sample_count"),
        F.max("top_speed").alias("top_speed"),
        (F.sum("speed_sum") / F.sum("samples")).alias("mean_speed"),
        *[
            try_divide(F.sum(f"{name}_held"), F.sum(f"{name}_known")).alias(
                f"{name}_share"
            )
            for name in conditions
        ],
        gear_changes.alias("gear_changes"),
    )


def _preceding_window(keys: list[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _lap_window() -> WindowSpec:
    return Window.partitionBy(*LAP_KEY).orderBy("tick")


def _with_cumulative_distance(samples: DataFrame) -> DataFrame:
    """Add sample duration (``step``), cumulative distance (``travel``) and lap total (``in_all``).

    Durations are in microseconds and distances in km/h times microseconds, so integer speeds sum
    without rounding error.
    """
    prev_tick = coalesce(lag("tick").over(_lap_window()), "start_tick")
    distance = F.sum(col("speed") * col("step"))
    start = Window.unboundedPreceding
    return samples.withColumn("step", col("tick") - prev_tick).withColumns(
        {
            "travel": distance.over(
                _lap_window().rowsBetween(start, Window.currentRow)
            ),
            "in_all": distance.over(
                _lap_window().rowsBetween(start, Window.unboundedFollowing)
            ),
        }
    )


def compute_distance_traces(car_data: DataFrame, laps: DataFrame) -> DataFrame:
    """Compute each sample's lap distance in metres, relative lap distance and acceleration."""
    samples = _with_cumulative_distance(in_current_laps(speed_samples(car_data), laps))
    speed_delta = (
        col("speed") - lag("speed").over(_lap_window())
    ) / KMH_PER_METRE_A_SECOND
    return samples.select(
        *LAP_KEY,
        "ts",
        "speed",
        (col("travel") / KMH_PER_METRE_A_SECOND / SECOND).alias("distance"),
        try_divide("travel", "in_all").alias("relative_distance"),
        try_divide(speed_delta, col("step") / SECOND).alias("acceleration"),
    )


def _best_lap_samples(car_data: DataFrame, laps: DataFrame) -> DataFrame:
    """Return the samples of each car's fastest lap, ignoring laps with no positive speed sample."""
    samples = speed_samples(car_data)
    moving = in_current_laps(samples, laps, "lap_time").where(
        is_timed() & (col("speed") > 0)
    )
    lap_cols = ["lap_time", "lap_number", "start_tick", "end_tick"]
    # Deduplicating by slot first preserves the partitioning, so samples are shuffled only once.
    candidates = moving.select(*CAR, "slot", *lap_cols).distinct()
    best_laps = (
        candidates.groupBy(*CAR)
        .agg(F.min(struct(*lap_cols)).alias("best"))
        .select(*CAR, "best.*")
    )
    return join_spans(samples, best_laps, CAR, closed="left")


def compute_best_lap_splits(
    car_data: DataFrame, laps: DataFrame, num_marks: int = NUM_MARKS
) -> DataFrame:
    """Compute the ``elapsed`` seconds at which each car's best lap first reaches each ``mark``."""
    samples = _with_cumulative_distance(_best_lap_samples(car_data, laps))
    samples = samples.withColumn("travel_before", lag("travel").over(_lap_window()))
    target = col("mark") * col("in_all")
    overshoot = col("travel") * num_marks - target
    prev_before_mark = col("travel_before").isNull() | (
        col("travel_before") * num_marks < target
    )
    # A zero-distance lap gets an elapsed time of zero at every mark.
    time_past_mark = coalesce(try_divide(overshoot / num_marks, "speed"), "step")
    elapsed = (col("tick") - col("start_tick") - time_past_mark) / SECOND
    return materialize(
        samples.withColumn("mark", explode_literals(range(1, num_marks + 1)))
        .where((overshoot >= 0) & prev_before_mark)
        .select(*CAR, "mark", "lap_number", "lap_time", elapsed.alias("elapsed")),
        "split-times",
    )


def compare_splits(splits: DataFrame) -> DataFrame:
    """Add each split's time ``delta`` relative to the session's fastest lap."""
    fastest_splits = splits.groupBy("session_ref", "mark").agg(
        min_by("elapsed", struct("lap_time", "driver_number")).alias("fastest")
    )
    return (
        join_lookup(splits, fastest_splits, ["session_ref", "mark"])
        .withColumn("delta", col("elapsed") - col("fastest"))
        .drop("lap_time", "fastest")
    )


def find_sector_leaders(splits: DataFrame) -> DataFrame:
    """Return the fastest car in each mini-sector and its lead over the mean sector time.

    Times are compared to the microsecond. Ties are broken by lowest lap time, then driver number.
    """
    entry_time = lag("elapsed", default=0).over(
        Window.partitionBy(*CAR).orderBy("mark")
    )
    sectors = splits.withColumn("seconds", col("elapsed") - entry_time)
    leader = F.min(
        struct(F.round("seconds", 6), "lap_time", "driver_number", "seconds")
    )
    return sectors.groupBy("session_ref", col("mark").alias("mini_sector")).agg(
        leader.driver_number.alias("driver_number"),
        leader.seconds.alias("seconds"),
        (avg("seconds") - leader.seconds).alias("lead_over_mean"),
    )


def lap_telemetry_summary(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate telemetry to one row per lap."""
    feeds = Feeds(spark, source)
    return summarise_laps(feeds.car_data, feeds.laps)


def lap_distance_trace(spark: SparkSession, source: str) -> DataFrame:
    """Return each car sample with its distance along the lap, for aligning laps by distance."""
    feeds = Feeds(spark, source)
    return compute_distance_traces(feeds.car_data, feeds.laps)


def fastest_lap_delta(spark: SparkSession, source: str) -> DataFrame:
    """Return the split deltas between each driver's best lap and the session's fastest lap."""
    feeds = Feeds(spark, source)
    return compare_splits(compute_best_lap_splits(feeds.car_data, feeds.laps))


def mini_sector_leaders(spark: SparkSession, source: str) -> DataFrame:
    """Return the driver whose best lap leads each of 20 mini-sectors, for colouring a track map."""
    feeds = Feeds(spark, source)
    return find_sector_leaders(compute_best_lap_splits(feeds.car_data, feeds.laps))
