"""Build the telemetry and positions tables by joining each valid driver's samples to laps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from laplake.datasets.stamping import SESSION_ORDER, add_session_metadata
from laplake.functions.columns import div, named, count_if
from laplake.keys import CAR, LAP_KEY, SESSION_METADATA_COLUMNS
from laplake.operators.frames import union_by_name, with_constants
from laplake.operators.joins import join_lookup
from laplake.operators.repeats import (
    collapse_duplicates,
    has_hot_duplicates,
    expand_duplicates,
    drop_hot_duplicates,
)
from laplake.operators.sizing import (
    MAX_SAMPLE_LOOKUP_ROWS,
    broadcast_if_small,
    is_small,
    max_shuffle_partitions,
    plan_shuffle_passes,
    repartition_by_size,
    estimate_partitions,
)
from laplake.operators.timeline import join_spans, assign_time_slots
from laplake.sources.feeds import Feeds
from laplake.sources.views import (
    current_laps,
    lap_spans,
    filter_by_sessions,
    ready_sessions,
)
from laplake.storage.scratch import materialize

# Maps each sample dataset to its source feed.
SAMPLE_FEEDS = {"telemetry": "car_data", "positions": "pos_data"}

# Used by the lap join. Feed columns with these names are temporarily renamed to avoid collisions.
_TEMP_COLUMNS = ("tick", "slot", "start_tick", "end_tick")

_CAR_ORDER = [*SESSION_ORDER, "_list_order", "driver_number"]
_TIME_ORDER = ["ts", "lap_number", "row_index"]
_MIN_LAPS_PER_TASK = 2_000
# A session-to-task route is only two numbers, so its broadcast row limit can be much higher.
_MAX_BROADCAST_ROUTES = 2_000_000
# Approximate size of laps in a join's hash table, replicated per time slot, relative to storage.
_LAP_GROWTH_FACTOR = 8
_SEQS_PER_BLOCK = 100_000


def _has_negative_duration() -> Column:
    return col("lap_end") < col("lap_start")


def usable_laps(laps: DataFrame, cars: DataFrame) -> DataFrame:
    """Return all lap versions for the given cars, excluding cars with a negative-duration lap."""
    invalid_cars = laps.where(_has_negative_duration()).select(*CAR)
    return laps.select(*LAP_KEY, "lap_start", "lap_end").join(
        cars.join(invalid_cars, CAR, "left_anti"), CAR
    )


def join_samples_to_laps(
    samples: DataFrame,
    laps: DataFrame,
    closed: str = "both",
    keys: Sequence[str] = CAR,
    is_dealt: bool = False,
) -> DataFrame:
    """Range join each sample to the laps of its car that contain it, keeping both sides' columns.

    With ``closed="both"`` a sample on a shared boundary matches both laps; with ``"left"`` it
    matches the later one. Unmatched samples are dropped, and nothing is deduplicated. ``keys`` are
    the equi-join keys.

    Unless one side is small, this uses a shuffle hash join with laps as the build side, so samples
    are never sorted or spilled. The hash table cannot spill, so large lap inputs get more
    partitions than the Spark session's setting, unless ``is_dealt`` marks both sides as already
    co-partitioned.
    """
    tasks = None
    if not (is_small(samples) or is_small(laps, _LAP_GROWTH_FACTOR)):
        laps = laps.hint("shuffle_hash")
        if not is_dealt and estimate_partitions(laps) > max_shuffle_partitions(laps):
            tasks = estimate_partitions(laps)
    temp_names = {name: f"_feed_{name}" for name in _TEMP_COLUMNS}
    slotted_samples = assign_time_slots(
        samples.drop("lap_number").withColumnsRenamed(temp_names)
    )
    bounds = {"_lap_start": col("lap_start"), "_lap_end": col("lap_end")}
    spans = lap_spans(laps.withColumns(bounds))
    joined = join_spans(
        slotted_samples, spans, keys, closed, tasks=tasks, compared=["ts", *bounds]
    )
    joined = joined.drop(*_TEMP_COLUMNS, *bounds)
    return joined.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )


def _with_lap_group(laps: DataFrame) -> DataFrame:
    """Assign each car's laps to numbered groups that overlap in neither time nor lap number."""
    asc_window = Window.partitionBy(*CAR).orderBy(col("lap_number").cast("bigint"))
    desc_window = Window.partitionBy(*CAR).orderBy(desc("lap_number"))
    max_prior_end = F.max("lap_end").over(
        asc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    flagged = laps.withColumn(
        "_stretch", max_prior_end <= F.min("lap_start").over(desc_window)
    )
    return flagged.withColumn("_stretch", count_if("_stretch").over(asc_window))


def _assign_samples_to_tasks(
    samples: DataFrame, laps: DataFrame, session_count: int
) -> DataFrame:
    """Return each sample once for every ``_task`` whose laps may contain it.

    Most sessions map to a single task. Only split sessions need a lookup by car and time range.
    """
    min_task = F.min("_task")
    max_task = F.max("_task")
    routes = laps.groupBy("session_ref").agg(
        when(min_task == max_task, min_task).alias("_task")
    )
    task_ranges = (
        laps.join(broadcast(routes.where("_task IS NULL")), "session_ref", "left_semi")
        .groupBy(*CAR, "_task")
        .agg(F.min("lap_start"), F.max("lap_end"))
        .toDF("_session", "_driver", "_part_task", "_from", "_until")
    )
    task_ranges = broadcast_if_small(materialize(task_ranges, "split-sessions"))
    if session_count <= _MAX_BROADCAST_ROUTES:
        routed = samples.join(broadcast(routes), "session_ref")
    else:
        routed = join_lookup(samples, routes, ["session_ref"])
    # A null join key lets samples from single-task sessions skip the second lookup.
    range_condition = [
        when(col("_task").isNull(), col("session_ref")) == col("_session"),
        col("driver_number") == col("_driver"),
        col("ts").between(col("_from"), col("_until")),
    ]
    return (
        routed.join(task_ranges, range_condition, "left")
        .withColumn("_task", coalesce("_task", "_part_task"))
        .where("_task IS NOT NULL")
        .drop(*task_ranges.columns)
    )


def _repartition_by_task(rows: DataFrame, first_task: int, tasks: int) -> DataFrame:
    """Filter to ``tasks`` consecutive tasks starting at ``first_task``, with one partition each."""
    task = col("_task")
    task_rows = rows.withColumn("_task", task - first_task).where(
        task.between(0, tasks - 1)
    )
    return task_rows.repartitionById(tasks, "_task")


def _index_and_sort(
    batches: Sequence[DataFrame], session_metadata: DataFrame | None
) -> DataFrame:
    """Add ``row_index`` and optional session metadata, then sort each partition in storage order."""
    lap_window = Window.partitionBy("_place", "lap_number", "_task").orderBy("seq")
    index = row_number().over(lap_window).cast("bigint") - 1
    # Drop the partitioning column so the union concatenates partitions instead of merging them.
    indexed = union_by_name(
        batch.withColumn("row_index", index).drop("_task") for batch in batches
    )
    if session_metadata is not None:
        indexed = add_session_metadata(indexed, session_metadata)
    # _place implies session_type, but including it lets a write partitioned by type skip its sort.
    return indexed.sortWithinPartitions("session_type", "_place", *_TIME_ORDER).drop(
        "_place"
    )


def _join_range_partitioned(
    samples: DataFrame, laps: DataFrame, closed: str
) -> DataFrame:
    """Join samples to laps, then index and sort them, shuffling the samples only once.

    Laps are range partitioned, so a large session, or even one car, is spread over many tasks and
    files. Computing the ranges from the laps avoids a scan of the samples. For a large feed,
    samples are shuffled directly to their laps' partition and joined there. Each sample carries a
    single numeric sort key, ``_place``, and session metadata is joined last if it can be broadcast.
    """
    laps = materialize(_with_lap_group(repartition_by_size(laps, *CAR)), "usable-laps")
    lap_count, session_count = laps.agg(
        count("*"), count_distinct("session_ref")
    ).first()
    passes, tasks_per_pass = plan_shuffle_passes(samples)
    tasks = min(passes * tasks_per_pass, lap_count // _MIN_LAPS_PER_TASK + 1)
    deferred_columns = (
        SESSION_METADATA_COLUMNS if session_count <= MAX_SAMPLE_LOOKUP_ROWS else []
    )

    group_keys = [*_CAR_ORDER, "_stretch"]
    partitioned_laps = (
        laps.repartitionByRange(tasks, *group_keys)
        .sortWithinPartitions(*group_keys)
        .withColumns(
            {"_task": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
        .withColumn("_place", F.min("_place").over(Window.partitionBy(*group_keys)))
        .drop("_stretch", "_list_order", *deferred_columns)
    )
    metadata = (
        broadcast(laps.select("session_ref", *deferred_columns).distinct())
        if deferred_columns
        else None
    )
    if tasks == 1 or is_small(samples):
        joined = join_samples_to_laps(
            samples, partitioned_laps, closed
        ).repartitionById(tasks, "_task")
        return _index_and_sort([joined], metadata)
    # Range boundaries are randomly sampled, so materialize to keep samples and laps consistent.
    partitioned_laps = materialize(partitioned_laps, "placed-laps")
    join_inputs = (
        _assign_samples_to_tasks(samples, partitioned_laps, session_count),
        partitioned_laps,
    )
    batches = []
    for first_task in range(0, tasks, tasks_per_pass):
        copartitioned = [
            _repartition_by_task(
                df, first_task, min(tasks_per_pass, tasks - first_task)
            )
            for df in join_inputs
        ]
        batches.append(
            join_samples_to_laps(*copartitioned, closed, ["_task", *CAR], is_dealt=True)
        )
    return _index_and_sort(batches, metadata)


def _join_preaggregated(samples: DataFrame, laps: DataFrame, closed: str) -> DataFrame:
    """Join, index and sort heavily duplicated feeds, keeping duplicates as counts until indexed."""
    joined = join_samples_to_laps(
        collapse_duplicates(samples, "_copies"),
        collapse_duplicates(laps, "_lap_copies"),
        closed,
    )
    running_window = (
        Window.partitionBy(*LAP_KEY)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = (
        joined.withColumn("_copies", col("_copies") * col("_lap_copies"))
        .withColumn("row_index", F.sum("_copies").over(running_window))
        .drop("_lap_copies")
    )
    return expand_duplicates(totals, "_copies", "row_index").orderBy(
        *_CAR_ORDER, *_TIME_ORDER
    )


def build_samples(
    samples: DataFrame,
    laps: DataFrame,
    entrants: DataFrame,
    sessions: DataFrame,
    closed: str = "both",
) -> DataFrame:
    """Build a sample table for the given sessions in storage order: by entry list, then by time.

    ``row_index`` is zero-based within each lap and follows source order.
    """
    cars = add_session_metadata(
        entrants.select(*CAR, col("driver_order").alias("_list_order")), sessions
    )
    join_fn = (
        _join_preaggregated
        if has_hot_duplicates(samples) or has_hot_duplicates(laps)
        else _join_range_partitioned
    )
    added_columns = ["lap_number", *SESSION_METADATA_COLUMNS, "row_index"]
    samples = samples.drop(*added_columns)
    joined = join_fn(samples, usable_laps(laps, cars), closed)
    return joined.select(*map(named, samples.columns), *added_columns)


def find_rejected_drivers(feeds: Feeds, sessions: DataFrame) -> DataFrame:
    """Return the entrants excluded from each sample table, with ``reason`` and ``lost_samples``."""
    lap_checks = feeds.laps.groupBy(*CAR).agg(
        bool_or(_has_negative_duration().eqNullSafe(True)).alias("has_invalid_lap")
    )
    cars = filter_by_sessions(feeds.entrants.select(*CAR), sessions).join(
        lap_checks, CAR, "left"
    )
    reason = (
        when(col("has_invalid_lap").isNull(), "no_laps")
        .when(col("has_invalid_lap"), "invalid_lap")
        .when(col("count").isNull(), "no_samples")
    )
    check_results = union_by_name(
        cars.join(feeds[feed].groupBy(*CAR).count(), CAR, "left").select(
            *CAR,
            lit(dataset).alias("dataset"),
            reason.alias("reason"),
            zeroifnull("count").alias("lost_samples"),
        )
        for dataset, feed in SAMPLE_FEEDS.items()
    )
    return check_results.where(col("reason").isNotNull())


def assign_unique_lap(car_data: DataFrame, laps: DataFrame) -> DataFrame:
    """Assign each distinct car sample to at most one current lap, keeping unmatched samples.

    A sample on a boundary goes to the later lap. If laps overlap, the highest lap number is used.
    """
    sample_columns = ["session_ref", "seq", "driver_number", "ts", "speed"]
    spans = lap_spans(current_laps(laps, "lap_start", "lap_end"))
    samples = assign_time_slots(drop_hot_duplicates(car_data.select(*sample_columns)))
    samples = repartition_by_size(samples, *CAR, "slot")
    joined = join_spans(samples, spans.hint("shuffle_hash"), CAR, "left", how="left")
    # Include slot in the grouping keys to reuse the join's partitioning.
    return (
        joined.groupBy(*sample_columns, "slot")
        .agg(
            F.max("lap_number").alias("lap_number"),
            max_by(col("tick") - col("start_tick"), "lap_number").alias("time_in_lap"),
        )
        .drop("slot")
    )


def label_samples_once(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct car sample with its assigned lap, if any, and the time into that lap."""
    feeds = Feeds(spark, source)
    return assign_unique_lap(feeds.car_data, feeds.laps)


def lap_car_samples(spark: SparkSession, source: str) -> DataFrame:
    """Join car samples to all lap rows, without filtering out rejected drivers."""
    feeds = Feeds(spark, source)
    return join_samples_to_laps(
        feeds.car_data, feeds.laps.select(*LAP_KEY, "lap_start", "lap_end")
    )


def lap_position_samples(spark: SparkSession, source: str) -> DataFrame:
    """Join position samples to all lap rows, without filtering out rejected drivers."""
    feeds = Feeds(spark, source)
    return join_samples_to_laps(
        feeds.pos_data, feeds.laps.select(*LAP_KEY, "lap_start", "lap_end")
    )


def drivers_with_laps(spark: SparkSession, source: str) -> DataFrame:
    """Return the entrants that have at least one lap."""
    feeds = Feeds(spark, source)
    return feeds.entrants.join(feeds.laps, CAR, "left_semi")


def drop_failed_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Return the laps used in the sample join: those of entrants with no negative-duration lap."""
    feeds = Feeds(spark, source)
    return usable_laps(feeds.laps, feeds.entrants.select(*CAR))


def stacked_laps(spark: SparkSession, source: str) -> DataFrame:
    """Count the laps, rows and distinct samples of each valid car after joining samples to laps."""
    feeds = Feeds(spark, source)
    joined = join_samples_to_laps(
        feeds.car_data, usable_laps(feeds.laps, feeds.entrants.select(*CAR))
    )
    rows = joined.select(*LAP_KEY, "seq")
    copies = lit(1)
    if has_hot_duplicates(feeds.car_data) or has_hot_duplicates(feeds.laps):
        rows = collapse_duplicates(rows, "_copies")
        copies = col("_copies")
    # All rows of a sample share a block, so counting only the first gives the distinct count.
    blocks = repartition_by_size(
        rows.withColumn("_block", div("seq", _SEQS_PER_BLOCK)), *CAR, "_block"
    )
    previous_seq = lag("seq").over(Window.partitionBy(*CAR, "_block").orderBy("seq"))
    lap_counts = (
        blocks.withColumn(
            "_new_seq", when(~previous_seq.eqNullSafe(col("seq")), col("seq"))
        )
        .groupBy(*LAP_KEY)
        .agg(F.sum(copies).alias("rows"), count("_new_seq").alias("samples"))
    )
    return lap_counts.groupBy(*CAR).agg(
        count("lap_number").alias("lap_count"),
        F.sum("rows").alias("row_count"),
        F.sum("samples").alias("sample_count"),
    )


def stacked_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Return the valid driver count, row count and time range per ready session and dataset."""
    feeds = Feeds(spark, source)
    cars = filter_by_sessions(
        feeds.entrants.select(*CAR), ready_sessions(feeds.sessions)
    )
    laps = usable_laps(feeds.laps, cars)
    joined = union_by_name(
        with_constants(
            join_samples_to_laps(feeds[feed].select(*CAR, "ts"), laps), dataset=dataset
        )
        for dataset, feed in SAMPLE_FEEDS.items()
    )
    return joined.groupBy("session_ref", "dataset").agg(
        count_distinct("driver_number").alias("driver_count"),
        count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
