"""Streaming metrics and alerts from the car feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from laplake.analysis.flags import find_status_periods
from laplake.functions.clock import MINUTE, SECOND, from_tick, micros_between, to_tick
from laplake.functions.columns import div, explode_literals
from laplake.keys import CAR
from laplake.operators.sizing import prune_scan, repartition_by_size
from laplake.operators.timeline import (
    UNBOUNDED_TICK,
    join_spans,
    assign_run_ids,
    assign_time_slots,
)
from laplake.sources.feeds import Feeds
from laplake.sources.views import has_speed, is_moving
from laplake.storage.keyed import KeyedTable
from laplake.storage.loads import LoadTable
from laplake.storage.scratch import materialize, scratch_folder
from laplake.streaming.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    upsert_totals,
    append_new_rows,
    start_stream,
)

OVERDUE_AFTER = MINUTE
WINDOW_STEP = 10 * SECOND
STEPS_PER_WINDOW = 3
MAX_EPISODE_GAP = 5 * SECOND
RED_FLAG_SPEED = 120

_SAMPLE_COLUMNS = [*CAR, "seq", "ts", "speed"]
_WINDOWS_PER_BLOCK = 360


def window_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of windows that :func:`keep_speed_windows` maintains in ``folder``."""
    return KeyedTable(spark, f"{folder}/windows", [*CAR, "window_start"])


def spell_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of spells that :func:`keep_running_spells` maintains in ``folder``."""
    return KeyedTable(spark, f"{folder}/spells", [*CAR, "spell_start"])


def alert_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of alerts that :func:`watch_red_flags` maintains in ``folder``."""
    return KeyedTable(spark, f"{folder}/alerts", [*CAR, "red_since"])


def _aggregate_windows(samples: DataFrame, merge_exprs: dict[str, Column]) -> DataFrame:
    """Compute sliding-window metrics with a single shuffle, sized to the input.

    Each car's windows are partitioned into blocks, and a sample is replicated to every block that
    contains one of its windows.
    """
    step = col("step")
    first_step = col("step") - col("back")
    block_bounds = [
        div(step - offset, _WINDOWS_PER_BLOCK) for offset in (STEPS_PER_WINDOW - 1, 0)
    ]
    bucketed_df = samples.select(
        *CAR, "speed", div(to_tick("ts"), WINDOW_STEP).alias("step")
    )
    bucketed_df = repartition_by_size(
        bucketed_df.withColumn("block", explode(sequence(*block_bounds))), *CAR, "block"
    )
    # Pre-aggregate per step, so only the partial aggregates are replicated to each window.
    step_stats = bucketed_df.groupBy(*CAR, "block", "step").agg(
        count("*").alias("sample_count"),
        avg("speed").alias("mean_speed"),
        F.max("speed").alias("top_speed"),
    )
    return (
        step_stats.withColumn("back", explode_literals(range(STEPS_PER_WINDOW)))
        .where(div(first_step, _WINDOWS_PER_BLOCK) == col("block"))
        .groupBy(
            *CAR, "block", from_tick(first_step * WINDOW_STEP).alias("window_start")
        )
        .agg(*[column.alias(name) for name, column in merge_exprs.items()])
        .drop("block")
    )


def keep_speed_windows(
    feeds: Feeds, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain sliding-window speed metrics per car, routing late samples to the ``overdue`` table.

    Lateness is based on each sample's own arrival time, so batch boundaries do not affect results.
    """
    processed_table = LoadTable(feeds.spark, f"{folder}/counted")
    overdue_table = LoadTable(feeds.spark, f"{folder}/overdue")
    windows = window_table(feeds.spark, folder)
    merge_exprs = {
        "sample_count": F.sum("sample_count"),
        "mean_speed": F.sum(col("mean_speed") * col("sample_count"))
        / F.sum("sample_count"),
        "top_speed": F.max("top_speed"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_overdue = micros_between("ts", "received_at") > OVERDUE_AFTER
        append_new_rows(overdue_table, batch_df.where(is_overdue), batch_id)
        new_samples = append_new_rows(
            processed_table,
            batch_df.where(~is_overdue & has_speed()).select(*_SAMPLE_COLUMNS),
            batch_id,
        )
        upsert_totals(
            windows,
            _aggregate_windows(new_samples, merge_exprs),
            batch_id,
            **merge_exprs,
        )

    return start_stream(
        feeds.stream("car_data", pace.files_per_batch), process_batch, folder, pace
    )


def _merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    return (
        assign_run_ids(spans, keys, MAX_EPISODE_GAP)
        .groupBy(*keys, "run")
        .agg(
            F.min("start_tick").alias("start_tick"),
            F.max("end_tick").alias("end_tick"),
            F.sum("sample_count").alias("sample_count"),
            F.max("top_speed").alias("top_speed"),
        )
        .drop("slot", "run")
    )


def keep_running_spells(
    feeds: Feeds, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Sessionize each car's movement into spells. A late sample can merge two stored spells."""
    processed_table = LoadTable(feeds.spark, f"{folder}/counted")
    spells = spell_table(feeds.spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_samples = append_new_rows(
            processed_table,
            batch_df.where(is_moving()).select(*_SAMPLE_COLUMNS),
            batch_id,
        )
        bucketed_df = assign_time_slots(new_samples).select(
            *CAR, "slot", "tick", "speed"
        )
        sample_spans = repartition_by_size(bucketed_df, *CAR, "slot").withColumns(
            {
                "start_tick": col("tick"),
                "end_tick": col("tick"),
                "sample_count": lit(1),
                "top_speed": col("speed"),
            }
        )
        partial_spells = _merge_spans(sample_spans, [*CAR, "slot"])
        existing_spells = None
        if spells.exists(before=batch_id):
            cars = new_samples.select(*CAR).distinct()
            existing_spells = spells.read(like=cars, before=batch_id).join(
                cars, CAR, "left_semi"
            )
            bounds = {
                "start_tick": to_tick("spell_start"),
                "end_tick": to_tick("spell_end"),
            }
            partial_spells = partial_spells.unionByName(
                existing_spells.withColumns(bounds).select(*partial_spells.columns)
            )
        merged_spells = _merge_spans(partial_spells, CAR).select(
            *CAR,
            from_tick("start_tick").alias("spell_start"),
            from_tick("end_tick").alias("spell_end"),
            "sample_count",
            "top_speed",
        )
        if existing_spells is None:
            spells.upsert(merged_spells, batch_id)
        else:
            merged_spells = materialize(merged_spells, "spells")
            superseded_spells = existing_spells.join(
                merged_spells, spells.keys, "left_anti"
            )
            spells.upsert(
                merged_spells.subtract(existing_spells),
                batch_id,
                removed=superseded_spells,
            )

    return start_stream(
        feeds.stream("car_data", pace.files_per_batch), process_batch, folder, pace
    )


def _find_stoppages(status_df: DataFrame) -> DataFrame:
    red_flag_periods = find_status_periods(status_df).where(
        col("status") == "red flagged"
    )
    spans = red_flag_periods.select(
        "session_ref",
        col("period_start").alias("red_since"),
        to_tick("period_start").alias("start_tick"),
        coalesce(to_tick("period_end"), lit(UNBOUNDED_TICK)).alias("end_tick"),
    )
    return materialize(spans, "stoppages")


def watch_red_flags(
    feeds: Feeds, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain one alert per car and red-flag period in which it exceeds ``RED_FLAG_SPEED``.

    Each batch uses the current snapshot of the status feed; later updates don't revise past alerts.
    """
    offences = LoadTable(feeds.spark, f"{folder}/offences")
    alerts = alert_table(feeds.spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stoppages = _find_stoppages(
            prune_scan(feeds.reopen().status, batch_df, "session_ref")
        )
        fast_samples = assign_time_slots(
            batch_df.where((col("speed") > RED_FLAG_SPEED) & has_speed())
        )
        offending_samples = join_spans(
            fast_samples, stoppages, ["session_ref"], closed="left"
        )
        new_offences = append_new_rows(
            offences, offending_samples.select(*_SAMPLE_COLUMNS, "red_since"), batch_id
        )
        totals = new_offences.groupBy(*alerts.keys).agg(
            F.min("ts").alias("first_ts"),
            count("*").alias("sample_count"),
            F.max("speed").alias("top_speed"),
        )
        upsert_totals(
            alerts,
            totals,
            batch_id,
            first_ts=F.min("first_ts"),
            sample_count=F.sum("sample_count"),
            top_speed=F.max("top_speed"),
        )

    return start_stream(
        feeds.stream("car_data", pace.files_per_batch), process_batch, folder, pace
    )


def stream_speed_windows(spark: SparkSession, source: str) -> DataFrame:
    """Process all available car data and return speed metrics per car and 30s sliding window."""
    folder = scratch_folder(spark, "speed-windows")
    keep_speed_windows(Feeds(spark, source), folder).awaitTermination()
    return window_table(spark, folder).read()


def stream_running_spells(spark: SparkSession, source: str) -> DataFrame:
    """Process all available car data and return each car's spells between stops and data gaps."""
    folder = scratch_folder(spark, "running-spells")
    keep_running_spells(Feeds(spark, source), folder).awaitTermination()
    return spell_table(spark, folder).read()


def stream_red_flag_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Process all available car data and return the alerts for speeding under a red flag."""
    folder = scratch_folder(spark, "red-flag-alerts")
    watch_red_flags(Feeds(spark, source), folder).awaitTermination()
    return alert_table(spark, folder).read()
