"""Queries that write one table for all ready sessions to a new directory and read it back."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from laplake.datasets.drivers import ATTRIBUTES
from laplake.datasets.samples import find_rejected_drivers
from laplake.datasets.schedule import normalise_events
from laplake.ingest.jobs import store_catalogue
from laplake.ingest.run import run_plan
from laplake.keys import (
    CAR,
    LAP_KEY,
    SCHEDULE,
    SEASON_KEY,
    SESSION_METADATA_COLUMNS,
    WEEKEND_KEY,
)
from laplake.operators.frames import with_constants
from laplake.operators.joins import join_lookup
from laplake.operators.sizing import MAX_SAMPLE_LOOKUP_ROWS, broadcast_if_small
from laplake.plans.artifacts import plan_schedules
from laplake.sources.feeds import Feeds
from laplake.sources.schemas import payload_columns
from laplake.sources.views import ready_sessions
from laplake.storage.lake import Lake
from laplake.storage.scratch import materialize, save, scratch_folder


def _load_stored_dataset(spark: SparkSession, source: str, dataset: str) -> DataFrame:
    lake = Lake(spark, scratch_folder(spark, dataset))
    store_catalogue(Feeds(spark, source), lake, datasets=[dataset])
    return lake.read(dataset)


def _load_stored_log(spark: SparkSession, source: str, dataset: str) -> DataFrame:
    df = _load_stored_dataset(spark, source, dataset)
    return df.select(
        "session_ref", "row_index", *payload_columns(dataset), *SESSION_METADATA_COLUMNS
    )


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add a zero-based ``stored_position`` per session, ordered by file name and row in file."""
    with_file_metadata = df.withColumns(
        {"file": col("_metadata.file_name"), "row_in_file": col("_metadata.row_index")}
    )
    preceding_files_window = (
        Window.partitionBy("session_ref")
        .orderBy("file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = zeroifnull(F.sum("rows").over(preceding_files_window)) - col("first_row")
    file_offsets = (
        with_file_metadata.groupBy("session_ref", "file")
        .agg(count("*").alias("rows"), F.min("row_in_file").alias("first_row"))
        .select("session_ref", "file", offset.alias("shift"))
    )
    file_offsets = broadcast_if_small(
        materialize(file_offsets, "file-shifts"), MAX_SAMPLE_LOOKUP_ROWS
    )
    return (
        join_lookup(with_file_metadata, file_offsets, ["session_ref", "file"])
        .withColumn("stored_position", col("row_in_file") + col("shift"))
        .drop("file", "row_in_file", "shift")
    )


def year_schedule(spark: SparkSession, source: str) -> DataFrame:
    """Return the events of every season, with the year and a flag for testing events."""
    feeds = Feeds(spark, source)
    lake = Lake(spark, scratch_folder(spark, SCHEDULE))
    seasons = with_constants(
        normalise_events(feeds.schedule).select(*SEASON_KEY).distinct(), is_forced=False
    )
    run_plan(feeds, lake, plan_schedules(seasons, feeds.schedule), [SCHEDULE])
    event_columns = [
        "event_name",
        "event_format",
        "event_date",
        "country",
        "session_types",
        "is_testing",
    ]
    return lake.read(SCHEDULE).select(*WEEKEND_KEY, *event_columns)


def session_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Return the drivers listed for each session, with their attributes as columns."""
    return _load_stored_dataset(spark, source, "drivers").select(
        *CAR, "row_index", *ATTRIBUTES, *SESSION_METADATA_COLUMNS
    )


def session_laps(spark: SparkSession, source: str) -> DataFrame:
    """Return all versions of every lap record for each session."""
    return _load_stored_log(spark, source, "laps")


def session_weather(spark: SparkSession, source: str) -> DataFrame:
    """Return all weather readings for each session."""
    return _load_stored_log(spark, source, "weather")


def session_race_control(spark: SparkSession, source: str) -> DataFrame:
    """Return all race control messages (flags and decisions) for each session."""
    return _load_stored_log(spark, source, "race_control")


def session_results(spark: SparkSession, source: str) -> DataFrame:
    """Return all versions of each session's official results, as supplied by the source."""
    return _load_stored_log(spark, source, "results")


def session_status(spark: SparkSession, source: str) -> DataFrame:
    """Return all status updates for each session."""
    return _load_stored_log(spark, source, "status")


def session_telemetry(spark: SparkSession, source: str) -> DataFrame:
    """Return the telemetry samples of every valid driver, labelled with lap numbers."""
    channels = ["speed", "rpm", "gear", "throttle", "brake", "drs"]
    return _load_stored_dataset(spark, source, "telemetry").select(
        *LAP_KEY, "row_index", "ts", *channels, *SESSION_METADATA_COLUMNS
    )


def session_positions(spark: SparkSession, source: str) -> DataFrame:
    """Return the track positions of every valid driver, labelled with lap numbers."""
    positions = _load_stored_dataset(spark, source, "positions")
    return positions.select(
        *LAP_KEY, "row_index", "ts", "x", "y", "z", *SESSION_METADATA_COLUMNS
    )


def order_samples(spark: SparkSession, source: str) -> DataFrame:
    """Return telemetry with each row's position in storage order (by driver, then time)."""
    telemetry = with_stored_position(_load_stored_dataset(spark, source, "telemetry"))
    return telemetry.select(
        "session_ref", "stored_position", "driver_number", "ts", "lap_number", "speed"
    )


def driver_rejects(spark: SparkSession, source: str) -> DataFrame:
    """Return drivers excluded from telemetry or positions, with reason and dropped sample count."""
    feeds = Feeds(spark, source)
    rejects = find_rejected_drivers(feeds, ready_sessions(feeds.sessions))
    return save(rejects, scratch_folder(spark, "rejects"))
