"""Export tables with one named archive entry, or one partition, per session."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, count_distinct, lit

from laplake.archive.entries import write_entries
from laplake.archive.partitions import write_partitioned
from laplake.archive.reader import list_entries, read_archive
from laplake.datasets.builders import NON_EMPTY_DATASETS, build_dataset
from laplake.datasets.drivers import build_records
from laplake.datasets.schedule import normalise_events
from laplake.keys import ALL_DATASETS, SCHEDULE, SEASON_KEY, SESSION_KEY
from laplake.operators.frames import union_by_name, with_constants
from laplake.operators.sizing import max_shuffle_partitions, prune_scan
from laplake.sources.feeds import Feeds
from laplake.sources.views import ready_sessions
from laplake.storage.lake import artifact_keys, artifact_name_column, count_rows
from laplake.storage.scratch import materialize, scratch_folder

RECORDS_DATASET = "driver_records"


def _resolve_requests(
    feeds: Feeds, dataset: str, requests: DataFrame | None, force: bool | Column = False
) -> DataFrame:
    """Resolve requests to distinct seasons or ready sessions, each with an ``is_forced`` flag."""
    if dataset == SCHEDULE:
        available = normalise_events(feeds.schedule).select(*SEASON_KEY).distinct()
    else:
        available = ready_sessions(feeds.sessions)
    is_forced = lit(force).eqNullSafe(True)
    if requests is None:
        return with_constants(available, is_forced=is_forced)
    join_keys = [key for key in artifact_keys(dataset) if key in requests.columns]
    return available.join(
        requests.groupBy(*join_keys).agg(bool_or(is_forced).alias("is_forced")),
        join_keys,
    )


def export_archive(
    feeds: Feeds,
    datasets: Sequence[str],
    folder: str,
    requests: DataFrame | None = None,
    force: bool | Column = False,
) -> None:
    """Add missing entries to a flat archive, with session metadata so that each is self-contained.

    ``requests`` limits the export to certain seasons, weekends or sessions, depending on which key
    columns it has. ``force`` also overwrites existing entries: all of them if True, or those whose
    request matches it if it is a condition. Other entries are left unchanged, and an interrupted
    export can be resumed by rerunning it.
    """
    for dataset in datasets:
        archived = with_constants(
            list_entries(feeds.spark, folder, dataset), is_archived=True
        )
        requested = _resolve_requests(feeds, dataset, requests, force)
        requested = requested.join(archived, artifact_keys(dataset), "left")
        pending = materialize(
            requested.where("is_forced OR is_archived IS NULL"), "not-archived"
        )
        if not pending.isEmpty():
            # As in a save folder, keep the existing data if a dataset is currently unavailable.
            outdated = (
                None if dataset in NON_EMPTY_DATASETS else pending.where("is_archived")
            )
            df = build_dataset(feeds, dataset, pending, spread_out=True)
            write_entries(df, dataset, folder, outdated=outdated, is_grouped=True)


def export_partitioned(
    feeds: Feeds,
    datasets: Sequence[str],
    folder: str,
    requests: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Export datasets as new tables with one partition per artifact, and read them back."""
    tables = {}
    for dataset in datasets:
        requested = (
            None if requests is None else _resolve_requests(feeds, dataset, requests)
        )
        df = build_dataset(feeds, dataset, requested, spread_out=True)
        tables[dataset] = write_partitioned(df, artifact_keys(dataset), folder, dataset)
    return tables


def export_records(
    feeds: Feeds, folder: str, requests: DataFrame | None = None
) -> DataFrame:
    """Export full driver records, and return all records in the folder after the write.

    Writes a new entry such as ``202301R_driver_records.parquet`` for every ready session, or only
    for those matching ``requests``. Entries for other sessions are left unchanged.
    """
    sessions = _resolve_requests(feeds, RECORDS_DATASET, requests)
    entrants, driver_info = (
        feed if requests is None else prune_scan(feed, sessions, "session_ref")
        for feed in (feeds.entrants, feeds.driver_info)
    )
    records = build_records(entrants, driver_info, sessions)
    sort_keys = [*SESSION_KEY, "row_index"]
    records = records.repartitionByRange(
        max_shuffle_partitions(records), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_entries(records, RECORDS_DATASET, folder, outdated=sessions, is_grouped=True)
    return read_archive(
        feeds.spark, folder, RECORDS_DATASET, records.schema.toNullable().toDDL()
    )


def driver_records(spark: SparkSession, source: str) -> DataFrame:
    """Export every entrant's driver record with all of its attributes, and read it back."""
    return export_records(Feeds(spark, source), scratch_folder(spark, "records"))


def archive_export(spark: SparkSession, source: str) -> DataFrame:
    """Export laps and telemetry as a flat archive, and count the rows and drivers in each entry."""
    datasets = ["laps", "telemetry"]
    folder = scratch_folder(spark, "archive")
    export_archive(Feeds(spark, source), datasets, folder)
    return union_by_name(
        read_archive(spark, folder, dataset, "driver_number string")
        .groupBy(*SESSION_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("driver_number").alias("driver_count"),
        )
        .select(
            "series_id",
            artifact_name_column(dataset).alias("artifact"),
            "row_count",
            "driver_count",
        )
        for dataset in datasets
    )


def partitioned_tables(spark: SparkSession, source: str) -> DataFrame:
    """Export all nine tables with one partition per artifact, and count each partition's rows."""
    tables = export_partitioned(
        Feeds(spark, source), ALL_DATASETS, scratch_folder(spark, "tables")
    )
    return union_by_name(count_rows(df, dataset) for dataset, df in tables.items())
