"""Streaming ingestion of sessions, samples and lap labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from laplake.datasets.samples import join_samples_to_laps
from laplake.ingest.jobs import store_catalogue
from laplake.keys import CAR, LAP_KEY
from laplake.operators.frames import union_by_name, with_constants
from laplake.operators.sizing import prune_scan, prune_scan_to_spans
from laplake.sources.feeds import Feeds
from laplake.sources.schemas import payload_columns
from laplake.storage.lake import ARTIFACT, NO_DATA, WRITTEN, Lake
from laplake.storage.loads import LoadTable
from laplake.storage.scratch import scratch_folder
from laplake.streaming.batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_new_rows,
    start_stream,
)


def follow_catalogue(
    feeds: Feeds, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Ingest each loaded session into ``folder`` as it appears in the catalogue.

    Artifacts already in the manifest are skipped, so replaying a batch or session is idempotent.
    """

    def process_batch(sessions: DataFrame, batch_id: int) -> None:
        loaded_sessions = sessions.where("is_loaded").dropDuplicates(["session_ref"])
        store_catalogue(feeds.replace(sessions=loaded_sessions), folder)

    return start_stream(
        feeds.stream("sessions", pace.files_per_batch), process_batch, folder, pace
    )


def land_samples(
    feeds: Feeds, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Write every car sample to the ``samples`` table exactly once, however late it arrives."""
    samples = LoadTable(feeds.spark, f"{folder}/samples")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_rows(samples, batch_df, batch_id)

    return start_stream(
        feeds.stream("car_data", pace.files_per_batch), process_batch, folder, pace
    )


def label_positions(
    feeds: Feeds, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Join position samples to every lap row whose time range contains them.

    Each match is written to the ``labelled`` table by the batch in which its second side arrives.
    """
    samples, laps, labelled = (
        LoadTable(feeds.spark, f"{folder}/{name}")
        for name in ("samples", "laps", "labelled")
    )
    columns_by_feed = {
        "pos_data": [*CAR, "seq", "ts", "x", "y"],
        "laps": [*LAP_KEY, "seq", "lap_start", "lap_end"],
    }

    def label_samples(samples_df: DataFrame, laps_df: DataFrame) -> DataFrame:
        return join_samples_to_laps(
            samples_df.drop("load_id").withColumnRenamed("seq", "sample_seq"),
            laps_df.drop("load_id").withColumnRenamed("seq", "lap_seq"),
        ).select("session_ref", "sample_seq", "lap_seq", *LAP_KEY[1:], "ts", "x", "y")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_samples, new_laps = (
            append_new_rows(
                table,
                batch_df.where(col("feed") == feed).select(*columns_by_feed[feed]),
                batch_id,
            )
            for table, feed in [(samples, "pos_data"), (laps, "laps")]
        )
        labelled_dfs = [label_samples(new_samples, new_laps)]
        old_samples = samples.read_before(batch_id)
        old_laps = laps.read_before(batch_id)
        if old_samples is not None:
            old_laps = prune_scan(old_laps, new_samples, "session_ref")
            old_samples = prune_scan(old_samples, new_laps, "session_ref")
            old_samples = prune_scan_to_spans(
                old_samples, "ts", new_laps, "lap_start", "lap_end"
            )
            labelled_dfs += [
                label_samples(new_samples, old_laps),
                label_samples(old_samples, new_laps),
            ]
        labelled.add(union_by_name(labelled_dfs), batch_id)

    combined_stream = union_by_name(
        with_constants(
            feeds.stream(feed, pace.files_per_batch).select(*columns), feed=feed
        )
        for feed, columns in columns_by_feed.items()
    )
    return start_stream(combined_stream, process_batch, folder, pace)


def list_stored_artifacts(lake: Lake) -> DataFrame:
    """Return every attempted session artifact with its status and the row count in storage."""
    attempted = lake.manifest().select("session_ref", "dataset", *ARTIFACT).distinct()
    status = when(col("row_count").isNull(), NO_DATA).otherwise(WRITTEN)
    return attempted.join(
        lake.inventory().select(*ARTIFACT, "row_count"), ARTIFACT, "left"
    ).select(
        *attempted.columns,
        status.alias("status"),
        zeroifnull("row_count").alias("row_count"),
    )


def stream_session_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Process all available catalogue entries and list the artifacts stored for each session."""
    folder = scratch_folder(spark, "lake")
    follow_catalogue(Feeds(spark, source), folder).awaitTermination()
    return list_stored_artifacts(Lake(spark, folder))


def stream_sample_landing(spark: SparkSession, source: str) -> DataFrame:
    """Process all available car data and return the landed samples."""
    folder = scratch_folder(spark, "landing")
    land_samples(Feeds(spark, source), folder).awaitTermination()
    landed = LoadTable(spark, f"{folder}/samples").read()
    return landed.select(
        "session_ref", "seq", *payload_columns("car_data"), "received_at"
    )


def stream_lap_positions(spark: SparkSession, source: str) -> DataFrame:
    """Process all available position and lap data and return the labelled samples."""
    folder = scratch_folder(spark, "lap-positions")
    label_positions(Feeds(spark, source), folder).awaitTermination()
    return LoadTable(spark, f"{folder}/labelled").read().drop("load_id")
