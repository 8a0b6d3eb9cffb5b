"""Queries that ingest the source's download requests into a new folder and report the outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    lit,
    when,
    zeroifnull,
)

from laplake.functions.naming import session_id
from laplake.ingest.jobs import backfill, report_written, store_sessions, store_weekends
from laplake.keys import SESSION_DATASETS, SESSION_KEY
from laplake.operators.frames import with_constants
from laplake.plans.requests import download_requests
from laplake.sources.feeds import Feeds
from laplake.storage.lake import ARTIFACT, NO_DATA, NOT_FOUND, NOT_LOADED, WRITTEN
from laplake.storage.scratch import scratch_folder


def summarise_sessions(outcomes: DataFrame) -> DataFrame:
    """Return one row per attempted session, with its ``outcome`` and written datasets in order."""
    status = col("status")
    dataset = col("dataset")
    failure_status = F.max(when(status.isin(NOT_FOUND, NOT_LOADED), status))
    written_datasets = [
        when(bool_or((dataset == name) & (status == WRITTEN)), name)
        for name in SESSION_DATASETS
    ]
    return (
        outcomes.where(dataset.isin(*SESSION_DATASETS))
        .groupBy(*SESSION_KEY, session_id().alias("session_id"))
        .agg(
            coalesce(failure_status, lit("ingested")).alias("outcome"),
            F.max("message").alias("message"),
            when(failure_status.isNull(), concat_ws(",", *written_datasets)).alias(
                "datasets_written"
            ),
        )
    )


def count_session_rows(outcomes: DataFrame) -> DataFrame:
    """Return one row per ingested session, with the row count read back from each dataset."""
    counts = [
        zeroifnull(F.max(when(col("dataset") == name, col("row_count")))).alias(
            f"{name}_rows"
        )
        for name in SESSION_DATASETS
    ]
    return (
        outcomes.where(
            col("status").isin(WRITTEN, NO_DATA) & col("session_ref").isNotNull()
        )
        .groupBy("session_ref", "series_id", session_id().alias("session_id"))
        .agg(*counts)
    )


def ingest_seasons(spark: SparkSession, source: str) -> DataFrame:
    """Backfill the download requests and return each requested artifact's status, sorted by name."""
    feeds = Feeds(spark, source)
    outcomes = backfill(feeds, download_requests(feeds), scratch_folder(spark, "lake"))
    return outcomes.select(*ARTIFACT, "status", "row_count").orderBy(*ARTIFACT)


def ingest_weekend(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the requested weekends and report each session's written datasets or failure reason."""
    feeds = Feeds(spark, source)
    outcomes = store_weekends(
        feeds, download_requests(feeds), scratch_folder(spark, "lake")
    )
    return summarise_sessions(outcomes)


def ingest_session(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the race of each requested weekend and return row counts for its eight datasets."""
    feeds = Feeds(spark, source)
    races = with_constants(download_requests(feeds), session_type="R")
    return count_session_rows(
        store_sessions(feeds, races, scratch_folder(spark, "lake"))
    )


def written_report(spark: SparkSession, source: str) -> DataFrame:
    """Backfill the download requests and return the written artifacts in sorted order."""
    feeds = Feeds(spark, source)
    return report_written(
        backfill(feeds, download_requests(feeds), scratch_folder(spark, "lake"))
    )
