"""Determine which artifacts a run requires and which of them still need to be written.

A plan has one row per requested artifact. Its ``status`` is the reason the artifact won't be
written, or null if the artifact is pending.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, format_string, lit, size, when

from laplake.functions.columns import explode_literals
from laplake.functions.naming import schedule_artifact_name, session_artifact_name
from laplake.keys import SCHEDULE, SEASON_KEY, SESSION_TIME_COLUMNS, SESSION_DATASETS
from laplake.operators.frames import union_by_name, with_constants
from laplake.plans.requests import requested_weekends, weekend_sessions
from laplake.plans.resolve import availability_columns, resolve_sessions
from laplake.sources.feeds import Feeds
from laplake.storage.lake import ARTIFACT, NOT_FOUND, SKIPPED


def plan_schedules(seasons: DataFrame, schedule: DataFrame) -> DataFrame:
    """Plan one schedule artifact per season. Seasons must be distinct and have ``is_forced``."""
    event_counts = schedule.groupBy("series_id", col("season").alias("year")).count()
    is_missing = col("count").isNull()
    return seasons.join(event_counts, SEASON_KEY, "left").select(
        *SEASON_KEY,
        "is_forced",
        lit(None).cast("int").alias("round_number"),
        lit(None).cast("string").alias("session_type"),
        lit(None).cast("bigint").alias("session_ref"),
        lit(SCHEDULE).alias("dataset"),
        schedule_artifact_name().alias("artifact"),
        when(is_missing, NOT_FOUND).alias("status"),
        when(is_missing, format_string("Season not found: %04d", "year")).alias(
            "message"
        ),
    )


def plan_sessions(
    requests: DataFrame,
    catalogue: DataFrame,
    datasets: Sequence[str] = SESSION_DATASETS,
) -> DataFrame:
    """Plan one artifact per session and dataset. Sessions must be distinct and have ``is_forced``."""
    return (
        resolve_sessions(requests, catalogue, *SESSION_TIME_COLUMNS)
        .withColumns(availability_columns())
        .drop("is_loaded")
        .withColumn("dataset", explode_literals(datasets))
        .withColumn("artifact", session_artifact_name("dataset"))
    )


def plan_backfill(weekends: DataFrame, feeds: Feeds) -> DataFrame:
    """Plan all session and schedule artifacts. Weekends must be distinct and have ``is_forced``."""
    seasons = weekends.groupBy(*SEASON_KEY).agg(bool_or("is_forced").alias("is_forced"))
    return union_by_name(
        [
            plan_schedules(seasons, feeds.schedule),
            plan_sessions(weekend_sessions(weekends), feeds.sessions),
        ]
    )


def skip_stored(plan: DataFrame, storage_audit: DataFrame) -> DataFrame:
    """Mark artifacts that are recorded and still intact in storage as skipped, unless forced."""
    return skip_complete(plan, storage_audit.where(size("lost") == 0))


def skip_complete(plan: DataFrame, complete: DataFrame) -> DataFrame:
    """Mark the artifacts listed in ``complete`` as skipped, unless forced."""
    flagged = plan.join(
        with_constants(complete.select(*ARTIFACT), is_stored=True), ARTIFACT, "left"
    )
    should_skip = col("is_stored").isNotNull() & ~col("is_forced")
    return flagged.withColumns(
        {
            "status": when(should_skip, SKIPPED).otherwise(col("status")),
            "message": when(~should_skip, col("message")),
        }
    ).drop("is_stored")


def get_pending_artifacts(plan: DataFrame) -> DataFrame:
    """Return the artifacts in a plan that still need to be written."""
    return plan.where(col("status").isNull())


def artifact_names(spark: SparkSession, source: str) -> DataFrame:
    """Return the name of every artifact required by the work list."""
    feeds = Feeds(spark, source)
    plan = plan_backfill(
        with_constants(requested_weekends(feeds), is_forced=False), feeds
    )
    return plan.select("series_id", "dataset", "artifact")
