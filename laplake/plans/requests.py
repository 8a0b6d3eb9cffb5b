"""Build the work list by validating download requests and expanding them into sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from laplake.functions.columns import explode_literals
from laplake.keys import SEASON_KEY, SESSION_TYPES, WEEKEND_KEY
from laplake.operators.joins import join_lookup
from laplake.sources.feeds import Feeds
from laplake.storage.scratch import save, scratch_folder

# Rounds to try when a whole season is requested.
DEFAULT_ROUNDS = range(30)


def download_requests(feeds: Feeds) -> DataFrame:
    """Return the requests to download a weekend."""
    downloads = feeds.requests.where(col("kind") == "download")
    return downloads.select("request_id", *WEEKEND_KEY, "force_rewrite")


def compare_requests(feeds: Feeds) -> DataFrame:
    """Return the requests to compare two drivers."""
    comparisons = feeds.requests.where(col("kind") == "compare")
    return comparisons.select(
        "request_id", *SEASON_KEY, "event_name", "session_type", "driver_a", "driver_b"
    )


def rejection_reason(requests: DataFrame) -> Column:
    """Return the first validation error of a season, weekend or session request; null if valid."""
    rules = [
        ("year", col("year").between(1000, 9999), "bad_year"),
        ("round_number", col("round_number").between(0, 99), "bad_round"),
        ("session_type", col("session_type").isin(*SESSION_TYPES), "bad_session_type"),
    ]
    return coalesce(
        *[
            when(~is_valid.eqNullSafe(True), reason)
            for column, is_valid, reason in rules
            if column in requests.columns
        ]
    )


def split_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split requests into valid and invalid, with each rejection reason in ``verdict``."""
    reason = rejection_reason(requests)
    invalid = requests.where(reason.isNotNull()).withColumn("verdict", reason)
    return requests.where(reason.isNull()), invalid


def list_weekends(requests: DataFrame) -> DataFrame:
    """Deduplicate valid requests by weekend, keeping the lowest ID and whether any is forced."""
    valid, _ = split_requests(requests)
    return valid.groupBy(*WEEKEND_KEY).agg(
        F.min("request_id").alias("kept_request_id"),
        bool_or(col("force_rewrite").eqNullSafe(True)).alias("is_forced"),
    )


def requested_weekends(feeds: Feeds) -> DataFrame:
    """Return the distinct weekends of the valid download requests."""
    return list_weekends(download_requests(feeds)).select(*WEEKEND_KEY)


def requested_seasons(feeds: Feeds) -> DataFrame:
    """Return the distinct seasons of the valid download requests."""
    return requested_weekends(feeds).select(*SEASON_KEY).distinct()


def season_weekends(seasons: DataFrame, rounds: range = DEFAULT_ROUNDS) -> DataFrame:
    """Expand each season into its possible weekends."""
    return seasons.withColumn("round_number", explode_literals(rounds))


def weekend_sessions(weekends: DataFrame) -> DataFrame:
    """Expand each weekend into its eight possible sessions."""
    return weekends.withColumn("session_type", explode_literals(SESSION_TYPES))


def validate_requests(
    requests: DataFrame, schedule: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``quarantine`` and ``work_list`` to ``output_dir`` and return each request's verdict.

    Malformed requests are ``bad_year`` or ``bad_round``. The first valid request for a weekend is
    ``unscheduled`` or ``ok``, and its duplicates are ``repeat``.
    """
    quarantine = save(split_requests(requests)[1], f"{output_dir}/quarantine")
    work_list = save(list_weekends(requests), f"{output_dir}/work_list")
    scheduled = schedule.withColumn("year", col("season")).groupBy(*WEEKEND_KEY).count()
    verdict = (
        when(col("request_id") != col("kept_request_id"), "repeat")
        .when(col("count").isNull(), "unscheduled")
        .otherwise("ok")
    )
    valid = join_lookup(
        requests, work_list.join(scheduled, WEEKEND_KEY, "left"), WEEKEND_KEY
    ).select("request_id", verdict.alias("verdict"), "kept_request_id", "is_forced")
    return valid.unionByName(
        quarantine.select("request_id", "verdict"), allowMissingColumns=True
    )


def request_validation(spark: SparkSession, source: str) -> DataFrame:
    """Classify every download request as malformed, duplicate, unscheduled or valid."""
    feeds = Feeds(spark, source)
    output_dir = scratch_folder(spark, "requests")
    return validate_requests(download_requests(feeds), feeds.schedule, output_dir)


def distinct_seasons(spark: SparkSession, source: str) -> DataFrame:
    """Return the seasons whose schedules a backfill needs, in ascending order."""
    return requested_seasons(Feeds(spark, source)).orderBy(*SEASON_KEY)
