"""The five pass-through feed tables: laps, weather, race_control, results and status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from laplake.datasets.stamping import index_feed, add_session_metadata
from laplake.operators.frames import union_by_name, with_constants
from laplake.operators.sizing import is_small
from laplake.sources.feeds import Feeds
from laplake.sources.schemas import NUMBERED_FEEDS, table_name
from laplake.sources.views import filter_by_sessions, ready_sessions


def build_log(feed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the full feed for the given sessions, adding a row index and session metadata."""
    # Indexing scans its input more than once, so join first only if the join needs no shuffle.
    if is_small(sessions):
        return index_feed(add_session_metadata(feed, sessions))
    return add_session_metadata(index_feed(feed), sessions)


def session_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count and latest arrival time per feed for each ready session."""
    feeds = Feeds(spark, source)
    arrivals = union_by_name(
        with_constants(
            feeds[feed].select("session_ref", "received_at"), feed=table_name(feed)
        )
        for feed in NUMBERED_FEEDS
    )
    feed_stats = arrivals.groupBy("session_ref", "feed").agg(
        count("*").alias("row_count"), F.max("received_at").alias("last_received")
    )
    return filter_by_sessions(feed_stats, ready_sessions(feeds.sessions))


def tagged_events(spark: SparkSession, source: str) -> DataFrame:
    """Union status reports and flags into one log, tagging each row with its source dataset."""
    feeds = Feeds(spark, source)
    statuses = feeds.status.select("session_ref", "seq", "ts", "status")
    flags = feeds.race_control.select("session_ref", "seq", "ts", "flag")
    return union_by_name(
        [
            with_constants(statuses, dataset="status"),
            with_constants(flags, dataset="race_control"),
        ]
    )
