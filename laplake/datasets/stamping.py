"""Session metadata and row index columns shared by all session tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from laplake.functions.columns import div
from laplake.keys import SESSION_METADATA_COLUMNS, WEEKEND_KEY
from laplake.operators.repeats import (
    collapse_duplicates,
    has_hot_duplicates,
    expand_duplicates,
)
from laplake.operators.windows import (
    RunningAggregate,
    row_number,
    running_sum,
    with_blockwise_windows,
)
from laplake.sources.feeds import Feeds
from laplake.sources.views import ready_sessions, with_session

# Storage sort order. session_type comes first because it is the partition column. The remaining
# keys enable data skipping by series, season and weekend using Parquet statistics.
SESSION_ORDER = ["session_type", *WEEKEND_KEY]

_INDEX_BLOCK_SIZE = 100_000


def add_session_metadata(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add session metadata to each row, replacing existing columns with the same names."""
    return with_session(
        df.drop(*SESSION_METADATA_COLUMNS), sessions, *SESSION_METADATA_COLUMNS
    )


def _apply_index_window(
    df: DataFrame, order_by: list[str], aggregate: RunningAggregate
) -> DataFrame:
    block = div(order_by[0], _INDEX_BLOCK_SIZE)
    return with_blockwise_windows(
        df, ["session_ref"], order_by, block, rescan=True, row_index=aggregate
    )


def add_row_index(df: DataFrame, sort_column: str, *tie_breakers: str) -> DataFrame:
    """Add a zero-based ``row_index`` within each session, ordered by an integer column."""
    numbered = _apply_index_window(df, [sort_column, *tie_breakers], row_number())
    return numbered.withColumn("row_index", col("row_index") - 1)


def index_feed(feed: DataFrame) -> DataFrame:
    """Add ``row_index`` in source order. Duplicates are kept and get consecutive indexes."""
    if not has_hot_duplicates(feed):
        return add_row_index(feed, "seq")
    totals = _apply_index_window(
        collapse_duplicates(feed, "_copies"), ["seq"], running_sum("_copies")
    )
    return expand_duplicates(totals, "_copies", "row_index")


def stamp_session(spark: SparkSession, source: str) -> DataFrame:
    """Return the entrants of all ready sessions, with session metadata added."""
    feeds = Feeds(spark, source)
    return add_session_metadata(feeds.entrants, ready_sessions(feeds.sessions))


def row_index(spark: SparkSession, source: str) -> DataFrame:
    """Return every lap feed row with a contiguous per-session index in source order."""
    laps = Feeds(spark, source).laps
    return index_feed(laps.select("session_ref", "seq", "driver_number", "lap_number"))
