"""Build the schedule table, which lists every event in a season."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from laplake.keys import SEASON_KEY, WEEKEND_KEY
from laplake.operators.joins import join_lookup
from laplake.sources.feeds import Feeds


def normalise_events(schedule: DataFrame) -> DataFrame:
    """Rename ``season`` to ``year``, replacing any existing ``year``, and add ``is_testing``."""
    events = schedule.drop("year").withColumnRenamed("season", "year")
    return events.withColumn("is_testing", col("event_format").eqNullSafe("testing"))


def build_schedule(schedule: DataFrame, seasons: DataFrame | None = None) -> DataFrame:
    """Build the schedule table for the given seasons, or for all seasons by default."""
    events = normalise_events(schedule)
    if seasons is None:
        return events
    return join_lookup(events, seasons.select(*SEASON_KEY), SEASON_KEY, "left_semi")


def flag_testing(spark: SparkSession, source: str) -> DataFrame:
    """Return all events with a flag that distinguishes testing events from race weekends."""
    events = normalise_events(Feeds(spark, source).schedule)
    return events.select(*WEEKEND_KEY, "event_name", "event_format", "is_testing")
