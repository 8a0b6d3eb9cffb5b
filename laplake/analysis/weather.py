"""Weather conditions per session and per lap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from laplake.functions.columns import share, count_if
from laplake.operators.asof import with_log_windows, join_asof
from laplake.operators.latest import get_latest_records
from laplake.operators.windows import previous_non_null
from laplake.sources.feeds import Feeds
from laplake.sources.views import current_laps

WEATHER_COLUMNS = ("air_temp", "track_temp", "wind_speed", "rainfall")


def with_weather(laps: DataFrame, weather: DataFrame, *columns: str) -> DataFrame:
    """Join weather columns as of ``lap_start``. The reading time is available as ``weather_ts``."""
    readings = weather.withColumn("weather_ts", col("ts"))
    return join_asof(laps, "lap_start", readings, ["session_ref"], columns)


def summarise_weather(weather: DataFrame) -> DataFrame:
    """Aggregate temperature, wind and rain by session, using the latest record per timestamp."""
    readings = get_latest_records(weather, ["session_ref", "ts"], WEATHER_COLUMNS)
    rainfall = col("rainfall")
    return (
        with_log_windows(
            readings, ["session_ref"], ["ts"], was_raining=previous_non_null("rainfall")
        )
        .groupBy("session_ref")
        .agg(
            count("*").alias("reading_count"),
            F.min("air_temp").alias("min_air_temp"),
            F.max("air_temp").alias("max_air_temp"),
            avg("track_temp").alias("mean_track_temp"),
            F.max("wind_speed").alias("max_wind_speed"),
            share(rainfall).alias("rain_share"),
            count_if(rainfall & ~col("was_raining").eqNullSafe(True)).alias(
                "rain_spells"
            ),
            F.min(when(rainfall, col("ts"))).alias("first_rain"),
        )
    )


def lap_weather(spark: SparkSession, source: str) -> DataFrame:
    """Return every current lap with the latest weather reading as of its start time."""
    feeds = Feeds(spark, source)
    laps = current_laps(feeds.laps, "lap_time", "lap_start")
    return with_weather(laps, feeds.weather, "weather_ts", *WEATHER_COLUMNS).drop(
        "lap_start"
    )


def weather_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return a weather summary per session, for identifying wet, hot or windy sessions."""
    return summarise_weather(Feeds(spark, source).weather)
