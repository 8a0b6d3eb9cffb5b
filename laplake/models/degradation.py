"""Estimate tyre degradation: the lap time lost as a tyre ages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_sxx, regr_sxy, try_divide

from laplake.analysis.lap_times import filter_representative_laps
from laplake.functions.clock import SECOND
from laplake.keys import CAR
from laplake.sources.feeds import Feeds
from laplake.sources.views import (
    current_laps_by_car,
    has_compound,
    filter_by_sessions,
    filter_by_session_type,
    with_circuit,
)


def fit_degradation(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Fit the least-squares slope of lap time on tyre age per circuit and compound.

    Each car has its own intercept (a fixed effect), so the slope is a ratio of summed per-car
    centred moments. It is null if no car ran the compound at two different tyre ages.
    """
    columns = ["lap_time", "pit_in", "pit_out", "compound", "tyre_life"]
    laps_with_tyre_data = current_laps_by_car(
        filter_by_sessions(laps, sessions), *columns
    ).where(has_compound() & col("tyre_life").isNotNull())
    lap_seconds = col("lap_time") / SECOND
    car_stats = (
        filter_representative_laps(laps_with_tyre_data, "compound")
        .groupBy(*CAR, "compound")
        .agg(
            count("*").alias("laps"),
            regr_sxy(lap_seconds, "tyre_life").alias("covariation"),
            regr_sxx(lap_seconds, "tyre_life").alias("variation"),
        )
    )
    return (
        with_circuit(car_stats, sessions)
        .groupBy("circuit", "compound")
        .agg(
            F.sum("laps").alias("lap_count"),
            count("*").alias("car_count"),
            try_divide(F.sum("covariation"), F.sum("variation")).alias(
                "seconds_per_lap"
            ),
        )
    )


def tyre_degradation(spark: SparkSession, source: str) -> DataFrame:
    """Return seconds lost per lap of tyre age by circuit and compound, for races and sprints."""
    feeds = Feeds(spark, source)
    return fit_degradation(feeds.laps, filter_by_session_type(feeds.sessions, "R", "S"))
