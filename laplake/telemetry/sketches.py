"""Approximate per-circuit aggregates, using sketches that merge without shuffling raw samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from laplake.sources.feeds import Feeds
from laplake.sources.views import (
    DECIMETRES_PER_METRE,
    is_moving,
    position_fixes,
    with_circuit,
)

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2**14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_speed_quantiles(car_data: DataFrame, sessions: DataFrame) -> DataFrame:
    """Estimate moving cars' speed quantiles per circuit and year, with an exact sample count."""
    speeds = (
        car_data.where(is_moving()).select("session_ref", "seq", "speed").distinct()
    )
    estimates = percentile_approx("speed", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        with_circuit(speeds, sessions, "year")
        .groupBy("circuit", "year")
        .agg(
            count("*").alias("sample_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def estimate_distinct_cells(pos_data: DataFrame, sessions: DataFrame) -> DataFrame:
    """Estimate the number of distinct one-metre grid cells with a fix, per circuit and year.

    Rows with a null year are rollups over all years.
    """
    cell_hash = xxhash64(*[floor(col(axis) / DECIMETRES_PER_METRE) for axis in "xy"])
    by_session = (
        position_fixes(pos_data)
        .groupBy("session_ref")
        .agg(
            count("*").alias("fixes"),
            hll_sketch_agg(cell_hash, SKETCH_BITS).alias("cells"),
        )
    )
    sketches = with_circuit(by_session, sessions, "year")
    return sketches.groupingSets(
        [["circuit", "year"], ["circuit"]], "circuit", "year"
    ).agg(
        F.sum("fixes").alias("fix_count"),
        hll_sketch_estimate(hll_union_agg("cells")).alias("cell_count"),
    )


def approx_speed_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return approximate speed quantiles per circuit and year."""
    feeds = Feeds(spark, source)
    return estimate_speed_quantiles(feeds.car_data, feeds.sessions)


def approx_track_cells(spark: SparkSession, source: str) -> DataFrame:
    """Return the approximate track area used at each circuit, as a count of grid cells."""
    feeds = Feeds(spark, source)
    return estimate_distinct_cells(feeds.pos_data, feeds.sessions)
