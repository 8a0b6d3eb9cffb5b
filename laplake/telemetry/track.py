"""Track position: time alignment of the car and position feeds, and circuit speed maps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, struct, when

from laplake.functions.clock import SECOND
from laplake.functions.columns import count_if
from laplake.keys import CAR
from laplake.operators.timeline import car_slot_window, interleave, is_original
from laplake.sources.feeds import Feeds
from laplake.sources.views import has_speed, is_fix, with_circuit

MAX_BRIDGED_GAP = 5 * SECOND
MAX_SAMPLE_AGE = 2 * SECOND

# Side length of a map grid cell, in decimetres.
MAP_CELL_SIZE = 200


def _nearest_non_null(window_func: str, column: str) -> Column:
    """Return the previous (``lag``) or next (``lead``) non-null value for an interleaved row."""
    return expr(f"{window_func}({column}) IGNORE NULLS").over(car_slot_window("feed"))


def _interpolate(
    interleaved: DataFrame, is_known: Column, channels: list[str]
) -> DataFrame:
    """Return the second feed's rows with ``channels`` linearly interpolated from the first feed.

    The first feed sorts first on equal timestamps, so an exact match is the preceding row.
    """
    neighbours = {
        "before": _nearest_non_null("lag", "known"),
        "after": _nearest_non_null("lead", "known"),
    }
    targets = (
        interleaved.withColumn("known", when(is_known, struct("tick", *channels)))
        .withColumns(neighbours)
        .where((col("feed") == 1) & is_original())
    )
    tick = col("tick")
    before = col("before")
    after = col("after")
    is_exact = before.tick == tick
    can_interpolate = after.tick - before.tick <= MAX_BRIDGED_GAP
    fraction = (tick - before.tick) / (after.tick - before.tick)
    values = {
        name: when(is_exact, before[name]).when(
            can_interpolate, before[name] + (after[name] - before[name]) * fraction
        )
        for name in channels
    }
    method = (
        when(is_exact, "exact").when(can_interpolate, "interpolated").otherwise("none")
    )
    return targets.withColumns({**values, "method": method}).drop(
        "feed", "known", *neighbours
    )


def locate_samples(car_data: DataFrame, pos_data: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and the positioning ``method`` to each car sample, keeping timeline columns.

    The method is ``exact`` if a fix has the same timestamp, ``interpolated`` if the surrounding
    fixes are at most ``MAX_BRIDGED_GAP`` apart, and ``none`` otherwise.
    """
    interleaved = interleave(
        (pos_data, ["x", "y"]), (car_data, ["speed"]), margin=MAX_BRIDGED_GAP
    )
    return _interpolate(interleaved, is_fix(), ["x", "y"])


def fixes_with_speed(pos_data: DataFrame, car_data: DataFrame) -> DataFrame:
    """Add ``speed`` to each fix where known, like :func:`locate_samples` with the feeds swapped."""
    interleaved = interleave(
        (car_data, ["speed"]), (pos_data, ["x", "y"]), margin=MAX_BRIDGED_GAP
    )
    return _interpolate(interleaved, has_speed(), ["speed"]).where(is_fix())


def build_speed_map(
    pos_data: DataFrame, car_data: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Aggregate speed and braking per circuit and grid cell, using fixes with a recent car sample."""
    # As-of join: car samples sort first on equal timestamps, so the lag includes exact matches.
    interleaved = interleave(
        (car_data, ["speed", "brake"]), (pos_data, ["x", "y"]), margin=MAX_SAMPLE_AGE
    )
    sample = col("sample")
    matched_fixes = (
        interleaved.withColumn(
            "sample", when(has_speed(), struct("tick", "speed", "brake"))
        )
        .withColumn("sample", _nearest_non_null("lag", "sample"))
        .where(is_fix() & is_original() & (col("tick") - sample.tick <= MAX_SAMPLE_AGE))
    )
    cell_cols = {f"cell_{axis}": floor(col(axis) / MAP_CELL_SIZE) for axis in "xy"}
    by_session = (
        matched_fixes.withColumns(cell_cols)
        .groupBy("session_ref", *cell_cols)
        .agg(
            count("*").alias("fixes"),
            F.sum(sample.speed).alias("speed_sum"),
            F.max(sample.speed).alias("top_speed"),
            count_if(sample.brake).alias("braking"),
        )
    )
    return (
        with_circuit(by_session, sessions)
        .groupBy("circuit", *cell_cols)
        .agg(
            F.sum("fixes").alias("fix_count"),
            (F.sum("speed_sum") / F.sum("fixes")).alias("mean_speed"),
            F.max("top_speed").alias("top_speed"),
            (F.sum("braking") / F.sum("fixes")).alias("brake_share"),
        )
    )


def merge_car_position(spark: SparkSession, source: str) -> DataFrame:
    """Return each car sample with the car's track position at that timestamp."""
    feeds = Feeds(spark, source)
    located = locate_samples(feeds.car_data, feeds.pos_data)
    return located.select(*CAR, "ts", "speed", "x", "y", "method")


def track_speed_map(spark: SparkSession, source: str) -> DataFrame:
    """Return a speed and braking map for each circuit, aggregated over all its sessions."""
    feeds = Feeds(spark, source)
    return build_speed_map(feeds.pos_data, feeds.car_data, feeds.sessions)
