"""Lap-by-lap comparisons between two drivers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when, zeroifnull

from laplake.datasets.drivers import pivot_attributes
from laplake.functions.columns import explode_literals
from laplake.functions.text import is_car_number
from laplake.keys import CAR
from laplake.operators.joins import self_join_pairs
from laplake.operators.latest import get_latest_records
from laplake.operators.sizing import prune_scan
from laplake.plans.requests import compare_requests
from laplake.plans.resolve import resolve_by_name
from laplake.sources.feeds import Feeds
from laplake.sources.views import current_laps, current_results, filter_by_sessions
from laplake.storage.scratch import materialize

_SELECTION_KEY = ["session_ref", "driver"]
_SELECTED_LAP_COLUMNS = [
    *_SELECTION_KEY,
    "seq",
    "driver_number",
    "lap_number",
    "lap_time",
]


def select_driver_laps(laps: DataFrame, selections: DataFrame) -> DataFrame:
    """Filter laps to the (``session_ref``, ``driver``) pairs in ``selections``, adding ``driver``.

    An all-digit ``driver`` is matched as a car number; anything else as a three-letter code.
    """
    identifiers = array(
        when(is_car_number("driver_number"), col("driver_number")),
        when(~is_car_number("driver_code"), col("driver_code")),
    )
    return laps.withColumn("driver", explode(identifiers)).join(
        selections, _SELECTION_KEY, "left_semi"
    )


def _explode_sides(
    pairs: DataFrame, output_col: str, col_a: str, col_b: str
) -> DataFrame:
    sides = pairs.withColumn("side", explode_literals("ab"))
    return sides.withColumn(
        output_col, when(col("side") == "a", col(col_a)).otherwise(col(col_b))
    )


def _align_lap_times(lap_series: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg_exprs = [
        F.max(when(col("side") == side, col("lap_time"))).alias(f"lap_time_{side}")
        for side in "ab"
    ]
    pivoted = lap_series.groupBy(*keys).agg(*agg_exprs)
    return pivoted.withColumn("difference", col("lap_time_a") - col("lap_time_b"))


def build_lap_series(feeds: Feeds, requests: DataFrame) -> DataFrame:
    """Build the lap-time series for both sides of each request, using the latest record per lap."""
    resolved = resolve_by_name(requests, feeds.schedule, feeds.sessions)
    matched = resolved.where(col("outcome") == "found")
    sides = _explode_sides(matched, "driver", "driver_a", "driver_b")
    sides = materialize(sides.select("request_id", "side", *_SELECTION_KEY), "sides")
    laps = filter_by_sessions(prune_scan(feeds.laps, sides, "session_ref"), sides)
    lap_times = get_latest_records(
        select_driver_laps(laps, sides), [*_SELECTION_KEY, "lap_number"], ["lap_time"]
    )
    return sides.join(lap_times, _SELECTION_KEY).select(
        "request_id", "side", *_SELECTION_KEY, "lap_number", "lap_time"
    )


def compare_drivers(feeds: Feeds, requests: DataFrame) -> DataFrame:
    """Compare two drivers' lap times for each request, resolving the session by event name.

    Requests have ``request_id``, ``series_id``, ``year``, ``event_name``, ``session_type``,
    ``driver_a`` and ``driver_b``. Laps driven by only one of the drivers are kept. Requests that
    match no loaded session produce no rows.
    """
    return _align_lap_times(
        build_lap_series(feeds, requests), ["request_id", "lap_number", "session_ref"]
    )


def compare_teammates(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Compare lap times for each team-mate pair in a session, with the cumulative difference."""
    cars = current_results(results, "team_name")
    pairs = self_join_pairs(cars, ["session_ref", "team_name"], "driver_number").select(
        "session_ref",
        "team_name",
        col("a.driver_number").alias("number_a"),
        col("b.driver_number").alias("number_b"),
    )
    sides = _explode_sides(pairs, "driver_number", "number_a", "number_b")
    pair_key = ["session_ref", "number_a", "number_b"]
    lap_series = sides.join(current_laps(laps, "lap_time"), CAR).repartition(*pair_key)
    running_difference = F.sum("difference").over(
        Window.partitionBy(*pair_key).orderBy("lap_number")
    )
    aligned = _align_lap_times(lap_series, [*pair_key, "lap_number", "team_name"])
    return aligned.withColumn("running_difference", zeroifnull(running_difference))


def compare_lap_times(spark: SparkSession, source: str) -> DataFrame:
    """Return the lap-by-lap comparison for every compare request in the source."""
    feeds = Feeds(spark, source)
    return compare_drivers(feeds, compare_requests(feeds))


def lap_time_series(spark: SparkSession, source: str) -> DataFrame:
    """Return both lap-time series for every compare request, in long format for plotting."""
    feeds = Feeds(spark, source)
    return build_lap_series(feeds, compare_requests(feeds))


def pick_driver_number(spark: SparkSession, source: str) -> DataFrame:
    """Return the lap rows for every entrant, selected by car number."""
    feeds = Feeds(spark, source)
    selections = feeds.entrants.withColumnRenamed("driver_number", "driver")
    return select_driver_laps(feeds.laps, selections).select(*_SELECTED_LAP_COLUMNS)


def pick_driver_code(spark: SparkSession, source: str) -> DataFrame:
    """Return the lap rows for every driver in ``driver_info``, selected by three-letter code."""
    feeds = Feeds(spark, source)
    codes = pivot_attributes(feeds.driver_info, ["driver_code"])
    selections = codes.select("session_ref", col("driver_code").alias("driver"))
    return select_driver_laps(feeds.laps, selections).select(*_SELECTED_LAP_COLUMNS)


def teammate_lap_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Return the lap-by-lap comparison for every pair of team-mates in every session."""
    feeds = Feeds(spark, source)
    return compare_teammates(feeds.results, feeds.laps)
