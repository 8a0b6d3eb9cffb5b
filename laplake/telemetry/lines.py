"""Race lines: the x/y trajectory of each lap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
)

from laplake.functions.geometry import project_onto_loop, simplify_path
from laplake.keys import LAP_KEY
from laplake.operators.joins import join_lookup
from laplake.sources.feeds import Feeds
from laplake.sources.views import (
    DECIMETRES_PER_METRE,
    in_current_laps,
    is_timed,
    position_fixes,
)
from laplake.storage.scratch import materialize

# Minimum number of position fixes for a lap to be used as the reference line.
MIN_LINE_FIXES = 10
SIMPLIFY_METRES = 10


def race_lines(pos_data: DataFrame, laps: DataFrame) -> DataFrame:
    """Return the ``lap_time`` and time-ordered ``path`` of each current lap with position fixes."""
    fixes = in_current_laps(position_fixes(pos_data), laps, "lap_time")
    return fixes.groupBy(*LAP_KEY, "lap_time").agg(
        count("*").alias("fix_count"),
        sort_array(collect_list(struct("ts", "x", "y"))).alias("path"),
    )


def measure_deviation(lines: DataFrame) -> DataFrame:
    """Compute each lap's mean and max deviation, in metres, from the session's fastest lap."""
    lines = materialize(lines, "race-lines")
    fastest_laps = (
        lines.where(is_timed() & (col("fix_count") >= MIN_LINE_FIXES))
        .groupBy("session_ref")
        .agg(
            F.min(struct("lap_time", "driver_number", "lap_number", "path")).alias(
                "fastest"
            )
        )
    )
    is_fastest = (col("driver_number") == col("fastest.driver_number")) & (
        col("lap_number") == col("fastest.lap_number")
    )
    deviations = (
        join_lookup(lines, fastest_laps, ["session_ref"])
        .where(~is_fastest)
        .withColumn("distances", project_onto_loop("path", "fastest.path").distance)
    )
    total_deviation = aggregate(
        "distances", lit(0.0), lambda acc, distance: acc + distance
    )
    return deviations.select(
        *LAP_KEY,
        "fix_count",
        (total_deviation / col("fix_count") / DECIMETRES_PER_METRE).alias(
            "mean_deviation"
        ),
        (array_max("distances") / DECIMETRES_PER_METRE).alias("max_deviation"),
    )


def simplify_lines(
    lines: DataFrame, tolerance_metres: float = SIMPLIFY_METRES
) -> DataFrame:
    """Simplify each path to the fewest fixes that keep it within ``tolerance_metres`` of the rest."""
    flagged = lines.withColumn(
        "keep", simplify_path("path", tolerance_metres * DECIMETRES_PER_METRE)
    )
    simplified_path = F.filter("path", lambda _, index: col("keep")[index])
    return flagged.select(*LAP_KEY, "fix_count", simplified_path.alias("kept"))


def race_line_deviation(spark: SparkSession, source: str) -> DataFrame:
    """Return each lap's deviation from the race line of its session's fastest lap."""
    feeds = Feeds(spark, source)
    return measure_deviation(race_lines(feeds.pos_data, feeds.laps))


def race_line_simplify(spark: SparkSession, source: str) -> DataFrame:
    """Return each lap's race line, simplified for map rendering and storage."""
    feeds = Feeds(spark, source)
    return simplify_lines(race_lines(feeds.pos_data, feeds.laps))
