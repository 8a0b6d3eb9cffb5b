"""Find similar laps by nearest-neighbour search over speed profiles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    monotonically_increasing_id,
    size,
    when,
)

from laplake.functions.columns import div
from laplake.keys import CAR, LAP_KEY
from laplake.operators.neighbours import LEAF_SIZE, nearest_neighbours
from laplake.sources.feeds import Feeds
from laplake.sources.views import in_current_laps, speed_samples, with_circuit
from laplake.storage.scratch import materialize

PROFILE_PARTS = 8
NUM_MATCHES = 3


def speed_profiles(feeds: Feeds) -> DataFrame:
    """Return each lap's ``circuit`` and mean speed per equal-width time bucket.

    Laps with an empty bucket are dropped.
    """
    start = col("start_tick")
    bucket = div((col("tick") - start) * PROFILE_PARTS, col("end_tick") - start)
    means = [avg(when(col("part") == n, col("speed"))) for n in range(PROFILE_PARTS)]
    profiles = (
        in_current_laps(speed_samples(feeds.car_data), feeds.laps)
        .withColumn("part", bucket)
        .groupBy(*LAP_KEY)
        .agg(array_compact(array(*means)).alias("profile"))
        .where(size("profile") == PROFILE_PARTS)
    )
    return with_circuit(profiles, feeds.sessions)


def match_profiles(
    profiles: DataFrame, num_matches: int = NUM_MATCHES, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Find each lap's exact nearest neighbours among other cars' laps at the same circuit."""
    with_ids = profiles.repartition(*CAR).withColumn(
        "id", monotonically_increasing_id()
    )
    with_owners = with_ids.withColumn(
        "owner", F.min("id").over(Window.partitionBy(*CAR))
    )
    laps = materialize(with_owners, "profiles")
    points = laps.withColumnsRenamed({"circuit": "group", "profile": "vector"})
    match_keys = laps.select(
        *[col(name).alias(f"match_{name}") for name in ["id", *LAP_KEY]]
    )
    return (
        nearest_neighbours(points, PROFILE_PARTS, num_matches, leaf_size)
        .join(laps.select("id", *LAP_KEY), "id")
        .join(match_keys, "match_id")
        .select(*LAP_KEY, "match_rank", *match_keys.columns[1:], "distance")
    )


def similar_laps(spark: SparkSession, source: str) -> DataFrame:
    """For each lap, find the three closest speed profiles from other cars at the same circuit."""
    return match_profiles(speed_profiles(Feeds(spark, source)))
