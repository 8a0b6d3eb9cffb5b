"""Traffic detection: a fixed-radius neighbour search among cars at the same timestamp.

Positions are partitioned into grid tiles, and each fix is replicated to every tile within range, so
each group is one tile at one timestamp. Within a group, cars with identical coordinates collapse to
one weighted point, and a sweep line along ``x`` compares only points that could be in range. This
bounds the work per point by the surrounding area, even if all cars share one position, and avoids
materializing car pairs as rows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, floor, lit, sequence

from laplake.functions.batches import is_group_start, rebatch_by_group
from laplake.keys import CAR
from laplake.sources.feeds import Feeds
from laplake.sources.views import DECIMETRES_PER_METRE, position_fixes

# Search radius, in decimetres.
TRAFFIC_RANGE = 500
_TILE_SIDE = 8 * TRAFFIC_RANGE

_TILE_KEY = ["ts", "session_ref", "tile_x", "tile_y"]
_TRAFFIC_SCHEMA = (
    "session_ref bigint, driver_number string, ts timestamp_ntz, nearest_number string,"
    " distance double, neighbour_count bigint"
)


def _sweep(fixes: pa.RecordBatch) -> pa.RecordBatch:
    """Find the nearest car and neighbour count for each fix in its own tile (``is_home``).

    The batch must contain complete tiles, each sorted by ``x``, ``y`` and driver number.
    """
    is_point_start = is_group_start(fixes, [*_TILE_KEY, "x", "y"])
    first_row = np.flatnonzero(is_point_start)
    point_ids = np.cumsum(is_point_start) - 1
    tile_ids = np.cumsum(is_group_start(fixes, _TILE_KEY))[first_row]
    x, y = (fixes[axis].to_numpy()[first_row] for axis in "xy")
    driver_rank = pc.rank(fixes["driver_number"]).to_numpy()

    car_counts = np.bincount(point_ids)
    neighbour_counts = car_counts - 1
    nearest = first_row.copy()
    min_sq_dist = np.where(car_counts > 1, 0, np.inf)
    idx, offset = np.arange(len(first_row) - 1), 1
    while len(idx):
        idx = idx[
            (tile_ids[idx + offset] == tile_ids[idx])
            & (x[idx + offset] - x[idx] <= TRAFFIC_RANGE)
        ]
        sq_dist = (x[idx + offset] - x[idx]) ** 2 + (y[idx + offset] - y[idx]) ** 2
        in_range = idx[sq_dist <= TRAFFIC_RANGE**2]
        sq_dist = sq_dist[sq_dist <= TRAFFIC_RANGE**2]
        for src, dst in [(in_range, in_range + offset), (in_range + offset, in_range)]:
            neighbour_counts[src] += car_counts[dst]
            wins_tie = (sq_dist == min_sq_dist[src]) & (
                driver_rank[first_row[dst]] < driver_rank[nearest[src]]
            )
            is_nearer = (sq_dist < min_sq_dist[src]) | wins_tie
            min_sq_dist[src[is_nearer]], nearest[src[is_nearer]] = (
                sq_dist[is_nearer],
                first_row[dst[is_nearer]],
            )
        offset += 1
        idx = idx[idx + offset < len(first_row)]

    output_rows = np.flatnonzero(
        np.asarray(fixes["is_home"]) & (neighbour_counts[point_ids] > 0)
    )
    point_ids = point_ids[output_rows]
    # Co-located cars all match the first car at that point, which itself matches the second.
    traffic_cols = {
        "nearest_number": fixes["driver_number"].take(
            nearest[point_ids] + (nearest[point_ids] == output_rows)
        ),
        "distance": np.sqrt(min_sq_dist[point_ids]) / DECIMETRES_PER_METRE,
        "neighbour_count": neighbour_counts[point_ids],
    }
    return pa.record_batch(
        {name: fixes[name].take(output_rows) for name in [*CAR, "ts"]} | traffic_cols
    )


def find_traffic(pos_data: DataFrame) -> DataFrame:
    """Return the neighbour count, nearest car and its distance in metres for each fix in traffic."""
    fixes = position_fixes(pos_data).select(*CAR, "ts", "x", "y")
    is_home = lit(True)
    for axis in "xy":
        min_tile, home_tile, max_tile = (
            floor((col(axis) + offset) / _TILE_SIDE)
            for offset in (-TRAFFIC_RANGE, 0, TRAFFIC_RANGE)
        )
        fixes = fixes.withColumn(f"tile_{axis}", explode(sequence(min_tile, max_tile)))
        is_home &= col(f"tile_{axis}") == home_tile

    def sweep_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_sweep, rebatch_by_group(batches, _TILE_KEY))

    tiles = fixes.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "x", "y", "driver_number"
    )
    return tiles.withColumn("is_home", is_home).mapInArrow(
        sweep_partition, _TRAFFIC_SCHEMA
    )


def nearest_car(spark: SparkSession, source: str) -> DataFrame:
    """Return the timestamps at which each car is in traffic, along with the nearest car."""
    return find_traffic(Feeds(spark, source).pos_data)
