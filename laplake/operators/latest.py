"""Deduplicate records by keeping the latest version per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from laplake.functions.columns import ColumnOrName


def get_latest_records(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], by: ColumnOrName = "seq"
) -> DataFrame:
    """Return ``keys`` and ``columns`` of the row with the highest ``by`` per key, preserving nulls.

    Uses an aggregate, so older versions and duplicates are reduced map-side before the shuffle.
    """
    latest = max_by(struct(*columns), by).alias("winner")
    return df.groupBy(*keys).agg(latest).select(*keys, "winner.*")
