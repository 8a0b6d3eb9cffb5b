"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

_ROWS_PER_SALT = 64


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a lookup table with few rows per key.

    Spark broadcasts a small lookup, and otherwise AQE splits skewed partitions at run time. With a
    plain join on ``session_ref``, it would skip that split to reuse the partitioning for the next
    per-car or per-lap step, leaving a whole session in one task. Null-safe equality avoids this by
    partitioning on an expression that no downstream step can reuse. Null keys still never
    match.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    lookup = lookup.dropna(subset=list(keys)).withColumnsRenamed(key_aliases)
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup, conditions, how).drop(*key_aliases.values())


def self_join_pairs(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Self-join each group into row pairs, for outputs that are inherently pairwise.

    Returns ``keys`` and two structs, ``a`` and ``b``, of ``order_col`` and ``columns``, with the
    lower ``order_col`` value in ``a``. Large groups are salted in proportion to their size to
    distribute their pairs across tasks.
    """
    members = df.select(*keys, struct(order_col, *columns).alias("member"))
    salt_counts = members.groupBy(*keys).agg(
        ceil(count("*") / _ROWS_PER_SALT).alias("salts")
    )
    members = join_lookup(members, salt_counts, keys)
    hashed_salt = pmod(xxhash64("member"), col("salts"))
    exploded_salt = explode(sequence(lit(0), col("salts") - 1))
    left = members.select(*keys, hashed_salt.alias("salt"), col("member").alias("a"))
    right = members.select(*keys, exploded_salt.alias("salt"), col("member").alias("b"))
    pairs = left.join(right, [*keys, "salt"])
    return pairs.where(col("a")[order_col] < col("b")[order_col]).drop("salt")
