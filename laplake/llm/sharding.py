"""Shard a corpus by proportional stratified interleaving.

Rows are ranked within each source in a seeded random order. Sorting all rows by rank divided by
source size interleaves the sources evenly, so any contiguous range has the same source distribution
as the corpus. The sequence is then split into equal-sized shards. Both rankings run blockwise on
keys only, so they scale to sources of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, lit, struct

from laplake.functions.columns import named
from laplake.llm.rows import draw, add_duplicate_index, restore_rows_by_key, row_key
from laplake.operators.joins import join_lookup
from laplake.operators.sizing import max_shuffle_partitions
from laplake.operators.windows import row_number, with_blockwise_windows
from laplake.storage.scratch import materialize

_BLOCKS_PER_TASK = 8


def assign_shards(
    docs: DataFrame, num_shards: int, stratify_by: str = "source", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within the shard, both numbered consecutively from 0.

    Shard sizes differ by at most one row, and the result is independent of input partitioning and
    order. Null is treated as its own stratum. Ids and texts may be null or of any length. Duplicate
    rows are assigned independently, so they are scattered. If there are fewer rows than shards,
    some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_blocks = max_shuffle_partitions(docs) * _BLOCKS_PER_TASK
    # Wrap the stratum in a struct to make the join key null-safe.
    keys = docs.select(
        row_key(docs).alias("key"), struct(named(stratify_by)).alias("stratum")
    )
    keys = add_duplicate_index(keys).withColumn(
        "draw", draw(lit(seed), "key", "repeat")
    )
    keys = materialize(keys, "shard-keys")
    total_rows = max(1, keys.count())

    order_cols = ["draw", "key", "repeat"]
    block_id = floor(col("draw") * num_blocks)
    ranked = with_blockwise_windows(
        keys, ["stratum"], order_cols, block_id, rescan=True, rank=row_number()
    )
    stratum_sizes = materialize(keys.groupBy("stratum").count(), "shard-strata")
    relative_ranks = join_lookup(ranked, stratum_sizes, ["stratum"]).select(
        *order_cols, ((col("rank") - 0.5) / col("count")).alias("fraction")
    )
    block_id = floor(col("fraction") * num_blocks)
    interleaved = with_blockwise_windows(
        relative_ranks, [], ["fraction", *order_cols], block_id, place=row_number()
    )

    shard = expr(f"(place - 1) * {num_shards}L DIV {total_rows}L").cast("int")
    slot = expr(
        f"place - 1 - (shard * {total_rows}L + {num_shards - 1}) DIV {num_shards}"
    )
    assignments = interleaved.withColumn("shard", shard).select(
        "key", "shard", slot.alias("slot")
    )
    return restore_rows_by_key(docs, assignments)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet directory per shard. Reading its files in name order yields ``slot`` order."""
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)
