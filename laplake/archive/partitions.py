"""Write tables partitioned by session or season, in the Hive-style layout that Spark discovers."""

import re
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from laplake.operators.sizing import max_shuffle_partitions
from laplake.storage import files
from laplake.storage.loads import ROWS_PER_FILE
from laplake.storage.task_reads import ROW_IN_FILE, read_listed_files
from laplake.storage.task_writes import (
    collect_group_folders,
    gather,
    is_arrow_compatible,
    tasks_can_rename,
    write_groups,
)
from laplake.storage.visits import Folder, run_folder_action

_RESERVED_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def _partition_dir_name(key: str, value: int | str | None) -> str:
    text = "__HIVE_DEFAULT_PARTITION__" if value in (None, "") else str(value)
    return f"{key}=" + _RESERVED_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", text)


def _place(staging: Folder, *group, keys: Sequence[str]) -> Iterator[tuple]:
    """Move a group's output into its partition of the staged table, and yield the files there."""
    *partition_values, folders = group
    partition = "/".join(map(_partition_dir_name, keys, partition_values))
    # If the folder is missing, an earlier attempt of this task already moved it.
    if staging.exists(group_folder := gather(staging, folders)):
        staging.rename(group_folder, f"table/{partition}")
    for name in staging.list_names(f"table/{partition}"):
        yield f"{partition}/{name}", *partition_values


def _write_in_tasks(
    df: DataFrame, keys: Sequence[str], staging: str, table_path: str
) -> DataFrame:
    spark = df.sparkSession
    data_schema = df.drop(*keys).schema
    written_groups = write_groups(
        df, keys, data_schema.names, staging, "rows", ROWS_PER_FILE
    )
    listing_schema = f"_path string, {StructType([written_groups.schema[key] for key in keys]).toDDL()}"
    listing = run_folder_action(
        collect_group_folders(written_groups, *keys),
        staging,
        partial(_place, keys=keys),
        listing_schema,
    )
    files.create_file(spark, f"{staging}/table/_SUCCESS")
    files.rename(spark, f"{staging}/table", table_path)
    listing = listing.repartition(max_shuffle_partitions(listing), "_path")
    return read_listed_files(listing, table_path, data_schema).drop(ROW_IN_FILE)


def write_partitioned(
    df: DataFrame, keys: Sequence[str], folder: str, name: str
) -> DataFrame:
    """Write a new partitioned table ``name`` under ``folder``, and read it back.

    Rows with equal ``keys`` must be contiguous. Row order is preserved within each partition when
    its files are read in name order.
    """
    spark = df.sparkSession
    root = files.qualify_path(df.sparkSession, folder)
    table_path = f"{root}/{name}"
    if is_arrow_compatible(df.schema) and not files.exists(spark, table_path):
        with files.temporary_folder(spark, f"{root}/_staging") as staging:
            if tasks_can_rename(staging):
                return _write_in_tasks(df, keys, staging, table_path)
    indexed_df = df.withColumn("of_row", monotonically_increasing_id())
    writer = indexed_df.sortWithinPartitions(*keys, "of_row").drop("of_row").write
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(table_path, None, keys)
    return spark.read.schema(df.schema).parquet(table_path)
