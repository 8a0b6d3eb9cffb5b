"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from laplake.storage import files

_SCRATCH_FOLDER_PROPERTY = "laplake.scratch"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="laplake-"))
    return sc.getCheckpointDir()


def _scratch_root(spark: SparkSession) -> str:
    default_root = f"{_shared_folder(spark)}/laplake"
    return spark.sparkContext.getLocalProperty(_SCRATCH_FOLDER_PROPERTY) or default_root


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path in the shared scratch space."""
    return f"{_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's scratch tables to a temporary folder that is deleted on exit."""
    sc = spark.sparkContext
    previous_root = sc.getLocalProperty(_SCRATCH_FOLDER_PROPERTY)
    with files.temporary_folder(spark, _scratch_root(spark)) as folder:
        sc.setLocalProperty(_SCRATCH_FOLDER_PROPERTY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_FOLDER_PROPERTY, previous_root)


def save(rows: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint a DataFrame to Parquet, computing it once and truncating its lineage.

    The result survives executor loss. The files also give Spark accurate size statistics for
    deciding whether it is safe to broadcast.
    """
    return save(rows, scratch_folder(rows.sparkSession, label))


def materialize_sequentially(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: StructType, label: str
) -> DataFrame:
    """:func:`materialize` DataFrames into one table, writing each before requesting the next."""
    folder, paths = scratch_folder(spark, label), []
    for df in dfs:
        df.write.parquet(folder, mode="append")
        paths = [folder]
    return spark.read.schema(schema).parquet(*paths)


def materialize_and_clean_up(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``compute`` and delete its intermediate scratch tables."""
    folder = scratch_folder(spark, label)
    with short_lived_scratch(spark):
        return save(compute(), folder)
