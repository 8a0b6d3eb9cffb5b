"""Write one folder of Parquet files per group of rows, for data with many small groups.

Spark's writer adds many milliseconds of overhead per file, then commits the files sequentially.
Here each task writes its groups with Arrow and returns only the output locations to Spark.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, sort_array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, MapType, NumericType, StructType

from laplake.functions.columns import named
from laplake.storage import files
from laplake.storage.scratch import materialize
from laplake.storage.visits import Folder, TaskFolder

_BYTES_PER_ROW_GROUP = 32 * 2**20
_PRIMITIVE_TYPES = ("boolean", "string", "binary", "date", "timestamp", "timestamp_ntz")
_ARROW_CODECS = {"uncompressed": "none", "lz4_raw": "lz4", "lzo": "snappy"}
_LARGE_VALUE_TYPES = ("binary", "array", "map", "struct")
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNLIMITED_BYTES = str(2**31 - 1)


def tasks_can_rename(folder: str) -> bool:
    """Return whether tasks can access a qualified path and atomically rename its subfolders."""
    return folder.startswith(("file:", "hdfs:", "viewfs:")) and files.tasks_reach(
        folder
    )


def is_arrow_compatible(kind: DataType) -> bool:
    """Return whether Arrow and Spark use the same Parquet representation for a data type."""
    if isinstance(kind, StructType):
        return all(is_arrow_compatible(field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        return is_arrow_compatible(kind.elementType)
    if isinstance(kind, MapType):
        return is_arrow_compatible(kind.keyType) and is_arrow_compatible(kind.valueType)
    return isinstance(kind, NumericType) or kind.simpleString() in _PRIMITIVE_TYPES


def iter_key_runs(keys: Sequence[pa.Array]) -> Iterator[tuple[tuple, int, int]]:
    """Return ``(key, start, end)`` for each run of equal keys. The arrays must be non-empty."""
    codes = [key.dictionary_encode("encode").indices.to_numpy() for key in keys]
    starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0)).tolist()
    key_values = zip(*[key.take(starts).to_pylist() for key in keys], strict=True)
    return zip(key_values, starts, [*starts[1:], len(keys[0])], strict=True)


class FileWriter:
    """Writes Parquet files of one schema from tasks, using the session's compression codec."""

    def __init__(self, spark: SparkSession, schema: StructType):
        codec = spark.conf.get("spark.sql.parquet.compression.codec").lower()
        self.layout = to_arrow_schema(schema.toNullable())
        self._options = {
            "compression": _ARROW_CODECS.get(codec, codec),
            "store_schema": False,
        }
        self._notes = {
            "org.apache.spark.sql.parquet.row.metadata": schema.toNullable().json()
        }

    def write(
        self, folder: TaskFolder, name: str, batches: Iterable[pa.RecordBatch]
    ) -> None:
        """Write one file, buffering at most one row group in memory."""
        with (
            folder.create(name) as file,
            pq.ParquetWriter(file, self.layout, **self._options) as writer,
        ):
            row_group, buffered_bytes = [], 0
            for batch in batches:
                buffered_bytes += row_group[-1].nbytes if row_group else 0
                if buffered_bytes >= _BYTES_PER_ROW_GROUP:
                    writer.write_table(pa.Table.from_batches(row_group))
                    row_group, buffered_bytes = [], 0
                row_group.append(batch)
            writer.write_table(pa.Table.from_batches(row_group, self.layout))
            writer.add_key_value_metadata(self._notes)


@contextmanager
def _batch_by_row_count(rows: DataFrame) -> Iterator[None]:
    """Limit Arrow batches by row count only, for flat schemas in this thread's jobs.

    To enforce a byte limit, Spark measures every column after each row, which costs more than
    converting the row. A byte limit set on the session still applies.
    """
    spark = rows.sparkSession
    sc = rows.sparkSession.sparkContext
    previous_limit = sc.getLocalProperty(_MAX_BATCH_BYTES_KEY)
    has_row_limit = (
        int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > 0
    )
    if has_row_limit and not any(
        dtype.startswith(_LARGE_VALUE_TYPES) for _, dtype in rows.dtypes
    ):
        sc.setLocalProperty(_MAX_BATCH_BYTES_KEY, _UNLIMITED_BYTES)
    try:
        yield
    finally:
        sc.setLocalProperty(_MAX_BATCH_BYTES_KEY, previous_limit)


def write_groups(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    root: str,
    staging_folder: str,
    max_rows_per_file: int,
) -> DataFrame:
    """Write ``columns`` for each run of equal ``keys`` to ``staging_folder`` under ``root``.

    Returns one row per file, with its keys and its dedicated ``folder``. File names sort in row
    order. Each task attempt writes to its own folders, so output of failed attempts is not listed.
    """
    writer = FileWriter(rows.sparkSession, rows.select(*map(named, columns)).schema)
    listing_schema = StructType([*rows.select(*keys).schema.toNullable()]).add(
        "folder", "string"
    )
    listing_type = pa.struct(to_arrow_schema(listing_schema))
    num_columns = len(columns)
    input_columns = [*columns, *[key for key in keys if key not in columns]]

    def split_by_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        current_key = None
        file_index = -1
        remaining_rows = 0
        for batch in filter(len, batches):
            data_batch = pa.record_batch(
                batch.columns[:num_columns], writer.layout.names
            ).cast(writer.layout)
            for key, start, end in iter_key_runs(
                [batch.column(input_columns.index(name)) for name in keys]
            ):
                while start < end:
                    if key != current_key or not remaining_rows:
                        current_key = key
                        file_index = file_index + 1
                        remaining_rows = max_rows_per_file
                    num_rows = min(end - start, remaining_rows)
                    yield (key, file_index), data_batch.slice(start, num_rows)
                    start = start + num_rows
                    remaining_rows = remaining_rows - num_rows

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(root)
        partition_id = TaskContext.get().partitionId()
        attempt_folder = f"{staging_folder}/{uuid.uuid4().hex}"
        written_files = []
        for (key, file_index), chunks in groupby(split_by_file(batches), itemgetter(0)):
            path = f"{attempt_folder}/{file_index}/part-{partition_id:06d}-{file_index:08d}.parquet"
            writer.write(folder, path, map(itemgetter(1), chunks))
            written_files.append((*key, f"{attempt_folder}/{file_index}"))
        yield pa.RecordBatch.from_struct_array(pa.array(written_files, listing_type))

    aliased_columns = [
        named(name).alias(f"_{index}") for index, name in enumerate(input_columns)
    ]
    with _batch_by_row_count(rows):
        return materialize(
            rows.select(*aliased_columns).mapInArrow(write_partition, listing_schema),
            "written",
        )


def collect_group_folders(written_files: DataFrame, *keys) -> DataFrame:
    """Return the sorted ``folders`` of each group written by :func:`write_groups`."""
    return written_files.groupBy(*keys).agg(
        sort_array(collect_set("folder")).alias("folders")
    )


def gather(root: Folder, folders: Sequence[str]) -> str:
    """Move a group's files into its first folder and return that folder. This is idempotent."""
    target_folder, *source_folders = folders
    for source_folder in source_folders:
        for name in root.list_names(source_folder):
            root.rename(f"{source_folder}/{name}", f"{target_folder}/{name}")
    return target_folder
