"""List, inspect and rename files in bulk, distributed across the executors where possible."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from laplake.operators.sizing import max_shuffle_partitions
from laplake.storage import files
from laplake.storage.scratch import materialize, materialize_sequentially

_ROWS_PER_BATCH = 10_000
_BUFFER_BYTES = 2**16


class TaskFolder:
    """Folder access for tasks, through an Arrow filesystem. All paths are relative to the root."""

    def __init__(self, root: str):
        self._filesystem, self._root = files.get_arrow_filesystem(root)

    def describe(self, path: str) -> fs.FileInfo:
        return self._filesystem.get_file_info(f"{self._root}/{path}")

    def exists(self, path: str) -> bool:
        return self.describe(path).type != fs.FileType.NotFound

    def is_folder(self, path: str) -> bool:
        return self.describe(path).type == fs.FileType.Directory

    def list_names(self, path: str) -> list[str]:
        entries = self._filesystem.get_file_info(
            fs.FileSelector(f"{self._root}/{path}")
        )
        return sorted(entry.base_name for entry in entries)

    def open(self, path: str) -> pa.NativeFile:
        return self._filesystem.open_input_file(f"{self._root}/{path}")

    def create(self, path: str) -> pa.NativeFile:
        return self._filesystem.open_output_stream(
            self._prepare(path), None, _BUFFER_BYTES
        )

    def read_end(self, path: str, num_bytes: float) -> bytes:
        with self.open(path) as file:
            num_bytes = min(num_bytes, file.size())
            return file.read_at(num_bytes, file.size() - num_bytes)

    def write(self, path: str, content: bytes) -> None:
        with self.create(path) as file:
            file.write(content)

    def rename(self, path: str, new_path: str) -> None:
        self._filesystem.move(f"{self._root}/{path}", self._prepare(new_path))

    def _prepare(self, path: str) -> str:
        full_path = f"{self._root}/{path}"
        self._filesystem.create_dir(full_path.rpartition("/")[0])
        return full_path


class HadoopFolder:
    """Basic folder operations for storage that only the Spark session has a connector for."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def exists(self, path: str) -> bool:
        return files.exists(self._spark, f"{self._root}/{path}")

    def is_folder(self, path: str) -> bool:
        return files.is_folder(self._spark, f"{self._root}/{path}")

    def list_names(self, path: str) -> list[str]:
        return files.list_names(self._spark, f"{self._root}/{path}")

    def read_end(self, path: str, num_bytes: float) -> bytes:
        return files.read_tail(self._spark, f"{self._root}/{path}", num_bytes)

    def write(self, path: str, content: bytes) -> None:
        files.write_bytes(self._spark, f"{self._root}/{path}", content, overwrite=True)

    def rename(self, path: str, new_path: str) -> None:
        files.rename(self._spark, f"{self._root}/{path}", f"{self._root}/{new_path}")


Folder = TaskFolder | HadoopFolder


def run_folder_action(
    df: DataFrame,
    root: str,
    action: Callable[..., Iterable[tuple]],
    schema: str,
    in_tasks: bool | None = None,
) -> DataFrame:
    """Eagerly call ``action(folder, *row)`` for each row and return all the rows it yields.

    ``root`` is the qualified path of the folder. ``action`` must be idempotent, because a retried
    task repeats its calls. If tasks cannot run it, it runs on the driver and the results are
    materialized one batch at a time.
    """
    spark = df.sparkSession
    output_schema = StructType.fromDDL(schema)
    arrow_row_type = pa.struct(to_arrow_schema(output_schema))

    def apply_action(folder, rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        results = (result for row in rows for result in action(folder, *row))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_row_type))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(root)
        for batch in batches:
            yield from apply_action(
                folder, zip(*batch.to_pydict().values(), strict=True)
            )

    if files.tasks_reach(root) if in_tasks is None else in_tasks:
        repartitioned_df = df.repartition(max_shuffle_partitions(df), *df.columns)
        return materialize(
            repartitioned_df.mapInArrow(process_partition, output_schema), "visited"
        )
    batches = apply_action(HadoopFolder(spark, root), df.toLocalIterator())
    batch_dfs = (
        spark.createDataFrame(pa.table(batch), output_schema).coalesce(1)
        for batch in batches
    )
    return materialize_sequentially(spark, batch_dfs, output_schema, "visited")
