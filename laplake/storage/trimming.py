"""Remove superseded rows from a table's files, for readers that do not use the manifest.

Each affected file is replaced by a filtered copy with the same name and row order. The original is
archived, not deleted. Files are identified by their path relative to the table.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, regexp_extract, struct
from pyspark.sql.types import StructType

from laplake.storage import files
from laplake.storage.loads import LoadTable
from laplake.storage.task_reads import read_batches
from laplake.storage.task_writes import (
    FileWriter,
    iter_key_runs,
    is_arrow_compatible,
    tasks_can_rename,
)
from laplake.storage.visits import TaskFolder, run_folder_action


def source_file_column() -> Column:
    """Return the path of each row's source file, relative to the table."""
    return regexp_extract("_metadata.file_path", r".*/(load_id=.*)", 1)


def finish_trimming(table: LoadTable) -> None:
    """Commit the staged file rewrites, including any left by an interrupted job."""
    for staged_path in files.find(
        table.spark, f"{table.folder}/_trimming/*/of_file=*/part-*"
    ):
        path = unquote(staged_path.split("/")[-2].removeprefix("of_file="))
        table.set_aside([path])
        files.rename(table.spark, staged_path, f"{table.folder}/{path}")
    table.set_aside(["_trimming"])


def _copy_in_tasks(
    superseded_keys: DataFrame, root: str, schema: StructType, staging_folder: str
) -> None:
    """Rewrite each file by streaming it through a single task, avoiding a shuffle and a sort."""
    writer = FileWriter(superseded_keys.sparkSession, schema)
    keys = superseded_keys.drop("file").columns

    def read_retained_rows(
        folder: TaskFolder, path: str, excluded_keys: set[tuple]
    ) -> Iterator[pa.RecordBatch]:
        for batch in read_batches(folder, path, writer.layout):
            for key, start, end in iter_key_runs(batch.select(keys).columns):
                if key not in excluded_keys:
                    yield batch[start:end]

    def rewrite_file(
        folder: TaskFolder, path: str, excluded_keys: list[dict]
    ) -> Iterator[tuple[str]]:
        target_folder = f"{staging_folder}/of_file={quote(path, safe='')}"
        temp_path = f"{target_folder}/_{uuid.uuid4().hex}"
        writer.write(
            folder,
            temp_path,
            read_retained_rows(
                folder, path, {tuple(key.values()) for key in excluded_keys}
            ),
        )
        folder.rename(temp_path, f"{target_folder}/part-00000.parquet")
        yield (path,)

    keys_by_file = superseded_keys.groupBy("file").agg(
        collect_list(struct(*keys)).alias("unwanted")
    )
    run_folder_action(keys_by_file, root, rewrite_file, "file string")


def trim_files(
    table: LoadTable,
    paths: Sequence[str],
    superseded_keys: DataFrame,
    filter_rows: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the given files with only the rows that ``filter_rows`` returns.

    Each file must retain at least one row. ``superseded_keys`` expresses the same filter for tasks
    that rewrite files directly: it pairs each ``file`` with the stored keys of the rows to remove.
    """
    df = table.read_files(paths)
    root = files.qualify_path(table.spark, table.folder)
    partition_columns = {
        segment.partition("=")[0] for path in paths for segment in path.split("/")[:-1]
    }
    file_schema = df.drop(*partition_columns).schema
    staging_folder = f"_trimming/{uuid.uuid4().hex}"
    if tasks_can_rename(root) and is_arrow_compatible(file_schema):
        paths_df = table.spark.createDataFrame(pa.table({"file": list(paths)}))
        _copy_in_tasks(
            superseded_keys.join(paths_df, "file", "left_semi"),
            root,
            file_schema,
            staging_folder,
        )
    else:
        position_columns = {
            "of_file": source_file_column(),
            "of_row": col("_metadata.row_index"),
        }
        retained_df = (
            filter_rows(df.withColumns(position_columns))
            .repartition("of_file")
            .sortWithinPartitions(*position_columns)
        )
        writer = retained_df.drop("of_row", *partition_columns).write.option(
            "maxRecordsPerFile", 0
        )
        writer.partitionBy("of_file").parquet(f"{table.folder}/{staging_folder}")
    finish_trimming(table)
