"""Read one dataset from an archive, parsing each row's session from its entry's name.

Tasks list the series folders if they can access the storage; otherwise Spark's reader lists them.
Files are pruned by path before any are opened. Only entries directly under a series folder are
included.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, struct, substring, substring_index
from pyspark.sql.types import StructType

from laplake.archive.mixed import read_mixed
from laplake.keys import SCHEDULE, SESSION_TYPES
from laplake.operators.sizing import max_shuffle_partitions
from laplake.storage import files
from laplake.storage.task_reads import ROW_IN_FILE, read_listed_files
from laplake.storage.task_writes import is_arrow_compatible
from laplake.storage.visits import TaskFolder, run_folder_action

# Mean file size at which Spark's reader pays off: it splits files and prunes columns and pages.
_LARGE_FILE_BYTES = 4 * 2**20


def _list_data_files(
    archive: TaskFolder, prefix: str, entry: str
) -> Iterator[tuple[str, int, int]]:
    """Yield the files in a series' matching entries, skipping those that Spark's reader ignores."""
    names = archive.list_names(prefix) if archive.is_folder(prefix) else []
    for path in (
        prefix + name for name in names if re.fullmatch(entry, name, re.ASCII)
    ):
        file_paths = [path]
        if archive.is_folder(path):
            file_paths = [
                f"{path}/{name}"
                for name in archive.list_names(path)
                if name[0] not in "_."
            ]
        for file_path in file_paths:
            file_info = archive.describe(file_path)
            if (
                file_info.is_file
                and file_info.size
                and not file_path.endswith("._COPYING_")
            ):
                yield file_path, file_info.size, file_info.mtime_ns


class _DatasetLayout:
    """The file layout of a dataset under ``folder``, an archive root or a single series folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dataset: str,
        series_id: int | None = None,
    ):
        self.folders = [folder] if files.exists(spark, folder) else []
        self._dataset = dataset
        self._series_id = series_id
        self.root = files.qualify_path(spark, folder)
        depth = len([segment for segment in self.root.split("/") if segment])
        series_pattern = r"(-?\d+)/" if series_id is None else "()"
        session_pattern = (
            "" if dataset == SCHEDULE else rf"(\d\d)({'|'.join(SESSION_TYPES)})"
        )
        self._entry = rf"(\d{{4}}){session_pattern}_{dataset}\.parquet"
        self._pattern = (
            rf"^(?:[^/]+/+){{{depth}}}{series_pattern}{self._entry}(?:/[^/]+)?$"
        )

    def is_entry(self) -> Column:
        return col("_metadata.file_path").rlike(self._pattern)

    def scan(self, reader: DataFrameReader) -> DataFrame:
        return (
            reader.option("recursiveFileLookup", True)
            .load(self.folders)
            .where(self.is_entry())
        )

    def list_in_tasks(self, spark: SparkSession) -> DataFrame | None:
        """List each file's root-relative ``path``, ``size`` and modification time (``changed``).

        Returns None if tasks cannot access the storage.
        """
        if not files.tasks_reach(self.root):
            return None
        prefixes = [""]
        if self._series_id is None:
            names = files.list_names(spark, self.root)
            prefixes = [f"{name}/" for name in names if re.fullmatch("-?[0-9]+", name)]
        prefixes_df = spark.createDataFrame(
            pa.table({"prefix": pa.array(prefixes, pa.string())})
        )
        list_files = partial(_list_data_files, entry=self._entry)
        return run_folder_action(
            prefixes_df,
            self.root,
            list_files,
            "path string, size bigint, changed bigint",
        )

    def keys(self, path_col: str = "_metadata.file_path") -> dict[str, Column]:
        # The path is known to match, so use string functions, which cost less per row than a regex.
        path_tail = substring_index(path_col, f"_{self._dataset}.parquet", -2)
        entry = substring_index(path_tail, f"_{self._dataset}.parquet", 1)
        stem = substring_index(entry, "/", -1)
        series = substring_index(substring_index(entry, "/", -2), "/", 1)
        if self._series_id is not None:
            series = lit(self._series_id)
        keys = {
            "series_id": series.try_cast("bigint"),
            "year": substring(stem, 1, 4).try_cast("int"),
        }
        if self._dataset != SCHEDULE:
            keys["round_number"] = substring(stem, 5, 2).try_cast("int")
            keys["session_type"] = substring(stem, 7, 3)
        return keys


def list_entries(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Return the keys of the sessions or seasons that have an entry for ``dataset``."""
    layout = _DatasetLayout(spark, folder, dataset)
    listing = layout.list_in_tasks(spark)
    if listing is None:
        listing = layout.scan(spark.read.format("binaryFile"))
        keys = layout.keys()
    else:
        keys = layout.keys("path")
    return listing.withColumns(keys).select(*keys).distinct()


def _read_latest_schema(
    spark: SparkSession, layout: _DatasetLayout, listing: DataFrame | None
) -> StructType:
    if listing is not None:
        (path,) = listing.agg(F.max(struct("changed", "path")).path).first()
        pattern = files.escape_glob(f"{layout.root}/{path}")
        return spark.read.parquet(pattern).schema if path else StructType()
    latest_path = F.max(struct("modificationTime", "_metadata.file_path")).file_path
    (path,) = layout.scan(spark.read.format("binaryFile")).agg(latest_path).first()
    return spark.read.parquet(files.uri_to_glob(path)).schema if path else StructType()


def _has_small_files(listing: DataFrame) -> bool:
    (avg_size,) = listing.agg(avg("size")).first()
    return avg_size is not None and avg_size < _LARGE_FILE_BYTES


def _read_in_tasks(
    listing: DataFrame, layout: _DatasetLayout, schema: StructType
) -> DataFrame:
    keys = layout.keys("path")
    listing = listing.repartition(max_shuffle_partitions(listing), "path")
    listing = listing.select(
        "path", *[value.alias(f"_of_{key}") for key, value in keys.items()]
    )
    return (
        read_listed_files(listing, layout.root, schema)
        .withColumns({key: col(f"_of_{key}") for key in keys})
        .drop(ROW_IN_FILE, *listing.columns[1:])
    )


def read_archive(
    spark: SparkSession,
    folder: str,
    dataset: str,
    schema: str | None = None,
    series_id: int | None = None,
    mixed: bool = False,
) -> DataFrame:
    """Read all of a dataset's entries, if any. Other files are never opened.

    ``schema`` specifies the columns to read and defaults to the latest file's schema. If
    ``series_id`` is given, ``folder`` is the flat folder of that series. Set ``mixed`` if the files
    differ from ``schema`` in types or time units, as files written by pandas do.
    """
    if mixed and schema is None:
        raise ValueError("reading mixed files needs a schema to convert them to")
    layout = _DatasetLayout(spark, folder, dataset, series_id)
    if mixed and layout.folders:
        df = read_mixed(spark, folder, schema, layout.is_entry())
        return df.withColumns(layout.keys("file_path")).drop("file_path")
    listing = layout.list_in_tasks(spark)
    read_schema = schema or _read_latest_schema(spark, layout, listing)
    read_schema = (
        StructType.fromDDL(read_schema) if isinstance(read_schema, str) else read_schema
    )
    if (
        listing is not None
        and is_arrow_compatible(read_schema)
        and _has_small_files(listing)
    ):
        return _read_in_tasks(listing, layout, read_schema)
    return layout.scan(spark.read.format("parquet").schema(read_schema)).withColumns(
        layout.keys()
    )
