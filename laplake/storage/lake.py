"""A data lake of nine Parquet tables and a manifest that tracks their contents.

::

    <folder>/<dataset>/load_id=<run>-<attempt>/session_type=R/part-*.parquet
    <folder>/manifest/<dataset>-<run>-<attempt>/part-*.parquet
    <folder>/invalid_requests/load_id=<run>-<attempt>/part-*.parquet
    <folder>/quarantined/load_id=<import>-<attempt>/part-*.parquet

The unit of replacement is the *artifact*: one dataset for one session, or the schedule for one
season. A run writes all its artifacts for a dataset in a single sorted load, so the file count
scales with data volume rather than session count. An artifact's current rows are those in the
latest load for which the manifest marks it as written. Committing a load therefore replaces its
artifacts completely and atomically, even if the new version has no rows.

Superseded rows and uncommitted loads are then archived to ``<folder>/<dataset>/_replaced``. Once
a run completes, any Parquet reader sees only the current rows in ``<folder>/<dataset>``.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    lead,
    lit,
    struct,
    when,
)

from laplake.functions.naming import schedule_artifact_name, session_artifact_name
from laplake.keys import ALL_DATASETS, SCHEDULE, SEASON_KEY, SESSION_KEY
from laplake.operators.frames import empty_frame, union_by_name
from laplake.operators.joins import join_lookup
from laplake.operators.sizing import broadcast_if_small, prune_scan
from laplake.storage import files
from laplake.storage.loads import LoadTable, load_number
from laplake.storage.trimming import source_file_column, finish_trimming, trim_files

# Key columns that identify an artifact.
ARTIFACT = ["series_id", "artifact"]

WRITTEN = "written"
SKIPPED = "skipped"
NOT_FOUND = "not_found"
NOT_LOADED = "not_loaded"
NO_DATA = "no_data"

OUTCOME_COLUMNS = [
    *SESSION_KEY,
    "session_ref",
    "dataset",
    "artifact",
    "status",
    "row_count",
    "message",
    "files",
]
_MANIFEST_SCHEMA = (
    "run_id bigint, series_id bigint, year int, round_number int, session_type string,"
    " session_ref bigint, dataset string, artifact string, status string, row_count bigint,"
    " message string, files array<string>, load_id string"
)


def artifact_keys(dataset: str) -> list[str]:
    """Return the key columns that map a row of ``dataset`` to its artifact."""
    return SEASON_KEY if dataset == SCHEDULE else SESSION_KEY


def partition_columns(dataset: str) -> list[str]:
    """Return the partition columns for a load of ``dataset``."""
    return [] if dataset == SCHEDULE else ["session_type"]


def artifact_name_column(dataset: str) -> Column:
    """Build a column expression for the artifact name of each row in ``dataset``."""
    return (
        schedule_artifact_name()
        if dataset == SCHEDULE
        else session_artifact_name(lit(dataset))
    )


def count_rows(rows: DataFrame, dataset: str) -> DataFrame:
    """Return the ``row_count`` of each non-empty artifact."""
    counts = rows.groupBy(*artifact_keys(dataset)).agg(count("*").alias("row_count"))
    return counts.select(
        "series_id", artifact_name_column(dataset).alias("artifact"), "row_count"
    )


class Lake:
    """A data lake rooted at ``folder``, which is created on first write."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.invalid_requests = LoadTable(spark, f"{self.folder}/invalid_requests")
        self.quarantined = LoadTable(spark, f"{self.folder}/quarantined")

    def table(self, dataset: str) -> LoadTable:
        """Return a dataset's underlying load table. Use :meth:`read` for its current rows."""
        if dataset not in ALL_DATASETS:
            raise ValueError(f"unknown dataset {dataset!r}")
        return LoadTable(self.spark, f"{self.folder}/{dataset}")

    def next_run(self) -> int:
        """Return the next run number."""
        return max(self.table(dataset).next_number() for dataset in ALL_DATASETS)

    def stage(
        self, dataset: str, rows: DataFrame | None, run: int, is_whole: bool = False
    ) -> str:
        """Stage a run's rows for a dataset, preserving their order, and return the load ID.

        The rows are not visible until :meth:`record` commits them. ``is_whole`` marks a full
        refresh, which contains every artifact of the dataset and supersedes all earlier loads.
        """
        partition_by = partition_columns(dataset)
        return self.table(dataset).stage(
            rows, run, partition_by, since=0 if is_whole else None
        )

    def contents(self, dataset: str, load: str) -> DataFrame:
        """Return the ``row_count`` and ``files`` of each non-empty artifact in a load."""
        keys = artifact_keys(dataset)
        df = self.table(dataset).read([load])
        file_metadata = struct("_metadata.file_path").alias("_metadata")
        return (
            df.groupBy(*keys, file_metadata)
            .count()
            .groupBy("series_id", artifact_name_column(dataset).alias("artifact"))
            .agg(
                F.sum("count").alias("row_count"),
                collect_list(source_file_column()).alias("files"),
            )
        )

    def record(self, dataset: str, load: str, outcomes: DataFrame) -> None:
        """Write a load's outcomes to the manifest, then commit the load and outcomes atomically."""
        outcomes.select(
            lit(load_number(load)).cast("bigint").alias("run_id"),
            *OUTCOME_COLUMNS,
            lit(load).alias("load_id"),
        ).write.parquet(self._outcomes(dataset, load))
        self.table(dataset).commit(load)
        self.tidy(dataset)

    def tidy(self, dataset: str) -> None:
        """Archive a dataset's superseded and uncommitted rows.

        Must not run while another load is being staged or is awaiting commit.
        """
        table = self.table(dataset)
        finish_trimming(table)
        table.sweep()
        loads = table.loads()
        if loads and not self._is_tidy(dataset, loads[-1]):
            if len(loads) > 1 and table.stored_folders(loads[-1:]):
                self._move_out_replaced(dataset, loads[-1])
            files.create_file(self.spark, f"{table.folder}/_tidied/{loads[-1]}")

    def outcomes(self, loads: Mapping[str, Iterable[str]]) -> DataFrame:
        """Read the manifest entries for the given loads of each dataset."""
        paths = [
            self._outcomes(dataset, load)
            for dataset in loads
            for load in loads[dataset]
        ]
        if not paths:
            return empty_frame(self.spark, _MANIFEST_SCHEMA)
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(*paths)

    def manifest(self, datasets: Sequence[str] = ALL_DATASETS) -> DataFrame:
        """Read the manifest history, with one outcome per run and requested artifact."""
        history = {
            name: {
                *table.loads(),
                *files.list_names(self.spark, f"{table.folder}/_tidied"),
            }
            for name, table in zip(datasets, map(self.table, datasets), strict=True)
        }
        return self.outcomes(history)

    def recorded(self, datasets: Sequence[str] = ALL_DATASETS) -> DataFrame:
        """Return the manifest entry for the latest write of each artifact."""
        latest_run_id = F.max("run_id").over(Window.partitionBy(*ARTIFACT, "year"))
        writes = self._writings(datasets).withColumn("newest", latest_run_id)
        return writes.where("run_id = newest").drop("newest")

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset's current rows, even during a run or after a failed one."""
        table = self.table(dataset)
        loads = table.loads()
        df = table.read(loads)
        if len(loads) > 1 and not self._is_tidy(dataset, loads[-1]):
            df = self._without_replaced(df, dataset, loads[-1])
        return df.drop("load_id")

    def losses(
        self,
        datasets: Sequence[str] = ALL_DATASETS,
        seasons_of: DataFrame | None = None,
    ) -> DataFrame:
        """Return :meth:`recorded` with a ``lost`` column listing each artifact's missing files.

        Uses file listings without scanning the data. If ``seasons_of`` is given, seasons absent
        from that DataFrame may be pruned.
        """
        tables = map(self.table, datasets)
        folders = [
            f"{t.folder}/{name}" for t in tables for name in t.stored_folders(t.loads())
        ]
        listing = self.spark.read.option("recursiveFileLookup", True).load(
            folders, "binaryFile"
        )
        recorded = self.recorded(datasets)
        if seasons_of is not None:
            recorded = prune_scan(recorded, seasons_of, *SEASON_KEY)
        expected = recorded.withColumn("file", explode_outer("files"))
        actual = listing.select(
            source_file_column().alias("file"), lit(True).alias("is_there")
        )
        missing = collect_list(when(col("is_there").isNull(), col("file"))).alias(
            "lost"
        )
        return (
            join_lookup(expected, actual, ["file"], "left")
            .groupBy(*recorded.columns)
            .agg(missing)
        )

    def inventory(self, datasets: Sequence[str] = ALL_DATASETS) -> DataFrame:
        """Return every written artifact with its ``recorded_rows`` and actual ``row_count``.

        This audit scans the key columns of all stored rows, so runs use the cheaper :meth:`losses`.
        """
        stored_datasets = [name for name in datasets if self.table(name).loads()]
        counts = [count_rows(self.read(name), name) for name in stored_datasets]
        counts = union_by_name(
            [self.outcomes({}).select(*ARTIFACT, "row_count"), *counts]
        )
        recorded = self.recorded(datasets).select(
            *ARTIFACT, "dataset", "load_id", col("row_count").alias("recorded_rows")
        )
        return recorded.join(counts, ARTIFACT, "left").fillna({"row_count": 0})

    def _is_tidy(self, dataset: str, load: str) -> bool:
        return files.exists(self.spark, f"{self.table(dataset).folder}/_tidied/{load}")

    def _writings(self, datasets: Sequence[str]) -> DataFrame:
        """Return the manifest entries for all artifact writes in the active loads."""
        outcomes = self.outcomes({name: self.table(name).loads() for name in datasets})
        return outcomes.where(col("status") == WRITTEN)

    def _without_replaced(self, rows: DataFrame, dataset: str, load: str) -> DataFrame:
        keys = artifact_keys(dataset)
        writes = self.outcomes({dataset: [load]}).where(col("status") == WRITTEN)
        latest_writes = broadcast_if_small(
            writes.select(*keys, col("load_id").alias("_newest"))
        )
        joined_df = join_lookup(rows, latest_writes, keys, "left")
        return joined_df.where("_newest IS NULL OR _newest = load_id").drop("_newest")

    def _move_out_replaced(self, dataset: str, load: str) -> None:
        """Archive the rows superseded by ``load``, touching only the files that contain them."""
        next_load_id = lead("load_id").over(
            Window.partitionBy(*ARTIFACT).orderBy("run_id")
        )
        keys = [
            key
            for key in artifact_keys(dataset)
            if key not in partition_columns(dataset)
        ]
        artifact_files = (
            self._writings([dataset])
            .withColumn("successor", next_load_id)
            .select("successor", explode("files").alias("file"), *keys)
        )
        affected = (
            artifact_files.groupBy("file")
            .agg(
                F.max("successor").alias("last"),
                expr("any(successor IS NULL) AS is_shared"),
            )
            .where(col("last") == load)
            .collect()
        )
        table = self.table(dataset)
        table.set_aside(row.file for row in affected if not row.is_shared)
        files_to_trim = [
            row.file
            for row in affected
            if files.exists(self.spark, f"{table.folder}/{row.file}")
        ]
        if files_to_trim:
            superseded = artifact_files.where(col("successor") == load).drop(
                "successor"
            )
            trim_files(
                table,
                files_to_trim,
                superseded,
                lambda rows: self._without_replaced(rows, dataset, load),
            )

    def _outcomes(self, dataset: str, load: str) -> str:
        return f"{self.folder}/manifest/{dataset}-{load}"
