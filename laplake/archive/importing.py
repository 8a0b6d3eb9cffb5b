"""Import a flat archive into a save folder, so that a backfill only has to write missing data.

Parquet footers identify truncated files. The remaining files are decoded once, and their row counts
must match their footers. An entry is copied only if all of its files pass validation. Tasks open
the files directly if they can access the storage; otherwise the paths are passed to Spark's reader.
"""

import json
import math
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    lit,
    pmod,
    replace,
    size,
    substr,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from laplake.archive.contents import list_contents, probe_files, sum_up_files
from laplake.archive.mixed import FILES_PER_RUN, converted, read_shapes, stored_schema
from laplake.datasets.samples import SAMPLE_FEEDS
from laplake.datasets.stamping import SESSION_ORDER
from laplake.functions.columns import div, named
from laplake.ingest.run import list_datasets, for_each_dataset
from laplake.keys import SESSION_KEY
from laplake.operators.frames import union_by_name, with_constants
from laplake.operators.joins import join_lookup
from laplake.operators.sizing import broadcast_if_small
from laplake.sources.schemas import required_columns
from laplake.storage import files
from laplake.storage.lake import (
    ARTIFACT,
    SKIPPED,
    WRITTEN,
    Lake,
    artifact_keys,
    partition_columns,
)
from laplake.storage.scratch import materialize
from laplake.storage.task_reads import ROW_IN_FILE, read_batches, read_listed_files
from laplake.storage.visits import TaskFolder, run_folder_action

IGNORED = "ignored"
QUARANTINED = "quarantined"
IMPORTED = "imported"

ROWS_PER_TASK = 1_000_000
FILES_PER_TASK = 4_000

_INCOMPLETE_READ_MESSAGE = "%s: only %d of %d rows can be read"
_FEED_BY_DATASET = {"drivers": "entrants", **SAMPLE_FEEDS}
_ADDED_COLUMNS_SCHEMA = (
    "row_index bigint, lap_number int, session_start_time bigint, t0_date timestamp_ntz"
)


def _build_table_schema(
    spark: SparkSession, dataset: str, shapes: list[str]
) -> StructType:
    """Merge the file schemas. Columns that a backfill also writes use the backfill's types."""
    declared_ddl = f"{_ADDED_COLUMNS_SCHEMA}, {required_columns(_FEED_BY_DATASET.get(dataset, dataset))}"
    declared_fields = {field.name: field for field in StructType.fromDDL(declared_ddl)}

    def create_empty_df(shape: str) -> DataFrame:
        fields = [
            declared_fields.get(key, StructField(name, DataType.fromDDL(logical_type)))
            for key, (name, _, _, logical_type) in json.loads(shape).items()
            if key not in artifact_keys(dataset)
        ]
        return spark.createDataFrame([], StructType(fields))

    return union_by_name(map(create_empty_df, ["{}", *sorted(shapes)])).schema


def _read_probed_files(
    probed: DataFrame, root: str, dataset: str, **options
) -> DataFrame:
    """Read one run's probed files, with each row's source file metadata in ``_origin``."""
    paths_by_shape = {
        shape: [files.escape_glob(f"{root}/{path}") for path in paths]
        for shape, paths in probed.groupBy("shape").agg(collect_list("path")).collect()
    }
    spark = probed.sparkSession
    return read_shapes(
        spark,
        paths_by_shape,
        _build_table_schema(spark, dataset, list(paths_by_shape)),
        **options,
    )


def _filter_valid_entries(probed: DataFrame) -> DataFrame:
    return probed.join(
        probed.where("reason IS NOT NULL").select(*ARTIFACT), ARTIFACT, "left_anti"
    )


def _flag_truncated_files(probed: DataFrame, root: str, dataset: str) -> DataFrame:
    """Set ``reason`` for files that cannot be fully decoded, preserving existing reasons."""
    valid_files = _filter_valid_entries(probed)
    df = _read_probed_files(valid_files, root, dataset, ignoreCorruptFiles=True)
    # The digest exists only to force every column to be decoded. Maps cannot be hashed.
    hash_columns = [
        named(name).cast("string") if "map<" in dtype else named(name)
        for name, dtype in df.dtypes
    ]
    file_stats = df.groupBy("_origin.file_path").agg(
        count("*").alias("decoded"), F.max(xxhash64(*hash_columns)).alias("digest")
    )
    unescaped_path = url_decode(replace("file_path", lit("+"), lit("%2B")))
    file_stats = file_stats.withColumn(
        "path", substr(unescaped_path, lit(len(root) + 2))
    )
    decoded_count = zeroifnull("decoded")
    error_message = format_string(
        _INCOMPLETE_READ_MESSAGE, "path", decoded_count, "row_count"
    )
    reason = coalesce("reason", when(decoded_count != col("row_count"), error_message))
    checked_files = valid_files.join(file_stats, "path", "left").withColumn(
        "reason", reason
    )
    return materialize(
        union_by_name([checked_files, probed.where("reason IS NOT NULL")]), "decoded"
    )


def _read_range_partitioned(sound: DataFrame, root: str, dataset: str) -> DataFrame:
    """Read valid files in session order, preserving the row order within each entry.

    Footer row counts give every row a global offset, so partitions are balanced without sampling.
    """
    keys = artifact_keys(dataset)
    cumulative_window = Window.partitionBy("dataset").orderBy(*SESSION_ORDER, "path")
    start_offset = F.sum("row_count").over(cumulative_window) - col("row_count")
    file_offsets = sound.select(
        col("file_path").alias("_file"), *keys, start_offset.alias("_place")
    )
    (total_rows,) = sound.agg(zeroifnull(F.sum("row_count"))).first()
    df = _read_probed_files(sound, root, dataset, ignoreCorruptFiles=False)
    df = df.withColumn("_file", col("_origin.file_path"))
    return (
        join_lookup(df, broadcast_if_small(file_offsets), ["_file"])
        .withColumn("_place", col("_place") + col("_origin.row_index"))
        .drop("_file", "_origin")
        .repartitionById(
            total_rows // ROWS_PER_TASK + 1, div("_place", ROWS_PER_TASK).cast("int")
        )
        .sortWithinPartitions(*partition_columns(dataset), "_place")
        .drop("_place")
    )


def _collect_distinct_schemas(probed: DataFrame) -> list[str]:
    return sorted(shape for (shape,) in probed.select("shape").distinct().collect())


def _flag_truncated_files_in_tasks(probed: DataFrame, root: str) -> DataFrame:
    """Like :func:`_flag_truncated_files`, but without collecting the paths to the Spark driver."""
    valid_files = _filter_valid_entries(probed)
    arrow_schemas = {
        shape: to_arrow_schema(stored_schema(shape))
        for shape in _collect_distinct_schemas(valid_files)
    }

    def check_row_count(
        folder: TaskFolder, path: str, shape: str, row_count: int
    ) -> Iterator[tuple]:
        decoded_count = 0
        with suppress(OSError, pa.ArrowException):
            for batch in read_batches(folder, path, arrow_schemas[shape]):
                decoded_count += len(batch)
        if decoded_count != row_count:
            yield path, _INCOMPLETE_READ_MESSAGE % (path, decoded_count, row_count)

    listing = valid_files.select("path", "shape", "row_count")
    truncated_files = run_folder_action(
        listing, root, check_row_count, "path string, shortfall string"
    )
    reason = coalesce("reason", "shortfall")
    return materialize(
        probed.join(truncated_files, "path", "left").withColumn("reason", reason),
        "decoded",
    )


def _read_file_partitioned(sound: DataFrame, root: str, dataset: str) -> DataFrame:
    """Like :func:`_read_range_partitioned`, but assign whole files to tasks.

    Rows are not shuffled if all files share a schema. Each file's weight includes a fixed open
    cost, measured in rows, so that small files are also distributed evenly.
    """
    keys = artifact_keys(dataset)
    shapes = _collect_distinct_schemas(sound)
    table_schema = _build_table_schema(sound.sparkSession, dataset, shapes)
    weight = col("row_count") + ROWS_PER_TASK // FILES_PER_TASK
    cumulative_window = Window.partitionBy("dataset").orderBy(*SESSION_ORDER, "path")
    file_offsets = sound.withColumn(
        "_place", F.sum(weight).over(cumulative_window) - weight
    )
    (total_weight,) = sound.agg(F.sum(weight)).first()

    def repartition_by_offset(df: DataFrame) -> DataFrame:
        partition_id = div("_place", ROWS_PER_TASK).cast("int")
        return df.repartitionById(total_weight // ROWS_PER_TASK + 1, partition_id)

    def read_schema_group(shape: str) -> DataFrame:
        group_files = repartition_by_offset(
            file_offsets.where(col("shape") == shape)
        ).sortWithinPartitions("_place")
        listing = group_files.select(
            "path", "_place", *[col(key).alias(f"_of_{key}") for key in keys]
        )
        return read_listed_files(listing, root, stored_schema(shape)).select(
            *converted(shape, table_schema),
            *[col(f"_of_{key}").alias(key) for key in keys],
            (col("_place") + col(ROW_IN_FILE)).alias("_place"),
        )

    df = (
        read_schema_group(shapes[0])
        if len(shapes) == 1
        else repartition_by_offset(union_by_name(map(read_schema_group, shapes)))
    )
    return df.sortWithinPartitions(*partition_columns(dataset), "_place").drop("_place")


def _import_dataset(
    lake: Lake, root: str, probed: DataFrame, run: int, dataset: str
) -> DataFrame:
    """Stage and then record a dataset's valid entries, and return a summary of all its entries."""
    probed = probed.where(col("dataset") == dataset)
    if files.tasks_reach(root):
        checked_files = _flag_truncated_files_in_tasks(probed, root)
        read_files = _read_file_partitioned
    else:
        checked_files = _flag_truncated_files(probed, root, dataset)
        read_files = _read_range_partitioned
    valid_files = _filter_valid_entries(checked_files)
    if not valid_files.isEmpty():
        lake.tidy(dataset)
        load = lake.stage(dataset, read_files(valid_files, root, dataset), run)
        outcomes = (
            valid_files.select(*SESSION_KEY, "dataset", "artifact")
            .distinct()
            .join(lake.contents(dataset, load), ARTIFACT, "left")
            .fillna({"row_count": 0})
        )
        null_ref = lit(None).cast("bigint")
        message = f"Imported from {root}"
        outcomes = with_constants(
            outcomes, session_ref=null_ref, status=WRITTEN, message=message
        )
        lake.record(dataset, load, outcomes)
    return sum_up_files(checked_files)


def import_archive(
    spark: SparkSession, archive: str, folder: str, series_id: int | None = None
) -> DataFrame:
    """Copy an archive's entries into the save folder ``folder`` without modifying the archive.

    Returns one row per entry with its ``outcome``:

    ``ignored``      its name does not match the artifact pattern, so it was not opened
    ``skipped``      the artifact is already in the save folder, so an interrupted import can resume
    ``quarantined``  it cannot be read in full; none of its rows are imported, and the save folder's
                     ``quarantined`` table lists it with the ``reason``
    ``imported``     its ``row_count`` rows (possibly zero) are stored and recorded as written

    Each row's season or session is parsed from its entry's name. Files may differ in columns, types
    and time units, as for :func:`laplake.archive.mixed.read_mixed`. If ``series_id`` is given,
    ``archive`` is the flat folder of that series.
    """
    if not files.is_folder(spark, archive):
        raise FileNotFoundError(f"there is no archive at {archive}")
    lake = Lake(spark, folder)
    root = files.qualify_path(spark, archive)
    existing = with_constants(
        lake.losses().where(size("lost") == 0).select(*ARTIFACT), outcome=SKIPPED
    )
    entries = list_contents(spark, archive, series_id).join(existing, ARTIFACT, "left")
    outcome = when(col("dataset").isNull(), IGNORED).otherwise(col("outcome"))
    entries = materialize(entries.withColumn("outcome", outcome), "entries")
    pending = entries.where("outcome IS NULL").drop("outcome")
    probed = probe_files(pending, archive).join(pending.drop("path"), ARTIFACT)

    num_batches = math.ceil(probed.count() / FILES_PER_RUN)
    probed = probed.withColumn(
        "share", pmod(xxhash64(*SESSION_KEY), lit(max(1, num_batches)))
    )
    probed = materialize(probed.orderBy("share", "dataset"), "probed")
    results = [sum_up_files(probed.limit(0))]
    for batch_id in range(num_batches):
        batch_files = probed.where(col("share") == batch_id)
        import_fn = partial(_import_dataset, lake, root, batch_files, lake.next_run())
        if summaries := for_each_dataset(spark, list_datasets(batch_files), import_fn):
            results.append(materialize(union_by_name(summaries), "imported"))

    import_outcome = when(col("reason").isNull(), IMPORTED).otherwise(QUARANTINED)
    outcomes = entries.join(union_by_name(results), ARTIFACT, "left").select(
        *ARTIFACT,
        coalesce("outcome", import_outcome).alias("outcome"),
        "row_count",
        "reason",
    )
    quarantined = outcomes.where(col("outcome") == QUARANTINED).select(
        *ARTIFACT, "reason"
    )
    lake.quarantined.add(with_constants(quarantined, archive=root))
    return outcomes
