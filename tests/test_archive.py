import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from laplake.archive import writer
from laplake.archive.reader import list_entries, read_archive
from laplake.datasets.builders import build_dataset
from laplake.keys import SESSION_KEY
from laplake.operators.frames import with_constants
from laplake.sources.feeds import Feeds
from laplake.storage import files, task_writes
from tests.support import (
    assert_same_rows,
    at,
    make_feed_df,
    never_listed_by_spark,
    get_physical_plan,
    run_named_query,
    values,
    write_feeds,
)

LAPS_SCHEMA = (
    "lap_number int, lap_time bigint, lap_start timestamp_ntz, compound string"
)


def test_incremental_export_is_readable_in_full_and_per_entry(
    spark, odd_source, tmp_path
):
    feeds = Feeds(spark, odd_source)
    folder = f"{tmp_path}/an archive"
    initial_dfs = {
        name: feeds[name].where("series_id = 1") for name in ("schedule", "sessions")
    }
    for snapshot in (feeds.replace(**initial_dfs), feeds):
        writer.export_archive(snapshot, ["schedule", "race_control", "status"], folder)
    for dataset in ("schedule", "race_control"):
        expected = build_dataset(feeds, dataset).toArrow()
        assert_same_rows(read_archive(spark, folder, dataset), expected)
    assert set(pd.read_parquet(f"{folder}/1/2023_schedule.parquet")["year"]) == {2023}
    assert read_archive(spark, folder, "laps", LAPS_SCHEMA).count() == 0


def test_exported_telemetry_preserves_sample_order(cluster_spark, odd_source, tmp_path):
    writer.export_archive(
        Feeds(cluster_spark, odd_source), ["telemetry"], str(tmp_path)
    )
    pdf = pd.concat(
        map(pd.read_parquet, sorted(tmp_path.glob("*/*_telemetry.parquet/part-*")))
    )
    actual = pdf.sort_values("session_ref", kind="stable")
    expected = pd.DataFrame(run_named_query(odd_source, "order_samples"))
    expected = expected.sort_values(["session_ref", "stored_position"])
    columns = ["session_ref", "driver_number", "ts", "lap_number"]
    assert actual[columns].values.tolist() == expected[columns].values.tolist()


def test_rerun_completes_interrupted_export(spark, odd_source, tmp_path, monkeypatch):
    def rename_then_fail(*args):
        original_rename(*args)
        raise OSError("power cut")

    feeds = Feeds(spark, odd_source)
    original_rename = files.rename
    failing_df = feeds.status.withColumn(
        "status", raise_error("power cut").cast("string")
    )
    with pytest.raises(PySparkException, match="power cut"):
        writer.export_archive(
            feeds.replace(status=failing_df), ["status"], str(tmp_path)
        )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(files, "tasks_reach", lambda folder: False)
        patch.setattr(files, "rename", rename_then_fail)
        writer.export_archive(feeds, ["status"], str(tmp_path))
    assert list_entries(spark, str(tmp_path), "status").count() == 1
    writer.export_archive(feeds, ["status"], str(tmp_path))
    expected = build_dataset(feeds, "status").toArrow()
    assert_same_rows(read_archive(spark, str(tmp_path), "status"), expected)


def test_export_adds_only_requested_entries_and_overwrites_only_when_forced(
    spark, tmp_path
):
    races = [{"session_ref": n, "round_number": n} for n in (1, 2, 3, 4)]
    feeds = Feeds(spark, write_feeds(tmp_path / "feeds", sessions=races, laps=races))
    requests = [{"round_number": n, "force_rewrite": n != 1} for n in (1, 2, 3, None)]
    requests_df = make_feed_df(spark, "requests", requests)
    folder = f"{tmp_path}/flat"
    writer.export_archive(feeds, ["laps"], folder, requests_df)
    unforced_files = list(tmp_path.glob("flat/1/202301R_laps.parquet/*"))

    updated_feeds = feeds.replace(
        laps=with_constants(feeds.laps.where("session_ref != 3"), compound="WET")
    )
    writer.export_archive(
        updated_feeds, ["laps"], folder, requests_df, col("force_rewrite")
    )
    actual = values(read_archive(spark, folder, "laps"), "round_number", "compound")
    assert actual == [(1, None), (2, "WET")]
    assert unforced_files and all(path.exists() for path in unforced_files)


@pytest.mark.parametrize("in_tasks", [True, False])
def test_mixed_schema_files_are_cast_individually(
    cluster_spark, tmp_path, monkeypatch, in_tasks
):
    if not in_tasks:
        monkeypatch.setattr(files, "tasks_reach", lambda folder: False)
    folder = tmp_path / "100% laps"
    start = pd.Timestamp(at(0.000001))
    folder.mkdir()
    pandas_data = {
        "lap_number": [1.0, float("nan")],
        "lap_time": pd.to_timedelta([1_500, None], "ms"),
        "lap_start": [start.as_unit("ns"), None],
    }
    pd.DataFrame(pandas_data).to_parquet(
        folder / "202301S_laps.parquet", row_group_size=1
    )
    nanos_data = {
        "compound": [None],
        "lap_start": [start.value],
        "lap_time": [2_000],
        "other": [0],
    }
    pq.write_table(pa.table(nanos_data), folder / "202301SS_laps.parquet")
    native_data = {
        "lap_number": [3],
        "lap_time": [2_000],
        "lap_start": [at(0)],
        "compound": ["WET"],
    }
    pq.write_table(pa.table(native_data), folder / "202300SQ_laps.parquet")
    # Deliberately corrupt: entries from other datasets must not be opened.
    (folder / "202301S_status.parquet").write_text("not Parquet")

    laps_df = read_archive(
        cluster_spark, str(folder), "laps", LAPS_SCHEMA, series_id=7, mixed=True
    )
    assert values(laps_df, *SESSION_KEY, *laps_df.columns[:4]) == [
        (7, 2023, 0, "SQ", 3, 2_000, at(0), "WET"),
        (7, 2023, 1, "S", None, None, None, None),
        (7, 2023, 1, "S", 1, 1_500_000, at(0.000001), None),
        (7, 2023, 1, "SS", None, 2, at(0.000001), None),
    ]


@pytest.mark.parametrize("series_count", [2, 40])
def test_reader_opens_only_entries_of_requested_dataset(spark, tmp_path, series_count):
    for series in range(series_count):
        entry = tmp_path / str(series) / "202301S_laps.parquet"
        entry.mkdir(parents=True)
        for path in (
            entry / "part-0.parquet",
            entry.with_name("202301SS_laps.parquet"),
        ):
            pq.write_table(pa.table({"lap_time": [series]}), path)
        # Deliberately corrupt: this file must not be opened.
        entry.with_name("202301S_old_laps.parquet").write_text("not Parquet")
    for nested_dir in (
        tmp_path / "backup" / "1",
        tmp_path / "1" / "old",
        tmp_path / "1" / "0",
    ):
        nested_dir.mkdir(parents=True)
        pq.write_table(pa.table({"lap_time": [1]}), nested_dir / "202301R_laps.parquet")
    expected = [
        (series, kind) for series in range(series_count) for kind in ("S", "SS")
    ]
    laps_df = read_archive(spark, str(tmp_path), "laps")
    assert laps_df.where("lap_time != series_id").isEmpty()
    assert read_archive(spark, str(tmp_path), "weather").isEmpty()
    for df in (laps_df, list_entries(spark, str(tmp_path), "laps")):
        assert values(df, "series_id", "session_type") == expected


def test_partitions_are_written_and_read_back_by_tasks(spark, odd_source, tmp_path):
    feeds = Feeds(spark, odd_source)
    folder = f"{tmp_path}/tables"
    with never_listed_by_spark(folder):
        tables = writer.export_partitioned(feeds, ["schedule", "laps"], folder)
    for dataset, df in tables.items():
        expected = build_dataset(feeds, dataset).select(*df.columns).toArrow()
        assert_same_rows(df, expected)
        assert_same_rows(
            spark.read.schema(df.schema).parquet(f"{folder}/{dataset}"), expected
        )
    with pytest.raises(PySparkException, match="already exists"):
        writer.export_partitioned(feeds, ["schedule"], folder)


def test_small_entries_are_listed_and_read_by_tasks(
    spark, odd_source, tmp_path, monkeypatch
):
    folder = f"{tmp_path}/flat"
    with never_listed_by_spark(folder):
        records_df = writer.export_records(Feeds(spark, odd_source), folder)
        entries_df = list_entries(spark, folder, writer.RECORDS_DATASET)
    monkeypatch.setattr(files, "tasks_reach", lambda folder: False)
    expected = read_archive(spark, folder, writer.RECORDS_DATASET)
    assert records_df.dtypes == expected.dtypes and values(records_df, "*") == values(
        expected, "*"
    )
    assert (
        values(entries_df, "*")
        == values(list_entries(spark, folder, writer.RECORDS_DATASET), "*")
        != []
    )


@pytest.mark.parametrize(
    ("value", "bound"), [("id", str(2**31 - 1)), ("array(id)", None)]
)
def test_write_groups_sends_keys_once_and_limits_batch_bytes_only_for_large_rows(
    spark, tmp_path, monkeypatch, value, bound
):
    def get_batch_limit():
        return spark.sparkContext.getLocalProperty(
            "spark.sql.execution.arrow.maxBytesPerBatch"
        )

    monkeypatch.setattr(
        task_writes, "materialize", lambda df, _: (df, get_batch_limit())
    )
    df = spark.range(3).selectExpr("id AS key", f"{value} AS value")
    write_df, batch_limit = task_writes.write_groups(
        df, ["key"], df.columns, str(tmp_path), "rows", 9
    )
    assert "_1#" in get_physical_plan(write_df) and "_2#" not in get_physical_plan(
        write_df
    )
    assert batch_limit == bound and get_batch_limit() is None
