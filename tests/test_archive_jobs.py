import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from laplake.archive import importing
from laplake.archive.importing import import_archive
from laplake.archive.writer import export_archive, export_records
from laplake.datasets.builders import build_dataset
from laplake.ingest.jobs import store_catalogue
from laplake.ingest.tables import with_stored_position
from laplake.plans.requests import download_requests
from laplake.sources.feeds import Feeds
from laplake.statements import load_sql
from laplake.storage import files
from laplake.storage.lake import Lake
from tests.support import (
    assert_same_rows,
    never_listed_by_spark,
    run_sql,
    values,
    write_feeds,
)


@pytest.fixture
def feeds(spark, tmp_path):
    """Two races with one driver and one lap each. The request for race 2 forces a rewrite."""
    races = [{"session_ref": n, "round_number": n} for n in (1, 2)]
    requests = [
        {"kind": "download", "round_number": n, "force_rewrite": n == 2}
        for n in (1, 2, -1)
    ]
    feed_rows = {
        "requests": requests,
        "schedule": [{}],
        "sessions": races,
        "entrants": races,
    }
    return Feeds(spark, write_feeds(tmp_path / "feeds", **feed_rows, laps=races))


def snapshot_files(folder, pattern="**/*"):
    return {path: path.read_bytes() for path in folder.glob(pattern) if path.is_file()}


def test_import_preserves_values_and_row_order(
    cluster_spark, odd_source, tmp_path, monkeypatch
):
    feeds = Feeds(cluster_spark, odd_source)
    lake = Lake(cluster_spark, tmp_path / "lake")
    archive_dir = tmp_path / "an [old] 100%+ archivé"
    datasets = ["schedule", "telemetry"]
    export_archive(feeds, datasets, f"{tmp_path}/flat")
    (tmp_path / "flat").rename(archive_dir)
    before = snapshot_files(archive_dir)
    monkeypatch.setattr(
        importing, "FILES_PER_RUN", len(list(archive_dir.glob("*/*/part-*"))) - 1
    )
    monkeypatch.setattr(importing, "ROWS_PER_TASK", 500)
    import_archive(cluster_spark, str(archive_dir), lake.folder)

    assert (
        snapshot_files(archive_dir) == before
        and len(lake.table("telemetry").loads()) == 2
    )
    for dataset in datasets:
        expected = build_dataset(feeds, dataset).toArrow()
        assert_same_rows(lake.read(dataset).select(*expected.column_names), expected)
    expected = run_sql(odd_source, load_sql("order_samples"))
    stored_df = with_stored_position(lake.read("telemetry"))
    assert_same_rows(stored_df.select(*expected.column_names), expected)
    rerun_df = import_archive(cluster_spark, str(archive_dir), lake.folder)
    assert set(values(rerun_df, "outcome")) == {("skipped",)}


@pytest.mark.parametrize("in_tasks", [True, False])
def test_corrupt_entries_are_quarantined_then_backfilled(
    feeds, tmp_path, monkeypatch, in_tasks
):
    if not in_tasks:
        monkeypatch.setattr(files, "tasks_reach", lambda folder: False)
    series_dir = tmp_path / "flat" / "1"
    lake = Lake(feeds.spark, tmp_path / "lake")
    for name in ("202305R_laps.parquet", "202306R_laps.parquet"):
        (series_dir / name).mkdir(parents=True)
    laps = {
        "lap_number": [1.0, 1.0],
        "lap_time": pd.to_timedelta([40, 40], "s"),
        "Note": "kept",
    }
    pd.DataFrame(laps).to_parquet(series_dir / "202301R_laps.parquet")
    valid_bytes = (series_dir / "202301R_laps.parquet").read_bytes()
    # Simulate corruption: a truncated file, an empty file, a bad page and one bad part file of two.
    for name, content in {
        "202302R_laps.parquet": valid_bytes[: len(valid_bytes) // 2],
        "202303R_status.parquet": b"",
        "202304R_laps.parquet": valid_bytes[:4] + b"\xff" * 20 + valid_bytes[24:],
        "202305R_laps.parquet/a.parquet": valid_bytes,
        "202305R_laps.parquet/b.parquet": valid_bytes[-20:],
        "202307R_laps.parquet.bak": valid_bytes,
    }.items():
        (series_dir / name).write_bytes(content)

    outcomes_df = import_archive(feeds.spark, str(series_dir.parent), lake.folder)
    actual = [
        row[1:] for row in values(outcomes_df, "artifact", "outcome", "row_count")
    ]
    assert actual == [("imported", 2), *[("quarantined", None)] * 5, ("ignored", None)]
    reasons = dict(values(lake.quarantined.read(), "artifact", "reason"))
    assert len(reasons) == 5 and "0 of 2 rows" in reasons["202304R_laps.parquet"]

    statuses_df = store_catalogue(feeds, lake, datasets=["laps"])
    assert values(statuses_df, "round_number", "status") == [
        (1, "skipped"),
        (2, "written"),
    ]
    stored_rows = values(
        lake.read("laps"), "round_number", "lap_number", "lap_time", "Note"
    )
    assert stored_rows == [*[(1, 1, 40_000_000, "kept")] * 2, (2, 1, None, None)]


def test_empty_archive_imports_nothing_and_missing_archive_raises(spark, tmp_path):
    assert import_archive(spark, str(tmp_path), f"{tmp_path}/lake").isEmpty()
    with pytest.raises(FileNotFoundError):
        import_archive(spark, f"{tmp_path}/nowhere", f"{tmp_path}/lake")


def test_records_keep_all_attributes_and_are_overwritten_per_session(feeds, tmp_path):
    export_records(feeds, f"{tmp_path}/flat")
    attributes = [
        ("country", "b"),
        ("country", "a"),
        ("country", None),
        ("Country", ""),
        ("é", None),
    ]
    rows = [
        (session, "1", *attribute) for session in (1, 2) for attribute in attributes * 2
    ]
    info_df = feeds.spark.createDataFrame(rows, feeds.driver_info.schema)
    requests_df = download_requests(feeds).where("round_number = 2")
    stored_df = export_records(
        feeds.replace(driver_info=info_df), f"{tmp_path}/flat", requests_df
    )
    assert values(stored_df, "session_ref", "attributes") == [
        (1, []),
        (2, [("Country", ""), ("country", "b"), ("é", None)]),
    ]


def test_mixed_schema_import_avoids_spark_file_listing(spark, tmp_path):
    series_dir = tmp_path / "flat" / "1"
    lake = Lake(spark, tmp_path / "lake")
    (entry := series_dir / "202301R_laps.parquet").mkdir(parents=True)
    parts = [
        {
            "lap_number": [3.0, 1.0],
            "compound": pa.array(["WET", None]).dictionary_encode(),
        },
        {
            "Lap_Number": pa.array([2], pa.uint8()),
            "lap_time": pa.array([4], pa.duration("ms")),
        },
        {"lap_number": [0.0], "compound": ["SOFT"]},
    ]
    for index, part in enumerate(parts):
        pq.write_table(pa.table(part), entry / f"{index}.parquet")
    with never_listed_by_spark(str(series_dir)):
        import_archive(spark, str(series_dir.parent), lake.folder)
    stored_rows = (
        lake.read("laps").select("lap_number", "lap_time", "compound").collect()
    )
    assert stored_rows == [
        (3, None, "WET"),
        (1, None, None),
        (2, 4_000, None),
        (0, None, "SOFT"),
    ]
