import itertools
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, pmod, timestamp_micros

from laplake.ingest import corrections, reports
from laplake.ingest.compaction import compact
from laplake.ingest.jobs import (
    backfill,
    report_written,
    store_schedules,
    store_sessions,
)
from laplake.ingest.tables import with_stored_position
from laplake.keys import ALL_DATASETS
from laplake.operators.frames import with_constants
from laplake.plans.requests import distinct_seasons
from laplake.sources.feeds import Feeds
from laplake.statements import load_sql
from laplake.storage import files
from laplake.storage.lake import Lake
from laplake.storage.loads import LoadTable
from tests.support import (
    assert_same_rows,
    at,
    make_feed_df,
    run_sql,
    values,
    write_feeds,
    get_parquet_writers,
)


def test_seasons_and_outcomes_are_sorted(spark, sample_source):
    for query in (distinct_seasons, reports.ingest_seasons):
        keys = [row[:2] for row in query(spark, sample_source).collect()]
        assert len(keys) > 1 and keys == sorted(keys)


def _duplicate_for_both_races(*rows):
    return [
        {**row, "session_ref": session_ref} for session_ref in (1, 2) for row in rows
    ]


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Two races with two cars. The second race has no car telemetry."""
    cars = [
        {"driver_number": "9", "driver_order": 0},
        {"driver_number": "1", "driver_order": 4},
    ]
    source = write_feeds(
        tmp_path_factory.mktemp("races"),
        requests=[{"round_number": 1, "force_rewrite": True}, {"round_number": 2}],
        schedule=[{"event_name": "Harbour Prix"}],
        sessions=[
            {"session_ref": n, "round_number": n, "t0_date": at(0)} for n in (1, 2)
        ],
        entrants=_duplicate_for_both_races(*cars),
        laps=_duplicate_for_both_races(
            *[{**car, "lap_start": at(0), "lap_end": at(9)} for car in cars]
        ),
        car_data=[{**car, "ts": at(time)} for time in (2, 1) for car in cars],
        pos_data=_duplicate_for_both_races({}),
        weather=_duplicate_for_both_races({"air_temp": 20}),
    )
    return Feeds(spark, source)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "new" / "lake")


def _get_artifact_statuses(outcomes_df):
    return dict(values(outcomes_df, "artifact", "status"))


def _get_parquet_mtimes(lake):
    return {
        path: path.stat().st_mtime_ns for path in Path(lake.folder).rglob("*.parquet")
    }


def _assert_direct_read_matches_current(lake, dataset):
    current_df = lake.read(dataset)
    direct_df = lake.spark.read.parquet(f"{lake.folder}/{dataset}")
    assert values(direct_df, *current_df.columns) == values(current_df, "*")


def test_rerun_retries_only_unavailable_artifacts(feeds, lake):
    datasets = ["status", "telemetry", "positions"]
    sessions_df = feeds.sessions.withColumn("is_loaded", col("session_ref") == 1)
    partial_feeds = feeds.replace(sessions=sessions_df)
    first_run_df = store_sessions(
        partial_feeds, feeds.requests, lake.folder, datasets=datasets
    )
    original_mtimes = _get_parquet_mtimes(lake)
    rerun_df = store_sessions(feeds, feeds.requests, lake.folder, datasets=datasets)
    before = _get_artifact_statuses(first_run_df)
    after = _get_artifact_statuses(rerun_df)
    assert {name: (before[name], after[name]) for name in after} == {
        "202301R_status.parquet": ("written", "skipped"),
        "202301R_telemetry.parquet": ("written", "skipped"),
        "202301R_positions.parquet": ("written", "skipped"),
        "202302R_status.parquet": ("not_loaded", "written"),
        "202302R_telemetry.parquet": ("not_loaded", "no_data"),
        "202302R_positions.parquet": ("not_loaded", "written"),
    }
    assert original_mtimes.items() <= _get_parquet_mtimes(lake).items()
    assert lake.read("positions").count() == 2 and lake.manifest().count() == 12


def test_force_overwrites_entire_artifacts_even_with_empty_data(feeds, lake):
    datasets = ["laps", "weather", "telemetry"]
    store_sessions(feeds, feeds.requests, lake, datasets=datasets)
    updated_feeds = feeds.replace(
        laps=with_constants(feeds.laps, compound="WET"),
        weather=feeds.weather.limit(0),
        car_data=feeds.car_data.limit(0),
    )
    outcomes_df = store_sessions(
        updated_feeds, feeds.requests, lake, col("force_rewrite"), datasets
    )
    assert values(
        report_written(outcomes_df), "report_order", "artifact", "row_count"
    ) == [
        (1, "202301R_laps.parquet", 2),
        (2, "202301R_weather.parquet", 0),
    ]
    compounds = values(lake.read("laps"), "round_number", "compound")
    assert compounds == [(1, "WET")] * 2 + [(2, None)] * 2
    assert values(lake.read("weather"), "round_number") == [(2,)]
    assert lake.read("telemetry").count() == 4
    for dataset in datasets:
        _assert_direct_read_matches_current(lake, dataset)


@pytest.mark.parametrize("renames", [0, 1])
def test_crash_while_moving_replaced_rows_loses_no_data(
    feeds, lake, monkeypatch, renames
):
    def store_laps(input_feeds, force=False):
        return store_sessions(input_feeds, feeds.requests, lake, force, ["laps"])

    def rename_or_fail(*args):
        if next(counter) == renames:
            raise OSError("power cut")
        original_rename(*args)

    store_laps(feeds)
    counter = itertools.count()
    original_rename = files.rename
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(files, "rename", rename_or_fail)
        store_laps(
            feeds.replace(laps=with_constants(feeds.laps, compound="WET")),
            col("force_rewrite"),
        )
    assert (
        values(lake.read("laps").where("round_number = 1"), "compound")
        == [("WET",)] * 2
    )
    assert set(_get_artifact_statuses(store_laps(feeds)).values()) == {"skipped"}
    compounds = values(lake.read("laps"), "round_number", "compound")
    assert compounds == [(1, "WET")] * 2 + [(2, None)] * 2
    _assert_direct_read_matches_current(lake, "laps")


def test_interrupted_backfill_resumes_without_duplicating_rows(
    feeds, lake, monkeypatch
):
    original_commit = LoadTable.commit

    def fail_weather_commit(table, load):
        if table.folder.endswith("weather"):
            raise OSError("disk full")
        original_commit(table, load)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(LoadTable, "commit", fail_weather_commit)
        backfill(feeds, feeds.requests, lake.folder)
    written_df = report_written(backfill(feeds, feeds.requests, lake.folder))
    assert values(written_df, "artifact") == [
        (f"20230{n}R_weather.parquet",) for n in (1, 2)
    ]
    assert [lake.read(name).count() for name in ALL_DATASETS] == [
        1,
        4,
        4,
        2,
        0,
        0,
        0,
        4,
        2,
    ]
    _assert_direct_read_matches_current(lake, "weather")


def test_rerun_detects_missing_file_without_reading_stored_rows(
    feeds, lake, monkeypatch
):
    def ingest_and_get_status():
        outcomes_df = store_sessions(
            feeds, feeds.requests, lake, datasets=["telemetry"]
        )
        return _get_artifact_statuses(outcomes_df)["202301R_telemetry.parquet"]

    monkeypatch.setattr("laplake.storage.loads.ROWS_PER_FILE", 2)
    assert ingest_and_get_status() == "written"
    first_file, second_file = Path(lake.folder, "telemetry").glob("load_id=*/*/part-*")
    # Deliberately corrupt: a rerun must not open the files.
    for file in (first_file, second_file):
        file.write_text("not Parquet")
    assert ingest_and_get_status() == "skipped"
    second_file.unlink()
    assert ingest_and_get_status() == "written"
    assert lake.read("telemetry").count() == 4


def test_rerun_rewrites_artifacts_of_deleted_load(feeds, lake):
    store_sessions(
        feeds, feeds.requests.where("round_number = 1"), lake, datasets=["laps"]
    )
    (first_load,) = Path(lake.folder, "laps").glob("load_id=*")
    store_sessions(feeds, feeds.requests, lake, datasets=["laps"])
    shutil.rmtree(first_load)
    assert _get_artifact_statuses(
        store_sessions(feeds, feeds.requests, lake, datasets=["laps"])
    ) == {
        "202301R_laps.parquet": "written",
        "202302R_laps.parquet": "skipped",
    }
    assert lake.read("laps").count() == 4


def test_invalid_requests_are_quarantined_and_unmatched_requests_reported(
    spark, feeds, lake
):
    requests = [
        {"year": 23},
        {"round_number": -1},
        {"session_type": None},
        {"year": 2031},
        {},
        {},
    ]
    requests_df = make_feed_df(spark, "requests", requests)
    outcomes_df = store_sessions(feeds, requests_df, lake, datasets=["laps"])
    assert values(outcomes_df, "status", "message") == [
        ("not_found", "Session not found: 203101R"),
        ("written", None),
    ]
    assert values(lake.invalid_requests.read(), "request_id", "verdict") == [
        (0, "bad_year"),
        (1, "bad_round"),
        (2, "bad_session_type"),
    ]
    assert _get_artifact_statuses(store_schedules(feeds, requests_df, lake)) == {
        "2023_schedule.parquet": "written",
        "2031_schedule.parquet": "not_found",
    }


def test_extra_columns_pass_through_and_metadata_overrides_conflicting_columns(
    feeds, lake
):
    extra_cols = {"Year": "stale", "tick": "mine", "fuel.left": "plenty"}
    extended_dfs = {
        name: with_constants(feeds[name], **extra_cols)
        for name in ("schedule", "weather", "car_data")
    }
    store_sessions(
        feeds.replace(**extended_dfs),
        feeds.requests,
        lake,
        datasets=["weather", "telemetry"],
    )
    store_schedules(feeds.replace(**extended_dfs), feeds.requests, lake)
    for dataset in ("schedule", "weather", "telemetry"):
        stored_rows = values(lake.read(dataset), "year", "tick", "`fuel.left`")
        assert set(stored_rows) == {(2023, "mine", "plenty")}


def test_compaction_preserves_rows_and_order_and_removes_old_loads(feeds, lake):
    for _ in range(2):
        store_sessions(feeds, feeds.requests, lake, force=True, datasets=["telemetry"])
    compact(lake, "telemetry")
    assert len(list(Path(lake.folder, "telemetry").glob("load_id=*"))) == 1
    shutil.rmtree(Path(lake.folder, "telemetry", "_replaced"))
    assert lake.manifest().select("run_id").distinct().count() == 3
    stored_df = with_stored_position(lake.read("telemetry"))
    assert values(stored_df, "stored_position", "driver_number", "ts") == [
        (0, "9", at(1)),
        (1, "9", at(2)),
        (2, "1", at(1)),
        (3, "1", at(2)),
    ]
    assert values(lake.inventory(), "recorded_rows", "row_count") == [(4, 4)]


def test_merge_laps_is_idempotent_and_order_independent(setting, tmp_path):
    spark, source = setting
    laps_df = Feeds(spark, source).laps
    table = corrections.open_lap_table(spark, tmp_path)
    for batch_id in (2, 0, 1, 2):
        corrections.merge_laps(table, laps_df.where(pmod("seq", 3) == batch_id))
    assert_same_rows(
        table.read().select(*laps_df.columns), run_sql(source, load_sql("current_laps"))
    )


@pytest.mark.parametrize(
    ("in_tasks", "tool"), [(True, "parquet-cpp-arrow"), (False, "parquet-mr")]
)
def test_task_rewrites_shared_file_preserving_row_order(
    feeds, lake, monkeypatch, in_tasks, tool
):
    if not in_tasks:
        monkeypatch.setattr(files, "tasks_reach", lambda folder: False)
    feeds = feeds.replace(
        laps=with_constants(feeds.laps, checked_at=timestamp_micros("seq"))
    )
    store_sessions(feeds, feeds.requests, lake, datasets=["laps"])
    (shared_file,) = Path(lake.folder).glob("laps/load_id=*/*/part-*")
    expected = (
        lake.spark.read.parquet(str(shared_file)).where("round_number = 2").collect()
    )
    store_sessions(feeds, feeds.requests, lake, col("force_rewrite"), ["laps"])
    assert (
        len(expected) == 2
        and lake.spark.read.parquet(str(shared_file)).collect() == expected
    )
    assert get_parquet_writers([shared_file]) == {tool}
    _assert_direct_read_matches_current(lake, "laps")
