import random
import re

import pyarrow.parquet as pq
import pytest
from laplake.operators import sizing
from laplake.sources.feeds import Feeds
from laplake.statements import load_sql
from laplake.storage.lake import Lake
from laplake.storage.loads import LoadTable
from laplake.streaming import landing, leaderboard, monitors
from laplake.streaming.batches import append_new_rows, filter_new_rows
from tests.support import (
    assert_as_stated,
    assert_same_rows,
    get_physical_plan,
    run_sql,
)


def _count_scanned_rows(df):
    """Run the query and count the rows output by its Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(n)
        for n in range(leaves.size())
        if "parquet" in leaves.apply(n).nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_batch_history_scan_does_not_grow_with_unrelated_sessions(
    cluster_spark, tmp_path
):
    session = cluster_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def make_batch(batch_id, seq="id DIV 60"):
        """Build a batch of 60 sessions whose IDs interleave with those of all other batches."""
        return session.range(6_000).selectExpr(
            f"id % 60 * 10 + {batch_id} AS session_ref", f"{seq} AS seq"
        )

    table = LoadTable(session, tmp_path)
    scanned_row_counts = []
    for batch_id in range(4):
        append_new_rows(table, make_batch(batch_id), batch_id)
        late_df = filter_new_rows(make_batch(0, seq="id DIV 60 - 1"), table.read())
        scanned_row_counts.append(_count_scanned_rows(late_df))
        assert late_df.count() == 60
    assert scanned_row_counts == [6_000] * 4


def _make_append_table_reader(table_name):
    return (
        lambda spark, folder: LoadTable(spark, f"{folder}/{table_name}")
        .read()
        .drop("load_id")
    )


def _make_current_state_reader(table_factory):
    return lambda spark, folder: table_factory(spark, folder).read()


def _read_stored_sessions(spark, folder):
    return landing.list_stored_artifacts(Lake(spark, folder))


# SQL statement name -> (streaming job, input feeds, result reader).
JOBS = {
    "stream_session_ingest": (
        landing.follow_catalogue,
        ["sessions"],
        _read_stored_sessions,
    ),
    "stream_sample_landing": (
        landing.land_samples,
        ["car_data"],
        _make_append_table_reader("samples"),
    ),
    "stream_lap_positions": (
        landing.label_positions,
        ["pos_data", "laps"],
        _make_append_table_reader("labelled"),
    ),
    "stream_leaderboard": (
        leaderboard.keep_leaderboard,
        ["laps"],
        _make_current_state_reader(leaderboard.board_table),
    ),
    "stream_speed_windows": (
        monitors.keep_speed_windows,
        ["car_data"],
        _make_current_state_reader(monitors.window_table),
    ),
    "stream_running_spells": (
        monitors.keep_running_spells,
        ["car_data"],
        _make_current_state_reader(monitors.spell_table),
    ),
    "stream_red_flag_alerts": (
        monitors.watch_red_flags,
        ["car_data"],
        _make_current_state_reader(monitors.alert_table),
    ),
}


def test_late_samples_are_quarantined_once(spark, odd_source, tmp_path):
    monitors.keep_speed_windows(
        Feeds(spark, odd_source), str(tmp_path)
    ).awaitTermination()
    expected = run_sql(odd_source, load_sql("overdue_samples"))
    assert_same_rows(_make_append_table_reader("overdue")(spark, tmp_path), expected)


def test_partition_count_scales_with_batch_size(
    cluster_spark, sample_source, tmp_path, monkeypatch
):
    feeds = Feeds(cluster_spark, sample_source)
    monkeypatch.setattr(
        sizing, "BYTES_PER_TASK", sizing.input_bytes(feeds.car_data) // 30
    )
    monitors.keep_running_spells(feeds, str(tmp_path)).awaitTermination()
    assert len(
        list(tmp_path.glob("counted/load_id=*/part-*"))
    ) > sizing.max_shuffle_partitions(feeds.car_data)
    expected = run_sql(sample_source, load_sql("stream_running_spells"))
    assert_same_rows(
        monitors.spell_table(cluster_spark, str(tmp_path)).read(), expected
    )


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of each table's latest load, keyed by table name."""
    plans_by_table = {}
    original_stage = LoadTable.stage

    def record_plan_and_stage(table, df, *args, **kwargs):
        plans_by_table[table.folder.rpartition("/")[2]] = get_physical_plan(df)
        return original_stage(table, df, *args, **kwargs)

    monkeypatch.setattr(LoadTable, "stage", record_plan_and_stage)
    return plans_by_table


def test_window_aggregation_bounds_partition_size(
    cluster_spark, odd_source, monkeypatch, plans
):
    monkeypatch.setattr(sizing, "input_bytes", lambda df: 30 * sizing.BYTES_PER_TASK)
    assert_as_stated(monitors.stream_speed_windows, cluster_spark, odd_source)
    (num_partitions,) = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", plans["windows"]
    )
    assert int(num_partitions) >= 30
    assert plans["counted"].count("Sort [") == 1 and "Aggregate" not in plans["counted"]


def test_position_lap_join_bounds_partition_size(
    cluster_spark, odd_source, monkeypatch, plans
):
    monkeypatch.setattr(sizing, "input_bytes", lambda df: 30 * sizing.BYTES_PER_TASK)
    assert_as_stated(landing.stream_lap_positions, cluster_spark, odd_source)
    sample_partitions, lap_partitions = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", plans["labelled"]
    )
    assert int(sample_partitions) == int(lap_partitions) >= 30
    assert (
        "ShuffledHashJoin" in plans["labelled"] and "Aggregate" not in plans["samples"]
    )
