"""Check the physical plans of expensive queries when every table is treated as large."""

import io
import re
from contextlib import redirect_stdout

import pytest

from laplake.analysis import (
    comparison,
    flags,
    lap_times,
    running_order,
    strategy,
    weather,
)
from laplake.datasets import samples, stamping
from laplake.datasets.builders import build_dataset
from laplake.operators import repeats, sizing
from laplake.sources.feeds import Feeds
from laplake.telemetry import laps, signals, track, traffic
from tests.support import (
    assert_as_stated,
    parametrize_queries,
    get_physical_plan,
    write_feeds,
)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (signals.resample_telemetry, 1),
        (signals.chart_downsample, 1),
        (track.merge_car_position, 1),
        (strategy.tyre_stints, 1),
        (signals.gear_usage, 3),
        (signals.braking_zones, 2),
        (samples.label_samples_once, 3),
        (laps.lap_telemetry_summary, 4),
    ],
)
def test_queries_run_in_jvm_with_bounded_shuffle_count(
    cluster_spark, odd_source, query, shuffles
):
    plan = get_physical_plan(query(cluster_spark, odd_source))
    assert plan.count("Exchange ") <= shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Broadcast", plan)


def test_nearest_car_uses_two_shuffles_and_no_join(cluster_spark, odd_source):
    plan = get_physical_plan(traffic.nearest_car(cluster_spark, odd_source))
    assert plan.count("Exchange ") == 2 and "Join" not in plan


@parametrize_queries(
    stamping.row_index,
    comparison.compare_lap_times,
    lap_times.fastest_laps,
    lap_times.race_pace,
    running_order.race_lap_chart,
    strategy.pit_stops,
    strategy.undercut_outcomes,
    weather.lap_weather,
)
def test_session_wide_windows_sort_only_block_summaries(
    cluster_spark, odd_source, query
):
    plan = get_physical_plan(query(cluster_spark, odd_source))
    window_sort_keys = re.findall(r"Window .*\], \[session_ref#\d+L\], \[(\w+)#", plan)
    assert set(window_sort_keys) <= {"_block"}
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Broadcast", plan)


@parametrize_queries(
    flags.status_periods,
    flags.laps_under_yellow,
    weather.lap_weather,
    strategy.tyre_stints,
    samples.label_samples_once,
    track.merge_car_position,
)
def test_hot_key_deduplication_matches_reference_sql(
    query, cluster_spark, odd_source, monkeypatch
):
    monkeypatch.setattr(repeats, "HOT_REPEATS", 1)
    monkeypatch.setattr(repeats, "_PROBED_REPEATS", 1)
    assert_as_stated(query, cluster_spark, odd_source)


def test_comparison_scans_and_explodes_only_laps_of_compared_sessions(
    cluster_spark, odd_source
):
    plan = get_physical_plan(comparison.compare_lap_times(cluster_spark, odd_source))
    assert "event_name" not in plan
    (lap_scan,) = re.findall(r"FileScan parquet \[[^\]]*lap_time.*", plan)
    assert re.search(r"DataFilters: \[.*session_ref#\d+L (IN|=)", lap_scan)
    assert "LeftSemi" in plan[plan.index("Generate explode") : plan.index(lap_scan)]


def test_each_feed_is_probed_for_duplicates_once(cluster_spark, tmp_path, monkeypatch):
    probed_dfs = []
    monkeypatch.setattr(
        repeats, "_probe", lambda feed_df, keys: bool(probed_dfs.append(feed_df))
    )
    feeds = Feeds(cluster_spark, write_feeds(tmp_path))
    for dataset in ("laps", "telemetry", "positions"):
        build_dataset(feeds, dataset)
    assert len(probed_dfs) == 3


def test_scan_prunes_unused_columns(cluster_spark, odd_source):
    plan = get_physical_plan(signals.braking_zones(cluster_spark, odd_source))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (
        re.sub(r"#\w+", "", scanned_columns)
        == "session_ref,seq,driver_number,ts,speed,brake"
    )


def _get_shuffle_partitionings(column, df):
    """Return the partitioning of each shuffle whose input includes the column."""
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("formatted")
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", explain_output.getvalue()
    )
    return [
        partitioning
        for input_columns, partitioning in shuffles
        if f"{column}#" in input_columns
    ]


def test_telemetry_dataset_shuffles_samples_once(
    cluster_spark, odd_source, monkeypatch
):
    monkeypatch.setattr(samples, "_MIN_LAPS_PER_TASK", 1)
    telemetry_df = build_dataset(Feeds(cluster_spark, odd_source), "telemetry")
    assert len(_get_shuffle_partitionings("rpm", telemetry_df)) == 1


def test_partition_size_is_bounded_for_any_input_size(spark, monkeypatch):
    for size_bytes in (0, 10**6, 10**9, 10**12):
        monkeypatch.setattr(
            sizing, "input_bytes", lambda df, size_bytes=size_bytes: size_bytes
        )
        assert size_bytes / sizing.estimate_partitions(spark.range(1)) <= 32 * 2**20


@parametrize_queries(samples.lap_car_samples, samples.lap_position_samples)
def test_sample_lap_join_uses_shuffled_hash_join_without_sort(
    cluster_spark, odd_source, query
):
    plan = get_physical_plan(query(cluster_spark, odd_source))
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort" not in plan


@pytest.fixture
def fifty_shares(cluster_spark, odd_source, monkeypatch):
    """Lower BYTES_PER_TASK so the car feed requires 50 partitions."""
    size_bytes = sizing.input_bytes(Feeds(cluster_spark, odd_source).car_data)
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", size_bytes / 49.5)


def test_labelling_partition_count_scales_with_feed_size(
    cluster_spark, odd_source, fifty_shares
):
    (partitioning,) = _get_shuffle_partitionings(
        "speed", samples.label_samples_once(cluster_spark, odd_source)
    )
    assert ", 50)" in partitioning


def test_distinct_sample_count_bounds_partition_size(
    cluster_spark, odd_source, fifty_shares
):
    plan = get_physical_plan(samples.stacked_laps(cluster_spark, odd_source))
    (num_partitions,) = re.findall(r"hashpartitioning\(.*_block#\d+L, (\d+)\)", plan)
    assert int(num_partitions) >= 50 and "Expand" not in plan


def test_stacked_laps_match_reference_sql_with_hot_key_duplicates(
    cluster_spark, odd_source, monkeypatch
):
    monkeypatch.setattr(repeats, "HOT_REPEATS", 1)
    monkeypatch.setattr(repeats, "_PROBED_REPEATS", 1)
    assert_as_stated(samples.stacked_laps, cluster_spark, odd_source)


def test_sample_lap_join_shuffles_timestamp_once(cluster_spark, odd_source):
    positions_df = samples.lap_position_samples(cluster_spark, odd_source)
    assert len(
        _get_shuffle_partitionings("ts", positions_df)
    ) == 1 and not _get_shuffle_partitionings("tick", positions_df)
