"""Test ingestion of feeds too large to shuffle in a single pass without spilling."""

import re

from laplake.datasets import samples
from laplake.datasets.builders import build_dataset
from laplake.ingest import tables
from laplake.operators import sizing
from laplake.sources.feeds import Feeds
from laplake.storage.scratch import materialize
from tests.support import get_physical_plan


def test_partition_size_and_shuffle_passes_are_bounded_for_any_input_size(
    spark, monkeypatch
):
    for size in (0, 10**6, 10**9, 4 * 10**9, 10**10, 10**12):
        monkeypatch.setattr(sizing, "input_bytes", lambda df, size=size: size)
        num_passes, num_partitions = sizing.plan_shuffle_passes(spark.range(1))
        assert size / (num_passes * num_partitions) <= 8 * 2**20
        assert num_passes == 1 or (num_passes <= 4 and num_partitions == 200)


def test_lap_sort_partition_count_scales_with_input_size(
    cluster_spark, odd_source, monkeypatch
):
    plans = {}

    def capture_plan_and_materialize(df, label):
        plans[label] = get_physical_plan(df)
        return materialize(df, label)

    monkeypatch.setattr(samples, "materialize", capture_plan_and_materialize)
    monkeypatch.setattr(sizing, "input_bytes", lambda df: 30 * sizing.BYTES_PER_TASK)
    build_dataset(Feeds(cluster_spark, odd_source), "telemetry")
    assert (
        int(
            re.search(r"Exchange hashpartitioning\(.*, (\d+)\)", plans["usable-laps"])[
                1
            ]
        )
        >= 30
    )


def test_session_metadata_is_excluded_from_first_sort_with_many_sessions(
    cluster_spark, odd_source, monkeypatch
):
    feeds = Feeds(cluster_spark, odd_source)
    # Stub the lap and session counts.
    monkeypatch.setattr(type(feeds.laps), "first", lambda counts_df: (400_000, 400_000))
    plan = get_physical_plan(build_dataset(feeds, "telemetry"))
    lap_scans = re.findall(r"FileScan parquet \[([^\]]*_place#[^\]]*)\]", plan)
    assert lap_scans and not any("t0_date" in columns for columns in lap_scans)


def test_stored_samples_are_numbered_without_a_shuffle(cluster_spark, odd_source):
    plan = get_physical_plan(tables.order_samples(cluster_spark, odd_source))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
