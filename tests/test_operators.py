import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, last, rank, row_number, zeroifnull

from laplake.functions.columns import div
from laplake.keys import CAR
from laplake.operators import components, repeats, timeline, windows
from laplake.operators.asof import join_asof
from laplake.operators.field_sums import with_field_terms
from laplake.operators.frames import union_by_name, with_constants
from laplake.operators.graph import count_neighbours, bfs_from_roots
from laplake.operators.joins import join_lookup, self_join_pairs
from laplake.operators.neighbours import nearest_neighbours
from laplake.operators.sizing import is_small, prune_scan
from laplake.sources.views import lap_spans
from tests.support import at, make_feed_df, get_physical_plan, values


def test_union_aligns_by_name_and_constants_overwrite_columns(spark):
    first_df = spark.sql("SELECT 1 AS a, 2 AS b")
    second_df = spark.sql("SELECT 3 AS c, 4 AS a")
    union_df = union_by_name([first_df, first_df, with_constants(second_df, c=9)])
    assert values(union_df, "a", "b", "c") == [(1, 2, None), (1, 2, None), (4, None, 9)]


@pytest.mark.parametrize("session", ["spark", "cluster_spark"])
def test_blockwise_windows_match_native_windows(request, session):
    rng = random.Random(0)
    df = request.getfixturevalue(session).createDataFrame(
        [
            (
                rng.choice("aaab"),
                rng.randrange(-40, 40),
                n,
                rng.choice([None, None, n - 99]),
            )
            for n in range(300)
        ],
        "key string, at bigint, n bigint, value bigint",
    )
    blockwise_df = windows.with_blockwise_windows(
        df,
        ["key"],
        ["at", "n"],
        div("at", 3),
        place=windows.row_number(),
        total=windows.running_sum("value"),
        least=windows.running_min("value"),
        last=windows.previous_non_null("value"),
    )
    blockwise_df = windows.with_blockwise_windows(
        blockwise_df, ["key"], ["at"], div("at", 3), rank=windows.rank()
    )
    window_spec = Window.partitionBy("key").orderBy("at", "n")
    expected_df = df.select(
        "*",
        row_number().over(window_spec),
        zeroifnull(F.sum("value").over(window_spec)),
        F.min("value").over(window_spec),
        last("value", True).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        ),
        rank().over(Window.partitionBy("key").orderBy("at")),
    )
    assert values(blockwise_df, "*") == values(expected_df, "*")


def test_rows_with_null_block_are_excluded_from_ranking(cluster_spark):
    df = cluster_spark.createDataFrame(
        [(1, None), (1, 7), (1, 5)], "key int, at bigint"
    )
    ranked_df = windows.with_blockwise_windows(
        df, ["key"], ["at"], div("at", 2), rank=windows.rank()
    )
    assert values(ranked_df, "at", "rank") == [(None, None), (5, 1), (7, 2)]


_SLOT_CYCLE_SECONDS = timeline.NUM_SLOTS * timeline.SLICE // 10**6
_TIMES = st.sampled_from(
    [
        -1,
        0,
        1,
        119,
        120,
        121,
        240,
        _SLOT_CYCLE_SECONDS,
        _SLOT_CYCLE_SECONDS + 120,
        10**9,
    ]
)
_BOUNDS = st.none() | _TIMES


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(_TIMES, min_size=12, max_size=20),
    st.lists(st.tuples(_BOUNDS, _BOUNDS), min_size=12, max_size=20),
    st.sampled_from(["both", "left"]),
)
def test_span_join_matches_nested_loop_join(spark, times, bounds, closed):
    samples_df = make_feed_df(spark, "car_data", [{"ts": at(time)} for time in times])
    laps = [
        {"lap_number": lap_number, "lap_start": at(start), "lap_end": at(end)}
        for lap_number, (start, end) in enumerate(bounds)
    ]
    spans_df = lap_spans(make_feed_df(spark, "laps", laps).drop("seq"))
    joined_df = timeline.join_spans(
        timeline.assign_time_slots(samples_df), spans_df, CAR, closed
    )
    assert values(joined_df, "seq", "lap_number") == [
        (seq, lap_number)
        for seq, time in enumerate(times)
        for lap_number, (start, end) in enumerate(bounds)
        if None not in (start, end) and start <= time < end + (closed == "both")
    ]


def test_hot_keys_are_deduplicated_before_shuffle(cluster_spark, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_REPEATS", 100)
    base_rows = [{"ts": at(n // 2), "speed": n} for n in range(4)]
    for copies, expect_partial_agg in [(1, False), (2_000, True)]:
        feed_df = make_feed_df(
            cluster_spark, "car_data", base_rows + [{"seq": 0, "speed": 0}] * copies
        )
        samples_df = timeline.latest_samples(feed_df, ["speed"])
        assert ("partial_max_by" in get_physical_plan(samples_df)) == expect_partial_agg
        assert values(samples_df, "speed") == [(1,), (3,)]


def test_asof_join_takes_entire_latest_row_regardless_of_age(cluster_spark):
    readings = [
        {"ts": at(0), "air_temp": 1},
        {"ts": at(9), "air_temp": 2},
        {"ts": at(9)},
    ]
    starts = [None, -1, 0, 9, 10**7]
    laps = [{"lap_number": n, "lap_start": at(start)} for n, start in enumerate(starts)]
    joined_df = join_asof(
        make_feed_df(cluster_spark, "laps", laps),
        "lap_start",
        make_feed_df(cluster_spark, "weather", readings),
        ["session_ref"],
        ["ts", "air_temp"],
    )
    assert values(joined_df, "lap_number", "ts", "air_temp") == [
        (0, None, None),
        (1, None, None),
        (2, at(0), 1),
        (3, at(9), None),
        (4, at(9), None),
    ]


def test_skew_join_applies_despite_downstream_group_by_on_join_key(cluster_spark):
    session = cluster_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "if(id % 9 > 0, 0, id) AS key", "id"
    )
    lookup_df = skewed_df.groupBy("key").count()
    grouped_df = (
        join_lookup(skewed_df, lookup_df, ["key"])
        .groupBy("key", "id")
        .agg(F.max("count"))
    )
    assert grouped_df.toArrow().num_rows == 100_000
    assert "skew=true" in get_physical_plan(grouped_df)


def test_null_join_keys_do_not_match(spark):
    df = spark.createDataFrame([(None,), (1,)], "key int")
    joined_df = join_lookup(df, with_constants(df, found=True), ["key"], "left")
    assert values(joined_df, "*") == [(None, None), (1, True)]


def test_self_join_emits_each_pair_once_for_large_group(spark):
    pairs_df = self_join_pairs(
        spark.range(150).selectExpr("0 AS key", "id"), ["key"], "id"
    )
    assert values(pairs_df, "a.id", "b.id") == [
        (a, b) for a in range(150) for b in range(a + 1, 150)
    ]


def test_distinct_counts_are_exact_across_full_seq_range(spark):
    seq_values = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    feed_df = make_feed_df(spark, "status", [{"seq": seq} for seq in seq_values * 2])
    counts_df = repeats.compute_partial_counts(feed_df, ["session_ref"])
    assert values(counts_df, F.sum("row_count"), F.sum("distinct_rows")) == [(18, 9)]


def test_prune_scan_pushes_down_filters_for_large_table(spark, cluster_spark, tmp_path):
    spark.range(100_000).write.parquet(str(tmp_path / "table"))
    assert is_small(spark.read.parquet(str(tmp_path / "table")))
    table_df = cluster_spark.read.parquet(str(tmp_path / "table"))
    pruned_df = prune_scan(table_df, cluster_spark.range(3, 900, 400), "id")
    assert (
        "In(id, [" in get_physical_plan(pruned_df).partition("PushedFilters")[2]
        and pruned_df.count() == 3
    )
    assert prune_scan(table_df, cluster_spark.range(100, 701, 2), "id").count() == 301
    disjoint_ranges_df = cluster_spark.range(100_000).where("id % 30000 < 2000")
    assert prune_scan(table_df, disjoint_ranges_df, "id").count() == 8_000
    assert prune_scan(table_df, cluster_spark.range(0), "id").count() == 0


def test_field_sums_match_pairwise_sums(spark):
    strengths = np.exp(np.random.default_rng(0).normal(0, 3, 1_500))
    members_df = spark.createDataFrame(
        list(enumerate(strengths.tolist())), "id int, s double"
    )
    terms_df = with_field_terms(with_constants(members_df, field=1), ["field"], "s")
    _, sums, term_counts = np.transpose(
        values(terms_df.groupBy("id").agg(F.sum("term"), count("*")), "*")
    )
    assert np.allclose(
        sums, (1 / np.add.outer(strengths, strengths)).sum(0), rtol=1e-13, atol=0
    )
    assert term_counts.max() < 200


def test_bfs_and_degrees_on_chain_overlapping_cliques_and_isolated_node(spark):
    cliques = [
        [5, 4],
        [4, 3],
        [3, 2],
        [2, 9],
        [5, *range(10, 20)],
        range(15, 30),
        [10, 11],
        [77],
    ]
    memberships = [
        (member, clique_id)
        for clique_id, clique in enumerate(cliques)
        for member in clique
    ]
    cliques_df = spark.createDataFrame(memberships, "member bigint, clique int")
    hops = {2: 0, 3: 1, 9: 1, 4: 2, 5: 3} | {m: 4 + (m >= 20) for m in range(10, 30)}
    expected = sorted(
        [(member, 2, hop_count) for member, hop_count in hops.items()] + [(77, 77, 0)]
    )
    for memberships_per_task in (5, 500):
        assert values(bfs_from_roots(cliques_df, memberships_per_task), "*") == expected
    assert values(count_neighbours(cliques_df, small=3), "*") == [
        (member, len({m for clique in cliques if member in clique for m in clique}) - 1)
        for member, _, _ in expected
    ]


def test_bfs_traverses_long_chain_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    chain_df = session.range(1_000).selectExpr(
        "id AS clique", "explode(array(id, id + 1)) AS member"
    )
    assert values(bfs_from_roots(chain_df), "*") == [(n, 0, n) for n in range(1_001)]


def test_connected_components_converge_quickly_on_permuted_chain_with_small_tasks(
    spark, monkeypatch
):
    iterations = []
    original_are_stars = components._are_stars
    monkeypatch.setattr(
        components,
        "_are_stars",
        lambda edges_df: iterations.append(1) or original_are_stars(edges_df),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    edges = pairwise(np.random.default_rng(0).permutation(128).tolist())
    roots_df = components.connected_components(
        session.createDataFrame(edges, "a int, b int"), 2
    )
    assert values(roots_df, "*") == [(node, 0) for node in range(1, 128)]
    assert len(iterations) <= 9


def test_nearest_neighbours_are_exact_across_many_leaves(spark):
    rng = np.random.default_rng(0)
    # Cover random points, duplicates, a distant single-owner cluster and a single-owner group.
    vectors = np.vstack(
        [rng.normal(size=(300, 3)), np.ones((90, 3)), rng.normal(9, 1, (65, 3))]
    )
    owners = np.r_[rng.integers(40, size=390), [99] * 65]
    groups = np.array(["a"] * 450 + ["b"] * 5)
    points_df = spark.createDataFrame(
        list(
            zip(
                groups.tolist(),
                range(455),
                owners.tolist(),
                vectors.tolist(),
                strict=True,
            )
        ),
        "group string, id bigint, owner bigint, vector array<double>",
    )
    matches_pdf = nearest_neighbours(points_df, 3, count=3, leaf_size=40).toPandas()
    matches_pdf = matches_pdf.sort_values(["id", "match_rank"])
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    distances[(owners[:, None] == owners) | (groups[:, None] != groups)] = np.inf
    assert np.allclose(matches_pdf["distance"], np.sort(distances[:450])[:, :3].ravel())
    assert np.allclose(
        matches_pdf["distance"], distances[matches_pdf["id"], matches_pdf["match_id"]]
    )
    assert not matches_pdf.duplicated(["id", "match_id"]).any()
