from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise

import pytest

from laplake.keys import LAP_KEY
from laplake.telemetry import laps, lines, signals, sketches, track, traffic
from tests.brute_force import min_simplification_size, distance_to_segment
from tests.support import at, make_feed_df, parametrize_queries, run_named_query, values


@parametrize_queries(
    laps.lap_telemetry_summary,
    laps.lap_distance_trace,
    laps.fastest_lap_delta,
    laps.mini_sector_leaders,
    signals.resample_telemetry,
    signals.braking_zones,
    signals.gear_usage,
    signals.chart_downsample,
    track.merge_car_position,
    track.track_speed_map,
    traffic.nearest_car,
    lines.race_line_deviation,
)
def test_query_matches_reference_sql(query, setting, assert_matches_statement):
    assert_matches_statement(query, setting)


def test_braking_zone_is_merged_across_time_slices(spark):
    samples = [
        {"ts": at(n), "speed": 400 - n, "brake": True} for n in range(-9, 390, 3)
    ]
    zones_df = signals.find_braking_zones(make_feed_df(spark, "car_data", samples))
    assert values(zones_df, *zones_df.columns[2:]) == [(at(0), at(387), 130, 400, 13)]


def test_traffic_counts_are_exact_for_many_colocated_cars(spark):
    colocated_cars = [
        {"driver_number": str(n), "x": -1, "y": 1} for n in range(100, 3_100)
    ]
    other_cars = [
        {"driver_number": "7", "x": 299, "y": 401},
        {"driver_number": "8", "x": -502, "y": 1},
    ]
    traffic_df = traffic.find_traffic(
        make_feed_df(spark, "pos_data", colocated_cars + other_cars)
    )
    traffic_by_driver = {
        row[0]: row[1:]
        for row in values(traffic_df, "driver_number", *traffic_df.columns[3:])
    }
    assert traffic_by_driver.pop("7") == ("100", 50, 3_000)
    assert traffic_by_driver.pop("100") == ("1000", 0, 3_000)
    assert list(traffic_by_driver.values()) == [("100", 0, 3_000)] * 2_999


def test_zero_distance_lap_has_zero_elapsed_time_at_every_split(spark):
    samples_df = make_feed_df(
        spark, "car_data", [{"speed": 90}, {"ts": at(1), "speed": 0}]
    )
    lap_df = make_feed_df(
        spark, "laps", [{"lap_time": 9, "lap_start": at(0), "lap_end": at(9)}]
    )
    splits_df = laps.compare_splits(laps.compute_best_lap_splits(samples_df, lap_df))
    assert values(splits_df, "elapsed", "delta") == [(0, 0)] * 20


def test_line_simplification_keeps_fewest_points_within_tolerance(setting):
    spark, source = setting
    paths_by_lap = defaultdict(dict)
    for sample in sorted(
        run_named_query(source, "lap_fixes"), key=lambda sample: sample["ts"]
    ):
        paths_by_lap[tuple(sample[key] for key in LAP_KEY)][sample["ts"]] = (
            sample["x"],
            sample["y"],
        )
    simplified_rows = lines.race_line_simplify(spark, source).toArrow().to_pylist()
    assert len(simplified_rows) == len(paths_by_lap)
    for row in simplified_rows:
        points_by_ts = paths_by_lap[tuple(row[key] for key in LAP_KEY)]
        timestamps, path = list(points_by_ts), list(points_by_ts.values())
        retained_indices = [timestamps.index(sample["ts"]) for sample in row["kept"]]
        assert [path[n] for n in retained_indices] == [
            (sample["x"], sample["y"]) for sample in row["kept"]
        ]
        assert (row["fix_count"], retained_indices[0], retained_indices[-1]) == (
            len(path),
            0,
            len(path) - 1,
        )
        for start, end in pairwise(retained_indices):
            assert start < end
            assert (
                max(
                    distance_to_segment(point, path[start], path[end])
                    for point in path[start:end]
                )
                < 100 + 1e-9
            )
        assert len(retained_indices) <= min_simplification_size(path, 100 - 1e-9)


def test_approx_speed_quantiles_are_within_rank_tolerance(setting):
    spark, source = setting
    groups = run_named_query(source, "sorted_circuit_speeds")
    speeds_by_group = {
        (group["circuit"], group["year"]): group["speeds"] for group in groups
    }
    for row in sketches.approx_speed_quantiles(spark, source).collect():
        speeds = speeds_by_group.pop((row.circuit, row.year))
        assert row.sample_count == len(speeds)
        for column, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(speeds, row[column]) + 1
            max_rank = bisect_right(speeds, row[column])
            tolerance = 0.001 * len(speeds) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(speeds)
                <= max_rank + tolerance
            )
    assert not speeds_by_group


def test_approx_cell_counts_are_within_tolerance(setting):
    spark, source = setting
    exact_counts = {
        (group["circuit"], group["year"]): group
        for group in run_named_query(source, "exact_track_cells")
    }
    for row in sketches.approx_track_cells(spark, source).collect():
        expected = exact_counts.pop((row.circuit, row.year))
        assert row.fix_count == expected["fix_count"]
        assert row.cell_count == pytest.approx(expected["cell_count"], rel=0.03)
    assert not exact_counts
