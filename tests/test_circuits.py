"""Test corner and incident detection on a synthetic rounded-square circuit with known incidents."""

import cmath
import math
import random

import pytest
from pyspark.sql.functions import median

from laplake.models.circuits import STATIONS, circuit_centre_lines, corner_detection
from laplake.models.incidents import incident_detection
from tests.support import at, run_named_query, values, write_feeds

STRAIGHT, RADIUS = 500, 60
SIDE_LENGTH = STRAIGHT + math.pi / 2 * RADIUS
CORNER_SPEED, TOP_SPEED = 100, 250
SPINNER = "2"
WANDERER = "3"
CASUALTY = "4"
GLITCH = "5"
RED_FLAG_PERIOD = range(250, 270)


def _place(distance_m, outward_offset_m):
    """Return the position (x + iy, in decimetres) at a distance anticlockwise from mid-straight."""
    side, side_distance = divmod(distance_m + STRAIGHT / 2, SIDE_LENGTH)
    centre = complex(min(side_distance, STRAIGHT) - STRAIGHT / 2, -STRAIGHT / 2)
    radial = (
        -1j
        * (RADIUS + outward_offset_m)
        * cmath.exp(1j * max(side_distance - STRAIGHT, 0) / RADIUS)
    )
    return 10 * (centre + radial) * 1j ** int(side % 4)


def _speed(driver, second, distance_m):
    if second in RED_FLAG_PERIOD or (driver == SPINNER and 70 <= second < 75):
        return 0
    if driver == CASUALTY and second >= 170:
        return 0
    side_distance = (distance_m + STRAIGHT / 2) % SIDE_LENGTH
    return min(
        TOP_SPEED, CORNER_SPEED + max(0, min(side_distance, STRAIGHT - side_distance))
    )


@pytest.fixture(scope="module")
def square_source(tmp_path_factory):
    rng = random.Random(0)
    car_data, pos_data, laps = [], [], []
    for driver in map(str, range(1, 13)):
        distance_m, lap_number, lap_start = 0, 1, 0
        for second in range(400):
            speed = _speed(driver, second, distance_m) * rng.uniform(0.97, 1.03)
            is_off_track = second in {WANDERER: range(120, 124), GLITCH: [77]}.get(
                driver, []
            )
            position = _place(distance_m, 40 * is_off_track + rng.uniform(-1, 1))
            sample = {"driver_number": driver, "ts": at(second)}
            car_data.append({**sample, "speed": speed})
            pos_data.append({**sample, "x": position.real, "y": position.imag})
            distance_m += speed / 3.6
            if distance_m >= 4 * SIDE_LENGTH:
                distance_m -= 4 * SIDE_LENGTH
                lap_end = second + 1 - distance_m / (speed / 3.6)
                bounds = {"lap_start": at(lap_start), "lap_end": at(lap_end)}
                laps.append(
                    {"driver_number": driver, "lap_number": lap_number, **bounds}
                )
                lap_number, lap_start = lap_number + 1, lap_end
    flags = [
        (0, "GREEN"),
        (80, "YELLOW"),
        (RED_FLAG_PERIOD.start, "RED"),
        (RED_FLAG_PERIOD.stop, "GREEN"),
    ]
    return write_feeds(
        tmp_path_factory.mktemp("square"),
        sessions=[{"circuit": "Square"}],
        laps=laps,
        car_data=car_data,
        pos_data=pos_data,
        race_control=[{"ts": at(second), "flag": flag} for second, flag in flags],
    )


def test_centre_line_matches_track_geometry(spark, square_source):
    track = [_place(distance_m, 0) for distance_m in range(int(4 * SIDE_LENGTH))]
    stations = circuit_centre_lines(spark, square_source).orderBy("station").collect()
    assert len(stations) == STATIONS
    assert [s.corner_number for s in stations if s.corner_number] == [1, 2, 3, 4]
    assert stations[-1].distance == pytest.approx(4 * SIDE_LENGTH, rel=0.02)
    assert (
        max(min(abs(complex(s.x, s.y) - point) for point in track) for s in stations)
        < 30
    )


def test_corners_are_detected_in_track_order_with_expected_speeds(spark, square_source):
    corners = (
        corner_detection(spark, square_source).where("driver_number = '1'").collect()
    )
    (red_flag_lap,) = [
        lap["lap_number"]
        for lap in run_named_query(square_source, "current_laps")
        if lap["driver_number"] == "1"
        and lap["lap_start"] < at(RED_FLAG_PERIOD.start) < lap["lap_end"]
    ]
    assert len(corners) == 4 * len({row.lap_number for row in corners}) > 0
    for row in corners:
        apex = _place((row.corner_number - 0.5) * SIDE_LENGTH, 0)
        assert (
            row.direction == "left"
            and abs(complex(row.apex_x, row.apex_y) - apex) < 300
        )
        assert row.entry_speed > row.apex_speed < row.exit_speed
    # The red flag stops the car in one corner. All other apex speeds should match CORNER_SPEED.
    outliers = [
        row
        for row in corners
        if row.apex_speed != pytest.approx(CORNER_SPEED, rel=0.05)
    ]
    assert [row.lap_number for row in outliers] == [red_flag_lap]


def test_incidents_are_detected_without_false_positives(spark, square_source):
    incidents_df = incident_detection(spark, square_source)
    assert values(
        incidents_df, "driver_number", "kind", "incident_start", "drew_yellow"
    ) == [
        (SPINNER, "spin", at(70), True),
        (WANDERER, "excursion", at(120), False),
        (CASUALTY, "failure", at(169), False),
    ]


def test_speed_is_lowest_at_apex_on_sample_circuits(spark, sample_source):
    medians = [
        median(f"{phase}_speed").alias(phase) for phase in ("entry", "apex", "exit")
    ]
    corners = (
        corner_detection(spark, sample_source)
        .groupBy("circuit", "corner_number")
        .agg(*medians)
    )
    corners = corners.toPandas()
    assert corners.groupby("circuit").size().between(3, 20).all()
    assert (corners["apex"] < (corners["entry"] + corners["exit"]) / 2).mean() > 0.9


def test_detected_failures_match_retirements_on_sample_circuits(spark, sample_source):
    results = run_named_query(sample_source, "current_results")
    statuses = {
        (row["session_ref"], row["driver_number"]): row["finish_status"]
        for row in results
    }
    failures_df = incident_detection(spark, sample_source).where("kind = 'failure'")
    failure_statuses = [
        statuses.get(key) for key in values(failures_df, "session_ref", "driver_number")
    ]
    assert failure_statuses.count("Retired") >= 0.8 * len(failure_statuses) > 0
    assert failure_statuses.count("Retired") >= 0.5 * list(statuses.values()).count(
        "Retired"
    )
