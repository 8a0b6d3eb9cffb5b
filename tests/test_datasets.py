import pytest

from laplake.datasets import samples, schedule
from laplake.datasets.single import open_session, get_season_schedule
from laplake.ingest import tables
from laplake.operators import repeats
from laplake.sources.feeds import Feeds
from tests.support import (
    assert_as_stated,
    at,
    make_feed_df,
    parametrize_queries,
    values,
    write_feeds,
)


@pytest.mark.parametrize(
    ("closed", "expected"),
    [
        ("both", [(0, 1), (45, 1), (90, 1), (90, 2), (181, 2)]),
        ("left", [(0, 1), (45, 1), (90, 2)]),
    ],
)
def test_samples_on_lap_boundaries(spark, closed, expected):
    bounds = [(1, 0, 90), (2, 90, 181), (3, 181, None)]
    laps = [
        {"lap_number": n, "lap_start": at(start), "lap_end": at(end)}
        for n, start, end in bounds
    ]
    joined_df = samples.join_samples_to_laps(
        make_feed_df(
            spark, "car_data", [{"ts": at(time)} for time in (-5, 0, 45, 90, 181, 200)]
        ),
        make_feed_df(spark, "laps", laps),
        closed,
    )
    assert values(joined_df, "ts", "lap_number") == [
        (at(time), lap) for time, lap in expected
    ]


def test_preserves_sort_order_when_drivers_are_split_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(samples, "_MIN_LAPS_PER_TASK", 1)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.maxRecordsPerFile", "7")
    # Laps 3 and 4 overlap, and lap 7 starts before lap 6.
    bounds = [
        (0, 9),
        (9, 20),
        (20, 33),
        (28, 40),
        (40, 50),
        (60, 70),
        (50, 60),
        (70, 80),
    ]
    drivers = [
        {"driver_number": "9", "driver_order": 0},
        {"driver_number": "10", "driver_order": 0},
    ]
    laps = [
        {"lap_number": number, "lap_start": at(start), "lap_end": at(end)}
        for number, (start, end) in enumerate(bounds, 1)
    ]
    source = write_feeds(
        tmp_path,
        sessions=[{}],
        entrants=drivers,
        laps=[{**driver, **lap} for driver in drivers for lap in laps],
        car_data=[
            {**driver, "ts": at(time)}
            for time in range(80, -1, -1)
            for driver in drivers
        ],
    )
    assert_as_stated(tables.order_samples, isolated_spark, source)
    assert_as_stated(tables.session_telemetry, isolated_spark, source)


@parametrize_queries(
    tables.session_laps, tables.session_telemetry, tables.order_samples
)
def test_hot_key_duplicates_are_preserved_and_numbered(
    query, cluster_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(repeats, "HOT_REPEATS", 1)
    monkeypatch.setattr(repeats, "_COPIES_PER_CHUNK", 7)
    lap = {"lap_start": at(0), "lap_end": at(5)}
    source = write_feeds(
        tmp_path,
        sessions=[{}],
        entrants=[{}],
        laps=[lap, *[{**lap, "seq": 1}] * 30, {**lap, "lap_number": 2}],
        car_data=[{"ts": at(3)}, *[{"seq": 1}] * 50, {"ts": at(1)}],
    )
    assert repeats.has_hot_duplicates(Feeds(cluster_spark, source).laps)
    assert_as_stated(query, cluster_spark, source)


def test_open_session_by_round_or_event_name(spark, tmp_path):
    source = write_feeds(
        tmp_path,
        schedule=[{"event_name": "Harbour Prix"}, {"season": 2022}],
        sessions=[{}, {"session_ref": 2, "session_type": "Q", "is_loaded": False}],
        laps=[{"driver_code": "ABA"}, {"driver_number": "2"}, {"session_ref": 2}],
    )
    feeds = Feeds(spark, source)
    assert values(get_season_schedule(feeds, 1, 2023), "year", "is_testing") == [
        (2023, False)
    ]
    assert open_session(feeds, 1, 2023, 1, "R").table("laps").count() == 2
    race = open_session(feeds, 1, 2023, "harbour prix", "R")
    assert values(race.laps_of("ABA"), "driver_number") == [("1",)]
    assert values(race.laps_of(2), "driver_number") == [("2",)]
    for event, expected_error in [
        (1, "not loaded"),
        (-1, "not found"),
        ("Hill Prix", "not found"),
    ]:
        with pytest.raises(LookupError, match=expected_error):
            open_session(feeds, 1, 2023, event, "Q")
