import random

from laplake.analysis import (
    championship,
    comparison,
    flags,
    lap_times,
    rulings,
    running_order,
    strategy,
    weather,
)
from tests.support import at, make_feed_df, parametrize_queries, values, write_feeds


@parametrize_queries(
    comparison.compare_lap_times,
    comparison.lap_time_series,
    comparison.pick_driver_number,
    comparison.pick_driver_code,
    comparison.teammate_lap_comparison,
    lap_times.fastest_laps,
    lap_times.ideal_laps,
    lap_times.race_pace,
    lap_times.circuit_year_on_year,
    running_order.race_lap_chart,
    running_order.position_swaps,
    strategy.tyre_stints,
    strategy.pit_stops,
    strategy.undercut_outcomes,
    flags.status_periods,
    flags.laps_under_yellow,
    rulings.race_control_mentions,
    rulings.legal_best_laps,
    weather.lap_weather,
    weather.weather_summary,
    championship.championship_standings,
    championship.team_season_summary,
    championship.teammate_head_to_head,
    championship.driver_team_history,
)
def test_query_matches_reference_sql(query, setting, assert_matches_statement):
    assert_matches_statement(query, setting)


def test_lap_comparison_applies_corrections_and_keeps_unmatched_laps(spark, tmp_path):
    request = {"kind": "compare", "event_name": " harbour prix"}
    driver_1 = {"driver_code": "ABA"}
    driver_2 = {"driver_number": "2", "driver_code": "BOC"}
    source = write_feeds(
        tmp_path,
        requests=[
            {**request, "driver_a": "ABA", "driver_b": "2"},
            {**request, "driver_a": "BOC", "driver_b": "1"},
        ],
        schedule=[{"event_name": "Harbour Prix"}],
        sessions=[{}],
        laps=[
            {**driver_1, "lap_time": 80},
            {**driver_1, "lap_time": 90},
            {**driver_2, "lap_time": 91},
            {**driver_2, "lap_number": 2, "lap_time": 92},
        ],
    )
    assert values(
        comparison.compare_lap_times(spark, source).drop("session_ref"), "*"
    ) == [
        (0, 1, 90, 91, -1),
        (0, 2, None, 92, None),
        (1, 1, 91, 90, 1),
        (1, 2, 92, None, None),
    ]


def test_find_overtakes_handles_large_random_field_with_ties(cluster_spark):
    rng = random.Random(0)
    ends = {str(n): (rng.randrange(40), rng.randrange(60, 100)) for n in range(150)}
    laps = [
        {"driver_number": driver, "lap_number": lap, "lap_end": at(end)}
        for driver, lap_ends in ends.items()
        for lap, end in enumerate(lap_ends, 1)
    ]
    overtakes_df = running_order.find_overtakes(
        make_feed_df(cluster_spark, "laps", laps)
    )
    assert values(overtakes_df, "passing_number", "passed_number") == sorted(
        (a, b)
        for a in ends
        for b in ends
        if ends[a][0] > ends[b][0] and ends[a][1] < ends[b][1]
    )


def test_undercut_requires_rival_to_pit_within_three_laps(spark):
    # In session n, driver 1 pits n laps after driver 2, who trails until taking the lead on lap 5.
    laps = [
        {
            "session_ref": pit_delay,
            "driver_number": driver,
            "lap_number": lap,
            "lap_end": at(lap * 40 + gap),
            "pit_in": at(lap * 40) if lap == pit_lap else None,
        }
        for pit_delay in range(5)
        for lap in range(1, 9)
        for driver, pit_lap, gap in [
            ("1", 2 + pit_delay, 0),
            ("2", 2, 1 if lap < 5 else -1),
        ]
    ]
    attempts_df = strategy.evaluate_undercuts(make_feed_df(spark, "laps", laps))
    assert values(
        attempts_df, "session_ref", "driver_number", "rival_lap", "succeeded"
    ) == [
        (1, "2", 3, False),
        (2, "2", 4, True),
        (3, "2", 5, True),
    ]
