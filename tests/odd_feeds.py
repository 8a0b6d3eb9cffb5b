"""Generate small random feeds that satisfy the source data contract but are full of edge cases.

All names and messages are synthetic, and some are deliberately malformed. Values are drawn from
coarse grids so that ties and exact boundary values are common.
"""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from laplake.sources.schemas import NUMBERED_FEEDS

# Sessions span midnight, a UK daylight saving transition, or the Unix epoch.
_SESSION_START_TIMES = [
    datetime(2023, 5, 13, 23, 59),
    datetime(2023, 3, 26, 0, 59),
    datetime(1969, 12, 31, 23, 59),
]
_EVENT_NAMES = [
    "Vélo GP",
    " vélo gp ",
    "VELO GP",
    "Vélo  GP",
    "Ström Prix",
    "Strom Pri",
    "",
    None,
]
_DRIVER_CODES = ["ABA", "BOC", "CID", "DUX", "123", None]
_TEAMS = ["Ant", "Ant", "ant", "Bée", "", None]
_MESSAGE_TEMPLATES = [
    "CAR {0} (ABA) LAP {2} DELETED - CUTTING",
    " \tcar {0}  (boc)\nlap 00{2} reinstated",
    "CAR {0} (ABA) LAP {2} DELETED",
    "NOTE: CAR {0} (ABA) LAP {2} DELETED",
    "CAR {0} (ABA) LAP 1234567 DELETED",
    "CARS {0} (ABA) AND {1} (CID), {0} (ABA) UNDER  REVIEW",
    "1234 SECOND PENALTY, 05 second penalty FOR X{0} (DUX)",
    "blue\x0bflag {0} (ſſſ) {1} (ABA) {1} (ABCD) {1} (abc)",
    "words " * 900 + "{0} (ABA) PENALTY",
    "",
]


class _FeedRandom(random.Random):
    def maybe(self, value, null_rate=0.1):
        return None if self.random() < null_rate else value

    def pick(self, *options):
        return self.choice(options)


def _generate_catalogue_rows(rng):
    keys = [(1, 2022, 0, "FP1", 1), (1, 2022, 0, "FP1", 2), (1, 2022, 0, "FP2", 2)]
    keys += [
        (1, 2022, 0, "R", None),
        (1, 2023, 2, "SS", None),
        (1, 2023, 2, "SQ", None),
    ]
    keys += [
        (series, year, round_number, session_type, None)
        for series, year, round_number in [
            (1, 2022, 1),
            (1, 2023, 2),
            (1, 2023, 10),
            (2, 2023, 1),
        ]
        for session_type in ("Q", "S", "R")
    ]
    for index, key in enumerate(keys):
        start = _SESSION_START_TIMES[index % 4 % len(_SESSION_START_TIMES)]
        key_columns = (
            "series_id",
            "year",
            "round_number",
            "session_type",
            "test_number",
        )
        yield dict(
            zip(key_columns, key, strict=True),
            session_ref=(7 - index) * 10**10,
            circuit=rng.maybe(rng.pick("Vélo", "Vélo", "Ström")),
            t0_date=start,
            session_start_time=rng.maybe(rng.randrange(10**8)),
            is_loaded=index != 10,
            closed_at=rng.maybe(start + timedelta(seconds=300)),
        )


def _generate_lap_rows(rng, to_timestamp):
    end = rng.randrange(4) / 2
    for lap_number in range(1, rng.pick(1, 4, 9, 9, 9)):
        start = end + rng.pick(0, 0, 0, 0, -3, 1)
        end = start + (
            rng.pick(20, 20, 20.5, 21, 21.4, 24, 0) if rng.random() < 0.99 else -1
        )
        for _ in range(rng.pick(0, *[1] * 10, 2)):
            error_us = rng.pick(*[0] * 8, 100_000, -100_001, -30_000_000)
            yield {
                "driver_code": rng.choice(_DRIVER_CODES),
                "lap_number": lap_number,
                "lap_time": rng.maybe(round((end - start) * 1e6) + error_us),
                "lap_start": rng.maybe(to_timestamp(start), 0.05),
                "lap_end": rng.maybe(
                    to_timestamp(end if rng.random() < 0.995 else 4e9), 0.05
                ),
                **{
                    f"sector{n}_time": rng.maybe(rng.randrange(-1, 9) * 10**6)
                    for n in (1, 2, 3)
                },
                "pit_in": rng.maybe(to_timestamp(end - rng.pick(0, 1, 2)), 0.75),
                "pit_out": rng.maybe(to_timestamp(start + rng.pick(0, 1)), 0.75),
                "compound": rng.pick("SOFT", "SOFT", "HARD", "UNKNOWN", None),
                "tyre_life": rng.maybe(lap_number // 2),
            }


def _generate_timestamps(rng, to_timestamp, length):
    seconds = rng.pick(-3, 0, 50)
    while seconds < length:
        yield to_timestamp(seconds)
        seconds += rng.pick(0, 0.5, 1, 1, 1, 1, 1, 1, 1.5, 2, 3, 3.5, 5, 5.5)
        seconds += 130 * (rng.random() < 0.004)


def _generate_car_rows(rng, to_timestamp, length):
    if rng.random() < 0.9:
        yield "entrants", {"driver_order": rng.pick(0, 1, 1, 5, 250_000)}
    for _ in range(rng.randrange(6)):
        attr_name = rng.pick(
            "driver_code", "team_name", "country", "Country", "profile", "helmet"
        )
        yield "driver_info", {
            "attr_name": attr_name,
            "attr_value": rng.pick(*_DRIVER_CODES, "", " É "),
        }
    for lap in _generate_lap_rows(rng, to_timestamp):
        yield "laps", lap
    for _ in range(rng.pick(0, 1, 1, 1, 3)):
        result = {
            "driver_id": rng.maybe(rng.randrange(-2, 70)),
            "team_name": rng.choice(_TEAMS),
            "finish_position": rng.maybe(rng.randrange(1, 6), 0.2),
            "grid_position": rng.maybe(rng.randrange(1, 9)),
            "points": rng.maybe(rng.pick(0, 0, 0.5, 8)),
            "finish_status": rng.pick("Finished", "Retired", "retired", None),
        }
        yield "results", result
    for ts in _generate_timestamps(rng, to_timestamp, rng.pick(-9, *[length] * 8)):
        speed = rng.pick(0, 120, 400, -1, 999, *rng.sample(range(300), 15))
        sample = {
            "speed": rng.maybe(speed, 0.03),
            "rpm": rng.maybe(rng.pick(0, 9_000, 11_500, 20_000, 20_001), 0.03),
            "gear": rng.maybe(rng.pick(0, 1, 2, 2, 3, 4, 5, 8, 15), 0.03),
            "throttle": rng.maybe(rng.pick(0, 30, 50, 70, 100, 100, 104), 0.03),
            "brake": rng.maybe(rng.random() < 0.6, 0.03),
            "drs": rng.maybe(rng.pick(0, 9, 10)),
        }
        yield "car_data", {"ts": ts, **sample}
    for ts in _generate_timestamps(rng, to_timestamp, rng.pick(-9, *[length] * 8)):
        position = {axis: rng.maybe(rng.randrange(-5, 6) * 100, 0.03) for axis in "xyz"}
        yield "pos_data", {"ts": ts, **position}


def _generate_log_rows(rng, to_timestamp, driver_numbers):
    def random_timestamp():
        return to_timestamp(rng.randrange(-2, 22) * 10)

    for _ in range(rng.pick(0, 12, 12)):
        columns = ("air_temp", "track_temp", "humidity", "wind_speed", "wind_direction")
        reading = {column: rng.maybe(rng.randrange(40), 0.2) for column in columns}
        yield "weather", {
            "ts": random_timestamp(),
            "rainfall": rng.pick(True, False, None),
            **reading,
        }
    for _ in range(rng.pick(0, 9, 9)):
        status = rng.pick("active", "red flagged", "red flagged", "Red Flagged", None)
        yield "status", {"ts": random_timestamp(), "status": status}
    for _ in range(rng.pick(0, 25, 25)):
        text = rng.choice(_MESSAGE_TEMPLATES).format(
            rng.choice(driver_numbers), "99", rng.randrange(1, 4)
        )
        flag = rng.pick(
            "YELLOW", "DOUBLE YELLOW", *["CLEAR"] * 4, "yellow", "RED", "GREEN", None
        )
        message = {
            "flag": flag,
            "sector": rng.pick(1, 2, None),
            "message": rng.maybe(text),
        }
        yield "race_control", {"ts": random_timestamp(), **message}


def _generate_session_rows(rng, session_ref, start, num_cars):
    def to_timestamp(seconds):
        return start + timedelta(seconds=seconds)

    driver_numbers = ["1", "9", "10", "01", "T1", *map(str, range(100, 300))][:num_cars]
    rows = list(_generate_log_rows(rng, to_timestamp, driver_numbers))
    for driver_number in driver_numbers:
        car_rows = _generate_car_rows(
            rng, to_timestamp, length=190 if num_cars < 20 else 65
        )
        rows += [
            (feed, {**row, "driver_number": driver_number}) for feed, row in car_rows
        ]
    rng.shuffle(rows)
    seq = -150_000
    for feed, row in rows:
        seq += rng.pick(1, 1, 1, 63, 2_000)
        delay = timedelta(seconds=rng.pick(*[1] * 12, 60, 60.5, 300, 200_000))
        row.update(
            session_ref=session_ref, seq=seq, received_at=row.get("ts", start) + delay
        )
        num_copies = rng.pick(*[1] * 15, 3) if feed in NUMBERED_FEEDS else 1
        yield from [(feed, row)] * num_copies


def _generate_request_rows(rng, sessions):
    for _ in range(150):
        session = rng.choice(sessions)
        yield {
            "kind": rng.pick("download", "compare", "compare", "other"),
            "series_id": session["series_id"],
            "year": rng.pick(*[session["year"]] * 9, 23, 2031, None),
            "round_number": rng.pick(*[session["round_number"]] * 6, -1, 99, 100, None),
            "force_rewrite": rng.pick(True, *[False] * 8, None),
            "event_name": rng.choice(_EVENT_NAMES),
            "session_type": rng.pick(*[session["session_type"]] * 6, "r", None),
            "driver_a": rng.pick("1", "01", "T1", *_DRIVER_CODES),
            "driver_b": rng.pick("9", "1", "", *_DRIVER_CODES),
        }


def _generate_schedule_rows(rng, sessions):
    for index, session in enumerate(sessions[:-3]):
        yield {
            "series_id": session["series_id"],
            "season": session["year"] if index else 23,
            "round_number": session["round_number"],
            "event_name": rng.choice(_EVENT_NAMES),
            "event_format": rng.pick("testing", "Testing", "conventional", None),
            "event_date": rng.maybe(session["t0_date"]),
            "country": f"Land {index}",
            "session_types": rng.pick(["R", "Q"], [], None),
        }


def generate_edge_case_feeds(seed):
    """Generate rows for every feed, including a race with many cars and an uncatalogued session."""
    rng = _FeedRandom(seed)
    sessions = list(_generate_catalogue_rows(rng))
    feeds = defaultdict(list, sessions=sessions)
    for index, session in enumerate(
        [*sessions, {"session_ref": 5, "t0_date": _SESSION_START_TIMES[0]}]
    ):
        num_cars = 90 if index == 11 else rng.pick(1, 4, 5, 5, 6)
        for feed, row in _generate_session_rows(
            rng, session["session_ref"], session["t0_date"], num_cars
        ):
            feeds[feed].append(row)
    feeds["requests"] = list(_generate_request_rows(rng, sessions))
    feeds["schedule"] = list(_generate_schedule_rows(rng, sessions))
    return feeds
