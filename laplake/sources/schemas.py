"""Required schema for each feed. Durations are in microseconds and timestamps are in UTC."""


def _numbered_feed_schema(payload_ddl: str) -> str:
    """Build the DDL schema for a feed whose rows are numbered in source order.

    Rows with the same ``session_ref`` and ``seq`` are exact duplicates.
    """
    return f"session_ref bigint, seq bigint, {payload_ddl}, received_at timestamp_ntz"


# Feed -> (table name, required columns).
FEEDS = {
    "requests": (
        "race_requests",
        "request_id bigint, kind string, series_id bigint, year int, round_number int,"
        " force_rewrite boolean, event_name string, session_type string, driver_a string,"
        " driver_b string",
    ),
    "schedule": (
        "src_schedule",
        "series_id bigint, season int, round_number int, event_name string, event_format string,"
        " event_date timestamp_ntz, country string, session_types array<string>",
    ),
    "sessions": (
        "src_sessions",
        "session_ref bigint, series_id bigint, year int, round_number int, session_type string,"
        " test_number int, circuit string, t0_date timestamp_ntz, session_start_time bigint,"
        " is_loaded boolean, closed_at timestamp_ntz",
    ),
    "entrants": (
        "src_entrants",
        "session_ref bigint, driver_number string, driver_order int",
    ),
    "driver_info": (
        "src_driver_info",
        "session_ref bigint, driver_number string, attr_name string, attr_value string",
    ),
    "laps": (
        "src_laps",
        _numbered_feed_schema(
            "driver_number string, driver_code string, lap_number int, lap_time bigint,"
            " lap_start timestamp_ntz, lap_end timestamp_ntz, sector1_time bigint,"
            " sector2_time bigint, sector3_time bigint, pit_in timestamp_ntz,"
            " pit_out timestamp_ntz, compound string, tyre_life int"
        ),
    ),
    "car_data": (
        "src_car_data",
        _numbered_feed_schema(
            "driver_number string, ts timestamp_ntz, speed double, rpm int, gear int,"
            " throttle int, brake boolean, drs int"
        ),
    ),
    "pos_data": (
        "src_pos_data",
        _numbered_feed_schema(
            "driver_number string, ts timestamp_ntz, x double, y double, z double"
        ),
    ),
    "weather": (
        "src_weather",
        _numbered_feed_schema(
            "ts timestamp_ntz, air_temp double, track_temp double, humidity double,"
            " wind_speed double, wind_direction int, rainfall boolean"
        ),
    ),
    "race_control": (
        "src_race_control",
        _numbered_feed_schema(
            "ts timestamp_ntz, flag string, sector int, message string"
        ),
    ),
    "status": ("src_status", _numbered_feed_schema("ts timestamp_ntz, status string")),
    "results": (
        "src_results",
        _numbered_feed_schema(
            "driver_number string, driver_id bigint, team_name string, finish_position int,"
            " grid_position int, points double, finish_status string"
        ),
    ),
}

NUMBERED_FEEDS = (
    "laps",
    "car_data",
    "pos_data",
    "weather",
    "race_control",
    "status",
    "results",
)

# Duration columns across all tables.
DURATION_COLUMNS = (
    "lap_time",
    "sector1_time",
    "sector2_time",
    "sector3_time",
    "session_start_time",
)

# Timestamp columns across all feeds.
TIMESTAMP_COLUMNS = frozenset(
    column.split()[0]
    for _, columns in FEEDS.values()
    for column in columns.split(",")
    if column.endswith("timestamp_ntz")
)


def table_name(feed: str) -> str:
    """Return the name of a feed's source table."""
    return FEEDS[feed][0]


def required_columns(feed: str) -> str:
    """Return a feed's required columns as a DDL string."""
    return FEEDS[feed][1]


def payload_columns(feed: str) -> list[str]:
    """Return a numbered feed's required column names, excluding the common metadata columns."""
    names = [column.split()[0] for column in required_columns(feed).split(",")]
    return [name for name in names if name not in ("session_ref", "seq", "received_at")]
