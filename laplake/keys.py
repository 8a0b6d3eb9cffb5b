"""Key columns, session types and dataset names shared across modules."""

# Driver numbers are only meaningful within a session, so the car key includes the session.
CAR = ["session_ref", "driver_number"]
LAP_KEY = [*CAR, "lap_number"]

SEASON_KEY = ["series_id", "year"]
WEEKEND_KEY = [*SEASON_KEY, "round_number"]
SESSION_KEY = [*WEEKEND_KEY, "session_type"]

# Session metadata included in every stored row.
SESSION_TIME_COLUMNS = ["session_start_time", "t0_date"]
SESSION_METADATA_COLUMNS = [*SESSION_KEY, *SESSION_TIME_COLUMNS]

# Session types of a race weekend, in the order they are attempted: three practices,
# qualifying, race, sprint, and the two codes for sprint qualifying.
SESSION_TYPES = ("FP1", "FP2", "FP3", "Q", "R", "S", "SS", "SQ")

# Per-session datasets, in the order they are written and reported.
SESSION_DATASETS = (
    "drivers",
    "laps",
    "weather",
    "race_control",
    "results",
    "status",
    "telemetry",
    "positions",
)
SCHEDULE = "schedule"
ALL_DATASETS = (SCHEDULE, *SESSION_DATASETS)
