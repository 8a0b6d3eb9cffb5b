"""Cleaned views of the raw feeds that apply corrections and drop duplicates and sensor faults."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from laplake.functions.clock import to_tick
from laplake.keys import CAR, LAP_KEY, SESSION_METADATA_COLUMNS
from laplake.operators.joins import join_lookup
from laplake.operators.latest import get_latest_records
from laplake.operators.repeats import has_hot_duplicates
from laplake.operators.timeline import join_spans, latest_samples

MAX_SPEED = 400
MAX_RPM = 20_000
MAX_GEAR = 8
FULL_THROTTLE = 100
# DRS codes at or above this value mean the flap is open.
DRS_OPEN = 10
DECIMETRES_PER_METRE = 10
KMH_PER_METRE_A_SECOND = 3.6


def addressable_sessions(sessions: DataFrame) -> DataFrame:
    """Return sessions identifiable by year, round and type. Round 0 is a season's first test."""
    return sessions.where((col("round_number") > 0) | (col("test_number") == 1))


def ready_sessions(sessions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``session_ref`` and metadata for the addressable sessions the source has loaded."""
    return (
        addressable_sessions(sessions)
        .where("is_loaded")
        .select("session_ref", *SESSION_METADATA_COLUMNS, *extra_columns)
    )


def filter_by_sessions(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Filter a feed to the given sessions."""
    return join_lookup(df, sessions.select("session_ref"), ["session_ref"], "left_semi")


def filter_by_session_type(sessions: DataFrame, *session_types: str) -> DataFrame:
    """Filter sessions to the given types, regardless of load status."""
    return sessions.where(col("session_type").isin(*session_types))


def with_session(df: DataFrame, sessions: DataFrame, *columns: str) -> DataFrame:
    """Join the given session columns onto ``df``, dropping rows with no matching session."""
    return join_lookup(df, sessions.select("session_ref", *columns), ["session_ref"])


def with_circuit(df: DataFrame, sessions: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`with_session`, but also add ``circuit`` and drop sessions where it is null."""
    return with_session(
        df, sessions.where(col("circuit").isNotNull()), "circuit", *columns
    )


def current_laps(laps: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the latest revision of each lap."""
    return get_latest_records(laps, LAP_KEY, columns)


def current_laps_by_car(laps: DataFrame, *columns: str) -> DataFrame:
    """Return :func:`current_laps` partitioned by car, so per-car windows avoid another shuffle."""
    if has_hot_duplicates(laps, LAP_KEY):
        return current_laps(laps, *columns).repartition(*CAR)
    return current_laps(laps.repartition(*CAR), *columns)


def current_results(results: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the latest revision of each car's official result."""
    return get_latest_records(results, CAR, columns)


def is_timed() -> Column:
    """Check whether a lap has a valid lap time."""
    return col("lap_time") > 0


def visits_pits() -> Column:
    """Check whether a lap starts or ends in the pit lane."""
    return col("pit_in").isNotNull() | col("pit_out").isNotNull()


def has_compound() -> Column:
    """Check whether a lap's tyre compound is known."""
    return col("compound") != "UNKNOWN"


def has_speed() -> Column:
    """Check whether a car sample's speed is within the sensor's range."""
    return col("speed").between(0, MAX_SPEED)


def is_moving() -> Column:
    """Check whether a car sample has a valid speed above zero."""
    return (col("speed") > 0) & (col("speed") <= MAX_SPEED)


def is_fix() -> Column:
    """Check whether a position sample has valid coordinates. (0, 0) indicates signal loss."""
    x, y = col("x"), col("y")
    return x.isNotNull() & y.isNotNull() & ((x != 0) | (y != 0))


def speed_samples(car_data: DataFrame, *channels: str, margin: int = 0) -> DataFrame:
    """Keep the latest sample per car and timestamp, then drop samples with an invalid speed."""
    return latest_samples(car_data, ["speed", *channels], margin).where(has_speed())


def position_fixes(pos_data: DataFrame) -> DataFrame:
    """Keep the latest position per car and timestamp, then drop samples with no signal."""
    return latest_samples(pos_data, ["x", "y"]).where(is_fix())


def lap_spans(laps: DataFrame) -> DataFrame:
    """Convert lap bounds to ``start_tick`` and ``end_tick`` for use in a range join."""
    bounds = {"start_tick": to_tick("lap_start"), "end_tick": to_tick("lap_end")}
    return laps.withColumns(bounds).drop("lap_start", "lap_end")


def in_current_laps(
    samples: DataFrame, laps: DataFrame, *lap_columns: str
) -> DataFrame:
    """Range join samples to current laps on the half-open interval ``[lap_start, lap_end)``."""
    intervals = lap_spans(current_laps(laps, "lap_start", "lap_end", *lap_columns))
    return join_spans(samples, intervals, CAR, closed="left")
