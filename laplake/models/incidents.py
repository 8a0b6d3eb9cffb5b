"""Detect likely spins, excursions and failures as deviations from a per-station baseline.

Each position sample is projected onto its circuit's centre line and compared with all other samples
at that station. Standing starts, the pit lane, stoppages and running after the flag are excluded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
)

from laplake.analysis.flags import YELLOW_FLAGS
from laplake.functions.clock import SECOND, from_tick, to_tick
from laplake.functions.columns import count_if
from laplake.keys import CAR, LAP_KEY
from laplake.models.circuits import (
    STATIONS,
    fit_layouts,
    project_onto_centre_line,
    build_lap_paths,
)
from laplake.operators.asof import join_asof
from laplake.operators.frames import union_by_name, with_constants
from laplake.operators.joins import join_lookup
from laplake.operators.latest import get_latest_records
from laplake.operators.timeline import assign_run_ids
from laplake.sources.feeds import Feeds
from laplake.sources.views import current_laps
from laplake.storage.scratch import materialize
from laplake.telemetry.track import MAX_BRIDGED_GAP

# A sample is slow below this fraction of the median speed. Rain and yellow flags stay well above it.
SLOW_SPEED_RATIO = 0.4
# A sample is wide if its centre-line offset exceeds the station's p90 by this many metres.
WIDE_METRES = 12
# A single anomalous sample is treated as a sensor error.
MIN_FIXES = 2
# Fraction of a lap, at either end, in which a car may be on the grid or in the pit lane.
PIT_LANE_SHARE = 0.2
# A car counts as retired if it was last seen more than this long before the winner finished.
RETIREMENT_LEAD = 20 * SECOND
# A yellow flag within this interval after an incident starts corroborates the incident.
FLAG_DELAY = 30 * SECOND

_STATION_KEY = ["circuit", "station"]


def _compare_with_baseline(projected: DataFrame) -> DataFrame:
    """Compute ``speed_share``, ``is_slow`` and ``is_wide`` per sample from the station baseline."""
    samples = projected.select("*", inline("path")).withColumn(
        "station", floor("station")
    )
    baseline = (
        samples.where(col("speed") > 0)
        .groupBy(*_STATION_KEY)
        .agg(
            percentile_approx("speed", 0.5, 200).alias("usual_speed"),
            percentile_approx("offset", 0.9, 200).alias("usual_offset"),
        )
    )
    stations_from_line = least("station", STATIONS - col("station"))
    is_pit_or_first_lap = (
        col("pit_in").isNotNull()
        | col("pit_out").isNotNull()
        | (coalesce("lap_number", lit(1)) == 1)
    )
    is_eligible = ~(
        is_pit_or_first_lap & (stations_from_line <= PIT_LANE_SHARE * STATIONS)
    )
    speed_ratio = col("speed") / col("usual_speed")
    return join_lookup(
        samples, materialize(baseline, "usual-running"), _STATION_KEY
    ).select(
        *LAP_KEY,
        "circuit",
        "tick",
        "x",
        "y",
        "offset",
        speed_ratio.alias("speed_share"),
        (is_eligible & (speed_ratio < SLOW_SPEED_RATIO))
        .eqNullSafe(True)
        .alias("is_slow"),
        (is_eligible & (col("offset") > col("usual_offset") + WIDE_METRES)).alias(
            "is_wide"
        ),
    )


def _find_retirements(projected: DataFrame, laps: DataFrame) -> DataFrame:
    """Return the last moving sample of each car that retired from a race outside the pits.

    A car that keeps completing laps has only lost its telemetry feed and is not a retirement.
    """
    last_moving = array_max(F.filter("path", lambda sample: sample.speed > 0))
    races = projected.where(col("session_type").isin("R", "S")).withColumn(
        "moved", last_moving
    )
    location_cols = ["lap_number", "circuit", "tick", "x", "y", "offset"]
    cars = get_latest_records(
        races.dropna(subset="moved").select("*", "moved.*"),
        CAR,
        location_cols,
        by="tick",
    )
    completed_laps = current_laps(laps, "lap_end", "pit_in").dropna(subset="lap_end")
    last_laps = get_latest_records(
        completed_laps, CAR, ["lap_number", "lap_end", "pit_in"], by="lap_number"
    )
    winner_finish = min_by("lap_end", struct(-col("lap_number"), "lap_end"))
    race_ends = last_laps.groupBy("session_ref").agg(
        to_tick(winner_finish).alias("race_end")
    )
    last_seen = greatest("tick", to_tick("lap_end"))
    cars = cars.join(last_laps.drop("lap_number"), CAR, "left")
    retired = join_lookup(cars, race_ends, ["session_ref"]).where(
        col("pit_in").isNull() & (col("race_end") - last_seen > RETIREMENT_LEAD)
    )
    return with_constants(retired.select(*CAR, *location_cols), is_last=True)


def _group_episodes(anomalies: DataFrame) -> DataFrame:
    tick = col("tick")
    samples = anomalies.dropDuplicates([*CAR, "tick", "is_last"])
    samples = samples.withColumns({"start_tick": tick, "end_tick": tick})
    kind = (
        when(count_if("is_last") > 0, "failure")
        .when(count_if("is_slow") >= MIN_FIXES, "spin")
        .when(count_if("is_wide") >= MIN_FIXES, "excursion")
    )
    episodes = (
        assign_run_ids(samples, CAR, MAX_BRIDGED_GAP)
        .groupBy(*CAR, "circuit", "run")
        .agg(
            kind.alias("kind"),
            from_tick(F.min(tick)).alias("incident_start"),
            from_tick(F.max(tick)).alias("incident_end"),
            *[min_by(name, tick).alias(name) for name in ("lap_number", "x", "y")],
            F.min("speed_share").alias("lowest_speed_share"),
            F.max("offset").alias("max_offset"),
        )
    )
    return episodes.where(col("kind").isNotNull()).drop("run")


def find_incidents(
    lap_paths: DataFrame, layouts: DataFrame, laps: DataFrame, race_control: DataFrame
) -> DataFrame:
    """Return one row per incident with its start time, location and whether a yellow flag followed.

    ``kind`` is ``failure`` if a car permanently stops moving or reporting on track mid-race,
    ``spin`` if it nearly stops and then continues, and ``excursion`` if it runs wide at speed.
    """
    projected = materialize(
        project_onto_centre_line(lap_paths, layouts).drop("corners"), "placed-runs"
    )
    outliers = _compare_with_baseline(projected).where(col("is_slow") | col("is_wide"))
    anomalies = union_by_name([outliers, _find_retirements(projected, laps)])
    episodes = materialize(_group_episodes(anomalies), "episodes")

    flag, session_key = col("flag"), ["session_ref"]
    track_flags = race_control.where(flag.isin("GREEN", "RED", "CHEQUERED"))
    with_flags = join_asof(
        episodes, "incident_start", track_flags, session_key, ["flag"]
    )
    under_green = with_flags.where(coalesce(flag, lit("GREEN")) == "GREEN").withColumn(
        "flag_by", from_tick(to_tick("incident_start") + FLAG_DELAY)
    )
    yellow_flags = race_control.where(flag.isin(*YELLOW_FLAGS)).withColumn(
        "yellow_ts", col("ts")
    )
    drew_yellow = (col("yellow_ts") >= col("incident_start")).eqNullSafe(True)
    return join_asof(
        under_green, "flag_by", yellow_flags, session_key, ["yellow_ts"]
    ).select(*episodes.columns, drew_yellow.alias("drew_yellow"))


def incident_detection(spark: SparkSession, source: str) -> DataFrame:
    """Detect likely spins, excursions and failures in all sessions with a known circuit."""
    feeds = Feeds(spark, source)
    lap_paths = build_lap_paths(feeds)
    return find_incidents(
        lap_paths, fit_layouts(lap_paths), feeds.laps, feeds.race_control
    )
