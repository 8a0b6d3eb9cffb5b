"""Estimate each circuit's centre line and corners from lap position data.

At a given fraction of a flying lap's time, cars are at nearly the same position. The centre line
is the median position at each fraction, smoothed and evenly resampled; medians are robust to
outlier fixes. Its points are called *stations* and are numbered from the finish line. A corner is
a segment that turns in one direction with a small enough radius and a large enough total angle.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    get,
    inline,
    least,
    lit,
    min_by,
    percentile_approx,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from laplake.functions.columns import div
from laplake.functions.geometry import project_onto_loop
from laplake.keys import CAR, LAP_KEY
from laplake.operators.joins import join_lookup
from laplake.operators.timeline import SLICE, join_spans
from laplake.sources.feeds import Feeds
from laplake.sources.views import (
    DECIMETRES_PER_METRE,
    current_laps,
    lap_spans,
    visits_pits,
    with_circuit,
)
from laplake.storage.scratch import materialize
from laplake.telemetry.track import MAX_BRIDGED_GAP, fixes_with_speed

STATIONS = 128
# Low-pass filter cutoff for smoothing the centre line, in cycles per lap.
HARMONICS = 20
MAX_CORNER_RADIUS = 200
MIN_CORNER_DEGREES = 25

_CORNER_PHASES = ("entry", "apex", "exit")
_LAYOUT_SCHEMA = (
    "circuit string, length double, line array<struct<x:double,y:double>>,"
    " corners array<struct<corner_number:int,direction:string,degrees:double,radius:double,"
    "entry:int,apex:int,exit:int,apex_x:double,apex_y:double>>"
)


def build_lap_paths(feeds: Feeds) -> DataFrame:
    """Collect position fixes and speeds at known circuits into one time-ordered ``path`` per lap.

    Fixes outside any lap, such as those from an unfinished lap, are grouped into one path per time
    bucket with a null ``lap_number``.
    """
    laps = lap_spans(
        current_laps(feeds.laps, "lap_start", "lap_end", "pit_in", "pit_out")
    )
    fixes = fixes_with_speed(feeds.pos_data, feeds.car_data)
    time_bucket = when(col("lap_number").isNull(), div("tick", SLICE))
    paths = (
        join_spans(fixes, laps, CAR, closed="left", how="left")
        .groupBy(*laps.columns, time_bucket.alias("stretch"))
        .agg(sort_array(collect_list(struct("tick", "x", "y", "speed"))).alias("path"))
    )
    return materialize(
        with_circuit(paths.drop("stretch"), feeds.sessions, "session_type"), "runs"
    )


def _fit_closed_curve(lap_fractions: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Fit a smooth closed curve to positions by lap fraction and return evenly spaced stations."""
    grid = np.arange(STATIONS) / STATIONS
    frequencies = np.fft.fftfreq(STATIONS, 1 / STATIONS)
    spectrum = np.fft.fft(np.interp(grid, lap_fractions, positions, period=1))
    curve = np.fft.ifft(spectrum * np.exp(-((frequencies / HARMONICS) ** 4)))
    arc_lengths = np.concatenate([[0], np.cumsum(np.abs(np.roll(curve, -1) - curve))])
    return np.interp(grid * arc_lengths[-1], arc_lengths, np.append(curve, curve[0]))


def _find_corners(line: np.ndarray, spacing: float) -> list[dict]:
    steps = np.roll(line, -1) - line
    turn_angles = np.angle(steps * np.conj(np.roll(steps, 1)))
    directions = np.sign(turn_angles) * (
        np.abs(turn_angles) * MAX_CORNER_RADIUS > spacing
    )
    starts = np.flatnonzero(directions != np.roll(directions, 1))
    corners = []
    for start, end in zip(starts, np.roll(starts, -1), strict=True):
        # The car is also turning at the entry and exit stations, so include them in the angle.
        stations = (start + np.arange(-1, (end - start) % STATIONS + 1)) % STATIONS
        corner_angles = np.maximum(turn_angles[stations] * directions[start], 0)
        degrees = np.degrees(corner_angles.sum())
        if degrees >= MIN_CORNER_DEGREES:
            apex = stations[corner_angles.argmax()]
            corners.append(
                {
                    "direction": "left" if directions[start] > 0 else "right",
                    "degrees": degrees,
                    "radius": spacing / abs(turn_angles[apex]),
                    "entry": stations[0],
                    "apex": apex,
                    "exit": stations[-1],
                    "apex_x": line[apex].real,
                    "apex_y": line[apex].imag,
                }
            )
    corners.sort(key=lambda corner: corner["apex"])
    return [
        {"corner_number": number, **corner} for number, corner in enumerate(corners, 1)
    ]


def _build_layout(medians: pd.DataFrame) -> pd.DataFrame:
    """Build one circuit's layout from at most one median position per station."""
    lap_fractions = (medians["share"].to_numpy() + 0.5) / STATIONS
    line = _fit_closed_curve(
        lap_fractions, medians["x"].to_numpy() + 1j * medians["y"].to_numpy()
    )
    length = np.abs(np.roll(line, -1) - line).sum() / DECIMETRES_PER_METRE
    layout = {
        "circuit": medians["circuit"].iloc[0],
        "length": length,
        "line": [{"x": point.real, "y": point.imag} for point in line],
        "corners": _find_corners(line, length / STATIONS),
    }
    return pd.DataFrame([layout])


def fit_layouts(paths: DataFrame) -> DataFrame:
    """Fit each circuit's ``length`` in metres, centre ``line`` and ``corners`` from flying laps."""
    never_stops = ~exists("path", lambda fix: fix.speed.eqNullSafe(0))
    flying_laps = paths.where(
        col("lap_number").isNotNull() & ~visits_pits() & never_stops
    )
    start = col("start_tick")
    lap_fraction_bin = div((col("tick") - start) * STATIONS, col("end_tick") - start)
    medians = (
        flying_laps.select("circuit", "start_tick", "end_tick", inline("path"))
        .groupBy("circuit", lap_fraction_bin.alias("share"))
        .agg(*[percentile_approx(axis, 0.5, 200).alias(axis) for axis in "xy"])
    )
    return materialize(
        medians.groupBy("circuit").applyInPandas(_build_layout, _LAYOUT_SCHEMA),
        "layouts",
    )


def project_onto_centre_line(paths: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add ``corners`` to each path, and a ``station`` and an ``offset`` in metres to each fix."""
    projected = join_lookup(paths, layouts, ["circuit"]).withColumn(
        "places", project_onto_loop("path", "line")
    )

    def add_projection(fix: Column, projection: Column) -> Column:
        offset = projection.distance / DECIMETRES_PER_METRE
        return fix.withField("station", projection.station).withField("offset", offset)

    return projected.withColumn(
        "path", zip_with("path", "places", add_projection)
    ).drop("places", "line")


def compute_corner_speeds(paths: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return one row per lap and observed corner, with the entry, apex and exit speeds.

    Each speed is interpolated between the first pair of consecutive fixes that spans the station.
    """
    laps = project_onto_centre_line(paths.where(col("lap_number").isNotNull()), layouts)
    fix = col("fix")
    next_fix = get("path", col("index") + 1)
    station_delta = pmod(next_fix.station - fix.station, lit(STATIONS))
    segments = (
        laps.select("*", posexplode("path").alias("index", "fix"))
        .where(
            (next_fix.tick - fix.tick <= MAX_BRIDGED_GAP)
            & (station_delta < STATIONS / 4)
        )
        .withColumns({"advance": station_delta, "gain": next_fix.speed - fix.speed})
    )
    distances = {
        phase: pmod(col(phase) - fix.station, lit(STATIONS)) for phase in _CORNER_PHASES
    }
    speeds = [
        min_by(
            fix.speed + col("gain") * try_divide(distances[phase], "advance"),
            when(distances[phase] < col("advance"), fix.tick),
        ).alias(f"{phase}_speed")
        for phase in _CORNER_PHASES
    ]
    return (
        segments.select(
            "circuit", *LAP_KEY, "fix", "advance", "gain", inline("corners")
        )
        .where(least(*distances.values()) < col("advance"))
        .groupBy(*LAP_KEY, "circuit", "corner_number", "direction", "apex_x", "apex_y")
        .agg(*speeds)
    )


def corner_detection(spark: SparkSession, source: str) -> DataFrame:
    """Return every lap's entry, apex and exit speeds for each numbered corner of its circuit."""
    paths = build_lap_paths(Feeds(spark, source))
    return compute_corner_speeds(paths, fit_layouts(paths))


def circuit_centre_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each circuit's centre line stations for plotting, with corner details at each apex."""
    layouts = fit_layouts(build_lap_paths(Feeds(spark, source)))
    station = col("station")
    apex_corner = get(F.filter("corners", lambda corner: corner.apex == station), 0)
    return layouts.select("*", posexplode("line").alias("station", "place")).select(
        "circuit",
        "station",
        (col("length") * station / STATIONS).alias("distance"),
        "place.*",
        apex_corner.corner_number.alias("corner_number"),
        apex_corner.radius.alias("corner_radius"),
    )
