from datetime import datetime
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from laplake.functions.clock import SECOND, from_tick, micros_between, to_tick
from laplake.functions.geometry import project_onto_loop, simplify_path
from laplake.functions.naming import schedule_artifact_name, session_artifact_name
from laplake.functions.text import (
    normalise_message,
    normalise_event_name,
    is_car_number,
)
from tests.brute_force import min_simplification_size, distance_to_segment

PATH_TYPE = "array<struct<x:double,y:double>>"


def test_time_arithmetic_ignores_daylight_saving(cluster_spark):
    timestamps_df = cluster_spark.sql(
        "SELECT TIMESTAMP_NTZ '2023-03-26 00:59:59.999999' AS a,"
        " TIMESTAMP_NTZ '2023-03-26 02:00:00' AS b, TIMESTAMP_NTZ '1500-03-01 01:30:00' AS old"
    )
    row = timestamps_df.select(
        micros_between("a", "b"), from_tick(to_tick("old"))
    ).first()
    assert tuple(row) == (3_600 * SECOND + 1, datetime(1500, 3, 1, 1, 30))


def test_artifact_names(spark):
    df = spark.sql("SELECT 2023 AS year, 0 AS round_number, 'FP1' AS session_type")
    names = df.select(
        session_artifact_name(lit("race_control")), schedule_artifact_name()
    ).first()
    assert tuple(names) == ("202300FP1_race_control.parquet", "2023_schedule.parquet")


def test_text_normalisation_and_car_number_validation(spark):
    df = spark.range(1).select(
        normalise_event_name(lit("  VÉLO  GP\t ")),
        normalise_message(lit("ſtop \x0b\n car é")),
        *[is_car_number(lit(text)) for text in ("07", "7\n", "٧", "")],
    )
    assert tuple(df.first()) == ("vélo  gp\t", "ſTOP CAR é", True, False, False, False)


def test_projection_closes_loop_and_handles_duplicate_vertices(spark):
    loop = [(0.0, 0.0), (10.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0)]
    path = [(5.0, -2.0), (-3.0, 2.5), (13.0, 14.0)]
    df = spark.createDataFrame([(path, loop)], f"path {PATH_TYPE}, loop {PATH_TYPE}")
    projections = df.select(project_onto_loop("path", "loop")).first()[0]
    assert np.allclose(projections, [(2, 0.5), (3, 4.75), (5, 3)])


_STEPS = st.lists(
    st.tuples(st.integers(-9, 9), st.integers(-9, 9)), min_size=1, max_size=14
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(_STEPS, min_size=30, max_size=60))
def test_simplified_paths_are_minimal_and_within_tolerance(spark, walks):
    tolerance = 4.321
    paths = [np.cumsum(walk, axis=0).astype(float).tolist() for walk in walks]
    df = spark.createDataFrame(
        [(path,) for path in paths], f"path {PATH_TYPE}"
    ).coalesce(1)
    for path, mask in df.select("path", simplify_path("path", tolerance)).collect():
        indices = np.flatnonzero(mask)
        assert (
            mask[0]
            and mask[-1]
            and len(indices) == min_simplification_size(path, tolerance)
        )
        for a, b in pairwise(indices):
            assert all(
                distance_to_segment(p, path[a], path[b]) <= tolerance for p in path[a:b]
            )


def test_simplify_path_rejects_zero_tolerance():
    with pytest.raises(ValueError, match="tolerance"):
        simplify_path("path", 0)
