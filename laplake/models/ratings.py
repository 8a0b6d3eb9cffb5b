"""Driver ratings from head-to-head results, without enumerating all pairs in a large field."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    greatest,
    lit,
    struct,
)

from laplake.analysis.championship import get_official_results
from laplake.functions.columns import div, count_if
from laplake.keys import WEEKEND_KEY
from laplake.operators.field_sums import with_field_terms
from laplake.operators.frames import empty_frame, union_by_name, with_constants
from laplake.operators.joins import join_lookup
from laplake.operators.latest import get_latest_records
from laplake.operators.windows import running_sum, with_blockwise_windows
from laplake.sources.feeds import Feeds
from laplake.storage.scratch import materialize

STRENGTH_UPDATES = 20

START_RATING = 1500.0
ELO_K_FACTOR = 32
RATING_SCALE = 400

# A series is rated in batches (legs) of about this many results, one task per batch. A race with
# more than LARGE_FIELD drivers gets its own batch, which is distributed across tasks.
RESULTS_PER_BATCH = 200_000
LARGE_FIELD = 500

_RACE_ORDER = ["year", "round_number", "session_ref"]
_POSITION_KEY = ["session_ref", "position"]
_POSITIONS_PER_BLOCK = 10_000
_RATING_SCHEMA = (
    "session_ref bigint, driver_id bigint, series_id bigint, year int, round_number int,"
    " rating_before double, rating_after double"
)


def list_finishers(results: DataFrame) -> DataFrame:
    """Return each classified driver's best ``position`` per session, with the ``field`` size.

    ``beaten`` counts the drivers who finished behind, and ``level`` all drivers in that position.
    """
    finishers = (
        results.dropna(subset=["driver_id", "finish_position"])
        .groupBy("session_ref", *WEEKEND_KEY, "driver_id")
        .agg(F.min("finish_position").alias("position"))
    )
    position_counts = with_blockwise_windows(
        finishers.groupBy(*_POSITION_KEY).agg(count("*").alias("level")),
        ["session_ref"],
        order=["position"],
        block=div("position", _POSITIONS_PER_BLOCK),
        up_to_here=running_sum("level"),
    )
    field_sizes = finishers.groupBy("session_ref").agg(count("*").alias("field"))
    joined = join_lookup(
        join_lookup(finishers, position_counts, _POSITION_KEY),
        field_sizes,
        ["session_ref"],
    )
    beaten = col("field") - col("up_to_here")
    return materialize(
        joined.withColumn("beaten", beaten).drop("up_to_here"), "finishers"
    )


def fit_strengths(
    finishers: DataFrame, num_iterations: int = STRENGTH_UPDATES
) -> DataFrame:
    """Fit Bradley-Terry strengths with Hunter's MM algorithm, initialised at 1.

    As a prior, each driver gets one win and one loss against an opponent of strength 1. This keeps
    the strengths of unbeaten drivers finite and anchors all strengths to a common scale.
    """
    competitors = finishers.where(col("field") > col("level"))
    # A driver's opponents are the whole field minus their tie group. An untied driver needs no
    # tie group: ``alone`` counts the self-comparison terms to subtract instead.
    entries = competitors.select("session_ref", "position", "driver_id", "level")
    entries = union_by_name(
        [
            with_constants(entries, position=0, sign=1),
            with_constants(entries.where(col("level") > 1), sign=-1),
        ]
    )
    entries = materialize(entries.drop("level"), "seats")
    drivers = competitors.groupBy("driver_id").agg(
        F.sum(col("field") - col("level")).alias("duels"),
        F.sum("beaten").alias("wins"),
        count_if(col("level") == 1).alias("alone"),
        lit(1.0).alias("strength"),
    )
    strength = F.max("strength")
    opponent_sum = F.sum(col("sign") * col("term")) - col("alone") / (2 * strength)
    new_strength = ((col("wins") + 1) / (2 / (strength + 1) + opponent_sum)).alias(
        "strength"
    )
    for _ in range(num_iterations):
        with_strengths = materialize(
            join_lookup(entries, drivers, ["driver_id"]), "strengths"
        )
        terms = with_field_terms(with_strengths, [*_POSITION_KEY, "sign"], "strength")
        drivers = terms.groupBy("driver_id", "duels", "wins", "alone").agg(new_strength)
    return drivers.drop("alone")


def _rate_sequentially(leg: pd.DataFrame) -> pd.DataFrame:
    """Compute Elo ratings for one batch of one series, in race order."""
    leg = leg.sort_values([*_RACE_ORDER, "driver_id"], ignore_index=True)
    driver_idx, _ = pd.factorize(leg["driver_id"])
    ratings = np.empty(driver_idx.max() + 1)
    ratings[driver_idx] = leg["rating_before"]
    before = np.empty(len(leg))
    after = np.empty(len(leg))
    scores = leg["score"].to_numpy()
    for race_rows in np.split(
        np.arange(len(leg)), np.flatnonzero(np.diff(leg["session_ref"])) + 1
    ):
        current = before[race_rows] = ratings[driver_idx[race_rows]]
        expected = (1 / (1 + 10 ** ((current - current[:, None]) / RATING_SCALE))).sum(
            axis=1
        )
        delta = (
            ELO_K_FACTOR * (scores[race_rows] - expected) / max(len(race_rows) - 1, 1)
        )
        ratings[driver_idx[race_rows]] = after[race_rows] = current + delta
    return leg.drop(columns=["score", "field"]).assign(
        rating_before=before, rating_after=after
    )


def _rate_in_parallel(races: DataFrame) -> DataFrame:
    """Compute Elo ratings for mutually independent races of any size."""
    strength = F.pow(10, (col("rating_before") - START_RATING) / RATING_SCALE)
    terms = with_field_terms(
        races.withColumn("strength", strength), ["session_ref"], "strength"
    )
    expected = F.sum(col("strength") * col("term"))
    delta = (
        ELO_K_FACTOR * (col("score") - expected) / greatest(col("field") - 1, lit(1))
    )
    rated = terms.groupBy(*races.columns).agg(
        (col("rating_before") + delta).alias("rating_after")
    )
    return rated.drop("score", "field")


def _plan_batches(
    finishers: DataFrame, leg_results: int, large_field: int
) -> DataFrame:
    """Assign each race a batch number (``leg``) within its series and an ``is_large`` flag."""
    series_window = Window.partitionBy("series_id").orderBy(*_RACE_ORDER)
    is_large = col("field") > large_field
    batch_key = struct(
        div(F.sum("field").over(series_window), leg_results),
        count_if(is_large).over(series_window),
        ~is_large,
    )
    races = finishers.select("series_id", *_RACE_ORDER, "field").distinct()
    batch_id = dense_rank().over(Window.partitionBy("series_id").orderBy("stretch"))
    return races.withColumn("stretch", batch_key).select(
        "session_ref", batch_id.alias("leg"), is_large.alias("is_large")
    )


def compute_elo_ratings(
    finishers: DataFrame,
    leg_results: int = RESULTS_PER_BATCH,
    large_field: int = LARGE_FIELD,
) -> DataFrame:
    """Compute Elo ratings before and after each race, independently for each series.

    Each race depends on the ratings from the previous one, so all series advance together, one
    bounded batch at a time. A typical series fits in a single batch.
    """
    batches = materialize(_plan_batches(finishers, leg_results, large_field), "legs")
    driver_key = ["series_id", "driver_id"]
    # Actual and expected scores both count the self-comparison as a draw, which cancels out.
    score = (col("beaten") + col("level") / 2).alias("score")
    ratings = empty_frame(finishers.sparkSession, _RATING_SCHEMA)
    history = [ratings]
    for batch_id, is_large in sorted(
        batches.select("leg", "is_large").distinct().collect()
    ):
        if len(history) > 1:
            latest = get_latest_records(
                history[-1], driver_key, ["rating_after"], by=struct(*_RACE_ORDER)
            )
            unchanged = ratings.select(*latest.columns).join(
                latest, driver_key, "left_anti"
            )
            ratings = materialize(latest.unionByName(unchanged), "current-ratings")
        races = batches.where((col("leg") == batch_id) & (col("is_large") == is_large))
        entries = (
            join_lookup(finishers, races, ["session_ref"], "left_semi")
            .join(ratings.select(*driver_key, "rating_after"), driver_key, "left")
            .withColumn("rating_before", coalesce("rating_after", lit(START_RATING)))
            .select(*driver_key, *_RACE_ORDER, "field", score, "rating_before")
        )
        if is_large:
            rated = _rate_in_parallel(entries)
        else:
            rated = entries.groupBy("series_id").applyInPandas(
                _rate_sequentially, _RATING_SCHEMA
            )
        history.append(materialize(rated, "ratings"))
    return union_by_name(history).drop("year", "round_number")


def driver_strength(spark: SparkSession, source: str) -> DataFrame:
    """Rate all drivers on one scale from head-to-head race results across seasons and series."""
    return fit_strengths(
        list_finishers(get_official_results(Feeds(spark, source), "R"))
    )


def driver_rating_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each driver's race-by-race Elo rating history within each series."""
    return compute_elo_ratings(
        list_finishers(get_official_results(Feeds(spark, source), "R"))
    )
