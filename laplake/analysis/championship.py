"""Season and career statistics derived from the current official results."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lag,
    lead,
    struct,
    when,
    zeroifnull,
)

from laplake.functions.columns import count_if
from laplake.keys import CAR, SEASON_KEY, SESSION_KEY, WEEKEND_KEY
from laplake.operators.joins import join_lookup, self_join_pairs
from laplake.operators.windows import rank_by_score
from laplake.sources.feeds import Feeds
from laplake.sources.views import current_results, filter_by_session_type, with_session
from laplake.storage.scratch import materialize

_SCORE_COLUMNS = ["total_points", "wins"]


def get_official_results(feeds: Feeds, *session_types: str) -> DataFrame:
    """Return each car's current result for the given session types, with the session key."""
    results = current_results(
        feeds.results,
        "driver_id",
        "team_name",
        "finish_position",
        "grid_position",
        "points",
        "finish_status",
    )
    return with_session(
        results, filter_by_session_type(feeds.sessions, *session_types), *SESSION_KEY
    )


def _is_race() -> Column:
    return col("session_type") == "R"


def _is_win() -> Column:
    return _is_race() & (col("finish_position") == 1)


def compute_standings(results: DataFrame) -> DataFrame:
    """Compute driver standings after each round. Drivers appear from their first result onwards."""
    driver_key = [*SEASON_KEY, "driver_id"]
    round_scores = (
        results.where(col("driver_id").isNotNull())
        .groupBy(*driver_key, "round_number")
        .agg(F.sum("points").alias("points"), count_if(_is_win()).alias("wins"))
    )
    first_rounds = round_scores.groupBy(*driver_key).agg(
        F.min("round_number").alias("debut")
    )
    driver_rounds = join_lookup(
        first_rounds, round_scores.select(*WEEKEND_KEY).distinct(), SEASON_KEY
    ).where(col("round_number") >= col("debut"))
    cumulative_window = Window.partitionBy(*driver_key).orderBy("round_number")
    totals = driver_rounds.join(
        round_scores, [*driver_key, "round_number"], "left"
    ).select(
        *WEEKEND_KEY,
        "driver_id",
        zeroifnull("points").alias("round_points"),
        zeroifnull(F.sum("points").over(cumulative_window)).alias("total_points"),
        F.sum("wins").over(cumulative_window).alias("wins"),
    )
    return rank_by_score(
        materialize(totals, "driver-totals"), WEEKEND_KEY, _SCORE_COLUMNS, "standing"
    )


def summarise_teams(results: DataFrame) -> DataFrame:
    """Aggregate results by team and season. Sprints only affect points and the driver count."""
    position = col("finish_position")
    places_gained = col("grid_position") - position
    totals = (
        results.where(col("team_name").isNotNull())
        .groupBy(*SEASON_KEY, "team_name")
        .agg(
            zeroifnull(F.sum("points")).alias("total_points"),
            count_distinct("driver_id").alias("driver_count"),
            count_if(_is_win()).alias("wins"),
            count_if(_is_race() & position.between(1, 3)).alias("podiums"),
            count_if(_is_race() & (col("finish_status") == "Retired")).alias(
                "retirements"
            ),
            avg(when(_is_race(), places_gained)).alias("mean_places_gained"),
        )
    )
    return rank_by_score(
        materialize(totals, "team-totals"), SEASON_KEY, _SCORE_COLUMNS, "standing"
    )


def compute_head_to_head(results: DataFrame) -> DataFrame:
    """Count head-to-head wins per team-mate pair. A classified car beats an unclassified one."""
    group_keys = [*SEASON_KEY, "session_type", "team_name"]
    driver_results = results.where(col("driver_id").isNotNull())
    pairs = self_join_pairs(
        driver_results, ["session_ref", *group_keys], "driver_id", ["finish_position"]
    )
    pos_a = col("a.finish_position")
    pos_b = col("b.finish_position")
    return pairs.groupBy(
        *group_keys,
        col("a.driver_id").alias("driver_a"),
        col("b.driver_id").alias("driver_b"),
    ).agg(
        count_if(pos_a.isNotNull() & (pos_b.isNull() | (pos_a < pos_b))).alias(
            "wins_a"
        ),
        count_if(pos_b.isNotNull() & (pos_a.isNull() | (pos_b < pos_a))).alias(
            "wins_b"
        ),
        count_if(pos_a.eqNullSafe(pos_b)).alias("undecided"),
    )


def build_team_tenures(results: DataFrame) -> DataFrame:
    """Group each driver's results in a series into tenures of consecutive races with one team."""
    driver_window = Window.partitionBy("series_id", "driver_id")
    race_window = driver_window.orderBy("year", "round_number", *CAR)
    team_changed = ~col("team_name").eqNullSafe(lag("team_name").over(race_window))
    race_key = struct("year", "round_number")
    tenures = (
        results.dropna(subset=["driver_id", "team_name"])
        .withColumn("moves", team_changed)
        .withColumn("spell_number", count_if("moves").over(race_window).cast("int"))
        .groupBy("series_id", "driver_id", "spell_number", "team_name")
        .agg(
            F.min(race_key).year.alias("first_year"),
            F.min(race_key).round_number.alias("first_round"),
            F.max(race_key).year.alias("last_year"),
            F.max(race_key).round_number.alias("last_round"),
            count("*").alias("race_count"),
        )
    )
    next_tenure = lead("spell_number").over(driver_window.orderBy("spell_number"))
    return tenures.withColumn("is_latest", next_tenure.isNull())


def championship_standings(spark: SparkSession, source: str) -> DataFrame:
    """Return the drivers' championship standings after every round of every season."""
    return compute_standings(get_official_results(Feeds(spark, source), "R", "S"))


def team_season_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return points, wins, podiums, retirements and places gained per team and season."""
    return summarise_teams(get_official_results(Feeds(spark, source), "R", "S"))


def teammate_head_to_head(spark: SparkSession, source: str) -> DataFrame:
    """Return team-mates' qualifying and race head-to-head records for each season."""
    return compute_head_to_head(get_official_results(Feeds(spark, source), "Q", "R"))


def driver_team_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each driver's team history, with one row per tenure."""
    return build_team_tenures(get_official_results(Feeds(spark, source), "R"))
