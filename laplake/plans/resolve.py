"""Resolve requests to sessions by round number or event name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    count_distinct,
    levenshtein,
    lit,
    struct,
    when,
    zeroifnull,
)

from laplake.functions.naming import session_id
from laplake.functions.text import normalise_event_name
from laplake.keys import SEASON_KEY, SESSION_KEY, SESSION_TYPES
from laplake.operators.joins import join_lookup
from laplake.plans.requests import (
    compare_requests,
    requested_weekends,
    season_weekends,
    split_requests,
    weekend_sessions,
)
from laplake.sources.feeds import Feeds
from laplake.sources.views import addressable_sessions
from laplake.storage.lake import NOT_FOUND, NOT_LOADED

MAX_EDIT_DISTANCE = 3

_EVENT_NAME_KEY = [*SEASON_KEY, "folded_name"]


def resolve_sessions(
    requests: DataFrame, catalogue: DataFrame, *extra_cols: str
) -> DataFrame:
    """Left join ``session_ref``, ``is_loaded`` and ``extra_cols`` from the session catalogue."""
    lookup = addressable_sessions(catalogue).select(
        *SESSION_KEY, "session_ref", "is_loaded", *extra_cols
    )
    return join_lookup(requests, lookup, SESSION_KEY, "left")


def availability_columns() -> dict[str, Column]:
    """Return ``status`` and ``message`` columns, null unless a session is missing or not loaded."""
    missing = col("session_ref").isNull()
    unloaded = ~col("is_loaded")
    error_prefix = when(missing, "Session not found: ").when(
        unloaded, "Session not loaded: "
    )
    return {
        "status": when(missing, NOT_FOUND).when(unloaded, NOT_LOADED),
        "message": concat(error_prefix, session_id()),
    }


def _race_events(schedule: DataFrame) -> DataFrame:
    """Return the events that can be requested by name, which excludes pre-season tests."""
    events = schedule.where((col("round_number") > 0) & col("event_name").isNotNull())
    return events.select(
        "series_id", col("season").alias("year"), "round_number", "event_name"
    )


def resolve_by_name(
    requests: DataFrame, schedule: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Resolve requests to sessions by season, ``event_name`` and ``session_type``.

    Matching ignores case and surrounding whitespace. ``match_count`` is the number of matching
    rounds, of which the lowest is used. ``outcome`` is ``found`` or indicates which step failed.
    """
    normalised_name = normalise_event_name("event_name")
    rounds = (
        _race_events(schedule)
        .groupBy(*SEASON_KEY, normalised_name.alias("folded_name"))
        .agg(
            F.min("round_number").alias("round_number"),
            count_distinct("round_number").alias("match_count"),
        )
    )
    normalised = requests.drop("round_number").withColumn(
        "folded_name", normalised_name
    )
    events = join_lookup(normalised, rounds, _EVENT_NAME_KEY, "left").drop(
        "folded_name"
    )
    outcome = (
        when(col("round_number").isNull(), "no_event")
        .when(col("session_ref").isNull(), "no_session")
        .when(~col("is_loaded"), NOT_LOADED)
        .otherwise("found")
    )
    return resolve_sessions(events, catalogue).withColumns(
        {"match_count": zeroifnull("match_count"), "outcome": outcome}
    )


def closest_events(
    requests: DataFrame, schedule: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Fuzzy match each request to its season's closest event name, within ``max_distance`` edits.

    Ties are broken by lowest round. Distances are computed per distinct name, not per request.
    """
    normalised = requests.drop("round_number").withColumn(
        "folded_name", normalise_event_name("event_name")
    )
    distinct_names = normalised.select(*_EVENT_NAME_KEY).distinct()
    distance = levenshtein(
        "folded_name", normalise_event_name("event_name"), max_distance
    )
    match = struct(
        "edit_distance", "round_number", col("event_name").alias("matched_name")
    )
    best_matches = (
        join_lookup(distinct_names, _race_events(schedule), SEASON_KEY)
        .withColumn("edit_distance", distance)
        .where(col("edit_distance") >= 0)
        .groupBy(*_EVENT_NAME_KEY)
        .agg(F.min(match).alias("match"))
        .select(*_EVENT_NAME_KEY, "match.*")
    )
    return join_lookup(normalised, best_matches, _EVENT_NAME_KEY, "left").drop(
        "folded_name"
    )


def _requested_sessions(feeds: Feeds) -> DataFrame:
    return resolve_sessions(weekend_sessions(requested_weekends(feeds)), feeds.sessions)


def request_grid(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each scheduled season's default work list to sessions, numbered by ``try_order``."""
    feeds = Feeds(spark, source)
    scheduled = feeds.schedule.select(
        "series_id", col("season").alias("year")
    ).distinct()
    seasons, _ = split_requests(scheduled)
    type_order = array_position(lit(list(SESSION_TYPES)), col("session_type"))
    try_order = col("round_number") * len(SESSION_TYPES) + type_order
    return resolve_sessions(
        weekend_sessions(season_weekends(seasons)), feeds.sessions
    ).select(
        *SESSION_KEY,
        try_order.cast("int").alias("try_order"),
        session_id().alias("session_id"),
        "session_ref",
        "is_loaded",
    )


def resolve_round(spark: SparkSession, source: str) -> DataFrame:
    """Return the sessions that exist in the requested race weekends."""
    sessions = _requested_sessions(Feeds(spark, source))
    return sessions.where((col("round_number") > 0) & col("session_ref").isNotNull())


def resolve_testing(spark: SparkSession, source: str) -> DataFrame:
    """Resolve requests for round 0 to the sessions of the season's first test event."""
    sessions = _requested_sessions(Feeds(spark, source))
    return sessions.where((col("round_number") == 0) & col("session_ref").isNotNull())


def ingest_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each session in the work list is ``ready`` to ingest, or why it is not."""
    sessions = _requested_sessions(Feeds(spark, source)).withColumns(
        availability_columns()
    )
    return sessions.drop("is_loaded").fillna({"status": "ready"})


def session_ids(spark: SparkSession, source: str) -> DataFrame:
    """Return the ID, e.g. ``202301FP1``, of every session that can be requested."""
    sessions = addressable_sessions(Feeds(spark, source).sessions)
    return sessions.select("session_ref", "series_id", session_id().alias("session_id"))


def resolve_event_name(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each compare request to a session by event name, or report why none matches."""
    feeds = Feeds(spark, source)
    resolved = resolve_by_name(compare_requests(feeds), feeds.schedule, feeds.sessions)
    return resolved.select(
        "request_id", "round_number", "match_count", "session_ref", "outcome"
    )


def resolve_event_fuzzy(spark: SparkSession, source: str) -> DataFrame:
    """Fuzzy match each compare request to an event, allowing for misspellings."""
    feeds = Feeds(spark, source)
    matched = closest_events(compare_requests(feeds), feeds.schedule)
    return matched.select("request_id", "round_number", "matched_name", "edit_distance")
