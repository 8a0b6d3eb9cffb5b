"""Parse car mentions and lap rulings from race-control messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from laplake.functions.columns import count_if
from laplake.functions.text import normalise_message
from laplake.keys import CAR, LAP_KEY
from laplake.operators.latest import get_latest_records
from laplake.sources.feeds import Feeds
from laplake.sources.views import current_laps, is_timed

# Decision -> message keyword. Entries are checked in order and the first match is used.
DECISIONS = {
    "penalty": "PENALTY",
    "reinstated": "REINSTATED",
    "deleted": "DELETED",
    "review": "UNDER REVIEW",
    "blue_flag": "BLUE FLAG",
}

# Regex patterns applied to normalised messages.
CAR_MENTION_PATTERN = r"(?<![0-9])([0-9]++) \([A-Z]{3}\)"
TIME_PENALTY_PATTERN = r"(?<![0-9])([0-9]{1,3}) SECOND PENALTY"
LAP_RULING_PATTERN = (
    r"^ ?CAR ([0-9]+) \([A-Z]{3}\) LAP ([0-9]{1,6}) (DELETED|REINSTATED)"
)


def _select_normalised_messages(race_control: DataFrame) -> DataFrame:
    return race_control.select(
        "session_ref", "seq", "ts", normalise_message("message").alias("text")
    )


def extract_mentions(race_control: DataFrame, entrants: DataFrame) -> DataFrame:
    """Return one row per message and mentioned car, e.g. ``7 (ZEB)``, with the decision."""
    text = col("text")
    decision_exprs = [
        when(text.contains(keyword), decision)
        for decision, keyword in DECISIONS.items()
    ]
    parsed = _select_normalised_messages(race_control).withColumns(
        {
            "decision": coalesce(*decision_exprs, lit("other")),
            "penalty_seconds": regexp_extract(text, TIME_PENALTY_PATTERN, 1).try_cast(
                "int"
            ),
        }
    )
    driver_numbers = explode(regexp_extract_all(text, lit(CAR_MENTION_PATTERN), 1))
    mentions = parsed.select(
        "session_ref",
        "seq",
        driver_numbers.alias("driver_number"),
        "ts",
        "decision",
        "penalty_seconds",
    ).distinct()
    return mentions.join(entrants.select(*CAR, "driver_order"), CAR, "left").select(
        *mentions.columns, col("driver_order").isNotNull().alias("is_listed")
    )


def deleted_laps(race_control: DataFrame) -> DataFrame:
    """Return each lap that has a ruling, with ``is_deleted`` taken from its latest ruling."""
    driver_number, lap_number, decision = (
        regexp_extract("text", LAP_RULING_PATTERN, group) for group in (1, 2, 3)
    )
    rulings = _select_normalised_messages(race_control).where(
        col("text").rlike(LAP_RULING_PATTERN)
    )
    parsed = rulings.withColumns(
        {
            "driver_number": driver_number,
            "lap_number": lap_number.try_cast("int"),
            "is_deleted": decision == "DELETED",
        }
    )
    return get_latest_records(parsed, LAP_KEY, ["is_deleted"], by=struct("ts", "seq"))


def apply_rulings(laps: DataFrame, race_control: DataFrame) -> DataFrame:
    """Return each car's best time, best non-deleted lap and count of deleted timed laps."""
    timed_laps = current_laps(laps, "lap_time").where(is_timed())
    is_deleted = col("is_deleted").eqNullSafe(True)
    best_legal_lap = F.min(when(~is_deleted, struct("lap_time", "lap_number")))
    return (
        timed_laps.join(deleted_laps(race_control), LAP_KEY, "left")
        .groupBy(*CAR)
        .agg(
            count_if(is_deleted).alias("deleted_laps"),
            F.min("lap_time").alias("best_time"),
            best_legal_lap.lap_time.alias("legal_time"),
            best_legal_lap.lap_number.alias("legal_lap"),
        )
    )


def race_control_mentions(spark: SparkSession, source: str) -> DataFrame:
    """Return the cars mentioned in each race-control message, with the decision."""
    feeds = Feeds(spark, source)
    return extract_mentions(feeds.race_control, feeds.entrants)


def legal_best_laps(spark: SparkSession, source: str) -> DataFrame:
    """Return each driver's best lap after applying race-control deletions and reinstatements."""
    feeds = Feeds(spark, source)
    return apply_rulings(feeds.laps, feeds.race_control)
