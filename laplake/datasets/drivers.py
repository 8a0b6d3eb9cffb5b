"""The drivers table: one row per entrant per session."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)

from laplake.datasets.stamping import add_row_index, add_session_metadata
from laplake.keys import CAR, SESSION_METADATA_COLUMNS
from laplake.sources.feeds import Feeds

ATTRIBUTES = ("driver_code", "full_name", "team_name", "country", "profile")


def pivot_attributes(
    driver_info: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Pivot attribute records into one row per car, keeping the maximum value on conflict."""
    agg_exprs = [
        F.max(when(col("attr_name") == name, col("attr_value"))).alias(name)
        for name in attributes
    ]
    return (
        driver_info.where(col("attr_name").isin(*attributes))
        .groupBy(*CAR)
        .agg(*agg_exprs)
    )


def build_drivers(
    entrants: DataFrame,
    driver_info: DataFrame,
    sessions: DataFrame,
    extra_attributes: Sequence[str] = (),
) -> DataFrame:
    """Build the drivers table for ``sessions``, indexed in entry list order, with session metadata.

    ``extra_attributes`` are appended after the default attributes.
    """
    session_entrants = add_session_metadata(
        entrants.select(*CAR, "driver_order"), sessions
    )
    indexed_df = add_row_index(session_entrants, "driver_order", "driver_number")
    attributes = list(dict.fromkeys([*ATTRIBUTES, *extra_attributes]))
    column_names = [name.lower() for name in [*indexed_df.columns, *attributes]]
    if len(set(column_names)) < len(column_names):
        raise ValueError(
            f"one of {', '.join(extra_attributes)} is, in some case, already a column"
        )
    return indexed_df.join(pivot_attributes(driver_info, attributes), CAR, "left")


def build_records(
    entrants: DataFrame, driver_info: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Build one record per entrant in the given sessions, with all of the driver's attributes.

    ``attributes`` is an array of (``attr_name``, ``attr_value``) structs, sorted by name and empty
    if the driver has none. Names are matched exactly, and the maximum value is kept on conflict.
    """
    session_entrants = add_session_metadata(
        entrants.select(*CAR, "driver_order"), sessions
    )
    deduplicated_info = driver_info.groupBy(*CAR, "attr_name").agg(
        F.max("attr_value").alias("attr_value")
    )
    attribute_array = sort_array(collect_list(struct("attr_name", "attr_value")))
    return (
        add_row_index(session_entrants, "driver_order", "driver_number")
        .join(
            deduplicated_info.groupBy(*CAR).agg(attribute_array.alias("record")),
            CAR,
            "left",
        )
        .select(
            *CAR,
            "row_index",
            coalesce("record", array()).alias("attributes"),
            *SESSION_METADATA_COLUMNS,
        )
    )


def transpose_drivers(spark: SparkSession, source: str) -> DataFrame:
    """Pivot driver attributes into one row per car, including cars not on the entry list."""
    return pivot_attributes(Feeds(spark, source).driver_info)


def driver_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Left join entrants to their attribute records, with nulls for entrants that have none."""
    feeds = Feeds(spark, source)
    records = feeds.driver_info.select(*CAR, "attr_name", "attr_value")
    return feeds.entrants.select(*CAR, "driver_order").join(records, CAR, "left")
