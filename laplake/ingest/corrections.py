"""Handle late-arriving laps, lap corrections and revised results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, row_number

from laplake.keys import CAR, LAP_KEY
from laplake.sources.feeds import Feeds
from laplake.sources.views import current_laps
from laplake.storage.keyed import KeyedTable
from laplake.storage.scratch import save, scratch_folder


def open_lap_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of current laps in ``folder``."""
    return KeyedTable(spark, folder, LAP_KEY)


def merge_laps(
    table: KeyedTable, batch: DataFrame, batch_number: int | None = None
) -> None:
    """Upsert a batch of laps: insert new laps and update those with a higher incoming ``seq``.

    The merge is idempotent and independent of batch order, and a partial failure leaves the table
    unchanged. Only the sessions and laps in the batch are read.
    """
    changes = current_laps(
        batch, *[name for name in batch.columns if name not in LAP_KEY]
    )
    if table.exists():
        existing = table.read(like=batch.select("session_ref", "lap_number"))
        joined = changes.join(
            existing.select(*LAP_KEY, col("seq").alias("stored_seq")), LAP_KEY, "left"
        )
        is_newer = col("stored_seq").isNull() | (col("seq") > col("stored_seq"))
        changes = joined.where(is_newer).drop("stored_seq")
    table.upsert(changes, batch_number)


def result_history(results: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each car's result, with the places gained in each revision."""
    revision_window = Window.partitionBy(*CAR).orderBy("seq")
    places_gained = lag("finish_position").over(revision_window) - col(
        "finish_position"
    )
    versions = results.select(
        *CAR, "seq", "finish_position", "points", "received_at"
    ).distinct()
    return versions.select(
        *CAR,
        row_number().over(revision_window).alias("revision"),
        "finish_position",
        "points",
        col("received_at").alias("valid_from"),
        lead("received_at").over(revision_window).alias("valid_to"),
        lead("seq").over(revision_window).isNull().alias("is_current"),
        places_gained.alias("places_gained"),
    )


def results_revisions(spark: SparkSession, source: str) -> DataFrame:
    """Write the history of the official results to a scratch table and read it back."""
    history = result_history(Feeds(spark, source).results)
    return save(history, scratch_folder(spark, "result-history"))
