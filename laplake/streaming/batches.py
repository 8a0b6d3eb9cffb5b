"""Shared streaming helpers: query startup and exactly-once writes within a micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laplake.functions.columns import div, named
from laplake.operators.repeats import drop_hot_duplicates
from laplake.operators.sizing import prune_scan, repartition_by_size
from laplake.storage.keyed import KeyedTable
from laplake.storage.loads import LoadTable
from laplake.storage.scratch import materialize, short_lived_scratch

_ROW_KEY = ["session_ref", "seq"]
_SEQ_BUCKET_SIZE = 250_000


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    If ``every`` is set, e.g. to ``"10 seconds"``, the query runs until stopped. Otherwise it
    processes the available data and terminates. ``files_per_batch`` limits the size of a batch.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def start_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch and its ID, using the checkpoint in ``folder``."""

    def process_batch_with_cleanup(batch_df: DataFrame, number: int) -> None:
        with short_lived_scratch(stream.sparkSession):
            process_batch(batch_df, number)

    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return (
        writer.foreachBatch(process_batch_with_cleanup)
        .trigger(**trigger_options)
        .start()
    )


def filter_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return rows whose key is not in ``existing_df``, scanning only the matching sessions."""
    return df.join(prune_scan(existing_df, df, *_ROW_KEY), _ROW_KEY, "left_anti")


def append_new_rows(table: LoadTable, df: DataFrame, number: int) -> DataFrame:
    """Deduplicate and append feed rows not seen in earlier batches, and return them as stored.

    Rows are clustered by session and ``seq`` bucket so later batches can skip unrelated files.
    """
    existing_df = table.read_before(number)
    df = drop_hot_duplicates(df)
    new_df = df if existing_df is None else filter_new_rows(df, existing_df)
    new_df = new_df.withColumn("_stretch", div("seq", _SEQ_BUCKET_SIZE))
    new_df = repartition_by_size(new_df, "session_ref", "_stretch", sized_as=df)
    # Deduplication and the write share one sort, so each task buffers its rows only once.
    non_key_columns = [named(name) for name in new_df.columns if name not in _ROW_KEY]
    row_number = F.row_number().over(
        Window.partitionBy(*_ROW_KEY, *non_key_columns).orderBy("seq")
    )
    deduplicated_df = (
        new_df.withColumn("_copy", row_number)
        .where("_copy = 1")
        .drop("_copy", "_stretch")
    )
    return table.add(deduplicated_df.sortWithinPartitions(*_ROW_KEY), number)


def upsert_totals(
    table: KeyedTable, totals: DataFrame, number: int, **combine: Column
) -> None:
    """Merge a batch's ``totals`` with the stored totals for the same keys and upsert the result."""
    if table.exists(before=number):
        totals = materialize(totals, "batch-totals")
        existing_totals = table.read(like=totals.select(*table.keys), before=number)
        totals = (
            totals.unionByName(existing_totals.join(totals, table.keys, "left_semi"))
            .groupBy(*table.keys)
            .agg(*[column.alias(name) for name, column in combine.items()])
        )
    table.upsert(totals, number)
