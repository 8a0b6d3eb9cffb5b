"""Helpers for computing decisions on narrow rows and joining them back to the documents.

Text accounts for nearly all of a corpus's size, so operators work on keys, and these helpers avoid
shuffling texts that have no matching decision. They run no Python on the executors.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from laplake.functions.columns import named
from laplake.storage.scratch import materialize

_PAGE_BITS = 32_768
_BITS_PER_KEY = 32
MAX_SIEVE_BITS = 2**30


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def _build_doc_key(*parts: Column | str) -> Column:
    # Cast to the type of a materialized key, so that joining with one preserves the partitioning.
    return struct("doc_id", xxhash64(*parts)).cast(
        "struct<doc_id: bigint, version: bigint>"
    )


def text_key() -> Column:
    """Build a non-null key from ``doc_id`` and a text hash, to distinguish texts that share an id."""
    return _build_doc_key("text")


def row_key(rows: DataFrame) -> Column:
    """Build a key like :func:`text_key`, but hashing all columns."""
    values = map(named, rows.columns)
    return _build_doc_key(
        *[part for value in values for part in (value.isNull(), value.cast("string"))]
    )


def draw(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def add_duplicate_index(rows: DataFrame) -> DataFrame:
    """Add ``repeat``, a zero-based index among identical rows. Duplicates are counted, not collected."""
    chunk_size, last_index = 4096, col("count") - 1
    row_counts = rows.groupBy(*rows.columns).count()
    chunks = row_counts.withColumn(
        "first", explode(sequence(lit(0), last_index, lit(chunk_size)))
    )
    indices = sequence("first", least(col("first") + chunk_size - 1, last_index))
    return chunks.select(*rows.columns, explode(indices).alias("repeat"))


def restore_rows_by_key(rows: DataFrame, selections: DataFrame) -> DataFrame:
    """Join ``selections`` back to ``rows``, replacing ``key`` with the row that has that :func:`row_key`."""
    key_col = unique_column_name(rows, "key")
    selection_col = unique_column_name(rows, "pick")
    distinct_rows = rows.withColumn(key_col, row_key(rows)).dropDuplicates([key_col])
    joined = distinct_rows.join(
        selections.select(col("key").alias(key_col), struct("*").alias(selection_col)),
        key_col,
    )
    added_columns = {
        name: col(selection_col)[name] for name in selections.columns if name != "key"
    }
    return joined.withColumns(added_columns).drop(key_col, selection_col)


def flag_probable_matches(
    rows: DataFrame, key: Column, lookup: DataFrame, name: str
) -> DataFrame:
    """Add a boolean column ``name`` that flags rows whose ``key`` may match a ``key`` in ``lookup``.

    Rows are tested against a broadcast single-hash Bloom filter, so they are not shuffled. There
    are no false negatives. The false positive rate is about 1 in 32 until the filter reaches its
    128 MB limit, then rises until every row is flagged. ``lookup`` is read twice, so it should be
    materialized.
    """
    num_keys = lookup.count()
    if num_keys > MAX_SIEVE_BITS:
        return rows.withColumn(name, lit(True))
    num_pages = max(
        1, math.ceil(min(num_keys * _BITS_PER_KEY, MAX_SIEVE_BITS) / _PAGE_BITS)
    )

    def locate_bit(value: Column) -> tuple[Column, Column]:
        position = pmod(xxhash64(value), lit(num_pages * _PAGE_BITS)).cast("int")
        return floor(position / _PAGE_BITS), position % _PAGE_BITS

    page_col = unique_column_name(rows, "page")
    bitmap_col = unique_column_name(rows, "bits")
    lookup_page, lookup_bit = locate_bit(col("key"))
    bloom_filter = lookup.groupBy(lookup_page.alias(page_col))
    bloom_filter = bloom_filter.agg(bitmap_construct_agg(lookup_bit).alias(bitmap_col))
    probe_page, probe_bit = locate_bit(key)
    byte = conv(
        F.hex(substring(bitmap_col, shiftright(probe_bit, 3) + 1, 1)), 16, 10
    ).cast("int")
    is_set = bit_get(byte, probe_bit % 8).eqNullSafe(1)
    joined = rows.join(broadcast(bloom_filter), probe_page == col(page_col), "left")
    return joined.withColumn(name, is_set).drop(page_col, bitmap_col)


def prefilter_by_key(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep the rows whose ``key`` is flagged by :func:`flag_probable_matches`."""
    flag_col = unique_column_name(rows, "likely")
    return (
        flag_probable_matches(rows, col("key"), lookup, flag_col)
        .where(flag_col)
        .drop(flag_col)
    )


def join_with_prefilter(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join wide rows to a materialized table on ``key``, dropping most unmatched rows before the shuffle."""
    return prefilter_by_key(rows, lookup).join(lookup, "key")


def attach_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    name: str,
    transform: Callable[[DataFrame], DataFrame] = lambda joined: joined,
) -> DataFrame:
    """Look up each document's :func:`text_key` in ``decisions`` and add its ``value`` as ``name``.

    Documents without a decision get null. Nearly all of them bypass both the shuffle and
    ``transform``, which is applied only to the joined rows.
    """
    key_col = unique_column_name(docs, "key")
    flag_col = unique_column_name(docs, "likely")
    flagged = flag_probable_matches(
        docs.withColumn(key_col, text_key()), col(key_col), decisions, flag_col
    )
    values = decisions.select(col("key").alias(key_col), col("value").alias(name))
    joined = (
        flagged.where(flag_col).join(values, key_col, "left").drop(key_col, flag_col)
    )
    unmatched = flagged.where(~col(flag_col)).drop(key_col, flag_col)
    return transform(joined).unionByName(unmatched, allowMissingColumns=True)


def filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``, given one decision per row keyed by :func:`text_key`.

    Rows with the same id and text are deduplicated.
    """
    decision_counts = decisions.groupBy("key", col("kept").alias("value")).count()
    dropped_or_duplicated = materialize(
        decision_counts.where("NOT value OR count > 1"), "dropped"
    )
    keep_col = unique_column_name(docs, "kept")

    def filter_and_deduplicate(joined: DataFrame) -> DataFrame:
        return joined.where(~col(keep_col).eqNullSafe(False)).dropDuplicates(
            ["doc_id", "text"]
        )

    return attach_decisions(
        docs, dropped_or_duplicated, keep_col, filter_and_deduplicate
    ).drop(keep_col)
