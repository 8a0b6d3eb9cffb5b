"""Exact deduplication by progressive candidate filtering.

Texts are grouped by length, and those of equal length by a prefix hash. Only the remaining
duplicate candidates are re-read and hashed in full. No text is shuffled, and every grouping is a
count with map-side partial aggregation, so a text with millions of duplicates stays cheap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from laplake.llm.rows import (
    filter_by_decisions,
    flag_probable_matches,
    unique_column_name,
    text_key,
)
from laplake.operators.joins import join_lookup
from laplake.storage.scratch import materialize


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null is treated as empty."""
    # The pattern skips single spaces, which saves one replacement per word.
    return regexp_replace(coalesce(text, lit("")), r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " ")


def _find_duplicate_candidates(rows: DataFrame, *keys: str) -> DataFrame:
    duplicate_keys = rows.groupBy(*keys).count().where("count > 1").drop("count")
    return materialize(join_lookup(rows, duplicate_keys, keys), "copy-candidates")


def find_exact_duplicates(docs: DataFrame, prefix_length: int = 64) -> DataFrame:
    """Return each row without ``text``, adding ``keep_id``, ``group_size`` and ``kept``.

    Texts of any length are compared after :func:`normalise_whitespace`, so null equals empty.
    ``keep_id`` is the smallest ID in the duplicate group, and is null only if all its IDs are null.
    Every occurrence of a duplicate row counts towards ``group_size``, and all rows that tie on
    ``keep_id`` are marked ``kept``. Empty input produces empty output.
    """
    normalised = docs.select("doc_id", normalise_whitespace(col("text")).alias("form"))
    fingerprints = normalised.select(
        col("doc_id").alias("key"),
        octet_length("form").alias("length"),
        xxhash64(substring("form", 1, prefix_length)).alias("prefix"),
    )
    same_length = _find_duplicate_candidates(
        materialize(fingerprints, "copy-outlines"), "length"
    )
    same_prefix = _find_duplicate_candidates(same_length, "length", "prefix")

    is_candidate_col = unique_column_name(docs, "survives")
    digests = flag_probable_matches(
        docs, col("doc_id"), same_prefix, is_candidate_col
    ).select(
        struct("*").dropFields("text", is_candidate_col).alias("row"),
        when(
            col(is_candidate_col), unhex(sha2(normalise_whitespace(col("text")), 256))
        ).alias("digest"),
    )
    digests = materialize(digests, "copy-digests")
    candidates = digests.where("digest IS NOT NULL")
    groups = candidates.groupBy("digest").agg(
        F.min("row.doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = digests.where("digest IS NULL").withColumns(
        {"keep_id": col("row.doc_id"), "group_size": lit(1)}
    )
    output_row = (
        col("row")
        .withField("keep_id", col("keep_id"))
        .withField("group_size", col("group_size"))
        .withField("kept", col("row.doc_id").eqNullSafe(col("keep_id")))
    )
    annotated = join_lookup(candidates, groups, ["digest"]).unionByName(singletons)
    return annotated.select(output_row.alias("row")).select("row.*")


def drop_exact_duplicates(docs: DataFrame, prefix_length: int = 64) -> DataFrame:
    """Deduplicate documents with :func:`find_exact_duplicates`, keeping identical rows once."""
    keyed_docs = docs.select("doc_id", "text", text_key().alias("key"))
    return filter_by_decisions(docs, find_exact_duplicates(keyed_docs, prefix_length))
