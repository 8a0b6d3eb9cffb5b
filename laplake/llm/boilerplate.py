"""Line-level deduplication based on the number of distinct sites that contain each line.

A line repeated within one site is treated as content; a line found on many sites is boilerplate.
Each task builds a HyperLogLog sketch of the sites per line hash, and the aggregation merges the
sketches, so a line's cost is independent of its frequency. Exact distinct counts are computed only
for lines whose estimate is too close to the threshold to be reliable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from laplake.functions.columns import named
from laplake.llm.rows import attach_decisions, unique_column_name, text_key
from laplake.operators.joins import join_lookup
from laplake.storage.scratch import materialize

_STANDARD_ERRORS = 6


def _split_lines() -> Column:
    return split("text", "\n")


def explode_line_hashes(docs: DataFrame, site_column: str) -> DataFrame:
    """Return each non-blank line's hash (``line``), index (``place``), ``site`` and doc ``key``."""
    keyed_docs = docs.select(
        text_key().alias("key"), named(site_column).cast("string").alias("site"), "text"
    )
    lines = keyed_docs.select(
        "key", "site", posexplode(_split_lines()).alias("place", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(" \t\r")))
    return trimmed.where("line != ''").withColumn("line", xxhash64("line"))


def find_boilerplate(
    lines: DataFrame, min_sites: int, precision: int = 12
) -> DataFrame:
    """Return each ``line`` on at least ``min_sites`` sites, with ``sites`` and ``is_exact``.

    Each sketch has up to ``2 ** precision`` registers. Estimates of the ``sites`` count within six
    standard errors of the threshold are replaced by exact counts and flagged with ``is_exact``.
    """
    lines_with_site = lines.where("site IS NOT NULL")
    sketch = hll_sketch_agg(xxhash64("site"), precision)
    margin = max(1.0, min_sites * _STANDARD_ERRORS * 1.04 / 2 ** (precision / 2))
    estimates = lines_with_site.groupBy("line").agg(
        hll_sketch_estimate(sketch).alias("sites")
    )
    estimates = materialize(
        estimates.where(col("sites") >= min_sites - margin), "line-spread"
    )

    is_above_margin = col("sites") > min_sites + margin
    borderline = join_lookup(
        lines_with_site, estimates.where(~is_above_margin).select("line"), ["line"]
    )
    exact_counts = borderline.groupBy("line").agg(count_distinct("site").alias("sites"))
    confirmed = exact_counts.where(col("sites") >= min_sites).withColumn(
        "is_exact", lit(True)
    )
    return confirmed.unionByName(
        estimates.where(is_above_margin).withColumn("is_exact", lit(False))
    )


def remove_boilerplate(
    docs: DataFrame,
    site_column: str = "source",
    min_sites: int = 5,
    precision: int = 12,
) -> DataFrame:
    """Remove boilerplate lines from each row's ``text`` and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds, may have any length, and are compared by 64-bit hash after
    trimming. Blank lines are always kept. Documents with a null site do not contribute to site
    counts but are still cleaned. Null and empty texts have no lines and are left unchanged; a text
    containing only boilerplate becomes empty. Duplicate rows and rows with a null ID are cleaned
    like any other. Empty input produces empty output.
    """
    lines = materialize(explode_line_hashes(docs, site_column), "lines")
    boilerplate = materialize(
        find_boilerplate(lines, min_sites, precision), "boilerplate"
    )
    removals = join_lookup(lines, boilerplate.select("line"), ["line"]).groupBy("key")
    removals = materialize(
        removals.agg(collect_set("place").alias("value")), "line-cuts"
    )

    removals_col = unique_column_name(docs, "cut")
    lines_col = unique_column_name(docs, "parts")
    retained_indices = array_except(sequence(lit(0), size(lines_col) - 1), removals_col)
    clean_text = array_join(
        transform(retained_indices, lambda i: col(lines_col)[i]), "\n"
    )
    output_columns = {
        "text": when(col(removals_col).isNull(), col("text")).otherwise(clean_text),
        "n_lines": when(col("text") != "", size(lines_col)).otherwise(0).cast("bigint"),
        "n_removed": zeroifnull(array_size(removals_col)).cast("bigint"),
    }
    return (
        attach_decisions(docs, removals, removals_col)
        .withColumn(lines_col, _split_lines())
        .withColumns(output_columns)
        .drop(removals_col, lines_col)
    )
