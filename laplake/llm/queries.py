"""Predefined reports, each applying one operator to the whole corpus in a source directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, toxic) and ``benchmark`` (item_id, text). Reports return digests instead of texts, unless
the cleaned text is the intended output.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    xxhash64,
    zeroifnull,
)

from laplake.llm.boilerplate import remove_boilerplate
from laplake.llm.contamination import find_contamination
from laplake.llm.copies import find_exact_duplicates, normalise_whitespace
from laplake.llm.jaccard import find_near_duplicates
from laplake.llm.language import fit_languages, identify_languages
from laplake.llm.lattice import read_vocabulary
from laplake.llm.mixing import cycle_weights, plan_mix
from laplake.llm.passages import remove_duplicate_passages
from laplake.llm.quality import fit_quality, quality
from laplake.llm.rows import join_with_prefilter
from laplake.llm.sharding import assign_shards
from laplake.llm.toxicity import ToxicityModel, fit_toxicity, toxicity
from laplake.storage.scratch import materialize, short_lived_scratch

NUM_SHARDS = 8
TOXICITY_THRESHOLD = 0.7
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(
    spark: SparkSession, source_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a source directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a row is in the holdout set (a third of all ids). Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the rows outside the holdout set.

    Non-toxic labels are used only to estimate the class prior. If there are none, the prior is the
    fraction of the training corpus labelled toxic. Duplicate texts count once. Null labels and
    labels with no matching document are ignored, and conflicting labels resolve to toxic.
    """
    labels = labels.where(~is_held_out()).dropna(subset=["doc_id", "toxic"])
    train_docs = docs.where(~is_held_out()).select("doc_id", "text")
    key = col("doc_id").cast("bigint").alias("key")
    with short_lived_scratch(docs.sparkSession):
        doc_labels = materialize(
            labels.groupBy(key).agg(F.max("toxic").alias("toxic")), "labels"
        )
        toxic_docs = join_with_prefilter(
            train_docs.select(key, "*"), doc_labels.where("toxic = 1")
        )
        toxic_docs = materialize(toxic_docs, "toxic-texts")
        digests = train_docs.select(
            key, xxhash64(coalesce("text", lit(""))).alias("digest")
        )
        text_labels = (
            digests.join(doc_labels, "key")
            .groupBy("digest")
            .agg(F.max("toxic").alias("toxic"))
        )
        prior, num_labelled = text_labels.agg(
            zeroifnull(avg("toxic")), count("*")
        ).first()
        if prior == 1:
            prior = num_labelled / digests.select("digest").distinct().count()
        return fit_toxicity(toxic_docs, train_docs, prior)


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the word count, cycling source weights 3, 1, 2, with at most two copies per text."""
    return plan_mix(docs, cycle_weights(docs, (3, 1, 2)), share=1.5, max_copies=2)


def document_languages(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Predict each document's language using the vocabulary in ``tokenizers`` or ``$TOKENIZER_DIR``."""
    vocabulary = read_vocabulary(
        Path(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    docs = read_table(spark, source)
    model = fit_languages(docs.where(~is_held_out()), vocabulary)
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, after normalising whitespace."""
    digest = sha2(normalise_whitespace(col("text")), 256).alias("text_sha256")
    dedup_results = find_exact_duplicates(
        read_table(spark, source).select("doc_id", "text", digest)
    )
    return dedup_results.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def shard_layout(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a slot in one of eight equal-sized shards, stratified by source."""
    text = coalesce("text", lit(""))
    doc_metadata = read_table(spark, source).select(
        "doc_id",
        "source",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(materialize(doc_metadata, "outlines"), NUM_SHARDS).select(
        *("doc_id", "size", "text_crc32", lit("rows").alias("law"), "shard", "slot"),
        # Only key-based sharding can predict a row's assignment after a shard is added.
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def near_copy_components(spark: SparkSession, source: str) -> DataFrame:
    """Group documents into connected components at 90% Jaccard similarity of three-word shingles."""
    components = find_near_duplicates(read_table(spark, source), width=3, threshold=0.9)
    return components.select("doc_id", "n_shingles", "component_id")


def texts_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    cleaned = remove_boilerplate(
        read_table(spark, source).select("doc_id", "source", "text")
    )
    return cleaned.select("doc_id", "source", "n_lines", "n_removed", "text")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the probability that each document is high quality, using weak supervision."""
    docs = read_table(spark, source)
    scored = docs.select(
        "doc_id", quality(col("text"), fit_quality(docs)).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity and flag those at or above the rejection threshold."""
    docs = read_table(spark, source)
    score = toxicity(
        col("text"), train_toxicity_model(docs, read_table(spark, source, "labels"))
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix, and its source's target."""
    plan = plan_standard_mix(
        read_table(spark, source).select("doc_id", "source", "text")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report per-document removals when only the first occurrence of each 100-byte substring is kept."""
    cleaned = remove_duplicate_passages(
        read_table(spark, source).select("doc_id", "text"), length=100
    )
    n_bytes = zeroifnull(octet_length("text")).cast("bigint")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram shared with a benchmark item."""
    docs = read_table(spark, source).select("doc_id", "text")
    return find_contamination(docs, read_table(spark, source, "benchmark")).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
