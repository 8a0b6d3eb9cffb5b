"""Five-stage pipeline that turns a raw corpus into training shards.

``sf_dir`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage reads
the full output of the previous stage, and its result is materialized before the next one starts.

Every stage processes long texts without truncation, returns no rows for empty input, and passes
extra columns through unchanged regardless of name. The only exceptions are ``shard`` and ``slot``,
which the final stage overwrites.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from laplake.llm.contamination import decontaminate
from laplake.llm.jaccard import drop_near_duplicates
from laplake.llm.mixing import apply_mix
from laplake.llm.queries import (
    NUM_SHARDS,
    TOXICITY_THRESHOLD,
    train_toxicity_model,
    plan_standard_mix,
    read_table,
)
from laplake.llm.sharding import assign_shards
from laplake.llm.toxicity import drop_toxic
from laplake.storage.scratch import materialize_and_clean_up


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the confirmed toxic documents.

    Null and empty texts get the model's lowest score, and duplicate rows are kept or dropped
    together. If there are no confirmed toxic labels, nothing is dropped.
    """
    return drop_toxic(
        docs,
        train_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
        TOXICITY_THRESHOLD,
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard >= 0.8 on 5-word shingles).

    Texts with no words and rows with a null id are never grouped. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Shorter items must match in full. Null and empty texts are kept, and nothing is dropped if the
    benchmark is empty.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to meet each source's target. Upsampled copies keep their original id.

    Null is treated as its own source. Texts with no words count towards no target and are dropped.
    """
    return apply_mix(docs, plan_standard_mix(docs))


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including duplicates."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("jaccard_join", without_near_copies),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order and return the resulting documents."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs
