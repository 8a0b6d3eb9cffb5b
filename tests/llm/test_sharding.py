import zlib

import pandas as pd
from pyspark.sql.functions import lit

from laplake.llm import queries
from laplake.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_native_plan,
    make_corpus,
    sort_rows,
    make_edge_case_corpus,
    stored,
)
from tests.support import values

SOURCE_SIZES = {"hot": 1_001, "middling": 403, "small": 37, "single": 1, None: 95}
ROWS = [
    (doc_id, "", source)
    for doc_id, source in enumerate(
        name for name, size in SOURCE_SIZES.items() for _ in range(size)
    )
]


def assert_shards_balanced_and_contiguous(layout, num_shards):
    counts = layout.groupby("shard").size().reindex(range(num_shards), fill_value=0)
    assert counts.sum() == len(layout) and counts.max() - counts.min() <= 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in layout.groupby("shard").slot
    )


def test_shard_layout_contains_each_document_once(spark, sample_source):
    layout = queries.shard_layout(spark, sample_source).toPandas().sort_values("doc_id")
    texts = [text.encode() for text in stored(sample_source).sort_values("doc_id").text]
    assert layout["size"].tolist() == [len(text) + 1 for text in texts]
    assert layout.text_crc32.tolist() == list(map(zlib.crc32, texts))
    assert_shards_balanced_and_contiguous(layout, 8)


def test_every_slot_range_preserves_source_proportions(cluster_spark):
    sharded_df = assign_shards(make_corpus(cluster_spark, ROWS), 7)
    assert_native_plan(sharded_df)
    layout = sharded_df.toPandas().sort_values(["shard", "slot"])
    assert_shards_balanced_and_contiguous(layout, 7)
    for source, size in SOURCE_SIZES.items():
        source_mask = (
            layout.source.isna() if source is None else layout.source == source
        )
        assert (source_mask - size / len(ROWS)).cumsum().abs().max() < 2


def test_shard_order_depends_only_on_seed(spark, cluster_spark):
    def collect_layout(docs, seed):
        return values(assign_shards(docs, 4, seed=seed), "doc_id", "shard", "slot")

    baseline = collect_layout(make_corpus(spark, ROWS, 1), seed=1)
    assert baseline == collect_layout(make_corpus(cluster_spark, ROWS[::-1], 5), seed=1)
    assert baseline != collect_layout(make_corpus(spark, ROWS, 1), seed=2)


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(make_corpus(spark, ROWS), 2), f"{tmp_path}/shards")
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = pd.concat(
            map(pd.read_parquet, sorted(shard_dir.glob("part-*")))
        ).slot.tolist()
        assert slots == list(range(len(slots))) and len(slots) >= len(ROWS) // 2


def test_handles_edge_case_rows_with_more_shards_than_rows(cluster_spark):
    sharded_df = assign_shards(
        make_edge_case_corpus(cluster_spark).withColumn("slot", lit("replaced")), 20
    )
    assert values(sharded_df, "doc_id", "text", "source", "lang") == sort_rows(
        EDGE_CASE_ROWS
    )
    assert_shards_balanced_and_contiguous(
        sharded_df.select("shard", "slot").toPandas(), 20
    )
    assert_extra_columns_preserved(sharded_df)
