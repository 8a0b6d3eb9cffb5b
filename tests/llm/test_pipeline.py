import pytest

import corpus_pipeline
from laplake.llm import queries
from laplake.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_edge_case_corpus,
    random_text,
    write_corpus,
)
from tests.support import parametrize_queries, values


def run_stages(spark, docs, source):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, source), name)
        )
    assert all(result.columns == docs.columns for result in results[:-1])
    return results


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = {doc_id: random_text(doc_id, 120) for doc_id in range(300)}
    # Use nonsense words as placeholders for toxic language.
    texts |= {doc_id: f"{texts[doc_id]} zork wuzzle quux" for doc_id in range(40)}
    texts |= {300: texts[100], 301: f"{texts[101]} postscript", 302: texts[0]}
    rows = [(doc_id, text, f"site{doc_id % 4}") for doc_id, text in texts.items()]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(0, 300, 2)]
    source = write_corpus(tmp_path, rows, labels, [(1, texts[200][100:300])])

    *stage_dfs, sharded_df = run_stages(
        spark, queries.read_table(spark, source), source
    )
    non_toxic_ids, deduplicated_ids, clean_ids, mixed_ids = (
        [row[0] for row in values(df, "doc_id")] for df in stage_dfs
    )
    assert non_toxic_ids == list(range(40, 302))
    assert deduplicated_ids == list(range(40, 300))
    assert clean_ids == [doc_id for doc_id in deduplicated_ids if doc_id != 200]
    assert set(mixed_ids) <= set(clean_ids) and len(mixed_ids) == pytest.approx(
        1.5 * len(clean_ids), abs=2
    )
    assert [row[0] for row in values(sharded_df, "doc_id")] == mixed_ids
    assert values(corpus_pipeline.run(spark, source), "*") == values(sharded_df, "*")


def test_every_stage_handles_edge_case_rows(cluster_spark, tmp_path):
    labels = [
        (None, 1),
        (1, None),
        (7, 1),
        (7, 1),
        (7, 0),
        (4, 0),
        (5, 0),
        (6, 0),
        (99, 1),
    ]
    source = write_corpus(
        tmp_path, EDGE_CASE_ROWS, labels, [(None, None), (1, ""), (2, "one")]
    )
    assert_extra_columns_preserved(
        run_stages(cluster_spark, make_edge_case_corpus(cluster_spark), source)[-1]
    )


def test_filters_keep_all_rows_without_labels_or_benchmark_items(spark, tmp_path):
    source = write_corpus(tmp_path, EDGE_CASE_ROWS)
    docs = queries.read_table(spark, source)
    for stage in (corpus_pipeline.without_toxic, corpus_pipeline.without_benchmark):
        assert values(stage(spark, docs, source), "*") == values(docs, "*")


@parametrize_queries(
    queries.document_languages,
    queries.exact_copies,
    queries.shard_layout,
    queries.near_copy_components,
    queries.texts_without_boilerplate,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.source_mix,
    queries.repeated_passages,
    queries.benchmark_overlap,
    corpus_pipeline.run,
)
def test_returns_no_rows_for_empty_tables(query, spark, tmp_path):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []
