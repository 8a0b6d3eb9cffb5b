import re

from pyspark.sql.functions import lit

from laplake.llm import copies, queries
from laplake.llm.copies import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    assert_extra_columns_preserved,
    assert_native_plan,
    make_corpus,
    sort_rows,
    make_edge_case_corpus,
    random_text,
)
from tests.support import values


def brute_force(rows):
    normalized_rows = [
        (row[0], re.sub(r"[ \t-\r]+", " ", row[1] or "")) for row in rows
    ]
    for doc_id, text in normalized_rows:
        group = [
            other_id for other_id, other_text in normalized_rows if other_text == text
        ]
        keep_id = min(
            (other_id for other_id in group if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id


def found(docs):
    return values(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    )


def test_exact_copies_matches_sql(cluster_spark, sample_source):
    assert_matches_sql(queries.exact_copies, cluster_spark, sample_source)


def test_distinguishes_texts_at_each_refinement_step(cluster_spark):
    prefix = random_text(0, 50)
    texts = [
        f"{prefix} a",
        f"{prefix} b",
        f"{prefix}\n\t a",
        f"a {prefix}",
        f"{prefix} a ",
    ]
    texts += ["a b", "a\tb", "a \nb", "a  b", "a\xa0b", "A b", " ", "\n\n"]
    rows = list(enumerate(texts))
    assert found(make_corpus(cluster_spark, rows)) == list(brute_force(rows))


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    def materialize_spy(df, label):
        materialized[label] = original_materialize(df, label)
        return materialized[label]

    materialized = {}
    original_materialize = copies.materialize
    monkeypatch.setattr(copies, "materialize", materialize_spy)
    rows = [
        (doc_id, f"{doc_id % 295:03d} {random_text(0, 30)}") for doc_id in range(300)
    ]
    assert_native_plan(find_exact_duplicates(make_corpus(spark, rows)))
    assert materialized["copy-digests"].where("digest IS NOT NULL").count() == 10


def test_handles_edge_case_rows(cluster_spark):
    docs = make_edge_case_corpus(cluster_spark).withColumn("kept", lit("replaced"))
    assert found(docs) == sort_rows(brute_force(EDGE_CASE_ROWS))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in values(deduplicated_df, "doc_id")] == [
        -8,
        1,
        3,
        4,
        5,
        7,
        7,
        9,
        2**62,
    ]
    assert_extra_columns_preserved(deduplicated_df)
