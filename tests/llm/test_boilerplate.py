from laplake.llm import queries
from laplake.llm.boilerplate import find_boilerplate, remove_boilerplate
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


def test_texts_without_boilerplate_matches_sql(cluster_spark, sample_source):
    assert_matches_sql(queries.texts_without_boilerplate, cluster_spark, sample_source)


def test_removes_lines_by_distinct_site_count_not_frequency(cluster_spark):
    rows = [
        (1, "menu\nours\n\nours\n menu\r\n", "a"),
        (2, "ours\nmenu\n\npair", "a"),
        (3, "pair\n\nmenu", "b"),
        (4, "menu", "c"),
        (5, "pair\nmenu\n", None),
    ]
    cleaned = remove_boilerplate(make_corpus(cluster_spark, rows), min_sites=3)
    assert_native_plan(cleaned)
    assert values(cleaned, "doc_id", "text", "n_lines", "n_removed") == [
        (1, "ours\n\nours\n", 6, 2),
        (2, "ours\n\npair", 4, 1),
        (3, "pair\n", 3, 1),
        (4, "", 1, 1),
        (5, "pair\n", 3, 1),
    ]


def test_result_is_exact_near_threshold_with_low_precision_sketches(cluster_spark):
    site_counts = [3, *range(390, 410), 5_000]
    lines = cluster_spark.createDataFrame(
        [(count,) for count in site_counts], "line bigint"
    )
    lines = lines.selectExpr("line", "explode(sequence(1, 2 * line)) AS n")
    lines = lines.selectExpr("line", "concat(line, '-', n % line) AS site").repartition(
        5
    )
    actual = values(
        find_boilerplate(lines, min_sites=400, precision=6), "line", "is_exact"
    )
    assert actual == [*((count, True) for count in range(400, 410)), (5_000, False)]


def test_handles_edge_case_rows(cluster_spark):
    cleaned = remove_boilerplate(make_edge_case_corpus(cluster_spark), min_sites=3)
    expected = [
        (row[0], "" if row[1] == random_text(1, 60) else row[1])
        for row in EDGE_CASE_ROWS
    ]
    assert values(cleaned, "doc_id", "text") == sort_rows(expected)
    assert_extra_columns_preserved(cleaned)
