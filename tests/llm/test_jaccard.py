import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from laplake.llm import jaccard, queries
from laplake.llm.jaccard import TokenGroupMatrix, drop_near_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    assert_extra_columns_preserved,
    make_corpus,
    sort_rows,
    make_edge_case_corpus,
    random_text,
)
from tests.support import values


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width]) for n in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_links(rows, width, threshold):
    shingle_sets = [
        (row[0], shingles(row[1], width)) for row in rows if row[0] is not None
    ]
    return {
        (min(a, b), max(a, b)): len(set_a & set_b) / len(set_a | set_b)
        for (a, set_a), (b, set_b) in combinations(shingle_sets, 2)
        if set_a and len(set_a & set_b) >= Fraction(str(threshold)) * len(set_a | set_b)
    }


def brute_force(rows, width, threshold):
    component_ids = {row[0]: row[0] for row in rows}
    for a, b in brute_force_links(rows, width, threshold):
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = {
            doc_id: low if label == high else label
            for doc_id, label in component_ids.items()
        }
    return sort_rows(
        (row[0], len(shingles(row[1], width)), component_ids[row[0]]) for row in rows
    )


def components(matrix):
    return values(matrix.components(), "doc_id", "n_shingles", "component_id")


def make_near_duplicates(seed, count):
    """Generate texts, mostly small edits of earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    vocabulary = random_text(seed, 200).split()
    texts = []
    sizes = [1, 2, 4, 12, 30, 60, 60, 90, 90, 150] * 3
    for _ in range(count):
        words = (
            rng.choices(vocabulary, k=sizes.pop()) if sizes else list(rng.choice(texts))
        )
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
        texts.append(words)
    return list(
        zip(rng.sample(range(-500, 500), count), map(" ".join, texts), strict=True)
    )


def test_near_copy_components_matches_sql(spark, sample_source):
    assert_matches_sql(queries.near_copy_components, spark, sample_source)


@pytest.mark.parametrize(
    "width, threshold, group_size", [(3, 0.9, 256), (5, 0.8, 3), (1, 0.75, 8)]
)
def test_pairs_near_threshold_match_brute_force(
    cluster_spark, width, threshold, group_size
):
    rows = make_near_duplicates(width, 600)
    matrix = TokenGroupMatrix(
        make_corpus(cluster_spark, rows), width, threshold, group_size, 10
    )
    assert components(matrix) == brute_force(rows, width, threshold)
    canonical_ids = {canonical_id for _, canonical_id in matrix.membership().collect()}
    expected = brute_force_links(
        [row for row in rows if row[0] in canonical_ids], width, threshold
    )
    assert len(expected) > 50
    assert {
        (a, b): similarity for a, b, similarity in matrix.pairs().collect()
    } == expected


def test_link_counts_include_exact_duplicates_and_match_brute_force(spark):
    rows = make_near_duplicates(7, 300)
    rows += [(1_000 + n, rows[-1][1]) for n in range(20)]
    rows += [(2_000, None), (2_001, ""), (None, "a")]
    degrees = Counter(
        doc_id for edge in brute_force_links(rows, 3, 0.8) for doc_id in edge
    )
    counts_df = TokenGroupMatrix(
        make_corpus(spark, rows), 3, 0.8, group_size=8
    ).link_counts()
    assert dict(counts_df.collect()) == {doc_id: degrees[doc_id] for doc_id, _ in rows}


def test_large_cluster_is_connected_without_comparing_all_group_pairs(
    spark, monkeypatch
):
    search_inputs = []
    original_search = jaccard._search
    monkeypatch.setattr(
        jaccard,
        "_search",
        lambda df, *args: search_inputs.append(df) or original_search(df, *args),
    )
    words = random_text(0, 200).split()
    rows = [
        (n, " ".join([*words[: n % 200], str(n), *words[n % 200 + 1 :]]))
        for n in range(1_500)
    ]
    actual = components(
        TokenGroupMatrix(make_corpus(spark, rows), 3, 0.9, group_size=6)
    )
    assert {component_id for _, _, component_id in actual} == {0}
    assert sum(df.count() for df in search_inputs) < 3 * 1_500 / 6


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_corpus(spark)
    assert components(TokenGroupMatrix(docs)) == brute_force(EDGE_CASE_ROWS, 5, 0.8)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == sort_rows(
        {row[:2] for row in EDGE_CASE_ROWS if row[0] != 6}
    )
    assert_extra_columns_preserved(deduplicated_df)
