"""Helpers for building small corpora and checking corpus queries against their reference SQL.

All texts in these tests are synthetic.
"""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from laplake.statements import load_sql
from tests.support import assert_same_rows, get_physical_plan

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "source": pa.string(),
    "lang": pa.string(),
}

# Names that collide with the operators' temporary columns or need quoting.
CLASHING_COLUMNS = (
    "key _key _KEY_ value row digest _likely _found _earlier _pick _page _bits _cut _kept _survives"
    " count line site stratum turn version a.b a`b"
).split()


def random_text(seed, num_words, alphabet="abcdefghijklmnop"):
    """Generate a reproducible string of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


# Nulls in every column, empty, blank and very long texts, duplicate rows, and IDs with two texts.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "a", "en"),
    (3, " \t\r\n\x0b\x0c", "a", None),
    (4, "one", None, "en"),
    (5, random_text(1, 60), "b", "en"),
    (5, random_text(1, 60), "b", "en"),
    (6, random_text(1, 60), "c", "en"),
    (7, random_text(2, 40), "c", "de"),
    (7, random_text(3, 40), "d", "de"),
    (None, random_text(1, 60), "d", "en"),
    (None, None, None, None),
    (-8, random_text(4, 150_000), "é", "en"),
    (9, "x" * 20_000, "a", "de"),
    (2**62, "Ünï\x00code \U0001f600\xa0  " * 30, "Z", "de"),
]


def table(rows, columns=COLUMNS):
    """Build an Arrow table from tuples, filling omitted trailing values with nulls."""
    records = [dict(zip(columns, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(columns))


def make_corpus(spark, rows, num_partitions=3):
    return spark.createDataFrame(table(rows)).repartition(num_partitions)


def make_edge_case_corpus(spark):
    """Build the edge-case corpus, adding colliding column names and a non-comparable map column."""
    extra_cols = {name: lit(name) for name in CLASHING_COLUMNS}
    return make_corpus(spark, EDGE_CASE_ROWS).withColumns(
        {**extra_cols, "tags": create_map(lit("k"), "source")}
    )


def write_corpus(directory, rows, labels=(), benchmark=()):
    """Write the corpus tables as Parquet and return the source directory path.

    Labels are ``(doc_id, toxic)`` tuples and benchmark items are ``(item_id, text)`` tuples.
    """
    tables = {
        "documents": table(rows),
        "labels": table(labels, {"doc_id": pa.int64(), "toxic": pa.int32()}),
        "benchmark": table(benchmark, {"item_id": pa.int64(), "text": pa.string()}),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, directory / f"{name}.parquet")
    return str(directory)


def stored(source, table_name="documents"):
    return pq.read_table(f"{source}/{table_name}.parquet").to_pandas()


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_extra_columns_preserved(result):
    rows = result.drop("text").collect()
    assert rows
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    assert all(row.tags == {"k": row.source} for row in rows)


def assert_matches_sql(query, spark, source):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
        expected = connection.sql(load_sql(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, source), expected)


def assert_native_plan(df):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
