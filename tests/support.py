"""Helpers for building small test feeds and checking query results against reference SQL."""

import io
import math
import re
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from laplake.datasets import samples
from laplake.operators import sizing
from laplake.sources.schemas import FEEDS, required_columns, table_name
from laplake.statements import load_sql
from laplake.storage.loads import LoadTable

# Shortly before midnight, aligned to the start of a two-minute time slice.
BASE_TIME = datetime(2023, 5, 13, 23, 58)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_COLUMN_DEFAULTS = {
    "session_ref": 1,
    "series_id": 1,
    "year": 2023,
    "season": 2023,
    "round_number": 1,
    "session_type": "R",
    "is_loaded": True,
    "driver_number": "1",
    "driver_order": 0,
    "lap_number": 1,
    "ts": BASE_TIME,
    "received_at": BASE_TIME,
}


def at(seconds):
    return None if seconds is None else BASE_TIME + timedelta(seconds=seconds)


def make_feed_table(feed, rows):
    """Build an Arrow table for a feed from dicts.

    Missing ``seq`` and ``request_id`` values default to the row index. Other missing values use
    the column default, or null if there is none.
    """
    columns = [column.split() for column in required_columns(feed).split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [
        {**_COLUMN_DEFAULTS, "seq": n, "request_id": n, **row}
        for n, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(records, schema)


def make_feed_df(spark, feed, rows):
    return spark.createDataFrame(make_feed_table(feed, rows), required_columns(feed))


def append_feed_file(folder, feed, rows):
    """Append rows to a feed as a new Parquet file."""
    feed_dir = Path(folder) / f"{table_name(feed)}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_feed_table(feed, rows),
        feed_dir / f"{len(list(feed_dir.iterdir())):03d}.parquet",
    )


def write_feeds(folder, **rows):
    """Write the given rows to a source folder and return its path. Unspecified feeds are empty."""
    for feed in FEEDS:
        append_feed_file(folder, feed, rows.get(feed, []))
    return str(folder)


def run_sql(source, sql):
    with duckdb.connect() as connection:
        for feed in FEEDS:
            path = Path(source) / f"{table_name(feed)}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name(feed)} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_named_query(source, name):
    """Run the SQL statement ``name`` and return its rows as dicts."""
    return run_sql(source, load_sql(name)).to_pylist()


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples, with nulls first."""
    return sorted(map(tuple, df.select(*columns).collect()), key=_nulls_first)


def get_physical_plan(df):
    """Return the physical plan as text. This is the final plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def never_listed_by_spark(text):
    """Fail if a path containing ``text`` is passed to Spark's reader.

    The reader collects the entire file listing in a single process.
    """

    def guard(read_method):
        def wrapper(reader, *args, **kwargs):
            assert text not in str(args)
            return read_method(reader, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("load", "parquet"):
            patch.setattr(DataFrameReader, name, guard(getattr(DataFrameReader, name)))
        yield


@contextmanager
def stored_in_two_passes():
    """Simulate feeds too large for one 8-partition shuffle and assert they take two such passes."""
    original_stage = LoadTable.stage
    partition_counts = []

    def stage_spy(table, rows, *args, **kwargs):
        if rows is not None and table.folder.endswith("/telemetry"):
            partition_counts.append(
                re.findall(
                    r"Exchange shufflepartitionid.*, (\d+)\)", get_physical_plan(rows)
                )
            )
        return original_stage(table, rows, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sizing, "input_bytes", lambda rows: 32 * sizing.BYTES_PER_TASK)
        patch.setattr(sizing, "_UNSORTED_PARTITIONS", 8)
        patch.setattr(samples, "_MIN_LAPS_PER_TASK", 1)
        patch.setattr(LoadTable, "stage", stage_spy)
        yield
    # Each pass has two shuffles: one for samples and one for laps.
    assert ["8"] * 4 in partition_counts


def get_parquet_writers(paths):
    """Return the names of the libraries that wrote the given Parquet files."""
    return {pq.read_metadata(path).created_by.split()[0] for path in paths}


def _nulls_first(row):
    return [(value is not None, value) for value in row]


def _sorted_rows(table):
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    columns = non_float_columns + [
        name for name in table.column_names if name not in non_float_columns
    ]
    return sorted(
        zip(*[table[name].to_pylist() for name in columns], strict=True),
        key=_nulls_first,
    )


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, expected):
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert actual_field.type == expected_field.type or pa.types.is_list(
            actual_field.type
        ), actual_field.name
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_as_stated(query, spark, source):
    """Assert that a query's result is non-empty and matches the reference SQL of the same name."""
    expected = run_sql(source, load_sql(query.__name__))
    assert expected.num_rows > 0
    assert_same_rows(query(spark, source), expected)


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)
