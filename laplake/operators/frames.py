"""Helpers for creating and unioning DataFrames and adding literal columns."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimiser prunes from any query plan."""
    return spark.createDataFrame([], schema).limit(0)


def single_row_frame(spark: SparkSession, **constants) -> DataFrame:
    """Create a single-row DataFrame from constants, for example to represent one request."""
    return with_constants(spark.range(1, numPartitions=1).drop("id"), **constants)


def with_constants(rows: DataFrame, **constants) -> DataFrame:
    """Add constants as literal columns, replacing existing columns with the same names."""
    return rows.withColumns({name: lit(value) for name, value in constants.items()})
