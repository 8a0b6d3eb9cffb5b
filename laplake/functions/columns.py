"""General-purpose column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import avg, call_function, col, count, explode, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero and exact for any ``bigint``."""
    return call_function("div", as_column(value), lit(divisor))


def explode_literals(values: Iterable) -> Column:
    """Explode a small collection of literals into one row per value."""
    return explode(lit(list(values)))


def share(condition: ColumnOrName) -> Column:
    """Return the fraction of rows in a group where ``condition`` is true, ignoring nulls."""
    return avg(as_column(condition).cast("int"))


def count_if(condition: ColumnOrName) -> Column:
    """Count the rows in a group where ``condition`` is true."""
    return count(when(as_column(condition), 1))


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")
