"""Exact time arithmetic that does not depend on the session's time zone.

Durations are whole microseconds. A *tick* is an instant as microseconds since the year 1, so it is
never negative and whole-number division rounds it down to the second or minute of the clock.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from laplake.functions.columns import ColumnOrName, as_column, div

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
# The tick at the start of 1970.
UNIX_EPOCH = 62_135_596_800 * SECOND

_TICK_ORIGIN_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MICROSECOND_SQL = "INTERVAL '0.000001' SECOND"


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Microseconds from ``start`` to ``end``; negative if ``end`` comes first."""
    return div(as_column(end) - as_column(start), expr(_MICROSECOND_SQL))


def to_tick(timestamp: ColumnOrName) -> Column:
    """The tick of a timestamp."""
    return micros_between(expr(_TICK_ORIGIN_SQL), timestamp)


def from_tick(tick: ColumnOrName) -> Column:
    """The timestamp of a tick."""
    return expr(_TICK_ORIGIN_SQL) + expr(_MICROSECOND_SQL) * as_column(tick)
