"""Text normalisation for event names, driver identifiers and race-control messages."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, trim

from laplake.functions.columns import ColumnOrName, as_column


def normalise_event_name(name: ColumnOrName) -> Column:
    """Trim and lowercase an event name, preserving accents and internal whitespace."""
    return lower(trim(name))


def normalise_message(message: ColumnOrName) -> Column:
    """Collapse whitespace and uppercase ASCII letters, leaving non-ASCII characters unchanged."""
    return translate(
        regexp_replace(message, r"\s+", " "), ascii_lowercase, ascii_uppercase
    )


def is_car_number(driver: ColumnOrName) -> Column:
    """Check whether a driver identifier is a car number (ASCII digits only) rather than a code."""
    return as_column(driver).rlike(r"\A[0-9]+\z")
