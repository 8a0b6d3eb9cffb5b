"""Session IDs and artifact names. An artifact is the unit in which data is stored and replaced."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string

from laplake.functions.columns import ColumnOrName

# The naming convention: 202301FP1_laps.parquet for a session, 2023_schedule.parquet for a season.
SESSION_ID_FORMAT = "%04d%02d%s"
SESSION_ARTIFACT_FORMAT = "%s_%s.parquet"
SCHEDULE_ARTIFACT_FORMAT = "%04d_schedule.parquet"


def session_id() -> Column:
    """Build an ID such as ``202301FP1`` from ``year``, ``round_number`` and ``session_type``."""
    return format_string(SESSION_ID_FORMAT, "year", "round_number", "session_type")


def session_artifact_name(dataset: ColumnOrName) -> Column:
    """Build the artifact name for a dataset of the row's session."""
    return format_string(SESSION_ARTIFACT_FORMAT, session_id(), dataset)


def schedule_artifact_name() -> Column:
    """Build the schedule artifact name for the row's ``year``."""
    return format_string(SCHEDULE_ARTIFACT_FORMAT, "year")
