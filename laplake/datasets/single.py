"""Interactive access to a single season or session."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from laplake.datasets.builders import build_dataset
from laplake.functions.text import is_car_number
from laplake.keys import SCHEDULE
from laplake.operators.frames import single_row_frame, with_constants
from laplake.plans.resolve import closest_events, resolve_by_name, resolve_sessions
from laplake.sources.feeds import Feeds
from laplake.sources.views import ready_sessions


@dataclass(frozen=True)
class Session:
    """A session whose data is loaded in the source."""

    feeds: Feeds
    session_ref: int

    def table(self, dataset: str) -> DataFrame:
        """Return this session's rows for a dataset, exactly as they would be stored."""
        session_df = self.feeds.sessions.where(col("session_ref") == self.session_ref)
        return build_dataset(self.feeds, dataset, ready_sessions(session_df))

    def laps_of(self, driver: str | int) -> DataFrame:
        """Return the laps of one driver, identified by car number or three-letter code."""
        driver_id = lit(str(driver))
        id_column = when(is_car_number(driver_id), col("driver_number"))
        return self.table("laps").where(
            id_column.otherwise(col("driver_code")) == driver_id
        )


def open_session(
    feeds: Feeds, series_id: int, year: int, event: int | str, session_type: str
) -> Session:
    """Find a session by round number or event name. Raise ``LookupError`` if it is unavailable."""
    request = single_row_frame(
        feeds.spark, series_id=series_id, year=year, session_type=session_type
    )
    if isinstance(event, str):
        request = with_constants(request, event_name=event)
        resolved = resolve_by_name(request, feeds.schedule, feeds.sessions).first()
    else:
        resolved = resolve_sessions(
            with_constants(request, round_number=event), feeds.sessions
        ).first()
    if resolved.round_number is None:
        closest_name = closest_events(request, feeds.schedule).first().matched_name
        hint = f"; did you mean {closest_name!r}?" if closest_name else ""
        raise LookupError(f"Event not found: {year} {event}{hint}")
    if not resolved.is_loaded:
        reason = "not found" if resolved.session_ref is None else "not loaded"
        raise LookupError(f"Session {reason}: {year} {event} {session_type}")
    return Session(feeds, resolved.session_ref)


def get_season_schedule(feeds: Feeds, series_id: int, year: int) -> DataFrame:
    """Return the events of one season, exactly as they would be stored."""
    return build_dataset(
        feeds, SCHEDULE, single_row_frame(feeds.spark, series_id=series_id, year=year)
    )
