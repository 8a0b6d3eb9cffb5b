"""Entry points for ingesting seasons, weekends and sessions into a lake folder.

Each job takes a DataFrame of requests and returns one row per requested artifact, with one of
these statuses:

``skipped``     written by an earlier run, still in storage, and not forced
``not_found``   the session or season does not exist in the source
``not_loaded``  the session exists, but the source has not loaded its data
``no_data``     the drivers, telemetry or positions output was empty; existing rows are kept
``written``     written by this run, with ``row_count`` read back from storage

Artifacts that were not written are retried on the next run. Requests that cannot identify an
artifact are first quarantined, with a reason, in the folder's ``invalid_requests`` table. ``force``
overwrites existing artifacts: pass ``True`` for all of them, or a column condition to overwrite
only those of matching requests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit

from laplake.ingest.run import run_plan
from laplake.keys import (
    ALL_DATASETS,
    SCHEDULE,
    SEASON_KEY,
    SESSION_DATASETS,
    SESSION_KEY,
    WEEKEND_KEY,
)
from laplake.operators.frames import with_constants
from laplake.operators.windows import row_number, with_blockwise_windows
from laplake.plans.artifacts import (
    get_pending_artifacts,
    plan_backfill,
    plan_schedules,
    plan_sessions,
    skip_stored,
)
from laplake.plans.requests import split_requests, weekend_sessions
from laplake.sources.feeds import Feeds
from laplake.sources.views import ready_sessions
from laplake.storage.lake import ARTIFACT, WRITTEN, Lake

_REQUEST_TYPES = {
    "request_id": "bigint",
    "series_id": "bigint",
    "year": "int",
    "round_number": "int",
    "session_type": "string",
}


def backfill(
    feeds: Feeds,
    weekends: DataFrame,
    folder: str | Lake,
    force: bool | Column = False,
    in_parallel: bool = True,
) -> DataFrame:
    """Ingest the schedules and all sessions for the requested series, years and rounds."""
    lake = _open_lake(feeds, folder)
    plan = plan_backfill(
        _accept_valid_requests(weekends, WEEKEND_KEY, lake, force), feeds
    )
    return run_plan(feeds, lake, plan, ALL_DATASETS, in_parallel)


def preview_backfill(
    feeds: Feeds, weekends: DataFrame, folder: str | Lake, force: bool | Column = False
) -> DataFrame:
    """Dry-run :func:`backfill` and return the artifacts it would try to write."""
    plan = plan_backfill(validate_requests(weekends, WEEKEND_KEY, force)[0], feeds)
    stored_artifacts = _open_lake(feeds, folder).losses(seasons_of=plan)
    return get_pending_artifacts(skip_stored(plan, stored_artifacts)).select(
        *ARTIFACT, "dataset"
    )


def store_schedules(
    feeds: Feeds, seasons: DataFrame, folder: str | Lake, force: bool | Column = False
) -> DataFrame:
    """Ingest the schedules for seasons identified by ``series_id`` and ``year``."""
    lake = _open_lake(feeds, folder)
    plan = plan_schedules(
        _accept_valid_requests(seasons, SEASON_KEY, lake, force), feeds.schedule
    )
    return run_plan(feeds, lake, plan, [SCHEDULE])


def store_weekends(
    feeds: Feeds,
    weekends: DataFrame,
    folder: str | Lake,
    force: bool | Column = False,
    datasets: Sequence[str] = SESSION_DATASETS,
) -> DataFrame:
    """Try to ingest all eight session types for weekends identified by season and ``round_number``."""
    lake = _open_lake(feeds, folder)
    sessions = weekend_sessions(
        _accept_valid_requests(weekends, WEEKEND_KEY, lake, force)
    )
    return run_plan(
        feeds, lake, plan_sessions(sessions, feeds.sessions, datasets), datasets
    )


def store_sessions(
    feeds: Feeds,
    sessions: DataFrame,
    folder: str | Lake,
    force: bool | Column = False,
    datasets: Sequence[str] = SESSION_DATASETS,
) -> DataFrame:
    """Ingest sessions identified by season, ``round_number`` and ``session_type``."""
    lake = _open_lake(feeds, folder)
    sessions = _accept_valid_requests(sessions, SESSION_KEY, lake, force)
    return run_plan(
        feeds, lake, plan_sessions(sessions, feeds.sessions, datasets), datasets
    )


def store_catalogue(
    feeds: Feeds,
    folder: str | Lake,
    force: bool = False,
    datasets: Sequence[str] = SESSION_DATASETS,
) -> DataFrame:
    """Ingest every ready session in the catalogue, without explicit requests."""
    sessions = with_constants(
        ready_sessions(feeds.sessions).select(*SESSION_KEY), is_forced=force
    )
    plan = plan_sessions(sessions, feeds.sessions, datasets)
    return run_plan(feeds, _open_lake(feeds, folder), plan, datasets)


def report_written(outcomes: DataFrame) -> DataFrame:
    """Return the artifacts a run wrote, sorted by name and numbered from 1 within each series."""
    written = outcomes.where(col("status") == WRITTEN)
    numbered = with_blockwise_windows(
        written,
        ["series_id"],
        ["artifact"],
        block=col("year"),
        report_order=row_number(),
    )
    return numbered.select(*ARTIFACT, "row_count", "report_order").orderBy(*ARTIFACT)


def _open_lake(feeds: Feeds, folder: str | Lake) -> Lake:
    return folder if isinstance(folder, Lake) else Lake(feeds.spark, folder)


def validate_requests(
    requests: DataFrame, keys: list[str], force: bool | Column
) -> tuple[DataFrame, DataFrame]:
    """Return valid requests, deduplicated by key with an ``is_forced`` flag, and invalid requests."""
    columns = ["request_id", *keys] if "request_id" in requests.columns else keys
    typed_requests = requests.select(
        *[col(name).try_cast(_REQUEST_TYPES[name]).alias(name) for name in columns],
        lit(force).eqNullSafe(True).alias("is_forced"),
    )
    valid, invalid = split_requests(typed_requests)
    return valid.groupBy(*keys).agg(bool_or("is_forced").alias("is_forced")), invalid


def _accept_valid_requests(
    requests: DataFrame, keys: list[str], lake: Lake, force: bool | Column
) -> DataFrame:
    valid, invalid = validate_requests(requests, keys, force)
    lake.invalid_requests.add(invalid)
    return valid
