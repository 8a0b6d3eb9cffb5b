"""Build any of the nine tables by name."""

from pyspark.sql import DataFrame

from laplake.datasets.drivers import build_drivers
from laplake.datasets.logs import build_log
from laplake.datasets.samples import SAMPLE_FEEDS, build_samples
from laplake.datasets.schedule import build_schedule
from laplake.datasets.stamping import SESSION_ORDER
from laplake.keys import ALL_DATASETS, SCHEDULE, WEEKEND_KEY
from laplake.operators.sizing import max_shuffle_partitions, prune_scan
from laplake.sources.feeds import Feeds
from laplake.sources.views import ready_sessions

# These datasets are treated as unavailable when empty. For the others, an empty result is valid.
NON_EMPTY_DATASETS = ("drivers", *SAMPLE_FEEDS)


def build_dataset(
    feeds: Feeds,
    dataset: str,
    requested: DataFrame | None = None,
    spread_out: bool = False,
) -> DataFrame:
    """Build a table in storage order, with each artifact's rows contiguous.

    ``requested`` holds seasons for the schedule, or ready sessions with their ``session_ref`` and
    session metadata for other datasets. It defaults to all seasons or all ready sessions. Small
    tables are coalesced into few partitions; ``spread_out`` keeps the partition count high for
    writing one file per session.
    """
    if dataset not in ALL_DATASETS:
        raise ValueError(f"unknown dataset {dataset!r}")

    def read_feed(feed: str) -> DataFrame:
        return (
            feeds[feed]
            if requested is None
            else prune_scan(feeds[feed], requested, "session_ref")
        )

    def sort_for_storage(df: DataFrame, *sort_keys: str) -> DataFrame:
        if spread_out:
            return df.repartitionByRange(
                max_shuffle_partitions(df), *sort_keys
            ).sortWithinPartitions(*sort_keys)
        return df.orderBy(*sort_keys)

    if dataset == SCHEDULE:
        return sort_for_storage(
            build_schedule(feeds.schedule, requested), *WEEKEND_KEY, "event_date"
        )
    sessions = ready_sessions(feeds.sessions) if requested is None else requested
    if dataset in SAMPLE_FEEDS:
        return build_samples(
            read_feed(SAMPLE_FEEDS[dataset]),
            read_feed("laps"),
            read_feed("entrants"),
            sessions,
        )
    if dataset == "drivers":
        df = build_drivers(
            read_feed("entrants"), read_feed("driver_info"), sessions, feeds.attributes
        )
    else:
        df = build_log(read_feed(dataset), sessions)
    return sort_for_storage(df, *SESSION_ORDER, "row_index")
