"""Time series operators that never need all samples of a car or session in one task.

Time is bucketed into two-minute slices, which are assigned round-robin to a fixed number of
*slots*. Data is partitioned by car and slot, so even a very long run is spread over thousands of
groups, and deduplication, neighbour lookups and the join to laps share one shuffle. Since slots
wrap around, an open-ended or implausibly long span is replicated to each slot at most once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)

from laplake.functions.clock import MINUTE, to_tick
from laplake.functions.columns import div
from laplake.keys import CAR
from laplake.operators.frames import union_by_name, with_constants
from laplake.operators.latest import get_latest_records
from laplake.operators.repeats import has_hot_duplicates

SLICE = 2 * MINUTE
NUM_SLOTS = 2048
# Sentinel end tick for open-ended spans.
UNBOUNDED_TICK = 2**62


def _slot(tick: Column) -> Column:
    return div(tick, SLICE) % NUM_SLOTS


def _replicate_to_slots(
    rows: DataFrame, first_tick: Column, last_tick: Column
) -> DataFrame:
    first_slice = div(first_tick, SLICE)
    last_slice = least(div(last_tick, SLICE), first_slice + (NUM_SLOTS - 1))
    replicated = rows.withColumn("slot", explode(sequence(first_slice, last_slice)))
    return replicated.withColumn("slot", col("slot") % NUM_SLOTS)


def assign_time_slots(samples: DataFrame, margin: int = 0) -> DataFrame:
    """Add ``tick`` and ``slot`` columns derived from ``ts``.

    With a ``margin``, rows near a slice boundary are also replicated to the adjacent slot, so that
    :func:`car_slot_window` includes all of a row's neighbours within that many microseconds. Filter
    out the replicas afterwards with :func:`is_original`.
    """
    tick = col("tick")
    # Neither column is ever null. Making them non-nullable stops a join from recomputing them
    # just for its null checks.
    samples = samples.withColumn("tick", coalesce(to_tick("ts"), lit(0)))
    if margin:
        return _replicate_to_slots(samples, tick - margin, tick + margin)
    return samples.withColumn("slot", coalesce(_slot(tick), lit(0)))


def is_original() -> Column:
    """Return a predicate that is true for rows in their own slot and false for margin replicas."""
    return col("slot") == _slot(col("tick"))


def car_slot_window(*tie_breakers: str) -> WindowSpec:
    """Return a window partitioned by car and slot, ordered by ``tick`` and ``tie_breakers``."""
    return Window.partitionBy(*CAR, "slot").orderBy("tick", *tie_breakers)


def _select_sample_columns(feed: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Select the required columns, deduplicating early if a stuck source or clock causes skew."""
    sample_key = [*CAR, "ts"]
    if has_hot_duplicates(feed, sample_key):
        return get_latest_records(feed, sample_key, ["seq", *channels])
    return feed.select(*sample_key, "seq", *channels)


def _deduplicate_samples(samples: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the row with the highest ``seq`` per car, ``tick`` and ``extra_keys``."""
    window = car_slot_window(*extra_keys, "seq")
    superseded = lead("tick").over(window).eqNullSafe(col("tick"))
    for column in extra_keys:
        superseded &= lead(column).over(window).eqNullSafe(col(column))
    flagged = samples.withColumn("superseded", superseded)
    return flagged.where(~col("superseded")).drop("superseded", "seq")


def latest_samples(
    feed: DataFrame, channels: Sequence[str], margin: int = 0
) -> DataFrame:
    """Apply :func:`assign_time_slots` and keep the highest-``seq`` sample per car and timestamp."""
    return _deduplicate_samples(
        assign_time_slots(_select_sample_columns(feed, channels), margin)
    )


def interleave(*feeds: tuple[DataFrame, Sequence[str]], margin: int) -> DataFrame:
    """Union the :func:`latest_samples` of several ``(feed, channels)`` pairs in a single shuffle.

    The ``feed`` column is the 0-based feed index; order by it to break ties on timestamp.
    """
    samples = union_by_name(
        with_constants(_select_sample_columns(feed, channels), feed=index)
        for index, (feed, channels) in enumerate(feeds)
    )
    return _deduplicate_samples(assign_time_slots(samples, margin), "feed")


def join_spans(
    samples: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    closed: str,
    how: str = "inner",
    tasks: int | None = None,
    compared: Sequence[str] = ("tick", "start_tick", "end_tick"),
) -> DataFrame:
    """Range join samples to the spans that contain them and have the same ``keys``.

    Samples must have slots from :func:`assign_time_slots`. Spans run from ``start_tick`` to
    ``end_tick`` and may overlap; a span with a null bound matches nothing. ``closed`` is ``"both"``
    for an inclusive end and ``"left"`` for an exclusive one. Each sample is compared only with the
    few spans that overlap its slot. ``tasks`` sets the number of partitions. ``compared`` can name
    the source timestamps of the three tick columns, so the ticks don't have to be shuffled.
    """
    if closed not in ("both", "left"):
        raise ValueError(f"closed must be 'both' or 'left', not {closed!r}")
    first = col("start_tick")
    last = col("end_tick")
    tick, start, end = map(col, compared)
    key_aliases = {key: f"_span_{key}" for key in [*keys, "slot"]}
    spans = _replicate_to_slots(
        spans.where(first <= last), first, last
    ).withColumnsRenamed(key_aliases)
    if tasks:
        samples = samples.repartition(tasks, *key_aliases)
        spans = spans.repartition(tasks, *key_aliases.values())
    conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    conditions += [start <= tick, tick <= end if closed == "both" else tick < end]
    return samples.join(spans, conditions, how).drop(*key_aliases.values())


def assign_run_ids(spans: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add a ``run`` ID per key that increments whenever the gap between spans exceeds ``max_gap``."""
    window = Window.partitionBy(*keys).orderBy("start_tick")
    max_previous_end = F.max("end_tick").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "run", when(col("start_tick") - max_previous_end > max_gap, 1)
    )
    return flagged.withColumn("run", count("run").over(window))
