"""Session status periods, yellow-flag periods and their overlap with laps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, zeroifnull

from laplake.functions.clock import micros_between, to_tick
from laplake.functions.columns import explode_literals
from laplake.keys import LAP_KEY
from laplake.operators.asof import with_log_windows, join_asof
from laplake.operators.frames import union_by_name
from laplake.operators.repeats import drop_hot_duplicates
from laplake.operators.windows import previous_non_null, row_number, running_sum
from laplake.sources.feeds import Feeds
from laplake.sources.views import current_laps
from laplake.storage.scratch import materialize

YELLOW_FLAGS = ("YELLOW", "DOUBLE YELLOW")

_SESSION_REF_KEY = ["session_ref"]
_PERIOD_KEY = ["session_ref", "period_number"]


def find_status_periods(status: DataFrame) -> DataFrame:
    """Collapse each session's consecutive events with the same status into periods.

    Each period ends when the next one starts. The last period is open-ended.
    """
    events = drop_hot_duplicates(
        status.select("session_ref", "seq", "ts", "status").dropna()
    )
    transitions = with_log_windows(
        events, _SESSION_REF_KEY, before=previous_non_null("status")
    ).where(~col("status").eqNullSafe(col("before")))
    # Each transition starts a new period and ends the previous one.
    boundaries = with_log_windows(
        transitions, _SESSION_REF_KEY, number=row_number()
    ).withColumn("back", explode_literals([0, 1]))
    is_start = col("back") == 0
    return (
        boundaries.withColumn(
            "period_number", (col("number") - col("back")).cast("int")
        )
        .where(col("period_number") > 0)
        .groupBy(*_PERIOD_KEY)
        .agg(
            F.max(when(is_start, col("status"))).alias("status"),
            F.max(when(is_start, col("ts"))).alias("period_start"),
            F.max(when(~is_start, col("ts"))).alias("period_end"),
        )
    )


def count_period_laps(status: DataFrame, laps: DataFrame) -> DataFrame:
    """Return each status period with its ``duration`` and the number of laps completed in it."""
    periods = materialize(find_status_periods(status), "periods")
    period_log = periods.withColumns(
        {"ts": col("period_start"), "seq": col("period_number")}
    )
    lap_ends = current_laps(laps, "lap_end").select("session_ref", "lap_end").dropna()
    laps_by_period = join_asof(
        lap_ends, "lap_end", period_log, _SESSION_REF_KEY, ["period_number"]
    ).groupBy(*_PERIOD_KEY)
    return periods.join(laps_by_period.count(), _PERIOD_KEY, "left").select(
        *periods.columns,
        micros_between("period_start", "period_end").alias("duration"),
        zeroifnull("count").alias("lap_count"),
    )


def yellow_switches(race_control: DataFrame) -> DataFrame:
    """Return session-level yellow-flag transitions.

    ``step`` is 1 when the number of yellow sectors rises from zero and -1 when it returns to zero.
    """
    flag, step = col("flag"), col("step")
    flag_events = race_control.where(
        col("sector").isNotNull() & flag.isin(*YELLOW_FLAGS, "CLEAR")
    )
    sector_states = flag_events.select(
        "session_ref",
        "sector",
        "seq",
        "ts",
        (flag != "CLEAR").cast("int").alias("is_yellow"),
    )
    sector_key = ["session_ref", "sector"]
    sector_transitions = (
        with_log_windows(
            drop_hot_duplicates(sector_states),
            sector_key,
            was_yellow=previous_non_null("is_yellow"),
        )
        .withColumn("step", col("is_yellow") - zeroifnull("was_yellow"))
        .where(step != 0)
    )
    return (
        with_log_windows(
            sector_transitions, _SESSION_REF_KEY, yellow_sectors=running_sum("step")
        )
        .where(col("yellow_sectors") == greatest(step, lit(0)))
        .select("session_ref", "seq", "ts", "step")
    )


def measure_yellow_time(laps: DataFrame, race_control: DataFrame) -> DataFrame:
    """Compute how long any sector was yellow during each lap, in microseconds.

    Takes the difference in cumulative yellow time between the start and end of the lap, which
    avoids a range join between laps and flag periods.
    """
    sign = col("sign")
    lap_boundaries = (
        current_laps(laps, "lap_time", "lap_start", "lap_end")
        .where(col("lap_start") < col("lap_end"))
        .withColumn("sign", explode_literals([-1, 1]))
        .withColumn("ts", when(sign < 0, col("lap_start")).otherwise(col("lap_end")))
        .drop("lap_start", "lap_end")
    )
    transitions = materialize(yellow_switches(race_control), "yellow-switches")
    tick = to_tick("ts").cast("decimal(20,0)")
    timeline = with_log_windows(
        union_by_name([transitions, lap_boundaries]),
        _SESSION_REF_KEY,
        is_running=running_sum("step"),
        started=running_sum(col("step") * tick),
    )
    cumulative_yellow_time = (col("is_running") * tick - col("started")).cast("bigint")
    return (
        timeline.where(sign.isNotNull())
        .groupBy(*LAP_KEY, "lap_time")
        .agg(F.sum(sign * cumulative_yellow_time).alias("yellow_time"))
    )


def status_periods(spark: SparkSession, source: str) -> DataFrame:
    """Return each session's status periods (e.g. active, red flagged) with completed lap counts."""
    feeds = Feeds(spark, source)
    return count_period_laps(feeds.status, feeds.laps)


def laps_under_yellow(spark: SparkSession, source: str) -> DataFrame:
    """Return each lap's time under yellow flags, so that affected laps can be filtered out."""
    feeds = Feeds(spark, source)
    return measure_yellow_time(feeds.laps, feeds.race_control)
