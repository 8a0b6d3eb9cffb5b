"""A live leaderboard that handles late-arriving laps and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by
from pyspark.sql.streaming import StreamingQuery

from laplake.analysis.lap_times import min_positive_time, rank_in_session
from laplake.ingest.corrections import open_lap_table, merge_laps
from laplake.keys import CAR, LAP_KEY
from laplake.sources.feeds import Feeds
from laplake.sources.views import filter_by_sessions
from laplake.storage.keyed import KeyedTable
from laplake.storage.scratch import scratch_folder
from laplake.streaming.batches import AVAILABLE_NOW, TriggerConfig, start_stream


def board_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that :func:`keep_leaderboard` maintains in ``folder``: one row per car."""
    return KeyedTable(spark, f"{folder}/board", CAR)


def keep_leaderboard(
    feeds: Feeds, folder: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Update each session's leaderboard after every batch of laps.

    A correction can invalidate a best time, so the cars in a batch are re-aggregated from their
    stored laps. Other cars in the same sessions are only re-ranked.
    """
    laps = open_lap_table(feeds.spark, f"{folder}/laps")
    leaderboard = board_table(feeds.spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_laps(laps, batch_df.select(*LAP_KEY, "seq", "lap_time"), batch_id)
        sessions = batch_df.select("session_ref").distinct()
        car_stats = (
            laps.read(like=sessions)
            .join(batch_df, CAR, "left_semi")
            .groupBy(*CAR)
            .agg(
                count("*").alias("lap_count"),
                F.max("lap_number").alias("last_lap"),
                max_by("lap_time", "lap_number").alias("last_time"),
                min_positive_time("lap_time").alias("best_time"),
            )
        )
        if leaderboard.exists(before=batch_id):
            existing_stats = filter_by_sessions(
                leaderboard.read(like=sessions, before=batch_id), sessions
            )
            car_stats = car_stats.unionByName(
                existing_stats.join(batch_df, CAR, "left_anti").select(
                    *car_stats.columns
                )
            )
        leaderboard.upsert(
            rank_in_session(car_stats, "best_time", "board_position"), batch_id
        )

    return start_stream(
        feeds.stream("laps", pace.files_per_batch), process_batch, folder, pace
    )


def stream_leaderboard(spark: SparkSession, source: str) -> DataFrame:
    """Process all available lap data and return the final leaderboards."""
    folder = scratch_folder(spark, "leaderboard")
    keep_leaderboard(Feeds(spark, source), folder).awaitTermination()
    return board_table(spark, folder).read()
