import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from laplake.sources.feeds import Feeds, MissingColumnError
from tests.support import make_feed_table, values


def test_feed_conforms_to_schema_and_appends_extra_columns(spark, tmp_path):
    source_columns = {
        "helmet": ["red"],
        "driver_order": pa.array([3], pa.int32()),
        "driver_number": ["7"],
        "session_ref": pa.array([1], pa.int32()),
    }
    pq.write_table(pa.table(source_columns), tmp_path / "src_entrants.parquet")
    entrants_df = Feeds(spark, tmp_path).entrants
    assert entrants_df.dtypes[0] == ("session_ref", "bigint")
    assert values(entrants_df, "*") == [(1, "7", 3, "red")]


def test_missing_column_raises_for_batch_and_streaming_reads(spark, tmp_path):
    pq.write_table(
        make_feed_table("laps", []).drop_columns("lap_end"),
        tmp_path / "src_laps.parquet",
    )
    feeds = Feeds(spark, tmp_path)
    with pytest.raises(MissingColumnError, match="src_laps lacks lap_end"):
        feeds["laps"]
    with pytest.raises(MissingColumnError):
        feeds.stream("laps")


def test_dataframes_override_stored_feeds(spark, tmp_path):
    laps_df = spark.range(1)
    assert Feeds(spark, tmp_path).replace(laps=laps_df).laps is laps_df
    with pytest.raises(ValueError, match="unknown feeds: lap"):
        Feeds(spark, tmp_path, lap=laps_df)
