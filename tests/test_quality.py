from laplake.quality import laps, samples
from laplake.sources.feeds import Feeds
from tests.support import values


def test_every_distinct_sample_is_either_valid_or_quarantined(
    spark, odd_source, tmp_path
):
    car_data_df = Feeds(spark, odd_source).car_data
    valid_df, quarantined_df = samples.validate_samples(
        car_data_df, f"{tmp_path}/checked"
    )
    combined_df = valid_df.unionByName(quarantined_df.drop("bad_channels"))
    assert values(combined_df, "*") == values(car_data_df.distinct(), "*")
