"""Classify wet laps from telemetry alone, to label laps that have no weather reading."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, when, zeroifnull

from laplake.analysis.weather import with_weather
from laplake.functions.clock import from_tick
from laplake.functions.columns import share
from laplake.keys import LAP_KEY
from laplake.models.linear import fit_weights, is_training_round, weighted_sum
from laplake.sources.feeds import Feeds
from laplake.sources.views import (
    DRS_OPEN,
    FULL_THROTTLE,
    in_current_laps,
    speed_samples,
    with_session,
)
from laplake.storage.scratch import materialize, scratch_folder

MIN_SAMPLES = 10
FEATURES = (
    "mean_speed",
    "top_speed",
    "mean_throttle",
    "full_throttle_share",
    "part_throttle_share",
    "brake_share",
    "drs_share",
)


def wet_examples(feeds: Feeds) -> DataFrame:
    """Build features for each lap with enough samples, plus ``rainfall`` at lap start if known."""
    samples = in_current_laps(
        speed_samples(feeds.car_data, "throttle", "brake", "drs"), feeds.laps
    )
    # Stationary samples carry no information about grip.
    is_moving = col("speed") > 0
    throttle = when(
        is_moving & col("throttle").between(0, FULL_THROTTLE), col("throttle")
    )
    feature_exprs = {
        "mean_speed": avg(when(is_moving, col("speed"))),
        "top_speed": F.max("speed"),
        "mean_throttle": avg(throttle),
        "full_throttle_share": share(throttle == FULL_THROTTLE),
        "part_throttle_share": share(throttle.between(1, FULL_THROTTLE - 1)),
        "brake_share": share(when(is_moving, col("brake"))),
        "drs_share": share(when(is_moving, col("drs") >= DRS_OPEN)),
    }
    laps = (
        samples.groupBy(*LAP_KEY, "start_tick")
        .agg(
            count("*").alias("samples"),
            *[zeroifnull(feature_exprs[name]).alias(name) for name in FEATURES],
        )
        .where(col("samples") >= MIN_SAMPLES)
        .select(*LAP_KEY, from_tick("start_tick").alias("lap_start"), *FEATURES)
    )
    laps = materialize(
        with_session(laps, feeds.sessions, "round_number"), "lap-features"
    )
    return with_weather(laps, feeds.weather, "rainfall")


def fit_wet_model(examples: DataFrame, model_path: str) -> None:
    """Train on the examples with known rainfall and save the model to ``model_path``."""
    labelled = examples.withColumn("label", col("rainfall").cast("double")).dropna(
        subset="label"
    )
    estimator = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4)
    fit_weights(estimator, labelled, FEATURES, model_path)


def score_wetness(examples: DataFrame, model_path: str) -> DataFrame:
    """Predict each example's ``wet_score``, from 0 to 1, using the model at ``model_path``."""
    score = 1 / (1 + exp(-weighted_sum(examples.sparkSession, model_path)))
    return examples.select(*LAP_KEY, "rainfall", score.alias("wet_score"))


def wet_lap_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Train the wet-lap classifier on odd rounds and score the laps of even rounds."""
    examples = materialize(wet_examples(Feeds(spark, source)), "wet-examples")
    model_path = scratch_folder(spark, "wet-model")
    fit_wet_model(examples.where(is_training_round()), model_path)
    return score_wetness(examples.where(~is_training_round()), model_path)
