"""Forecast race lap times from the information available at the start of each lap.

The car's best recent lap is its baseline pace, since pit stops and flags only ever add time. The
model predicts the log ratio of lap time to that baseline. It is fitted with Huber loss to limit
the influence of unpredictable outliers, such as red-flagged laps.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    lag,
    last,
    least,
    lit,
    log,
    struct,
    zeroifnull,
)

from laplake.analysis.weather import with_weather
from laplake.keys import CAR, LAP_KEY
from laplake.models.linear import fit_weights, is_training_round, weighted_sum
from laplake.sources.feeds import Feeds
from laplake.sources.views import (
    current_laps,
    is_timed,
    filter_by_sessions,
    filter_by_session_type,
    with_session,
)
from laplake.storage.scratch import materialize, scratch_folder

RECENT_LAPS = 3
FEATURES = (
    "leaves_pits",
    "follows_stop",
    "pace_from_start",
    "pace_from_pits",
    "pace_over_best",
    "rain_since_pace",
    "rain_during_last",
    "tyre_ageing",
)
# The predicted log ratio of lap time to baseline pace is clipped to plus or minus this value.
_MAX_LOG_RATIO = 1.0


def forecast_examples(feeds: Feeds) -> DataFrame:
    """Build point-in-time features for every timed race or sprint lap except each car's first."""
    races = filter_by_session_type(feeds.sessions, "R", "S")
    columns = ["lap_time", "lap_start", "pit_in", "pit_out", "tyre_life"]
    laps = current_laps(filter_by_sessions(feeds.laps, races), *columns).where(
        is_timed()
    )
    laps = with_session(
        with_weather(laps, feeds.weather, "rainfall"), races, "round_number"
    )

    car_window = Window.partitionBy(*CAR).orderBy("lap_number")
    is_wet = (
        last("rainfall", ignorenulls=True).over(car_window).eqNullSafe(True).cast("int")
    )
    lap = struct("lap_time", "lap_number", "pit_in", "pit_out", "tyre_life", "is_wet")
    history = laps.withColumn("is_wet", is_wet).withColumns(
        {
            "last": lag(lap).over(car_window),
            "pace": F.min(lap).over(car_window.rowsBetween(-RECENT_LAPS, -1)),
            "best": F.min("lap_time").over(
                car_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    previous_lap = col("last")
    baseline_lap = col("pace")
    features: dict[str, Column] = {
        "leaves_pits": col("pit_out").isNotNull(),
        "follows_stop": previous_lap.pit_in.isNotNull(),
        "pace_from_start": baseline_lap.lap_number == 1,
        "pace_from_pits": baseline_lap.pit_out.isNotNull(),
        "pace_over_best": log(baseline_lap.lap_time / col("best"))
        * (1 - baseline_lap.is_wet),
        "rain_since_pace": col("is_wet") - baseline_lap.is_wet,
        "rain_during_last": previous_lap.is_wet - baseline_lap.is_wet,
        "tyre_ageing": col("tyre_life").cast("double") - baseline_lap.tyre_life,
    }
    return history.where(previous_lap.isNotNull()).select(
        *LAP_KEY,
        "round_number",
        "lap_time",
        previous_lap.lap_time.alias("previous_time"),
        baseline_lap.lap_time.alias("pace_time"),
        *[zeroifnull(features[name].cast("double")).alias(name) for name in FEATURES],
    )


def fit_forecast(examples: DataFrame, model_dir: str) -> None:
    """Train the lap time model on ``examples`` and save it to ``model_dir``."""
    labelled = examples.withColumn("label", log(col("lap_time") / col("pace_time")))
    estimator = LinearRegression(loss="huber", epsilon=1.1, maxIter=50, tol=1e-4)
    fit_weights(estimator, labelled, FEATURES, model_dir)


def predict_lap_times(examples: DataFrame, model_dir: str) -> DataFrame:
    """Return each example's ``predicted_time`` in microseconds using the model in ``model_dir``."""
    log_ratio = weighted_sum(examples.sparkSession, model_dir)
    clipped = greatest(least(log_ratio, lit(_MAX_LOG_RATIO)), lit(-_MAX_LOG_RATIO))
    predicted = (col("pace_time") * exp(clipped)).alias("predicted_time")
    return examples.select(*LAP_KEY, "lap_time", "previous_time", predicted)


def lap_time_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Train on odd-numbered rounds and predict lap times for even-numbered rounds."""
    examples = materialize(forecast_examples(Feeds(spark, source)), "forecast-examples")
    model_dir = scratch_folder(spark, "forecast-model")
    fit_forecast(examples.where(is_training_round()), model_dir)
    return predict_lap_times(examples.where(~is_training_round()), model_dir)
