"""Cluster cars into driving styles by throttle, brake, RPM and gear usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from laplake.functions.columns import share
from laplake.keys import CAR
from laplake.operators.timeline import latest_samples
from laplake.sources.feeds import Feeds
from laplake.sources.views import FULL_THROTTLE, MAX_GEAR, MAX_RPM, is_moving
from laplake.storage.scratch import materialize

NUM_STYLES = 4
MIN_SAMPLES = 30
FEATURES = ("mean_throttle", "brake_share", "mean_rpm", "speed_per_gear")
# K-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_STARTS = 3
# A standard deviation below this fraction of a feature's mean is treated as rounding error.
_CONSTANT_TOLERANCE = 1e-12


def extract_style_features(car_data: DataFrame) -> DataFrame:
    """Compute style features for each car with enough valid samples while moving."""
    valid_samples = latest_samples(
        car_data, ["speed", "rpm", "gear", "throttle", "brake"]
    ).where(
        is_moving()
        & col("gear").between(1, MAX_GEAR)
        & col("rpm").between(0, MAX_RPM)
        & col("throttle").between(0, FULL_THROTTLE)
        & col("brake").isNotNull()
    )
    cars = valid_samples.groupBy(*CAR).agg(
        count("*").alias("samples"),
        avg("throttle").alias("mean_throttle"),
        share("brake").alias("brake_share"),
        avg("rpm").alias("mean_rpm"),
        avg(col("speed") / col("gear")).alias("speed_per_gear"),
    )
    return cars.where(col("samples") >= MIN_SAMPLES).drop("samples")


def cluster_styles(cars: DataFrame, num_styles: int = NUM_STYLES) -> DataFrame:
    """Assign each car a ``cluster`` using k-means on the standardised features."""
    cars = materialize(cars, "driving")
    stats = cars.agg(*[array(avg(name), stddev_pop(name)) for name in FEATURES]).first()
    if stats[0][0] is None:
        return cars.withColumn("cluster", lit(0))
    z_scores = [
        (
            (col(name) - mean) / stddev
            if stddev > _CONSTANT_TOLERANCE * abs(mean)
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
    ]
    points = cars.withColumn("features", array_to_vector(array(*z_scores)))
    kmeans = KMeans(
        k=num_styles, maxIter=100, tol=1e-2, solver="row", predictionCol="cluster"
    )
    models = (kmeans.setSeed(seed).fit(points) for seed in range(NUM_STARTS))
    return (
        min(models, key=lambda m: m.summary.trainingCost)
        .transform(points)
        .drop("features")
    )


def driving_style_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Assign each driver's session to one of four driving style clusters."""
    return cluster_styles(extract_style_features(Feeds(spark, source).car_data))
