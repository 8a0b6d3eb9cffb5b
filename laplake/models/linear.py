"""Linear models stored as a small weights table and scored with a native column expression."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from laplake.operators.frames import single_row_frame

_INTERCEPT = "intercept"


def is_training_round() -> Column:
    """Select odd rounds for training. Even rounds are held out, so no weekend is in both sets."""
    return col("round_number") % 2 == 1


def fit_weights(
    estimator: Estimator, examples: DataFrame, features: Sequence[str], model_path: str
) -> None:
    """Fit the estimator on examples with a ``label`` and write the weights to ``model_path``.

    With fewer than two distinct labels, fitting is skipped and all weights are 0.
    """
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    weights = [0.0] * (len(features) + 1)
    if min_label != max_label:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = estimator.fit(assembler.transform(examples).select("label", "features"))
        weights = [model.intercept, *model.coefficients]
    weights_by_name = dict(
        zip([_INTERCEPT, *features], map(float, weights), strict=True)
    )
    single_row_frame(examples.sparkSession, **weights_by_name).write.parquet(model_path)


def weighted_sum(spark: SparkSession, model_path: str) -> Column:
    """Build the linear score over the feature columns of the model stored at ``model_path``."""
    weights = spark.read.parquet(model_path).first().asDict()
    intercept = lit(weights.pop(_INTERCEPT))
    return sum((col(name) * weight for name, weight in weights.items()), intercept)
