"""Shared text classifier utilities: bounded sampling, sparse features and gradient descent."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8

from laplake.llm.arrays import to_list_array, make_text_udf
from laplake.llm.rows import draw
from laplake.storage.scratch import materialize


class SparseFeatures(NamedTuple):
    """A sparse matrix in COO format with a row per text. Entries are sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns] * self.values, self.height)

    def transposed_times(self, gradients: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(self.columns, gradients[self.rows] * self.values, n_features)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def sample_rows(
    docs: DataFrame, max_rows: int, seed: int, row_count: int | None = None
) -> DataFrame:
    """Sample close to, but at most, ``max_rows`` documents, or all of them if within the limit.

    The sample is determined by the ids, texts and ``seed``; its ``turn`` column is a stable sort key.
    """
    row_count = docs.count() if row_count is None else row_count
    with_random = docs.withColumn("turn", draw(lit(seed), "doc_id", "text"))
    sample = materialize(
        with_random.where(col("turn") * row_count < max_rows), "sample"
    )
    cutoff = sample.select("turn").orderBy("turn").offset(max_rows).first()
    return sample.where(col("turn") < cutoff.turn) if cutoff else sample


def collect_features(
    sample: DataFrame,
    extract_features: Callable[[pa.Array], SparseFeatures],
    label_col: str,
) -> tuple[SparseFeatures, np.ndarray]:
    """Extract a bounded sample's features on the executors and collect them with ``label_col``."""

    def to_feature_lists(texts: pa.Array) -> pa.Array:
        features = extract_features(texts)
        entries = {
            "column": features.columns.astype(np.int32),
            "value": features.values.astype(np.float32),
        }
        offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
        return to_list_array(pa.record_batch(entries).to_struct_array(), offsets)

    features_udf = make_text_udf(
        to_feature_lists, "array<struct<column: int, value: float>>"
    )
    table = sample.select(
        features_udf(make_valid_utf8("text")), label_col, "turn"
    ).toArrow()
    table = table.sort_by([("turn", "ascending"), (label_col, "ascending")])
    lists = table[0].combine_chunks()
    columns, values = (field.to_numpy() for field in lists.flatten().flatten())
    features = SparseFeatures(
        lists.value_parent_indices().to_numpy(), columns, values, len(lists)
    )
    return features, table[label_col].to_numpy()


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    steps: int,
    learning_rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with linear learning rate decay, clipping weights to the lower bound ``lowest``."""
    mean = np.zeros_like(weights)
    mean_sq = np.zeros_like(weights)
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        mean = 0.9 * mean + 0.1 * grad
        mean_sq = 0.99 * mean_sq + 0.01 * grad**2
        update = mean / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
        weights = np.maximum(
            weights - learning_rate * (1 - step / (steps + 1)) * update, lowest
        )
    return weights
