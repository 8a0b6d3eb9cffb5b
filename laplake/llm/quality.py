"""Weakly supervised quality classifier, trained from overlapping and conflicting heuristics.

Each *labelling function* votes good or bad on a text, or abstains. Votes are aggregated over the
whole corpus, and expectation-maximisation estimates each function's reliability from the counts
(Dawid and Skene, 1979). The posterior labels then train a logistic regression on hashed words and
word shapes, which generalises to texts that the heuristics do not cover.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, make_valid_utf8, octet_length, when, zeroifnull

from laplake.llm.arrays import (
    ALPHANUMERIC,
    NOT_SPACE,
    WordSpans,
    changes,
    find_words,
    mix64,
    hash_ngrams,
    offsets_to_group_ids,
    sum_by_group,
    value_counts_by_group,
    make_text_udf,
)
from laplake.llm.learning import (
    SparseFeatures,
    collect_features,
    minimise_with_adam,
    sample_rows,
    sigmoid,
)

BAD, GOOD, ABSTAIN = range(3)

_STEPS, _RATE, _RIDGE = 150, 0.3, 1e-5
_UPPERCASE = np.array([bytes([byte]).isupper() for byte in range(256)])
_DIGIT = np.array([bytes([byte]).isdigit() for byte in range(256)])
_SYMBOL = NOT_SPACE & ~ALPHANUMERIC
_WORD_SHAPE_TABLE = np.select(
    [_UPPERCASE, _DIGIT, ALPHANUMERIC], list(b"A0a"), np.arange(256)
).astype(np.uint64)


class LabellingFunction(NamedTuple):
    """A heuristic that votes on a text by applying thresholds to one metric.

    Votes bad if the metric is out of the ``outside`` range and good if it is in the ``within``
    range. Abstains otherwise, or if the text has fewer than ``min_words`` words.
    """

    measure: str
    outside: tuple[float, float]
    within: tuple[float, float] = (np.inf, np.inf)
    min_words: int = 5


LABELLING_FUNCTIONS = (
    LabellingFunction("words", outside=(3, np.inf), min_words=0),
    LabellingFunction("word_length", outside=(2, 14)),
    LabellingFunction("symbols", outside=(0, 0.15), within=(0, 0.08)),
    LabellingFunction("capitals", outside=(0, 0.3)),
    LabellingFunction("plain_words", outside=(0.6, 1), within=(0.8, 1)),
    LabellingFunction("stutter", outside=(0, 0.25)),
    LabellingFunction("commonest_word", outside=(0, 0.3), min_words=20),
    LabellingFunction("variety", outside=(0.5, 1), within=(0.8, 1), min_words=20),
    LabellingFunction(
        "sentence_ends", outside=(0.002, 0.5), within=(0.03, 0.25), min_words=20
    ),
)


def _repeats_previous_word(words: WordSpans, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of words that equal the previous word in the same text."""
    return ~changes(hashes, offsets_to_group_ids(words.bounds))


def compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the labelling functions' metrics. All but ``words`` and ``word_length`` are fractions."""
    words = find_words(texts, NOT_SPACE)
    hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    word_lengths = words.ends - words.starts
    is_repeat = _repeats_previous_word(words, hashes)
    word_bounds = np.append(words.starts, len(words.data))
    symbol_counts, upper_counts = (
        sum_by_group(mask.take(words.data), word_bounds)
        for mask in (_SYMBOL, _UPPERCASE)
    )

    def compute_ratio(
        values: np.ndarray, totals: np.ndarray = word_counts
    ) -> np.ndarray:
        return sum_by_group(values, words.bounds) / np.maximum(totals, 1)

    _, term_counts, bounds = value_counts_by_group(hashes, words.bounds)
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, offsets_to_group_ids(bounds), term_counts)
    trigrams, trigram_starts, _ = hash_ngrams(hashes, words.bounds, 3)
    trigram_bounds = np.searchsorted(trigram_starts, words.bounds)
    non_space_bytes = sum_by_group(word_lengths, words.bounds)
    return {
        "words": word_counts,
        "word_length": compute_ratio(word_lengths),
        "symbols": compute_ratio(symbol_counts, non_space_bytes),
        "capitals": compute_ratio(upper_counts, non_space_bytes),
        "plain_words": compute_ratio(
            (symbol_counts < np.minimum(word_lengths, 2))
            & (upper_counts < 2)
            & ~is_repeat
        ),
        "stutter": compute_ratio(is_repeat),
        "commonest_word": max_term_counts / np.maximum(word_counts, 1),
        "variety": np.diff(value_counts_by_group(trigrams, trigram_bounds)[2])
        / np.maximum(np.diff(trigram_bounds), 1),
        "sentence_ends": compute_ratio(
            np.isin(words.data[words.ends - 1], list(b".!?"))
        ),
    }


def _encode_votes(texts: pa.Array) -> pa.Array:
    """Encode each text's votes as a base-3 integer, one digit per labelling function."""
    metrics = compute_text_metrics(texts)
    encoded_votes = np.zeros(len(texts), np.int64)
    for digit, (name, outside, within, min_words) in enumerate(LABELLING_FUNCTIONS):
        value = metrics[name]
        conditions = [
            metrics["words"] < min_words,
            (value < outside[0]) | (value > outside[1]),
            (value >= within[0]) & (value <= within[1]),
        ]
        encoded_votes += np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN) * 3**digit
    return pa.array(encoded_votes)


def _decode_votes(encoded_votes: np.ndarray) -> np.ndarray:
    return encoded_votes[:, None] // 3 ** np.arange(len(LABELLING_FUNCTIONS)) % 3


@dataclass(frozen=True)
class LabelModel:
    """Class priors and conditional vote probabilities, indexed as ``habits[class, function, vote]``."""

    priors: np.ndarray
    habits: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        log_likelihoods = np.log(self.habits)[:, np.arange(votes.shape[1]), votes].sum(
            axis=2
        )
        return sigmoid(
            log_likelihoods[GOOD]
            - log_likelihoods[BAD]
            + np.log(self.priors[GOOD] / self.priors[BAD])
        )

    def accuracies(self) -> np.ndarray:
        """Return each labelling function's estimated accuracy, excluding abstentions."""
        joint = self.priors[:, None, None] * self.habits[:, :, :ABSTAIN]
        return (joint[BAD, :, BAD] + joint[GOOD, :, GOOD]) / joint.sum(axis=(0, 2))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, steps: int = 100
) -> LabelModel:
    """Fit by EM on vote rows weighted by ``counts``, starting from each row's fraction of good votes."""
    p_good = ((votes == GOOD).sum(axis=1) + 0.1) / (
        (votes != ABSTAIN).sum(axis=1) + 0.2
    )
    one_hot_votes = votes[:, :, None] == np.arange(3)
    for _ in range(steps):
        weights = np.stack([1 - p_good, p_good]) * counts
        vote_counts = np.tensordot(weights, one_hot_votes, 1) + 0.1
        class_counts = weights.sum(axis=1) + 1
        model = LabelModel(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        p_good = model.posteriors(votes)
    return model


def _extract_hashed_features(texts: pa.Array, num_features: int) -> SparseFeatures:
    """Build hashed features: square roots of relative word and shape frequencies, and a length bin."""
    words = find_words(texts, NOT_SPACE)
    hashes = words.hashes()
    word_counts = np.diff(words.bounds)
    shapes = _repeats_previous_word(words, hashes).astype(np.uint64)
    for positions in (
        words.starts,
        np.maximum(words.starts, words.ends - 2),
        words.ends - 1,
    ):
        shapes = shapes << np.uint64(8) | _WORD_SHAPE_TABLE[words.data[positions]]
    length_bins = mix64(np.log2(word_counts + 1).astype(np.uint64))
    entries = [(np.arange(len(texts)), length_bins, np.full(len(texts), 0.5))]
    for tokens in (hashes, mix64(shapes)):
        distinct, counts, bounds = value_counts_by_group(tokens, words.bounds)
        entries.append(
            (
                offsets_to_group_ids(bounds),
                distinct,
                np.sqrt(counts / word_counts[offsets_to_group_ids(bounds)]),
            )
        )
    rows, tokens, values = map(np.concatenate, zip(*entries, strict=True))
    order = np.argsort(rows, kind="stable")
    columns = (tokens[order] % np.uint64(num_features)).view(np.int64)
    return SparseFeatures(rows[order], columns, values[order], len(texts))


@dataclass(frozen=True)
class QualityModel:
    """A label model and the linear classifier trained on its output, with one weight per hash bucket."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _extract_hashed_features(texts, len(self.weights)).times(self.weights)
            + self.bias
        )


def fit_quality(
    docs: DataFrame,
    max_rows: int = 10_000,
    sample_bytes: int = 2**25,
    num_features: int = 2**18,
    seed: int = 0,
) -> QualityModel:
    """Fit the label model on all documents, then train the classifier on a random sample.

    The sample has at most ``max_rows`` rows, or fewer if its expected size would exceed
    ``sample_bytes``. Null texts are treated as empty, and duplicate rows are all counted. Empty
    input produces a model that scores every non-blank text as 0.5.
    """
    votes_udf = make_text_udf(_encode_votes, "bigint")
    texts = docs.select("doc_id", "text")
    vote_stats = texts.select(
        votes_udf("text").alias("ballot"),
        zeroifnull(octet_length("text")).alias("size"),
    )
    vote_stats = (
        vote_stats.groupBy("ballot")
        .agg(count("*"), F.sum("size"))
        .toArrow()
        .sort_by("ballot")
    )
    encoded_votes, counts, sizes = (values.to_numpy() for values in vote_stats.columns)
    label_model = fit_label_model(_decode_votes(encoded_votes), counts)
    if not len(encoded_votes):
        return QualityModel(label_model, np.zeros(num_features), 0.0)

    total_rows = int(counts.sum())
    max_rows = min(max_rows, 1 + total_rows * sample_bytes // (int(sizes.sum()) + 1))
    sample = sample_rows(texts, max_rows, seed, total_rows).withColumn(
        "ballot", votes_udf("text")
    )
    features, encoded_votes = collect_features(
        sample, lambda batch: _extract_hashed_features(batch, num_features), "ballot"
    )
    targets = label_model.posteriors(_decode_votes(encoded_votes))

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        logit_grads = (sigmoid(features.times(weights) + weights[-1]) - targets) / max(
            1, len(targets)
        )
        return np.append(
            features.transposed_times(logit_grads, num_features)
            + _RIDGE * weights[:-1],
            logit_grads.sum(),
        )

    weights = minimise_with_adam(
        compute_gradient, np.zeros(num_features + 1), _STEPS, _RATE
    )
    return QualityModel(label_model, weights[:-1], weights[-1])


def quality(text: Column, model: QualityModel) -> Column:
    """Return the probability that the full text is high quality. Null, empty and blank texts score 0."""
    score_udf = make_text_udf(lambda texts: pa.array(model.scores(texts)), "double")
    return when(text.rlike(r"[^ \t-\r]"), score_udf(make_valid_utf8(text))).otherwise(
        0.0
    )
