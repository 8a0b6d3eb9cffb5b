"""Toxicity scoring with non-negative positive-unlabelled (nnPU) learning.

Moderation yields confirmed toxic texts, but few confirmed clean ones. The risk on clean text is
therefore estimated as the risk on unlabelled text minus the contribution of its toxic fraction,
the class *prior*. Overfitting drives this estimate below zero, so it is clamped at zero
(Kiryo et al., 2017).

The classifiers are linear in counts of *terms*: words and word stems that are more common in the
confirmed texts. Weights are sparse and non-negative, so padding with harmless text cannot lower a
score. During feature selection, each *cluster* of near-duplicates counts as one text. Otherwise,
all the ordinary words in a heavily duplicated toxic text would be selected as features.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sign,
    when,
    xxhash64,
)

from laplake.llm.arrays import (
    ALPHANUMERIC,
    HashSet,
    to_list_array,
    find_words,
    hash_spans,
    mix64,
    hash_ngrams,
    offsets_to_group_ids,
    value_counts_by_group,
    iter_text_chunks,
    make_text_udf,
)
from laplake.llm.learning import (
    SparseFeatures,
    collect_features,
    minimise_with_adam,
    sample_rows,
    sigmoid,
)
from laplake.operators.frames import with_constants

_STEM_BYTES = range(4, 9)
_MAX_TERM_COUNT = 3
# Two texts that share 80% of their shingles collide in at least one LSH band 95% of the time.
_SHINGLE_WORDS, _BANDS, _BAND_HASHES = 5, 16, 8
_STEPS, _RATE = 300, 0.2
# (``forgiveness``, L1 penalty strength) for each classifier. The fitted weights are averaged.
_CLASSIFIER_PARAMS = ((0.25, 0.7), (0.5, 0.5))


def _iter_term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield term hashes and per-text offsets for whole words, then for each stem length."""
    words = find_words(pc.utf8_lower(texts), ALPHANUMERIC)
    yield words.hashes(), words.bounds
    for stem_length in _STEM_BYTES:
        word_indices = np.flatnonzero(words.ends - words.starts >= stem_length)
        starts = words.starts[word_indices]
        yield ~hash_spans(words.data, starts, starts + stem_length), np.searchsorted(
            word_indices, words.bounds
        )


def _count_terms(texts: pa.Array, vocabulary: HashSet) -> SparseFeatures:
    pairs = []
    for hashes, offsets in _iter_term_hashes(texts):
        found, term_ids = vocabulary.find(hashes)
        pairs.append(offsets_to_group_ids(offsets)[found] * 2**32 + term_ids)
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    return SparseFeatures(
        *np.divmod(pairs, 2**32), np.minimum(counts, _MAX_TERM_COUNT), len(texts)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with one weight per term in its vocabulary, ``cues``."""

    cues: HashSet
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(_count_terms(texts, self.cues).times(self.weights) + self.bias)


def _compute_band_keys(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash LSH band keys. Near-duplicates likely share at least one."""
    words = find_words(pc.utf8_lower(texts), ALPHANUMERIC)
    shingles, ngram_starts, _ = hash_ngrams(
        words.hashes(), words.bounds, _SHINGLE_WORDS
    )
    has_words = np.diff(words.bounds) > 0
    starts = np.searchsorted(ngram_starts, words.bounds[:-1][has_words])
    keys = np.zeros((len(texts), _BANDS), np.uint64)
    multipliers = mix64(
        np.arange(1, _BANDS * _BAND_HASHES + 1, dtype=np.uint64)
    ) | np.uint64(1)
    for hash_index, multiplier in enumerate(multipliers):
        band = has_words, hash_index % _BANDS
        keys[band] = mix64(
            keys[band] ^ np.minimum.reduceat(shingles * multiplier, starts)
        )
    return to_list_array(
        keys.ravel().view(np.int64), np.arange(len(texts) + 1) * _BANDS
    )


def _cluster_near_duplicates(sample: DataFrame) -> pa.Table:
    """Return the sampled rows sorted by ``turn``, with a near-duplicate cluster id in ``family``.

    ``size`` is the larger of the cluster's confirmed and unlabelled row counts.
    """
    bands = make_text_udf(_compute_band_keys, "array<bigint>")(make_valid_utf8("text"))
    rows = (
        sample.select("turn", "is_confirmed", bands.alias("bands"))
        .toArrow()
        .sort_by("turn")
    )
    keys = pc.list_flatten(rows["bands"]).to_numpy()
    buckets = np.unique(keys, return_inverse=True)[1]
    cluster_ids = np.arange(len(rows))
    previous_ids = None
    while not np.array_equal(cluster_ids, previous_ids):
        min_ids = np.full(len(keys), len(rows))
        np.minimum.at(min_ids, buckets, np.repeat(cluster_ids, _BANDS))
        cluster_ids, previous_ids = (
            cluster_ids[min_ids[buckets].reshape(-1, _BANDS).min(axis=1)],
            cluster_ids,
        )
    is_confirmed = rows["is_confirmed"].to_numpy()
    sizes = np.maximum(
        np.bincount(cluster_ids, is_confirmed), np.bincount(cluster_ids, ~is_confirmed)
    )[cluster_ids]
    return pa.table(
        {
            "turn": rows["turn"],
            "is_confirmed": is_confirmed,
            "family": cluster_ids,
            "size": sizes,
        }
    )


def _count_cues_by_group(
    batches: Iterator[pa.RecordBatch], turns: np.ndarray, groups: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], 2**22):
            is_confirmed = np.asarray(batch["is_confirmed"][chunk])
            group_ids = groups[np.searchsorted(turns, batch["turn"][chunk])]
            for hashes, offsets in _iter_term_hashes(batch["text"][chunk]):
                hashes, _, offsets = value_counts_by_group(hashes, offsets)
                terms, term_ids = np.unique(hashes, return_inverse=True)
                text_indices = offsets_to_group_ids(offsets)
                pairs, pair_ids, counts = np.unique(
                    term_ids * 2**32 + group_ids[text_indices],
                    return_inverse=True,
                    return_counts=True,
                )
                confirmed_counts = np.bincount(
                    pair_ids[is_confirmed[text_indices]], minlength=len(pairs)
                )
                yield pa.record_batch(
                    {
                        "cue": terms[pairs // 2**32].view(np.int64),
                        "group": pairs % 2**32,
                        "confirmed": confirmed_counts,
                        "unlabelled": counts - confirmed_counts,
                    }
                )


def _count_families(sample: DataFrame, clusters: pa.Table) -> DataFrame:
    """Count confirmed clusters per term: observed (``seen``) and ``expected`` from unlabelled data."""
    turns, is_confirmed, cluster_ids, sizes = (
        column.to_numpy() for column in clusters.columns
    )
    ratio = len(np.unique(cluster_ids[is_confirmed])) / (
        len(np.unique(cluster_ids[~is_confirmed])) + 1
    )
    # Clusters with at most one text per label share group 0, so tasks can pre-aggregate them.
    groups = np.where(sizes > 1, cluster_ids + 1, 0)
    texts = sample.select(make_valid_utf8("text").alias("text"), "is_confirmed", "turn")
    counts = texts.mapInArrow(
        partial(_count_cues_by_group, turns=turns, groups=groups),
        "cue bigint, group bigint, confirmed bigint, unlabelled bigint",
    )
    cluster_counts = [
        when(col("group") == 0, F.sum(label)).otherwise(sign(F.sum(label))).alias(label)
        for label in ("confirmed", "unlabelled")
    ]
    by_group = counts.groupBy("cue", "group").agg(*cluster_counts)
    return by_group.groupBy("cue").agg(
        F.sum("confirmed").alias("seen"),
        ((F.sum("unlabelled") + 1) * ratio).alias("expected"),
    )


def _sample_texts(docs: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample the distinct texts, so that a duplicated text appears at most once."""
    texts = docs.select(coalesce("text", lit("")).alias("text"))
    n_distinct = texts.select(xxhash64("text")).distinct().count()
    # A constant doc_id makes sampling depend on the text alone, so only sampled texts are shuffled.
    return sample_rows(
        with_constants(texts.distinct(), doc_id=0), max_rows, seed, n_distinct
    )


def _select_cues(
    sample: DataFrame, clusters: pa.Table, prior: float
) -> tuple[HashSet, np.ndarray]:
    """Return the terms overrepresented in confirmed texts and their log-likelihood ratios."""
    totals = _count_families(sample, clusters)
    # A term must be at least twice as common in toxic texts as in clean ones. Unlabelled data mixes
    # both, so its rate there is at most ``prior + (1 - prior) / 2`` times its rate in toxic texts.
    min_ratio = 2 / (1 + prior)
    enriched = totals.where(
        (col("seen") >= 2) & (col("seen") >= min_ratio * col("expected"))
    )
    scored = enriched.selectExpr(
        "cue", "seen * ln(seen / expected) - seen + expected AS surprise"
    )
    selected = scored.toArrow()
    terms = selected["cue"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    return HashSet.of(terms[order]), selected["surprise"].to_numpy()[order]


def _negative_class_loss(
    margins: np.ndarray, forgiveness: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the generalised cross-entropy loss for the negative class, and its gradient.

    It ranges from the logistic loss, as ``forgiveness`` approaches 0, to the sigmoid loss at 1.
    The loss is bounded, which keeps the model from fitting the words of mislabelled texts.
    """
    powered_probs = sigmoid(-margins) ** forgiveness
    return (1 - powered_probs) / forgiveness, powered_probs * sigmoid(margins)


def compute_risk_gradients(
    margins: np.ndarray,
    is_confirmed: np.ndarray,
    prior: float,
    forgiveness: float,
    sample_weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the per-margin gradients used to minimise the non-negative risk estimate.

    ``sample_weights`` scale the losses. The prior holds if a text has equal weight under both labels.
    """
    toxic_weights = sample_weights * prior * is_confirmed / is_confirmed.sum()
    clean_weights = (
        sample_weights * ~is_confirmed / (~is_confirmed).sum() - toxic_weights
    )
    losses, gradients = _negative_class_loss(margins, forgiveness)
    if clean_weights @ losses < 0:
        return -clean_weights * gradients
    return (
        clean_weights * gradients
        - toxic_weights * _negative_class_loss(-margins, forgiveness)[1]
    )


def _fit_linear(
    features: SparseFeatures,
    is_confirmed: np.ndarray,
    prior: float,
    forgiveness: float,
    penalties: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Fit an L1-regularised linear classifier and return its weights, followed by the bias."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        margins = features.times(weights) + weights[-1]
        margin_gradients = compute_risk_gradients(
            margins, is_confirmed, prior, forgiveness, sample_weights
        )
        return np.append(
            features.transposed_times(margin_gradients, len(penalties)) + penalties,
            margin_gradients.sum(),
        )

    zeros = np.zeros(len(penalties))
    initial_weights = np.append(zeros, np.log(prior / (1 - prior)))
    return minimise_with_adam(
        compute_gradient,
        initial_weights,
        _STEPS,
        _RATE,
        lowest=np.append(zeros, -np.inf),
    )


def fit_toxicity(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_rows: int = 20_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on up to ``max_rows`` texts each from ``confirmed`` (toxic) and ``unlabelled``.

    Each input is deduplicated separately, so ``prior`` is the fraction of distinct unlabelled texts
    that are toxic. Null texts are treated as empty. If either input is empty, or the prior is 0 or
    1, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must be between 0 and 1")
    samples = [_sample_texts(df, max_rows, seed) for df in (confirmed, unlabelled)]
    n_confirmed, n_unlabelled = (df.count() for df in samples)
    if not (n_confirmed and n_unlabelled and 0 < prior < 1):
        log_odds = np.log((prior + 1e-12) / (1 - prior + 1e-12))
        return ToxicityModel(HashSet.of(np.zeros(0, np.uint64)), np.zeros(0), log_odds)

    training_df = with_constants(samples[0], is_confirmed=True).union(
        with_constants(samples[1], is_confirmed=False)
    )
    clusters = _cluster_near_duplicates(training_df)
    vocabulary, log_likelihood_ratios = _select_cues(training_df, clusters, prior)
    features, is_confirmed = collect_features(
        training_df, lambda texts: _count_terms(texts, vocabulary), "is_confirmed"
    )
    # Penalise a term more heavily if its frequency in the confirmed texts could be due to chance.
    penalties = prior / n_confirmed / log_likelihood_ratios
    sample_weights = 1 / clusters["size"].to_numpy()
    classifiers = [
        _fit_linear(
            features,
            is_confirmed,
            prior,
            forgiveness,
            l1_strength * penalties,
            sample_weights,
        )
        for forgiveness, l1_strength in _CLASSIFIER_PARAMS
    ]
    weights = np.mean(classifiers, axis=0)
    return ToxicityModel(vocabulary, weights[:-1], weights[-1])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score a whole text from 0 to 1. Null and empty texts get the model's minimum score."""
    score_udf = make_text_udf(lambda texts: pa.array(model.scores(texts)), "double")
    return score_udf(make_valid_utf8(text))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows whose text scores below ``threshold``, leaving all columns unchanged."""
    return docs.where(toxicity(col("text"), model) < threshold)
