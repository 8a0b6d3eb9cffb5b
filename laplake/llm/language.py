"""Language identification using unigram models marginalised over segmentations.

Each language is modelled as a distribution over the pieces of a shared, fixed vocabulary. A text's
likelihood is summed over all its segmentations, so no language is penalised by a particular
tokenization. The probabilities are fitted by expectation-maximisation (EM) on all training texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, when

from laplake.functions.columns import named
from laplake.llm.arrays import offsets_to_group_ids, iter_text_chunks, make_text_udf
from laplake.llm.lattice import Lattice, Vocabulary, split_units
from laplake.llm.rows import unique_column_name
from laplake.storage.scratch import materialize, short_lived_scratch

UNDETERMINED = "und"

_TEXT_BYTES = 2**22
_LATTICE_CELLS = 2**18
_SMOOTHING_WEIGHT = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probs`` has a row per piece and a column per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each lowercased text under each language."""
        units, offsets = split_units(pc.utf8_lower(texts), self.vocabulary)
        units = units.dictionary_encode()
        scores = np.zeros((len(self.languages), len(units.dictionary)))
        for chunk in iter_text_chunks(
            units.dictionary, _LATTICE_CELLS // len(self.languages) + 1
        ):
            lattice = Lattice(units.dictionary[chunk], self.vocabulary)
            scores[:, chunk] = lattice.log_likelihoods(self.log_probs).T
        text_ids = offsets_to_group_ids(offsets)
        unit_ids = units.indices.to_numpy().astype(np.int64)
        return np.column_stack(
            [np.bincount(text_ids, row[unit_ids], len(texts)) for row in scores]
        )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_units(examples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            texts = pc.utf8_lower(batch["text"])
            units = [
                split_units(texts[chunk], vocabulary)[0]
                for chunk in iter_text_chunks(texts)
            ]
            units, counts = pa.chunked_array(units).value_counts().flatten()
            languages = pa.repeat(language, len(units))
            yield pa.record_batch({"lang": languages, "unit": units, "n": counts})

    counts = examples.mapInArrow(count_units, "lang string, unit binary, n bigint")
    return materialize(
        counts.groupBy("lang", "unit").agg(F.sum("n").alias("n")), "language-units"
    )


def _expectation_step(units: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece in each language under the current model."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(model.log_probs.shape)
        for language, batch in _split_by_language(batches):
            lang_idx = model.languages.index(language)
            log_probs = model.log_probs[:, lang_idx].copy()
            weights = batch["n"].to_numpy()
            for chunk in iter_text_chunks(batch["unit"], _LATTICE_CELLS):
                lattice = Lattice(batch["unit"][chunk], model.vocabulary)
                counts[:, lang_idx] += lattice.expected_counts(
                    log_probs, weights[chunk]
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    cells = (
        units.mapInArrow(compute_expected_counts, "cell bigint, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(model.log_probs.shape)
    counts.ravel()[cells[0].to_numpy()] = cells[1].to_numpy()
    return counts


def _maximisation_step(counts: np.ndarray) -> np.ndarray:
    """Estimate piece log probabilities, smoothed across languages to avoid zero likelihoods."""
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    pooled = (probs.mean(axis=1, keepdims=True) + 1 / len(probs)) / 2
    smoothed = (1 - _SMOOTHING_WEIGHT) * probs + _SMOOTHING_WEIGHT * pooled
    return np.log(smoothed / smoothed.sum(axis=0))


def fit_languages(
    docs: DataFrame,
    vocabulary: Vocabulary,
    label: str = "lang",
    steps: int = 3,
    max_languages: int = 500,
) -> LanguageModel:
    """Fit a model on all rows with a language in the ``label`` column and a non-empty text.

    Duplicate rows each count. With no such rows, the model has no languages. It stores one parameter
    per piece and language, so more than ``max_languages`` languages raise ``ValueError``.
    """
    examples = docs.select(
        named(label).cast("string").alias("lang"), make_valid_utf8("text").alias("text")
    )
    examples = examples.where("lang IS NOT NULL AND text != ''")
    sizes = sorted(examples.groupBy("lang").count().take(max_languages + 1))
    if len(sizes) > max_languages:
        raise ValueError(f"{label} has more than {max_languages} languages")
    languages = [name for name, _ in sizes]
    counts = np.array([count for _, count in sizes])
    log_priors = np.log(counts / counts.sum())
    uniform = np.full((vocabulary.size, len(languages)), -np.log(vocabulary.size))
    model = LanguageModel(vocabulary, languages, log_priors, uniform)
    if languages:
        with short_lived_scratch(docs.sparkSession):
            units = _count_units(examples, vocabulary)
            for _ in range(steps):
                model = replace(
                    model, log_probs=_maximisation_step(_expectation_step(units, model))
                )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each row's full text, and its ``score``.

    The score is that language's posterior probability, and ties are broken by language name. Null
    texts and texts without letters get ``und`` with a score of 0, as do all texts if the model has
    no languages. Predictions depend only on the text, so duplicate rows get the same result.
    """

    def predict(texts: pa.Array) -> pa.Array:
        scores = model.log_likelihoods(texts) + model.log_priors
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        labels = pa.array(model.languages).take(scores.argmax(axis=1))
        return pa.record_batch({"lang": labels, "score": posterior}).to_struct_array()

    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    prediction_col = unique_column_name(docs, "found")
    has_letter = col("text").rlike(r"\p{L}")
    predict_udf = make_text_udf(predict, "lang string, score double", _TEXT_BYTES)
    output_cols = {
        "lang_pred": when(has_letter, col(prediction_col).lang).otherwise(UNDETERMINED),
        "score": when(has_letter, col(prediction_col).score).otherwise(0.0),
    }
    predictions = docs.withColumn(prediction_col, predict_udf(make_valid_utf8("text")))
    return predictions.withColumns(output_cols).drop(prediction_col)
