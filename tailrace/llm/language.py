"""Language identification that models each document as a mixture of languages.

Each word is drawn from one language, with a likelihood computed from its byte n-grams.
Expectation-maximisation (EM) estimates a document's mixture weights. Backward elimination then
repeatedly drops the lowest-weight language and selects the set with the best penalised likelihood.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrace.llm.batches import (
    CHUNK_BYTES,
    Batches,
    lengths_to_offsets,
    chunk_batches,
    to_list_array,
    parent_indices,
    make_text_udf,
    to_struct_array,
    to_bytes,
)
from tailrace.llm.columns import sanitized_text, with_struct_fields
from tailrace.llm.words import byte_classes, split_words, add_affixes

UNDETERMINED = "und"

# Together with the bucket count, this caps the model sent to every task at 128 MiB.
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_NGRAM_ORDERS = (2, 3, 4, 5)
_WORD_BYTE_CLASSES = byte_classes(rb"[a-z\x80-\xFF]")
_FIBONACCI_MULTIPLIER = 0x9E3779B97F4A7C15

# Interpolation weight of the pooled n-gram distribution when smoothing each language.
_SMOOTHING = 0.01
# Minimum word likelihood relative to its best language, since names are shared across languages.
_LIKELIHOOD_FLOOR = 1e-4

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed n-grams, with one row per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class MixtureSettings:
    """Settings for inferring a document's language mixture.

    Each selected language lowers the score by ``penalty`` times the log of the word count.
    """

    max_mixed: int = 4
    n_iterations: int = 8
    penalty: float = 3.0


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train on the n-gram counts of rows with a non-null ``lang``. Rows are not deduplicated.

    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels. Labels with no words are omitted.
    """
    training_df = labelled_df.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    training_df = training_df.filter(F.col("lang").isNotNull())
    if training_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    totals = (
        training_df.mapInArrow(_count_ngrams, "lang string, bucket long, count double")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((len(languages), 2**_BUCKET_BITS))
    lang_idx = pc.index_in(totals["lang"], languages).to_numpy()
    counts[lang_idx, totals["bucket"].to_numpy()] = totals["count"].to_numpy()

    lang_probs = counts / counts.sum(axis=1, keepdims=True)
    pooled_probs = (lang_probs.sum(axis=0) + 2.0**-_BUCKET_BITS) / (len(languages) + 1)
    smoothed_probs = (1 - _SMOOTHING) * lang_probs + _SMOOTHING * pooled_probs
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(smoothed_probs).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, settings: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``mixture`` to each row, based only on its text.

    ``mixture`` lists the selected languages by descending share of the words, and the other two
    columns hold its first entry. Ties are broken by label sort order. Text that is null or has no
    letters is labelled ``und`` with score 0 and an empty mixture, as is all text if the model has
    no languages.
    """
    chunk_bytes = CHUNK_BYTES * 16 // max(len(model.languages), 32)
    predict_udf = make_text_udf(
        partial(_predict, model, settings), _PREDICTION_SCHEMA, chunk_bytes
    )
    return with_struct_fields(docs, predict_udf(sanitized_text()))


def infer_mixtures(
    likelihoods: np.ndarray, offsets: np.ndarray, settings: MixtureSettings
) -> np.ndarray:
    """Return mixture weights with one row per candidate language and one column per document.

    ``likelihoods`` has one column per word, and every document must have at least one word.
    Languages not selected for a document have weight 0.
    """
    n_words, starts = np.diff(offsets), offsets[:-1]
    weights = np.ones((len(likelihoods), len(n_words)), np.float32)
    best_weights = weights.copy()
    best_scores = np.full(len(n_words), -np.inf)
    for n_languages in range(len(likelihoods), 0, -1):
        weights /= weights.sum(axis=0)
        for _ in range(settings.n_iterations if n_languages > 1 else 0):
            responsibility = np.repeat(weights, n_words, axis=1) * likelihoods
            responsibility /= responsibility.sum(axis=0)
            weights = np.add.reduceat(responsibility, starts, axis=1)
            weights /= weights.sum(axis=0)

        mixture_likelihoods = (np.repeat(weights, n_words, axis=1) * likelihoods).sum(
            axis=0
        )
        scores = np.add.reduceat(np.log(mixture_likelihoods), starts, dtype=np.float64)
        scores -= settings.penalty * n_languages * np.log1p(n_words)
        improved = scores > best_scores
        best_weights[:, improved], best_scores[improved] = (
            weights[:, improved],
            scores[improved],
        )

        min_weight_idx = np.argsort(-weights, axis=0, kind="stable")[n_languages - 1]
        weights[min_weight_idx, np.arange(len(n_words))] = 0
    return best_weights


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the hash bucket and word index of every n-gram."""
    data, offsets = to_bytes(add_affixes(pc.utf8_lower(words), " ", " "))
    word_idx = parent_indices(offsets)
    remaining_bytes = offsets[1:][word_idx] - np.arange(len(data))
    packed = np.zeros(len(data), np.uint64)
    for order in range(1, max(_NGRAM_ORDERS) + 1):
        packed = packed << 8 | np.roll(data, 1 - order)
        if order in _NGRAM_ORDERS:
            in_bounds = remaining_bytes >= order
            buckets = packed[in_bounds] * _FIBONACCI_MULTIPLIER >> 64 - _BUCKET_BITS
            yield buckets.view(np.int64), word_idx[in_bounds]


def _count_ngrams(batches: Batches) -> Batches:
    counts = defaultdict(lambda: np.zeros(2**_BUCKET_BITS))
    for batch in chunk_batches(batches, "text"):
        for lang in pc.unique(batch["lang"]):
            words, _ = split_words(
                batch["text"].filter(pc.equal(batch["lang"], lang)), _WORD_BYTE_CLASSES
            )
            distinct_words, frequencies = pc.value_counts(words).flatten()
            for buckets, word_idx in _hash_ngrams(distinct_words):
                weights = frequencies.to_numpy()[word_idx]
                counts[lang.as_py()] += np.bincount(buckets, weights, 2**_BUCKET_BITS)
    for lang, bucket_counts in counts.items():
        nonzero_idx = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero_idx)),
                "bucket": nonzero_idx,
                "count": bucket_counts[nonzero_idx],
            }
        )


def _word_likelihoods(model: LanguageModel, words: pa.Array) -> np.ndarray:
    log_likelihoods = np.zeros((len(model.languages), len(words)), np.float32)
    for buckets, word_idx in _hash_ngrams(words):
        for total, log_probs in zip(
            log_likelihoods, model.log_probabilities, strict=True
        ):
            total += np.bincount(word_idx, log_probs[buckets], len(words))
    # Average over the n-gram orders, since they all cover the same bytes.
    return np.exp(
        (log_likelihoods - log_likelihoods.max(axis=0)) / len(_NGRAM_ORDERS)
    ) + np.float32(_LIKELIHOOD_FLOOR)


def _ranked_mixtures(
    model: LanguageModel, settings: MixtureSettings, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return language indices and mixture weights, one row per text, by descending weight."""
    words, offsets = split_words(texts, _WORD_BYTE_CLASSES)
    encoded = pc.dictionary_encode(words)
    word_idx = encoded.indices.to_numpy()
    likelihoods = _word_likelihoods(model, encoded.dictionary)
    # Select each text's candidates with one EM step from uniform weights over all languages.
    expected_counts = [
        np.add.reduceat(row[word_idx], offsets[:-1])
        for row in likelihoods / likelihoods.sum(0)
    ]
    candidates = np.argsort(-np.array(expected_counts), axis=0, kind="stable")[
        : settings.max_mixed
    ]
    candidate_likelihoods = likelihoods[
        np.repeat(candidates, np.diff(offsets), axis=1), word_idx
    ]
    weights = infer_mixtures(candidate_likelihoods, offsets, settings)
    order = np.argsort(-weights, axis=0, kind="stable")
    return (
        np.take_along_axis(candidates, order, 0).T,
        np.take_along_axis(weights, order, 0).T,
    )


def _predict(
    model: LanguageModel, settings: MixtureSettings, texts: pa.Array
) -> pa.Array:
    labels = pa.array([*model.languages, UNDETERMINED])
    n_candidates = max(1, min(settings.max_mixed, len(model.languages)))
    lang_idx = np.full((len(texts), n_candidates), len(model.languages))
    weights = np.zeros((len(texts), n_candidates))
    rows_with_letters = np.flatnonzero(pc.match_substring_regex(texts, r"\p{L}"))
    if len(rows_with_letters) and model.languages:
        mixtures = _ranked_mixtures(model, settings, texts.take(rows_with_letters))
        lang_idx[rows_with_letters], weights[rows_with_letters] = mixtures
    is_selected = weights > 0
    entries = to_struct_array(
        lang=labels.take(lang_idx[is_selected]), share=weights[is_selected]
    )
    return to_struct_array(
        lang_pred=labels.take(lang_idx[:, 0]),
        score=weights[:, 0],
        mixture=to_list_array(entries, lengths_to_offsets(is_selected.sum(axis=1))),
    )
