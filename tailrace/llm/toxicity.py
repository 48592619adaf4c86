"""Multi-label toxicity classification with a chain of linear classifiers.

Each classifier takes as features a document's predictive words and stems, plus the probabilities
from all earlier classifiers. Training uses out-of-fold probabilities, with each row held out of
both feature selection and fitting, so later classifiers rely on them only as far as they
generalize. Word features are binary and not length-normalized: a few insults carry the same weight
in a long document as in a short one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrace.llm.batches import (
    Batches,
    chunk_batches,
    to_list_array,
    parent_indices,
    make_text_udf,
)
from tailrace.llm.columns import sanitized_text, with_struct_fields
from tailrace.llm.logistic import Feature, fit_lasso, sigmoid
from tailrace.llm.words import (
    byte_classes,
    vocabulary_indices,
    split_words,
    add_affixes,
)
from tailrace.sources.scratch import materialized

# Treat punctuation runs as words, since they occur in spam and obfuscated insults.
_WORD = byte_classes(rb"[0-9a-z\x80-\xFF]", rb"[!-~]")
# Prefixes of these lengths serve as stems, so rare variants of a word share a feature.
_STEM_CHARS = (4, 6)


@dataclass(frozen=True)
class ChainSettings:
    """Training settings for a classifier chain.

    Training uses at most ``max_labelled`` rows, sampled by id hash. Each classifier selects up to
    ``max_words`` words that are at least ``min_lift`` times as frequent in positive examples as in
    negative ones and reach ``min_chi_square``. The row and word limits also cap the size of the
    in-memory training matrix.
    """

    max_labelled: int = 50_000
    max_words: int = 1000
    min_lift: float = 4.0
    min_chi_square: float = 10.0
    n_folds: int = 4
    penalty: float = 0.05


@dataclass(frozen=True)
class ClassifierChain:
    """Linear models in chain order; row ``n`` of each array belongs to category ``n``."""

    categories: tuple[str, ...]
    vocabulary: pa.Array
    intercepts: np.ndarray
    earlier_weights: np.ndarray
    word_weights: np.ndarray


def train_chain(
    docs_df: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Train a chain on ``categories`` in order, each a 0/1 or boolean column of ``labels_df``.

    A null label excludes the row from that classifier only, and labels without a document are
    ignored. Duplicate texts are merged into one example, positive if any duplicate is. A category
    with no positive examples always predicts a probability below 0.5.
    """
    n_links = len(categories)
    with materialized(
        _build_training_examples(docs_df, labels_df, categories, settings)
    ) as examples_df:
        ranked_words = _rank_predictive_words(examples_df, n_links, settings).toArrow()
        ranked_words = ranked_words.sort_by(
            [("rank", "ascending"), ("word", "ascending")]
        )
        vocabulary = pc.unique(ranked_words["word"])
        encode_udf = make_text_udf(
            partial(_encode_word_indices, vocabulary), "array<int>"
        )
        train_data = examples_df.select(
            "key", "fold", "labels", encode_udf("text").alias("words")
        )
        # The limit matters only if several texts share a labelled id.
        train_data = train_data.orderBy("key").limit(settings.max_labelled).toArrow()

    labels = (
        pc.list_flatten(train_data["labels"])
        .fill_null(-1)
        .to_numpy()
        .reshape(-1, n_links)
    )
    folds = train_data["fold"].to_numpy()
    row_indices = np.arange(len(train_data))
    word_features = _build_word_features(
        train_data["words"].combine_chunks(), len(vocabulary)
    )
    word_ids = vocabulary_indices(ranked_words["word"], vocabulary)
    word_links = ranked_words["link"].to_numpy()
    word_holdouts = ranked_words["left_out"].to_numpy()
    oof_features: list[Feature] = []

    def fit_link(
        link: int, holdout_fold: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        selected_ids = word_ids[(word_links == link) & (word_holdouts == holdout_fold)]
        features = [*oof_features, *(word_features[i] for i in selected_ids)]
        train_mask = (labels[:, link] >= 0) & (folds != holdout_fold)
        return selected_ids, *fit_lasso(
            features, labels[:, link] == 1, train_mask, settings.penalty
        )

    intercepts = np.zeros(n_links)
    earlier_weights = np.zeros((n_links, n_links))
    word_weights = np.zeros((n_links, len(vocabulary)))
    for link in range(n_links):
        if link:
            margins = np.array(
                [fit_link(link - 1, fold)[2] for fold in range(settings.n_folds)]
            )
            oof_features.append(
                Feature(row_indices, sigmoid(margins[folds, row_indices]))
            )
        selected_ids, weights, _ = fit_link(link, settings.n_folds)
        intercepts[link], earlier_weights[link, :link] = (
            weights[0],
            weights[1 : link + 1],
        )
        word_weights[link, selected_ids] = weights[link + 1 :]
    return ClassifierChain(
        tuple(categories), vocabulary, intercepts, earlier_weights, word_weights
    )


def score_toxicity(
    docs_df: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add a boolean ``<name>`` column and a ``<name>_score`` probability for each category.

    Scores depend only on the full text, so null ids and duplicate rows have no effect.
    Null or empty text scores the same as text with no vocabulary words.
    """
    predict_udf = make_text_udf(partial(_predict_probabilities, chain), "array<double>")

    def build_score_struct(scores: Column) -> Column:
        pairs = [
            ((scores[i] > threshold).alias(name), scores[i].alias(f"{name}_score"))
            for i, name in enumerate(chain.categories)
        ]
        return F.struct(*(column for pair in pairs for column in pair))

    return with_struct_fields(
        docs_df,
        F.transform(F.array(predict_udf(sanitized_text())), build_score_struct)[0],
    )


def _build_training_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings,
) -> DataFrame:
    label_array = F.array(
        *(F.col(name).cast("boolean").cast("int") for name in categories)
    )
    sample_df = (
        labels_df.select("doc_id", label_array.alias("labels"))
        .dropna(subset="doc_id")
        .distinct()
    )
    sample_df = sample_df.orderBy(F.xxhash64("doc_id"), "labels").limit(
        settings.max_labelled
    )
    merged_labels = F.array(
        *(F.max(F.col("labels")[i]) for i in range(len(categories)))
    )
    return (
        docs_df.select("doc_id", sanitized_text().alias("text"))
        .join(F.broadcast(sample_df), "doc_id")
        .groupBy("text")
        .agg(merged_labels.alias("labels"))
        .withColumn("key", F.xxhash64("text"))
        .withColumn("fold", F.pmod("key", F.lit(settings.n_folds)))
    )


def _rank_predictive_words(
    examples_df: DataFrame, n_links: int, settings: ChainSettings
) -> DataFrame:
    """Rank words by chi-square per classifier and holdout fold; fold ``n_folds`` uses all rows."""
    link_folds = [
        (link, fold) for link in range(n_links) for fold in range(settings.n_folds + 1)
    ]

    def count_label(link: int, holdout_fold: int, label: int) -> Column:
        return F.count_if(
            (F.col("labels")[link] == label) & (F.col("fold") != holdout_fold)
        )

    count_exprs = {
        name: F.array(
            *(count_label(*pair, label).cast("double") for pair in link_folds)
        ).alias(name)
        for name, label in (("positive", 1), ("negative", 0))
    }
    totals = examples_df.agg(*count_exprs.values()).first()
    count_structs = [
        F.struct(
            F.lit(link).alias("link"),
            F.lit(holdout_fold).alias("left_out"),
            *(F.col(name)[i].alias(name) for name in count_exprs),
            *(F.lit(totals[name][i]).alias(f"all_{name}") for name in count_exprs),
        )
        for i, (link, holdout_fold) in enumerate(link_folds)
    ]
    n_pos = F.col("positive")
    n_neg = F.col("negative")
    total_pos = F.col("all_positive")
    total_neg = F.col("all_negative")
    n_rows = total_pos + total_neg
    doc_freq = n_pos + n_neg
    chi_square = F.try_divide(
        n_rows * (n_pos * total_neg - n_neg * total_pos) ** 2,
        doc_freq * (n_rows - doc_freq) * total_pos * total_neg,
    )
    rank_window = Window.partitionBy("link", "left_out").orderBy(
        chi_square.desc(), "word"
    )
    return (
        examples_df.mapInArrow(
            _with_words, "fold long, labels array<int>, words array<string>"
        )
        .withColumn("word", F.explode("words"))
        .groupBy("word")
        .agg(*count_exprs.values())
        .filter(F.array_max("positive") >= 2)
        .select("word", F.inline(F.array(*count_structs)))
        .filter(n_pos * total_neg >= settings.min_lift * n_neg * total_pos)
        .filter((n_pos >= 2) & (chi_square >= settings.min_chi_square))
        .select(
            "link", "left_out", "word", F.row_number().over(rank_window).alias("rank")
        )
        .filter(F.col("rank") <= settings.max_words)
    )


def _index_words(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary (built if omitted), each text's distinct word ids and their offsets."""
    words, offsets = split_words(texts, _WORD)
    encoded = pc.dictionary_encode(words)
    lowercased = pc.utf8_lower(encoded.dictionary).cast(pa.string())
    stems = [_stem_words(lowercased, n_chars) for n_chars in _STEM_CHARS]
    terms = pa.concat_arrays([lowercased, *stems])
    vocabulary = pc.unique(terms) if vocabulary is None else vocabulary
    word_ids = vocabulary_indices(terms, vocabulary).reshape(1 + len(stems), -1)[
        :, encoded.indices.to_numpy()
    ]
    packed_pairs = np.sort((parent_indices(offsets) << 32 | word_ids)[word_ids >= 0])
    doc_indices, word_ids = np.divmod(
        packed_pairs[np.diff(packed_pairs, prepend=-1) != 0], 2**32
    )
    return vocabulary, word_ids, np.searchsorted(doc_indices, np.arange(len(texts) + 1))


def _stem_words(words: pa.Array, n_chars: int) -> pa.Array:
    stems = add_affixes(pc.utf8_slice_codeunits(words, 0, n_chars), "", " …")
    return pc.if_else(pc.greater(pc.utf8_length(words), n_chars), stems, words)


def _with_words(batches: Batches) -> Batches:
    for batch in chunk_batches(batches, "text"):
        vocabulary, word_ids, offsets = _index_words(batch["text"])
        doc_words = to_list_array(vocabulary.take(word_ids), offsets)
        yield batch.select(["fold", "labels"]).append_column("words", doc_words)


def _encode_word_indices(vocabulary: pa.Array, texts: pa.Array) -> pa.Array:
    _, word_ids, offsets = _index_words(texts, vocabulary)
    return to_list_array(word_ids.astype(np.int32), offsets)


def _build_word_features(doc_word_ids: pa.ListArray, n_words: int) -> list[Feature]:
    word_ids = doc_word_ids.flatten().to_numpy()
    row_indices = pc.list_parent_indices(doc_word_ids).to_numpy()
    order = np.argsort(word_ids, kind="stable")
    offsets = np.searchsorted(word_ids[order], np.arange(n_words))
    return [Feature(rows) for rows in np.split(row_indices[order], offsets)[1:]]


def _predict_probabilities(chain: ClassifierChain, texts: pa.Array) -> pa.Array:
    _, word_ids, offsets = _index_words(texts, chain.vocabulary)
    doc_indices = parent_indices(offsets)
    n_links = len(chain.categories)
    probabilities = np.zeros((len(texts), n_links))
    for link in range(n_links):
        word_margin = np.bincount(
            doc_indices, chain.word_weights[link, word_ids], len(texts)
        )
        chain_margin = (probabilities * chain.earlier_weights[link]).sum(axis=1)
        probabilities[:, link] = sigmoid(
            chain.intercepts[link] + word_margin + chain_margin
        )
    return to_list_array(probabilities.ravel(), np.arange(len(texts) + 1) * n_links)
