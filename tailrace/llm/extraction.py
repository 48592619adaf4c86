"""Main text extraction from web pages using a graphical model over the DOM.

Each :mod:`~tailrace.llm.dom` node has a binary label for whether it contains main text. Its
features give a unary score, and learned pairwise potentials couple it to its parent, so a one-word
paragraph is kept with its article and a long comment is dropped with its thread.
:mod:`~tailrace.llm.tree_crf` computes each block's marginal probability.
"""

from __future__ import annotations

from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailrace.llm.batches import to_list_array, make_text_udf, to_struct_array
from tailrace.llm.columns import sanitized_text, with_struct_fields
from tailrace.llm.dom import Forest
from tailrace.llm.html_blocks import ARTICLE, KINDS
from tailrace.llm.tree_crf import TreeModel, Trees, fit_tree_model

MAX_TRAINING_PAGES = 2000
MAX_TRAINING_BYTES = 32 * 2**20

_CHUNK_BYTES = 2**20


def train_extractor(
    labelled_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> TreeModel:
    """Fit the model on the ``html`` and ``main_text`` (one line per block) columns.

    Training runs in memory on a sample capped at ``max_pages`` rows and ``max_bytes`` bytes. Rows
    with a null ``main_text`` are skipped as unlabelled, and the rest are deduplicated. With no
    labelled pages, the model rates both labels equally for every block and extracts nothing.
    """
    training_df = labelled_df.filter(F.col("main_text").isNotNull()).select(
        sanitized_text("html").alias("html"),
        sanitized_text("main_text").alias("main_text"),
    )
    row_bytes = F.octet_length("html") + F.octet_length("main_text")
    cumulative_bytes = F.sum(row_bytes).over(
        Window.orderBy(F.xxhash64("html", "main_text"))
    )
    sample_df = sample_rows(
        training_df.filter(row_bytes <= max_bytes), max_pages
    ).withColumn("so_far", cumulative_bytes)
    pages = sample_df.filter(F.col("so_far") <= max_bytes).toArrow()

    forest = Forest(pages["html"].to_pylist())
    labels = forest.below(_align_blocks(forest, pages["main_text"].to_pylist())) > 0
    trees = Trees(forest.parent, forest.depth)
    return fit_tree_model(trees, forest.features(), forest.kind, labels, len(KINDS))


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``text``: the blocks of ``html`` whose marginal exceeds ``threshold``, one per line.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null
    or empty HTML yields an empty string. Malformed markup gets browser-style error recovery at the
    block level. Each page is scored in full and independently, so ids and duplicate rows do not
    affect the result.
    """
    extract_udf = make_text_udf(
        partial(_extract_text, model, threshold), "text string", _CHUNK_BYTES
    )
    return with_struct_fields(pages, extract_udf(sanitized_text("html")))


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add ``main_text`` for pages with exactly one ``<article>``, and null for all others.

    This provides training labels without manual annotation, but only for similar layouts.
    """
    label_udf = make_text_udf(_extract_article_text, "main_text string", _CHUNK_BYTES)
    return with_struct_fields(pages, label_udf(sanitized_text("html")))


def sample_rows(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by hash, independent of partitioning."""
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(2**40))
    fraction = 2 * limit / max(df.count(), 1)
    return (
        df.filter(row_hash < fraction * 2**40).distinct().orderBy(row_hash).limit(limit)
    )


def _extract_text(model: TreeModel, threshold: float, pages: pa.Array) -> pa.Array:
    forest = Forest(pages.to_pylist())
    beliefs = model.beliefs(
        Trees(forest.parent, forest.depth), forest.features(), forest.kind
    )
    return to_struct_array(text=_join_blocks(forest, beliefs.on > threshold))


def _extract_article_text(pages: pa.Array) -> pa.Array:
    forest = Forest(pages.to_pylist())
    is_candidate = ~forest.within(forest.furniture())
    is_article = (forest.kind == ARTICLE) & is_candidate
    text = _join_blocks(forest, forest.within(is_article) & is_candidate)
    return to_struct_array(
        main_text=pc.if_else(forest.below(is_article)[forest.roots] == 1, text, None)
    )


def _join_blocks(forest: Forest, node_mask: np.ndarray) -> pa.Array:
    leaf_mask = node_mask[forest.leaves]
    offsets = np.searchsorted(forest.leaves[leaf_mask], [*forest.roots, len(node_mask)])
    return pc.binary_join(
        to_list_array(pa.array(forest.texts, pa.string()).filter(leaf_mask), offsets),
        "\n",
    )


def _align_blocks(forest: Forest, main_texts: list[str]) -> np.ndarray:
    """Flag the blocks matching each page's main text, using order to disambiguate duplicates."""
    is_matched = np.zeros(len(forest.kind), bool)
    offsets = np.searchsorted(forest.leaves, [*forest.roots, len(is_matched)])
    for start, end, main_text in zip(
        offsets[:-1], offsets[1:], main_texts, strict=True
    ):
        lines = [" ".join(line.split()) for line in main_text.split("\n")]
        matcher = SequenceMatcher(None, forest.texts[start:end], lines, autojunk=False)
        for match_start, _, size in matcher.get_matching_blocks():
            is_matched[
                forest.leaves[start + match_start : start + match_start + size]
            ] = True
    return is_matched
