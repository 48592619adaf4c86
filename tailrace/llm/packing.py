"""Best-fit packing of documents into training sequences, planned from a length histogram.

The plan depends only on the number of pieces of each length, so its size is bounded by the sequence
length regardless of corpus size. Pieces are then joined to their slots by length and rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailrace.frames import create_literal_df
from tailrace.llm.batches import (
    Batches,
    lengths_to_offsets,
    chunk_batches,
    from_bytes,
    parent_indices,
)
from tailrace.llm.columns import document_id, sanitized_text
from tailrace.llm.tokens import Encoder
from tailrace.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

# Salt the ranking window to avoid skew, since most pieces may have the same length.
_SALT_BUCKETS = 1024

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOTS_SCHEMA = (
    "length long, first_rank long, n_pieces long, "
    "first_sequence long, per_sequence long, first_offset long"
)


class Slots(NamedTuple):
    """Assigns a rank range of one length to consecutive sequences, ``per_sequence`` pieces each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split those longer than ``capacity`` into full pieces and a remainder.

    Returns ``doc_id``, ``piece``, ``start`` (token offset in the document), ``length`` and ``ids``.
    Null or empty text yields one piece containing only the end token. Null and duplicate document
    ids are preserved.
    """
    texts = docs.select(document_id().alias("doc_id"), sanitized_text().alias("text"))
    return texts.mapInArrow(partial(_split_batches, encoder, capacity), _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    Sequences are numbered from 0 and filled without gaps. Other columns are passed through, and
    duplicate rows get separate slots. A length outside 1 to ``capacity`` raises ``ValueError``.
    """
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_SALT_BUCKETS))
    pieces = pieces.drop("sequence_id", "offset")
    salted_df = materialize(
        pieces.select("length", salt.alias("salt"), F.struct("*").alias("row"))
    )

    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(salted_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not 1 to {capacity} tokens long"
        )
    slots_df = create_literal_df(
        pieces.sparkSession, plan_best_fit(histogram, capacity), _SLOTS_SCHEMA
    )

    slot_index = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_length(salted_df)
        .join(F.broadcast(slots_df), "length")
        .filter((slot_index >= 0) & (slot_index < F.col("n_pieces")))
        .select(
            "row.*",
            F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            (
                F.col("first_offset")
                + slot_index % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with token ids and document offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_df.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Identically filled sequences form a run that is processed in one step. Each length adds at most
    three runs, and a run holds fewer than ``sqrt(2 * capacity)`` lengths, bounding the plan size.
    """
    # Each run is (free capacity, first sequence, number of sequences); empty sequences sort last.
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length in sorted(histogram, reverse=True):
        rank = 0
        while n_remaining := histogram[length] - rank:
            free_capacity, first_sequence, n_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            # The best-fit sequence remains the best fit until this length no longer fits.
            per_sequence = min(free_capacity // length, n_remaining)
            n_used = min(n_sequences, n_remaining // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_capacity,
                )
            )
            rank += n_used * per_sequence
            insort(
                runs, (free_capacity - per_sequence * length, first_sequence, n_used)
            )
            if n_used < n_sequences:
                insort(
                    runs, (free_capacity, first_sequence + n_used, n_sequences - n_used)
                )
    return plan


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, using the salt to spread a length across tasks."""
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    offsets_df = (
        pieces.groupBy("length", "salt").count().withColumn("before", bucket_offset)
    )
    bucket_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    return (
        pieces.withColumn("number", F.row_number().over(bucket_window))
        .join(offsets_df, ["length", "salt"])
        .select("length", "row", (F.col("before") + F.col("number") - 1).alias("rank"))
    )


def _split_batches(encoder: Encoder, capacity: int, batches: Batches) -> Batches:
    for batch in chunk_batches(batches, "text"):
        token_ids, doc_offsets = encoder.encode(batch["text"])
        first_piece_indices = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
        doc_indices = parent_indices(first_piece_indices)
        piece_indices = np.arange(len(doc_indices)) - first_piece_indices[doc_indices]
        piece_offsets = np.append(
            doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids": from_bytes(token_ids, piece_offsets).cast(pa.binary()),
            }
        )
