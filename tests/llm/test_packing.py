"""Tests for histogram-based sequence packing against a per-piece best-fit-decreasing reference."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tailrace.frames import create_literal_df
from tailrace.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_best_fit,
)
from tailrace.llm.tokens import TOKEN_ID_DTYPE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    add_conflicting_columns,
)
from tests.support import sort_rows, rows_of


def reference_best_fit(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return sorted(capacity - remaining for remaining in remaining_capacities)


def fills(placements):
    """Assert ``(sequence, offset, length)`` rows are contiguous; return sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def make_pieces_df(spark, lengths):
    rows = [(n % 900, 0, length) for n, length in enumerate(lengths)]
    return create_literal_df(spark, rows, "doc_id long, piece int, length long")


@pytest.mark.parametrize("capacity", [1, 7, 64, 2048])
def test_plan_matches_best_fit_decreasing(capacity):
    for rng in map(random.Random, range(30)):
        candidate_lengths = [
            rng.randint(1, capacity) for _ in range(rng.randint(1, 40))
        ]
        lengths = rng.choices(candidate_lengths, k=rng.randrange(300))
        placements = [
            (s.first_sequence + sequence, s.first_offset + slot * s.length, s.length)
            for s in plan_best_fit(Counter(lengths), capacity)
            for sequence, slot in (divmod(n, s.per_sequence) for n in range(s.n_pieces))
        ]
        assert fills(placements) == reference_best_fit(lengths, capacity)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    assert (
        len(plan_best_fit({n: rng.randrange(10**10) for n in range(1, 2049)}, 2048))
        < 10_000
    )


def test_assigns_unique_slots_with_skewed_lengths(spark):
    lengths = [7] * 3000 + [n % 50 + 1 for n in range(600)]
    pieces_df = add_conflicting_columns(
        make_pieces_df(spark, lengths), "rank", "salt", "row", "offset"
    )
    packed_df = pack_pieces(pieces_df, 50)
    assert fills(
        rows_of(packed_df, "sequence_id", "offset", "length")
    ) == reference_best_fit(lengths, 50)
    assert rows_of(packed_df.select("rank", "salt", "row").distinct()) == [
        ("mine",) * 3
    ]


def test_splits_only_oversized_documents_and_assembles_all_pieces(
    spark, encoder, ids_of
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, " a" * 63),
        (11, " a" * 64),
        (12, generate_text(20_000)),
    ]
    rows += [(None, "twice")] * 2
    docs = add_conflicting_columns(documents(spark, rows), "length", "ids")
    packed_df = pack_pieces(tokenize_and_split(docs, encoder, 64), 64)
    assert rows_of(packed_df, "doc_id", "piece", "start", "ids") == sort_rows(
        (doc_id, start // 64, start, token_ids[start : start + 64].tobytes())
        for doc_id, token_ids in (
            (n, np.array(ids_of(text), TOKEN_ID_DTYPE)) for n, text in rows
        )
        for start in range(0, len(token_ids), 64)
    )
    sequences = records(assemble_sequences(packed_df), "sequence_id")
    for piece in records(packed_df):
        sequence = sequences[piece["sequence_id"]]
        assert sequence["ids"][4 * piece["offset"] :].startswith(piece["ids"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(piece["offset"])]
            == piece["doc_id"]
        )


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_pieces_df(spark, [0, 1, 8, 9, None]), 8)
