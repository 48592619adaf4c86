"""Tests for suffix arrays and benchmark decontamination against brute-force references."""

import random
import re
from unittest.mock import patch

import numpy as np
import pytest

from tailrace.frames import create_literal_df
from tailrace.llm import decontamination
from tailrace.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from tailrace.llm.suffix_array import SuffixArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    records,
    add_conflicting_columns,
)
from tests.support import sort_rows, rows_of


def benchmark(spark, rows):
    return create_literal_df(spark, rows, "item_id long, text string").repartition(2)


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xFF]+", (text or "").encode().lower())


def common_prefix_length(left, right):
    mismatches = (
        n for n, (a, b) in enumerate(zip(left, right, strict=False)) if a != b
    )
    return next(mismatches, min(len(left), len(right)))


def generate_repetitive_text(rng, max_words):
    return "".join(rng.choices(["a ", "B,", "é\n", "a-"], k=rng.randrange(max_words)))


@pytest.mark.parametrize("n_symbols", [1, 2, 5, 2**40])
def test_suffix_array_sorts_suffixes_and_finds_longest_matches(n_symbols):
    rng = random.Random(n_symbols)
    text = [*(rng.randrange(n_symbols) for _ in range(150)), n_symbols]
    suffix_array = SuffixArray(np.array(text))
    assert suffix_array.starts.tolist() == sorted(
        range(len(text)), key=lambda n: text[n:]
    )

    query = [*text[20:110], *(rng.randrange(n_symbols) for _ in range(70)), -1]
    matches = suffix_array.search(np.array(query)).longest(
        np.arange(len(query)), np.full(len(query), 999)
    )
    for start, (length, low, high) in enumerate(zip(*matches, strict=True)):
        prefix_lengths = [
            common_prefix_length(query[start:], text[n:]) for n in range(len(text))
        ]
        assert length == max(prefix_lengths)
        assert sorted(suffix_array.starts[low:high]) == [
            n for n, k in enumerate(prefix_lengths) if k == length
        ]


@pytest.mark.parametrize("shard_bytes", [300, 2**20])
def test_overlap_matches_brute_force(spark, shard_bytes):
    rng = random.Random(0)
    repetitive_texts = [f"a b {generate_repetitive_text(rng, 25)}" for _ in range(9)]
    items = list(enumerate([None, "...", "NEXT line", *repetitive_texts]))
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_repetitive_text(rng, 80) for _ in range(60)),
        items[-1][1] * 2,
    ]
    docs = add_conflicting_columns(
        documents(spark, enumerate(texts)), "n_words", "item_ids"
    )
    result_df = find_contamination(
        docs, benchmark(spark, items * 2), shard_bytes=shard_bytes
    )

    rows_by_id = records(result_df, "doc_id")
    for doc_id, words in enumerate(map(words_of, texts)):
        hit_positions, matched_item_ids = set(), set()
        for item_id, item_words in (
            (n, words_of(text)) for n, text in items if words_of(text)
        ):
            ngram_size = min(len(item_words), 10)
            ngrams = [
                item_words[n : n + ngram_size]
                for n in range(len(item_words) - ngram_size + 1)
            ]
            for start in (
                n for n in range(len(words)) if words[n : n + ngram_size] in ngrams
            ):
                hit_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(str(item_id))
        row = rows_by_id[doc_id]
        assert (row["n_words"], row["n_hit"]) == (len(words), len(hit_positions))
        assert row["item_ids"] == sorted(matched_item_ids)
        spans = (
            range(s["first_word"], s["first_word"] + s["n_words"])
            for s in row["hit_spans"]
        )
        assert [n for span in spans for n in span] == sorted(hit_positions)
    assert 5 < sum(row["n_hit"] > 0 for row in rows_by_id.values()) < len(texts) - 5


def test_contamination_threshold_is_ten_words(spark):
    item_words = generate_text(30, seed=9).split()
    clean_rows = [
        (1, " ".join(item_words[:9])),
        (2, " ".join(item_words[9:18])),
        (None, None),
        (None, None),
    ]
    contaminated_rows = [
        (3, f"{generate_text(400_000)} {' '.join(item_words[5:15]).upper()}"),
        (4, "an unnamed item"),
    ]
    docs = add_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows, partitions=1), "n_hit"
    )
    clean_df = drop_contaminated(
        docs, benchmark(spark, [(1, " ".join(item_words)), (None, "unnamed")])
    )
    assert rows_of(clean_df) == sort_rows((*row, "mine", "mine") for row in clean_rows)


def test_finds_longest_match_across_shards(spark):
    item_words = generate_text(5000, seed=4, syllables="xa yo zu qi we").split()
    excerpts = {
        7: item_words[10:4000],
        3: item_words[10:4000],
        1: item_words[:3989],
        2: ["tiny"],
    }
    docs = documents(
        spark,
        [(n, f"{generate_text(n)} {' '.join(words)}") for n, words in excerpts.items()],
    )
    benchmark_df = benchmark(
        spark, [(1, " ".join(item_words)), (2, "a tiny one"), (3, "absent"), (4, None)]
    )
    actual = rows_of(longest_matches(docs, benchmark_df, shard_bytes=1000))
    assert actual == [("1", 3990, 10, 3, 3), ("2", 1, 1, 2, 2)]


@pytest.mark.parametrize(("kept_bytes", "is_kept"), [(2**30, True), (3 * 2**19, False)])
def test_benchmark_is_reread_only_when_over_cache_limit(spark, kept_bytes, is_kept):
    benchmark_df = benchmark(spark, [(n, "seven.. " * 2**16) for n in range(6)])
    stored_benchmark = decontamination.store_benchmark(benchmark_df, kept_bytes)

    def summarize_blocks():
        return [
            (block.item_ids.to_pylist(), len(block.words))
            for block in stored_benchmark.blocks()
        ]

    first_read = summarize_blocks()
    with patch.object(
        decontamination, "connect", wraps=decontamination.connect
    ) as connect_spy:
        assert summarize_blocks() == first_read
    assert connect_spy.called != is_kept
    assert [n_words for _, n_words in first_read] == [2**17] * 3


def test_empty_tables(spark):
    assert (
        records(find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])))
        == []
    )
    assert rows_of(
        drop_contaminated(documents(spark, [(1, "a")]), benchmark(spark, []))
    ) == [(1, "a")]
