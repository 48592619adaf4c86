"""Tests for perfect hashing, and for line deduplication against a pure-Python reference."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tailrace.llm import line_dedup
from tailrace.llm.perfect_hash import PerfectHash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import sort_rows, get_query_plan, rows_of

BOILERPLATE_LINE = "Exactly twenty chars"


def reference_deduplicate_lines(rows, min_documents=3):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_key = defaultdict(list)
    for doc_id, text in rows:
        for key in set(map(normalize_line, (text or "").split("\n"))):
            doc_ids_by_key[key].append(doc_id)
    canonical_id_by_key = {
        key: max((n for n in doc_ids if n is not None), default=None)
        for key, doc_ids in doc_ids_by_key.items()
        if len(key) >= 20 and len(doc_ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if canonical_id_by_key.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def corpus():
    rng = random.Random(0)
    lines = [
        BOILERPLATE_LINE,
        f"\t{BOILERPLATE_LINE.upper()} \r",
        BOILERPLATE_LINE[1:],
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
    ] * 9
    lines += [generate_text(5, seed) for seed in range(400)]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(9)))) for n in range(-20, 300)
    ]
    rows += [(1000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + rows[:9]
    rows += [(None, f"{BOILERPLATE_LINE}\nheld by no row that has an id")] * 3
    return [*rows, (5, "\n".join(rng.choices(lines, k=100_000)))]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.random.default_rng(n_keys).integers(
        2**64, size=(n_keys, 2), dtype=np.uint64
    )
    keys[: n_keys // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert perfect_hash.slots(keys[:, ::-1] + 1).max(initial=-1) < n_keys
    assert 64 * len(perfect_hash.words) <= 3.5 * n_keys + 256


@pytest.mark.parametrize("broadcast_bytes", [line_dedup.BROADCAST_BYTES, 0])
def test_broadcast_and_join_lookups_match_reference(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(line_dedup, "_PROBES_PER_TASK", 50)
    docs = add_conflicting_columns(
        documents(spark, corpus()), "n_lines", "shard", "fingerprint"
    )
    index = line_dedup.build_line_index(docs, shard_keys=3)
    for min_documents in (3, 5):
        result_df = line_dedup.trim_duplicate_lines(
            docs, index, min_documents, broadcast_bytes
        )
        expected = sort_rows(reference_deduplicate_lines(corpus(), min_documents))
        assert (
            rows_of(result_df, "doc_id", "kept_text", "n_lines", "n_dropped")
            == expected
        )
    assert ("Join" in get_query_plan(result_df)) == (broadcast_bytes == 0)
    with pytest.raises(ValueError, match="lacks"):
        line_dedup.trim_duplicate_lines(docs, index, min_documents=1)


def test_drop_duplicate_lines_only_modifies_text_column(spark):
    rows = [
        (1, BOILERPLATE_LINE),
        (2, f"own\n{BOILERPLATE_LINE}\n"),
        (3, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
        (4, None),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "kept_text", "row")
    deduplicated_df = line_dedup.drop_duplicate_lines(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(1, ""), (2, "own\n"), *rows[2:]]
    assert rows_of(deduplicated_df) == [
        (*row, "mine", "mine", "mine") for row in expected
    ]
