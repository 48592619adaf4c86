"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tailrace.frames import create_literal_df
from tailrace.llm import golay, simhash
from tailrace.llm.components import connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import sort_rows, get_query_plan, rows_of


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(members) for node, members in components.items()}


def is_near_duplicate(left, right):
    return ((left ^ right) % 2**64).bit_count() <= 3


def test_every_word_has_one_or_six_nearby_codewords():
    position, index = golay.nearby_codewords(np.arange(2**11) + (1234 << 11))
    assert np.bincount(np.bincount(position)).tolist() == [
        0,
        1 + 23 + 253,
        0,
        0,
        0,
        0,
        1771,
    ]
    assert (
        len(set(zip(position, index, strict=True))) == len(index) and index.max() < 4096
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 7])
def test_fingerprints_within_hamming_distance_share_an_lsh_key(distance):
    rng = random.Random(distance)
    all_flips = combinations(range(64), distance)
    flips = (
        all_flips
        if distance <= 3
        else (rng.sample(range(64), distance) for _ in range(40_000))
    )
    flip_masks = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64)
    fingerprints = np.array([rng.getrandbits(64) for _ in flip_masks], np.uint64)
    left_keys, right_keys = (
        key * len(flip_masks) + position
        for position, key in (
            simhash.compute_lsh_keys(v, distance)
            for v in (fingerprints, fingerprints ^ flip_masks)
        )
    )
    assert len(
        set(np.intersect1d(left_keys, right_keys, assume_unique=True) % len(flip_masks))
    ) == len(flip_masks)


def test_groups_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two\nwords",
        "a a a a a b",
        generate_text(150_000),
        generate_text(150_000) + " end",
    ]
    texts += [
        f"{generate_text(400, n % 6)} {generate_text(n // 6, n)}" for n in range(90)
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if is_near_duplicate(fingerprints[a], fingerprints[b])
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    assert any(
        not is_near_duplicate(fingerprints[n], fingerprints[component_ids[n]])
        for n in fingerprints
    )

    docs = add_conflicting_columns(
        documents(spark, enumerate(texts)), "fingerprint", "root", "row"
    )
    actual = [
        (n, value % 2**64, c)
        for n, value, c in rows_of(simhash.near_duplicate_groups(docs))
    ]
    assert actual == [(n, fingerprints[n], component_ids[n]) for n in fingerprints]


def test_tiling_a_hot_key_preserves_connected_components(spark):
    rng = random.Random(3)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(20), 6)) - 2**62 for _ in range(500)
    }
    fingerprints_df = create_literal_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = rows_of(simhash.find_near_duplicate_edges(fingerprints_df, slice_rows=40))
    expected = reference_connected_components(
        fingerprints,
        (p for p in combinations(fingerprints, 2) if is_near_duplicate(*p)),
    )
    assert reference_connected_components(fingerprints, edges) == expected
    assert 1 < len(set(expected.values())) < len(fingerprints)


@pytest.fixture
def unaided(spark):
    """Return a session with auto-broadcast joins and AQE disabled, to get large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_skewed_duplicate_group_is_spread_across_partitions(unaided):
    rows = [(n, generate_text(5, n) if n % 3 else "a copy") for n in range(6000)]
    groups_df = simhash.near_duplicate_groups(documents(unaided, rows, partitions=4))
    actual = rows_of(groups_df, "doc_id", "component_id", F.spark_partition_id())
    assert [component_id for _, component_id, _ in actual] == [
        n if n % 3 else 0 for n, _ in rows
    ]
    assert (
        len(
            {
                partition_id
                for _, component_id, partition_id in actual
                if component_id == 0
            }
        )
        > 1
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, n) for n in range(100, 600)),
        (70, 70),
        (81, 80),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges * 2, "a long, b long")
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert rows_of(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_drop_near_duplicates_keeps_one_row_per_group(unaided):
    rows = [
        (None, generate_text(99)),
        (5, generate_text(99)),
        (5, generate_text(99)),
        (6, generate_text(99).upper()),
    ]
    rows += [(None, generate_text(99, 1))] * 2 + [
        (5, generate_text(99, 2)),
        (8, None),
        (9, ""),
    ]
    docs = add_conflicting_columns(documents(unaided, rows), "first", "fingerprint")
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    # Expect two shuffles: one for the documents and one for the rows to keep.
    assert get_query_plan(deduplicated_df).count("hashpartitioning(") == 2
    assert rows_of(deduplicated_df) == sort_rows(
        (*rows[n], "mine", "mine", "mine") for n in (1, 4, 6, 7)
    )


def test_rows_with_null_doc_id_inherit_component_id(spark):
    docs = documents(spark, [(None, "same"), (4, "same"), (4, "same"), (None, "alone")])
    actual = rows_of(simhash.near_duplicate_groups(docs), "doc_id", "component_id")
    assert actual == [(None, None), (None, 4), (4, 4), (4, 4)]
