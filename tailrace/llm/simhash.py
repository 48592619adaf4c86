"""Near-duplicate detection with SimHash, using Golay-code LSH keys to find candidate pairs.

For a Hamming distance of ``d``, the 64 bits are split into a ring of more than ``d`` blocks. By the
pigeonhole principle, applied cyclically, any ``d`` bit errors leave some block with no errors and
the next two blocks with at most two. Each block therefore yields keys that combine its exact bits
with the index of a :mod:`~tailrace.llm.golay` codeword near the following 23-bit segment.
Fingerprints within distance ``d`` always share a key. At distance 3, a fingerprint has about 21
keys of 28 bits.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tailrace.llm import golay
from tailrace.llm.batches import (
    Batches,
    lengths_to_offsets,
    parent_indices,
    make_text_udf,
    concat_ranges,
    to_bytes,
    rebatch_by_group,
)
from tailrace.llm.columns import document_id, temp_column_name, sanitized_text
from tailrace.llm.components import connected_components, spanning_stars
from tailrace.llm.words import byte_classes, split_words, add_affixes
from tailrace.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Keys with more fingerprints than this are split into slices; each pair of slices forms a tile.
SLICE_ROWS = 2048

# Maximum count and minimum size of the hot groups that are broadcast-joined to avoid a shuffle.
_MAX_HOT_GROUPS = 100_000
_HOT_GROUP_ROW_THRESHOLD = 1000

_SEED = 42
_WORD_BYTE_CLASSES = byte_classes(rb"[^\x20\x09-\x0D]")
_CHUNK_BYTES = 2**19
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    smallest id in the connected component. Texts without words, including nulls, have fingerprint 0
    and are matched like any other. Duplicate rows are preserved. A row with a null id gets its
    component's id, which is null only if all ids in the component are null.
    """
    fingerprinted_df, rooted_df, representatives_df = _build_groups(
        docs, shingle_words, max_distance
    )
    components_by_root = representatives_df.withColumn(
        "component_id", F.col("first.doc_id")
    )
    components_by_fingerprint = materialize(
        _with_component_id(rooted_df.drop("first"), components_by_root, "root")
    )
    members_df = _with_component_id(
        fingerprinted_df, components_by_fingerprint, "fingerprint"
    )
    return members_df.select("row.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all its columns.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash, and rows
    with the same id and hash are treated as exact duplicates.
    """
    *_, representatives_df = _build_groups(docs, shingle_words, max_distance)
    # A string join key needs no cast, so the join reuses the shuffle from dropDuplicates.
    join_key = temp_column_name()
    return (
        docs.withColumn(join_key, _row_key().cast("string"))
        .dropDuplicates([join_key])
        .join(
            representatives_df.select(F.col("first").cast("string").alias(join_key)),
            join_key,
            "left_semi",
        )
        .drop(join_key)
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingle hashes.

    Shingles are lowercased word n-grams, including duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    return make_text_udf(partial(_fingerprints, shingle_words), "long", _CHUNK_BYTES)(
        text
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Match distinct fingerprints on their LSH keys and return edges within ``max_distance``.

    Each task reduces its edges to a spanning forest, so the output for a dense cluster of near
    duplicates is proportional to its size, with the same connectivity as the full set of pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    keyed_df = fingerprints.mapInArrow(
        partial(_keyed, max_distance), "key long, fingerprint long"
    )
    slice_counts_df = keyed_df.groupBy("key").agg(
        F.ceil(F.count("*") / slice_rows).alias("n_slices")
    )
    hot_keys_df = materialize(slice_counts_df.filter("n_slices > 1"))

    n_slices = F.coalesce("n_slices", F.lit(1))
    slice_id = F.pmod(F.xxhash64("fingerprint"), n_slices)
    tile_id = F.least(slice_id, "other") * n_slices + F.greatest(slice_id, "other")
    return (
        keyed_df.join(hot_keys_df, "key", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .select("key", tile_id.alias("tile"), "fingerprint")
        .repartition("key", "tile")
        .sortWithinPartitions("key", "tile")
        .mapInArrow(
            partial(_verify_candidate_pairs, max_distance), "one long, other long"
        )
    )


def compute_lsh_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of indices into ``fingerprints`` and their LSH keys."""
    n_blocks = max(max_distance + 1, 4)
    bits = fingerprints.view(np.uint64)
    positions, keys = [], []
    for block in range(n_blocks):
        start, end, segment_end = (64 * (block + n) // n_blocks for n in (0, 1, 3))
        rotated = (bits >> start | bits << (64 - start) % 64).view(np.int64)
        block_bits = rotated & (1 << end - start) - 1
        segment = (
            rotated >> end - start & (1 << min(golay.WORD_BITS, segment_end - end)) - 1
        )
        position, codeword = golay.nearby_codewords(segment)
        positions.append(position)
        keys.append(
            (block_bits[position] << golay.INDEX_BITS | codeword) * n_blocks + block
        )
    return np.concatenate(positions), np.concatenate(keys)


def _row_key() -> Column:
    return F.struct(
        document_id().isNull().alias("lacks_id"),
        document_id().alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _build_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, ...]:
    """Return fingerprinted rows, distinct fingerprints with their ``root``, and one row per root.

    The last two include ``first``, the smallest row key, and ``size``, the number of rows per
    fingerprint and of fingerprints per root respectively.
    """
    fingerprint_col = fingerprint(sanitized_text(), shingle_words)
    fingerprinted_df = materialize(
        docs.select(_row_key().alias("row"), fingerprint_col.alias("fingerprint"))
    )
    size = F.count("*").alias("size")
    # Deduplicate by fingerprint so that later steps process exact duplicates only once.
    distinct_df = materialize(
        fingerprinted_df.groupBy("fingerprint").agg(F.min("row").alias("first"), size)
    )
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df.select("fingerprint"), max_distance)
    )
    rooted_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    rooted_df = rooted_df.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives_df = materialize(
        rooted_df.groupBy("root").agg(F.min("first").alias("first"), size)
    )
    return fingerprinted_df, rooted_df, representatives_df


def _with_component_id(df: DataFrame, groups_df: DataFrame, join_key: str) -> DataFrame:
    """Add each row's ``component_id``, broadcasting the hot groups to avoid join skew."""
    large_groups_df = groups_df.filter(
        F.col("size") >= _HOT_GROUP_ROW_THRESHOLD
    ).orderBy(F.desc("size"), join_key)
    hot_groups_df = F.broadcast(
        large_groups_df.limit(_MAX_HOT_GROUPS).select(join_key, "component_id")
    )
    remaining_df = df.join(hot_groups_df, join_key, "left_anti").join(
        groups_df.select(join_key, "component_id"), join_key
    )
    return df.join(hot_groups_df, join_key).unionByName(remaining_df)


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, doc_offsets = split_words(texts, _WORD_BYTE_CLASSES)
    word_bytes, word_offsets = to_bytes(add_affixes(words, "", " "))
    n_words = np.diff(doc_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    doc_indices = parent_indices(lengths_to_offsets(n_shingles))
    first_word_indices = concat_ranges(doc_offsets[:-1], n_shingles)
    end_offsets = (
        word_offsets[
            np.minimum(first_word_indices + shingle_words, doc_offsets[1:][doc_indices])
        ]
        - 1
    )

    buffer = word_bytes.tobytes()
    spans = zip(
        word_offsets[first_word_indices].tolist(), end_offsets.tolist(), strict=True
    )
    hashes = np.array(
        [xxh64_intdigest(buffer[start:end], _SEED) for start, end in spans], "<u8"
    )

    # Counting byte values first takes eight passes over the hashes instead of 64.
    bit_counts = [
        np.bincount(doc_indices * 256 + values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _keyed(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        positions, keys = compute_lsh_keys(fingerprints, max_distance)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[positions]})


def _verify_candidate_pairs(max_distance: int, batches: Batches) -> Batches:
    for batch, tile_offsets in rebatch_by_group(batches, ["key", "tile"]):
        fingerprints = batch["fingerprint"].to_numpy()
        tile_ends = tile_offsets[1:][parent_indices(tile_offsets)]
        edges = np.empty((2, 0), np.int64)
        row_indices = np.arange(len(fingerprints))
        for step in range(1, np.diff(tile_offsets).max()):
            row_indices = row_indices[row_indices + step < tile_ends[row_indices]]
            pairs = np.stack(
                [fingerprints[row_indices], fingerprints[row_indices + step]]
            )
            is_match = (
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
            )
            edges = np.hstack([edges, pairs[:, is_match]])
            if edges.shape[1] > 2 * len(fingerprints):
                edges = spanning_stars(edges)
        src, dst = spanning_stars(edges)
        yield pa.record_batch({"one": src, "other": dst})
