"""Vectorized word splitting that avoids allocating a Python object per word."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tailrace.llm.batches import from_bytes, to_bytes


def byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching pattern.

    Unmatched bytes get class 0 and act as word separators. All bytes from 0x80 up must share one
    class so that multi-byte characters are never split.
    """
    return bytes(
        next(
            (
                i
                for i, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


def classify_bytes(data: np.ndarray, class_table: bytes) -> np.ndarray:
    """Look up each byte's class in a table built by :func:`byte_classes`."""
    return np.frombuffer(data.tobytes().translate(class_table), np.uint8)


def split_words(
    texts: pa.Array, class_table: bytes
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Return the ASCII-lowercased words of all texts and the per-text offsets into them.

    A word is a run of bytes with the same nonzero class; see :func:`byte_classes`.
    """
    data, offsets = to_bytes(pc.ascii_lower(texts))
    class_ids = classify_bytes(data, class_table)
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(class_ids[boundaries[:-1]])
    words = from_bytes(data, boundaries).take(word_indices).view(pa.large_string())
    return words, np.searchsorted(boundaries[word_indices], offsets)


def add_affixes(words: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and a suffix to every word."""
    prefix_scalar, suffix_scalar, separator = (
        pa.scalar(text, words.type) for text in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix_scalar, words, suffix_scalar, separator)


def vocabulary_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in the vocabulary, or -1 if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
