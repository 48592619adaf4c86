"""Helpers for converting between Spark's Arrow batches and NumPy in chunks of bounded size.

Variable-length rows are stored as one ``values`` array plus ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# Bytes of text a task processes at once. Intermediate arrays are tens of times larger.
CHUNK_BYTES = 2 * 2**20


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *others)`` on one chunk at a time."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        spans = chunk_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*(column[span] for column in columns)) for span in spans]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def chunk_slices(strings: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices for chunks that exceed ``chunk_bytes`` by at most their last string."""
    byte_starts = to_bytes(strings)[1][:-1]
    chunk_starts = np.flatnonzero(np.diff(byte_starts // chunk_bytes, prepend=-1))
    return [slice(*span) for span in pairwise([*chunk_starts.tolist(), len(strings)])]


def chunk_batches(
    batches: Batches, column: str, chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches by the byte size of a string column, using :func:`chunk_slices`."""
    return (
        batch[span]
        for batch in batches
        for span in chunk_slices(batch[column], chunk_bytes)
    )


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to group boundaries and yield each with its group offsets."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        codes = [
            pc.dictionary_encode(rows[key], "encode").indices.to_numpy() for key in keys
        ]
        group_starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
        if len(group_starts) > 1:
            yield rows[: group_starts[-1]], group_starts
        remainder = rows[group_starts[-1] :]
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View non-null strings as a flat byte array and row offsets."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """View each row of a flat array of any item size as one binary value."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_flags_per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true flags in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))
