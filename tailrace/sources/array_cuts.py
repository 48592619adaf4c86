"""Split large JSON array files at element boundaries so that tasks can read them in parallel.

Whether a comma separates two top-level elements depends on all preceding bytes, but only through
two pieces of parser state: whether a string is open, and the nesting depth. Tasks therefore scan
fixed-size chunks in parallel and summarise each twice, assuming it starts outside and then inside a
string. Prefix sums over the summaries give each chunk's actual string state and starting depth.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tailrace.frames import repartition_by_size
from tailrace.sources.file_tasks import Batches, connect

_STRUCTURAL_CHAR_LOOKUP = bytes(code in b'"[]{},' for code in range(256))

_CHUNK_SUMMARY_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("n_bytes", pa.int64()),
        ("offset", pa.int64()),
        ("opens_array", pa.bool_()),
        ("n_quotes", pa.int64()),
        # The initial string state assumed when computing the following fields.
        ("starts_in_string", pa.bool_()),
        # Net change in nesting depth: opening brackets minus closing brackets.
        ("climb", pa.int64()),
        # Minimum-depth commas: depth relative to the chunk start, count, and first byte offset.
        ("comma_depth", pa.int64()),
        ("n_commas", pa.int64()),
        ("first_comma", pa.int64()),
    ]
)


def compute_element_ranges(
    uri: str, files_df: DataFrame, total_bytes: int, chunk_bytes: int
) -> DataFrame:
    """Split rows of ``(path, n_bytes)`` into byte ranges ``(path, start, end, first_seq)``.

    Each range contains whole elements, starting at array index ``first_seq``. Adjacent ranges are
    separated by exactly one comma. A file that is not an array yields a single range.
    """
    offsets = F.explode(F.sequence(F.lit(0), F.col("n_bytes") - 1, F.lit(chunk_bytes)))
    chunks_df = repartition_by_size(
        files_df.select("path", "n_bytes", offsets.alias("offset")), total_bytes
    )
    summarise = partial(_summarise_chunks, uri, chunk_bytes)
    summaries_df = chunks_df.mapInArrow(
        summarise, from_arrow_schema(_CHUNK_SUMMARY_SCHEMA)
    )

    file_window = Window.partitionBy("path").orderBy("offset")
    preceding_window = file_window.rangeBetween(Window.unboundedPreceding, -1)

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

    # Both summary rows of a chunk have the same quote count; sum only one to avoid double counting.
    quotes_before = sum_preceding(F.when(F.col("starts_in_string"), F.col("n_quotes")))
    has_top_level_comma = sum_preceding(F.col("climb")) + F.col("comma_depth") == 1
    range_starts = F.array(
        F.when(F.col("offset") == 0, _start(F.lit(0), F.lit(0))),
        F.when(
            F.col("has_cut"), _start(F.col("first_comma") + 1, F.col("n_before") + 1)
        ),
    )
    next_start = F.lead("start").over(Window.partitionBy("path").orderBy("start"))
    return (
        summaries_df.withColumn(
            "holds", F.col("starts_in_string") == (quotes_before % 2 == 1)
        )
        .where("holds")
        .withColumn(
            "has_cut", has_top_level_comma & F.first("opens_array").over(file_window)
        )
        .withColumn(
            "n_before", sum_preceding(F.when(F.col("has_cut"), F.col("n_commas")))
        )
        .select("path", "n_bytes", F.inline(F.array_compact(range_starts)))
        .select(
            "path",
            "start",
            F.coalesce(next_start - 1, "n_bytes").alias("end"),
            "first_seq",
        )
    )


def find_structural_chars(
    file: pa.NativeFile, offset: int, n_bytes: int
) -> tuple[np.ndarray, ...]:
    """Find the unescaped quotes, brackets and commas in a chunk.

    Return their file offsets, their byte values, and whether the chunk's running quote count is
    odd at each one.
    """
    text = _read_masking_escapes(file, offset, n_bytes)
    positions = np.flatnonzero(
        np.frombuffer(text.translate(_STRUCTURAL_CHAR_LOOKUP), bool)
    )
    chars = np.frombuffer(text, np.uint8)[positions]
    return offset + positions, chars, np.logical_xor.accumulate(chars == ord('"'))


def compute_depth_deltas(chars: np.ndarray) -> np.ndarray:
    """Return 1 for an opening bracket, -1 for a closing bracket and 0 for any other character."""
    return np.isin(chars, list(b"[{")).astype(np.int64) - np.isin(chars, list(b"]}"))


def _start(offset: Column, first_seq: Column) -> Column:
    return F.struct(
        offset.cast("bigint").alias("start"),
        first_seq.cast("bigint").alias("first_seq"),
    )


def _summarise_chunks(uri: str, chunk_bytes: int, chunks: Batches) -> Batches:
    """Yield two summary rows per chunk, one for each value of ``starts_in_string``."""
    filesystem, root = connect(uri)
    for batch in chunks:
        for chunk in batch.to_pylist():
            offset = chunk["offset"]
            with filesystem.open_input_file(f"{root}/{chunk['path']}") as file:
                positions, chars, quote_parity = find_structural_chars(
                    file, offset, chunk_bytes
                )
                opens_array = not offset and file.read_at(
                    chunk_bytes, 0
                ).lstrip().startswith(b"[")
            chunk |= {
                "opens_array": opens_array,
                "n_quotes": np.count_nonzero(chars == ord('"')),
            }
            summaries = [
                {
                    **chunk,
                    "starts_in_string": starts_in_string,
                    **_nesting(chars[unquoted], positions[unquoted]),
                }
                for starts_in_string, unquoted in (
                    (False, ~quote_parity),
                    (True, quote_parity),
                )
            ]
            yield pa.RecordBatch.from_pylist(summaries, _CHUNK_SUMMARY_SCHEMA)


def _read_masking_escapes(file: pa.NativeFile, offset: int, n_bytes: int) -> bytes:
    """Read a chunk with escaped quotes masked, handling escapes that begin before the chunk."""
    start = offset
    while start and file.read_at(1, start - 1) == b"\\":
        start -= 1
    text = file.read_at(offset - start + n_bytes, start)
    return text.replace(b"\\\\", b"__").replace(b'\\"', b"__")[offset - start :]


def _nesting(chars: np.ndarray, positions: np.ndarray) -> dict[str, int]:
    """Summarise the net change in nesting depth and the minimum-depth commas, if any."""
    depth_deltas = compute_depth_deltas(chars)
    is_comma = chars == ord(",")
    comma_depths = np.cumsum(depth_deltas)[is_comma]
    if not len(comma_depths):
        return {"climb": depth_deltas.sum()}
    return {
        "climb": depth_deltas.sum(),
        "comma_depth": comma_depths.min(),
        "n_commas": np.count_nonzero(comma_depths == comma_depths.min()),
        "first_comma": positions[is_comma][comma_depths.argmin()],
    }
