"""Split responses that are too large to parse as a single JSON value.

A *part* is the response's original bytes with only one slice of its ``dams``, or of one entry's
``resources``, retained. Each part is thus itself a response, and the original is valid if and only
if all parts are. One task streams the bytes to find split points; parts are parsed in parallel.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tailrace.sources.array_cuts import compute_depth_deltas, find_structural_chars
from tailrace.sources.file_tasks import Batches, connect, read_range_excluding_gaps

# A part's start position in its response. The first part also holds the total character count.
PART = pa.struct(
    [("dam_pos", pa.int32()), ("resource_pos", pa.int32()), ("n_chars", pa.int64())]
)

CUT = pa.schema(
    [
        ("path", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("first_seq", pa.int64()),
        ("gaps", pa.list_(pa.int64())),
        ("part", PART),
        ("refuted", pa.bool_()),
    ]
)

# Placeholder content for a large range that is known to be invalid JSON and so is not loaded.
NOT_JSON = "…"

_LISTS = ("dams", "resources")
_SCAN_BYTES = 4 * 2**20
_HEAD_BYTES = 2**16
_WHITE_SPACE = b" \t\r\n"
_SHORT_NAME = re.compile(rb'"(?:[a-z]|\\u00[0-9a-fA-F]{2})+"')


class FileSplit(NamedTuple):
    """The byte range ``start`` to ``end``, excluding ``gaps`` (alternating start/end offsets)."""

    start: int
    end: int
    first_seq: int
    gaps: Sequence[int] = ()
    part: tuple[int, int, int | None] | None = None
    refuted: bool = False


def cut_further(uri: str, piece_bytes: int, ranges: Batches) -> Batches:
    """Split oversized ranges and pass the others through.

    ``ranges`` is the output of :func:`~tailrace.sources.array_cuts.compute_element_ranges`.
    """
    filesystem, root = connect(uri)
    for batch in ranges:
        rows = []
        for row in batch.to_pylist():
            splits = [FileSplit(row["start"], row["end"], row["first_seq"])]
            if row["end"] - row["start"] > 2 * piece_bytes:
                with filesystem.open_input_file(f"{root}/{row['path']}") as file:
                    splits = list(FileSplitter(file, piece_bytes).cut(splits[0]))
            rows += ({"path": row["path"], **split._asdict()} for split in splits)
        yield pa.RecordBatch.from_pylist(rows, CUT)


def split_content(content: pa.Buffer, piece_bytes: int) -> list[tuple]:
    """Split an in-memory file into ``(first_seq, part, content)`` chunks.

    Malformed JSON produces a single placeholder chunk.
    """
    file = pa.BufferReader(content)
    splitter = FileSplitter(file, piece_bytes)
    chunks = []
    for split in splitter.cut(FileSplit(0, len(content), 0)):
        data = read_range_excluding_gaps(file, split.start, split.end, split.gaps)
        data = b"[" * (split.start > 0) + data + b"]" * (split.end < len(content))
        if split.refuted or _find_syntax_error(data.decode(errors="replace")):
            return [(None, (0, 0, splitter.n_chars(0, len(content))), NOT_JSON)]
        chunks.append((split.first_seq, split.part, data))
    return chunks


class FileSplitter:
    """Computes splits of about ``piece_bytes`` for one file, reading a few megabytes at a time."""

    def __init__(self, file: pa.NativeFile, piece_bytes: int) -> None:
        self._file, self._piece_bytes = file, piece_bytes

    def cut(self, input_split: FileSplit) -> Iterator[FileSplit]:
        """Split the file, or a range of its elements, between elements and within large ones."""
        start, end, first_seq = input_split[:3]
        low, high = self._stripped(start, end)
        is_array = start > 0 or self._byte(low) == b"["
        opens_array = is_array and start == 0
        closes_array = is_array and end == self._file.size()
        if (
            (closes_array and self._byte(high - 1) != b"]")
            or self._starts_wrong(low, end, b"[" * (start > 0))
            or not self._is_balanced(low + opens_array, high - closes_array)
        ):
            part = (0, 0, self.n_chars(start, end))
            yield input_split._replace(gaps=(start, end), part=part, refuted=True)
            return

        low, high = low + opens_array, high - closes_array
        for group_start, group_end, first_index in (
            self._runs(low, high) if is_array else [(low, high, 0)]
        ):
            bounds = start if group_start == low else group_start, (
                end if group_end == high else group_end
            )
            split = FileSplit(*bounds, first_seq + first_index)
            for part_index, (gaps, positions) in enumerate(
                self._parts(group_start, group_end, _LISTS)
            ):
                n_chars = (
                    self.n_chars(split.start, split.end)
                    if gaps and not part_index
                    else None
                )
                yield split._replace(
                    gaps=gaps, part=(*positions, n_chars) if gaps else None
                )

    def n_chars(self, start: int, end: int) -> int | None:
        """Count a range's characters, including added array brackets; return None if not UTF-8."""
        blocks = starmap(self._read, pairwise([*range(start, end, _SCAN_BYTES), end]))
        try:
            n_decoded = sum(map(len, codecs.iterdecode(blocks, "utf-8")))
        except UnicodeDecodeError:
            return None
        return n_decoded + (start > 0) + (end < self._file.size())

    def _parts(
        self, start: int, end: int, array_names: Sequence[str]
    ) -> Iterator[tuple[list, list]]:
        """For each part of an object, yield its gaps and its start index in each named array."""
        should_split = array_names and end - start > self._piece_bytes
        bounds = (
            self._array_member(start, end, array_names[0]) if should_split else None
        )
        if bounds is None:
            yield [], [0] * len(array_names)
            return
        for group_start, group_end, first_index in self._runs(*bounds):
            for gaps, positions in self._parts(group_start, group_end, array_names[1:]):
                yield [bounds[0], group_start, *gaps, group_end, bounds[1]], [
                    first_index,
                    *positions,
                ]

    def _runs(self, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Group comma-separated elements, yielding each group's byte range and first index.

        A group either fits the target size or holds a single element. Splits never fall next to an
        empty element, which would turn that syntax error into a valid empty array.
        """
        group_start = start
        first_index = 0
        prev_comma = None
        for index, comma in enumerate(chain(self._commas(start, end), [end])):
            if prev_comma is not None and comma - group_start > self._piece_bytes:
                sides = self._stripped(group_start, prev_comma), self._stripped(
                    prev_comma + 1, comma
                )
                if all(low < high for low, high in sides):
                    yield group_start, prev_comma, first_index
                    group_start, first_index = prev_comma + 1, index
            prev_comma = comma
        yield group_start, end, first_index

    def _array_member(self, start: int, end: int, name: str) -> tuple[int, int] | None:
        """Return the byte range inside an object's ``name`` array, using the last duplicate key."""
        object_bounds = self._inside(start, end, b"{}")
        array_bounds = None
        if object_bounds is None:
            return None
        member_start = object_bounds[0]
        for comma in chain(self._commas(*object_bounds), [object_bounds[1]]):
            low, high = self._stripped(member_start, comma)
            key_match = _SHORT_NAME.match(
                self._read(low, min(low + 6 * len(name) + 2, high))
            )
            if key_match and json.loads(key_match[0]) == name:
                colon, _ = self._stripped(low + key_match.end(), high)
                array_bounds = self._inside(colon + 1, high, b"[]")
            member_start = comma + 1
        return array_bounds

    def _inside(self, start: int, end: int, brackets: bytes) -> tuple[int, int] | None:
        low, high = self._stripped(start, end)
        is_enclosed = (
            high - low > 1 and self._byte(low) + self._byte(high - 1) == brackets
        )
        return (low + 1, high - 1) if is_enclosed else None

    def _commas(self, start: int, end: int) -> Iterator[int]:
        for offsets, chars, depths in self._nesting(start, end):
            yield from offsets[(chars == ord(",")) & (depths == 0)].tolist()

    def _is_balanced(self, start: int, end: int) -> bool:
        final_depth = 0
        for _, _, depths in self._nesting(start, end):
            if depths.min() < 0:
                return False
            final_depth = depths[-1]
        return final_depth == 0

    def _nesting(self, start: int, end: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield offsets, structural characters and the nesting depth after each character.

        An open string counts as one level of nesting.
        """
        depth, in_string = 0, False
        for offset in range(start, end, _SCAN_BYTES):
            offsets, chars, quote_parity = find_structural_chars(
                self._file, offset, min(_SCAN_BYTES, end - offset)
            )
            if len(chars):
                is_quoted = quote_parity != in_string
                depths = depth + np.cumsum(compute_depth_deltas(chars) * ~is_quoted)
                depth, in_string = depths[-1], is_quoted[-1]
                yield offsets, chars, depths + is_quoted

    def _starts_wrong(self, start: int, end: int, prefix: bytes) -> bool:
        head = (prefix + self._read(start, min(start + _HEAD_BYTES, end))).decode(
            errors="replace"
        )
        error = _find_syntax_error(head)
        # An error near the end, or an unterminated string, may be caused by truncating the input.
        return (
            bool(error)
            and error.pos < len(head) - 16
            and "Unterminated" not in error.msg
        )

    def _stripped(self, start: int, end: int) -> tuple[int, int]:
        while start < end and self._byte(start) in _WHITE_SPACE:
            block = self._read(start, min(start + _HEAD_BYTES, end))
            start += len(block) - len(block.lstrip(_WHITE_SPACE))
        while start < end and self._byte(end - 1) in _WHITE_SPACE:
            block = self._read(max(end - _HEAD_BYTES, start), end)
            end -= len(block) - len(block.rstrip(_WHITE_SPACE))
        return start, end

    def _byte(self, offset: int) -> bytes:
        return self._read(offset, min(offset + 1, self._file.size()))

    def _read(self, start: int, end: int) -> bytes:
        return self._file.read_at(end - start, start)


def _find_syntax_error(text: str) -> json.JSONDecodeError | None:
    """Return the first JSON syntax error in ``text``, or None if none is found.

    Input that is nested too deeply to check is left to the downstream parser.
    """

    def reject_constant(constant: str) -> None:
        raise json.JSONDecodeError(f"{constant} is not JSON", "", 0)

    try:
        json.loads(
            text, parse_constant=reject_constant, parse_int=len, object_pairs_hook=len
        )
    except json.JSONDecodeError as error:
        return error
    except RecursionError:
        pass
    return None
