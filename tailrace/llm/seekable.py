"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

Any Zstandard tool can decompress the whole file. The seek table lets a reader fetch individual
frames and verify their checksums. A skippable frame before the table stores the writer's metadata.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tailrace.llm.batches import lengths_to_offsets

# Magic numbers, flag and record layouts from the format specification.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER, _HEADER_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_SEEK_ENTRY_DTYPE = np.dtype(
    [("stored_bytes", "<u4"), ("plain_bytes", "<u4"), ("checksum", "<u4")]
)


class CorruptFileError(OSError):
    """Raised when a seekable file is truncated or fails checksum validation."""


class SeekableWriter:
    """Appends frames to an open file."""

    def __init__(self, file: pa.NativeFile, level: int) -> None:
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []

    def add(self, content: bytes) -> None:
        """Compress and write one frame."""
        self._append(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write the metadata frame and the seek table."""
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(metadata)
        self._append(_build_skippable_frame(_METADATA_MAGIC, compressed), b"")
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes()
        footer = struct.pack(_FOOTER, len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._file.write(_build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer))

    def _append(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class SeekableReader:
    """Reads individual frames from an open file. ``bounds`` holds their uncompressed offsets."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self._file, self._name = file, name
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.size() - _FOOTER_BYTES
        if footer_offset < 0:
            raise CorruptFileError(f"{name} has no seek table")
        n_frames, _, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, footer_offset)
        )
        table_bytes = n_frames * _SEEK_ENTRY_DTYPE.itemsize
        if magic != _FOOTER_MAGIC or table_bytes > footer_offset:
            raise CorruptFileError(f"{name} has no seek table")
        self._entries = np.frombuffer(
            file.read_at(table_bytes, footer_offset - table_bytes), _SEEK_ENTRY_DTYPE
        )
        self._stored_at = lengths_to_offsets(self._entries["stored_bytes"]).tolist()
        self.bounds = lengths_to_offsets(self._entries["plain_bytes"][:-1])

    def frame(self, index: int) -> bytes:
        """Decompress one frame and verify its checksum."""
        content = self._unpack(*self._stored_at[index : index + 2])
        if _checksum(content) != self._entries["checksum"][index]:
            raise CorruptFileError(f"frame {index} of {self._name} fails its checksum")
        return content

    def notes(self) -> bytes:
        """Return the metadata passed to :meth:`SeekableWriter.finish`."""
        return self._unpack(self._stored_at[-2] + _HEADER_BYTES, self._stored_at[-1])

    def _unpack(self, start: int, end: int) -> bytes:
        try:
            return self._decompressor.decompress(self._file.read_at(end - start, start))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"{self._name} is damaged after byte {start}"
            ) from error


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
