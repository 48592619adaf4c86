"""Executor-side functions to list, look up, read and write files under a root directory.

Each task function takes the root URI and record batches whose ``path`` column is relative to it.
"""

from __future__ import annotations

import errno
import os
import posixpath
import uuid
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyarrow import fs

Batches = Iterator[pa.RecordBatch]

LISTING_SCHEMA = (
    "path string, unvisited boolean, n_bytes bigint, modified_micros bigint"
)

_READ_BATCH_BYTES = 32 * 2**20
_MAX_VALUE_BYTES = 2**30


def connect(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a root path."""
    scheme, _, rest = uri.partition(":")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{rest}"
    )
    return filesystem, root.rstrip("/")


def walk(uri: str, budget: int, paths: Batches) -> Batches:
    """Recursively list the files at each path, in batches of at most ``budget`` rows.

    After ``budget`` entries under a path, pending entries are returned as ``unvisited``.
    """
    filesystem, root = connect(uri)
    for batch in paths:
        starts = filesystem.get_file_info(
            [f"{root}/{p}".rstrip("/") for p in batch["path"].to_pylist()]
        )
        entries = (
            entry
            for start in starts
            for entry in _walk_directory(filesystem, start, budget)
        )
        yield from (_entries(root, page) for page in batched(entries, budget))


def look_up(uri: str, paths: Batches) -> Batches:
    """Yield listing rows for the paths that are existing files."""
    filesystem, root = connect(uri)

    def iter_existing_files(batch: pa.RecordBatch) -> Iterator[fs.FileInfo]:
        for path in batch["path"].to_pylist():
            try:
                entry = filesystem.get_file_info(f"{root}/{path}")
            except OSError as error:
                if error.errno != errno.ENAMETOOLONG:
                    raise
            else:
                if entry.is_file:
                    yield entry

    for batch in paths:
        yield _entries(root, iter_existing_files(batch))


def read_ranges(uri: str, ranges: Batches) -> Batches:
    """Add ``data``: bytes ``start`` to ``end`` excluding ``gaps``, or null if the file is missing.

    Also add ``whole``, the same range including the gaps, for rows where ``wants_whole`` is true.
    """
    filesystem, root = connect(uri)

    def read_range(
        path: str, start: int, end: int, gaps: Sequence[int] | None
    ) -> bytes | None:
        gaps = gaps or ()
        if end - start + sum(gaps[::2]) - sum(gaps[1::2]) > _MAX_VALUE_BYTES:
            raise ValueError(f"{path} holds a JSON value that is too large to be read")
        try:
            with filesystem.open_input_file(f"{root}/{path}") as file:
                return read_range_excluding_gaps(file, start, end, gaps)
        except FileNotFoundError:
            return None

    for batch in ranges:
        columns = (
            batch.select(["path", "start", "end", "gaps", "wants_whole"])
            .to_pydict()
            .values()
        )
        data, whole, n_bytes = [], [], 0
        for n_read, (*file_range, gaps, wants_whole) in enumerate(
            zip(*columns, strict=True), 1
        ):
            data.append(read_range(*file_range, gaps))
            whole.append(read_range(*file_range, None) if wants_whole else None)
            n_bytes += len(data[-1] or b"") + len(whole[-1] or b"")
            if n_bytes >= _READ_BATCH_BYTES or n_read == len(batch):
                output = batch.slice(n_read - len(data), len(data))
                output = output.append_column("data", pa.array(data, pa.binary()))
                yield output.append_column("whole", pa.array(whole, pa.binary()))
                data, whole, n_bytes = [], [], 0


def read_range_excluding_gaps(
    file: pa.NativeFile, start: int, end: int, gaps: Sequence[int]
) -> bytes:
    """Read a byte range of an open file, skipping ``gaps`` (alternating start and end offsets)."""
    return b"".join(
        file.read_at(high - low, low) for low, high in batched([start, *gaps, end], 2)
    )


def write_files(uri: str, drafts_uri: str, files: Batches) -> Batches:
    """Write each row's ``content`` to its path and yield the remaining columns.

    Files are staged and then moved into place, so a retried task never exposes a partial file.
    """
    filesystem, root = connect(uri)
    staging_path = f"{connect(drafts_uri)[1]}/{uuid.uuid4().hex}"
    for batch in files:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            with filesystem.open_output_stream(staging_path, compression=None) as file:
                file.write(content.as_buffer())
            filesystem.create_dir(posixpath.dirname(f"{root}/{path}"))
            filesystem.move(staging_path, f"{root}/{path}")
        yield batch.drop_columns(["content"])


def _walk_directory(
    filesystem: fs.FileSystem, start: fs.FileInfo, budget: int
) -> Iterator[fs.FileInfo]:
    if start.is_file:
        yield start
    pending_dirs = deque([start] if start.type == fs.FileType.Directory else [])
    n_seen = 0
    while pending_dirs and n_seen < budget:
        for entry in _list_children(filesystem, pending_dirs.popleft().path):
            n_seen += 1
            if entry.type == fs.FileType.Unknown and n_seen <= budget:
                entry = filesystem.get_file_info(entry.path)
            if entry.type == fs.FileType.Directory and n_seen <= budget:
                pending_dirs.append(entry)
            else:
                yield entry
    yield from pending_dirs


def _list_children(filesystem: fs.FileSystem, directory: str) -> Iterator[fs.FileInfo]:
    """List a local directory lazily, without metadata. Arrow can only list a remote one eagerly."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(directory) as entries:
            yield from (fs.FileInfo(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(fs.FileSelector(directory))


def _entries(root: str, entries: Iterable[fs.FileInfo]) -> pa.RecordBatch:
    entries = list(entries)
    return pa.record_batch(
        {
            "path": pa.array(
                [entry.path[len(root) + 1 :] for entry in entries], pa.string()
            ),
            "unvisited": pa.array([not entry.is_file for entry in entries], pa.bool_()),
            "n_bytes": pa.array([entry.size for entry in entries], pa.int64()),
            "modified_micros": pa.array(
                [(e.mtime_ns or 0) // 1000 for e in entries], pa.int64()
            ),
        }
    )
