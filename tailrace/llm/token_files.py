"""Compressed storage for a tokenized corpus, with random access to individual documents.

Each file uses the :mod:`~tailrace.llm.seekable` format. Frames store the token ids of whole
documents as little-endian integers: two bytes if the vocabulary fits, otherwise four. The file
metadata stores that width and each document's id and length. A Parquet manifest, written last,
lists the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailrace.frames import repartition_by_size
from tailrace.llm.batches import (
    Batches,
    lengths_to_offsets,
    chunk_batches,
    chunk_slices,
    from_bytes,
)
from tailrace.llm.columns import document_id, sanitized_text
from tailrace.llm.seekable import SeekableReader, SeekableWriter
from tailrace.llm.tokens import TOKEN_ID_DTYPE, Encoder
from tailrace.sources.file_tasks import connect
from tailrace.sources.filesystem import StorePath

_FILE_SCHEMA = "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, n_bytes long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


@dataclass(frozen=True)
class Layout:
    """Size and compression settings. Smaller frames speed up point lookups but compress worse."""

    frame_bytes: int = 128 * 2**10
    file_bytes: int = 256 * 2**20
    file_docs: int = 2**20
    level: int = 3


class TokenFiles:
    """A directory of token files, which must be accessible to every executor."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = StorePath(spark, folder)
        self._manifest = self._folder / "manifest"

    def write(
        self, docs_df: DataFrame, encoder: Encoder, layout: Layout = Layout()
    ) -> None:
        """Tokenize every row and write the token ids in ascending ``doc_id`` order.

        Null or empty text encodes to just the end token. Frames grow to fit long documents. Rows
        with duplicate ids are all stored, ordered by text hash; null ids sort last. Empty input
        produces an empty manifest. The output directory must be new or empty.
        """
        if self._folder.child_names():
            raise FileExistsError(str(self._folder))
        self._folder.make_folder()
        sort_keys = [F.asc_nulls_last("doc_id"), "tie"]
        files_df = (
            docs_df.select(
                document_id().alias("doc_id"), sanitized_text().alias("text")
            )
            .withColumn("tie", F.xxhash64("text"))
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                partial(_write_files, self._folder.uri, encoder, layout), _FILE_SCHEMA
            )
        )
        # The unpartitioned window is small: one row per file.
        start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col(
            "n_tokens"
        )
        files_df.withColumn("start", start_offset).write.parquet(str(self._manifest))

    def manifest(self) -> DataFrame:
        """Return each file's document id range, sizes and global token offset (``start``)."""
        (self._manifest / "_SUCCESS").existing()
        return self._spark.read.schema(f"{_FILE_SCHEMA}, start long").parquet(
            str(self._manifest)
        )

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of the stored documents.

        ``start`` is the document's global token offset. If ``wanted`` is given, only the frames
        containing its document ids are fetched; unknown, null and duplicate ids in it are ignored.
        """
        files_df = self.manifest()
        n_bytes = files_df.agg(F.sum("n_bytes")).first()[0] or 0
        if wanted is not None:
            files_df = files_df.join(self._wanted_by_file(wanted), "file")
        read_partition = partial(_read_files, self._folder.uri)
        return repartition_by_size(files_df, n_bytes).mapInArrow(
            read_partition, _DOCUMENT_SCHEMA
        )

    def _wanted_by_file(self, wanted: DataFrame) -> DataFrame:
        files_df = (
            self.manifest().select("file", "first_doc_id", "last_doc_id").dropna()
        )
        match_files = partial(_match_ids_to_files, files_df.toArrow().sort_by("file"))
        ids_df = wanted.select(document_id().alias("doc_id")).dropna().distinct()
        # Unknown ids can inflate a file's request list, so collect it in blocks of bounded size.
        row_number = F.row_number().over(Window.partitionBy("file").orderBy("doc_id"))
        return (
            ids_df.mapInArrow(match_files, "file string, doc_id long")
            .withColumn("block", F.floor(row_number / Layout.file_docs))
            .groupBy("file", "block")
            .agg(F.collect_list("doc_id").alias("wanted"))
        )


def _write_files(
    uri: str, encoder: Encoder, layout: Layout, batches: Batches
) -> Batches:
    """Write a sorted partition. Task retries are idempotent: same file names, same contents."""
    fs, root = connect(uri)
    byte_width = 2 if encoder.largest_id < 2**16 else 4
    frames = _encode_frames(batches, encoder, byte_width, layout.frame_bytes)
    for file_idx, first_frame in enumerate(frames):
        file_name = (
            f"part-{TaskContext.get().partitionId():07d}-{file_idx:05d}.tokens.zst"
        )
        temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as file:
            writer, index_chunks, n_docs = SeekableWriter(file, layout.level), [], 0
            for entries, payload in chain([first_frame], frames):
                writer.add(payload)
                index_chunks.append(entries)
                n_docs += len(entries)
                if file.tell() >= layout.file_bytes or n_docs >= layout.file_docs:
                    break
            index = np.concatenate(index_chunks)
            writer.finish(bytes([byte_width]) + index.tobytes())
            n_bytes = file.tell()
        fs.move(temp_path, f"{root}/{file_name}")
        doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
        file_stats = {
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "n_docs": n_docs,
            "n_tokens": int(index["n_tokens"].sum()),
            "n_bytes": n_bytes,
        }
        columns = {
            key: pa.array([value], pa.int64()) for key, value in file_stats.items()
        }
        yield pa.record_batch({"file": [file_name], **columns})


def _encode_frames(
    batches: Batches, encoder: Encoder, byte_width: int, frame_bytes: int
) -> Iterator[tuple[np.ndarray, bytes]]:
    for batch in chunk_batches(batches, "text"):
        token_ids, offsets = encoder.encode(batch["text"])
        token_ids = token_ids.astype(f"<u{byte_width}")
        index = np.empty(len(batch), _INDEX_ENTRY_DTYPE)
        index["doc_id"] = batch["doc_id"].fill_null(0)
        index["has_id"] = batch["doc_id"].is_valid()
        index["n_tokens"] = np.diff(offsets)
        for span in chunk_slices(from_bytes(token_ids, offsets), frame_bytes):
            yield index[span], token_ids[
                offsets[span.start] : offsets[span.stop]
            ].tobytes()


def _match_ids_to_files(files: pa.Table, batches: Batches) -> Batches:
    """Range-join document ids to files. A duplicated id may span several files."""
    min_ids = files["first_doc_id"].to_numpy()
    max_ids = files["last_doc_id"].to_numpy()
    file_names = files["file"].combine_chunks()
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        file_idx = np.searchsorted(max_ids, doc_ids)
        end_idx = np.searchsorted(min_ids, doc_ids, "right")
        while (in_range := file_idx < end_idx).any():
            yield pa.record_batch(
                {
                    "file": file_names.take(file_idx[in_range]),
                    "doc_id": doc_ids[in_range],
                }
            )
            file_idx = file_idx + 1


def _read_files(uri: str, batches: Batches) -> Batches:
    fs, root = connect(uri)
    for row in chain.from_iterable(batch.to_struct_array() for batch in batches):
        entry = row.as_py()
        with fs.open_input_file(f"{root}/{entry['file']}") as file:
            reader = SeekableReader(file, entry["file"])
            yield from read_documents(reader, entry["start"], entry.get("wanted"))


def read_documents(
    reader: SeekableReader, start_offset: int = 0, wanted: list[int] | None = None
) -> Batches:
    """Read one file's documents frame by frame, optionally filtered to the ``wanted`` ids."""
    metadata = reader.notes()
    byte_width = metadata[0]
    index = np.frombuffer(metadata, _INDEX_ENTRY_DTYPE, offset=1)
    offsets = lengths_to_offsets(index["n_tokens"])
    frame_doc_offsets = np.searchsorted(offsets, reader.bounds // byte_width)
    is_selected = np.ones(len(index), bool)
    if wanted is not None:
        is_selected = index["has_id"] & np.isin(index["doc_id"], wanted)
    for frame_idx in np.flatnonzero(
        np.logical_or.reduceat(is_selected, frame_doc_offsets[:-1])
    ):
        start, end = frame_doc_offsets[frame_idx : frame_idx + 2]
        token_ids = np.frombuffer(reader.frame(frame_idx), f"<u{byte_width}").astype(
            TOKEN_ID_DTYPE
        )
        entries = index[start:end]
        columns = {
            "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
            "start": start_offset + offsets[start:end],
            "n_tokens": entries["n_tokens"].astype(np.int64),
            "ids": from_bytes(
                token_ids, offsets[start : end + 1] - offsets[start]
            ).cast(pa.binary()),
        }
        yield pa.record_batch(columns).filter(is_selected[start:end])
