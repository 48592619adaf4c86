"""The landing area: a directory tree that receives snapshot files.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, hold the full listing
on the driver, and read a JSON array of any size in a single task. This module builds a complete
listing as a distributed DataFrame and reads large arrays in chunks.
"""

from __future__ import annotations

import posixpath
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tailrace.frames import repartition_by_size, repartition_small_scan, union_all
from tailrace.functions.documents import is_empty_value
from tailrace.sources import file_tasks
from tailrace.sources.array_cuts import compute_element_ranges
from tailrace.sources.filesystem import StorePath
from tailrace.sources.response_cuts import (
    CUT,
    NOT_JSON,
    PART,
    split_content,
    cut_further,
)
from tailrace.sources.scratch import materialize

# After listing this many entries, a task returns its unvisited paths to be redistributed.
LISTING_BUDGET = 50_000
TARGET_CHUNK_BYTES = 4 * 2**20

_FILE_ID_COLUMNS = ("object_key", "bucket", "landed_at")
_CATALOG_SCHEMA = "path string, object_key string, bucket string, landed_at timestamp"

# A key with an empty, "." or ".." segment would resolve to another file, possibly outside the root.
_PATH_TRAVERSAL_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)|\x00"

# A key is a safe path if its segments are short and free of control characters, colons and
# backslashes, and only the last has a dot, so that file and directory names cannot collide.
_SAFE_CHARACTER_PATTERN = r"[^/:\\\p{Cntrl}]"
_SAFE_KEY_PATTERN = (
    rf"\A(?!%)(?:[{_SAFE_CHARACTER_PATTERN}&&[^.]]{{1,60}}/){{0,8}}"
    rf"(?=.*\.)(?!\.+\z){_SAFE_CHARACTER_PATTERN}{{1,60}}\z"
)


class LandingArea:
    """The files under ``folder``, treated as one ``bucket`` (by default the directory name).

    A file's object key is its relative path, and its landing time is its modification time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket: str | None = None,
        piece_bytes: int = TARGET_CHUNK_BYTES,
    ) -> None:
        self._spark = spark
        self._folder = StorePath(spark, folder)
        self._bucket = bucket or posixpath.basename(str(self._folder).rstrip("/"))
        self._piece_bytes = piece_bytes

    def list_files(self, budget: int = LISTING_BUDGET) -> DataFrame:
        """List every file as ``(path, object_key, bucket, landed_at, n_bytes)``."""
        walk = partial(file_tasks.walk, self._folder.existing().uri, budget)
        paths = self._spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
        listings = []
        while True:
            listings.append(
                materialize(paths.mapInArrow(walk, file_tasks.LISTING_SCHEMA))
            )
            paths = listings[-1].where("unvisited").select("path")
            if paths.isEmpty():
                return self._identify(union_all(listings).where(~F.col("unvisited")))
            paths = repartition_by_size(paths)

    def find_files(self, keys: DataFrame) -> DataFrame:
        """Like :meth:`list_files`, but look up only the given ``(bucket, object_key)`` rows."""
        paths = repartition_by_size(
            self._locate(keys.select("bucket", "object_key").distinct())
        )
        look_up = partial(file_tasks.look_up, self._folder.existing().uri)
        return self._identify(
            materialize(paths.mapInArrow(look_up, file_tasks.LISTING_SCHEMA))
        )

    def read_pieces(
        self, files: DataFrame | None = None, with_whole: bool = False
    ) -> DataFrame:
        """Read the given files, or all files by default, as one row per chunk.

        Each row has the object key, bucket, landing time, ``first_seq``, ``part`` and ``content``.
        Most files are read unsplit, with a null ``first_seq``. A JSON array over ``piece_bytes`` is
        split into smaller arrays, each with the index of its first element, and a response over
        twice that size is split into parts. The file is valid if and only if every chunk is. For a
        large range that is clearly not JSON, only the characters are counted. ``content`` is null
        if the file no longer exists or is not UTF-8. ``with_whole`` adds the full text of a split
        response to its first part, as ``whole``.
        """
        files = self.list_files() if files is None else files
        is_large = F.col("n_bytes") > self._piece_bytes
        start = F.col("start")
        end = F.col("end")
        size = F.col("n_bytes")
        split_schema = from_arrow_schema(CUT)
        null_cols = {
            field.name: F.lit(None).cast(field.dataType) for field in split_schema[1:]
        }
        ranges = files.where(~is_large).withColumns(
            null_cols | {"start": F.lit(0), "end": size}
        )
        total_bytes, large_bytes = files.agg(
            F.sum(size), F.sum(F.when(is_large, size))
        ).first()
        if large_bytes:
            large_files = files.where(is_large)
            uri = self._folder.uri
            splits = repartition_by_size(
                compute_element_ranges(uri, large_files, large_bytes, self._piece_bytes)
            )
            splits = splits.mapInArrow(
                partial(cut_further, uri, self._piece_bytes), split_schema
            )
            ranges = ranges.unionByName(large_files.join(splits, "path"))

        has_char_count = F.col("part.n_chars").isNotNull()
        is_first_part = has_char_count & ~F.col("refuted")
        requests = ranges.withColumn("wants_whole", is_first_part & F.lit(with_whole))
        chunks = repartition_by_size(requests, total_bytes or 0).mapInArrow(
            partial(file_tasks.read_ranges, self._folder.uri),
            requests.withColumns(
                dict.fromkeys(["data", "whole"], F.lit(None).cast("binary"))
            ).schema,
        )
        text = _wrap_as_json_array("data")
        # A missing element next to a comma is a syntax error that the added brackets must not mask.
        is_empty_split = (end - start < size) & is_empty_value(text)
        content = (
            F.when(F.col("refuted"), F.when(has_char_count, NOT_JSON))
            .when(is_empty_split, F.translate(text, "[]", "  "))
            .otherwise(text)
        )
        extra_cols = [
            F.btrim(_wrap_as_json_array("whole"), F.lit("[] \t\r\n")).alias("whole")
        ] * with_whole
        return chunks.select(
            *_FILE_ID_COLUMNS,
            "first_seq",
            "part",
            content.alias("content"),
            *extra_cols,
        )

    def _locate(self, keys: DataFrame) -> DataFrame:
        key = F.col("object_key")
        in_landing_area = (F.col("bucket") == self._bucket) & ~key.rlike(
            _PATH_TRAVERSAL_PATTERN
        )
        return keys.where(in_landing_area).select(key.alias("path"))

    def _identify(self, entries: DataFrame) -> DataFrame:
        return entries.select(
            "path",
            F.col("path").alias("object_key"),
            F.lit(self._bucket).alias("bucket"),
            F.timestamp_micros("modified_micros").alias("landed_at"),
            "n_bytes",
        )


class RestoredLandingArea(LandingArea):
    """A landing area restored from a table of landed objects into a new ``folder``.

    Null content produces an empty file. A catalog stores what a directory tree cannot: buckets,
    landing times and keys that are unsafe as paths, whose files are named by a hash of the key.
    """

    def __init__(
        self, objects: DataFrame, folder: str, piece_bytes: int = TARGET_CHUNK_BYTES
    ) -> None:
        spark = objects.sparkSession
        key = F.col("object_key")
        super().__init__(spark, f"{folder}/files", piece_bytes=piece_bytes)
        staging_dir = StorePath(spark, f"{folder}/drafts")
        staging_dir.make_folder()
        self._folder.make_folder()

        hashed_path = F.concat(F.lit("%unsafe/"), F.sha2(key, 256))
        files = repartition_small_scan(objects).select(
            F.when(key.rlike(_SAFE_KEY_PATTERN), key)
            .otherwise(hashed_path)
            .alias("path"),
            *_FILE_ID_COLUMNS,
            F.coalesce("content", F.lit("")).cast("binary").alias("content"),
        )
        write_files = partial(file_tasks.write_files, self._folder.uri, staging_dir.uri)
        files.mapInArrow(write_files, _CATALOG_SCHEMA).write.parquet(
            f"{folder}/catalog"
        )
        self._catalog = spark.read.schema(_CATALOG_SCHEMA).parquet(f"{folder}/catalog")

    def _locate(self, keys: DataFrame) -> DataFrame:
        return self._catalog.join(keys, ["bucket", "object_key"], "left_semi").select(
            "path"
        )

    def _identify(self, entries: DataFrame) -> DataFrame:
        return entries.join(self._catalog, "path").select(
            "path", *_FILE_ID_COLUMNS, "n_bytes"
        )


def pieces_of(objects: DataFrame, piece_bytes: int = TARGET_CHUNK_BYTES) -> DataFrame:
    """Split a table of file contents into chunks, as :meth:`LandingArea.read_pieces` does.

    The table is scanned once, and small files never leave the JVM. A large file is split within the
    task that reads it, and only if it is valid JSON, so one chunk cannot invalidate another.
    """
    chunk_type = pa.struct(
        [("first_seq", pa.int64()), ("part", PART), ("content", pa.string())]
    )

    def split_batch(contents: pa.Array) -> pa.Array:
        splits = (
            split_content(c.as_buffer(), piece_bytes) if c.is_valid else None
            for c in contents
        )
        return pa.array(splits, pa.list_(chunk_type))

    large_content = F.when(F.octet_length("content") > piece_bytes, F.col("content"))
    chunk_array = F.arrow_udf(split_batch, from_arrow_type(pa.list_(chunk_type)))(
        large_content
    )
    chunks = objects.withColumn("piece", F.explode_outer(chunk_array))
    content = F.coalesce("piece.content", "content").alias("content")
    return repartition_small_scan(
        chunks.select(*_FILE_ID_COLUMNS, "piece.first_seq", "piece.part", content)
    )


def _wrap_as_json_array(col_name: str) -> Column:
    """Decode a byte range as UTF-8, adding an array bracket on each side where it was split."""
    return F.concat(
        F.when(F.col("start") > 0, "[").otherwise(""),
        F.try_validate_utf8(F.col(col_name).cast("string")),
        F.when(F.col("end") < F.col("n_bytes"), "]").otherwise(""),
    )
