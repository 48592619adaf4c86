"""Numbered JSON snapshots, each a directory of files written and read in parallel."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.frames import create_literal_df, shuffles_for, union_all
from tailrace.operators.files import rebase_positions
from tailrace.operators.serialise import archived_readings, serialise_response_lines
from tailrace.schemas import MEASURE_COLUMNS, TableSpec
from tailrace.sources.filesystem import StorePath
from tailrace.sources.landing import LandingArea
from tailrace.sources.manifests import ManifestLog

ARCHIVED_READINGS = TableSpec(
    "archived_readings",
    {
        "snapshot_id": "bigint",
        "dam_id": "string",
        "dam_name": "string",
        "resource_pos": "int",
        "date": "string",
        **MEASURE_COLUMNS,
    },
)

_COLLECTED_RECORD_SCHEMA = (
    "dam_id string, attempt int, response string, snapshot_id bigint"
)
_PARTITION_PREFIX = "snapshot_id="
_MAX_TEXT_LENGTH = 2**31 - 1
# Each file is sorted by a single task, so larger snapshots are split into more files.
_FILE_READINGS = 100_000


class SnapshotStore:
    """Manages the snapshots stored under ``folder``.

    A manifest maps each snapshot to its write directory, so a snapshot becomes visible only when
    complete and can be overwritten without affecting the others.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = StorePath(spark, folder)
        self._manifests = ManifestLog(self._folder / "manifests")

    def paths(self) -> dict[int, str]:
        """Map each committed snapshot ID to its directory."""
        manifest_entries = self._manifests.newest().content or {}
        return {
            int(
                snapshot_id
            ): f"{self._folder}/{write_dir}/{_PARTITION_PREFIX}{snapshot_id}"
            for snapshot_id, write_dir in manifest_entries.items()
        }

    def _by_write(self, snapshot_ids: Iterable[int] | None) -> dict[str, list[int]]:
        paths = self.paths()
        ids_by_write_path = defaultdict(list)
        for snapshot_id in paths if snapshot_ids is None else set(snapshot_ids):
            ids_by_write_path[paths[snapshot_id].rpartition("/")[0]].append(snapshot_id)
        return ids_by_write_path

    def _publish(
        self, save: Callable[[str], None], expected: Iterable[int] = ()
    ) -> None:
        previous = self._manifests.newest()
        write_dir = f"write-{uuid.uuid4().hex}"
        target = self._folder / write_dir
        save(str(target))
        written_ids = {
            int(name.removeprefix(_PARTITION_PREFIX))
            for name in target.child_names()
            if name.startswith(_PARTITION_PREFIX)
        }
        empty_ids = set(expected) - written_ids
        for snapshot_id in empty_ids:
            (target / f"{_PARTITION_PREFIX}{snapshot_id}/empty.json").create("")
        new_entries = {
            str(snapshot_id): write_dir
            for snapshot_id in sorted(written_ids | empty_ids)
        }
        self._manifests.publish(previous, {**(previous.content or {}), **new_entries})


class CollectedSnapshots(SnapshotStore):
    """JSON Lines snapshots of the requested dam ID, successful attempt and raw response body."""

    def write(self, df: DataFrame, expected: Iterable[int] = ()) -> None:
        """Write ``df`` by ``snapshot_id``; ``expected`` IDs with no rows get empty snapshots."""
        # Rebalancing gives a small snapshot one file and splits a large one over many tasks.
        writer = df.hint("rebalance", "snapshot_id").write.partitionBy("snapshot_id")
        self._publish(writer.option("ignoreNullFields", False).json, expected)

    def read(self, snapshot_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given snapshots (all by default), including the ``snapshot_id`` column."""
        scans = [
            self._spark.read.schema(_COLLECTED_RECORD_SCHEMA)
            .options(
                basePath=write_path, mode="FAILFAST", maxStringLen=_MAX_TEXT_LENGTH
            )
            .json(
                [
                    f"{write_path}/{_PARTITION_PREFIX}{snapshot_id}"
                    for snapshot_id in ids
                ]
            )
            for write_path, ids in self._by_write(snapshot_ids).items()
        ]
        return (
            union_all(scans)
            if scans
            else create_literal_df(self._spark, [], _COLLECTED_RECORD_SCHEMA)
        )


class ArchivedSnapshots(SnapshotStore):
    """Snapshots in the API's native format: JSON arrays with one response per dam ID and name."""

    def write(self, staged: DataFrame, n_files: int | None = None) -> None:
        """Write staged readings partitioned by ``snapshot_id``, in up to ``n_files`` files each.

        By default, each snapshot's file count is derived from its number of readings.
        """
        # Collects only one row per snapshot, the same scale as the manifest.
        row_counts = staged.groupBy("snapshot_id").count().collect()
        file_counts = [
            (snapshot_id, n_files or math.ceil(count / _FILE_READINGS))
            for snapshot_id, count in row_counts
        ]
        file_counts_df = create_literal_df(
            self._spark, file_counts, "snapshot_id bigint, _n_files bigint"
        )
        with_file_counts = staged.join(
            F.broadcast(file_counts_df), "snapshot_id", "left"
        )
        lines = serialise_response_lines(
            with_file_counts, F.coalesce("_n_files", F.lit(1))
        )
        with shuffles_for(staged.sparkSession, sum(count for _, count in row_counts)):
            self._publish(lines.write.partitionBy("snapshot_id", "file").text)

    def read(self) -> DataFrame:
        """Load readings from all committed snapshots, splitting large responses across tasks."""
        partition_value = F.regexp_extract(
            "object_key", rf"\A{_PARTITION_PREFIX}(-?\d+)/file=\d+/part-", 1
        )
        snapshot_id = partition_value.try_cast("bigint")
        scans = []
        for write_path, ids in self._by_write(None).items():
            landing = LandingArea(self._spark, write_path)
            chunks = landing.read_pieces(
                landing.list_files().filter(snapshot_id.isin(ids))
            )
            readings = rebase_positions(
                archived_readings(chunks.withColumn("snapshot_id", snapshot_id))
            )
            scans.append(ARCHIVED_READINGS.conform(readings))
        return (
            union_all(scans)
            if scans
            else create_literal_df(self._spark, [], ARCHIVED_READINGS.ddl)
        )
