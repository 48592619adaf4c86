"""Jobs that move data between JSON and tables: export, archive and replay."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrace.frames import cached, shuffles_for
from tailrace.operators.deliveries import unusable, usable
from tailrace.operators.files import (
    explode_array_chunks,
    build_file_inventory,
    merge_response_parts,
    rebase_positions,
    drop_invalid_split_files,
)
from tailrace.operators.merge import get_latest_by_key
from tailrace.operators.serialise import to_json_documents, cast_decimals_to_double
from tailrace.schemas import TableSpec
from tailrace.series import READING_KEY
from tailrace.sources.filesystem import StorePath
from tailrace.sources.landing import LandingArea
from tailrace.sources.scratch import materialized
from tailrace.sources.snapshots import ARCHIVED_READINGS, ArchivedSnapshots
from tailrace.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LANDED_RESPONSES = TableSpec(
    "landed_responses",
    {
        "object_key": "string",
        "seq": "int",
        "landed_at": "timestamp",
        "json_type": "string",
        "n_entries": "bigint",
        "response": "string",
    },
)

NON_ARRAY_FILES = TableSpec(
    "non_array_files", {"object_key": "string", "landed_at": "timestamp"}
)

UNREPLAYED_READINGS = TableSpec(
    "unreplayed_readings", {**ARCHIVED_READINGS.columns, "reason": "string"}
)

_ARCHIVE_ORDER = ("snapshot_id", "dam_name", "resource_pos")


def export_documents(df: DataFrame, output_dir: str) -> DataFrame:
    """Write any DataFrame to a new directory as JSON Lines, then read it back and return it.

    The result has the same columns, with decimals cast to double, plus each line as ``document``.
    """
    to_json_documents(df).write.text(output_dir)
    parsed = F.from_json(
        "value", cast_decimals_to_double(df).schema, {"mode": "FAILFAST"}
    )
    lines_df = df.sparkSession.read.text(output_dir)
    return lines_df.select(F.inline(F.array(parsed)), F.col("value").alias("document"))


def archive_staged_readings(
    staged_df: DataFrame, archive_dir: str, n_files: int | None = None
) -> None:
    """Write staged readings as snapshots in the API response format, using a single shuffle.

    No rows are validated, merged or dropped. A snapshot already in the archive is overwritten.
    Each is partitioned by dam into ``n_files`` files, by default one per 100,000 readings.
    """
    ArchivedSnapshots(staged_df.sparkSession, archive_dir).write(staged_df, n_files)


def replay_archive(archive_dir: str, warehouse: Warehouse) -> None:
    """Restore the snapshot and history tables from an archive's complete snapshots.

    Readings are ranked by snapshot, dam name and position. Those without a dam id or valid date are
    first quarantined in ``unreplayed_readings`` and do not block the rest. Replay is idempotent.
    """
    store = ArchivedSnapshots(
        warehouse.spark, str(StorePath(warehouse.spark, archive_dir).existing())
    )
    if not (snapshot_ids := store.paths()):
        return
    with materialized(store.read()) as archived_df:
        warehouse.table(UNREPLAYED_READINGS).replace(unusable(archived_df))
        valid_df = usable(archived_df)
        warehouse.latest.replace(
            valid_df.filter(F.col("snapshot_id") == max(snapshot_ids))
        )
        with shuffles_for(warehouse.spark, archived_df.count()):
            warehouse.history.upsert(
                get_latest_by_key(valid_df, READING_KEY, _ARCHIVE_ORDER)
            )


def compact_landing(landing: LandingArea, warehouse: Warehouse) -> DataFrame:
    """Write the elements of all landed JSON arrays to ``landed_responses`` and return that table.

    Files that are not JSON arrays are recorded in ``non_array_files``.
    """
    responses_table = warehouse.table(LANDED_RESPONSES)
    non_array_table = warehouse.table(NON_ARRAY_FILES)
    is_element = F.col("seq").isNotNull()
    with cached(
        explode_array_chunks(landing.read_pieces(with_whole=True))
    ) as exploded_df:
        non_array_table.replace(
            exploded_df.filter(~is_element).select(*NON_ARRAY_FILES.columns).distinct()
        )
        valid_df = drop_invalid_split_files(
            merge_response_parts(exploded_df.filter(is_element)), non_array_table.read()
        )
        responses_table.replace(rebase_positions(valid_df))
    return responses_table.read()


def list_landing_files(landing: LandingArea) -> DataFrame:
    """List the landing area's files with their directory and size, and log the file count."""
    files_df = build_file_inventory(landing.list_files())
    logger.info("the landing area holds %d files", files_df.count())
    return files_df
