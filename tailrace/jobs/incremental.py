"""Incremental loads that tolerate late-arriving, out-of-order files.

Files are ordered by landing time and object key, or by the notifications that reference them. The
result matches a single full load in that order, regardless of batching or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrace.jobs.load import (
    FILE_ORDER,
    FILE_VERDICTS,
    FINISHED_LOADS,
    UNLOADED_RECORDS,
    announcing,
    last_readings,
    get_latest_snapshot,
    filter_snapshot_readings,
    validating,
)
from tailrace.operators.arrivals import PROCESSING_ORDER, LOADED
from tailrace.operators.merge import prune_applied_rows, drop_superseded_updates
from tailrace.operators.payloads import ACCEPTED
from tailrace.schemas import HISTORY, TableSpec
from tailrace.series import READING_KEY
from tailrace.sources.landing import LandingArea
from tailrace.sources.scratch import materialized
from tailrace.sources.warehouse import Warehouse

# Tracks the source file of each reading, so the history table needs no lineage columns.
READING_ORIGINS = TableSpec(
    "reading_origins",
    {**HISTORY.columns, "landed_at": "timestamp", "object_key": "string"},
    keys=READING_KEY,
    date_column="date",
)

NOTICE_ORIGINS = TableSpec(
    "notice_origins",
    {
        **HISTORY.columns,
        "emitted_at": "timestamp",
        "event_id": "bigint",
        "record_pos": "int",
    },
    keys=READING_KEY,
    date_column="date",
)

PROCESSED_FILES = TableSpec(
    "handled_files", {"landed_at": "timestamp", "object_key": "string"}, keys=FILE_ORDER
)


def load_batch(pieces: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load files idempotently without overwriting newer data; return their validation results."""
    with validating(pieces, warehouse) as validation:
        previous_loads = (
            warehouse.table(FILE_VERDICTS).read().filter(F.col("verdict") == ACCEPTED)
        )
        _upsert_loads(
            previous_loads,
            validation.accepted,
            validation.readings,
            FILE_ORDER,
            READING_ORIGINS,
            warehouse,
        )
    return validation.verdicts


def load_notices(
    notices: DataFrame, landing: LandingArea, warehouse: Warehouse
) -> bool:
    """Load the files referenced by notifications and return whether any were loaded.

    Processing of a notification stops at the first file that fails to load. Every record is written
    to ``finished_loads`` or ``unloaded_records``. The load is idempotent and never overwrites data
    from a later notification.
    """
    finished_table = warehouse.table(FINISHED_LOADS)
    with announcing(notices, landing, warehouse) as (outcomes, readings):
        is_loaded = F.col("outcome") == LOADED
        warehouse.table(UNLOADED_RECORDS).upsert(outcomes.filter(~is_loaded))
        loads = outcomes.filter(is_loaded)
        any_loaded = _upsert_loads(
            finished_table.read(),
            loads,
            readings,
            PROCESSING_ORDER,
            NOTICE_ORIGINS,
            warehouse,
        )
    finished_table.upsert(loads)
    return any_loaded


def load_new_files(landing: LandingArea, warehouse: Warehouse) -> DataFrame:
    """Load files added or modified since the last call and return their validation results.

    Files are recorded in ``handled_files`` last, so they are reprocessed after an interrupted run.
    """
    processed_table = warehouse.table(PROCESSED_FILES)
    unprocessed = landing.list_files().join(
        processed_table.read(), list(FILE_ORDER), "left_anti"
    )
    with materialized(unprocessed) as new_files:
        verdicts = load_batch(landing.read_pieces(new_files), warehouse)
    processed_table.upsert(verdicts)
    return verdicts


def _upsert_loads(
    previous_loads: DataFrame,
    loads: DataFrame,
    readings: DataFrame,
    order_by: Sequence[str],
    lineage_spec: TableSpec,
    warehouse: Warehouse,
) -> bool:
    """Write readings not superseded by ``previous_loads``; return False if ``loads`` is empty.

    ``order_by`` determines precedence, and its first column must be a timestamp.
    """
    latest = get_latest_snapshot(loads, order_by)
    if latest is None:
        return False
    recent_loads = previous_loads.filter(
        F.col(order_by[0]) >= latest[order_by[0]]
    ).select(*order_by)
    if latest == get_latest_snapshot(
        recent_loads.union(loads.select(*order_by)), order_by
    ):
        warehouse.latest.replace(filter_snapshot_readings(readings, latest))

    lineage_table = warehouse.table(lineage_spec)
    recent_rows = prune_applied_rows(lineage_table.read(), loads, order_by[0])
    updates = drop_superseded_updates(
        last_readings(readings, order_by), recent_rows, READING_KEY, order_by
    )
    warehouse.history.upsert(lineage_table.upsert(updates))
    return True
