"""Streaming jobs over staged readings, where corrections for any date can arrive at any time.

A watermark would drop late corrections. Instead, each stored row records the delivery that wrote
it, and a batch writes only rows not superseded by a later delivery. This also makes reprocessing
a batch idempotent.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tailrace.jobs.analyse import Published, publish_totals
from tailrace.operators.deliveries import DELIVERY_ORDER, newest_readings, winners
from tailrace.operators.horizons import compute_horizon_totals, total_columns
from tailrace.operators.merge import (
    prune_applied_rows,
    drop_superseded_updates,
    upsert_rows,
)
from tailrace.operators.storage import LOW_FILL_THRESHOLD, find_downward_crossings
from tailrace.schemas import MEASURE_COLUMNS, TableSpec
from tailrace.series import DAM_SERIES, MEASURE_TYPE, READING_KEY, today
from tailrace.sources.scratch import materialized
from tailrace.sources.warehouse import Table, Warehouse
from tailrace.streaming.runner import StreamRun

CURRENT_READINGS = TableSpec(
    "current_readings",
    {
        "dam_id": "string",
        "date": "date",
        "snapshot_id": "bigint",
        "reading_id": "bigint",
        **MEASURE_COLUMNS,
    },
    keys=READING_KEY,
    date_column="date",
)

# Each stream has its own copy of the table so the streams can run concurrently and independently.
ALERTED_READINGS = replace(CURRENT_READINGS, name="alerted_readings")
ANALYSED_READINGS = replace(CURRENT_READINGS, name="analysed_readings")

LATEST_READINGS = TableSpec(
    "newest_readings",
    {
        "dam_id": "string",
        "dam_name": "string",
        "date": "date",
        "snapshot_id": "bigint",
        **MEASURE_COLUMNS,
        "n_delivered": "bigint",
    },
    keys=("dam_id",),
)

LOW_STORAGE_ALERTS = TableSpec(
    "low_storage_alerts",
    {
        "dam_id": "string",
        "date": "date",
        "percentage_full": MEASURE_TYPE,
        "previous_date": "date",
        "previous_percentage_full": MEASURE_TYPE,
        "withdrawn": "boolean",
    },
    keys=READING_KEY,
    date_column="date",
)

DAM_TOTALS = TableSpec(
    "dam_totals",
    {
        "dam_id": "string",
        "analysis_date": "date",
        "history_version": "bigint",
        **dict.fromkeys(total_columns(), "bigint"),
        **dict.fromkeys(DAM_SERIES.columns("sum"), "decimal(28,4)"),
    },
    keys=("dam_id",),
)


def apply_corrections(batch: DataFrame, table: Table) -> DataFrame:
    """Upsert a batch's latest readings, skipping superseded ones, and return the rows written."""
    recent = prune_applied_rows(table.read(), batch, "snapshot_id")
    return table.upsert(
        drop_superseded_updates(winners(batch), recent, READING_KEY, DELIVERY_ORDER)
    )


def start_corrections(
    staged: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Maintain one current reading per dam and day in ``current_readings``."""
    readings_table = warehouse.table(CURRENT_READINGS)
    return run.each_batch(
        staged, lambda batch: apply_corrections(batch, readings_table)
    )


def start_newest_readings(
    staged: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Maintain each dam's latest reading in ``newest_readings``, with one state row per dam."""
    return run.each_batch(
        newest_readings(staged), warehouse.table(LATEST_READINGS).upsert
    )


def update_alerts(
    batch: DataFrame, warehouse: Warehouse, threshold: Decimal = LOW_FILL_THRESHOLD
) -> None:
    """Apply a batch, then create, update or withdraw alerts for the affected dams."""
    readings_table = warehouse.table(ALERTED_READINGS)
    alerts_table = warehouse.table(LOW_STORAGE_ALERTS)
    upserted = apply_corrections(batch, readings_table)
    crossings = find_downward_crossings(readings_table.read_dams(upserted), threshold)
    active_alerts = alerts_table.read_dams(upserted).filter(~F.col("withdrawn"))
    details = F.struct("percentage_full", "previous_date", "previous_percentage_full")
    current_alerts = crossings.select(*READING_KEY, details.alias("now"))
    previous_alerts = active_alerts.select(*READING_KEY, details.alias("before"))
    changes = (
        current_alerts.join(previous_alerts, list(READING_KEY), "full")
        .filter(~F.col("now").eqNullSafe(F.col("before")))
        .withColumn("details", F.coalesce("now", "before"))
        .select(*READING_KEY, "details.*", F.col("now").isNull().alias("withdrawn"))
    )
    alerts_table.upsert(changes)


def start_alerts(
    staged: DataFrame,
    warehouse: Warehouse,
    run: StreamRun,
    threshold: Decimal = LOW_FILL_THRESHOLD,
) -> StreamingQuery:
    """Maintain ``low_storage_alerts``, withdrawing alerts invalidated by a correction."""
    return run.each_batch(
        staged, lambda batch: update_alerts(batch, warehouse, threshold)
    )


def standing_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the alerts that have not been withdrawn."""
    return (
        warehouse.table(LOW_STORAGE_ALERTS)
        .read()
        .filter(~F.col("withdrawn"))
        .drop("withdrawn")
    )


def refresh_analyses(batch: DataFrame, warehouse: Warehouse, as_of: dt.date) -> None:
    """Upsert a batch into the history table and republish both analyses.

    ``dam_totals`` records the history version it was computed from. If that matches the version
    before this upsert and the analysis date is unchanged, only the affected dams are recomputed.
    All dams are recomputed after an external write, a batch replay or a date rollover, and when
    the store is unversioned.
    """
    history = warehouse.history
    totals_table = warehouse.table(DAM_TOTALS)
    upserted = apply_corrections(batch, warehouse.table(ANALYSED_READINGS))
    previous_version = history.version()
    history.upsert(upserted)
    version = F.lit(history.version()).cast("long")
    metadata_columns = {"analysis_date": F.lit(as_of), "history_version": version}

    stored_totals = totals_table.read().filter(F.col("analysis_date") == F.lit(as_of))
    is_current = (
        previous_version is not None
        and stored_totals.agg(F.max("history_version")).first()[0] == previous_version
    )
    readings = history.read_dams(upserted) if is_current else history.read()
    with materialized(
        compute_horizon_totals(readings, as_of, ["dam_id"]).withColumns(
            metadata_columns
        )
    ) as new_totals:
        if is_current:
            publish_totals(
                warehouse,
                as_of,
                new_totals,
                upsert_rows(stored_totals, new_totals, DAM_TOTALS.keys),
            )
            totals_table.upsert(new_totals)
        else:
            publish_totals(warehouse, as_of, new_totals, new_totals)
            totals_table.replace(new_totals)


def start_analysis_refresh(
    staged: DataFrame,
    warehouse: Warehouse,
    run: StreamRun,
    as_of: dt.date | None = None,
) -> StreamingQuery:
    """Maintain the history and both analyses; ``as_of`` defaults to the date each batch runs."""
    return run.each_batch(
        staged, lambda batch: refresh_analyses(batch, warehouse, as_of or today())
    )


def read_published_analyses(warehouse: Warehouse, as_of: dt.date) -> Published:
    """Read the analyses published by :func:`refresh_analyses` for a date."""
    date_filter = F.col("analysis_date") == F.lit(as_of)
    analysed_dams = warehouse.table(DAM_TOTALS).read().filter(date_filter)
    return Published(
        warehouse.dam_analysis.read(as_of)
        .filter(date_filter)
        .join(analysed_dams, "dam_id", "left_semi"),
        warehouse.overall_analysis.read(as_of).filter(date_filter),
    )
