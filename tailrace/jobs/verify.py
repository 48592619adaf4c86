"""Post-load verification: check that each output table is non-empty."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrace.frames import create_literal_df
from tailrace.operators.readback import (
    get_latest_overall,
    get_latest_per_dam,
    get_latest_rows,
    get_table_status,
)
from tailrace.schemas import (
    DAM_ANALYSIS,
    HISTORY,
    LATEST,
    OUTPUT_TABLES,
    OVERALL_ANALYSIS,
)
from tailrace.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = (
    "table_name string, n_rows bigint, n_checked bigint, newest_date date, ok boolean"
)
_UNREADABLE_RESULT = (None, None, None, False)


def verify(warehouse: Warehouse, dam_id: str) -> DataFrame:
    """Report each output table's row count and latest date, checking dam analyses for ``dam_id``.

    A table that is empty or cannot be read is logged as a warning; the others are still checked.
    """
    report = []
    for spec in OUTPUT_TABLES:
        predicate = F.col("dam_id") == dam_id if spec == DAM_ANALYSIS else F.lit(True)
        try:
            status = get_table_status(
                warehouse.table(spec).read(), spec.date_column, predicate
            ).first()
        except (PySparkException, Py4JJavaError, FileNotFoundError) as error:
            logger.warning("table %s cannot be read: %s", spec.name, error)
            status = _UNREADABLE_RESULT
        else:
            if not status.ok:
                logger.warning("table %s has none of the expected rows", spec.name)
        report.append((spec.name, *status))
    return create_literal_df(warehouse.spark, report, _REPORT_SCHEMA)


def preview_latest_rows(
    warehouse: Warehouse, dam_id: str, limit: int = 10
) -> dict[str, DataFrame]:
    """Return the latest readings or analyses from each output table for manual inspection."""
    return {
        LATEST.name: get_latest_rows(
            warehouse.latest.read(), LATEST.date_column, limit
        ),
        HISTORY.name: get_latest_rows(
            warehouse.history.read(), HISTORY.date_column, limit
        ),
        DAM_ANALYSIS.name: get_latest_per_dam(
            warehouse.dam_analysis.read(dam_id=dam_id)
        ),
        OVERALL_ANALYSIS.name: get_latest_overall(warehouse.overall_analysis.read()),
    }
