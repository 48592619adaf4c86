"""Queries that read back and reconcile the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tailrace.frames import union_with_labels
from tailrace.jobs.verify import verify
from tailrace.operators import quality, readback
from tailrace.plans.trial import ANALYSIS_DATE, SAMPLE_DAM_ID, create_sandbox_warehouse
from tailrace.schemas import DAM_ANALYSIS, HISTORY, LATEST, OVERALL_ANALYSIS, REGISTRY
from tailrace.sources.dataset import read_table


def verify_tables(
    spark: SparkSession, data_dir: str, dam_id: str = SAMPLE_DAM_ID
) -> DataFrame:
    """Report whether each of the four output tables is non-empty, and its latest date."""
    return verify(create_sandbox_warehouse(spark, data_dir), dam_id)


def recent_rows(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the latest rows of the snapshot and history tables."""
    latest_rows_by_table = {
        spec.name: readback.get_latest_rows(
            read_table(spark, data_dir, spec), spec.date_column, limit
        )
        for spec in (LATEST, HISTORY)
    }
    return union_with_labels("table_name", **latest_rows_by_table)


def latest_dam_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published analysis for each dam."""
    return readback.get_latest_per_dam(read_table(spark, data_dir, DAM_ANALYSIS))


def latest_overall_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published overall analysis."""
    return readback.get_latest_overall(read_table(spark, data_dir, OVERALL_ANALYSIS))


def latest_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the snapshot table against the history table to detect a partial load."""
    latest_df, history_df = (
        read_table(spark, data_dir, spec) for spec in (LATEST, HISTORY)
    )
    return quality.reconcile(latest_df, history_df)


def dam_freshness(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Find dams that are stale, unregistered, duplicated in the registry or never loaded."""
    tables = (read_table(spark, data_dir, spec) for spec in (REGISTRY, LATEST, HISTORY))
    return quality.compute_freshness(*tables, as_of)
