"""Queries that run the load jobs for the latest and history tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tailrace.jobs import load, merge
from tailrace.plans.trial import create_sandbox_landing_area, create_sandbox_warehouse
from tailrace.schemas import FILE_EVENTS, STAGED_READINGS
from tailrace.sources.dataset import read_table

RESTORE_POINT = dt.datetime(2024, 10, 1, tzinfo=dt.UTC)


def load_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid landed files and return the full history table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    load.load_files(create_sandbox_landing_area(spark, data_dir), warehouse)
    return warehouse.history.read()


def load_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files referenced by file notifications and return each record's outcome."""
    return load.load_notified_files(
        read_table(spark, data_dir, FILE_EVENTS),
        create_sandbox_landing_area(spark, data_dir),
        create_sandbox_warehouse(spark, data_dir),
    )


def replace_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the latest table with the most recent staged snapshot and return the result."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    merge.replace_with_newest(read_table(spark, data_dir, STAGED_READINGS), warehouse)
    return warehouse.latest.read()


def upsert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all staged readings into the history and return the updated table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    merge.merge_history(read_table(spark, data_dir, STAGED_READINGS), warehouse)
    return warehouse.history.read()


def restore_history_as_of(
    spark: SparkSession, data_dir: str, restore_point: dt.datetime = RESTORE_POINT
) -> DataFrame:
    """Rebuild the history from its stored rows and readings received before ``restore_point``."""
    staged = read_table(spark, data_dir, STAGED_READINGS)
    return merge.restore_history(
        staged, create_sandbox_warehouse(spark, data_dir), restore_point
    )
