"""Shared defaults and writable sandboxes for the predefined queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tailrace.frames import union_with_labels
from tailrace.schemas import COLLECTION_RUNS, LANDING_OBJECTS, TableSpec
from tailrace.sources.database import Database
from tailrace.sources.dataset import read_table
from tailrace.sources.landing import LandingArea, RestoredLandingArea, pieces_of
from tailrace.sources.parquet import ParquetWarehouse
from tailrace.sources.scratch import new_scratch_path
from tailrace.sources.warehouse import Table
from tailrace.streaming.runner import StreamRun

# Default analysis date and dam ID for queries.
ANALYSIS_DATE = dt.date(2024, 11, 15)
SAMPLE_DAM_ID = "203042"


def create_sandbox_warehouse(spark: SparkSession, data_dir: str) -> ParquetWarehouse:
    """Create a warehouse in shared scratch storage, with output tables seeded from the dataset."""
    return ParquetWarehouse(
        spark, new_scratch_path(spark, "warehouse"), seed_dir=data_dir
    )


def create_sandbox_database(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Database:
    """Copy dataset tables into a new embedded database. Requires a local Spark session."""
    database = Database.embedded(spark)
    for spec in specs:
        database.table(spec).replace(read_table(spark, data_dir, spec))
    return database


def create_sandbox_landing_area(spark: SparkSession, data_dir: str) -> LandingArea:
    """Restore the dataset's landed objects as files in shared scratch storage."""
    objects_df = read_table(spark, data_dir, LANDING_OBJECTS)
    return RestoredLandingArea(objects_df, new_scratch_path(spark, "landing"))


def read_landed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed files directly from the dataset table, splitting large arrays into chunks."""
    return pieces_of(read_table(spark, data_dir, LANDING_OBJECTS))


def create_sandbox_stream_run(spark: SparkSession) -> StreamRun:
    """Configure a stream that uses a fresh checkpoint and stops once its input is consumed."""
    return StreamRun(new_scratch_path(spark, "progress"))


def list_recorded_run_ids(spark: SparkSession, data_dir: str) -> list[int]:
    """List the dataset's collection run IDs. There is one per day, regardless of dam count."""
    runs_df = read_table(spark, data_dir, COLLECTION_RUNS).select("run_id")
    return sorted(row.run_id for row in runs_df.collect())


def read_and_union_tables(*tables: Table) -> DataFrame:
    """Union whole tables into one DataFrame, labelling each row with its ``table_name``."""
    return union_with_labels(
        "table_name", **{table.spec.name: table.read() for table in tables}
    )
