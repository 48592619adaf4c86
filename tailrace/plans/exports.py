"""Queries that export tables to JSON and restore them from the exported files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailrace.jobs import archive
from tailrace.plans.trial import read_and_union_tables, create_sandbox_warehouse
from tailrace.schemas import REGISTRY, STAGED_READINGS
from tailrace.sources.dataset import read_table, table_path
from tailrace.sources.scratch import new_scratch_path
from tailrace.sources.snapshots import ArchivedSnapshots


def export_registry_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registry rows as JSON documents, with all source columns, and read them back."""
    registry = spark.read.parquet(table_path(data_dir, REGISTRY))
    exported = archive.export_documents(registry, new_scratch_path(spark, "registry"))
    return exported.select(*REGISTRY.columns, "document")


def write_json_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the staged readings as snapshots in the API response format and read them back."""
    return ArchivedSnapshots(spark, _archive_staged_readings(spark, data_dir)).read()


def replay_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the staged readings and restore the latest and history tables from that archive."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    archive.replay_archive(_archive_staged_readings(spark, data_dir), warehouse)
    return read_and_union_tables(warehouse.latest, warehouse.history)


def _archive_staged_readings(spark: SparkSession, data_dir: str) -> str:
    staged = read_table(spark, data_dir, STAGED_READINGS)
    archive_dir = new_scratch_path(spark, "archive")
    archive.archive_staged_readings(staged, archive_dir)
    return archive_dir
