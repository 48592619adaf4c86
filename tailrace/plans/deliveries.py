"""Queries over the staged readings before they are merged into the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailrace.operators import deliveries, sketches
from tailrace.schemas import HISTORY, STAGED_READINGS
from tailrace.sources.dataset import read_table


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged date strings into dates and flag unparseable values."""
    return deliveries.normalize_dates(_read_staged(spark, data_dir))


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows an upsert would insert or update, with old and new values."""
    return deliveries.build_change_feed(
        _read_staged(spark, data_dir), read_table(spark, data_dir, HISTORY)
    )


def reading_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each reading with the snapshot range in which it was valid."""
    return deliveries.build_version_history(_read_staged(spark, data_dir))


def snapshot_dam_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dams added or removed between consecutive snapshots."""
    return deliveries.detect_membership_changes(_read_staged(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each snapshot's readings by age at arrival to show which horizons they affect."""
    return deliveries.count_by_arrival_age(_read_staged(spark, data_dir))


def approx_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct dams and history keys a merge affects, per month and overall."""
    return sketches.estimate_delivery_counts(_read_staged(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: dams that account for more than 1% of staged rows."""
    return sketches.find_heavy_hitters(_read_staged(spark, data_dir))


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGED_READINGS)
