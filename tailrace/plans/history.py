"""Data quality and water storage reports on the history table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tailrace.operators import quality, sketches, storage
from tailrace.plans.trial import ANALYSIS_DATE
from tailrace.schemas import HISTORY, LATEST
from tailrace.series import DAM_SERIES
from tailrace.sources.dataset import read_table


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps longer than a month in each dam's history."""
    return quality.gaps(read_table(spark, data_dir, HISTORY))


def history_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dam's measures for nulls, negative values, extremes and stuck gauges."""
    return quality.profile_measures(read_table(spark, data_dir, HISTORY))


def water_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily volume changes with inflow and release, aggregated per dam and year."""
    return quality.compute_water_balance(read_table(spark, data_dir, HISTORY))


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each dam's history by month and by year."""
    return storage.summarise_by_period(read_table(spark, data_dir, HISTORY))


def seasonal_bands(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Compute fill level percentiles per dam and calendar month."""
    return storage.compute_seasonal_percentiles(
        read_table(spark, data_dir, HISTORY), as_of
    )


def daily_total_storage(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Sum the storage volume across all dams for each day of the longest horizon."""
    history = read_table(spark, data_dir, HISTORY)
    return storage.compute_daily_totals(
        history, DAM_SERIES.longest.cutoff(as_of), as_of
    )


def low_storage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each dam's periods of consecutive readings below 30% full."""
    return storage.find_low_fill_periods(read_table(spark, data_dir, HISTORY))


def latest_vs_averages(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Join the latest readings to each dam's long-term averages."""
    latest, history = (read_table(spark, data_dir, spec) for spec in (LATEST, HISTORY))
    return storage.compare_with_history(latest, history, as_of)


def approx_horizon_quantiles(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Compute approximate quantiles of each measure across all dams, per horizon."""
    return sketches.estimate_horizon_quantiles(
        read_table(spark, data_dir, HISTORY), as_of
    )
