"""Queries that fit statistical models to the dataset's history table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tailrace.models import (
    clipping,
    coverage,
    faults,
    forecast,
    imputation,
    seasons,
    trends,
)
from tailrace.operators.trailing import month_ends_before
from tailrace.plans.trial import ANALYSIS_DATE
from tailrace.schemas import HISTORY
from tailrace.series import DAM_SERIES
from tailrace.sources.dataset import read_table


def storage_trends(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Fit a fill level trend per dam and horizon."""
    return trends.fit_fill_trends(read_table(spark, data_dir, HISTORY), as_of)


def impute_percentage_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fill percentages from the storage volume."""
    return imputation.estimate_missing_fills(read_table(spark, data_dir, HISTORY))


def clipped_horizon_averages(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Compute each dam's horizon averages, excluding outliers and sentinel values."""
    return clipping.clipped_averages(read_table(spark, data_dir, HISTORY), as_of)


def coverage_adjusted_fill(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Compute the overall monthly fill level, adjusted for which dams reported."""
    history = read_table(spark, data_dir, HISTORY)
    return coverage.adjusted_monthly_fill(
        history, DAM_SERIES.longest.cutoff(as_of), as_of
    )


def cluster_seasonal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the dams into four clusters by seasonal fill profile."""
    return seasons.cluster_dams(read_table(spark, data_dir, HISTORY))


def forecast_fill(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = ANALYSIS_DATE,
    n_months: int = 12,
) -> DataFrame:
    """Backtest the one-month fill forecast on the last full months, training on earlier months."""
    test_months = [
        month_end.replace(day=1) for month_end in month_ends_before(as_of, n_months)
    ]
    return forecast.backtest(
        read_table(spark, data_dir, HISTORY), min(test_months), max(test_months)
    )


def fill_outlook(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Forecast each dam's mean fill level for the ``as_of`` month from all prior full months."""
    return forecast.outlook(read_table(spark, data_dir, HISTORY), as_of.replace(day=1))


def detect_faulty_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each reading to identify likely gauge faults."""
    return faults.score_readings(read_table(spark, data_dir, HISTORY))
