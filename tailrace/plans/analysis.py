"""Horizon average queries: the daily analysis, backfills and related reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tailrace.frames import union_with_labels
from tailrace.jobs import analyse
from tailrace.operators import horizons, trailing
from tailrace.plans.trial import ANALYSIS_DATE, SAMPLE_DAM_ID, create_sandbox_warehouse
from tailrace.schemas import (
    DAM_ANALYSIS,
    HISTORY,
    OVERALL_ANALYSIS,
    REGISTRY,
    STAGED_READINGS,
)
from tailrace.series import DAM_SERIES, SeriesSpec
from tailrace.sources.dataset import read_table


def dam_analysis(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Publish and return the twelve averages for each dam in the registry or history."""
    registry = read_table(spark, data_dir, REGISTRY)
    return analyse.analyse_dams(
        create_sandbox_warehouse(spark, data_dir), as_of, registry
    )


def upsert_dam_analysis(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Upsert the per-dam averages and return the full result table, including earlier dates."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    analyse.analyse_dams(warehouse, as_of, read_table(spark, data_dir, REGISTRY))
    return warehouse.dam_analysis.read()


def overall_analysis(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Publish the twelve averages across all dams and return the full result table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    analyse.analyse_overall(warehouse, as_of)
    return warehouse.overall_analysis.read()


def single_dam_analysis(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = ANALYSIS_DATE,
    dam_id: str = SAMPLE_DAM_ID,
) -> DataFrame:
    """Publish one dam's averages to both result tables and return the two written rows."""
    dam_df, overall_df = analyse.analyse_one_dam(
        create_sandbox_warehouse(spark, data_dir), as_of, dam_id
    )
    return union_with_labels(
        "table_name", **{DAM_ANALYSIS.name: dam_df, OVERALL_ANALYSIS.name: overall_df}
    )


def refresh_touched_dams(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Merge the latest snapshot, refresh its dams' averages and return the full result table."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    analyse.refresh_touched(
        read_table(spark, data_dir, STAGED_READINGS), warehouse, as_of
    )
    return warehouse.dam_analysis.read()


def dam_analysis_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = ANALYSIS_DATE,
    n_months: int = 24,
) -> DataFrame:
    """Backfill the per-dam averages for the last ``n_months`` month ends before ``as_of``."""
    dates = trailing.month_ends_before(as_of, n_months)
    return analyse.backfill_dams(create_sandbox_warehouse(spark, data_dir), dates)


def overall_analysis_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = ANALYSIS_DATE,
    n_days: int = 1825,
) -> DataFrame:
    """Backfill the overall averages for each of the ``n_days`` days before ``as_of``."""
    start_date = as_of - dt.timedelta(days=n_days)
    end_date = as_of - dt.timedelta(days=1)
    return analyse.backfill_overall(
        create_sandbox_warehouse(spark, data_dir), start_date, end_date
    )


def catchment_analysis(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Compute the twelve averages per catchment."""
    history, registry = (
        read_table(spark, data_dir, spec) for spec in (HISTORY, REGISTRY)
    )
    return horizons.catchment_averages(history, registry, as_of)


def horizon_counts(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Count the rows in each horizon, per dam and overall."""
    return horizons.horizon_row_counts(read_table(spark, data_dir, HISTORY), as_of)


def horizon_averages(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = ANALYSIS_DATE,
    spec: SeriesSpec = DAM_SERIES,
) -> DataFrame:
    """Compute the average and non-null count per dam, horizon and measure, in long format."""
    return horizons.long_averages(read_table(spark, data_dir, HISTORY), as_of, spec)


def rolling_horizon_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dam's rolling averages as of every reading date."""
    return trailing.rolling_averages(read_table(spark, data_dir, HISTORY))


def published_analysis_audit(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Compare each published average with its value recomputed from the corrected history."""
    published, history = (
        read_table(spark, data_dir, spec) for spec in (DAM_ANALYSIS, HISTORY)
    )
    return trailing.audit_averages(published, history, tolerance)
