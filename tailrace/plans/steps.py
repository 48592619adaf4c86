"""Individual job steps as standalone queries, for inspecting their inputs and outputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.frames import union_with_labels
from tailrace.operators import horizons, serialise
from tailrace.operators.collection import REQUEST_KEY, drop_null_ids
from tailrace.operators.files import accepted_readings
from tailrace.operators.payloads import validate_files
from tailrace.plans.collection import fetch_latest_per_key
from tailrace.plans.landing import snapshot_admission
from tailrace.plans.trial import ANALYSIS_DATE, read_landed_chunks
from tailrace.schemas import DAM_ANALYSIS, HISTORY, LANDING_OBJECTS, LATEST, REGISTRY
from tailrace.series import DAM_SERIES, HORIZONS, Horizon
from tailrace.sources.dataset import read_table
from tailrace.sources.scratch import materialize


def scan_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registry with its declared schema."""
    return read_table(spark, data_dir, REGISTRY)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry rows used for collection: those with a non-null dam ID."""
    return drop_null_ids(scan_registry(spark, data_dir))


def decimals_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry with decimal columns cast to double, as in the export."""
    return serialise.cast_decimals_to_double(scan_registry(spark, data_dir))


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each row of the snapshot table to a JSON document with explicit nulls."""
    return serialise.to_json_documents(read_table(spark, data_dir, LATEST))


def drop_empty_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response bodies to land, excluding failed fetches and empty payloads."""
    return (
        fetch_latest_per_key(spark, data_dir)
        .filter("lands")
        .select(*REQUEST_KEY, "body")
    )


def reject_empty_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files that are rejected as unreadable or empty."""
    validation_df = snapshot_admission(spark, data_dir).select("object_key", "verdict")
    return validation_df.filter(F.col("verdict").isin("unreadable", "empty"))


def project_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the readings from all accepted files onto the snapshot table schema."""
    validated_df = materialize(validate_files(read_landed_chunks(spark, data_dir)))
    return LATEST.conform(accepted_readings(validated_df))


def project_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the readings from all accepted files onto the history schema, before the upsert."""
    return HISTORY.conform(project_latest(spark, data_dir))


def filter_by_key(
    spark: SparkSession, data_dir: str, dam_id: str | None = None
) -> DataFrame:
    """Filter the history to one dam, or to all registered dams by default."""
    history_df = read_table(spark, data_dir, HISTORY)
    if dam_id is not None:
        return history_df.filter(F.col("dam_id") == dam_id)
    registered_ids_df = scan_registry(spark, data_dir).select("dam_id").distinct()
    return history_df.join(registered_ids_df, "dam_id", "left_semi")


def filter_horizon(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = ANALYSIS_DATE,
    horizon: Horizon = DAM_SERIES.longest,
) -> DataFrame:
    """Return the history rows that fall within a horizon."""
    return read_table(spark, data_dir, HISTORY).filter(
        horizons.in_horizon(horizon, as_of)
    )


def horizon_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start date of each horizon for every published dam analysis."""
    cutoffs = (
        F.date_sub("analysis_date", h.days).alias(f"cutoff_{h.name}") for h in HORIZONS
    )
    return read_table(spark, data_dir, DAM_ANALYSIS).select(
        *DAM_ANALYSIS.keys, *cutoffs
    )


def combine_horizons(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Pivot the long-format averages into one row per dam."""
    history_df = read_table(spark, data_dir, HISTORY)
    return horizons.pivot_averages(horizons.long_averages(history_df, as_of))


def stamp_analysis_date(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Return the averages and analysis date for each dam in the history, without publishing."""
    return horizons.averages_per_key(read_table(spark, data_dir, HISTORY), as_of)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the job inputs: registry rows, landed files and history rows."""
    counts = {
        spec.name: read_table(spark, data_dir, spec).agg(F.count("*").alias("n_rows"))
        for spec in (REGISTRY, LANDING_OBJECTS, HISTORY)
    }
    return union_with_labels("table_name", **counts)
