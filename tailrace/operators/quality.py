"""Data quality checks for gaps, stuck gauges, water balance errors and incomplete loads.

The history has one row per dam and day, so each per-dam window partition is bounded by the number
of days, regardless of the number of dams.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrace.frames import union_with_labels
from tailrace.series import MEASURES, READING_KEY

TOTAL_TYPE = "decimal(38,4)"


def gaps(history: DataFrame, max_days_apart: int = 31) -> DataFrame:
    """Find gaps between consecutive readings that are more than ``max_days_apart`` days apart."""
    previous_date = F.lag("date").over(Window.partitionBy("dam_id").orderBy("date"))
    return (
        history.filter(_has_values())
        .select(*READING_KEY, previous_date.alias("previous"))
        .filter(F.datediff("date", "previous") > max_days_apart)
        .select(
            "dam_id",
            F.date_add("previous", 1).alias("gap_start"),
            F.date_sub("date", 1).alias("gap_end"),
            (F.datediff("date", "previous") - 1).alias("missing_days"),
        )
    )


def profile_measures(history: DataFrame) -> DataFrame:
    """Profile each dam's measures: nulls, negatives, min, max and longest run of equal values."""
    dam_window = Window.partitionBy("dam_id").orderBy("date")
    cumulative_window = dam_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def compute_run_length(measure: str) -> Column:
        is_run_start = ~F.col(measure).eqNullSafe(F.col(f"previous_{measure}"))
        run_start = F.max(F.when(is_run_start, F.col("position"))).over(
            cumulative_window
        )
        return F.when(F.col(measure).isNull(), 0).otherwise(
            F.col("position") - run_start + 1
        )

    def build_profile(measure: str) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col(measure).isNull()).alias("n_null"),
            F.count_if(F.col(measure) < 0).alias("n_negative"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
            F.max(f"run_{measure}").cast("bigint").alias("longest_repeat"),
        )

    lag_cols = {
        f"previous_{measure}": F.lag(measure).over(dam_window) for measure in MEASURES
    }
    return (
        history.withColumns({"position": F.row_number().over(dam_window), **lag_cols})
        .withColumns(
            {f"run_{measure}": compute_run_length(measure) for measure in MEASURES}
        )
        .groupBy("dam_id")
        .agg(F.array(*map(build_profile, MEASURES)).alias("profiles"))
        .select("dam_id", F.inline("profiles"))
    )


def compute_water_balance(history: DataFrame) -> DataFrame:
    """Aggregate daily residuals (volume change - inflow + release) per dam and year."""
    dam_window = Window.partitionBy("dam_id").orderBy("date")
    is_consecutive_day = F.datediff("date", F.lag("date").over(dam_window)) == 1
    volume_change = F.col("storage_volume") - F.lag("storage_volume").over(dam_window)
    residual = volume_change - F.col("storage_inflow") + F.col("storage_release")
    residual_sort_key = F.struct((-F.abs("residual")).alias("rank"), "date")
    return (
        history.select(
            *READING_KEY, F.when(is_consecutive_day, residual).alias("residual")
        )
        .filter(F.col("residual").isNotNull())
        .groupBy("dam_id", F.year("date").alias("calendar_year"))
        .agg(
            F.count("*").alias("n_days"),
            F.sum("residual").cast(TOTAL_TYPE).alias("net_residual"),
            F.sum(F.abs("residual")).cast(TOTAL_TYPE).alias("abs_residual"),
            F.min(residual_sort_key)["date"].alias("worst_date"),
        )
    )


def compute_freshness(
    registry: DataFrame, latest: DataFrame, history: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return each dam's row count per table and the age of its latest non-empty reading."""
    combined = union_with_labels(
        "origin",
        registry=registry.select("dam_id"),
        latest=latest.select("dam_id"),
        history=history.select(*READING_KEY, _has_values().alias("has_values")),
    )
    is_future = F.col("date") > F.lit(as_of)
    return (
        combined.filter(F.col("dam_id").isNotNull())
        .groupBy("dam_id")
        .agg(
            *(
                F.count_if(F.col("origin") == origin).alias(f"n_{origin}_rows")
                for origin in ("registry", "latest", "history")
            ),
            F.count_if(is_future).alias("n_future_rows"),
            F.max(F.when(F.col("has_values") & ~is_future, F.col("date"))).alias(
                "newest_date"
            ),
        )
        .withColumn("days_behind", F.datediff(F.lit(as_of), "newest_date"))
    )


def reconcile(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile the snapshot table against the history by dam and date.

    ``status`` is ``no_key``, ``missing`` (from the history), ``match`` (at least one snapshot row
    equals the history row) or ``differs``. After a complete load every key matches.
    """
    key_counts = latest.groupBy(*READING_KEY).agg(F.count("*").alias("n_rows"))
    reading = F.struct(*READING_KEY, *MEASURES).alias("reading")
    reading_counts = latest.groupBy(reading).agg(F.count("*").alias("n_equal"))
    # Every join has unique keys on both sides, and the semi join filters the history first.
    matched_history = (
        history.join(key_counts, list(READING_KEY), "left_semi")
        .select(*READING_KEY, reading)
        .join(reading_counts, "reading", "left")
    )
    status = (
        F.when(F.col("dam_id").isNull() | F.col("date").isNull(), "no_key")
        .when(F.col("reading").isNull(), "missing")
        .when(F.col("n_equal") > 0, "match")
        .otherwise("differs")
    )
    return (
        key_counts.join(matched_history, list(READING_KEY), "left")
        .select(*READING_KEY, "n_rows", "n_equal", status.alias("status"))
        .fillna({"n_equal": 0})
    )


def _has_values() -> Column:
    return F.coalesce(*MEASURES).isNotNull()
