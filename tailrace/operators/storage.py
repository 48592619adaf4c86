"""Water storage reports: period summaries, seasonal percentiles, totals and low-fill detection.

The history has one row per dam and day, so each per-dam window partition or array is bounded by
the number of days, regardless of the number of dams.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrace.frames import union_all
from tailrace.functions.numbers import (
    exact_mean,
    quantile_of_sorted,
    rank_in_sorted,
    collect_sorted,
)
from tailrace.operators.horizons import averages_per_key, in_horizon
from tailrace.operators.quality import TOTAL_TYPE
from tailrace.operators.sketches import QUANTILES
from tailrace.operators.trailing import build_date_range
from tailrace.series import AVERAGES, DAM_SERIES, MEASURES, READING_KEY

LOW_FILL_THRESHOLD = Decimal(30)


def summarise_by_period(
    history: DataFrame, grains: Sequence[str] = ("month", "year")
) -> DataFrame:
    """Summarise each dam per calendar period, for all ``grains`` in one aggregation."""
    periods = (
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("date", grain).alias("period_start")
        )
        for grain in grains
    )
    volume = F.col("storage_volume")
    return (
        history.select("*", F.inline(F.array(*periods)))
        .groupBy("dam_id", "grain", "period_start")
        .agg(
            F.count("*").alias("n_rows"),
            *(exact_mean(measure).alias(f"avg_{measure}") for measure in MEASURES),
            F.min(volume).alias("min_volume"),
            F.max(volume).alias("max_volume"),
            F.max_by(volume, F.when(volume.isNotNull(), F.col("date"))).alias(
                "closing_volume"
            ),
        )
    )


def compute_seasonal_percentiles(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Compute each dam's exact fill percentiles per calendar month, over the longest horizon."""
    fill = F.col("percentage_full")
    return (
        history.filter(in_horizon(DAM_SERIES.longest, as_of) & fill.isNotNull())
        .groupBy("dam_id", F.month("date").alias("calendar_month"))
        .agg(
            F.count("*").alias("n_values"),
            collect_sorted(fill.cast("double")).alias("fills"),
        )
        .withColumns(
            {
                name: quantile_of_sorted(F.col("fills"), p)
                for name, p in QUANTILES.items()
            }
        )
        .drop("fills")
    )


def compute_daily_totals(
    history: DataFrame, start_date: dt.date, end_date: dt.date, max_age_days: int = 45
) -> DataFrame:
    """Compute total storage per day, forward-filling each volume for up to ``max_age_days``.

    To avoid a cross join of dams and dates, each reading emits a positive delta on its own date
    and a negative delta when it is superseded or expires. The deltas are summed per day, so the
    running total processes only one row per calendar day.
    """
    lookback_start = start_date - dt.timedelta(days=max_age_days)
    next_date = F.lead("date").over(Window.partitionBy("dam_id").orderBy("date"))
    intervals = history.filter(
        F.col("storage_volume").isNotNull()
        & F.col("date").between(lookback_start, end_date)
    ).withColumn("until", F.least(next_date, F.date_add("date", max_age_days + 1)))

    def build_delta(date_column: str, volume: Column, dam_delta: int) -> Column:
        return F.struct(
            F.col(date_column).alias("date"),
            volume.alias("volume"),
            F.lit(dam_delta).alias("dams"),
        )

    volume = F.col("storage_volume")
    deltas = intervals.select(
        F.inline(
            F.array(build_delta("date", volume, 1), build_delta("until", -volume, -1))
        )
    )
    daily_deltas = (
        union_all(
            [deltas, build_date_range(history.sparkSession, start_date, end_date)]
        )
        .groupBy("date")
        .agg(
            F.sum("volume").alias("volume"),
            F.sum("dams").alias("dams"),
            F.count_if(F.col("dams") > 0).alias("n_fresh"),
        )
    )
    cumulative_window = Window.orderBy("date")
    n_dams = F.coalesce(F.sum("dams").over(cumulative_window), F.lit(0))
    return daily_deltas.select(
        "date",
        n_dams.alias("n_dams"),
        (n_dams - F.col("n_fresh")).alias("n_carried"),
        F.when(n_dams > 0, F.sum("volume").over(cumulative_window))
        .cast(TOTAL_TYPE)
        .alias("total_volume"),
    ).filter(F.col("date").between(start_date, end_date))


def find_low_fill_periods(
    history: DataFrame, threshold: Decimal = LOW_FILL_THRESHOLD
) -> DataFrame:
    """Find each dam's runs of consecutive fill levels below ``threshold``, ignoring nulls."""
    fill = F.col("percentage_full")
    is_low = fill < F.lit(threshold)
    preceding_window = (
        Window.partitionBy("dam_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Count only preceding rows so that a recovery reading is grouped with the period it ends.
    return (
        history.filter(fill.isNotNull())
        .withColumn("spell", F.count_if(~is_low).over(preceding_window))
        .groupBy("dam_id", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max(F.when(is_low, F.col("date"))).alias("end_date"),
            F.count_if(is_low).alias("n_readings"),
            F.min(fill).alias("min_percentage_full"),
            F.min(F.struct(fill, "date"))["date"].alias("lowest_date"),
            F.max(F.when(~is_low, F.col("date"))).alias("recovered_date"),
        )
        .filter(F.col("n_readings") > 0)
        .drop("spell")
    )


def find_downward_crossings(
    history: DataFrame, threshold: Decimal = LOW_FILL_THRESHOLD
) -> DataFrame:
    """Find dates when a dam's fill is below ``threshold`` and its prior non-null fill was not."""
    fill = F.col("percentage_full")
    dam_window = Window.partitionBy("dam_id").orderBy("date")
    return (
        history.filter(fill.isNotNull())
        .select(
            *READING_KEY,
            fill,
            F.lag("date").over(dam_window).alias("previous_date"),
            F.lag(fill).over(dam_window).alias("previous_percentage_full"),
        )
        .filter(
            (fill < F.lit(threshold))
            & (F.col("previous_percentage_full") >= F.lit(threshold))
        )
    )


def compare_with_history(
    latest: DataFrame, history: DataFrame, as_of: dt.date
) -> DataFrame:
    """Enrich each current reading with its dam's historical averages and fill percentile rank.

    ``fill_percentile`` is the fraction of the dam's fill levels in the longest horizon that are at
    or below the current one. Past levels, at most one per day, are collected into a sorted array
    that each current reading searches, so any number of readings can be distributed across tasks.
    """
    recent = history.filter(in_horizon(DAM_SERIES.longest, as_of))
    fills = recent.groupBy("dam_id").agg(
        collect_sorted(F.col("percentage_full")).alias("fills")
    )
    fill_rank = rank_in_sorted(F.col("fills"), F.col("percentage_full"))
    percentile = F.when(
        F.col("percentage_full").isNotNull(), F.try_divide(fill_rank, F.size("fills"))
    )
    baseline = averages_per_key(recent, as_of).join(fills, "dam_id")
    return latest.join(baseline, "dam_id", "left").select(
        *latest.columns, *AVERAGES, percentile.alias("fill_percentile")
    )
