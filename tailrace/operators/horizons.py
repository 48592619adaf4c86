"""Averages over lookback horizons relative to a single analysis date.

A horizon starts on its cutoff date and has no upper bound, so future-dated readings are included.
Nulls are ignored per measure and all rows are weighted equally.

All averages derive from *totals*: exact sums and counts per measure and horizon. Totals are
additive, so one scan of the history serves the dam, catchment and overall levels.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.frames import union_with_labels, union_all
from tailrace.functions.numbers import mean_from_total
from tailrace.series import DAM_SERIES, Horizon, SeriesSpec, statistic_name


def in_horizon(
    horizon: Horizon, as_of: dt.date, spec: SeriesSpec = DAM_SERIES
) -> Column:
    """Return a predicate for rows in the horizon; as a filter it is pushed down to the scan."""
    return F.col(spec.date) >= F.lit(horizon.cutoff(as_of))


def rows_column(horizon: Horizon) -> str:
    """Return the name of a horizon's row count column, which includes rows with null measures."""
    return f"rows_{horizon.name}"


def total_columns(spec: SeriesSpec = DAM_SERIES) -> list[str]:
    """Return the names of all columns computed by :func:`compute_horizon_totals`."""
    return [*map(rows_column, spec.horizons), *spec.columns("sum"), *spec.columns("n")]


def pad_missing_keys(
    history: DataFrame, keys: DataFrame, spec: SeriesSpec = DAM_SERIES
) -> DataFrame:
    """Add a null-dated row per non-null key, so that keys without readings get null averages."""
    return union_all([history, keys.select(spec.key).dropna()])


def compute_horizon_totals(
    history: DataFrame,
    as_of: dt.date,
    group_cols: Sequence[str] = (),
    spec: SeriesSpec = DAM_SERIES,
) -> DataFrame:
    """Compute sums and counts per group and horizon; empty ``group_cols`` yields exactly one row.

    Horizons are nested, so each row is aggregated once, into the shortest horizon containing it,
    and those few subtotals are then accumulated. This cuts the decimal arithmetic to a third.
    """
    if not group_cols:
        history = history.filter(in_horizon(spec.longest, as_of, spec))
    sorted_horizons = sorted(spec.horizons, key=lambda horizon: horizon.days)
    min_horizon_days = F.coalesce(
        *(F.when(in_horizon(h, as_of, spec), h.days) for h in sorted_horizons)
    )
    subtotals = history.groupBy(*group_cols, min_horizon_days.alias("_reach")).agg(
        F.count("*").alias("_rows"),
        *(F.sum(measure).alias(f"sum_{measure}") for measure in spec.measures),
        *(F.count(measure).alias(f"n_{measure}") for measure in spec.measures),
    )

    def sum_within_horizon(subtotal_col: str, horizon: Horizon) -> Column:
        return F.expr(
            f"coalesce(sum(`{subtotal_col}`) FILTER (WHERE _reach <= {horizon.days}), 0)"
        )

    return subtotals.groupBy(*group_cols).agg(
        *(
            sum_within_horizon("_rows", horizon).alias(rows_column(horizon))
            for horizon in spec.horizons
        ),
        *(
            sum_within_horizon(f"{stat}_{measure}", horizon).alias(
                statistic_name(stat, measure, horizon)
            )
            for stat in ("sum", "n")
            for measure, horizon in spec.pairs()
        ),
    )


def rollup_aggregates(spec: SeriesSpec = DAM_SERIES) -> list[Column]:
    """Return the aggregates that roll totals up to a coarser level."""
    return [
        F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`")
        for name in total_columns(spec)
    ]


def averages_from_totals(
    totals: DataFrame, as_of: dt.date, spec: SeriesSpec = DAM_SERIES
) -> DataFrame:
    """Replace the totals with ``analysis_date`` and one average per measure and horizon."""
    return totals.select(
        *totals.drop("analysis_date", *total_columns(spec)).columns,
        F.lit(as_of).alias("analysis_date"),
        *(_average(*pair).alias(statistic_name("avg", *pair)) for pair in spec.pairs()),
    )


def averages_per_key(
    history: DataFrame, as_of: dt.date, spec: SeriesSpec = DAM_SERIES
) -> DataFrame:
    """Average each key's readings, returning one wide-format row per key."""
    return averages_from_totals(
        compute_horizon_totals(history, as_of, [spec.key], spec), as_of, spec
    )


def overall_averages(
    history: DataFrame, as_of: dt.date, spec: SeriesSpec = DAM_SERIES
) -> DataFrame:
    """Average all readings into a single row. This is not the mean of the per-key means."""
    return averages_from_totals(
        compute_horizon_totals(history, as_of, (), spec), as_of, spec
    )


def catchment_averages(
    history: DataFrame, registry: DataFrame, as_of: dt.date
) -> DataFrame:
    """Average readings per catchment; unregistered dams are grouped under a null catchment.

    Both join sides have one row per dam, so duplicate registry rows cause no fan-out and large
    catchments cause no skew. If a dam has conflicting catchments, the minimum is used.
    """
    catchments = registry.groupBy("dam_id").agg(F.min("catchment").alias("catchment"))
    totals = (
        compute_horizon_totals(history, as_of, ["dam_id"])
        .join(catchments, "dam_id", "left")
        .groupBy("catchment")
        .agg(F.count("*").alias("n_dams"), *rollup_aggregates())
    )
    return averages_from_totals(totals, as_of).select(
        "catchment", "analysis_date", "n_dams", *DAM_SERIES.columns("avg")
    )


def long_averages(
    history: DataFrame, as_of: dt.date, spec: SeriesSpec = DAM_SERIES
) -> DataFrame:
    """Return one row per key, horizon and measure, with the average and its non-null count."""
    row_structs = (
        F.struct(
            F.lit(horizon.name).alias("horizon"),
            F.lit(measure).alias("measure"),
            F.col(statistic_name("n", measure, horizon)).alias("n_values"),
            _average(measure, horizon).alias("average"),
        )
        for measure, horizon in spec.pairs()
    )
    totals = compute_horizon_totals(history, as_of, [spec.key], spec)
    return totals.select(spec.key, F.inline(F.array(*row_structs)))


def pivot_averages(long_df: DataFrame, spec: SeriesSpec = DAM_SERIES) -> DataFrame:
    """Pivot the output of :func:`long_averages` to one wide-format row per key."""
    column_name = F.concat_ws("_", F.lit("avg"), "measure", "horizon")
    return (
        long_df.withColumn("_name", column_name)
        .groupBy(spec.key)
        .pivot("_name", spec.columns("avg"))
        .agg(F.first("average"))
    )


def horizon_row_counts(
    history: DataFrame, as_of: dt.date, spec: SeriesSpec = DAM_SERIES
) -> DataFrame:
    """Count the rows in each horizon per key (scope ``dam``) and over all keys (``overall``)."""
    count_cols = [rows_column(horizon) for horizon in spec.horizons]
    per_key = history.groupBy(spec.key).agg(
        *(
            F.count_if(in_horizon(h, as_of, spec)).alias(rows_column(h))
            for h in spec.horizons
        )
    )
    overall = per_key.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols)
    )
    row_structs = (
        F.struct(
            F.lit(horizon.name).alias("horizon"),
            F.lit(horizon.cutoff(as_of)).alias("cutoff"),
            F.col(rows_column(horizon)).alias("n_rows"),
        )
        for horizon in spec.horizons
    )
    combined = union_with_labels("scope", dam=per_key, overall=overall)
    return combined.select("scope", spec.key, F.inline(F.array(*row_structs)))


def _average(measure: str, horizon: Horizon) -> Column:
    total, count = (
        F.col(statistic_name(stat, measure, horizon)) for stat in ("sum", "n")
    )
    return mean_from_total(total, count)
