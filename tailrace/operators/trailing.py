"""Point-in-time trailing averages for multiple as-of dates, with no look-ahead.

A sliding window frame would re-sum up to 7,301 readings for each row. Instead, a horizon's total is
the running total at its end minus the running total before its start. The cost is independent of
horizon length, and decimal arithmetic keeps the subtraction exact.

Windows are partitioned by key with at most one row per calendar day, so each fits in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.frames import create_literal_df, union_all
from tailrace.functions.numbers import mean_from_total
from tailrace.series import DAM_SERIES, SeriesSpec, statistic_name

_ONE_DAY = dt.timedelta(days=1)


def build_date_range(
    spark: SparkSession, start_date: dt.date, end_date: dt.date, name: str = "date"
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(name)
    )


def month_ends_before(day: dt.date, count: int) -> list[dt.date]:
    """Return the ``count`` month-end dates before the month of ``day``, newest first."""
    month_ends = []
    for _ in range(count):
        day = day.replace(day=1) - _ONE_DAY
        month_ends.append(day)
    return month_ends


def rolling_averages(history: DataFrame, spec: SeriesSpec = DAM_SERIES) -> DataFrame:
    """Compute per-key rolling averages over the horizons ending on each reading's date."""
    subtotals = history.select(
        spec.key,
        spec.date,
        *(F.col(name).alias(f"sum_{name}") for name in spec.measures),
        *(
            F.col(name).isNotNull().cast("int").alias(f"n_{name}")
            for name in spec.measures
        ),
    )
    averaged = _with_trailing_averages(subtotals, [spec.key], spec)
    return averaged.select(spec.key, spec.date, *spec.columns("avg"))


def averages_per_key_at(
    history: DataFrame, dates: Sequence[dt.date], spec: SeriesSpec = DAM_SERIES
) -> DataFrame:
    """Compute per-key averages as of each date, including keys with no readings by that date."""
    analysis_date = F.explode(F.lit(sorted(set(dates))).cast("array<date>")).alias(
        "analysis_date"
    )
    spine = history.select(spec.key).distinct().select(spec.key, analysis_date)
    return _lookup_averages_as_of(
        spine, _subtotals_by_interval(history, dates, spec), [spec.key], spec
    )


def daily_overall_averages(
    history: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
    spec: SeriesSpec = DAM_SERIES,
) -> DataFrame:
    """Compute overall averages as of each day from ``start_date`` to ``end_date``, inclusive.

    The history is pre-aggregated to one row per day, so the unpartitioned window stays small.
    """
    in_range = history.filter(
        F.col(spec.date).between(spec.longest.cutoff(start_date), end_date)
    )
    spine = build_date_range(
        history.sparkSession, start_date, end_date, "analysis_date"
    )
    return _lookup_averages_as_of(
        spine, _compute_subtotals(in_range, [spec.date], spec), [], spec
    )


def audit_averages(
    published: DataFrame,
    history: DataFrame,
    tolerance: float,
    spec: SeriesSpec = DAM_SERIES,
) -> DataFrame:
    """Recompute each published average from the history as of its own analysis date.

    An average has ``drifted`` if exactly one of the published and recomputed values is null, or if
    they differ by more than ``tolerance`` relative to the recomputed value.
    """
    # Safe to collect: at most one row per calendar day.
    dates = [
        row.analysis_date
        for row in published.select("analysis_date").distinct().collect()
    ]
    spine = published.select(
        spec.key, "analysis_date", F.struct(*spec.columns("avg")).alias("_published")
    )
    recomputed = _lookup_averages_as_of(
        spine, _subtotals_by_interval(history, dates, spec), [spec.key], spec
    )
    row_structs = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.lit(horizon.name).alias("horizon"),
            F.col("_published")[statistic_name("avg", measure, horizon)].alias(
                "published"
            ),
            F.col(statistic_name("avg", measure, horizon)).alias("recomputed"),
        )
        for measure, horizon in spec.pairs()
    )
    old, new = F.col("published"), F.col("recomputed")
    drifted = F.coalesce(
        F.abs(old - new) > tolerance * F.abs(new), old.isNull() != new.isNull()
    )
    compared = recomputed.select(
        spec.key, "analysis_date", F.inline(F.array(*row_structs))
    )
    return compared.withColumn("drifted", drifted)


def _compute_subtotals(
    history: DataFrame, group_cols: Sequence[str], spec: SeriesSpec
) -> DataFrame:
    return history.groupBy(*group_cols).agg(
        *(F.sum(name).alias(f"sum_{name}") for name in spec.measures),
        *(F.count(name).alias(f"n_{name}") for name in spec.measures),
    )


def _subtotals_by_interval(
    history: DataFrame, dates: Sequence[dt.date], spec: SeriesSpec
) -> DataFrame:
    """Aggregate each key's readings per interval between consecutive horizon boundaries.

    Readings in an interval always fall in the same horizons, so they are pre-aggregated before the
    shuffle and assigned the interval's end date.
    """
    if not dates:
        return _compute_subtotals(history.limit(0), [spec.key, spec.date], spec)
    exclusive_starts = {
        horizon.cutoff(day) - _ONE_DAY for day in dates for horizon in spec.horizons
    }
    boundaries = sorted(exclusive_starts.union(dates))
    intervals = create_literal_df(
        history.sparkSession, pairwise(boundaries), "_before date, _last date"
    )
    date_lookup = intervals.select(
        F.explode(F.sequence(F.date_add("_before", 1), "_last")).alias(spec.date),
        "_last",
    )
    in_range = history.filter(F.col(spec.date).between(boundaries[0], boundaries[-1]))
    # The broadcast side has one row per calendar day, regardless of the size of the history.
    binned = in_range.join(F.broadcast(date_lookup), spec.date).withColumn(
        spec.date, F.col("_last")
    )
    return _compute_subtotals(binned, [spec.key, spec.date], spec)


def _lookup_averages_as_of(
    spine: DataFrame,
    subtotals: DataFrame,
    partition_cols: Sequence[str],
    spec: SeriesSpec,
) -> DataFrame:
    """Add averages as of ``analysis_date`` by windowing over the union of spine and subtotals."""
    dated_spine = spine.withColumn(spec.date, F.col("analysis_date"))
    averaged = _with_trailing_averages(
        union_all([subtotals, dated_spine]), partition_cols, spec
    )
    spine_averages = averaged.filter(F.col("analysis_date").isNotNull())
    return spine_averages.select(*spine.columns, *spec.columns("avg"))


def _with_trailing_averages(
    subtotals: DataFrame, partition_cols: Sequence[str], spec: SeriesSpec
) -> DataFrame:
    partition_clause = (
        "PARTITION BY " + ", ".join(f"`{name}`" for name in partition_cols)
        if partition_cols
        else ""
    )
    lags = {0, *(horizon.days + 1 for horizon in spec.horizons)}
    running_totals = subtotals.withColumn("_day", F.unix_date(spec.date)).selectExpr(
        "*",
        *(
            f"coalesce(sum(`{stat}_{measure}`) OVER ({partition_clause} ORDER BY _day RANGE BETWEEN"
            f" UNBOUNDED PRECEDING AND {lag} PRECEDING), 0) AS `_{stat}_{measure}_{lag}`"
            for stat in ("sum", "n")
            for measure in spec.measures
            for lag in sorted(lags)
        ),
    )
    averages = {}
    for measure, horizon in spec.pairs():
        total, count = (
            F.col(f"_{stat}_{measure}_0")
            - F.col(f"_{stat}_{measure}_{horizon.days + 1}")
            for stat in ("sum", "n")
        )
        averages[statistic_name("avg", measure, horizon)] = mean_from_total(
            total, count
        )
    return running_totals.withColumns(averages)
