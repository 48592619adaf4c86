"""Anomaly detection that distinguishes gauge faults from real floods and droughts.

Real changes persist: the level stays high after a flood, and real inflow shows up in the volume.
A faulty gauge jumps and immediately reverts. Each value is therefore compared with a centered
five-point rolling median, which tracks sustained changes, and the deviation is scaled by the
gauge's typical step size. Step size is assumed to grow with the square root of the days between
readings, which makes a dam's monthly and daily readings comparable.

All windows share one shuffle, and each window partition holds one dam's rows, at most one per day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrace.functions.numbers import quantile_of_sorted
from tailrace.models.fills import MAX_FILL
from tailrace.series import MEASURES, READING_KEY

FAULT_SCORE = 8.0

_FLOWS = ("storage_inflow", "storage_release")
_NEIGHBOURS = ("lag({}, 2)", "lag({}, 1)", "lead({}, 1)", "lead({}, 2)")
# Quantiles that define the typical step. Each fault causes two large steps, so the level quantile
# tolerates one fault in eight readings. Flows are bursty and need a higher quantile.
_LEVEL_STEP_QUANTILE = 0.75
_FLOW_STEP_QUANTILE = 0.9
# Relative and absolute lower bounds on the step size, for near-constant gauges.
_MIN_RELATIVE_STEP = 0.01
_MIN_STEP = 0.01


def score_readings(history_df: DataFrame, threshold: float = FAULT_SCORE) -> DataFrame:
    """Score each reading by its most anomalous measure, skipping all-null readings.

    Returns ``(dam_id, date, measure, value, expected, score, fault)``. ``fault`` is null for scores
    below ``threshold``, otherwise ``spike`` or ``dropout``. A negative value or a fill above
    ``MAX_FILL`` is flagged ``impossible`` and always scores at least ``threshold``.
    """
    measure_scores = F.transform(
        F.array(*map(_build_measure_context, MEASURES)),
        lambda ctx: _score_measure(ctx, threshold),
    )
    outlier_type = F.when(F.col("value") > F.col("expected"), "spike").otherwise(
        "dropout"
    )
    fault = F.when(F.col("impossible"), "impossible").when(
        F.col("score") >= threshold, outlier_type
    )
    return (
        _with_baselines(history_df.filter(F.coalesce(*MEASURES).isNotNull()))
        .withColumn("worst", F.array_max(measure_scores))
        .select(*READING_KEY, "worst.*")
        .select(
            *READING_KEY, "measure", "value", "expected", "score", fault.alias("fault")
        )
    )


def _with_baselines(history_df: DataFrame) -> DataFrame:
    """Add each measure's rolling window and typical daily step, plus the water balance residual."""
    date_window = Window.partitionBy("dam_id").orderBy("date")
    dam_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days_before = F.datediff("date", F.lag("date").over(date_window))
    days_after = F.datediff(F.lead("date").over(date_window), "date")

    def diff_from_previous(measure: str) -> Column:
        return F.col(measure) - F.lag(measure).over(date_window)

    def collect_window_values(measure: str) -> Column:
        over_clause = "IGNORE NULLS OVER (PARTITION BY dam_id ORDER BY date)"
        neighbours = (
            F.expr(f"{template.format(measure)} {over_clause}")
            for template in _NEIGHBOURS
        )
        return F.sort_array(F.array_compact(F.array(measure, *neighbours)))

    def estimate_daily_step(measure: str) -> Column:
        step = F.try_divide(F.abs(f"change_{measure}"), F.sqrt("days_before"))
        quantile = _FLOW_STEP_QUANTILE if measure in _FLOWS else _LEVEL_STEP_QUANTILE
        return F.percentile(step, quantile).over(dam_window)

    daily_volume_change = F.try_divide("change_storage_volume", "days_before")
    imbalance = F.abs(
        daily_volume_change - F.col("storage_inflow") + F.col("storage_release")
    )
    return (
        history_df.select(
            *READING_KEY, *(F.col(measure).cast("double") for measure in MEASURES)
        )
        .select(
            "*",
            days_before.alias("days_before"),
            days_after.alias("days_after"),
            *(
                diff_from_previous(measure).alias(f"change_{measure}")
                for measure in MEASURES
            ),
            *(
                collect_window_values(measure).alias(f"around_{measure}")
                for measure in MEASURES
            ),
        )
        .withColumns(
            {f"step_{measure}": estimate_daily_step(measure) for measure in MEASURES}
        )
        .withColumn("imbalance", imbalance)
    )


def _build_measure_context(measure: str) -> Column:
    """Build a struct of the inputs needed to score one measure of a reading."""
    max_gap_days = F.greatest("days_before", "days_after")
    return F.struct(
        F.lit(measure).alias("measure"),
        F.col(measure).alias("value"),
        quantile_of_sorted(F.col(f"around_{measure}"), 0.5).alias("expected"),
        (F.col(f"step_{measure}") * F.sqrt(max_gap_days)).alias("normal_step"),
        F.lit(measure in _FLOWS).alias("is_flow"),
        F.lit(float(MAX_FILL) if measure == "percentage_full" else math.inf).alias(
            "ceiling"
        ),
    )


def _score_measure(context: Column, threshold: float) -> Column:
    value = context["value"]
    expected = context["expected"]
    min_step = F.greatest(_MIN_RELATIVE_STEP * F.abs(expected), F.lit(_MIN_STEP))
    # Levels are bounded below by zero, so also measure drops by their log ratio.
    drop_deviation = expected * F.log(expected / F.greatest(value, min_step))
    deviation = F.abs(value - expected)
    # Cap flow deviations at the water balance residual to discount flows the volume change confirms.
    deviation = F.when(context["is_flow"], F.least(deviation, "imbalance")).otherwise(
        F.greatest(deviation, drop_deviation)
    )
    score = deviation / F.greatest(context["normal_step"], min_step)
    is_out_of_range = ~value.between(0, context["ceiling"])
    result = F.struct(
        F.greatest(score, F.when(is_out_of_range, threshold)).alias("score"),
        *(context[name].alias(name) for name in ("measure", "value", "expected")),
        is_out_of_range.alias("impossible"),
    )
    return F.when(value.isNotNull(), result)
