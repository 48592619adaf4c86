"""One-month-ahead forecasts of each dam's mean fill.

The forecast is the previous month's fill plus a weighted sum of three features:

* ``season``: the change in the dam's seasonal component from the previous to the target month,
* ``return_to_usual``: how far the previous month was below that component (mean reversion), and
* ``momentum``: the previous month's closing fill minus its mean fill.

The seasonal component is an annual sinusoid fitted per dam on all months before the target month.
The three weights are pooled across dams, so dams with short histories benefit from the others.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrace.models.fills import MAX_FILL, MIN_FILL, monthly_fills
from tailrace.sources.scratch import materialize

# Prior weight of each feature. The fit falls back to these when there is no training data.
_PRIOR_WEIGHTS = {"season": 1.0, "return_to_usual": 0.0, "momentum": 0.0}
_PRIOR_STRENGTH = 10.0
# Shrinks the seasonal amplitude for dams with only a few months of history.
_CYCLE_DAMPING = 0.5
# Momentum cap in percentage points. Larger values are likely to be gauge errors.
_MAX_MOMENTUM = 10.0


def backtest(
    history: DataFrame, first_month: dt.date, last_month: dt.date
) -> DataFrame:
    """Train on the months before ``first_month`` and forecast each month through ``last_month``.

    Returns ``(dam_id, month_start, actual, baseline, forecast)`` wherever a dam has a fill for both
    the target month and the previous month (the baseline). Each forecast uses only earlier months.
    """
    observed = history.filter(F.col("date") < F.add_months(F.lit(last_month), 1))
    examples = materialize(
        _build_features(observed).filter(F.col("actual").isNotNull())
    )
    is_training = F.col("month_start") < F.lit(first_month)
    forecast = _predict_fill(_fit_ridge_weights(examples.filter(is_training)))
    test_examples = examples.filter(~is_training)
    return test_examples.select("dam_id", "month_start", "actual", "baseline", forecast)


def outlook(history: DataFrame, month: dt.date) -> DataFrame:
    """Forecast the month starting on ``month`` for every dam with a fill in the previous month."""
    examples = materialize(
        _build_features(history.filter(F.col("date") < F.lit(month)))
    )
    forecast = _predict_fill(
        _fit_ridge_weights(examples.filter(F.col("actual").isNotNull()))
    )
    target_examples = examples.filter(F.col("month_start") == F.lit(month))
    return target_examples.select("dam_id", "month_start", "baseline", forecast)


def _build_features(history: DataFrame) -> DataFrame:
    """Build next-month features for each dam from the data available at each month end."""
    month_window = Window.partitionBy("dam_id").orderBy("month_start")
    expanding_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_month = F.add_months("month_start", 1)
    angle = F.month("month_start") * (math.tau / 12)

    damping = _CYCLE_DAMPING / F.count("*").over(expanding_window)
    moments = {
        "sin_sin": F.var_pop("sin").over(expanding_window) + damping,
        "cos_cos": F.var_pop("cos").over(expanding_window) + damping,
        "sin_cos": F.covar_pop("sin", "cos").over(expanding_window),
        "sin_fill": F.covar_pop("sin", "fill").over(expanding_window),
        "cos_fill": F.covar_pop("cos", "fill").over(expanding_window),
        **{
            f"mean_{name}": F.avg(name).over(expanding_window)
            for name in ("sin", "cos", "fill")
        },
    }
    ss, cc, sc, sf, cf, mean_sin, mean_cos, mean_fill = map(F.col, moments)

    def seasonal_fill(phase: Column) -> Column:
        numerator = (sf * cc - cf * sc) * (F.sin(phase) - mean_sin)
        numerator += (cf * ss - sf * sc) * (F.cos(phase) - mean_cos)
        return mean_fill + numerator / (ss * cc - sc * sc)

    has_next_month = F.lead("month_start").over(month_window) == next_month
    momentum = _clamp(
        F.col("closing_fill") - F.col("fill"), -_MAX_MOMENTUM, _MAX_MOMENTUM
    )
    return (
        monthly_fills(history)
        .withColumns({"sin": F.sin(angle), "cos": F.cos(angle)})
        .withColumns(
            {
                **moments,
                "actual": F.when(has_next_month, F.lead("fill").over(month_window)),
            }
        )
        .select(
            "dam_id",
            next_month.alias("month_start"),
            "actual",
            F.col("fill").alias("baseline"),
            (seasonal_fill(angle + math.tau / 12) - seasonal_fill(angle)).alias(
                "season"
            ),
            (seasonal_fill(angle) - F.col("fill")).alias("return_to_usual"),
            momentum.alias("momentum"),
        )
    )


def _fit_ridge_weights(examples: DataFrame) -> dict[str, float]:
    """Fit a ridge regression of the change in fill from twelve sums aggregated in Spark."""
    features = list(map(F.col, _PRIOR_WEIGHTS))
    target = F.col("actual") - F.col("baseline")
    sums = examples.agg(
        *(F.sum(a * b) for a in features for b in (*features, target))
    ).first()
    normal_equations = np.array([value or 0.0 for value in sums]).reshape(
        len(features), -1
    )
    prior = np.array(list(_PRIOR_WEIGHTS.values()))
    weights = np.linalg.solve(
        normal_equations[:, :-1] + _PRIOR_STRENGTH * np.eye(len(features)),
        normal_equations[:, -1] + _PRIOR_STRENGTH * prior,
    )
    # Round off floating-point noise from the nondeterministic summation order across tasks.
    return dict(zip(_PRIOR_WEIGHTS, weights.round(6).tolist(), strict=True))


def _predict_fill(weights: dict[str, float]) -> Column:
    change = sum(weight * F.col(feature) for feature, weight in weights.items())
    return _clamp(F.col("baseline") + change, MIN_FILL, MAX_FILL).alias("forecast")


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))
