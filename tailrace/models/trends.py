"""Linear trends in each dam's fill percentage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.models.fills import filter_plausible_fills
from tailrace.operators.horizons import in_horizon
from tailrace.series import DAM_SERIES, HORIZONS, Horizon

_DAYS_PER_YEAR = 365


def fit_fill_trends(
    history: DataFrame, as_of: dt.date, min_values: int = 3
) -> DataFrame:
    """Fit a least-squares line to each dam's fill in each horizon, in one aggregation.

    ``slope_per_year`` is in percentage points; ``fitted_today`` is the fitted value on ``as_of``.
    """

    def fit_trend(horizon: Horizon) -> Column:
        fill = F.when(in_horizon(horizon, as_of), F.col("fill"))
        # Floating-point error would give a constant series a near-zero slope of arbitrary sign.
        slope = F.when(F.min(fill) == F.max(fill), 0.0).otherwise(
            F.regr_slope(fill, "years")
        )
        return F.struct(
            F.lit(horizon.name).alias("horizon"),
            F.count(fill).alias("n_values"),
            slope.alias("slope_per_year"),
            F.regr_intercept(fill, "years").alias("fitted_today"),
        )

    years = F.datediff("date", F.lit(as_of)) / _DAYS_PER_YEAR
    return (
        filter_plausible_fills(history.filter(in_horizon(DAM_SERIES.longest, as_of)))
        .withColumns({"fill": F.col("fill").cast("double"), "years": years})
        .groupBy("dam_id")
        .agg(F.array(*map(fit_trend, HORIZONS)).alias("lines"))
        .select("dam_id", F.inline("lines"))
        .filter(F.col("n_values") >= min_values)
    )
