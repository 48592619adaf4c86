"""Fill percentages used as model training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrace.functions.numbers import exact_mean
from tailrace.series import READING_KEY

# A spilling dam can read slightly above 100%; anything outside this range is a gauge fault.
MIN_FILL = 0
MAX_FILL = 110


def filter_plausible_fills(history_df: DataFrame) -> DataFrame:
    """Return ``(dam_id, date, fill)`` for readings whose fill is physically possible."""
    fill = F.col("percentage_full")
    # At this low precision, Spark sums decimals as plain integers.
    decimal_fill = fill.cast("decimal(7,4)").alias("fill")
    return history_df.filter(fill.between(MIN_FILL, MAX_FILL)).select(
        *READING_KEY, decimal_fill
    )


def monthly_fills(history_df: DataFrame) -> DataFrame:
    """Return each dam's mean ``fill`` and ``closing_fill`` for every month with a valid reading."""
    return (
        filter_plausible_fills(history_df)
        .groupBy("dam_id", F.trunc("date", "month").alias("month_start"))
        .agg(
            exact_mean("fill").alias("fill"),
            F.max_by("fill", "date").cast("double").alias("closing_fill"),
        )
    )
