"""Imputation of missing fill percentages from storage volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrace.functions.numbers import quantile_of_sorted, collect_sorted
from tailrace.series import READING_KEY


def estimate_missing_fills(history: DataFrame) -> DataFrame:
    """Estimate the fill of each reading that has a volume but no fill.

    Uses the dam's median fill-to-volume ratio, which is robust to outliers and does not require a
    capacity from the registry. The estimate is null for a dam that never reported both values.
    """
    volume = F.col("storage_volume")
    fill = F.col("percentage_full")
    ratios = (
        history.filter((volume > 0) & (fill > 0))
        .groupBy("dam_id")
        .agg(
            collect_sorted(fill.cast("double") / volume.cast("double")).alias("ratios")
        )
        .select(
            "dam_id",
            F.array_size("ratios").cast("bigint").alias("n_training"),
            quantile_of_sorted(F.col("ratios"), 0.5).alias("ratio"),
        )
    )
    return (
        history.filter(fill.isNull() & volume.isNotNull())
        .join(ratios, "dam_id", "left")
        .select(
            *READING_KEY,
            volume,
            F.coalesce("n_training", F.lit(0)).alias("n_training"),
            (F.col("ratio") * volume).alias("estimated_percentage_full"),
        )
    )
