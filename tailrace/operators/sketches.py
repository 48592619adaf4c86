"""Approximate aggregates from mergeable sketches: one scan, fixed memory, only sketches shuffled."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.frames import create_literal_df, union_all
from tailrace.functions.dates import to_utc_date
from tailrace.operators.deliveries import usable
from tailrace.operators.horizons import in_horizon
from tailrace.series import DAM_SERIES, READING_KEY, Horizon, SeriesSpec

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# 2**14 registers give a standard error of about 0.8 percent.
_HLL_PRECISION = 14


def estimate_horizon_quantiles(
    history: DataFrame,
    as_of: dt.date,
    rank_error: float = 0.001,
    spec: SeriesSpec = DAM_SERIES,
) -> DataFrame:
    """Estimate each measure's quantiles over all keys, within ``rank_error`` of the true rank."""
    # Merging summaries of very different sizes can double their nominal error.
    accuracy = math.ceil(4 / rank_error)

    def build_summary(measure: str, horizon: Horizon) -> Column:
        value = F.when(in_horizon(horizon, as_of, spec), F.col(measure))
        return F.struct(
            F.lit(horizon.name).alias("horizon"),
            F.lit(measure).alias("measure"),
            F.count(value).alias("n_values"),
            F.percentile_approx(value, list(QUANTILES.values()), accuracy).alias(
                "found"
            ),
        )

    return (
        history.filter(in_horizon(spec.longest, as_of, spec))
        .select(
            spec.date, *(F.col(measure).cast("double") for measure in spec.measures)
        )
        .agg(
            F.array(*(build_summary(*pair) for pair in spec.pairs())).alias("summaries")
        )
        .select(F.inline("summaries"))
        .withColumns(
            {name: F.get("found", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("found")
    )


def estimate_delivery_counts(staged: DataFrame) -> DataFrame:
    """Estimate the distinct dams and history keys delivered per UTC month and overall (``all``)."""
    # Hash first so that empty ids, which the sketch would otherwise ignore, are counted.
    hashed_keys = {
        "approx_dams": F.xxhash64("dam_id"),
        "approx_keys": F.xxhash64(*READING_KEY),
    }
    month = F.trunc(to_utc_date(F.col("received_at")), "month")
    monthly = (
        usable(staged)
        .groupBy(month.alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(key, _HLL_PRECISION).alias(name)
                for name, key in hashed_keys.items()
            ),
        )
    )
    periods = F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all")))
    default_total = create_literal_df(
        staged.sparkSession, [("all", 0)], "period string, n_rows bigint"
    )
    return (
        union_all([monthly.withColumn("period", periods), default_total])
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hashed_keys
            ),
        )
    )


def find_heavy_hitters(staged: DataFrame, share: float = 0.01) -> DataFrame:
    """Find every dam with more than ``share`` of the rows, and none with less than half of that.

    A frequent-items sketch of this size has an error below a fifth of ``share``, so a threshold
    midway between the two bounds satisfies both guarantees.
    """
    top_k_expr = (
        f"approx_top_k(dam_id, {math.ceil(2 / share)}, {math.ceil(20 / share)})"
    )
    return (
        staged.filter(F.col("dam_id").isNotNull())
        .agg(F.expr(top_k_expr).alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias("dam_id", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= 0.75 * share * F.col("total_rows"))
    )
