"""Per-horizon averages that exclude spikes and sentinel values using sigma clipping."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrace.operators.horizons import in_horizon
from tailrace.series import DAM_SERIES, HORIZONS, MEASURES

# Measures have four decimal places, so scaling by this factor gives exact integers.
_FIXED_POINT_SCALE = 10_000
# Splitting values into three limbs of this size keeps sums and sums of squares exact in 64 bits.
_LIMB_BITS = 20
_CLIPPED_SCHEMA = (
    "dam_id string, horizon string, measure string, "
    "n_values bigint, n_kept bigint, rounds int, clipped_average double"
)


def clipped_averages(
    history_df: DataFrame, as_of: dt.date, deviations: int = 3
) -> DataFrame:
    """Average each dam's measures per horizon after sigma clipping to convergence.

    Each iteration drops all values more than ``deviations`` sample standard deviations from the
    mean of the remaining values. A single shuffle collects each dam's values (at most one per
    calendar day). Iterations then run within the task, so a slowly converging dam does not force
    extra passes over the others.
    """
    scaled_cols = (
        (F.col(measure) * _FIXED_POINT_SCALE).cast("bigint").alias(measure)
        for measure in MEASURES
    )
    reading = F.struct(F.datediff(F.lit(as_of), "date").alias("age"), *scaled_cols)
    return (
        history_df.filter(in_horizon(DAM_SERIES.longest, as_of))
        .groupBy("dam_id")
        .agg(F.collect_list(reading).alias("readings"))
        .mapInArrow(partial(_clip_dams, deviations), _CLIPPED_SCHEMA)
    )


def _clip_dams(
    deviations: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        readings = pa.RecordBatch.from_struct_array(batch["readings"].flatten())
        readings = readings.append_column(
            "dam", pc.list_parent_indices(batch["readings"])
        )
        for measure in MEASURES:
            non_null = readings.select(["dam", measure, "age"]).drop_null()
            non_null = non_null.sort_by([("dam", "ascending"), (measure, "ascending")])
            dam_indices, values, age_days = (
                column.to_numpy() for column in non_null.columns
            )
            for horizon in HORIZONS:
                horizon_mask = age_days <= horizon.days
                unique_dams, n_values = np.unique(
                    dam_indices[horizon_mask], return_counts=True
                )
                n_inliers, n_iterations, average = _sigma_clip(
                    values[horizon_mask], n_values, deviations
                )
                yield pa.record_batch(
                    {
                        "dam_id": batch["dam_id"].take(unique_dams),
                        "horizon": pa.repeat(horizon.name, len(unique_dams)),
                        "measure": pa.repeat(measure, len(unique_dams)),
                        "n_values": n_values,
                        "n_kept": n_inliers,
                        "rounds": n_iterations,
                        "clipped_average": average,
                    }
                )


def _sigma_clip(
    values: np.ndarray, group_sizes: np.ndarray, deviations: int
) -> tuple[np.ndarray, ...]:
    """Sigma-clip groups of ascending values together, with exact arithmetic and inclusive bounds."""
    mask = (1 << _LIMB_BITS) - 1
    limbs = [values & mask, values >> _LIMB_BITS & mask, values >> 2 * _LIMB_BITS]
    sums = [(_prefix_sums(limb), _LIMB_BITS * i) for i, limb in enumerate(limbs)]
    square_sums = [
        (_prefix_sums(limbs[i] * limbs[j]), _LIMB_BITS * (i + j) + (i != j))
        for i, j in combinations_with_replacement(range(len(limbs)), 2)
    ]
    ends = np.cumsum(group_sizes)
    inlier_spans = np.stack([ends - group_sizes, ends])
    n_iterations = np.zeros(len(group_sizes), np.int32)
    active = np.arange(len(group_sizes))
    while len(active := active[inlier_spans[1, active] - inlier_spans[0, active] > 1]):
        spans = inlier_spans[:, active]
        n = (spans[1] - spans[0]).astype(object)
        total = _sum_spans(sums, spans)
        # A value x is an inlier if |n * x - total| <= threshold.
        threshold_sq = (
            deviations**2
            * n
            * (n * _sum_spans(square_sums, spans) - total**2)
            // (n - 1)
        )
        threshold = np.frompyfunc(math.isqrt, 1, 1)(threshold_sq)
        limits = np.stack([-((threshold - total) // n), (total + threshold) // n + 1])
        limits = limits.clip(-(2**62), 2**62).astype(np.int64)
        inlier_spans[:, active] = _lower_bound(values, spans, limits)
        active = active[(inlier_spans[:, active] != spans).any(axis=0)]
        n_iterations[active] += 1
    n_inliers = inlier_spans[1] - inlier_spans[0]
    return (
        n_inliers,
        n_iterations,
        (_sum_spans(sums, inlier_spans) / (n_inliers * _FIXED_POINT_SCALE)).astype(
            np.float64
        ),
    )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def _sum_spans(
    limb_sums: list[tuple[np.ndarray, int]], spans: np.ndarray
) -> np.ndarray:
    return sum(
        (cumsum[spans[1]] - cumsum[spans[0]]).astype(object) << shift
        for cumsum, shift in limb_sums
    )


def _lower_bound(
    values: np.ndarray, spans: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    positions = np.broadcast_to(spans[0], limits.shape)
    for power in reversed(range(len(values).bit_length())):
        candidates = np.minimum(positions + (1 << power), spans[1])
        positions = np.where(values[candidates - 1] < limits, candidates, positions)
    return positions
