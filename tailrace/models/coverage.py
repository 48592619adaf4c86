"""Overall monthly fill, adjusted for differences in which dams reported each month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrace.frames import create_literal_df
from tailrace.models.fills import monthly_fills


def adjusted_monthly_fill(
    history_df: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Decompose each dam's monthly mean fill into a month effect and a dam effect.

    The fit is least squares with a ridge penalty on the dam effects. Given the month effects, a
    dam's optimal effect is ``sum(residuals) / (months reported + 1)``. Substituting this leaves a
    linear system in the month effects alone, with one additive term per dam. Tasks sum those terms
    in a single pass, leaving one equation per month to solve regardless of the number of dams.
    """
    n_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    month_idx = (
        (F.year("month_start") - start_date.year) * 12
        + F.month("month_start")
        - start_date.month
    )
    term_sums = (
        monthly_fills(history_df.filter(F.col("date").between(start_date, end_date)))
        .groupBy("dam_id")
        .agg(F.collect_list(F.struct(month_idx.alias("month"), "fill")).alias("cells"))
        .select("cells")
        .mapInArrow(partial(_sum_equations, n_months), "place bigint, term double")
        .groupBy("place")
        .agg(F.sum("term").alias("term"))
        .toArrow()
    )
    system = np.zeros((n_months, n_months + 3))
    system.flat[term_sums["place"].to_numpy()] = term_sums["term"].to_numpy()

    observed_months = np.flatnonzero(system[:, -1])
    rhs, total_fill, n_dams = system[observed_months, n_months:].T
    month_effects = np.linalg.solve(
        system[np.ix_(observed_months, observed_months)], rhs
    )
    rows = zip(
        (_add_months(start_date, month) for month in observed_months.tolist()),
        n_dams.astype(np.int64).tolist(),
        (total_fill / n_dams).tolist(),
        month_effects.tolist(),
        strict=True,
    )
    schema = "month_start date, n_dams bigint, plain_fill double, adjusted_fill double"
    return create_literal_df(history_df.sparkSession, rows, schema)


def _sum_equations(
    n_months: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Accumulate each month's coefficients, right-hand side, total fill and dam count."""
    system = np.zeros((n_months, n_months + 3))
    for batch in batches:
        cells = batch["cells"].flatten()
        indices = (
            batch["cells"].value_parent_indices().to_numpy(),
            cells.field("month").to_numpy(),
        )
        reported, fills = np.zeros((2, len(batch), n_months))
        reported[indices], fills[indices] = 1.0, cells.field("fill").to_numpy()
        weights = reported / (reported.sum(axis=1, keepdims=True) + 1)
        n_dams = reported.sum(axis=0)
        total_fill = fills.sum(axis=0)
        coefficients = np.diag(n_dams) - weights.T @ reported
        rhs = total_fill - weights.T @ fills.sum(axis=1)
        system += np.column_stack([coefficients, rhs, total_fill, n_dams])
    flat_indices = np.flatnonzero(system)
    yield pa.record_batch({"place": flat_indices, "term": system.flat[flat_indices]})


def _add_months(start_date: dt.date, months: int) -> dt.date:
    years, month = divmod(start_date.month - 1 + months, 12)
    return dt.date(start_date.year + years, month + 1, 1)
