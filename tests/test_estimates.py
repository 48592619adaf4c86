"""Tests that sketch estimates stay within their error bounds relative to exact results."""

import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tailrace.operators import sketches
from tailrace.plans import deliveries, history
from tailrace.plans.shared_sql import DELIVERIES, HORIZONS, MEASURE_VALUES
from tailrace.schemas import STAGED_READINGS
from tests.support import NOON, connect_duckdb, frame, rows_of


def run_duckdb_query(data_dir, statement):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    statement = f"""
        WITH {HORIZONS}, {MEASURE_VALUES}
        SELECT horizon, measure, list(value::DOUBLE ORDER BY value)
        FROM measure_values JOIN horizons ON date >= cutoff WHERE value IS NOT NULL GROUP BY ALL"""
    exact_values = {
        (horizon, measure): values
        for horizon, measure, values in run_duckdb_query(data_dir, statement)
    }
    actual = rows_of(history.approx_horizon_quantiles(spark, data_dir))
    assert len(actual) == 12
    for horizon, measure, n_values, *estimates in actual:
        values = exact_values.get((horizon, measure), [])
        assert n_values == len(values)
        if not values:
            assert estimates == [None] * 3
            continue
        rank_tolerance = 0.001 * n_values + 1
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * n_values
                <= max_rank + rank_tolerance
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    statement = f"""
        WITH {DELIVERIES}
        SELECT coalesce(month, 'all'), count(*),
            count(DISTINCT dam_id), count(DISTINCT (dam_id, date))
        FROM (SELECT *, strftime(received_at, '%Y-%m') AS month FROM usable)
        GROUP BY ROLLUP (month) ORDER BY 1"""
    actual = rows_of(deliveries.approx_delivery_counts(spark, data_dir))
    for estimated, exact in zip(
        actual, run_duckdb_query(data_dir, statement), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def assert_heavy_hitters(actual, counts):
    total = sum(counts.values())
    reported_ids = {dam_id for dam_id, *_ in actual}
    assert len(reported_ids) == len(actual)
    assert reported_ids >= {
        dam_id for dam_id, count in counts.items() if count > 0.01 * total
    }
    for dam_id, approx_rows, total_rows in actual:
        assert total_rows == total and counts[dam_id] >= 0.005 * total
        assert abs(approx_rows - counts[dam_id]) <= 0.005 * total


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    statement = "SELECT dam_id, count(*) FROM staged_readings WHERE dam_id IS NOT NULL GROUP BY 1"
    actual = rows_of(deliveries.approx_heavy_senders(spark, data_dir))
    assert_heavy_hitters(actual, dict(run_duckdb_query(data_dir, statement)))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {
        "hot": 20_000,
        "": 620,
        "just under": 300,
        **{str(n): 1 for n in range(40_000)},
    }
    dam_ids = [dam_id for dam_id, count in counts.items() for _ in range(count)] + [
        None
    ] * 5000
    random.Random(0).shuffle(dam_ids)
    staged = frame(
        spark,
        STAGED_READINGS,
        [(n, 1, NOON, dam_id) for n, dam_id in enumerate(dam_ids)],
    )
    actual = rows_of(
        sketches.find_heavy_hitters(staged.repartition(9, F.col("reading_id")))
    )
    assert_heavy_hitters(actual, counts)
    assert len(actual) == 2
