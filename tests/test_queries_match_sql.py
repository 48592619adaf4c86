"""Check that every catalog query with a SQL equivalent returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tailrace.plans.catalog import QUERIES
from tests.sql_check import STATEMENTS, compare


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    cases = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = dict.fromkeys(case.callspec.params["name"] for case in cases)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, spark, data_dir, name) for name in query_names
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_only_approximate_and_model_queries_lack_reference_sql():
    assert set(QUERIES) - set(STATEMENTS) == {
        "approx_delivery_counts",
        "approx_heavy_senders",
        "approx_horizon_quantiles",
        "clipped_horizon_averages",
        "cluster_seasonal_profiles",
        "coverage_adjusted_fill",
        "detect_faulty_readings",
        "fill_outlook",
        "forecast_fill",
    }
