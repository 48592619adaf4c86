"""Tests for the physical plan properties that determine performance at scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tailrace.operators import horizons
from tailrace.operators.deliveries import winners
from tailrace.operators.storage import find_downward_crossings
from tailrace.plans.catalog import QUERIES
from tailrace.schemas import HISTORY, STAGED_READINGS
from tailrace.sources.dataset import read_table
from tailrace.sources.parquet import ParquetWarehouse
from tailrace.sources.scratch import materialize
from tailrace.sources.warehouse import MAX_FILTER_IDS
from tests.support import TODAY, frame, get_query_plan, rows_of

# Query name -> (max table scans, max shuffles).
PLAN_BUDGETS = {
    "stamp_analysis_date": (1, 2),
    "horizon_averages": (1, 2),
    "rolling_horizon_averages": (1, 1),
    "history_gaps": (1, 1),
    "history_quality": (1, 1),
    "water_balance_check": (1, 1),
    "period_rollup": (1, 1),
    "seasonal_bands": (1, 1),
    "low_storage_spells": (1, 1),
    "daily_total_storage": (1, 3),
    "storage_trends": (1, 1),
    "detect_faulty_readings": (1, 1),
    "approx_horizon_quantiles": (1, 1),
    "approx_heavy_senders": (1, 1),
    "approx_delivery_counts": (1, 2),
    "normalize_date": (1, 0),
    "latest_dam_analysis": (1, 1),
    "recent_rows": (2, 0),
    "fetch_retry_outcomes": (2, 3),
}


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.001")


def steps(df):
    return re.findall(r"^\(\d+\) (Scan parquet|\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_plan_meets_scan_and_shuffle_budgets_without_python_udfs(spark, sample, name):
    plan_nodes = steps(QUERIES[name](spark, sample))
    max_scans, max_shuffles = PLAN_BUDGETS[name]
    assert 0 < plan_nodes.count("Scan parquet") <= max_scans
    assert plan_nodes.count("Exchange") <= max_shuffles
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", " ".join(plan_nodes)
    )


@pytest.mark.parametrize(
    "name",
    [
        "snapshot_admission",
        "validate_payload",
        "flatten_payload",
        "payload_field_census",
        "parse_response_json",
        "fetch_retry_outcomes",
        "filter_event_pattern",
    ],
)
def test_each_document_is_parsed_once(spark, sample, monkeypatch, name):
    materialized_dfs = []
    monkeypatch.setattr(
        "tailrace.plans.landing.materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    result_df = QUERIES[name](spark, sample)
    # JSON text is wrapped in brackets before parsing, so each such concat marks one parse.
    assert (
        sum(
            get_query_plan(df).count("concat([, ")
            for df in (*materialized_dfs, result_df)
        )
        == 1
    )


def test_horizon_filter_is_pushed_down_and_columns_are_pruned(spark, sample):
    plan = get_query_plan(
        horizons.overall_averages(read_table(spark, sample, HISTORY), TODAY)
    )
    assert "GreaterThanOrEqual(date,2004-11-20)" in plan
    assert "dam_id" not in plan


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, sample):
    plan_nodes = steps(winners(read_table(spark, sample, STAGED_READINGS)))
    assert plan_nodes[plan_nodes.index("Exchange") - 1].endswith("Aggregate")


def test_read_after_upserts_does_not_shuffle_base_table(spark, sample, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "true")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history_df = read_table(session, sample, HISTORY)
    year_col = F.year("date")
    is_recent = year_col.isin(2023, 2024)
    updated_df = history_df.withColumn(
        "storage_volume", F.when(~is_recent, F.col("storage_volume"))
    )
    table = ParquetWarehouse(session, str(tmp_path), seed_dir=sample).history
    for year in (2023, 2024):
        table.upsert(updated_df.where(year_col == year))

    stored_df = table.read()
    plan_nodes = steps(stored_df)
    # The bucketed base table is scanned first; the only shuffle follows the scan of upserted rows.
    assert plan_nodes[: plan_nodes.index("Exchange")].count("Scan parquet") == 2
    assert plan_nodes.count("Exchange") == 1 and "Bucketed: true" in get_query_plan(
        stored_df
    )
    assert "SelectedBucketsCount: 1 out of" in get_query_plan(
        table.read(dam_id="203042")
    )
    assert rows_of(stored_df) == rows_of(updated_df)
    averages = (
        rows_of(horizons.averages_per_key(df, TODAY)) for df in (stored_df, updated_df)
    )
    assert next(averages) == next(averages)


def test_reading_many_dams_prunes_buckets_and_filters_before_window(spark, warehouse):
    table = warehouse.history
    n_buckets = spark.sparkContext.defaultParallelism
    history_df = frame(
        spark, HISTORY, [(str(n), TODAY, 1, 1) for n in range(700 * n_buckets)]
    )
    table.replace(history_df)
    table.compact()
    # Corrupt every bucket except the first so the read fails unless they are pruned.
    for file in table.read().inputFiles():
        if "_00000." not in file:
            Path(file.removeprefix("file://")).write_text("damaged")

    affected_df = history_df.where(F.hash("dam_id") % n_buckets == 0).limit(
        MAX_FILTER_IDS + 1
    )
    stored_df = table.read_dams(affected_df)
    assert rows_of(stored_df) == rows_of(affected_df)
    plan_nodes = steps(find_downward_crossings(stored_df))
    assert plan_nodes.index("BroadcastHashJoin") < plan_nodes.index("Window")
