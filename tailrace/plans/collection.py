"""Collection queries that replay the dataset's recorded API responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.jobs.chain import run_pipeline
from tailrace.jobs.collect import collect, fetch_dams, report_completeness
from tailrace.jobs.load import load_collected
from tailrace.operators.collection import (
    OK,
    RESPONSE_KEY,
    find_failure_streaks,
    drop_null_ids,
    build_request_url,
)
from tailrace.operators.payloads import summarise_bodies
from tailrace.plans.trial import (
    ANALYSIS_DATE,
    read_and_union_tables,
    list_recorded_run_ids,
    create_sandbox_warehouse,
)
from tailrace.schemas import API_REPLIES, COLLECTION_RUNS, REGISTRY
from tailrace.sources.dataset import read_table
from tailrace.sources.scratch import new_scratch_path
from tailrace.sources.service import RecordedTransport

URL_TEMPLATE = "https://api.example.invalid/v1/dams/{dam_id}/resources/latest"


def build_request_urls(
    spark: SparkSession, data_dir: str, template: str = URL_TEMPLATE
) -> DataFrame:
    """Build the request URL for each registry row with a non-null ID."""
    registry = drop_null_ids(read_table(spark, data_dir, REGISTRY))
    return registry.select(
        "dam_id", build_request_url(template, F.col("dam_id")).alias("url")
    )


def fetch_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every dam for every run and return each outcome with the body that would be landed."""
    registry = read_table(spark, data_dir, REGISTRY)
    return fetch_dams(
        registry,
        _build_recorded_transport(spark, data_dir),
        list_recorded_run_ids(spark, data_dir),
    )


def fetch_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final request outcome and attempt count per run and dam."""
    return fetch_latest_per_key(spark, data_dir).drop("lands", "body")


def parse_response_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each successful response body as invalid, empty, malformed or usable."""
    ok_responses = read_table(spark, data_dir, API_REPLIES).filter(
        F.col("status_code") == OK
    )
    return summarise_bodies(ok_responses.select(*RESPONSE_KEY, "body").distinct())


def collect_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's responses as a JSON snapshot and read them back."""
    return collect(
        read_table(spark, data_dir, REGISTRY),
        _build_recorded_transport(spark, data_dir),
        new_scratch_path(spark, "snapshots"),
        list_recorded_run_ids(spark, data_dir),
    )


def load_collected_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect snapshots, load them in a separate job and return the latest and history tables."""
    snapshot_dir = new_scratch_path(spark, "snapshots")
    warehouse = create_sandbox_warehouse(spark, data_dir)
    registry = read_table(spark, data_dir, REGISTRY)
    if run_ids := list_recorded_run_ids(spark, data_dir):
        collect(
            registry, _build_recorded_transport(spark, data_dir), snapshot_dir, run_ids
        )
        load_collected(snapshot_dir, warehouse)
    return read_and_union_tables(warehouse.latest, warehouse.history)


def collection_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's success count with the registry row count and store the failed dams."""
    return report_completeness(
        read_table(spark, data_dir, REGISTRY),
        read_table(spark, data_dir, COLLECTION_RUNS),
        fetch_latest_per_key(spark, data_dir),
        create_sandbox_warehouse(spark, data_dir),
    )


def collection_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dams whose collection failed in consecutive runs and flag ongoing streaks."""
    return find_failure_streaks(fetch_latest_per_key(spark, data_dir))


def collect_load_analyse(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Run the pipeline end to end and return the published per-dam and overall analyses."""
    published = run_pipeline(
        read_table(spark, data_dir, REGISTRY),
        _build_recorded_transport(spark, data_dir),
        new_scratch_path(spark, "snapshots"),
        create_sandbox_warehouse(spark, data_dir),
        list_recorded_run_ids(spark, data_dir),
        as_of,
    )
    return published.by_scope()


def _build_recorded_transport(spark: SparkSession, data_dir: str) -> RecordedTransport:
    return RecordedTransport(read_table(spark, data_dir, API_REPLIES))
