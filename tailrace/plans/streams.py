"""Queries that run each streaming job until it has processed the whole dataset."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tailrace.operators.events import DEFAULT_RULES, RoutingRule
from tailrace.plans.trial import (
    ANALYSIS_DATE,
    read_and_union_tables,
    create_sandbox_landing_area,
    create_sandbox_stream_run,
    create_sandbox_warehouse,
)
from tailrace.schemas import (
    API_REPLIES,
    BUS_EVENTS,
    FILE_EVENTS,
    LANDING_OBJECTS,
    OUTPUT_TABLES,
    STAGED_READINGS,
)
from tailrace.sources.dataset import stream_table
from tailrace.sources.scratch import new_scratch_path
from tailrace.streaming import files, monitoring, readings


def stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed files as they arrive and return the final snapshot and history tables."""
    landed_df = stream_table(spark, data_dir, LANDING_OBJECTS)
    warehouse = create_sandbox_warehouse(spark, data_dir)
    files.start_load(
        landed_df, warehouse, create_sandbox_stream_run(spark)
    ).awaitTermination()
    return read_and_union_tables(warehouse.latest, warehouse.history)


def stream_load_on_arrival(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Load files on notification, publish after each micro-batch and return all four tables."""
    notifications_df = stream_table(spark, data_dir, FILE_EVENTS)
    landing = create_sandbox_landing_area(spark, data_dir)
    warehouse = create_sandbox_warehouse(spark, data_dir)
    config = create_sandbox_stream_run(spark)
    files.start_notification_load(
        notifications_df, landing, warehouse, config, as_of
    ).awaitTermination()
    return read_and_union_tables(*map(warehouse.table, OUTPUT_TABLES))


def stream_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one current reading per dam and date, applying arbitrarily late corrections."""
    staged_df = stream_table(spark, data_dir, STAGED_READINGS)
    warehouse = create_sandbox_warehouse(spark, data_dir)
    readings.start_corrections(
        staged_df, warehouse, create_sandbox_stream_run(spark)
    ).awaitTermination()
    return warehouse.table(readings.CURRENT_READINGS).read()


def stream_refresh_analysis(
    spark: SparkSession, data_dir: str, as_of: dt.date = ANALYSIS_DATE
) -> DataFrame:
    """Publish both analyses after each micro-batch of readings and return the final results."""
    staged_df = stream_table(spark, data_dir, STAGED_READINGS)
    warehouse = create_sandbox_warehouse(spark, data_dir)
    readings.start_analysis_refresh(
        staged_df, warehouse, create_sandbox_stream_run(spark), as_of
    ).awaitTermination()
    return readings.read_published_analyses(warehouse, as_of).by_scope()


def stream_newest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest reading per dam, even if the dam is missing from later snapshots."""
    staged_df = stream_table(spark, data_dir, STAGED_READINGS)
    warehouse = create_sandbox_warehouse(spark, data_dir)
    readings.start_newest_readings(
        staged_df, warehouse, create_sandbox_stream_run(spark)
    ).awaitTermination()
    return warehouse.table(readings.LATEST_READINGS).read()


def stream_low_storage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a dam falls below 30 percent and return alerts not retracted by a correction."""
    staged_df = stream_table(spark, data_dir, STAGED_READINGS)
    warehouse = create_sandbox_warehouse(spark, data_dir)
    readings.start_alerts(
        staged_df, warehouse, create_sandbox_stream_run(spark)
    ).awaitTermination()
    return readings.standing_alerts(warehouse)


def stream_reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API responses by outcome in five-minute tumbling windows."""
    responses_df = stream_table(spark, data_dir, API_REPLIES)
    warehouse = create_sandbox_warehouse(spark, data_dir)
    monitoring.start_reply_health(
        responses_df, warehouse, create_sandbox_stream_run(spark)
    ).awaitTermination()
    return warehouse.table(monitoring.REPLY_HEALTH).read()


def stream_arrival_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match notifications to landed files to detect late, duplicate or missing notifications."""
    landed_df = stream_table(spark, data_dir, LANDING_OBJECTS)
    notifications_df = stream_table(spark, data_dir, FILE_EVENTS)
    warehouse = create_sandbox_warehouse(spark, data_dir)
    config = create_sandbox_stream_run(spark)
    monitoring.start_arrival_matching(
        landed_df, notifications_df, warehouse, config
    ).awaitTermination()
    return warehouse.table(monitoring.ARRIVAL_STATUS).read().drop("bucket")


def stream_route_events(
    spark: SparkSession, data_dir: str, rules: Sequence[RoutingRule] = DEFAULT_RULES
) -> DataFrame:
    """Route bus events to per-target directories by rule and return each target's events."""
    events_df = stream_table(spark, data_dir, BUS_EVENTS)
    output_dir = new_scratch_path(spark, "routed")
    monitoring.start_routing(
        events_df, output_dir, create_sandbox_stream_run(spark), rules
    ).awaitTermination()
    return monitoring.routed_events(spark, output_dir)
