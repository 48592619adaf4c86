"""Queries over file notifications and bus events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailrace.frames import repartition_small_scan
from tailrace.operators import events
from tailrace.operators.arrivals import manifest
from tailrace.schemas import BUS_EVENTS, FILE_EVENTS
from tailrace.sources.dataset import read_table
from tailrace.sources.scratch import materialize


def flatten_file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested file notifications into a manifest of files to load."""
    return manifest(read_table(spark, data_dir, FILE_EVENTS))


def normalize_event_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's source, type, detail and message, with defaults for missing fields."""
    return events.normalize_envelopes(read_table(spark, data_dir, BUS_EVENTS))


def filter_event_pattern(
    spark: SparkSession,
    data_dir: str,
    pattern: events.Pattern = events.ANALYSIS_SUCCEEDED.pattern,
) -> DataFrame:
    """Return the distinct events matching a pattern, to test a routing rule before using it."""
    return events.filter_events(
        read_table(spark, data_dir, BUS_EVENTS), pattern
    ).distinct()


def trigger_to_success_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from each collection trigger to the next successful analysis."""
    flagged_events = events.filter_triggers_and_successes(
        repartition_small_scan(read_table(spark, data_dir, BUS_EVENTS))
    )
    return events.compute_success_latency(materialize(flagged_events))
