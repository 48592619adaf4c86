"""Monitoring streams for API responses, file arrival notifications and bus events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tailrace.operators.arrivals import FILE_KEY, match_files_to_notifications
from tailrace.operators.collection import reply_health
from tailrace.operators.events import DEFAULT_RULES, RoutingRule, route_events
from tailrace.schemas import TableSpec
from tailrace.sources.warehouse import Warehouse
from tailrace.streaming.runner import StreamRun, apply_watermark

REPLY_HEALTH = TableSpec(
    "reply_health",
    {
        "period_start": "timestamp",
        "n_replies": "bigint",
        "n_ok": "bigint",
        "n_no_data": "bigint",
        "n_throttled": "bigint",
        "n_rejected": "bigint",
        "n_unreachable": "bigint",
        "n_other": "bigint",
    },
    keys=("period_start",),
)

ARRIVAL_STATUS = TableSpec(
    "arrival_status",
    {
        "bucket": "string",
        "object_key": "string",
        "landed_at": "timestamp",
        "n_events": "bigint",
        "first_announced_at": "timestamp",
        "status": "string",
    },
    keys=FILE_KEY,
)

ROUTED_EVENTS = TableSpec(
    "routed_events",
    {
        "event_id": "bigint",
        "target": "string",
        "rule": "string",
        "emitted_at": "timestamp",
    },
)


def start_reply_health(
    replies: DataFrame,
    warehouse: Warehouse,
    run: StreamRun,
    lateness: str | None = None,
) -> StreamingQuery:
    """Upsert five-minute counts into ``reply_health``; a late response updates its window."""
    counts = reply_health(apply_watermark(replies, "replied_at", lateness))
    return run.each_batch(counts, warehouse.table(REPLY_HEALTH).upsert)


def start_arrival_matching(
    files: DataFrame, notices: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Track in ``arrival_status`` whether each file's notification was on time, late or missing."""
    return run.each_batch(
        match_files_to_notifications(files, notices),
        warehouse.table(ARRIVAL_STATUS).upsert,
    )


def start_routing(
    events: DataFrame,
    output_dir: str,
    run: StreamRun,
    rules: Sequence[RoutingRule] = DEFAULT_RULES,
    lateness: str | None = None,
) -> StreamingQuery:
    """Append each matching event exactly once to ``target=<name>`` under ``output_dir``."""
    routed = route_events(apply_watermark(events, "emitted_at", lateness), rules)
    writer = (
        routed.writeStream.format("parquet")
        .partitionBy("target")
        .option("path", output_dir)
    )
    return run.start(events.sparkSession, writer)


def routed_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the events written by :func:`start_routing` across all targets."""
    return ROUTED_EVENTS.conform(
        spark.read.schema(ROUTED_EVENTS.ddl).parquet(output_dir)
    )
