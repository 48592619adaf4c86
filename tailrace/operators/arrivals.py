"""File arrival notifications and their reconciliation with landed files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailrace.frames import union_all
from tailrace.operators.payloads import ACCEPTED

FILE_KEY = ("bucket", "object_key")
PROCESSING_ORDER = ("emitted_at", "event_id", "record_pos")
LOADED = "loaded"
NOTIFICATION_GRACE_PERIOD = dt.timedelta(minutes=10)


def notice_records(notifications: DataFrame) -> DataFrame:
    """Explode notifications to one row per record, with bucket and key exactly as sent."""
    records = notifications.select(
        "event_id", "emitted_at", F.posexplode("records").alias("record_pos", "record")
    )
    return records.select(
        "event_id",
        "record_pos",
        "emitted_at",
        F.col("record.s3.bucket.name").alias("bucket"),
        F.col("record.s3.object.key").alias("object_key"),
    )


def manifest(notifications: DataFrame) -> DataFrame:
    """List the files to load, deduplicating notifications but not repeated file references."""
    return notice_records(notifications).distinct()


def resolve_load_outcomes(records: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Classify each manifest record as ``loaded``, ``rejected``, ``missing`` or ``skipped``.

    Within a notification, all records after the first one that fails to load are skipped.
    """
    joined = records.join(
        verdicts.select(*FILE_KEY, "verdict", "n_readings"), list(FILE_KEY), "left"
    )
    is_accepted = F.col("verdict").eqNullSafe(ACCEPTED)
    failure_pos = F.when(~is_accepted, F.col("record_pos"))
    first_failure_pos = F.min(failure_pos).over(Window.partitionBy("event_id"))
    outcome = (
        F.when(F.col("record_pos") > first_failure_pos, "skipped")
        .when(is_accepted, LOADED)
        .when(F.col("verdict").isNull(), "missing")
        .otherwise("rejected")
    )
    n_loaded = F.when(F.col("outcome") == LOADED, F.col("n_readings")).otherwise(0)
    return joined.withColumn("outcome", outcome).select(
        *records.columns, "outcome", n_loaded.alias("n_readings")
    )


def match_files_to_notifications(
    files: DataFrame,
    notifications: DataFrame,
    grace_period: dt.timedelta = NOTIFICATION_GRACE_PERIOD,
) -> DataFrame:
    """Return each file's notification count and timeliness. Supports batch and streaming.

    Uses a union and one aggregation instead of a join. When streaming, the two sides can then
    arrive in any order and with any delay, and a file is reported immediately, whereas an outer
    join would wait for the watermark.
    """
    notification_records = (
        notice_records(notifications)
        .drop("record_pos")
        .dropna(subset=FILE_KEY)
        .dropDuplicates([*FILE_KEY, "event_id"])
    )
    per_file = (
        union_all([files.select(*FILE_KEY, "landed_at"), notification_records])
        .groupBy(*FILE_KEY)
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.count("event_id").alias("n_events"),
            F.min("emitted_at").alias("first_announced_at"),
        )
    )
    delay_micros = F.unix_micros("first_announced_at") - F.unix_micros("landed_at")
    status = (
        F.when(F.col("n_events") == 0, "unannounced")
        .when(delay_micros <= grace_period // dt.timedelta(microseconds=1), "on_time")
        .otherwise("late")
    )
    return per_file.filter(F.col("landed_at").isNotNull()).withColumn("status", status)
