"""Validation, deduplication and change detection for staged readings awaiting merge.

A dam and date may be delivered any number of times, and the data may be heavily skewed towards
one dam. Every operator therefore aggregates before applying a join or window function.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrace.functions.dates import ISO_DATE_LENGTH, parse_date_prefix, to_utc_date
from tailrace.operators.merge import get_latest_by_key, upsert_rows
from tailrace.series import HORIZONS, MEASURES, READING_KEY

DELIVERY_ORDER = ("snapshot_id", "reading_id")
_CURRENT_MAX_AGE_DAYS = 1


def normalize_dates(staged: DataFrame) -> DataFrame:
    """Parse date strings and label each ``plain``, ``truncated``, ``absent`` or ``invalid``."""
    date_text = F.col("date_text")
    status = (
        F.when(date_text.isNull(), "absent")
        .when(F.col("date").isNull(), "invalid")
        .when(F.length(date_text) == ISO_DATE_LENGTH, "plain")
        .otherwise("truncated")
    )
    raw_dates = staged.select("reading_id", F.col("date").alias("date_text"))
    return raw_dates.withColumn("date", parse_date_prefix(date_text)).withColumn(
        "status", status
    )


def usable(staged: DataFrame) -> DataFrame:
    """Keep rows with a dam id and a valid date, replacing the date string with the parsed date."""
    return staged.filter(_has_valid_key()).withColumn(
        "date", parse_date_prefix(F.col("date"))
    )


def unusable(staged: DataFrame) -> DataFrame:
    """Return the rows that :func:`usable` drops, unchanged except for an added ``reason``."""
    reason = F.when(F.col("dam_id").isNull(), "no_dam_id").otherwise("no_day")
    return staged.filter(~_has_valid_key()).withColumn("reason", reason)


def winners(staged: DataFrame) -> DataFrame:
    """Keep the latest valid row per dam and date by ``DELIVERY_ORDER``, ignoring receipt time."""
    return get_latest_by_key(_select_versions(staged), READING_KEY, DELIVERY_ORDER)


def newest_readings(staged: DataFrame) -> DataFrame:
    """Return each dam's latest delivery for its most recent date, and its valid row count.

    Supports batch and streaming.
    """
    reading = F.struct("date", *DELIVERY_ORDER, "dam_name", *MEASURES)
    per_dam = (
        usable(staged)
        .groupBy("dam_id")
        .agg(F.max(reading).alias("newest"), F.count("*").alias("n_delivered"))
    )
    output_fields = ("dam_name", "date", "snapshot_id", *MEASURES)
    return per_dam.select(
        "dam_id", *(f"newest.{name}" for name in output_fields), "n_delivered"
    )


def build_change_feed(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Return the inserts and updates that a merge would apply, with old and new measures."""
    new = winners(staged).select(
        *READING_KEY, "snapshot_id", F.struct(*MEASURES).alias("new")
    )
    old = history.select(*READING_KEY, F.struct(*MEASURES).alias("old"))
    return (
        new.join(old, list(READING_KEY), "left")
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .select(
            *READING_KEY,
            F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
            "snapshot_id",
            *(
                F.col(side)[measure].alias(f"{side}_{measure}")
                for side in ("old", "new")
                for measure in MEASURES
            ),
        )
    )


def history_as_of(
    staged: DataFrame, base: DataFrame, restore_point: dt.datetime
) -> DataFrame:
    """Upsert rows received before ``restore_point`` into ``base``, with their source snapshot."""
    if restore_point.tzinfo is None:
        raise ValueError("the restore point needs a time zone")
    updates = winners(
        staged.filter(F.col("received_at") < F.lit(restore_point))
    ).select(*READING_KEY, *MEASURES, F.col("snapshot_id").alias("source_snapshot_id"))
    existing = base.withColumn("source_snapshot_id", F.lit(None).cast("bigint"))
    return upsert_rows(existing, updates, READING_KEY)


def build_version_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each reading, with validity ranges given as snapshot ids.

    Redelivering unchanged values does not create a version. Each window partition has at most one
    row per snapshot.
    """
    snapshot_window = Window.partitionBy(*READING_KEY).orderBy("snapshot_id")
    values = F.struct(*MEASURES)
    return (
        get_latest_by_key(
            _select_versions(staged), [*READING_KEY, "snapshot_id"], ["reading_id"]
        )
        .withColumn("unchanged", values.eqNullSafe(F.lag(values).over(snapshot_window)))
        .filter(~F.col("unchanged"))
        .select(
            *READING_KEY,
            F.row_number().over(snapshot_window).alias("version"),
            *MEASURES,
            F.col("snapshot_id").alias("from_snapshot_id"),
            F.lead("snapshot_id").over(snapshot_window).alias("to_snapshot_id"),
        )
    )


def detect_membership_changes(staged: DataFrame) -> DataFrame:
    """Find dams that are ``new``, ``returned`` or ``vanished`` between consecutive snapshots.

    Changes are derived from the boundaries of each dam's consecutive appearances (gaps and
    islands), so no rows need to be generated for the gaps.
    """
    # One row per snapshot: this window grows with time, not with the number of dams or readings.
    snapshot_window = Window.orderBy("snapshot_id")
    snapshots = (
        staged.select("snapshot_id")
        .distinct()
        .withColumn("before", F.lag("snapshot_id").over(snapshot_window))
        .withColumn("after", F.lead("snapshot_id").over(snapshot_window))
    )
    dam_window = snapshot_window.partitionBy("dam_id")
    memberships = (
        usable(staged)
        .select("dam_id", "snapshot_id")
        .distinct()
        .withColumn("seen_before", F.lag("snapshot_id").over(dam_window))
        .withColumn("seen_after", F.lead("snapshot_id").over(dam_window))
        .join(snapshots, "snapshot_id")
    )

    def build_change(
        side: str, snapshot_col: str, previous_col: str, change_type: Column
    ) -> Column:
        is_absent = F.col(side).isNotNull() & ~F.col(side).eqNullSafe(
            F.col(f"seen_{side}")
        )
        ids = F.col(snapshot_col).alias("snapshot_id"), F.col(previous_col).alias(
            "previous_snapshot_id"
        )
        return F.struct(*ids, F.when(is_absent, change_type).alias("change"))

    appearance_type = F.when(F.col("seen_before").isNull(), "new").otherwise("returned")
    boundary_changes = F.array(
        build_change("before", "snapshot_id", "before", appearance_type),
        build_change("after", "after", "snapshot_id", F.lit("vanished")),
    )
    return (
        memberships.select("dam_id", F.inline(boundary_changes))
        .filter(F.col("change").isNotNull())
        .select("snapshot_id", "dam_id", "previous_snapshot_id", "change")
    )


def count_by_arrival_age(staged: DataFrame) -> DataFrame:
    """Count each snapshot's rows by age band, measured from reading date to receipt date."""
    age_days = F.datediff(
        to_utc_date(F.col("received_at")), parse_date_prefix(F.col("date"))
    )
    age = F.col("age")
    band = (
        F.when(age.isNull(), "unusable")
        .when(age < 0, "future")
        .when(age <= _CURRENT_MAX_AGE_DAYS, "current")
    )
    for horizon in HORIZONS:
        band = band.when(age <= horizon.days, horizon.name)
    return (
        staged.withColumn("age", F.when(F.col("dam_id").isNotNull(), age_days))
        .groupBy("snapshot_id", band.otherwise("older").alias("age_band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("dam_id").alias("n_dams"),
            F.max("age").alias("max_age_days"),
        )
    )


def _has_valid_key() -> Column:
    return F.col("dam_id").isNotNull() & parse_date_prefix(F.col("date")).isNotNull()


def _select_versions(staged: DataFrame) -> DataFrame:
    return usable(staged).select(*READING_KEY, *DELIVERY_ORDER, *MEASURES)
