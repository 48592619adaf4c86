"""Last-write-wins merge logic shared by all upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest full row per key, ordered by ``order_cols``, preserving its nulls.

    Partial aggregation reduces rows within each task first, so a hot key sends only one row per
    task through the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("_last")
    )
    return latest.select(*keys, "_last.*").select(*df.columns)


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target`` by key; nulls in an update overwrite existing values."""
    unchanged = target.join(updates.select(*keys), list(keys), "left_anti")
    return unchanged.select(*target.columns).unionByName(updates)


def drop_superseded_updates(
    updates: DataFrame,
    applied: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Drop updates whose key has a later row in ``applied``, as ordered by ``order_cols``."""
    applied_versions = applied.select(
        *(F.col(key).alias(f"_applied_{key}") for key in keys),
        F.struct(*order_cols).alias("_applied_order"),
    )
    key_conditions = [F.col(key) == F.col(f"_applied_{key}") for key in keys]
    is_superseded = F.col("_applied_order") > F.struct(*order_cols)
    return updates.join(applied_versions, [*key_conditions, is_superseded], "left_anti")


def prune_applied_rows(applied: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Keep applied rows that could supersede a batch row: ``column`` is at least the batch minimum.

    The filter is pushed down to the scan, so a roughly in-order batch reads few applied rows.
    """
    return applied.filter(F.col(column) >= batch.select(F.min(column)).scalar())
