"""Storage interfaces used by the jobs, implemented for Parquet and relational databases."""

from __future__ import annotations

import datetime as dt
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.schemas import DAM_ANALYSIS, HISTORY, LATEST, OVERALL_ANALYSIS, TableSpec
from tailrace.sources.scratch import materialize

MAX_FILTER_IDS = 500


class Table(ABC):
    """A persistent table with atomic writes."""

    def __init__(self, spark: SparkSession, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec

    @abstractmethod
    def read(
        self, since: dt.date | None = None, dam_id: str | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by start date or dam; empty if never written."""

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""

    @abstractmethod
    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must be unique by key, and return a materialized copy of it."""

    def version(self) -> int | None:
        """Return the table version, which increases with every write, or None if unversioned."""
        return None

    def read_dams(self, df: DataFrame) -> DataFrame:
        """Read only the rows whose ``dam_id`` appears in ``df``.

        The source prunes data where it can; the amount pruned does not affect the result.
        """
        # Materializing gives the IDs a known size, so Spark decides once whether to broadcast them.
        dam_ids = materialize(df.select("dam_id").distinct())
        filter_ids = [row.dam_id for row in dam_ids.take(MAX_FILTER_IDS + 1)]
        if len(filter_ids) <= MAX_FILTER_IDS:
            candidates = self.read().filter(F.col("dam_id").isin(filter_ids))
        else:
            candidates = self._read_around(dam_ids)
        return candidates.join(dam_ids, "dam_id", "left_semi")

    def _read_around(self, dam_ids: DataFrame) -> DataFrame:
        """Read a superset of the given dams when there are too many for an IN filter."""
        return self.read()

    def _no_rows(self) -> DataFrame:
        columns = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in self.spec.columns.items()
        )
        return self.spark.range(1).selectExpr(*columns).limit(0)

    def _narrow(
        self, df: DataFrame, since: dt.date | None, dam_id: str | None
    ) -> DataFrame:
        if since is not None:
            df = df.filter(F.col(self.spec.date_column) >= F.lit(since))
        if dam_id is not None:
            df = df.filter(F.col("dam_id") == dam_id)
        return df

    def _require_keys(self) -> None:
        if not self.spec.keys:
            raise ValueError(f"{self.spec.name} has no key to upsert on")


class Warehouse(ABC):
    """Storage backend for the four output tables and the jobs' auxiliary tables."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def table(self, spec: TableSpec) -> Table:
        """Open a table, which need not exist yet."""

    @property
    def latest(self) -> Table:
        """The readings of the last loaded snapshot."""
        return self.table(LATEST)

    @property
    def history(self) -> Table:
        """One current reading per dam and day."""
        return self.table(HISTORY)

    @property
    def dam_analysis(self) -> Table:
        """The published averages per dam and analysis date."""
        return self.table(DAM_ANALYSIS)

    @property
    def overall_analysis(self) -> Table:
        """The published averages over all dams per analysis date."""
        return self.table(OVERALL_ANALYSIS)
