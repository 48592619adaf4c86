"""Declared schemas for the input tables and the four output tables that the jobs maintain."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tailrace.series import AVERAGES, MEASURE_TYPE, MEASURES, READING_KEY


@dataclass(frozen=True)
class TableSpec:
    """A table's name, its columns with their SQL types, and its key columns."""

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    date_column: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` in schema order, cast to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )


MEASURE_COLUMNS = dict.fromkeys(MEASURES, MEASURE_TYPE)
AVERAGE_COLUMNS = dict.fromkeys(AVERAGES, "double")

REGISTRY = TableSpec(
    "dams",
    {
        "dam_id": "string",
        "dam_name": "string",
        "catchment": "string",
        "full_volume": MEASURE_TYPE,
        "latitude": "decimal(9,6)",
        "longitude": "decimal(9,6)",
        "remarks": "string",
    },
)

COLLECTION_RUNS = TableSpec(
    "collection_runs", {"run_id": "bigint", "started_at": "timestamp"}
)

API_REPLIES = TableSpec(
    "api_replies",
    {
        "run_id": "bigint",
        "dam_id": "string",
        "attempt": "int",
        "replied_at": "timestamp",
        "status_code": "int",
        "body": "string",
    },
)

LANDING_OBJECTS = TableSpec(
    "landing_objects",
    {
        "object_key": "string",
        "bucket": "string",
        "landed_at": "timestamp",
        "content": "string",
    },
)

FILE_EVENTS = TableSpec(
    "file_events",
    {
        "event_id": "bigint",
        "emitted_at": "timestamp",
        "records": "array<struct<s3:struct<bucket:struct<name:string>,object:struct<key:string>>>>",
    },
)

BUS_EVENTS = TableSpec(
    "bus_events",
    {"event_id": "bigint", "emitted_at": "timestamp", "envelope": "string"},
)

STAGED_READINGS = TableSpec(
    "staged_readings",
    {
        "reading_id": "bigint",
        "snapshot_id": "bigint",
        "received_at": "timestamp",
        "dam_id": "string",
        "dam_name": "string",
        "date": "string",
        **MEASURE_COLUMNS,
    },
)

LATEST = TableSpec(
    "latest_data",
    {"dam_id": "string", "dam_name": "string", "date": "date", **MEASURE_COLUMNS},
    date_column="date",
)

HISTORY = TableSpec(
    "dam_resources",
    {"dam_id": "string", "date": "date", **MEASURE_COLUMNS},
    keys=READING_KEY,
    date_column="date",
)

DAM_ANALYSIS = TableSpec(
    "specific_dam_analysis",
    {"dam_id": "string", "analysis_date": "date", **AVERAGE_COLUMNS},
    keys=("dam_id", "analysis_date"),
    date_column="analysis_date",
)

OVERALL_ANALYSIS = TableSpec(
    "overall_dam_analysis",
    {"analysis_date": "date", **AVERAGE_COLUMNS},
    keys=("analysis_date",),
    date_column="analysis_date",
)

OUTPUT_TABLES = (LATEST, HISTORY, DAM_ANALYSIS, OVERALL_ANALYSIS)
