"""Helpers for building test data and comparing results."""

import datetime as dt
import io
import json
import math
import os
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailrace import schemas
from tailrace.series import MEASURES

TODAY = dt.date(2024, 11, 15)
NOON = dt.datetime(2024, 11, 15, 12, tzinfo=dt.UTC)

INPUT_TABLES = (
    schemas.REGISTRY,
    schemas.COLLECTION_RUNS,
    schemas.API_REPLIES,
    schemas.LANDING_OBJECTS,
    schemas.FILE_EVENTS,
    schemas.BUS_EVENTS,
    schemas.STAGED_READINGS,
    *schemas.OUTPUT_TABLES,
)


def day(text):
    return dt.date.fromisoformat(text)


def days_ago(count):
    return TODAY - dt.timedelta(days=count)


def minutes_after_noon(count):
    return NOON + dt.timedelta(minutes=count)


def make_arrow_table(spec, rows):
    """Build an Arrow table, padding short rows with nulls and coercing decimals and dates."""

    def coerce_value(value, dtype):
        if value is not None and dtype.startswith("decimal"):
            return Decimal(str(value))
        return day(value) if dtype == "date" and isinstance(value, str) else value

    records = [
        {
            name: coerce_value(value, dtype)
            for (name, dtype), value in zip(spec.columns.items(), row)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(spec.ddl)))


def frame(spark, spec, rows):
    return spark.createDataFrame(
        make_arrow_table(spec, rows), StructType.fromDDL(spec.ddl)
    )


def append_parquet_file(data_dir, spec, rows):
    """Append a Parquet file to a dataset table, giving it the latest modification time."""
    table_dir = Path(data_dir) / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    temp_path = table_dir / "_draft"
    pq.write_table(make_arrow_table(spec, rows), temp_path)
    os.utime(temp_path, (NOON.timestamp() + part_number,) * 2)
    temp_path.rename(table_dir / f"part-{part_number}.parquet")


def write_dataset(data_dir, rows_by_table):
    for spec in INPUT_TABLES:
        rows = rows_by_table.get(spec.name, [])
        append_parquet_file(data_dir, spec, rows[::2])
        append_parquet_file(data_dir, spec, rows[1::2])
    return str(data_dir)


def reading(date, volume=1, **overrides):
    return {
        "date": date,
        **dict.fromkeys(MEASURES),
        "storage_volume": volume,
        **overrides,
    }


def response(dam_id, *readings, name="Some Dam"):
    return {"dams": [{"dam_id": dam_id, "dam_name": name, "resources": list(readings)}]}


def make_snapshot_json(*responses):
    return json.dumps(list(responses))


def record(key, bucket="landing"):
    return {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}


def rows_of(result, *columns):
    """Collect a DataFrame's rows as sorted tuples, with timestamps in UTC."""
    table = (result.select(*columns) if columns else result).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def collect_volumes(result):
    return rows_of(result, "dam_id", "date", "storage_volume")


def get_query_plan(result):
    with redirect_stdout(io.StringIO()) as output:
        result.explain("formatted")
    return output.getvalue()


def sort_rows(rows):
    """Sort rows with nulls first, using float values only as tiebreakers."""

    def key(row):
        exact_key = [(0,) if v is None or isinstance(v, float) else (1, v) for v in row]
        return exact_key, [v if isinstance(v, float) else -math.inf for v in row]

    return sorted(map(tuple, rows), key=key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        matches = (
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert actual_row == expected_row or all(
            matches
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def canonical_json(text):
    """Normalise JSON text so that equivalent documents compare equal."""
    if text is None:
        return None
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in the dataset directory."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for spec in INPUT_TABLES:
        path = Path(data_dir) / f"{spec.name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(spec.name)
    return connection
