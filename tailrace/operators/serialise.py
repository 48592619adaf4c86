"""Serialise flat rows to JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tailrace.series import MEASURE_TYPE, MEASURES

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_READING_FIELDS = ",".join(
    ["date:string", *(f"{measure}:{MEASURE_TYPE}" for measure in MEASURES)]
)
_ENTRY_FIELDS = (
    f"dam_id:string,dam_name:string,resources:array<struct<{_READING_FIELDS}>>"
)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, for consumers that only support floating point."""
    decimal_cols = (
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    )
    return df.withColumns(
        {
            name: F.col(f"`{name.replace('`', '``')}`").cast("double")
            for name in decimal_cols
        }
    )


def to_json_documents(df: DataFrame) -> DataFrame:
    """Serialise each row to a JSON ``document``, with explicit nulls and decimals as doubles."""
    document = F.to_json(F.struct("*"), _KEEP_NULLS_OPTIONS)
    return cast_decimals_to_double(df).select(document.alias("document"))


def serialise_response_lines(staged: DataFrame, n_files: int | Column) -> DataFrame:
    """Serialise deliveries in the service's response format, one ``line`` per reading.

    In output order, the lines of each ``snapshot_id`` and ``file`` form a JSON array with one
    response per dam id and name. A response's first line opens it and its last line closes it, so
    a response of any size streams through one sort and is never held in memory. If ``n_files`` is
    a column, it must be constant within each snapshot.
    """
    dam = F.struct("dam_id", "dam_name")
    order_cols = ["dam_id", "dam_name", "reading_id"]
    file_window = Window.partitionBy("snapshot_id", "file").orderBy(*order_cols)
    previous_dam = F.lag(dam).over(file_window)
    next_dam = F.lead(dam).over(file_window)
    entry_prefix = F.rtrim(F.to_json(dam, _KEEP_NULLS_OPTIONS), F.lit("}"))
    response_prefix = F.concat(
        F.lit('{"dams":['), entry_prefix, F.lit(',"resources":[')
    )
    line = F.concat_ws(
        "",
        F.when(previous_dam.isNull(), "["),
        F.when(~previous_dam.eqNullSafe(dam), response_prefix),
        F.to_json(F.struct("date", *MEASURES), _KEEP_NULLS_OPTIONS),
        F.when(next_dam.isNull(), "]}]}]")
        .when(next_dam != dam, "]}]},")
        .otherwise(","),
    )
    return (
        staged.withColumn("file", F.pmod(F.xxhash64(dam), F.lit(n_files)))
        .withColumn("line", line)
        .sortWithinPartitions("snapshot_id", "file", *order_cols)
        .select("snapshot_id", "file", "line")
    )


def archived_readings(files: DataFrame) -> DataFrame:
    """Parse ``content`` from :func:`serialise_response_lines` back into the original readings."""
    options = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}
    responses = F.from_json(
        "content", f"array<struct<dams:array<struct<{_ENTRY_FIELDS}>>>>", options
    )
    passthrough_cols = files.drop("content").columns
    return (
        files.select(*passthrough_cols, F.inline(F.flatten(responses["dams"])))
        .select("*", F.posexplode("resources").alias("resource_pos", "reading"))
        .select(*passthrough_cols, "dam_id", "dam_name", "resource_pos", "reading.*")
    )
