"""Shared helpers for reading operator input columns and adding output columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.frames import with_expensive_column


def sanitized_text(name: str = "text") -> Column:
    """Read a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def document_id() -> Column:
    """Read ``doc_id`` as a 64-bit integer."""
    return F.col("doc_id").cast("long")


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"work_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and append its fields, replacing same-named columns."""
    temp_col = temp_column_name()
    df = with_expensive_column(df, temp_col, struct)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )
