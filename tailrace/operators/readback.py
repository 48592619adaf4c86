"""Queries over the tables written by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrace.operators.merge import get_latest_by_key


def get_latest_rows(df: DataFrame, date_column: str, limit: int) -> DataFrame:
    """Return the latest ``limit`` rows, numbered by ``row_pos``.

    Ties are broken by the other columns, nulls last. Each task keeps only its own top rows, which
    avoids a global sort.
    """
    tiebreakers = (F.asc_nulls_last(name) for name in df.columns if name != date_column)
    order_cols = [F.desc_nulls_last(date_column), *tiebreakers]
    top_rows = df.orderBy(*order_cols).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_cols)).alias("row_pos"), "*"
    )


def get_latest_per_dam(analyses: DataFrame) -> DataFrame:
    """Return the latest analysis row for each dam, even if its averages are null."""
    return get_latest_by_key(analyses, ["dam_id"], ["analysis_date"])


def get_latest_overall(analyses: DataFrame) -> DataFrame:
    """Return the latest overall analysis, or no rows if the table is empty."""
    return analyses.orderBy(F.desc("analysis_date")).limit(1)


def get_table_status(df: DataFrame, date_column: str, condition: Column) -> DataFrame:
    """Count all rows and those matching ``condition``, and find the latest matching date."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.count_if(condition).alias("n_checked"),
        F.max(F.when(condition, F.col(date_column))).alias("newest_date"),
    ).withColumn("ok", F.col("n_checked") > 0)
