"""DataFrame utilities shared across the package."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BYTES_PER_TASK = 256 * 2**20
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SHORT_SPLIT_BYTES = 32 * 2**20
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_PARTITION_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(label_column: str, **dfs: DataFrame) -> DataFrame:
    """Union DataFrames, adding a leading label column with each one's keyword argument name."""
    return union_all(
        df.select(F.lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a small local DataFrame that the optimizer can inspect and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def with_expensive_column(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is used downstream.

    Predicate pushdown inlines a regular column's expression into every filter that references it,
    which would parse a JSON document several times. Generator output is never inlined.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores, since its few splits may be skewed or empty.

    Use before expensive per-row work. Large inputs are returned unchanged, without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < 2 * n_cores else df


def repartition_by_size(df: DataFrame, n_bytes: int = 0) -> DataFrame:
    """Repartition work items, such as file paths, by the ``n_bytes`` of data they refer to.

    The result has at least one partition per core.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_cores, n_bytes // _BYTES_PER_TASK))


@contextmanager
def short_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the file split size so that each task can sort its rows in memory.

    During a sort, Parquet rows take about ten times their on-disk size. If the session already uses
    smaller splits, the setting is left unchanged.
    """
    original_value = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    if java_utils.byteStringAsBytes(original_value) <= _SHORT_SPLIT_BYTES:
        yield
        return
    spark.conf.set(_MAX_PARTITION_BYTES_KEY, _SHORT_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, original_value)


@contextmanager
def shuffles_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily raise the shuffle partition count so that ``n_rows`` can be sorted in memory.

    A higher session setting is left unchanged. Spark may still coalesce small partitions.
    """
    original_value = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    min_partitions = math.ceil(n_rows / _PARTITION_ROWS)
    if int(original_value) >= min_partitions:
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, min_partitions)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for several actions. Blocks lost to executor failure are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
