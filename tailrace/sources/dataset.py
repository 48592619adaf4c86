"""Input tables in a dataset directory, each stored as a ``<table>.parquet`` file or directory.

The directory can also be used as a warehouse, in which case reads reflect the jobs' latest writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailrace.schemas import TableSpec
from tailrace.sources.filesystem import StorePath
from tailrace.sources.parquet import ParquetWarehouse

_BATCH_BYTES_PER_CORE = 512 * 2**20


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return the path of a table's plain Parquet data in a dataset directory."""
    return f"{data_dir}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema."""
    return ParquetWarehouse(spark, data_dir).table(spec).existing().read()


def stream_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, including files added later.

    Micro-batch size scales with the cluster's parallelism, unless ``files_per_batch`` is given.
    """
    StorePath(spark, table_path(data_dir, spec)).existing()
    reader = spark.readStream.schema(spec.ddl)
    if files_per_batch is None:
        max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path but accepts a glob that matches it. With
    # the default maxFileAge it would skip files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{{{spec.name}.parquet}}"
    )
