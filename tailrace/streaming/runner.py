"""Shared configuration and helpers for starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tailrace.sources.scratch import scratch_scope

# Late rows are not dropped, so state can outgrow the heap. RocksDB keeps it on disk.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` (e.g. ``"1 minute"``), the query processes all available input and
    stops. Restarting with the same ``checkpoint`` resumes where it left off.
    """

    checkpoint: str
    interval: str | None = None

    def each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch's new or updated rows. Batches may be replayed."""

        def process_batch(batch: DataFrame, _batch_id: int) -> None:
            with scratch_scope():
                handler(batch)

        writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
        return self.start(df.sparkSession, writer)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a configured writer. The session's own state store settings take precedence."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        unset_keys = [
            key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_CONFIG[key])
        try:
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger_options)
                .start()
            )
        finally:
            # The query copies the session config on start, so it is safe to restore it here.
            for key in unset_keys:
                spark.conf.unset(key)


def apply_watermark(df: DataFrame, time_column: str, lateness: str | None) -> DataFrame:
    """Bound streaming state with a watermark delay of ``lateness``; None keeps all late rows."""
    return df if lateness is None else df.withWatermark(time_column, lateness)
