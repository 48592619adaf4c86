"""Streaming ingestion of snapshot files from the landing area.

Each file is validated before any write and recorded in ``file_verdicts``. A late-arriving older
file never overrides a newer one, and reprocessing a batch is idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tailrace.jobs.analyse import analyse_all
from tailrace.jobs.incremental import load_batch, load_notices
from tailrace.series import today
from tailrace.sources.landing import LandingArea, pieces_of
from tailrace.sources.warehouse import Warehouse
from tailrace.streaming.runner import StreamRun


def start_load(
    files: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Update the snapshot and history tables from a stream of files and their contents."""
    return run.each_batch(files, lambda batch: load_batch(pieces_of(batch), warehouse))


def start_notification_load(
    notifications: DataFrame,
    landing: LandingArea,
    warehouse: Warehouse,
    run: StreamRun,
    as_of: dt.date | None = None,
) -> StreamingQuery:
    """Load the files referenced by a stream of arrival notifications, then publish both analyses.

    The analysis date is ``as_of``, defaulting to the date each batch runs. Publishing is skipped if
    nothing was loaded. A batch interrupted after loading is replayed in full, so its analysis is
    never lost.
    """

    def load_and_publish(batch: DataFrame) -> None:
        if load_notices(batch, landing, warehouse):
            analyse_all(warehouse, as_of or today())

    return run.each_batch(notifications, load_and_publish)
