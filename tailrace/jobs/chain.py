"""The daily pipeline as a single job: collect, load, analyse."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tailrace.jobs.analyse import Published, analyse_all
from tailrace.jobs.collect import collect
from tailrace.jobs.load import load_collected
from tailrace.operators.collection import DEFAULT_POLICY, RetryPolicy
from tailrace.sources.service import Transport
from tailrace.sources.warehouse import Warehouse


def run_pipeline(
    registry: DataFrame,
    transport: Transport,
    landing_dir: str,
    warehouse: Warehouse,
    run_ids: Sequence[int],
    as_of: dt.date,
    retry_policy: RetryPolicy = DEFAULT_POLICY,
) -> Published:
    """Write each run's snapshot to the landing area, load the valid ones and publish both analyses.

    Within a run, responses are ordered by requested id. Failures are recorded in ``failed_dams``
    and rejected runs in ``snapshot_verdicts``. Every stage is idempotent, so an interrupted
    pipeline can simply be rerun.
    """
    collect(
        registry,
        transport,
        landing_dir,
        run_ids,
        retry_policy,
        warehouse,
        once_per_id=True,
    )
    load_collected(landing_dir, warehouse, run_ids)
    return analyse_all(warehouse, as_of, registry)
