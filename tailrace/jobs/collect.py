"""Collection job: fetch every registered dam from the service and write one snapshot per run."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrace.frames import cached, create_literal_df
from tailrace.operators.collection import (
    DEFAULT_POLICY,
    REQUEST_KEY,
    RetryPolicy,
    compute_run_completeness,
    plan_requests,
    resolve_request_outcomes,
)
from tailrace.schemas import TableSpec
from tailrace.sources.scratch import materialized
from tailrace.sources.service import Transport
from tailrace.sources.snapshots import CollectedSnapshots
from tailrace.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FAILED_DAMS = TableSpec(
    "failed_dams",
    {"run_id": "bigint", "dam_id": "string", "outcome": "string", "status_code": "int"},
    keys=REQUEST_KEY,
)

RUN_REPORTS = TableSpec(
    "run_reports",
    {
        "run_id": "bigint",
        "started_at": "timestamp",
        **dict.fromkeys(
            ("n_registry", "n_succeeded", "n_failed", "n_without_id"), "bigint"
        ),
        "complete": "boolean",
    },
    keys=("run_id",),
)


def fetch_dams(
    registry: DataFrame,
    transport: Transport,
    run_ids: Sequence[int],
    policy: RetryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Request each registered dam ID for each run and return the outcome of every request."""
    requests = plan_requests(registry, run_ids)
    return resolve_request_outcomes(
        requests, transport.exchange(requests, policy), policy
    )


def collect(
    registry: DataFrame,
    transport: Transport,
    landing_folder: str,
    run_ids: Sequence[int],
    policy: RetryPolicy = DEFAULT_POLICY,
    warehouse: Warehouse | None = None,
    once_per_id: bool = False,
) -> DataFrame:
    """Write one snapshot per run and return the stored ``(run_id, dam_id, attempt, response)``.

    Responses are written without validation, once per matching registry row unless ``once_per_id``
    is set. A run with no successful requests writes an empty snapshot. Runs that already have a
    snapshot are not fetched again, so reruns are idempotent. Each run's success count is logged
    against the registry row count. If ``warehouse`` is given, failures go to ``failed_dams``.
    """
    store = CollectedSnapshots(registry.sparkSession, landing_folder)

    def read_snapshots(snapshot_ids: Sequence[int]) -> DataFrame:
        snapshot_rows = store.read(snapshot_ids).withColumnRenamed(
            "snapshot_id", "run_id"
        )
        return snapshot_rows.select(*REQUEST_KEY, "attempt", "response")

    if existing_ids := sorted(set(run_ids) & set(store.paths())):
        _log_successes(
            registry,
            existing_ids,
            read_snapshots(existing_ids).select(*REQUEST_KEY).distinct(),
        )
    if pending_ids := sorted(set(run_ids) - set(existing_ids)):
        with materialized(
            fetch_dams(registry, transport, pending_ids, policy)
        ) as outcomes:
            if warehouse is not None:
                warehouse.table(FAILED_DAMS).upsert(outcomes.filter(~F.col("lands")))
            successes = outcomes.filter("lands")
            responses = (
                successes
                if once_per_id
                else successes.join(registry[["dam_id"]], "dam_id")
            )
            snapshot_rows = responses.select(
                F.col("run_id").alias("snapshot_id"),
                "dam_id",
                F.col("attempts").alias("attempt"),
                F.col("body").alias("response"),
            )
            store.write(snapshot_rows, expected=pending_ids)
            _log_successes(registry, pending_ids, successes.select(*REQUEST_KEY))
    return read_snapshots(run_ids)


def report_completeness(
    registry: DataFrame, runs: DataFrame, outcomes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert each run's failed dams and completeness report, and return the reports.

    ``outcomes`` is the result of :func:`fetch_dams`. An incomplete run is logged as a warning.
    """
    with cached(outcomes.drop("body")) as statuses:
        warehouse.table(FAILED_DAMS).upsert(statuses.filter(~F.col("lands")))
        report = compute_run_completeness(
            registry, runs, statuses.filter("lands").select(*REQUEST_KEY)
        )
        stored_report = warehouse.table(RUN_REPORTS).upsert(report)
    _log_report(stored_report)
    return stored_report


def _log_successes(
    registry: DataFrame, run_ids: Sequence[int], successes: DataFrame
) -> None:
    runs = create_literal_df(
        registry.sparkSession, [(run_id,) for run_id in run_ids], "run_id bigint"
    )
    _log_report(compute_run_completeness(registry, runs, successes))


def _log_report(report: DataFrame) -> None:
    for run in sorted(report.select("run_id", "n_succeeded", "n_registry").collect()):
        level = logging.INFO if run.n_succeeded == run.n_registry else logging.WARNING
        logger.log(level, "run %d: %d of %d registry rows succeeded", *run)
