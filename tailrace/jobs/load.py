"""Load JSON snapshots: overwrite the snapshot table with the latest and upsert all into history.

Each snapshot is loaded in full or not at all. Every job parses and validates its input once and
materializes it to shared scratch storage before writing. Multiple snapshots are loaded in a single
upsert that keeps the latest reading per dam and day, so reruns are idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailrace.frames import create_literal_df
from tailrace.functions.responses import is_well_formed
from tailrace.operators.arrivals import (
    FILE_KEY,
    PROCESSING_ORDER,
    LOADED,
    resolve_load_outcomes,
    manifest,
)
from tailrace.operators.files import accepted_readings, file_verdicts
from tailrace.operators.merge import get_latest_by_key
from tailrace.operators.payloads import (
    ACCEPTED,
    PAYLOAD_ORDER,
    validate_files,
    decode_bodies,
    explode_readings,
)
from tailrace.schemas import TableSpec
from tailrace.series import MEASURES, READING_KEY
from tailrace.sources.filesystem import StorePath
from tailrace.sources.landing import LandingArea
from tailrace.sources.scratch import materialize, materialized
from tailrace.sources.snapshots import CollectedSnapshots
from tailrace.sources.warehouse import Warehouse

FILE_ORDER = ("landed_at", "object_key")

FILE_VERDICTS = TableSpec(
    "file_verdicts",
    {
        "landed_at": "timestamp",
        "object_key": "string",
        "bucket": "string",
        "verdict": "string",
        "n_responses": "bigint",
        "n_readings": "bigint",
    },
    keys=FILE_ORDER,
)

SNAPSHOT_VERDICTS = TableSpec(
    "snapshot_verdicts",
    {"snapshot_id": "bigint", "verdict": "string"},
    keys=("snapshot_id",),
)

_PROCESSED_RECORD_COLUMNS = {
    "event_id": "bigint",
    "record_pos": "int",
    "emitted_at": "timestamp",
    "object_key": "string",
}

FINISHED_LOADS = TableSpec(
    "finished_loads",
    {**_PROCESSED_RECORD_COLUMNS, "n_readings": "bigint"},
    keys=("event_id", "record_pos"),
)

UNLOADED_RECORDS = TableSpec(
    "unloaded_records",
    {**_PROCESSED_RECORD_COLUMNS, "outcome": "string"},
    keys=FINISHED_LOADS.keys,
)


class ValidationResult(NamedTuple):
    """Per-file validation results and the readings from the accepted files."""

    verdicts: DataFrame
    readings: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The results for the files that passed validation."""
        return self.verdicts.filter(F.col("verdict") == ACCEPTED)


class NoticeResult(NamedTuple):
    """Per-record outcomes, and each file's readings tagged with the latest record that loads it."""

    outcomes: DataFrame
    readings: DataFrame

    @property
    def loaded(self) -> DataFrame:
        """The outcomes of the records whose file is loaded."""
        return self.outcomes.filter(F.col("outcome") == LOADED)


@contextmanager
def validating(pieces: DataFrame, warehouse: Warehouse) -> Iterator[ValidationResult]:
    """Parse and validate files once, and record the results in ``file_verdicts``.

    The parsed data stays materialized until the context exits.
    """
    with materialized(validate_files(pieces)) as validated:
        verdicts = warehouse.table(FILE_VERDICTS).upsert(file_verdicts(validated))
        yield ValidationResult(verdicts, accepted_readings(validated))


@contextmanager
def announcing(
    notices: DataFrame, landing: LandingArea, warehouse: Warehouse
) -> Iterator[NoticeResult]:
    """Validate each file referenced by the notifications once, without listing the landing area."""
    with (
        materialized(manifest(notices)) as records,
        validating(
            landing.read_pieces(landing.find_files(records)), warehouse
        ) as validation,
    ):
        result = NoticeResult(
            materialize(resolve_load_outcomes(records, validation.verdicts)),
            validation.readings,
        )
        # Reloading a file overwrites everything its earlier loads wrote, so keep only the latest.
        latest_loads = get_latest_by_key(
            result.loaded.select(*FILE_KEY, *PROCESSING_ORDER),
            FILE_KEY,
            PROCESSING_ORDER,
        )
        yield result._replace(
            readings=validation.readings.join(latest_loads, list(FILE_KEY))
        )


def load_files(landing: LandingArea, warehouse: Warehouse) -> DataFrame:
    """Load the landing area's valid files in landing order; return all validation results."""
    with validating(landing.read_pieces(), warehouse) as validation:
        _write_snapshots(
            validation.accepted, validation.readings, FILE_ORDER, warehouse
        )
    return validation.verdicts


def load_notified_files(
    notices: DataFrame, landing: LandingArea, warehouse: Warehouse
) -> DataFrame:
    """Load the referenced files in notification order and return each record's outcome.

    The loaded records are upserted into ``finished_loads`` as the final step.
    """
    with announcing(notices, landing, warehouse) as result:
        _write_snapshots(result.loaded, result.readings, PROCESSING_ORDER, warehouse)
    warehouse.table(FINISHED_LOADS).upsert(result.loaded)
    return result.outcomes.select(
        "event_id", "record_pos", "object_key", "outcome", "n_readings"
    )


def load_collected(
    landing_folder: str, warehouse: Warehouse, run_ids: Sequence[int] | None = None
) -> DataFrame:
    """Load all complete collected snapshots, or only ``run_ids``; return their validation results.

    Responses are ordered by requested dam ID and may be distributed across any number of tasks.
    A snapshot is ``empty`` if it has no responses and ``malformed`` if any response is malformed.
    """
    if run_ids is None:
        StorePath(warehouse.spark, landing_folder).existing()
    store = CollectedSnapshots(warehouse.spark, landing_folder)
    snapshot_ids = list(store.paths() if run_ids is None else run_ids)
    responses = store.read(snapshot_ids).select(
        "snapshot_id", F.col("dam_id").alias("seq"), F.col("response").alias("body")
    )
    with materialized(decode_bodies(responses).drop("kind")) as decoded:
        all_well_formed = F.every(is_well_formed(F.col("response")))
        nonempty_verdicts = decoded.groupBy("snapshot_id").agg(
            F.when(all_well_formed, ACCEPTED).otherwise("malformed")
        )
        verdict_by_id = dict.fromkeys(snapshot_ids, "empty") | dict(
            nonempty_verdicts.collect()
        )
        verdicts = warehouse.table(SNAPSHOT_VERDICTS).upsert(
            create_literal_df(
                warehouse.spark, verdict_by_id.items(), SNAPSHOT_VERDICTS.ddl
            )
        )
        # Use a filter because a join would shuffle each snapshot's responses to a single task.
        accepted_ids = [
            snapshot_id
            for snapshot_id, verdict in verdict_by_id.items()
            if verdict == ACCEPTED
        ]
        is_accepted = F.col("snapshot_id").isin(accepted_ids)
        readings = explode_readings(decoded.filter(is_accepted))
        _write_snapshots(
            verdicts.filter(is_accepted), readings, ["snapshot_id"], warehouse
        )
    return verdicts


def last_readings(readings: DataFrame, snapshot_order: Sequence[str]) -> DataFrame:
    """Return the latest reading per dam and day, by snapshot order and then payload order."""
    order_by = [*snapshot_order, *PAYLOAD_ORDER]
    return get_latest_by_key(
        readings.select(*READING_KEY, *MEASURES, *order_by), READING_KEY, order_by
    )


def get_latest_snapshot(
    snapshots: DataFrame, order_by: Sequence[str]
) -> dict[str, object] | None:
    """Return the ``order_by`` values of the latest snapshot, or None if there are no snapshots."""
    latest = snapshots.select(*order_by).orderBy(*map(F.desc, order_by)).limit(1)
    # Collect via Arrow to preserve time zones, so a timestamp is the same instant in later filters.
    return next(iter(latest.toArrow().to_pylist()), None)


def filter_snapshot_readings(
    readings: DataFrame, snapshot: Mapping[str, object]
) -> DataFrame:
    """Filter readings to the snapshot returned by :func:`get_latest_snapshot`."""
    for name, value in snapshot.items():
        readings = readings.filter(F.col(name) == F.lit(value))
    return readings


def _write_snapshots(
    accepted: DataFrame,
    readings: DataFrame,
    order_by: Sequence[str],
    warehouse: Warehouse,
) -> None:
    """Overwrite the snapshot table and upsert into the history table.

    The latest accepted snapshot is used even if it has no readings.
    """
    if (latest := get_latest_snapshot(accepted, order_by)) is not None:
        warehouse.latest.replace(filter_snapshot_readings(readings, latest))
        warehouse.history.upsert(last_readings(readings, order_by))
