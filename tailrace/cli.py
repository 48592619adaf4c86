"""The command line: one subcommand per job. Secrets come from the environment, never from flags."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.jobs import (
    analyse,
    archive,
    chain,
    collect,
    incremental,
    load,
    merge,
    verify,
)
from tailrace.operators.collection import DEFAULT_POLICY, RetryPolicy
from tailrace.operators.files import classify_files
from tailrace.plans.catalog import QUERIES
from tailrace.schemas import (
    API_REPLIES,
    BUS_EVENTS,
    FILE_EVENTS,
    LANDING_OBJECTS,
    OUTPUT_TABLES,
    REGISTRY,
    STAGED_READINGS,
    TableSpec,
)
from tailrace.series import today
from tailrace.session import build_session
from tailrace.sources.database import Database
from tailrace.sources.dataset import stream_table
from tailrace.sources.landing import LandingArea
from tailrace.sources.parquet import ParquetWarehouse
from tailrace.sources.service import (
    Credentials,
    HttpTransport,
    RecordedTransport,
    Transport,
)
from tailrace.sources.warehouse import Warehouse
from tailrace.streaming import monitoring, readings
from tailrace.streaming.files import start_notification_load, start_load
from tailrace.streaming.runner import StreamRun

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], int | None]

_DATABASE_ENV_VARS = {"user": "TAILRACE_DB_USER", "password": "TAILRACE_DB_PASSWORD"}
_SERVICE_ENV_VARS = ("TAILRACE_API_KEY", "TAILRACE_ACCESS_TOKEN")
_LANDING_HELP = "a folder of JSON array files, named like its bucket"
_REGISTRY_HELP = "a Parquet table, or the jdbc: address of a database with a dams table"

# Each streaming job with the tables that it follows.
_STREAMING_JOBS = {
    "load": (start_load, [LANDING_OBJECTS]),
    "corrections": (readings.start_corrections, [STAGED_READINGS]),
    "analysis": (readings.start_analysis_refresh, [STAGED_READINGS]),
    "newest": (readings.start_newest_readings, [STAGED_READINGS]),
    "alerts": (readings.start_alerts, [STAGED_READINGS]),
    "health": (monitoring.start_reply_health, [API_REPLIES]),
    "arrivals": (monitoring.start_arrival_matching, [LANDING_OBJECTS, FILE_EVENTS]),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job and return the process's exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tailrace").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"tailrace {options.name}")
    return options.command(spark, options) or 0


def _collect(spark: SparkSession, options: Options) -> None:
    """Ask the service about every registered dam and land the responses."""
    registry = _read_registry(spark, options)
    transport = _create_transport(spark, options)
    collect.collect(
        registry,
        transport,
        options.snapshots,
        options.runs,
        _create_retry_policy(options),
    )


def _run(spark: SparkSession, options: Options) -> None:
    """Collect, load and analyse as one job."""
    chain.run_pipeline(
        _read_registry(spark, options),
        _create_transport(spark, options),
        options.snapshots,
        _create_warehouse(spark, options),
        options.runs,
        options.as_of,
        _create_retry_policy(options),
    )


def _load(spark: SparkSession, options: Options) -> None:
    """Load what collect has landed, or all, the new or the announced files of a landing area."""
    misplaced = options.runs if options.landing else (options.new or options.notices)
    if misplaced:
        raise SystemExit(
            "--runs goes with --snapshots; --new and --notices go with --landing"
        )
    warehouse = _create_warehouse(spark, options)
    if options.snapshots is not None:
        load.load_collected(options.snapshots, warehouse, options.runs).show()
        return
    landing = LandingArea(spark, options.landing)
    if options.notices is None:
        job = incremental.load_new_files if options.new else load.load_files
        job(landing, warehouse).groupBy("verdict").count().show()
    else:
        notices = _read(spark, options.notices, FILE_EVENTS)
        load.load_notified_files(notices, landing, warehouse).groupBy(
            "outcome"
        ).count().show()


def _merge(spark: SparkSession, options: Options) -> None:
    """Merge staged readings into the history; the newest snapshot replaces the snapshot table."""
    staged = _read(spark, options.staged, STAGED_READINGS)
    warehouse = _create_warehouse(spark, options)
    merge.merge_history(staged, warehouse)
    merge.replace_with_newest(staged, warehouse)


def _archive(spark: SparkSession, options: Options) -> None:
    """Write staged readings as JSON snapshots in the service's format."""
    staged = _read(spark, options.staged, STAGED_READINGS)
    archive.archive_staged_readings(staged, options.archive, options.files)


def _replay(spark: SparkSession, options: Options) -> None:
    """Recover the snapshot table and the history from an archive."""
    archive.replay_archive(options.archive, _create_warehouse(spark, options))


def _analyse(spark: SparkSession, options: Options) -> None:
    """Publish the horizon averages of all dams, or of one."""
    warehouse = _create_warehouse(spark, options)
    if options.dam is not None:
        published = analyse.analyse_one_dam(warehouse, options.as_of, options.dam)
    else:
        registry = None if options.registry is None else _read_registry(spark, options)
        published = analyse.analyse_all(warehouse, options.as_of, registry)
    published.overall.show(vertical=True)


def _verify(spark: SparkSession, options: Options) -> int:
    """Check that the four output tables hold rows; exit with 1 if one does not."""
    warehouse = _create_warehouse(spark, options)
    report = verify.verify(warehouse, options.dam)
    report.show(truncate=False)
    if options.rows:
        for name, rows in verify.preview_latest_rows(
            warehouse, options.dam, options.rows
        ).items():
            print(name)
            rows.show(options.rows, truncate=False)
    return 0 if report.filter(~F.col("ok")).isEmpty() else 1


def _inspect(spark: SparkSession, options: Options) -> None:
    """Count a landing area's files by kind: JSON of each type, plain text or without content."""
    files = classify_files(LandingArea(spark, options.landing).read_pieces())
    files.groupBy("kind", "json_type").count().show()


def _export(spark: SparkSession, options: Options) -> None:
    """Write the registry to a new folder as JSON Lines."""
    archive.export_documents(_read_registry(spark, options), options.output)


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the files that appear in a dataset folder's tables."""
    start, inputs = _STREAMING_JOBS[options.job]
    sources = (stream_table(spark, options.dataset, spec) for spec in inputs)
    run = StreamRun(options.checkpoint, options.interval)
    start(*sources, _create_warehouse(spark, options), run).awaitTermination()


def _follow(spark: SparkSession, options: Options) -> None:
    """Follow the arrival notices: load the files they name and publish after each batch."""
    start_notification_load(
        stream_table(spark, options.dataset, FILE_EVENTS),
        LandingArea(spark, options.landing),
        _create_warehouse(spark, options),
        StreamRun(options.checkpoint, options.interval),
        options.as_of,
    ).awaitTermination()


def _route(spark: SparkSession, options: Options) -> None:
    """Route the stream of bus events to one folder per target."""
    events = stream_table(spark, options.dataset, BUS_EVENTS)
    run = StreamRun(options.checkpoint, options.interval)
    monitoring.start_routing(events, options.output, run).awaitTermination()


def _compact(spark: SparkSession, options: Options) -> None:
    """Rewrite the Parquet output tables for fast reads; print the folders no longer needed."""
    warehouse = ParquetWarehouse(spark, options.folder)
    for spec in OUTPUT_TABLES:
        warehouse.table(spec).compact()
    for folder in warehouse.unlisted_folders():
        print(folder)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query on a dataset folder, and show or store its result."""
    result = QUERIES[options.query](spark, options.dataset)
    if options.output is None:
        result.show()
    else:
        result.write.parquet(options.output)


def _read(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.ddl).parquet(path)


def _create_database(spark: SparkSession, url: str) -> Database:
    login = {key: os.environ.get(name) for key, name in _DATABASE_ENV_VARS.items()}
    return Database(
        spark, url, {key: value for key, value in login.items() if value is not None}
    )


def _create_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    if options.warehouse.startswith("jdbc:"):
        return _create_database(spark, options.warehouse)
    return ParquetWarehouse(spark, options.warehouse, options.seed)


def _read_registry(spark: SparkSession, options: Options) -> DataFrame:
    if options.registry.startswith("jdbc:"):
        return _create_database(spark, options.registry).read_as_found(REGISTRY.name)
    return spark.read.parquet(options.registry)


def _create_transport(spark: SparkSession, options: Options) -> Transport:
    if options.replies is not None:
        return RecordedTransport(_read(spark, options.replies, API_REPLIES))
    if missing := [name for name in _SERVICE_ENV_VARS if not os.environ.get(name)]:
        raise SystemExit(f"set {' and '.join(missing)} to use --url")
    credentials = Credentials(*(os.environ[name] for name in _SERVICE_ENV_VARS))
    return HttpTransport(
        options.url, credentials, options.concurrency, record_to=options.record
    )


def _create_retry_policy(options: Options) -> RetryPolicy:
    return RetryPolicy(options.attempts, options.delay)


def _build_table_parser() -> argparse.ArgumentParser:
    tables = argparse.ArgumentParser(add_help=False)
    tables.add_argument(
        "--warehouse", required=True, help="a folder, or a jdbc: address"
    )
    tables.add_argument(
        "--seed", help="another folder whose tables new Parquet tables start as"
    )
    return tables


def _build_service_parser() -> argparse.ArgumentParser:
    service = argparse.ArgumentParser(add_help=False)
    service.add_argument("--registry", required=True, help=_REGISTRY_HELP)
    service.add_argument(
        "--snapshots", required=True, help="the folder in which runs land"
    )
    service.add_argument(
        "--runs", required=True, type=int, nargs="+", help="greater is later"
    )
    source = service.add_mutually_exclusive_group(required=True)
    source.add_argument("--url", help="the service's address, with {dam_id} for the id")
    source.add_argument(
        "--replies", help="a Parquet table of recorded replies to use instead"
    )
    service.add_argument(
        "--record", help="a Parquet folder to append the replies from --url to"
    )
    service.add_argument("--attempts", type=int, default=DEFAULT_POLICY.max_attempts)
    service.add_argument("--delay", type=float, default=DEFAULT_POLICY.delay_seconds)
    service.add_argument("--concurrency", type=int, default=HttpTransport.concurrency)
    return service


def _build_stream_parser() -> argparse.ArgumentParser:
    streamed = argparse.ArgumentParser(add_help=False)
    streamed.add_argument(
        "--dataset", required=True, help="the folder with the input tables"
    )
    streamed.add_argument(
        "--checkpoint", required=True, help="the folder for saved progress"
    )
    streamed.add_argument(
        "--interval", help='such as "1 minute"; else stop at the end of input'
    )
    return streamed


def _build_parser() -> argparse.ArgumentParser:
    tables = _build_table_parser()
    service = _build_service_parser()
    streamed = _build_stream_parser()
    dated = argparse.ArgumentParser(add_help=False)
    dated.add_argument(
        "--as-of", type=dt.date.fromisoformat, default=today(), metavar="YYYY-MM-DD"
    )

    parser = argparse.ArgumentParser(prog="tailrace", description=__doc__)
    commands = parser.add_subparsers(dest="name", required=True)

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        subparser = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    add(_run, service, tables, dated)
    add(_collect, service)
    loading = add(_load, tables)
    source = loading.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--snapshots", help="the folder in which collect has landed its runs"
    )
    source.add_argument("--landing", help=_LANDING_HELP)
    which = loading.add_mutually_exclusive_group()
    which.add_argument(
        "--runs", type=int, nargs="+", help="only these runs of --snapshots"
    )
    which.add_argument(
        "--new", action="store_true", help="skip what an earlier --new has handled"
    )
    which.add_argument("--notices", help="a Parquet table of arrival notices")
    add(_merge, tables).add_argument(
        "--staged", required=True, help="a Parquet table of readings"
    )
    archiving = add(_archive)
    archiving.add_argument(
        "--staged", required=True, help="a Parquet table of readings"
    )
    archiving.add_argument("--archive", required=True, help="the archive's folder")
    archiving.add_argument(
        "--files", type=int, help="per snapshot; by default as its size needs"
    )
    add(_replay, tables).add_argument(
        "--archive", required=True, help="the archive's folder"
    )
    analysing = add(_analyse, tables, dated).add_mutually_exclusive_group()
    analysing.add_argument("--registry", help=_REGISTRY_HELP)
    analysing.add_argument(
        "--dam", help="analyse this dam alone, also for the overall row"
    )
    verifying = add(_verify, tables)
    verifying.add_argument("--dam", required=True, help="a dam that must be analysed")
    verifying.add_argument(
        "--rows", type=int, help="also show this many of the newest rows"
    )
    add(_inspect).add_argument("landing", help="the landing area's folder")
    add(_stream, streamed, tables).add_argument("job", choices=_STREAMING_JOBS)
    following = add(_follow, streamed, tables)
    following.add_argument("--landing", required=True, help=_LANDING_HELP)
    following.add_argument(
        "--as-of", type=dt.date.fromisoformat, help="else each batch's day"
    )
    add(_route, streamed).add_argument("--output", required=True)
    exporting = add(_export)
    exporting.add_argument("--registry", required=True, help=_REGISTRY_HELP)
    exporting.add_argument("--output", required=True)
    add(_compact).add_argument("folder", help="the warehouse")
    querying = add(_query)
    querying.add_argument(
        "query", choices=QUERIES, metavar="query", help=", ".join(QUERIES)
    )
    querying.add_argument("dataset")
    querying.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser
