"""Streams over several batches, in scrambled order, with restarts and repeated batches."""

import random
from pathlib import Path

import pytest

from tailrace import schemas
from tailrace.plans import streams_sql
from tailrace.plans.trial import read_and_union_tables, create_sandbox_landing_area
from tailrace.series import AVERAGES
from tailrace.sources.dataset import stream_table
from tailrace.sources.parquet import ParquetWarehouse
from tailrace.streaming import files, monitoring, readings
from tailrace.streaming.runner import StreamRun
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    INPUT_TABLES,
    NOON,
    TODAY,
    append_parquet_file,
    assert_same_rows,
    days_ago,
    connect_duckdb,
    frame,
    minutes_after_noon,
    reading,
    response,
    rows_of,
)


def start_following(notices, tables, run):
    landing = create_sandbox_landing_area(
        tables.spark, str(Path(tables.folder).with_name("data"))
    )
    return files.start_notification_load(notices, landing, tables, run, TODAY)


# Per job: the streamed tables, how it starts, and how its stored result is read.
JOBS = {
    "STREAM_LOAD": (
        [schemas.LANDING_OBJECTS],
        files.start_load,
        lambda tables: read_and_union_tables(tables.latest, tables.history),
    ),
    "STREAM_LOAD_ON_ARRIVAL": (
        [schemas.FILE_EVENTS],
        start_following,
        lambda tables: read_and_union_tables(*map(tables.table, schemas.OUTPUT_TABLES)),
    ),
    "STREAM_LATE_CORRECTIONS": (
        [schemas.STAGED_READINGS],
        readings.start_corrections,
        lambda tables: tables.table(readings.CURRENT_READINGS).read(),
    ),
    "STREAM_REFRESH_ANALYSIS": (
        [schemas.STAGED_READINGS],
        lambda *arguments: readings.start_analysis_refresh(*arguments, as_of=TODAY),
        lambda tables: readings.read_published_analyses(tables, TODAY).by_scope(),
    ),
    "STREAM_NEWEST_READING": (
        [schemas.STAGED_READINGS],
        readings.start_newest_readings,
        lambda tables: tables.table(readings.LATEST_READINGS).read(),
    ),
    "STREAM_LOW_STORAGE_ALERTS": (
        [schemas.STAGED_READINGS],
        readings.start_alerts,
        readings.standing_alerts,
    ),
    "STREAM_REPLY_HEALTH": (
        [schemas.API_REPLIES],
        monitoring.start_reply_health,
        lambda tables: tables.table(monitoring.REPLY_HEALTH).read(),
    ),
    "STREAM_ARRIVAL_MATCHING": (
        [schemas.LANDING_OBJECTS, schemas.FILE_EVENTS],
        monitoring.start_arrival_matching,
        lambda tables: tables.table(monitoring.ARRIVAL_STATUS).read().drop("bucket"),
    ),
    "STREAM_ROUTE_EVENTS": (
        [schemas.BUS_EVENTS],
        lambda events, tables, run: monitoring.start_routing(
            events, tables.folder, run
        ),
        lambda tables: monitoring.routed_events(tables.spark, tables.folder),
    ),
}


def remove_last_commit(checkpoint):
    """Leave the saved progress as a crash would that came after a batch's writes."""
    last = max(
        int(path.name)
        for path in (checkpoint / "commits").iterdir()
        if path.name.isdigit()
    )
    for name in (str(last), f".{last}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS)
def test_the_stored_result_is_right_after_every_restart(spark, tmp_path, job):
    streamed, start, stored_result = JOBS[job]
    tables = generate_edge_case_tables(seed=3)
    data_dir = tmp_path / "data"
    for spec in INPUT_TABLES:
        random.Random(0).shuffle(tables[spec.name])
        if spec not in streamed:
            append_parquet_file(data_dir, spec, tables[spec.name])
    warehouse = ParquetWarehouse(spark, str(tmp_path / "tables"), str(data_dir))

    for thirds in ([0], [1, 2]):
        for spec in streamed:
            for third in thirds:
                append_parquet_file(data_dir, spec, tables[spec.name][third::3])
        sources = [
            stream_table(spark, str(data_dir), spec, files_per_batch=1)
            for spec in streamed
        ]
        query = start(*sources, warehouse, StreamRun(str(tmp_path / "progress")))
        query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == sorted(
            {0, *thirds}
        )
        with connect_duckdb(data_dir) as connection:
            expected = connection.sql(getattr(streams_sql, job)).fetchall()
        assert expected
        assert_same_rows(rows_of(stored_result(warehouse)), expected)
        remove_last_commit(tmp_path / "progress")


def make_staged_readings_df(spark, snapshot_id, dam_id, fills_by_age):
    rows = [
        (
            100 * snapshot_id + age,
            snapshot_id,
            NOON,
            dam_id,
            "",
            days_ago(age).isoformat(),
            n,
            n,
        )
        for age, n in fills_by_age.items()
    ]
    return frame(spark, schemas.STAGED_READINGS, rows)


def test_an_alert_is_raised_withdrawn_and_raised_again(spark, warehouse):
    def alerts_after(snapshot_id, fills_by_age):
        readings.update_alerts(
            make_staged_readings_df(spark, snapshot_id, "d", fills_by_age), warehouse
        )
        return rows_of(
            warehouse.table(readings.LOW_STORAGE_ALERTS).read(), "date", "withdrawn"
        )

    assert alerts_after(2, {2: 30, 1: 29, 0: 28}) == [(days_ago(1), False)]
    assert alerts_after(3, {1: None}) == [(days_ago(1), True), (TODAY, False)]
    assert alerts_after(1, {1: 5}) == [(days_ago(1), True), (TODAY, False)]
    assert alerts_after(4, {1: 5}) == [(days_ago(1), False), (TODAY, True)]


def test_a_new_day_publishes_the_untouched_dams_too(spark, warehouse):
    readings.refresh_analyses(
        make_staged_readings_df(spark, 1, "a", {366: 10, 5: 20}), warehouse, days_ago(1)
    )
    readings.refresh_analyses(
        make_staged_readings_df(spark, 2, "b", {0: 40}), warehouse, TODAY
    )
    assert rows_of(
        warehouse.dam_analysis.read(), "dam_id", "analysis_date", AVERAGES[0]
    ) == [
        ("a", days_ago(1), 15),
        ("a", TODAY, 20),
        ("b", TODAY, 40),
    ]
    assert rows_of(warehouse.overall_analysis.read(), AVERAGES[0]) == [(15,), (30,)]


def test_an_undisturbed_stream_totals_only_the_touched_dams(spark, warehouse):
    for number, dam_id in enumerate("ab"):
        readings.refresh_analyses(
            make_staged_readings_df(spark, number, dam_id, {0: 10}), warehouse, TODAY
        )
    totals = warehouse.table(readings.DAM_TOTALS).read()
    assert rows_of(totals, "dam_id", "history_version") == [("a", 1), ("b", 2)]


def test_a_lateness_limit_bounds_the_state(spark, tmp_path, warehouse):
    for minute in (0, 600, 1200):
        append_parquet_file(
            tmp_path,
            schemas.API_REPLIES,
            [(minute, "d", 1, minutes_after_noon(minute), 200)],
        )
    replies = stream_table(spark, str(tmp_path), schemas.API_REPLIES, files_per_batch=1)
    run = StreamRun(str(tmp_path / "progress"))
    query = monitoring.start_reply_health(replies, warehouse, run, lateness="1 hour")
    query.awaitTermination()
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1, 1]
    assert (
        rows_of(warehouse.table(monitoring.REPLY_HEALTH).read(), "n_ok") == [(1,)] * 3
    )


def test_running_streams_can_share_a_warehouse(spark, tmp_path, warehouse):
    def deliver(number, fill):
        row = (
            number,
            number,
            NOON,
            "d",
            "D",
            days_ago(9 - number).isoformat(),
            fill,
            fill,
        )
        append_parquet_file(tmp_path, schemas.STAGED_READINGS, [row])

    deliver(1, 40)
    staged = stream_table(spark, str(tmp_path), schemas.STAGED_READINGS)
    starts = (
        readings.start_corrections,
        readings.start_alerts,
        readings.start_analysis_refresh,
    )
    queries = [
        start(staged, warehouse, StreamRun(str(tmp_path / start.__name__), "1 second"))
        for start in starts
    ]
    try:
        for number, fill in ((2, 50), (3, 15)):
            deliver(number, fill)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert warehouse.table(readings.CURRENT_READINGS).read().count() == 3
    assert rows_of(readings.standing_alerts(warehouse), "percentage_full") == [(15,)]
    assert rows_of(warehouse.history.read(), "percentage_full") == [(15,), (40,), (50,)]
