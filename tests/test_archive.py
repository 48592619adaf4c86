"""Tests for lossless round trips through JSON exports and archives."""

import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tailrace.frames import create_literal_df
from tailrace.jobs import archive
from tailrace.operators.serialise import serialise_response_lines
from tailrace.schemas import HISTORY, LATEST, STAGED_READINGS
from tailrace.sources.snapshots import ArchivedSnapshots
from tests.support import NOON, TODAY, frame, get_query_plan, rows_of, collect_volumes

TODAY_ISO = TODAY.isoformat()


def read_archived_responses(spark, archive_dir, snapshot_id):
    path = ArchivedSnapshots(spark, str(archive_dir)).paths()[snapshot_id]
    parts = Path(path.removeprefix("file:")).glob("*/part-*")
    return [
        response
        for part in parts
        for response in json.loads(part.read_bytes(), parse_float=Decimal)
    ]


@pytest.fixture
def narrow_shuffles(spark):
    """Use two shuffle partitions and stop AQE from coalescing the small test partitions."""
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def test_export_supports_arbitrary_schemas(spark, tmp_path):
    rows = [("007", Decimal("1.250"), TODAY, 'a\n"é"'), (None, None, None, None)]
    schema = "id string, `max.depth` decimal(9,3), built date, value string"
    df = create_literal_df(spark, rows, schema)
    exported = archive.export_documents(df, str(tmp_path / "out"))
    assert rows_of(exported.drop("document")) == rows[::-1]
    assert [json.loads(text) for _, text in rows_of(exported, "id", "document")] == [
        {"id": None, "max.depth": None, "built": None, "value": None},
        {"id": "007", "max.depth": 1.25, "built": "2024-11-15", "value": 'a\n"é"'},
    ]


def test_archived_responses_preserve_decimal_precision(spark, tmp_path):
    max_volume = Decimal("99999999999999.9999")
    rows = [
        (10**12, 1, NOON, "d", None, "soon", max_volume),
        (-3, 1, NOON, "d", None, None, None, 0),
    ]
    archive.archive_staged_readings(frame(spark, STAGED_READINGS, rows), str(tmp_path))
    null_flows = {"storage_inflow": None, "storage_release": None}
    resources = [
        {"date": None, "storage_volume": None, "percentage_full": 0, **null_flows},
        {
            "date": "soon",
            "storage_volume": max_volume,
            "percentage_full": None,
            **null_flows,
        },
    ]
    (response,) = read_archived_responses(spark, tmp_path, 1)
    assert response["dams"] == [
        {"dam_id": "d", "dam_name": None, "resources": resources}
    ]


def test_skewed_dam_round_trips_as_single_response(spark, tmp_path):
    small_df = frame(
        spark,
        STAGED_READINGS,
        [(-n, 1, NOON, "calm", "}", TODAY_ISO, n) for n in (1, 2)],
    )
    reading_ids = F.explode(F.sequence(F.lit(249_999), F.lit(0)))
    skewed_df = frame(spark, STAGED_READINGS, [(0, 1, NOON, "hot")]).withColumn(
        "reading_id", reading_ids
    )
    skewed_df = skewed_df.withColumn("storage_volume", F.col("reading_id"))
    staged = STAGED_READINGS.conform(skewed_df.union(small_df))
    archive.archive_staged_readings(staged, str(tmp_path), n_files=1)

    first, second = read_archived_responses(spark, tmp_path, 1)
    assert list(first) == list(second) == ["dams"]
    assert [len(response["dams"][0]["resources"]) for response in (first, second)] == [
        2,
        250_000,
    ]
    archived = ArchivedSnapshots(spark, str(tmp_path)).read()
    n_matching_positions = F.count_if(F.col("resource_pos") == F.col("storage_volume"))
    n_positions = F.count_distinct("resource_pos")
    counts = archived.groupBy("dam_id").agg(
        n_positions, F.count("*"), n_matching_positions
    )
    assert rows_of(counts) == [("calm", 2, 2, 1), ("hot", *[250_000] * 3)]
    plan = get_query_plan(serialise_response_lines(staged, 2))
    assert (plan.count(") Exchange"), plan.count(") Sort"), "collect" in plan) == (
        1,
        1,
        False,
    )


def test_rewrite_atomically_replaces_only_target_snapshot(spark, tmp_path):
    def make_staged_df(*snapshots_and_volumes):
        rows = [
            (n, snapshot_id, NOON, "d", "D", TODAY_ISO, n)
            for snapshot_id, n in snapshots_and_volumes
        ]
        return frame(spark, STAGED_READINGS, rows)

    archive.archive_staged_readings(
        make_staged_df((1, 10), (2, 20), (2, 21)), str(tmp_path)
    )
    failing_df = make_staged_df((1, 0), (3, 1)).withColumn(
        "date", F.raise_error(F.lit("lost")).cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        archive.archive_staged_readings(failing_df, str(tmp_path))
    archive.archive_staged_readings(make_staged_df((2, 22)), str(tmp_path))
    archived = ArchivedSnapshots(spark, str(tmp_path)).read()
    assert rows_of(archived, "snapshot_id", "storage_volume") == [(1, 10), (2, 22)]


def test_replay_orders_by_snapshot_then_name_then_position(spark, tmp_path, warehouse):
    def archive_and_replay(rows):
        archive.archive_staged_readings(
            frame(spark, STAGED_READINGS, rows), str(tmp_path / "archive")
        )
        archive.replay_archive(str(tmp_path / "archive"), warehouse)
        return collect_volumes(warehouse.latest.read())

    warehouse.latest.replace(frame(spark, LATEST, [("kept", "Kept", TODAY, 0)]))
    assert archive_and_replay([]) == [("kept", TODAY, 0)]
    rows = [(n, 1, NOON, "a", "A", TODAY_ISO, n) for n in range(25)] + [
        (29, 1, NOON, "a", None, TODAY_ISO, 29)
    ]
    rows += [
        (30, 2, NOON, "b", None, TODAY_ISO, 30),
        (31, 2, NOON, None, "B", TODAY_ISO, 31),
    ]
    assert archive_and_replay(rows) == [("b", TODAY, 30)]
    assert archive_and_replay([(32, 3, NOON, "a", "A", "no day", 32)]) == []
    assert collect_volumes(warehouse.history.read()) == [
        ("a", TODAY, 24),
        ("b", TODAY, 30),
    ]
    quarantined = warehouse.table(archive.UNREPLAYED_READINGS).read()
    assert rows_of(quarantined, "storage_volume", "reason") == [
        (31, "no_dam_id"),
        (32, "no_day"),
    ]


def test_large_replay_merges_into_bounded_buckets(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr("tailrace.sources.parquet._BUCKET_ROWS", 100)
    reading_ids = range(400 * spark.sparkContext.defaultParallelism)
    rows = [(n, n % 2, NOON, str(n), None, TODAY_ISO, n) for n in reading_ids]
    warehouse.history.replace(
        frame(spark, HISTORY, [("0", TODAY, -1), ("kept", TODAY, -1)])
    )
    archive.archive_staged_readings(
        frame(spark, STAGED_READINGS, rows), str(tmp_path / "archive")
    )
    archive.replay_archive(str(tmp_path / "archive"), warehouse)
    history = warehouse.history.read()
    assert collect_volumes(history) == sorted(
        [("kept", TODAY, -1), *((str(n), TODAY, n) for n in reading_ids)]
    )
    (max_rows_per_file,) = max(
        rows_of(history.groupBy(F.input_file_name()).count(), "count")
    )
    assert max_rows_per_file < 200


def test_large_snapshot_sorts_in_parallel_and_small_snapshot_writes_one_file(
    spark, tmp_path, monkeypatch, narrow_shuffles
):
    monkeypatch.setattr("tailrace.sources.snapshots._FILE_READINGS", 50)
    monkeypatch.setattr("tailrace.frames._PARTITION_ROWS", 200)
    rows = [
        (n, 1 if n < 4000 else 2, NOON, str(n // 2), None, TODAY_ISO, n)
        for n in range(4040)
    ]
    archive.archive_staged_readings(frame(spark, STAGED_READINGS, rows), str(tmp_path))

    rows_per_task = Counter()
    for part in tmp_path.rglob("part-*"):
        rows_per_task[part.name.split("-")[1]] += len(part.read_bytes().splitlines())
    assert rows_per_task.total() == 4040
    assert max(rows_per_task.values()) < 800
    assert [
        len(list(tmp_path.glob(f"*/snapshot_id={n}/*/part-*"))) for n in (1, 2)
    ] == [80, 1]
    responses = read_archived_responses(spark, tmp_path, 1)
    assert [len(response["dams"][0]["resources"]) for response in responses] == [
        2
    ] * 2000
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
