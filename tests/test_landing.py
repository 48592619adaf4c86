"""Tests for the filesystem-backed landing area and the jobs that load from it."""

import json
import os
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pytest

from tailrace.jobs import archive, load
from tailrace.operators.files import classify_files
from tailrace.schemas import FILE_EVENTS, HISTORY, LANDING_OBJECTS, LATEST
from tailrace.series import AVERAGES
from tailrace.sources import file_tasks
from tailrace.sources.dataset import stream_table
from tailrace.sources.landing import LandingArea, RestoredLandingArea, pieces_of
from tailrace.sources.parquet import ParquetWarehouse
from tailrace.streaming.files import start_notification_load
from tailrace.streaming.runner import StreamRun
from tests.awkward_data import EDGE_CASE_OBJECT_KEYS, generate_edge_case_tables
from tests.sql_check import compare
from tests.support import (
    NOON,
    TODAY,
    append_parquet_file,
    canonical_json,
    days_ago,
    frame,
    minutes_after_noon,
    reading,
    record,
    response,
    rows_of,
    make_snapshot_json,
    collect_volumes,
    write_dataset,
)

TODAY_ISO = TODAY.isoformat()


@pytest.fixture
def land(spark, tmp_path):
    """Return a factory that writes landing files with modification times one minute apart."""

    def write_files(contents):
        for minute, (key, content) in enumerate(contents.items()):
            path = tmp_path / "å b%20" / "landing" / key
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
            os.utime(path, (minutes_after_noon(minute).timestamp(),) * 2)
        return LandingArea(spark, str(tmp_path / "å b%20" / "landing"))

    return write_files


@pytest.fixture
def stocked(spark, warehouse):
    warehouse.history.replace(
        frame(spark, HISTORY, [("a", TODAY, 5), ("a", days_ago(1), 6)])
    )
    warehouse.latest.replace(frame(spark, LATEST, [("earlier", "Earlier", TODAY, 7)]))
    return warehouse


def test_lists_and_reads_hidden_empty_and_undecodable_files(land):
    landing = land({"_retry.json": "é", "a b/.x": "", "_hidden/år/z.gz": b"\xff\xfe"})
    assert rows_of(archive.list_landing_files(landing)) == [
        ("_hidden/år/z.gz", "_hidden/år", "z.gz", 2),
        ("_retry.json", "", "_retry.json", 2),
        ("a b/.x", "a b", ".x", 0),
    ]
    assert rows_of(landing.read_pieces().drop("first_seq", "part")) == [
        ("_hidden/år/z.gz", "landing", minutes_after_noon(2), None),
        ("_retry.json", "landing", minutes_after_noon(0), "é"),
        ("a b/.x", "landing", minutes_after_noon(1), ""),
    ]


def test_distributed_listing_returns_all_nested_files(land):
    keys = [
        f"{a}/{b}/{c}.json" for a in range(3) for b in range(3) for c in range(2)
    ] + ["top.txt"]
    files_df = land(dict.fromkeys(keys, "x")).list_files(budget=2)
    assert rows_of(files_df, "object_key") == sorted((key,) for key in keys)


def test_flat_directory_listing_is_distributed_in_bounded_batches(land, tmp_path):
    landing = land({f"{n}.json": "x" for n in range(25)})
    uri = (tmp_path / "å b%20" / "landing").as_uri()
    batches = list(file_tasks.walk(uri, 10, [pa.record_batch({"path": [""]})]))
    assert [batch["unvisited"].to_pylist() for batch in batches] == [
        [False] * 10,
        [True] * 10,
        [True] * 5,
    ]
    assert rows_of(landing.list_files(budget=10), "n_bytes") == [(1,)] * 25


def test_restore_writes_only_inside_target_directory(spark, tmp_path):
    objects = [
        (key, "bucket", minutes_after_noon(n), key)
        for n, key in enumerate(EDGE_CASE_OBJECT_KEYS)
    ]
    landing = RestoredLandingArea(
        frame(spark, LANDING_OBJECTS, objects), str(tmp_path / "area")
    )
    assert rows_of(landing.read_pieces().drop("first_seq", "part")) == sorted(objects)
    assert sum(path.is_file() for path in (tmp_path / "area/files").rglob("*")) == len(
        objects
    )
    assert (tmp_path / "area/files/_a/.b").read_text() == "_a/.b"


def test_files_load_in_arrival_order(land, stocked):
    landing = land(
        {
            "z.json": make_snapshot_json(
                response("a", reading(TODAY_ISO, 1)),
                response("b", reading(TODAY_ISO, "2.5")),
            ),
            "a.json": make_snapshot_json(
                response(
                    "a", reading(TODAY_ISO, 3), reading(f"{TODAY_ISO}T10:00Z", None)
                )
            ),
            "bad.json": make_snapshot_json(
                response("c", reading(TODAY_ISO, 4)), response("c", {"date": TODAY_ISO})
            ),
            "none.json": "[]",
        }
    )
    for _ in range(2):
        load.load_files(landing, stocked)
        assert collect_volumes(stocked.latest.read()) == [
            ("a", TODAY, None),
            ("a", TODAY, 3),
        ]
        assert collect_volumes(stocked.history.read()) == [
            ("a", days_ago(1), 6),
            ("a", TODAY, None),
            ("b", TODAY, Decimal("2.5")),
        ]
        assert rows_of(
            stocked.table(load.FILE_VERDICTS).read(), "object_key", "verdict"
        ) == [
            ("a.json", "accepted"),
            ("bad.json", "malformed"),
            ("none.json", "empty"),
            ("z.json", "accepted"),
        ]


@pytest.mark.parametrize(
    ("content", "n_latest"), [("[]", 1), ("[null]", 1), ('[{"dams": []}]', 0)]
)
def test_only_accepted_files_can_truncate_latest_table(
    land, stocked, content, n_latest
):
    load.load_files(land({"only.json": content}), stocked)
    assert (stocked.latest.read().count(), stocked.history.read().count()) == (
        n_latest,
        2,
    )


def test_notifications_determine_file_selection_and_load_order(spark, land, stocked):
    landing = land(
        {
            "one.json": make_snapshot_json(response("a", reading(TODAY_ISO, 1))),
            "two.json": make_snapshot_json(
                response("a", reading(TODAY_ISO, 2)),
                response("b", reading(TODAY_ISO, 2)),
            ),
            "skipped.json": make_snapshot_json(response("c", reading(TODAY_ISO))),
            "unnamed.json": make_snapshot_json(response("d", reading(TODAY_ISO))),
        }
    )
    events = [
        (9, NOON, [record("one.json"), record("two.json")]),
        (
            1,
            minutes_after_noon(1),
            [record("one.json"), record("two.json", "other"), record("skipped.json")],
        ),
    ]
    outcomes_df = load.load_notified_files(
        frame(spark, FILE_EVENTS, events * 2), landing, stocked
    )
    assert rows_of(outcomes_df, "event_id", "record_pos", "outcome", "n_readings") == [
        (1, 0, "loaded", 1),
        (1, 1, "missing", 0),
        (1, 2, "skipped", 0),
        (9, 0, "loaded", 1),
        (9, 1, "loaded", 2),
    ]
    assert collect_volumes(stocked.latest.read()) == [("a", TODAY, 1)]
    assert collect_volumes(stocked.history.read(since=TODAY)) == [
        ("a", TODAY, 1),
        ("b", TODAY, 2),
    ]
    finished_loads_df = stocked.table(load.FINISHED_LOADS).read()
    assert rows_of(finished_loads_df, "event_id", "record_pos") == [
        (1, 0),
        (9, 0),
        (9, 1),
    ]


def test_compaction_records_non_array_files(land, warehouse):
    landing = land(
        {"two.json": "[1,\n2]", "empty.json": "[]", "bare.json": "{}", "blank.json": ""}
    )
    assert rows_of(archive.compact_landing(landing, warehouse), "seq", "response") == [
        (0, "1"),
        (1, "2"),
    ]
    non_array_df = warehouse.table(archive.NON_ARRAY_FILES).read()
    assert rows_of(non_array_df, "object_key") == [("bare.json",), ("blank.json",)]


def test_find_files_rejects_path_traversal_and_invalid_keys(spark, land):
    landing = land({"in/a.json": "[]", "../secret.json": "[]"})
    keys = [
        "in/a.json",
        "../secret.json",
        "in/../in/a.json",
        "/in/a.json",
        "in",
        "n" * 400,
        "\0",
    ]
    keys += ["in/a.json/b", None]
    keys_df = frame(spark, LANDING_OBJECTS, [(key, "landing") for key in keys])
    assert rows_of(landing.find_files(keys_df), "object_key") == [("in/a.json",)]


def test_notification_stream_recovers_from_crash_between_load_and_publish(
    spark, tmp_path, land, stocked, monkeypatch
):
    landing = land(
        {
            f"_{n}.json": make_snapshot_json(response("a", reading(TODAY_ISO, n)))
            for n in (2, 1)
        }
    )

    def run_stream(*events):
        for event_id, key in events:
            append_parquet_file(
                tmp_path, FILE_EVENTS, [(event_id, NOON, [record(key)])]
            )
        stream_df = stream_table(spark, str(tmp_path), FILE_EVENTS, files_per_batch=1)
        config = StreamRun(str(tmp_path / "progress"))
        start_notification_load(
            stream_df, landing, stocked, config, TODAY
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr("tailrace.streaming.files.analyse_all", lambda *_: 1 / 0)
        run_stream((1, "lost.json"), (9, "_2.json"))
    assert rows_of(stocked.overall_analysis.read()) == []
    run_stream((8, "_1.json"))

    assert collect_volumes(stocked.latest.read()) == [("a", TODAY, 2)]
    assert collect_volumes(stocked.history.read()) == [
        ("a", days_ago(1), 6),
        ("a", TODAY, 2),
    ]
    for table in (stocked.dam_analysis, stocked.overall_analysis):
        assert rows_of(table.read(), "analysis_date", AVERAGES[0]) == [(TODAY, 4)]
    assert rows_of(stocked.table(load.UNLOADED_RECORDS).read(), "outcome") == [
        ("missing",)
    ]


@pytest.mark.parametrize("piece_bytes", [1, 7, 64])
def test_arrays_are_split_only_at_element_boundaries(spark, tmp_path, piece_bytes):
    edge_cases = ["\\", '\\"', '"', "],[", '",{"', "\\" * 9 + '"],', "é𝄞,", ""]
    items = [
        value
        for text in edge_cases
        for value in (text, {text: [text, [1, {}]]}, None, [[2, 3]])
    ]
    contents = {"tight": json.dumps(items, separators=(",", ":"), ensure_ascii=False)}
    contents["loose"] = json.dumps(items, indent=2) + "\n"
    for key, content in contents.items():
        (tmp_path / key).write_text(content)

    chunks_df = LandingArea(spark, str(tmp_path), piece_bytes=piece_bytes).read_pieces()
    chunks = rows_of(chunks_df, "object_key", "first_seq", "content")
    reassembled = {key: [] for key in contents}
    for key, first_seq, content in chunks:
        assert first_seq == len(reassembled[key])
        reassembled[key] += json.loads(content)
    assert reassembled == dict.fromkeys(contents, items)
    assert len(chunks) == 2 * len(items) if piece_bytes == 1 else len(chunks) > 10


def make_split_edge_case_files(before="resources", after="resources"):
    # Deliberately malformed arrays whose individual chunks look valid, and large non-array values.
    edge_cases = ["[{},]", "[,{}]", "[{}, ,{}]", "[{},{}", "[{},{}] [{},{}]"]
    edge_cases += ['{"a": 1, "b": 2}', '"[a,b]"']
    valid_json = make_snapshot_json(*[response("a", reading(TODAY_ISO))] * 4)
    edge_cases += [valid_json[:-9], valid_json[:-1] + ", 7]"]
    # Large responses with trailing ID fields, duplicate array keys, or repeated errors.
    readings_json = json.dumps(
        [reading(f"2024-11-0{n}", n) for n in range(1, 9)], indent=1
    )
    entry = f'{{"{before}": 1, "r\\u0065sources" : {readings_json}, "dam_id": "é", "dam_name": "]"}}'
    entries = [f"{entry}, {{}}, {entry}", f"{entry},, {entry}", f"{entry}, {entry},"]
    entries += [f'7, {{"resources": {readings_json}}}', entry.replace("}\n]", "},]")]
    entries += [
        entry.replace("}\n]", f'}}], "{after}": []'),
        entry.replace("-08", "-80"),
    ]
    edge_cases += [
        f' [{{}}, {{"dams": [{fragment}], "note": [1, 2]}}] ' for fragment in entries
    ]
    edge_cases += [
        f'{{"dams": [{entry}]}}',
        f'[{{"dams": [{entry}',
        f"the text of {readings_json}",
    ]
    rows = generate_edge_case_tables(seed=5)["landing_objects"][:40]
    return rows + [(text, "landing", NOON, text) for text in edge_cases]


@pytest.mark.parametrize("piece_bytes", [2, 300])
def test_chunked_reads_match_whole_file_reads(spark, tmp_path, piece_bytes):
    objects_df = frame(spark, LANDING_OBJECTS, make_split_edge_case_files())

    def run_jobs(name, **options):
        landing = RestoredLandingArea(objects_df, str(tmp_path / name), **options)
        warehouse = ParquetWarehouse(spark, str(tmp_path / name / "tables"))
        verdicts_df = load.load_files(landing, warehouse)
        outputs = [verdicts_df, warehouse.latest.read(), warehouse.history.read()]
        outputs += [classify_files(landing.read_pieces())]
        # Compare canonical JSON: a response read in chunks keeps its source file's whitespace.
        compacted = rows_of(archive.compact_landing(landing, warehouse))
        return [
            *map(rows_of, outputs),
            [(*row, canonical_json(text)) for *row, text in compacted],
        ]

    assert run_jobs("cut", piece_bytes=piece_bytes) == run_jobs("whole")


def test_handles_very_large_files(land, warehouse):
    reading_template = json.dumps(reading(TODAY_ISO, "@", note="x" * 5000))
    readings = ",".join(reading_template.replace('"@"', str(n)) for n in range(28_000))
    large_json = make_snapshot_json(response("a", "@")).replace('"@"', readings)
    assert len(large_json) > 2**27
    landing = land({"huge.json": large_json, "text": "thé " * 2**25})
    assert rows_of(classify_files(landing.read_pieces())) == [
        ("huge.json", "json", "array", len(large_json)),
        ("text", "text", None, 2**27),
    ]
    verdicts_df = load.load_files(landing, warehouse)
    assert rows_of(verdicts_df, "verdict", "n_responses", "n_readings") == [
        ("accepted", 1, 28_000),
        ("unreadable", None, None),
    ]
    assert collect_volumes(warehouse.history.read()) == [("a", TODAY, 27_999)]


@pytest.mark.parametrize(
    "query",
    [
        "snapshot_admission",
        "validate_payload",
        "flatten_payload",
        "payload_field_census",
        "project_latest",
        "stream_load",
    ],
)
def test_queries_match_sql_when_landing_table_is_chunked(
    spark, tmp_path, monkeypatch, query
):
    for module in ("tailrace.plans.trial", "tailrace.streaming.files"):
        monkeypatch.setattr(f"{module}.pieces_of", partial(pieces_of, piece_bytes=200))
    # Avoid duplicate JSON keys: DuckDB keeps the first value, whereas the pipeline keeps the last.
    objects = make_split_edge_case_files(before="one", after="another")
    compare(spark, write_dataset(tmp_path, {"landing_objects": objects}), query)
