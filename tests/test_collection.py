"""Tests for collection, using HTTP mocked within each Spark task and recorded responses."""

import io
import json
import time
import urllib.request
from dataclasses import replace
from email.message import Message
from functools import partial
from urllib.parse import unquote
from urllib.response import addinfourl

import pytest

from tailrace.jobs import collect
from tailrace.jobs.chain import run_pipeline
from tailrace.operators.collection import RetryPolicy
from tailrace.schemas import API_REPLIES, COLLECTION_RUNS, REGISTRY
from tailrace.sources.service import Credentials, HttpTransport, RecordedTransport
from tailrace.sources.snapshots import CollectedSnapshots
from tests.support import NOON, TODAY, frame, reading, response, rows_of

# Dummy credentials for testing.
CREDENTIALS = Credentials(api_key="made-up-key", access_token="made-up-token")

BODY = json.dumps(response("d", reading("2024-11-15")), indent=1)
# Responses for each dam, in attempt order. A status of None simulates a connection failure.
MOCK_RESPONSES = {
    "at once": [(200, BODY)],
    "third/time?é": [(204, ""), (408, ""), (200, BODY)],
    "throttled": [(408, "")] * 3,
    "unknown": [(422, "")],
    "broken": [(500, "")],
    "unreachable": [(None, None), (200, BODY)],
    "cut off": [(200, BODY[:20])] * 3,
    "hollow": [(200, "{}")],
    "": [(200, '{"dams": []}')],
}
EXPECTED_OUTCOMES = [
    ("", 1, 200, "ok", True),
    ("at once", 1, 200, "ok", True),
    ("broken", 1, 500, "http_error", False),
    ("cut off", 3, 200, "exhausted", False),
    ("hollow", 1, 200, "ok", False),
    ("third/time?é", 3, 200, "ok", True),
    ("throttled", 3, 408, "exhausted", False),
    ("unknown", 1, 422, "rejected", False),
    ("unreachable", 2, 200, "ok", True),
]
NO_DELAY = RetryPolicy(delay_seconds=0)


def make_mock_service(log_dir):
    """Build a transport that serves MOCK_RESPONSES offline, logging requests to a file per dam."""
    mock_responses = MOCK_RESPONSES
    expected_headers = CREDENTIALS.headers()

    class MockHttpsHandler(urllib.request.HTTPSHandler):
        def https_open(self, request):
            encoded_dam_id = request.selector.split("/")[2]
            with open(f"{log_dir}/dam-{encoded_dam_id}", "a") as request_log:
                status, body = mock_responses[unquote(encoded_dam_id)][
                    request_log.tell()
                ]
                request_log.write(".")
            if status is None:
                raise ConnectionResetError
            if any(
                request.get_header(k.capitalize()) != v
                for k, v in expected_headers.items()
            ):
                status = 401
            reply = addinfourl(
                io.BytesIO(body.encode()), Message(), request.full_url, status
            )
            reply.msg = ""
            return reply

    log_dir.mkdir()
    opener_factory = partial(urllib.request.build_opener, MockHttpsHandler)
    return HttpTransport(
        "https://host.invalid/dams/{dam_id}/latest", CREDENTIALS, 3, 5, opener_factory
    )


def count_requests(log_dir):
    return sum(path.stat().st_size for path in log_dir.iterdir())


def make_recorded_transport(spark, replies_by_run):
    rows = [
        (run_id, dam_id, attempt, NOON, *reply)
        for run_id, replies_by_dam in replies_by_run.items()
        for dam_id, replies in replies_by_dam.items()
        for attempt, reply in enumerate(replies, start=1)
    ]
    return RecordedTransport(frame(spark, API_REPLIES, rows))


@pytest.fixture
def registry(spark):
    return frame(
        spark, REGISTRY, [(dam_id,) for dam_id in [*MOCK_RESPONSES, None, "at once"]]
    )


def test_http_retries_in_rounds_without_duplicate_requests(
    registry, tmp_path, monkeypatch
):
    delays = []
    monkeypatch.setattr("tailrace.sources.service.sleep", delays.append)
    outcomes = collect.fetch_dams(
        registry, make_mock_service(tmp_path / "journal"), [1]
    )
    for _ in range(2):
        assert rows_of(outcomes.drop("run_id", "body")) == EXPECTED_OUTCOMES
    assert count_requests(tmp_path / "journal") == sum(
        map(len, MOCK_RESPONSES.values())
    )
    assert delays == [5, 5]


def test_recorded_transport_returns_same_outcomes_without_sleeping(
    spark, registry, monkeypatch
):
    padded_replies = {
        dam_id: [*replies, (200, BODY)] for dam_id, replies in MOCK_RESPONSES.items()
    }
    monkeypatch.setattr(
        "tailrace.sources.service.sleep", lambda _: pytest.fail("it waited")
    )
    outcomes = collect.fetch_dams(
        registry, make_recorded_transport(spark, {1: padded_replies}), [1]
    )
    assert rows_of(outcomes.drop("run_id", "body")) == EXPECTED_OUTCOMES


def test_live_replies_can_be_recorded_and_replayed(spark, registry, tmp_path):
    transport = replace(
        make_mock_service(tmp_path / "journal"), record_to=str(tmp_path / "replies")
    )
    outcomes = collect.fetch_dams(registry, transport, [1], NO_DELAY)
    recorded = spark.read.parquet(str(tmp_path / "replies"))
    assert recorded.dtypes == list(API_REPLIES.columns.items())
    assert all(
        abs(ts.timestamp() - time.time()) < 600
        for (ts,) in rows_of(recorded, "replied_at")
    )
    assert rows_of(
        collect.fetch_dams(registry, RecordedTransport(recorded), [1])
    ) == rows_of(outcomes)


def test_rerun_does_not_duplicate_requests_or_recorded_replies(
    spark, registry, tmp_path
):
    transport = replace(
        make_mock_service(tmp_path / "journal"), record_to=str(tmp_path / "replies")
    )
    collect.fetch_dams(registry, transport, [1], RetryPolicy(max_attempts=1))
    assert (
        rows_of(
            collect.fetch_dams(registry, transport, [1], NO_DELAY).drop(
                "run_id", "body"
            )
        )
        == EXPECTED_OUTCOMES
    )
    n_recorded = spark.read.parquet(str(tmp_path / "replies")).count()
    assert (
        n_recorded
        == count_requests(tmp_path / "journal")
        == sum(map(len, MOCK_RESPONSES.values()))
    )


def test_reply_with_very_long_string_is_not_retried(spark):
    body = json.dumps({"dams": [], "note": "x" * 21_000_000})
    transport = make_recorded_transport(spark, {1: {"d": [(200, body)]}})
    outcomes = collect.fetch_dams(frame(spark, REGISTRY, [("d",)]), transport, [1])
    assert rows_of(outcomes, "attempts", "outcome") == [(1, "ok")]


def test_pipeline_scans_replies_once_and_logs_registry_row_counts(
    spark, registry, warehouse, tmp_path, caplog
):
    n_read = spark.sparkContext.accumulator(0)
    replies = make_recorded_transport(spark, {7: MOCK_RESPONSES}).replies

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    transport = RecordedTransport(replies.mapInArrow(count_rows, replies.schema))
    run_pipeline(registry, transport, str(tmp_path / "runs"), warehouse, [7], TODAY)
    assert n_read.value == replies.count()
    assert caplog.messages == ["run 7: 5 of 11 registry rows succeeded"]


def test_retry_policy_is_configurable(spark, registry):
    transport = make_recorded_transport(
        spark, {1: {**MOCK_RESPONSES, "broken": [(500, ""), (200, BODY)]}}
    )
    outcomes = collect.fetch_dams(
        registry, transport, [1], RetryPolicy(2, 0, (204, 408, 500))
    )
    actual = {
        row[0]: row[1:] for row in rows_of(outcomes, "dam_id", "attempts", "outcome")
    }
    assert (actual["broken"], actual["third/time?é"]) == ((2, "ok"), (2, "exhausted"))


def test_credentials_do_not_leak_in_repr_or_errors(tmp_path):
    assert "made-up" not in repr(make_mock_service(tmp_path / "journal"))
    with pytest.raises(ValueError) as exc_info:
        Credentials("made-up\n", "made-up")
    assert "made-up" not in str(exc_info.value)


def test_landed_run_is_not_refetched(registry, tmp_path, caplog):
    transport = make_mock_service(tmp_path / "journal")
    for _ in range(2):
        landed = collect.collect(
            registry, transport, str(tmp_path / "runs"), [7], NO_DELAY
        )
        assert rows_of(landed) == [
            (7, "", 1, '{"dams": []}'),
            (7, "at once", 1, BODY),
            (7, "at once", 1, BODY),
            (7, "third/time?é", 3, BODY),
            (7, "unreachable", 2, BODY),
        ]
    assert count_requests(tmp_path / "journal") == sum(
        map(len, MOCK_RESPONSES.values())
    )
    assert caplog.messages == ["run 7: 5 of 11 registry rows succeeded"] * 2


def test_run_with_no_successes_writes_empty_snapshot(spark, registry, tmp_path):
    assert collect.collect(
        registry, make_recorded_transport(spark, {}), str(tmp_path), [3]
    ).isEmpty()
    assert list(CollectedSnapshots(spark, str(tmp_path)).paths()) == [3]
