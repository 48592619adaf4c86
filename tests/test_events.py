"""Edge-case tests for bus events and file arrival notifications."""

import datetime as dt
import json
import random

import pytest

from tailrace.frames import create_literal_df
from tailrace.operators.arrivals import match_files_to_notifications
from tailrace.operators.events import (
    RoutingRule,
    normalize_envelopes,
    route_events,
    compute_success_latency,
)
from tailrace.schemas import BUS_EVENTS, FILE_EVENTS, LANDING_OBJECTS
from tests.support import NOON, frame, minutes_after_noon, record, rows_of


def make_events_df(spark, envelopes):
    return frame(
        spark, BUS_EVENTS, [(n, NOON, text) for n, text in enumerate(envelopes)]
    )


def test_preserves_long_messages_and_large_numbers(spark):
    message = "x" * 21_000_000
    detail = f'{{"limit":1e400,"message":"{message}"}}'
    actual = normalize_envelopes(
        make_events_df(spark, [f'{{"source": 1e5, "detail": {detail}}}'])
    )
    ((*leading_values, actual_detail, actual_message),) = rows_of(
        actual.drop("detail_type")
    )
    assert (*leading_values, actual_detail == detail, actual_message == message) == (
        0,
        True,
        None,
        True,
        True,
    )


def test_defaults_apply_only_to_missing_fields(spark):
    envelopes = [
        {},
        {"source": None, "detail-type": 7, "detail": {"message": None}},
        {"Source": "x", "detail-type": ' "é" ', "detail": "{}"},
        [{}],
    ]
    assert rows_of(
        normalize_envelopes(make_events_df(spark, map(json.dumps, envelopes)))
    ) == [
        (0, True, "Unknown Source", "Unknown DetailType", "{}", "No details provided."),
        (1, True, None, None, '{"message":null}', None),
        (2, True, "Unknown Source", ' "é" ', None, None),
        (3, False, None, None, None, None),
    ]


def test_routing_rules_are_configurable(spark):
    rules = [
        RoutingRule(
            "failed", {"detail": {"job": {"state": ["FAILED", "1"]}}}, ("page", "log")
        ),
        RoutingRule("any", {"source": ["jobs"]}, ("log",)),
    ]
    envelopes = [
        '{"source": "jobs", "detail": {"job": {"state": "FAILED"}}}',
        '{"source": "jobs", "detail": {"job": {"state": 1}}}',
        '{"source": "Jobs", "detail": {"job": {"state": ["FAILED"]}}}',
        '{"source": "jobs", "source": "other"}',
    ]
    assert rows_of(
        route_events(make_events_df(spark, envelopes), rules).drop("emitted_at")
    ) == [
        (0, "log", "failed"),
        (0, "page", "failed"),
        (1, "log", "any"),
    ]
    with pytest.raises(TypeError, match="list"):
        route_events(
            make_events_df(spark, envelopes),
            [RoutingRule("bare", {"source": "jobs"}, ("log",))],
        )


def test_finds_next_success_across_second_and_day_boundaries(spark):
    rng = random.Random(0)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
    events = [
        (event_id, epoch + dt.timedelta(*rng.choices([-2, -1, 0, 1, 3], k=3)))
        + (rng.random() < 0.7, rng.random() < 0.15)
        for event_id in range(400)
    ]
    successes = sorted(
        (ts, event_id) for event_id, ts, _, is_success in events if is_success
    )
    expected = [
        (
            event_id,
            next(
                (success_id for success_ts, success_id in successes if success_ts > ts),
                None,
            ),
        )
        for event_id, ts, is_trigger, _ in events
        if is_trigger
    ]
    schema = (
        "event_id bigint, emitted_at timestamp, is_trigger boolean, is_success boolean"
    )
    actual = compute_success_latency(create_literal_df(spark, events * 2, schema))
    assert rows_of(actual, "event_id", "success_event_id") == expected


def test_notification_is_on_time_up_to_ten_minutes_inclusive(spark):
    deadline = minutes_after_noon(10)
    event_times = {
        "early": minutes_after_noon(-1),
        "just": deadline,
        "over": deadline + dt.timedelta.resolution,
    }
    files = frame(
        spark,
        LANDING_OBJECTS,
        [(key, "landing", NOON) for key in [*event_times, "silent"]],
    )
    notifications = [
        (n, ts, [record(key)] * 2) for n, (key, ts) in enumerate(event_times.items())
    ]
    matched = match_files_to_notifications(
        files, frame(spark, FILE_EVENTS, notifications * 2)
    )
    assert rows_of(matched, "object_key", "n_events", "status") == [
        ("early", 1, "on_time"),
        ("just", 1, "on_time"),
        ("over", 1, "late"),
        ("silent", 0, "unannounced"),
    ]
