"""Boundary tests for report thresholds, using small inputs and hand-computed expected results."""

from decimal import Decimal

import pytest

from tailrace.plans.catalog import QUERIES
from tests.support import NOON, TODAY, day, days_ago, rows_of, write_dataset


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, *options, **tables: QUERIES[name](
        spark, write_dataset(tmp_path, tables), *options
    )


def test_history_gap_requires_readings_at_least_32_days_apart(report):
    history = [
        ("d", "2024-01-01", 1),
        ("d", "2024-02-01", None, 1),
        ("d", "2024-03-04", 1),
    ]
    result_df = report("history_gaps", dam_resources=[*history, ("d", "2024-02-15")])
    assert rows_of(result_df) == [("d", day("2024-02-02"), day("2024-03-03"), 31)]


def test_volume_is_forward_filled_for_up_to_45_days(report):
    history = [
        ("a", days_ago(46), 10),
        ("a", days_ago(20), None),
        ("b", days_ago(1), 5),
    ]
    history += [("early", "2004-10-06", 7), ("b", days_ago(-1), 99)]
    rows = rows_of(report("daily_total_storage", dam_resources=history))
    assert rows[:2] == [(day("2004-11-20"), 1, 1, 7), (day("2004-11-21"), 0, 0, None)]
    assert rows[-2:] == [(days_ago(1), 2, 1, 15), (TODAY, 1, 1, 5)]


def test_low_storage_period_is_strictly_below_30_percent(report):
    pct_full_by_age = {20: 30, 19: 29.9999, 18: None, 9: 12, 8: 12, 7: 30, 6: 29}
    history = [
        ("d", days_ago(age), None, pct_full)
        for age, pct_full in pct_full_by_age.items()
    ]
    assert rows_of(report("low_storage_spells", dam_resources=history)) == [
        ("d", days_ago(19), days_ago(8), 3, 12, days_ago(9), days_ago(7)),
        ("d", days_ago(6), days_ago(6), 1, 29, days_ago(6), None),
    ]


def test_water_balance_requires_previous_day_reading(report):
    history = [
        ("d", "2023-12-31", 100),
        ("d", "2024-01-01", 110, None, 8, 1),
        ("d", "2024-01-02", 108, None, 2, 1),
        ("d", "2024-01-04", 500, None, 0, 0),
        ("d", "2024-01-05", 900, None, None, 0),
    ]
    result_df = report("water_balance_check", dam_resources=history)
    assert rows_of(result_df) == [("d", 2024, 2, 0, 6, day("2024-01-01"))]


def test_repeated_value_streak_resets_on_null_but_not_on_missing_day(report):
    volumes = {90: 5, 50: 5, 9: 5, 8: None, 7: 5, 6: 5, 5: 0, 4: -0.0001}
    history = [("d", days_ago(age), volume) for age, volume in volumes.items()]
    stats = {
        row[1]: row[2:]
        for row in rows_of(report("history_quality", dam_resources=history))
    }
    assert stats["storage_volume"] == (8, 1, 1, Decimal("-0.0001"), 5, 3)
    assert stats["storage_inflow"] == (8, 8, 0, None, None, 0)


def test_new_version_is_created_only_when_values_change(report):
    readings = [(1, 9), (1, 5), (2, 5), (4, None), (5, None), (7, 5)]
    staged = [
        (i, snap_id, NOON, "d", "D", str(TODAY), v)
        for i, (snap_id, v) in enumerate(readings)
    ]
    result_df = report("reading_versions", staged_readings=staged)
    assert rows_of(
        result_df, "version", "storage_volume", "from_snapshot_id", "to_snapshot_id"
    ) == [
        (1, 5, 1, 4),
        (2, None, 4, 7),
        (3, 5, 7, None),
    ]


def test_detects_dam_changes_between_consecutive_snapshots(report):
    keys = [
        (1, "a"),
        (1, "always"),
        (5, "b"),
        (5, "always"),
        (6, "a"),
        (6, "b"),
        (6, "always"),
    ]
    staged = [
        (i, snap_id, NOON, dam_id, "", str(TODAY))
        for i, (snap_id, dam_id) in enumerate(keys)
    ]
    staged.append((99, 5, NOON, "a", "", "no day"))
    assert rows_of(report("snapshot_dam_changes", staged_readings=staged)) == [
        (5, "a", 1, "vanished"),
        (5, "b", 1, "new"),
        (6, "a", 5, "returned"),
    ]


def test_failure_streak_requires_two_consecutive_runs(report):
    successes = {"once": [1, 2, 8, 9], "twice": [1, 8, 9], "still": [2, 7]}
    result_df = report(
        "collection_failure_streaks",
        dams=[(dam_id,) for dam_id in successes],
        collection_runs=[(run_id, NOON) for run_id in (1, 2, 7, 8, 9)],
        api_replies=[
            (n, dam, 1, NOON, 200, "[1]")
            for dam, runs in successes.items()
            for n in runs
        ],
    )
    assert rows_of(result_df) == [("still", 8, 9, 2, True), ("twice", 2, 7, 2, False)]


def test_audit_flags_average_drift_above_five_percent(report):
    published = {
        "high": 105.001,
        "low": 94.999,
        "none": None,
        "top": 105.0,
        "under": 95.0,
    }
    volumes = {366: 999, 365: 80, 0: 120, -1: 999}
    result_df = report(
        "published_analysis_audit",
        dam_resources=[
            (dam, days_ago(age), v) for dam in published for age, v in volumes.items()
        ],
        specific_dam_analysis=[
            (dam_id, TODAY, value) for dam_id, value in published.items()
        ],
    ).filter("measure = 'storage_volume' AND horizon = '12_months'")
    assert rows_of(result_df, "dam_id", "recomputed", "drifted") == [
        (dam_id, 100, dam_id in ("high", "low", "none")) for dam_id in published
    ]


def test_recent_rows_breaks_ties_deterministically(report):
    ranked = [
        ("z", "Z", days_ago(-1), 1),
        ("B", "X", TODAY, 1),
        ("a", "X", TODAY, 1),
        *[("a", "X", TODAY, 2)] * 2,
        ("a", "X", TODAY, None),
        ("a", None, TODAY, 0),
        ("a ", "A", TODAY, 0),
        (None, "A", TODAY, 0),
        ("a", "A", days_ago(1), 0),
        ("b", "A", days_ago(1), 0),
        ("A", "A", None, 0),
    ]
    result_df = report("recent_rows", latest_data=ranked[::-1])
    assert rows_of(
        result_df, "row_pos", "dam_id", "dam_name", "date", "storage_volume"
    ) == [(row_pos, *row) for row_pos, row in enumerate(ranked[:10], 1)]


def test_filter_by_key_matches_exact_dam_id_even_if_unregistered(report):
    history = [(dam_id, TODAY, i) for i, dam_id in enumerate(["0300", "300", "300 "])]
    result_df = report("filter_by_key", "300", dam_resources=history, dams=[("0300",)])
    assert rows_of(result_df, "dam_id", "storage_volume") == [("300", 1)]
