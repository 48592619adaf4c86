"""Tests for horizon averages, with readings on and adjacent to each cutoff date."""

from decimal import Decimal

import pytest

from tailrace.frames import create_literal_df
from tailrace.operators import horizons, trailing
from tailrace.schemas import DAM_ANALYSIS, HISTORY, OVERALL_ANALYSIS, REGISTRY
from tailrace.series import AVERAGES, HORIZONS, Horizon, SeriesSpec
from tests.support import TODAY, day, days_ago, frame, rows_of

READINGS = [
    ("203042", "2024-11-16", 100, 90, 10, 1),
    ("203042", "2023-11-16", 200, 80, None, 2),
    ("203042", "2023-11-15", 300, 70, 30, 3),
    ("203042", "2019-11-17", 400, 60, 50, 4),
    ("203042", "2019-11-16", 500, 50, 70, 5),
    ("203042", "2004-11-20", 600, 40, 90, 6),
    ("203042", "2004-11-19", 9999, 99, 999, 99),
    ("D2", "2024-11-15", 900, 10, 40, None),
    ("D3", "2010-06-01", 1000, 20, 60, 7),
    ("D4", "2000-01-01", 50, 5, 5, 5),
]
NULLS = (None,) * 12
EXPECTED_PER_DAM = {
    "203042": (150, 250, 350, 85, 75, 65, 10, 30, 50, 1.5, 2.5, 3.5),
    "D2": (900, 900, 900, 10, 10, 10, 40, 40, 40, None, None, None),
    "D3": (None, None, 1000, None, None, 20, None, None, 60, None, None, 7),
    "D4": NULLS,
}
EXPECTED_OVERALL = (400, 380, 500, 60, 62, 52.5, 25, 32.5, 50, 1.5, 2.5, 4)


@pytest.fixture
def history(spark):
    return frame(spark, HISTORY, READINGS)


def test_cutoffs_use_365_day_years():
    cutoffs = [horizon.cutoff(TODAY).isoformat() for horizon in HORIZONS]
    assert cutoffs == ["2023-11-16", "2019-11-17", "2004-11-20"]


def test_averages_include_cutoff_and_future_dates(history):
    expected = [(dam_id, TODAY, *values) for dam_id, values in EXPECTED_PER_DAM.items()]
    assert rows_of(horizons.averages_per_key(history, TODAY)) == expected


def test_overall_averages_are_weighted_by_row_not_by_dam(history):
    assert rows_of(horizons.overall_averages(history, TODAY)) == [
        (TODAY, *EXPECTED_OVERALL)
    ]
    assert rows_of(horizons.overall_averages(history.limit(0), TODAY)) == [
        (TODAY, *NULLS)
    ]


def test_supports_custom_columns_and_unsorted_horizons(spark):
    spec = SeriesSpec(
        "well", "seen on", ("depth",), (Horizon("week", 7), Horizon("day", 0))
    )
    rows = [("w", TODAY, 1.0), ("w", days_ago(7), 4.0), ("w", days_ago(8), 100.0)]
    series = create_literal_df(spark, rows, "well string, `seen on` date, depth double")
    long_df = horizons.long_averages(series, TODAY, spec)
    assert rows_of(long_df) == [
        ("w", "day", "depth", 1, 1.0),
        ("w", "week", "depth", 2, 2.5),
    ]
    assert rows_of(horizons.pivot_averages(long_df, spec)) == [("w", 2.5, 1.0)]
    assert rows_of(trailing.rolling_averages(series, spec))[1] == (
        "w",
        days_ago(7),
        52.0,
        4.0,
    )
    assert rows_of(trailing.averages_per_key_at(series, [TODAY], spec)) == [
        ("w", TODAY, 2.5, 1.0)
    ]


def test_series_spec_rejects_duplicate_horizon_names():
    with pytest.raises(ValueError, match="differ"):
        SeriesSpec(horizons=(Horizon("x", 1), Horizon("x", 2)))


def test_means_are_exact_under_any_partitioning(spark):
    max_volume = Decimal("99999999999999.9999")
    values = [max_volume, Decimal("0.0003"), -max_volume] * 20
    history = frame(
        spark, HISTORY, [("d", days_ago(n), value) for n, value in enumerate(values)]
    )
    for n_partitions in (1, 7):
        averages = horizons.averages_per_key(history.repartition(n_partitions), TODAY)
        assert rows_of(averages, AVERAGES[0]) == [(0.006 / 60,)]


def test_large_value_outside_window_does_not_affect_rolling_average(spark):
    history = frame(
        spark, HISTORY, [("d", days_ago(366), 10**14 - 1), ("d", TODAY, 0.0001)]
    )
    assert rows_of(trailing.rolling_averages(history), "date", AVERAGES[0])[-1] == (
        TODAY,
        0.0001,
    )


def test_month_ends():
    month_ends = trailing.month_ends_before(day("2024-03-31"), 3)
    assert month_ends == [day("2024-02-29"), day("2024-01-31"), day("2023-12-31")]
