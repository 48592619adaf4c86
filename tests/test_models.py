"""Test fitted models against brute-force references, synthetic patterns and held-out data."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailrace.models import clipping, coverage, faults, forecast, seasons, trends
from tailrace.plans import modelling
from tailrace.schemas import HISTORY
from tailrace.series import HORIZONS, MEASURES
from tailrace.sources.dataset import read_table
from tests.support import TODAY, assert_same_rows, day, days_ago, frame, rows_of


@pytest.fixture
def history(spark, data_dir):
    return read_table(spark, data_dir, HISTORY)


def compute_mean_fill_levels(rows, period_fn):
    fills = defaultdict(list)
    for dam_id, date, _, fill, *_ in rows:
        if fill is not None and 0 <= fill <= 110:
            fills[dam_id, period_fn(date)].append(float(fill))
    return {key: fmean(values) for key, values in fills.items()}


def make_seasonal_readings(dam_id, level, peak_month, amplitude=20):
    return [
        (
            dam_id,
            f"2023-{month:02}-01",
            None,
            level + round(amplitude * math.cos(angle)),
        )
        for month in range(1, 13)
        for angle in [(month - peak_month) * math.tau / 12]
    ]


def reference_clip_outliers(values):
    retained, passes = [int(value * 10_000) for value in values], 0
    while len(retained) > 1:
        n, total = len(retained), sum(retained)
        threshold = Fraction(
            9 * sum((n * value - total) ** 2 for value in retained), n - 1
        )
        inliers = [value for value in retained if (n * value - total) ** 2 <= threshold]
        if inliers == retained:
            break
        retained, passes = inliers, passes + 1
    return len(values), len(retained), passes, fmean(retained) / 10_000


def test_clipping_matches_brute_force(history):
    samples = defaultdict(list)
    for dam_id, date, *values in rows_of(history):
        for measure, value in zip(MEASURES, values, strict=True):
            for horizon in HORIZONS:
                if value is not None and (TODAY - date).days <= horizon.days:
                    samples[dam_id, horizon.name, measure].append(value)
    expected = [
        (*key, *reference_clip_outliers(values)) for key, values in samples.items()
    ]
    assert_same_rows(rows_of(clipping.clipped_averages(history, TODAY)), expected)


def test_clipping_keeps_boundary_values_and_removes_outliers_iteratively(spark):
    samples = {
        "limit": [0.3] * 17 + [0.2, 0.4],
        "layers": [1] * 30 + [10**2, 10**7, 10**13],
    }
    rows = [
        (dam, days_ago(n), v)
        for dam, values in samples.items()
        for n, v in enumerate(values)
    ]
    clipped_df = clipping.clipped_averages(frame(spark, HISTORY, rows), TODAY)
    actual = rows_of(
        clipped_df.filter("horizon = '5_years'").drop("horizon", "measure")
    )
    assert actual == [("layers", 33, 30, 3, 1.0), ("limit", 19, 19, 0, 0.3)]


def test_adjusted_fill_matches_dense_least_squares_fit(history):
    start_date = days_ago(7300)
    rows = [row for row in rows_of(history) if start_date <= row[1] <= TODAY]
    means = compute_mean_fill_levels(rows, lambda date: date.replace(day=1))
    dams, months = (sorted({key[i] for key in means}) for i in (0, 1))
    design = np.eye(len(dams) + len(means), len(dams) + len(months))
    design[len(dams) :] = 0
    for row, (dam_id, month) in zip(design[len(dams) :], means, strict=True):
        row[[dams.index(dam_id), len(dams) + months.index(month)]] = 1
    levels = np.linalg.lstsq(design, [0.0] * len(dams) + list(means.values()))[0][
        len(dams) :
    ]

    expected = []
    for month, level in zip(months, levels.tolist(), strict=True):
        fills = [means[dam_id, month] for dam_id in dams if (dam_id, month) in means]
        expected.append((month, len(fills), fmean(fills), level))
    assert_same_rows(
        rows_of(coverage.adjusted_monthly_fill(history, start_date, TODAY)), expected
    )


def test_dams_are_assigned_to_nearest_centroid(history):
    means = compute_mean_fill_levels(rows_of(history), lambda date: date.month)
    complete_dams = {
        dam for dam, _ in means if all((dam, month) in means for month in range(1, 13))
    }
    profiles = {
        dam: np.array([means[dam, month] for month in range(1, 13)])
        for dam in complete_dams
    }
    profiles = {dam: values - values.mean() for dam, values in profiles.items()}

    actual = rows_of(seasons.cluster_dams(history))
    assert [row[0] for row in actual] == sorted(profiles)
    clusters = sorted({row[2] for row in actual})
    assert clusters == list(range(min(4, len(profiles))))
    centroids = [
        np.mean([profiles[row[0]] for row in actual if row[2] == c], axis=0)
        for c in clusters
    ]
    n_misassigned = 0
    for dam_id, seasonal_range, cluster, distance in actual:
        distances = np.linalg.norm(centroids - profiles[dam_id], axis=1)
        expected = np.ptp(profiles[dam_id]), distances[cluster]
        assert (seasonal_range, distance) == pytest.approx(expected, abs=1e-7)
        n_misassigned += distances.argmin() != cluster
    assert n_misassigned <= 0.02 * len(actual)


@pytest.mark.parametrize("sizes", [(1,), (9, 2), (200, 1, 1, 1)])
def test_identical_profiles_share_a_cluster_regardless_of_mean_level(spark, sizes):
    rows = [
        row
        for profile_id, size in enumerate(sizes)
        for i in range(size)
        for row in make_seasonal_readings(
            f"{profile_id}-{i}", 30 + i / 8, peak_month=3 * profile_id
        )
    ]
    actual = rows_of(seasons.cluster_dams(frame(spark, HISTORY, rows)))
    profile_clusters = {(dam_id[0], cluster) for dam_id, _, cluster, _ in actual}
    assert sorted(cluster for _, cluster in profile_clusters) == list(range(len(sizes)))
    assert max(distance for *_, distance in actual) < 1e-7


def test_constant_series_has_exactly_zero_slope(spark):
    rows = [("level", days_ago(3 * n), None, 33.3333) for n in range(700)]
    rows += [("rising", days_ago(365 * n), None, 50 - 2 * n) for n in range(4)]
    trends_df = trends.fit_fill_trends(
        frame(spark, HISTORY, rows).repartition(5), TODAY
    )
    assert (
        rows_of(trends_df.filter("dam_id = 'level'"), "slope_per_year") == [(0.0,)] * 3
    )
    rising_trends = rows_of(trends_df.filter("dam_id = 'rising'").drop("dam_id"))
    assert_same_rows(
        rising_trends, [("20_years", 4, 2.0, 50.0), ("5_years", 4, 2.0, 50.0)]
    )


def test_forecast_beats_naive_baseline_on_held_out_months(spark, data_dir, history):
    fills = compute_mean_fill_levels(
        rows_of(history), lambda date: date.year * 12 + date.month - 1
    )
    expected = [
        (
            dam_id,
            day(f"{month // 12}-{month % 12 + 1:02}-01"),
            fill,
            fills[dam_id, month - 1],
        )
        for (dam_id, month), fill in fills.items()
        if 2023 * 12 + 10 <= month < 2024 * 12 + 10 and (dam_id, month - 1) in fills
    ]
    forecasts = rows_of(modelling.forecast_fill(spark, data_dir))
    assert_same_rows([row[:4] for row in forecasts], expected)
    assert all(0 <= row[4] <= 110 for row in forecasts)
    if len(forecasts) >= 500:
        actual, baseline, predicted = np.array([row[2:] for row in forecasts]).T
        assert (
            np.abs(predicted - actual).mean() <= 0.6 * np.abs(baseline - actual).mean()
        )


def test_forecast_does_not_leak_future_readings(spark, data_root):
    history_df = read_table(spark, str(data_root / "sf0.001"), HISTORY)
    start_date = day("2023-11-01")
    cutoff_date = day("2024-03-01")
    end_date = day("2024-10-01")
    fill = F.col("percentage_full")
    halved_fill = F.when(
        (F.col("date") >= cutoff_date) & (fill <= 110), fill / 2
    ).otherwise(fill)
    original_df, perturbed_df = (
        forecast.backtest(df, start_date, end_date).select(
            "dam_id", "month_start", "baseline", "forecast"
        )
        for df in (history_df, history_df.withColumn("percentage_full", halved_fill))
    )
    on_or_before_cutoff = F.col("month_start") <= cutoff_date
    assert rows_of(original_df.filter(on_or_before_cutoff)) == rows_of(
        perturbed_df.filter(on_or_before_cutoff)
    )
    assert rows_of(original_df) != rows_of(perturbed_df)
    backtest_rows = rows_of(original_df.filter(F.col("month_start") == start_date))
    assert backtest_rows and set(backtest_rows) <= set(
        rows_of(forecast.outlook(history_df, start_date))
    )


def test_flood_is_not_flagged_as_fault(spark):
    rng, rows, volume = random.Random(0), [], 4000
    for age in range(200, 0, -1):
        inflow = 3000 if age == 100 else rng.randrange(20)
        release = rng.randrange(20)
        volume += inflow - release
        rows.append(["d", days_ago(age), volume, volume / 100, inflow, release])
    # Inject synthetic faults.
    rows[20][2], rows[50][3], rows[70][4], rows[150][4], rows[-1][2] = (
        40_000,
        0,
        -9999,
        3000,
        0,
    )
    rows += [("lonely", TODAY, 5), ("blank", TODAY)]

    scored_df = faults.score_readings(frame(spark, HISTORY, rows))
    assert scored_df.count() == 201
    assert rows_of(
        scored_df.filter("fault IS NOT NULL"), "date", "measure", "fault"
    ) == [
        (days_ago(180), "storage_volume", "spike"),
        (days_ago(150), "percentage_full", "dropout"),
        (days_ago(130), "storage_inflow", "impossible"),
        (days_ago(50), "storage_inflow", "spike"),
        (days_ago(1), "storage_volume", "dropout"),
    ]


def test_flags_spurious_zero_but_not_seasonal_decline_to_zero(spark):
    rows = make_seasonal_readings(
        "dry", level=20, peak_month=1
    ) + make_seasonal_readings("faulty", level=50, peak_month=1)
    rows[17] = (*rows[17][:3], 0)
    flagged_df = faults.score_readings(frame(spark, HISTORY, rows)).filter(
        "fault IS NOT NULL"
    )
    assert rows_of(flagged_df, "dam_id", "date", "fault") == [
        ("faulty", day("2023-06-01"), "dropout")
    ]


def test_detects_faults_injected_into_real_series(spark, data_root):
    history_df = read_table(spark, str(data_root / "sf0.01"), HISTORY)
    volume = F.col("storage_volume")
    labelled_df = history_df.withColumn(
        "planted", (F.xxhash64("dam_id", "date") % 100 == 0) & (volume > 0)
    )
    # Inject faults by multiplying about 1% of the volumes by 10.
    factor = F.when(F.col("planted"), 10).otherwise(1)
    corrupted_df = labelled_df.withColumn("storage_volume", volume * factor)
    is_flagged = F.coalesce(F.col("fault").isin("spike", "dropout"), F.lit(False))
    flag_rates = dict(
        rows_of(
            faults.score_readings(corrupted_df)
            .join(labelled_df, ["dam_id", "date"])
            .groupBy("planted")
            .agg(F.avg(is_flagged.cast("double")))
        )
    )
    assert flag_rates[True] > 0.9 and flag_rates[False] < 0.02
