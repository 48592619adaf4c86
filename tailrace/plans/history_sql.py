"""DuckDB SQL equivalents of the non-approximate queries in :mod:`tailrace.plans.history`."""

from tailrace.plans.shared_sql import (
    AVERAGES,
    MEASURE_VALUES,
    MEASURES,
    TODAY,
    averages,
    per_measure,
)

HISTORY_GAPS = f"""
    SELECT dam_id, date + 1 AS gap_start, next_date - 1 AS gap_end,
        (gap_end - gap_start + 1)::INT AS missing_days
    FROM (
        SELECT *, lead(date) OVER (PARTITION BY dam_id ORDER BY date) AS next_date
        FROM dam_resources WHERE coalesce({MEASURES}) IS NOT NULL)
    WHERE next_date - date > 31"""

HISTORY_QUALITY = f"""
    WITH {MEASURE_VALUES},
    stretches AS (
        SELECT *, row_number() OVER (PARTITION BY dam_id, measure ORDER BY date)
            - row_number() OVER (PARTITION BY dam_id, measure, value ORDER BY date) AS stretch
        FROM measure_values)
    SELECT dam_id, measure, count(*) AS n_rows, count(*) - count(value) AS n_null,
        count(*) FILTER (value < 0) AS n_negative, min(value) AS min_value, max(value) AS max_value,
        max(repeats) AS longest_repeat
    FROM (
        SELECT *, count(value) OVER (PARTITION BY dam_id, measure, value, stretch) AS repeats
        FROM stretches)
    GROUP BY ALL"""

WATER_BALANCE_CHECK = """
    SELECT dam_id, year(date)::INT AS calendar_year, count(*) AS n_days,
        sum(residual) AS net_residual, sum(abs(residual)) AS abs_residual,
        first(date ORDER BY abs(residual) DESC, date) AS worst_date
    FROM (
        SELECT r.dam_id, r.date, r.storage_volume::DECIMAL(38, 4) - p.storage_volume
            - r.storage_inflow + r.storage_release AS residual
        FROM dam_resources r JOIN dam_resources p ON p.dam_id = r.dam_id AND p.date = r.date - 1)
    WHERE residual IS NOT NULL GROUP BY ALL"""

PERIOD_ROLLUP = f"""
    SELECT dam_id, grain, date_trunc(grain, date)::DATE AS period_start, count(*) AS n_rows,
        {per_measure("sum({m})::DOUBLE / count({m}) AS avg_{m}")},
        min(storage_volume) AS min_volume, max(storage_volume) AS max_volume,
        last(storage_volume ORDER BY date) FILTER (storage_volume IS NOT NULL) AS closing_volume
    FROM (SELECT *, unnest(['month', 'year']) AS grain FROM dam_resources) GROUP BY ALL"""

SEASONAL_BANDS = """
    SELECT dam_id, month(date)::INT AS calendar_month, count(*) AS n_values,
        quantile_cont(percentage_full::DOUBLE, 0.1) AS p10,
        quantile_cont(percentage_full::DOUBLE, 0.5) AS p50,
        quantile_cont(percentage_full::DOUBLE, 0.9) AS p90
    FROM dam_resources WHERE date >= DATE '2004-11-20' AND percentage_full IS NOT NULL
    GROUP BY ALL"""

DAILY_TOTAL_STORAGE = """
    WITH contributions AS (
        SELECT date + age::INT AS counted_on, age, storage_volume
        FROM (SELECT *, unnest(range(46)) AS age FROM dam_resources)
        WHERE storage_volume IS NOT NULL
        QUALIFY age = min(age) OVER (PARTITION BY dam_id, counted_on))
    SELECT date, count(age) AS n_dams, count(*) FILTER (age > 0) AS n_carried,
        sum(storage_volume) AS total_volume
    FROM (SELECT DATE '2004-11-20' + range::INT AS date FROM range(7301))
    LEFT JOIN contributions ON counted_on = date GROUP BY date"""

LOW_STORAGE_SPELLS = """
    SELECT dam_id, min(date) AS start_date, max(date) AS end_date, count(*) AS n_readings,
        min(percentage_full) AS min_percentage_full,
        first(date ORDER BY percentage_full, date) AS lowest_date,
        last(next_date ORDER BY date) AS recovered_date
    FROM (
        SELECT *, lead(date) OVER by_date AS next_date, row_number() OVER by_date
            - row_number() OVER (PARTITION BY dam_id, percentage_full < 30 ORDER BY date) AS stretch
        FROM dam_resources WHERE percentage_full IS NOT NULL
        WINDOW by_date AS (PARTITION BY dam_id ORDER BY date))
    WHERE percentage_full < 30 GROUP BY dam_id, stretch"""

LATEST_VS_AVERAGES = f"""
    SELECT l.*, {AVERAGES}, (
        SELECT sum((h.percentage_full <= l.percentage_full)::INT)::DOUBLE / count(h.percentage_full)
        FROM dam_resources h WHERE h.dam_id = l.dam_id AND h.date >= {TODAY} - 7300
    ) AS fill_percentile
    FROM latest_data l
    LEFT JOIN (SELECT dam_id, {averages()} FROM dam_resources h GROUP BY dam_id) USING (dam_id)"""
