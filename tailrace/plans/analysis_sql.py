"""DuckDB SQL equivalents of the queries in :mod:`tailrace.plans.analysis`."""

from tailrace.plans.shared_sql import (
    DELIVERIES,
    HORIZONS,
    MEASURE_VALUES,
    TODAY,
    averages,
    per_average,
    select_upserted_history,
)

DAM_ANALYSIS = f"""
    SELECT dam_id, {TODAY} AS analysis_date, {averages()}
    FROM (SELECT dam_id FROM dams UNION SELECT dam_id FROM dam_resources)
    LEFT JOIN dam_resources h USING (dam_id)
    WHERE dam_id IS NOT NULL GROUP BY dam_id"""

UPSERT_DAM_ANALYSIS = f"""
    WITH fresh AS ({DAM_ANALYSIS})
    SELECT * FROM specific_dam_analysis ANTI JOIN fresh USING (dam_id, analysis_date)
    UNION ALL SELECT * FROM fresh"""

OVERALL_ANALYSIS = f"""
    SELECT * FROM overall_dam_analysis WHERE analysis_date <> {TODAY}
    UNION ALL SELECT {TODAY}, {averages()} FROM dam_resources h"""

SINGLE_DAM_ANALYSIS = f"""
    WITH result AS (
        SELECT {TODAY} AS analysis_date, {averages()} FROM dam_resources h WHERE dam_id = '203042')
    SELECT 'specific_dam_analysis' AS table_name, '203042' AS dam_id, * FROM result
    UNION ALL SELECT 'overall_dam_analysis', NULL, * FROM result"""

REFRESH_TOUCHED_DAMS = f"""
    WITH {DELIVERIES},
    fresh AS (
        SELECT dam_id, {TODAY} AS analysis_date, {averages()} FROM ({select_upserted_history("newest_winners")}) h
        WHERE dam_id IN (SELECT dam_id FROM newest) GROUP BY dam_id)
    SELECT * FROM specific_dam_analysis ANTI JOIN fresh USING (dam_id, analysis_date)
    UNION ALL SELECT * FROM fresh"""

DAM_ANALYSIS_BACKFILL = f"""
    WITH asked AS (
        SELECT dam_id, last_day(DATE '2022-11-01' + to_months(unnest(range(24)))) AS analysis_date
        FROM (SELECT DISTINCT dam_id FROM dam_resources))
    SELECT a.dam_id, analysis_date, {averages("analysis_date")}
    FROM asked a LEFT JOIN dam_resources h ON h.dam_id = a.dam_id AND h.date <= analysis_date
    GROUP BY a.dam_id, analysis_date"""

OVERALL_ANALYSIS_BACKFILL = f"""
    SELECT analysis_date, {averages("analysis_date")}
    FROM (SELECT DATE '2019-11-17' + range::INT AS analysis_date FROM range(1825))
    LEFT JOIN dam_resources h ON h.date <= analysis_date
    GROUP BY analysis_date"""

CATCHMENT_ANALYSIS = f"""
    SELECT catchment, {TODAY} AS analysis_date, count(DISTINCT dam_id) AS n_dams, {averages()}
    FROM (
        SELECT *, (SELECT min(catchment) FROM dams d WHERE d.dam_id = r.dam_id) AS catchment
        FROM dam_resources r) h
    GROUP BY catchment"""

HORIZON_COUNTS = f"""
    WITH {HORIZONS}
    SELECT 'dam' AS scope, dam_id, horizon, cutoff, count(*) FILTER (date >= cutoff) AS n_rows
    FROM dam_resources, horizons GROUP BY dam_id, horizon, cutoff
    UNION ALL SELECT 'overall', NULL, horizon, cutoff,
        (SELECT count(*) FROM dam_resources WHERE date >= cutoff)
    FROM horizons"""

HORIZON_AVERAGES = f"""
    WITH {HORIZONS}, {MEASURE_VALUES}
    SELECT dam_id, horizon, measure, count(value) FILTER (date >= cutoff) AS n_values,
        (sum(value) FILTER (date >= cutoff))::DOUBLE / n_values AS average
    FROM measure_values, horizons GROUP BY dam_id, horizon, measure"""

ROLLING_HORIZON_AVERAGES = f"""
    SELECT r.dam_id, r.date, {averages("r.date")}
    FROM dam_resources r JOIN dam_resources h ON h.dam_id = r.dam_id AND h.date <= r.date
    GROUP BY r.dam_id, r.date"""

_COMPARISON_TEMPLATE = """
    SELECT dam_id, analysis_date, '{m}' AS measure, '{h}' AS horizon,
        p.avg_{m}_{h} AS published, r.avg_{m}_{h} AS recomputed
    FROM specific_dam_analysis p JOIN again r USING (dam_id, analysis_date)"""

PUBLISHED_ANALYSIS_AUDIT = f"""
    WITH again AS (
        SELECT p.dam_id, analysis_date, {averages("analysis_date")}
        FROM specific_dam_analysis p
        LEFT JOIN dam_resources h ON h.dam_id = p.dam_id AND h.date <= analysis_date
        GROUP BY p.dam_id, analysis_date)
    SELECT *, CASE
        WHEN published IS NULL OR recomputed IS NULL THEN published IS DISTINCT FROM recomputed
        ELSE abs(published - recomputed) > 0.05 * abs(recomputed) END AS drifted
    FROM ({per_average(_COMPARISON_TEMPLATE, " UNION ALL ")})"""
