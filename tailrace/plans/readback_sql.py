"""DuckDB reference SQL for :mod:`tailrace.plans.readback`."""

from tailrace.plans.shared_sql import MEASURES, TODAY, per_measure

VERIFY_TABLES = """
    SELECT *, n_checked > 0 AS ok FROM (
        SELECT 'latest_data' AS table_name, count(*) AS n_rows, count(*) AS n_checked,
            max(date) AS newest_date
        FROM latest_data
        UNION ALL SELECT 'dam_resources', count(*), count(*), max(date) FROM dam_resources
        UNION ALL SELECT 'specific_dam_analysis', count(*), count(*) FILTER (dam_id = '203042'),
            max(analysis_date) FILTER (dam_id = '203042')
        FROM specific_dam_analysis
        UNION ALL SELECT 'overall_dam_analysis', count(*), count(*), max(analysis_date)
        FROM overall_dam_analysis)"""

RECENT_ROWS = f"""
    SELECT table_name, (row_number() OVER newest)::INT AS row_pos,
        dam_id, dam_name, date, {MEASURES}
    FROM (
        SELECT 'latest_data' AS table_name, * FROM latest_data
        UNION ALL BY NAME SELECT 'dam_resources' AS table_name, * FROM dam_resources)
    WINDOW newest AS (PARTITION BY table_name ORDER BY date DESC NULLS LAST, dam_id NULLS LAST,
        dam_name NULLS LAST, {per_measure("{m} NULLS LAST")})
    QUALIFY row_pos <= 10"""

LATEST_DAM_ANALYSIS = """
    SELECT * FROM specific_dam_analysis
    QUALIFY analysis_date = max(analysis_date) OVER (PARTITION BY dam_id)"""

LATEST_OVERALL_ANALYSIS = """
    SELECT * FROM overall_dam_analysis QUALIFY analysis_date = max(analysis_date) OVER ()"""

LATEST_HISTORY_RECONCILE = f"""
    SELECT l.dam_id, l.date, count(*) AS n_rows,
        count(h.dam_id) FILTER ({per_measure("l.{m} IS NOT DISTINCT FROM h.{m}", " AND ")})
            AS n_equal,
        CASE WHEN l.dam_id IS NULL OR l.date IS NULL THEN 'no_key'
            WHEN count(h.dam_id) = 0 THEN 'missing'
            WHEN n_equal > 0 THEN 'match' ELSE 'differs' END AS status
    FROM latest_data l LEFT JOIN dam_resources h ON l.dam_id = h.dam_id AND l.date = h.date
    GROUP BY l.dam_id, l.date"""

DAM_FRESHNESS = f"""
    SELECT *, ({TODAY} - newest_date)::INT AS days_behind FROM (
        SELECT dam_id,
            (SELECT count(*) FROM dams WHERE dam_id = i.dam_id) AS n_registry_rows,
            (SELECT count(*) FROM latest_data WHERE dam_id = i.dam_id) AS n_latest_rows,
            (SELECT count(*) FROM dam_resources WHERE dam_id = i.dam_id) AS n_history_rows,
            (SELECT count(*) FROM dam_resources WHERE dam_id = i.dam_id AND date > {TODAY})
                AS n_future_rows,
            (SELECT max(date) FROM dam_resources
             WHERE dam_id = i.dam_id AND date <= {TODAY} AND coalesce({MEASURES}) IS NOT NULL)
                AS newest_date
        FROM (
            SELECT dam_id FROM dams UNION SELECT dam_id FROM latest_data
            UNION SELECT dam_id FROM dam_resources) i
        WHERE dam_id IS NOT NULL)"""
