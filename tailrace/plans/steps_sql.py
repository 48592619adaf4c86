"""DuckDB reference SQL for :mod:`tailrace.plans.steps`."""

from tailrace.plans.collection_sql import FETCH_LATEST_PER_KEY
from tailrace.plans.exports_sql import EXPORT_REGISTRY_JSON
from tailrace.plans.shared_sql import (
    LANDED_FILES,
    MEASURES,
    TODAY,
    averages,
    per_measure,
)

SCAN_REGISTRY = "SELECT * FROM dams"

DROP_NULL_KEYS = "SELECT * FROM dams WHERE dam_id IS NOT NULL"

DECIMALS_TO_DOUBLE = f"SELECT * EXCLUDE (document) FROM ({EXPORT_REGISTRY_JSON})"

ROWS_TO_JSON = f"""
    SELECT to_json(l)::VARCHAR AS document
    FROM (SELECT dam_id, dam_name, date, {per_measure("{m}::DOUBLE AS {m}")} FROM latest_data) l"""

DROP_EMPTY_RESPONSES = (
    f"SELECT run_id, dam_id, body FROM ({FETCH_LATEST_PER_KEY}) WHERE lands"
)

REJECT_EMPTY_SNAPSHOT = f"""
    WITH {LANDED_FILES}
    SELECT object_key, verdict FROM verdicts WHERE verdict IN ('unreadable', 'empty')"""

PROJECT_LATEST = f"""
    WITH {LANDED_FILES} SELECT dam_id, dam_name, date, {MEASURES} FROM accepted_readings"""

PROJECT_HISTORY = (
    f"WITH {LANDED_FILES} SELECT dam_id, date, {MEASURES} FROM accepted_readings"
)

FILTER_BY_KEY = "SELECT * FROM dam_resources WHERE dam_id IN (SELECT dam_id FROM dams)"

FILTER_HORIZON = f"SELECT * FROM dam_resources WHERE date >= {TODAY} - 7300"

HORIZON_CUTOFFS = """
    SELECT dam_id, analysis_date, analysis_date - 365 AS cutoff_12_months,
        analysis_date - 1825 AS cutoff_5_years, analysis_date - 7300 AS cutoff_20_years
    FROM specific_dam_analysis"""

COMBINE_HORIZONS = f"SELECT dam_id, {averages()} FROM dam_resources h GROUP BY dam_id"

STAMP_ANALYSIS_DATE = f"""
    SELECT dam_id, {TODAY} AS analysis_date, {averages()} FROM dam_resources h GROUP BY dam_id"""

ROW_COUNTS = """
    SELECT 'dams' AS table_name, count(*) AS n_rows FROM dams
    UNION ALL SELECT 'landing_objects', count(*) FROM landing_objects
    UNION ALL SELECT 'dam_resources', count(*) FROM dam_resources"""
