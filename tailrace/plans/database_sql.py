"""DuckDB SQL equivalents of the queries in :mod:`tailrace.plans.database`."""

from tailrace.plans.analysis_sql import OVERALL_ANALYSIS
from tailrace.plans.loading_sql import REPLACE_LATEST
from tailrace.plans.shared_sql import (
    DELIVERIES,
    MEASURES,
    TODAY,
    averages,
    select_upserted_history,
)

SCAN_DATABASE_HISTORY = "SELECT * FROM dam_resources WHERE date >= DATE '2004-11-20'"

LOAD_INTO_DATABASE = f"""
    WITH {DELIVERIES}
    SELECT 'latest_data' AS table_name, * FROM ({REPLACE_LATEST})
    UNION ALL SELECT 'dam_resources', dam_id, NULL, date, {MEASURES}
    FROM ({select_upserted_history("newest_winners")})"""

PUBLISH_INTO_DATABASE = f"""
    WITH fresh AS (
        SELECT dam_id, {TODAY} AS analysis_date, {averages()} FROM dam_resources h GROUP BY dam_id)
    SELECT 'specific_dam_analysis' AS table_name, * FROM fresh
    UNION ALL SELECT 'specific_dam_analysis', *
    FROM specific_dam_analysis ANTI JOIN fresh USING (dam_id, analysis_date)
    UNION ALL SELECT 'overall_dam_analysis', NULL, * FROM ({OVERALL_ANALYSIS})"""
