"""DuckDB SQL equivalents of the queries in :mod:`tailrace.plans.exports`."""

from tailrace.plans.shared_sql import (
    DELIVERIES,
    MEASURES,
    select_latest_and_history,
    select_latest_per_day,
)

EXPORT_REGISTRY_JSON = """
    SELECT *, to_json(d)::VARCHAR AS document FROM (
        SELECT dam_id, dam_name, catchment, full_volume::DOUBLE AS full_volume,
            latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, remarks
        FROM dams) d"""

WRITE_JSON_SNAPSHOT = f"""
    SELECT snapshot_id, dam_id, dam_name,
        (row_number() OVER response - 1)::INT AS resource_pos, date, {MEASURES}
    FROM staged_readings
    WINDOW response AS (PARTITION BY snapshot_id, dam_id, dam_name ORDER BY reading_id)"""

REPLAY_ARCHIVE = f"""
    WITH {DELIVERIES}, replayed AS ({select_latest_per_day("usable", "snapshot_id, dam_name, reading_id")})
    {select_latest_and_history("newest", "staged_readings", "replayed")}"""
