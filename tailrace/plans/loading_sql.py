"""DuckDB SQL equivalents of the queries in :mod:`tailrace.plans.loading`."""

from tailrace.plans.shared_sql import (
    DELIVERIES,
    PROCESSED_RECORDS,
    LANDED_FILES,
    MEASURES,
    select_latest_per_day,
    select_upserted_history,
)

LOAD_SNAPSHOT_FILES = f"WITH {LANDED_FILES} {select_upserted_history('file_winners')}"

LOAD_ON_ARRIVAL = f"""
    WITH {PROCESSED_RECORDS}
    SELECT * EXCLUDE (emitted_at),
        if(outcome = 'loaded', (SELECT count(*) FROM readings WHERE source = object_key), 0)
            AS n_readings
    FROM handled"""

REPLACE_LATEST = f"""
    WITH {DELIVERIES}
    SELECT dam_id, dam_name, date, {MEASURES} FROM newest
    UNION ALL SELECT * FROM latest_data WHERE NOT EXISTS (SELECT * FROM staged_readings)"""

UPSERT_HISTORY = f"WITH {DELIVERIES} {select_upserted_history('winners')}"

RESTORE_HISTORY_AS_OF = f"""
    WITH {DELIVERIES},
    received AS (SELECT * FROM usable WHERE received_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'),
    replayed AS ({select_latest_per_day("received", "snapshot_id, reading_id")})
    SELECT dam_id, date, {MEASURES}, snapshot_id AS source_snapshot_id FROM replayed
    UNION ALL SELECT *, NULL FROM dam_resources ANTI JOIN replayed USING (dam_id, date)"""
