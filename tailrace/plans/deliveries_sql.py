"""DuckDB SQL equivalents of the non-approximate queries in :mod:`tailrace.plans.deliveries`."""

from tailrace.plans.shared_sql import DELIVERIES, MEASURES, day_of, per_measure

NORMALIZE_DATE = f"""
    SELECT *, CASE WHEN date_text IS NULL THEN 'absent' WHEN date IS NULL THEN 'invalid'
        WHEN length(date_text) > 10 THEN 'truncated' ELSE 'plain' END AS status
    FROM (SELECT reading_id, date AS date_text, {day_of("date")} AS date FROM staged_readings)"""

UPSERT_CHANGE_FEED = f"""
    WITH {DELIVERIES}
    SELECT dam_id, date, if(h.dam_id IS NULL, 'insert', 'update') AS change, snapshot_id,
        {per_measure("h.{m} AS old_{m}")}, {per_measure("w.{m} AS new_{m}")}
    FROM winners w LEFT JOIN dam_resources h USING (dam_id, date)
    WHERE h.dam_id IS NULL OR {per_measure("h.{m} IS DISTINCT FROM w.{m}", " OR ")}"""

READING_VERSIONS = f"""
    WITH {DELIVERIES},
    kept AS (
        SELECT * FROM usable
        QUALIFY reading_id = max(reading_id) OVER (PARTITION BY dam_id, date, snapshot_id)),
    opening AS (
        SELECT * FROM kept WINDOW sent AS (PARTITION BY dam_id, date ORDER BY snapshot_id)
        QUALIFY row_number() OVER sent = 1
            OR {per_measure("{m} IS DISTINCT FROM lag({m}) OVER sent", " OR ")})
    SELECT dam_id, date, (row_number() OVER opened)::INT AS version, {MEASURES},
        snapshot_id AS from_snapshot_id, lead(snapshot_id) OVER opened AS to_snapshot_id
    FROM opening WINDOW opened AS (PARTITION BY dam_id, date ORDER BY snapshot_id)"""

SNAPSHOT_DAM_CHANGES = f"""
    WITH {DELIVERIES},
    present AS (SELECT DISTINCT snapshot_id AS seen_in, dam_id FROM usable),
    steps AS (
        SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS previous_snapshot_id
        FROM (SELECT DISTINCT snapshot_id FROM staged_readings)
        QUALIFY previous_snapshot_id IS NOT NULL),
    changed AS (
        SELECT snapshot_id, dam_id, previous_snapshot_id, min(seen_in) AS only_in
        FROM steps JOIN present ON seen_in IN (snapshot_id, previous_snapshot_id)
        GROUP BY ALL HAVING count(*) = 1)
    SELECT snapshot_id, dam_id, previous_snapshot_id, CASE
        WHEN only_in = previous_snapshot_id THEN 'vanished'
        WHEN only_in > (SELECT min(seen_in) FROM present WHERE dam_id = c.dam_id) THEN 'returned'
        ELSE 'new' END AS change
    FROM changed c"""

LATE_ARRIVAL_PROFILE = f"""
    SELECT snapshot_id,
        CASE WHEN age IS NULL THEN 'unusable' WHEN age > 7300 THEN 'older'
            WHEN age > 1825 THEN '20_years' WHEN age > 365 THEN '5_years'
            WHEN age > 1 THEN '12_months' WHEN age >= 0 THEN 'current'
            ELSE 'future' END AS age_band,
        count(*) AS n_rows, count(DISTINCT dam_id) AS n_dams, max(age)::INT AS max_age_days
    FROM (
        SELECT *, if(dam_id IS NULL, NULL, timezone('UTC', received_at)::DATE - {day_of("date")})
            AS age
        FROM staged_readings)
    GROUP BY ALL"""
