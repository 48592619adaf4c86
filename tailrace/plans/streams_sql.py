"""DuckDB reference SQL for the final results of :mod:`tailrace.plans.streams`."""

from tailrace.plans.shared_sql import (
    DELIVERIES,
    PROCESSED_RECORDS,
    LANDED_FILES,
    MARKED_EVENTS,
    MEASURES,
    NOTIFICATION_RECORDS,
    TODAY,
    averages,
    select_dam_and_overall_averages,
    select_latest_and_history,
    select_latest_per_day,
    select_upserted_history,
)

STREAM_LOAD = f"""
    WITH {LANDED_FILES},
    last_file AS (
        SELECT object_key FROM verdicts WHERE verdict = 'accepted'
        ORDER BY landed_at DESC, object_key DESC LIMIT 1),
    last_readings AS (SELECT * FROM accepted_readings JOIN last_file USING (object_key))
    {select_latest_and_history("last_readings", "last_file", "file_winners")}"""

STREAM_LOAD_ON_ARRIVAL = f"""
    WITH {PROCESSED_RECORDS},
    loads AS (
        SELECT object_key, row_number() OVER (ORDER BY emitted_at, event_id, record_pos) AS turn
        FROM handled WHERE outcome = 'loaded'),
    loaded AS (SELECT * FROM accepted_readings JOIN loads USING (object_key)),
    winners AS ({select_latest_per_day("loaded", "turn, seq, dam_pos, resource_pos")}),
    history AS ({select_upserted_history("winners")}),
    per_dam AS (
        SELECT dam_id, {TODAY} AS analysis_date, {averages()} FROM history h
        GROUP BY dam_id HAVING EXISTS (SELECT * FROM loads)),
    overall AS (
        SELECT {TODAY} AS analysis_date, {averages()} FROM history h
        HAVING EXISTS (SELECT * FROM loads))
    ({select_latest_and_history("loaded WHERE turn = (SELECT max(turn) FROM loads)", "loads", "winners")})
    UNION ALL BY NAME SELECT 'specific_dam_analysis' AS table_name, * FROM (
        SELECT * FROM specific_dam_analysis ANTI JOIN per_dam USING (dam_id, analysis_date)
        UNION ALL SELECT * FROM per_dam)
    UNION ALL BY NAME SELECT 'overall_dam_analysis' AS table_name, * FROM (
        SELECT * FROM overall_dam_analysis ANTI JOIN overall USING (analysis_date)
        UNION ALL SELECT * FROM overall)"""

STREAM_LATE_CORRECTIONS = f"""
    WITH {DELIVERIES} SELECT dam_id, date, snapshot_id, reading_id, {MEASURES} FROM winners"""

STREAM_REFRESH_ANALYSIS = f"""
    WITH {DELIVERIES}, history AS ({select_upserted_history("winners")})
    {select_dam_and_overall_averages("history", "SELECT DISTINCT dam_id FROM history")}"""

STREAM_NEWEST_READING = f"""
    WITH {DELIVERIES}
    SELECT dam_id, dam_name, date, snapshot_id, {MEASURES},
        count(*) OVER (PARTITION BY dam_id) AS n_delivered
    FROM usable QUALIFY row_number()
        OVER (PARTITION BY dam_id ORDER BY date DESC, snapshot_id DESC, reading_id DESC) = 1"""

STREAM_LOW_STORAGE_ALERTS = f"""
    WITH {DELIVERIES}
    SELECT dam_id, date, percentage_full, lag(date) OVER by_date AS previous_date,
        lag(percentage_full) OVER by_date AS previous_percentage_full
    FROM winners WHERE percentage_full IS NOT NULL
    WINDOW by_date AS (PARTITION BY dam_id ORDER BY date)
    QUALIFY percentage_full < 30 AND previous_percentage_full >= 30"""

STREAM_REPLY_HEALTH = """
    SELECT to_timestamp(floor(epoch_us(replied_at) / 3e8) * 300) AS period_start,
        count(*) AS n_replies,
        count(*) FILTER (status_code = 200) AS n_ok,
        count(*) FILTER (status_code = 204) AS n_no_data,
        count(*) FILTER (status_code = 408) AS n_throttled,
        count(*) FILTER (status_code = 422) AS n_rejected,
        count(*) FILTER (status_code IS NULL) AS n_unreachable,
        count(*) FILTER (status_code NOT IN (200, 204, 408, 422)) AS n_other
    FROM (SELECT DISTINCT * FROM api_replies) GROUP BY ALL"""

STREAM_ARRIVAL_MATCHING = f"""
    WITH {NOTIFICATION_RECORDS}
    SELECT object_key, landed_at, count(DISTINCT event_id) AS n_events,
        min(emitted_at) AS first_announced_at,
        CASE WHEN n_events = 0 THEN 'unannounced'
            WHEN first_announced_at > landed_at + INTERVAL 10 MINUTES THEN 'late'
            ELSE 'on_time' END AS status
    FROM landing_objects LEFT JOIN notice_records USING (bucket, object_key)
    GROUP BY object_key, landed_at"""

STREAM_ROUTE_EVENTS = f"""
    WITH {MARKED_EVENTS}
    SELECT event_id, unnest(['collect', 'notify']) AS target, 'start_collection' AS rule, emitted_at
    FROM marked_events WHERE is_trigger
    UNION ALL SELECT event_id, 'notify', 'analysis_succeeded', emitted_at
    FROM marked_events WHERE is_success"""
