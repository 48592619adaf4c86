"""DuckDB SQL equivalents of the queries in :mod:`tailrace.plans.collection`."""

from tailrace.plans.shared_sql import (
    READINGS_AND_ERRORS,
    select_dam_and_overall_averages,
    select_latest_and_history,
    is_empty,
    select_latest_per_day,
    try_parse_json,
    select_upserted_history,
)

_OUTCOMES = f"""
    tries AS (
        SELECT *, coalesce(
            status_code NOT IN (204, 408) AND (status_code <> 200 OR document IS NOT NULL), false
        ) AS is_final
        FROM (
            SELECT run_id, dam_id, unnest([1, 2, 3]) AS attempt
            FROM collection_runs, (SELECT DISTINCT dam_id FROM dams WHERE dam_id IS NOT NULL))
        LEFT JOIN (SELECT DISTINCT *, {try_parse_json("body")} AS document FROM api_replies)
        USING (run_id, dam_id, attempt)),
    outcomes AS (
        SELECT run_id, dam_id, attempt AS attempts, status_code,
            CASE WHEN NOT is_final THEN 'exhausted' WHEN status_code = 200 THEN 'ok'
                WHEN status_code = 422 THEN 'rejected' ELSE 'http_error' END AS outcome,
            outcome = 'ok' AND NOT {is_empty("document")} AS lands,
            if(lands, tries.body, NULL) AS body
        FROM tries WHERE is_final OR attempt = 3
        QUALIFY row_number() OVER (PARTITION BY run_id, dam_id ORDER BY attempt) = 1)"""

BUILD_REQUEST_URLS = """
    SELECT dam_id, 'https://api.example.invalid/v1/dams/' || dam_id || '/resources/latest' AS url
    FROM dams WHERE dam_id IS NOT NULL"""

FETCH_LATEST_PER_KEY = f"WITH {_OUTCOMES} SELECT * FROM outcomes"

FETCH_RETRY_OUTCOMES = f"WITH {_OUTCOMES} SELECT * EXCLUDE (lands, body) FROM outcomes"

PARSE_RESPONSE_JSON = f"""
    WITH responses AS (
        SELECT DISTINCT run_id, dam_id, attempt, [run_id, attempt] AS source, dam_id AS seq,
            {try_parse_json("body")} AS response
        FROM api_replies WHERE status_code = 200),
    {READINGS_AND_ERRORS}
    SELECT run_id, dam_id, attempt,
        CASE WHEN response IS NULL THEN 'invalid' WHEN {is_empty("response")} THEN 'empty'
            WHEN faulty THEN 'malformed' ELSE 'usable' END AS kind,
        if(kind = 'usable', len(json_extract(response, '$.dams[*]')), NULL) AS n_entries,
        if(kind = 'usable', coalesce(n, 0), NULL) AS n_readings,
        if(kind = 'usable', newest, NULL) AS newest_date
    FROM responses
    LEFT JOIN (SELECT DISTINCT source, seq, true AS faulty FROM defects) USING (source, seq)
    LEFT JOIN (SELECT source, seq, count(*) AS n, max(date) AS newest FROM readings GROUP BY ALL)
    USING (source, seq)"""

COLLECT_SNAPSHOTS = f"""
    WITH {_OUTCOMES}
    SELECT run_id, dam_id, attempts AS attempt, body AS response
    FROM outcomes JOIN dams USING (dam_id) WHERE lands"""

COLLECTION_COMPLETENESS = f"""
    WITH {_OUTCOMES}, asked AS (SELECT run_id, lands FROM outcomes JOIN dams USING (dam_id))
    SELECT *, n_succeeded = n_registry AS complete FROM (
        SELECT run_id, started_at,
            (SELECT count(*) FROM dams) AS n_registry,
            (SELECT count(*) FROM asked WHERE run_id = r.run_id AND lands) AS n_succeeded,
            (SELECT count(*) FROM asked WHERE run_id = r.run_id AND NOT lands) AS n_failed,
            (SELECT count(*) FROM dams WHERE dam_id IS NULL) AS n_without_id
        FROM collection_runs r)"""

COLLECTION_FAILURE_STREAKS = f"""
    WITH {_OUTCOMES}
    SELECT dam_id, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS n_runs,
        max(run_id) = (SELECT max(run_id) FROM collection_runs) AS ongoing
    FROM (
        SELECT *, row_number() OVER (PARTITION BY dam_id ORDER BY run_id)
            - row_number() OVER (PARTITION BY dam_id, lands ORDER BY run_id) AS stretch
        FROM outcomes)
    WHERE NOT lands GROUP BY dam_id, stretch HAVING count(*) >= 2"""

_LOADED_RUNS = f"""
    {_OUTCOMES},
    responses AS (
        SELECT run_id AS source, dam_id AS seq, body::JSON AS response FROM outcomes WHERE lands),
    {READINGS_AND_ERRORS},
    loaded AS (SELECT * FROM readings WHERE source NOT IN (SELECT source FROM defects)),
    winners AS ({select_latest_per_day("loaded", "source, seq, dam_pos, resource_pos")})"""

LOAD_COLLECTED_SNAPSHOTS = f"""
    WITH {_LOADED_RUNS},
    loads AS (SELECT source FROM responses EXCEPT SELECT source FROM defects),
    last_run AS (
        SELECT loaded.* FROM loaded JOIN dams ON seq = dams.dam_id
        WHERE source = (SELECT max(source) FROM loads))
    {select_latest_and_history("last_run", "loads", "winners")}"""

COLLECT_LOAD_ANALYSE = f"""
    WITH {_LOADED_RUNS},
    history AS ({select_upserted_history("winners")})
    {select_dam_and_overall_averages("history", "SELECT dam_id FROM dams UNION SELECT dam_id FROM history")}"""
