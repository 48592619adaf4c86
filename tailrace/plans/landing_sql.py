"""DuckDB SQL equivalents of the queries in :mod:`tailrace.plans.landing`."""

from tailrace.plans.shared_sql import LANDED_FILES, MEASURES, json_type_name

LANDING_INVENTORY = """
    SELECT object_key,
        regexp_extract(object_key, '^(.*)/', 1, 's') AS folder,
        string_split(object_key, '/')[-1] AS file_name,
        coalesce(strlen(content), 0) AS n_bytes
    FROM landing_objects"""

LANDING_CONTENT_SCAN = f"""
    WITH {LANDED_FILES}
    SELECT object_key,
        CASE WHEN coalesce(content, '') = '' THEN 'no_content'
            WHEN document IS NULL THEN 'text' ELSE 'json' END AS kind,
        if(kind = 'json', {json_type_name("document")}, NULL) AS json_type,
        coalesce(length(content), 0) AS n_chars
    FROM files"""

READ_JSON_SNAPSHOT = f"""
    WITH {LANDED_FILES}
    SELECT object_key, seq, landed_at, {json_type_name("response")} AS json_type,
        CASE WHEN json_type(response, '$.dams') = 'ARRAY'
            THEN json_array_length(response, '$.dams')::BIGINT END AS n_entries,
        coalesce(response::VARCHAR, 'null') AS response
    FROM responses JOIN files ON source = object_key"""

SNAPSHOT_ADMISSION = f"""
    WITH {LANDED_FILES}
    SELECT object_key, verdict,
        if(verdict = 'accepted', json_array_length(document)::BIGINT, NULL) AS n_responses,
        if(verdict = 'accepted', (SELECT count(*) FROM readings WHERE source = object_key), NULL)
            AS n_readings
    FROM verdicts"""

VALIDATE_PAYLOAD = f"""
    WITH {LANDED_FILES}
    SELECT source AS object_key, seq, dam_pos, resource_pos, field, reason FROM defects"""

FLATTEN_PAYLOAD = f"""
    WITH {LANDED_FILES}
    SELECT source AS object_key, seq, dam_pos, resource_pos, dam_id, dam_name, date, {MEASURES}
    FROM readings ANTI JOIN defects USING (source, seq)"""

PAYLOAD_FIELD_CENSUS = f"""
    WITH {LANDED_FILES},
    objects AS (
        SELECT source, 'response' AS level, response AS item FROM responses
        UNION ALL SELECT source, 'dam', entry FROM entries
        UNION ALL SELECT source, 'reading', reading FROM readings),
    found AS (
        SELECT source, level, unnest(json_keys(item)) AS field,
            unnest(json_extract(item, '$.*')) AS value
        FROM objects WHERE json_type(item) = 'OBJECT')
    SELECT level, field, {json_type_name("value")} AS json_type, count(*) AS n_values,
        count(DISTINCT source) AS n_files, min(landed_at) AS first_seen, max(landed_at) AS last_seen
    FROM found JOIN files ON source = object_key GROUP BY ALL"""
