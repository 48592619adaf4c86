"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference SQL is deliberately naive and unoptimised, and defines its own constants, so that it
stays independent of the Spark code it validates.
"""

MEASURE_NAMES = (
    "storage_volume",
    "percentage_full",
    "storage_inflow",
    "storage_release",
)
HORIZON_DAYS = {"12_months": 365, "5_years": 1825, "20_years": 7300}
TODAY = "DATE '2024-11-15'"


def per_measure(template: str, separator: str = ", ") -> str:
    """Render a template for each measure ``{m}``."""
    return separator.join(template.format(m=measure) for measure in MEASURE_NAMES)


def per_average(template: str, separator: str = ", ") -> str:
    """Render a template for each measure ``{m}`` and each horizon ``{h}`` of ``{days}`` days."""
    return separator.join(
        template.format(m=measure, h=horizon, days=days)
        for measure in MEASURE_NAMES
        for horizon, days in HORIZON_DAYS.items()
    )


def averages(as_of: str = TODAY) -> str:
    """Build the aggregate expressions for the twelve averages over the table aliased ``h``."""
    horizon_filter = f"FILTER (h.date >= {as_of} - {{days}})"
    return per_average(
        f"(sum(h.{{m}}) {horizon_filter})::DOUBLE / count(h.{{m}}) {horizon_filter} AS avg_{{m}}_{{h}}"
    )


def day_of(text: str) -> str:
    """Parse the ``YYYY-MM-DD`` prefix of a string as a date, or return null if invalid."""
    return f"""CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND left({text}, 4) <> '0000' THEN try_cast(left({text}, 10) AS DATE) END"""


def try_parse_json(text: str) -> str:
    """Parse strict JSON, or return null. DuckDB's own parser accepts NaN and trailing commas."""
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({without_strings}, ',\s*[\]}}]|nan|inf', 'i')"
    return (
        f"CASE WHEN json_valid({text}) AND NOT {is_nonstandard} THEN {text}::JSON END"
    )


def is_empty(value: str) -> str:
    """Check whether a JSON value is null, false, zero or empty."""
    return f"""(json({value})::VARCHAR IN ('null', 'false', '""', '[]', '{{}}')
        OR coalesce(try_cast(json({value})::VARCHAR AS DOUBLE) = 0, false))"""


def json_type_name(value: str) -> str:
    """Map a JSON value to its type name."""
    return f"""CASE coalesce(json_type({value}), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END"""


def unnest_with_position(array: str, position_alias: str, element_alias: str) -> str:
    """Unnest an array into its elements and their zero-based positions."""
    return f"(generate_subscripts({array}, 1) - 1)::INT AS {position_alias}, unnest({array}) AS {element_alias}"


def select_upserted_history(updates: str) -> str:
    """Select the history after an upsert of ``updates``."""
    return f"""
        SELECT dam_id, date, {MEASURES} FROM dam_resources ANTI JOIN {updates} USING (dam_id, date)
        UNION ALL SELECT dam_id, date, {MEASURES} FROM {updates}"""


def select_latest_per_day(relation: str, order_by: str) -> str:
    """Select the latest row per dam and date, by the comma-separated ``order_by`` columns."""
    order_by_desc = ", ".join(f"{column} DESC" for column in order_by.split(", "))
    return f"""SELECT * FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY dam_id, date ORDER BY {order_by_desc}) = 1"""


def select_latest_and_history(latest: str, loads: str, updates: str) -> str:
    """Select the snapshot table (overwritten if ``loads`` has rows) and the upserted history."""
    return f"""
        SELECT 'latest_data' AS table_name, dam_id, dam_name, date, {MEASURES} FROM {latest}
        UNION ALL SELECT 'latest_data', * FROM latest_data WHERE NOT EXISTS (SELECT * FROM {loads})
        UNION ALL SELECT 'dam_resources', dam_id, NULL, date, {MEASURES}
        FROM ({select_upserted_history(updates)})"""


def select_dam_and_overall_averages(history: str, dam_ids: str) -> str:
    """Select per-dam averages for ``dam_ids`` and the overall averages, labelled by ``scope``."""
    return f"""
        SELECT 'dam' AS scope, dam_id, {TODAY} AS analysis_date, {averages()}
        FROM ({dam_ids}) LEFT JOIN {history} h USING (dam_id)
        WHERE dam_id IS NOT NULL GROUP BY dam_id
        UNION ALL SELECT 'overall', NULL, {TODAY}, {averages()} FROM {history} h"""


MEASURES = per_measure("{m}")
AVERAGES = per_average("avg_{m}_{h}")

HORIZONS = "horizons(horizon, cutoff) AS (VALUES {})".format(
    ", ".join(f"('{name}', {TODAY} - {days})" for name, days in HORIZON_DAYS.items())
)

MEASURE_VALUES = "measure_values AS ({})".format(
    per_measure(
        "SELECT dam_id, date, '{m}' AS measure, {m} AS value FROM dam_resources",
        " UNION ALL ",
    )
)

DELIVERIES = f"""
    usable AS (
        SELECT * FROM (SELECT * REPLACE ({day_of("date")} AS date) FROM staged_readings)
        WHERE dam_id IS NOT NULL AND date IS NOT NULL),
    winners AS ({select_latest_per_day("usable", "snapshot_id, reading_id")}),
    newest AS (
        SELECT * FROM usable WHERE snapshot_id = (SELECT max(snapshot_id) FROM staged_readings)),
    newest_winners AS ({select_latest_per_day("newest", "reading_id")})"""

_CAST_MEASURE = r"""CASE WHEN regexp_full_match(reading ->> '{m}',
    '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    THEN try_cast(reading ->> '{m}' AS DECIMAL(18, 4)) END AS {m}"""

_MEASURE_ERRORS = """
    SELECT source, seq, dam_pos, resource_pos, '{m}',
        if(json_exists(reading, '$.{m}'), 'bad_value', 'missing')
    FROM readings WHERE json_type(reading) = 'OBJECT' AND {m} IS NULL
        AND json_type(reading, '$.{m}') IS DISTINCT FROM 'NULL'"""

# Must follow a responses(source, seq, response) CTE in the same WITH clause.
READINGS_AND_ERRORS = f"""
    entries AS (
        SELECT source, seq, {unnest_with_position("json_extract(response, '$.dams[*]')", "dam_pos", "entry")}
        FROM responses),
    readings AS (
        SELECT *, entry ->> 'dam_id' AS dam_id, entry ->> 'dam_name' AS dam_name,
            {day_of("(reading ->> 'date')")} AS date, {per_measure(_CAST_MEASURE)}
        FROM (
            SELECT *, {unnest_with_position("json_extract(entry, '$.resources[*]')", "resource_pos", "reading")}
            FROM entries)),
    defects(source, seq, dam_pos, resource_pos, field, reason) AS (
        SELECT source, seq, NULL::INT, NULL::INT, NULL::VARCHAR, 'not_object' FROM responses
        WHERE json_type(response) IS DISTINCT FROM 'OBJECT'
        UNION ALL SELECT source, seq, NULL, NULL, 'dams', 'not_array' FROM responses
        WHERE json_type(response, '$.dams') <> 'ARRAY'
        UNION ALL SELECT source, seq, dam_pos, NULL, NULL, 'not_object' FROM entries
        WHERE json_type(entry) IS DISTINCT FROM 'OBJECT'
        UNION ALL SELECT source, seq, dam_pos, NULL, 'resources', 'not_array' FROM entries
        WHERE json_type(entry, '$.resources') <> 'ARRAY'
        UNION ALL SELECT source, seq, dam_pos, NULL, field,
            if(json_exists(entry, '$.' || field), 'bad_value', 'missing')
        FROM (SELECT *, unnest(['dam_id', 'dam_name']) AS field FROM entries)
        WHERE json_array_length(entry, '$.resources') > 0
            AND json_type(entry, '$.' || field) IS DISTINCT FROM 'VARCHAR'
        UNION ALL SELECT source, seq, dam_pos, resource_pos, NULL, 'not_object' FROM readings
        WHERE json_type(reading) IS DISTINCT FROM 'OBJECT'
        UNION ALL SELECT source, seq, dam_pos, resource_pos, 'date',
            if(json_exists(reading, '$.date'), 'bad_value', 'missing')
        FROM readings WHERE json_type(reading) = 'OBJECT' AND date IS NULL
        UNION ALL {per_measure(_MEASURE_ERRORS, " UNION ALL ")})"""

LANDED_FILES = f"""
    files AS (SELECT *, {try_parse_json("content")} AS document FROM landing_objects),
    responses AS (
        SELECT object_key AS source, {unnest_with_position("json_extract(document, '$[*]')", "seq", "response")}
        FROM files),
    {READINGS_AND_ERRORS},
    verdicts AS (
        SELECT *, CASE
            WHEN document IS NULL THEN 'unreadable'
            WHEN {is_empty("document")} THEN 'empty'
            WHEN json_type(document) <> 'ARRAY' OR object_key IN (SELECT source FROM defects)
                THEN 'malformed'
            ELSE 'accepted' END AS verdict
        FROM files),
    accepted_readings AS (
        SELECT landed_at, object_key, seq, dam_pos, resource_pos, dam_id, dam_name, date, {MEASURES}
        FROM readings JOIN verdicts ON source = object_key WHERE verdict = 'accepted'),
    file_winners AS (
        {select_latest_per_day("accepted_readings", "landed_at, object_key, seq, dam_pos, resource_pos")})"""

NOTIFICATION_RECORDS = f"""
    notice_records AS (
        SELECT event_id, record_pos, emitted_at,
            item.s3.bucket.name AS bucket, item.s3.object.key AS object_key
        FROM (
            SELECT *, {unnest_with_position("records", "record_pos", "item")}
            FROM (SELECT DISTINCT * FROM file_events)))"""

PROCESSED_RECORDS = f"""
    {LANDED_FILES}, {NOTIFICATION_RECORDS},
    tried AS (
        SELECT emitted_at, event_id, record_pos, object_key,
            CASE WHEN verdict IS NULL THEN 'missing'
                WHEN verdict = 'accepted' THEN 'loaded' ELSE 'rejected' END AS alone
        FROM notice_records LEFT JOIN verdicts USING (bucket, object_key)),
    handled AS (
        SELECT emitted_at, event_id, record_pos, object_key, if(EXISTS (
            SELECT * FROM tried e
            WHERE e.event_id = t.event_id AND e.record_pos < t.record_pos AND e.alone <> 'loaded'
        ), 'skipped', alone) AS outcome
        FROM tried t)"""

MARKED_EVENTS = f"""
    marked_events AS (
        SELECT *,
            (document ->> 'source') = 'lambda_trigger'
                AND (document ->> 'detail-type') = 'SecretUpdated' AS is_trigger,
            (document ->> 'source') = 'aws.glue'
                AND (document ->> 'detail-type') = 'Glue Job State Change'
                AND (document ->> '$.detail.state') = 'SUCCEEDED'
                AND (document ->> '$.detail.jobName') = 'latest_dam_data_etl' AS is_success
        FROM (SELECT DISTINCT *, {try_parse_json("envelope")} AS document FROM bus_events))"""
