"""DuckDB SQL equivalents of the queries in :mod:`tailrace.plans.events`."""

from tailrace.plans.shared_sql import MARKED_EVENTS, NOTIFICATION_RECORDS


def _text(parent: str, name: str, default: str) -> str:
    return f"""CASE WHEN json_type({parent}) = 'OBJECT' THEN CASE
        WHEN NOT json_exists({parent}, '$."{name}"') THEN '{default}'
        WHEN json_type({parent}, '$."{name}"') = 'VARCHAR' THEN {parent} ->> '{name}' END END"""


FLATTEN_FILE_EVENTS = f"WITH {NOTIFICATION_RECORDS} SELECT * FROM notice_records"

NORMALIZE_EVENT_ENVELOPE = f"""
    WITH {MARKED_EVENTS}
    SELECT event_id, coalesce(json_type(document) = 'OBJECT', false) AS readable,
        {_text("document", "source", "Unknown Source")} AS source,
        {_text("document", "detail-type", "Unknown DetailType")} AS detail_type,
        CASE WHEN readable AND NOT json_exists(document, '$.detail') THEN '{{}}'
            WHEN json_type(document, '$.detail') = 'OBJECT'
            THEN document ->> 'detail' END AS detail,
        {_text("detail", "message", "No details provided.")} AS message
    FROM marked_events"""

FILTER_EVENT_PATTERN = f"""
    WITH {MARKED_EVENTS}
    SELECT event_id, emitted_at, envelope FROM marked_events WHERE is_success"""

TRIGGER_TO_SUCCESS_LATENCY = f"""
    WITH {MARKED_EVENTS}
    SELECT t.event_id, t.emitted_at AS triggered_at, s.event_id AS success_event_id,
        s.emitted_at AS succeeded_at,
        (epoch_us(s.emitted_at) - epoch_us(t.emitted_at)) / 1e6 AS latency_seconds
    FROM (SELECT * FROM marked_events WHERE is_trigger) t
    LEFT JOIN (SELECT * FROM marked_events WHERE is_success) s ON s.emitted_at > t.emitted_at
    QUALIFY row_number() OVER (PARTITION BY t.event_id ORDER BY s.emitted_at, s.event_id) = 1"""
