"""Fuzz payload validation against a pure-Python reference using mutated synthetic snapshots."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest

from tailrace.frames import create_literal_df
from tailrace.operators.payloads import validate_files, flatten_accepted_files
from tailrace.series import MEASURES
from tailrace.sources import response_cuts
from tests.awkward_data import EdgeCaseGenerator
from tests.support import sort_rows, rows_of

MUTATION_CHARS = [*"[]{},:\"\\'-+.eE0159 \t\n/ux"]
MUTATION_CHARS += ["null", "true", '"dams":[],', '"date":0,', "\\u0061", ""]


def damaged_snapshot(draw):
    text = json.dumps(
        [draw.response() for _ in range(draw.randrange(3))], ensure_ascii=False
    )
    for _ in range(draw.randrange(3)):
        offset = draw.choice([0, len(text), *draw.choices(range(len(text) + 1), k=12)])
        text = (
            text[:offset]
            + draw.choice(MUTATION_CHARS)
            + text[offset + draw.randrange(2) :]
        )
    return text


def require_type(value, expected_type):
    if not isinstance(value, expected_type):
        raise ValueError(value)
    return value


def measure(value):
    if value is None:
        return None
    if isinstance(value, str) and re.fullmatch(
        r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", value
    ):
        value = Decimal(value)
    if require_type(value, Decimal).copy_abs() >= Decimal("99999999999999.99995"):
        raise ValueError(value)
    return value.quantize(Decimal("0.0001"), ROUND_HALF_UP)


def extract_readings(document):
    for seq, response in enumerate(require_type(document, list)):
        for dam_pos, entry in enumerate(
            require_type(require_type(response, dict).get("dams", []), list)
        ):
            for pos, item in enumerate(
                require_type(require_type(entry, dict).get("resources", []), list)
            ):
                date = dt.date.fromisoformat(
                    require_type(require_type(item, dict)["date"], str)[:10]
                )
                dam_fields = require_type(entry["dam_id"], str), require_type(
                    entry["dam_name"], str
                )
                yield seq, dam_pos, pos, *dam_fields, date, *(
                    measure(item[name]) for name in MEASURES
                )


def reference_parse_payload(text):
    try:
        document = json.loads(
            text, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except ValueError:
        return "unreadable", []
    if not document:
        return "empty", []
    try:
        return "accepted", list(extract_readings(document))
    except (KeyError, ValueError):
        return "malformed", []


def test_fuzzed_snapshots_match_reference_parser(spark, seed=0, count=4000):
    generator = EdgeCaseGenerator(seed)
    expected = {
        text: reference_parse_payload(text)
        for text in map(damaged_snapshot, [generator] * count)
    }
    files_df = create_literal_df(
        spark, [(text, text) for text in expected], "key string, content string"
    )
    validated_df = validate_files(files_df)

    verdicts = dict(rows_of(validated_df, "key", "verdict"))
    assert len(set(verdicts.values())) == 4
    assert [
        text for text, (verdict, _) in expected.items() if verdicts[text] != verdict
    ] == []
    readings = [(text, *row) for text, (_, rows) in expected.items() for row in rows]
    assert rows_of(flatten_accepted_files(validated_df)) == sort_rows(readings)


@pytest.mark.parametrize("piece_bytes", [1, 250])
def test_chunking_preserves_verdicts_and_readings(monkeypatch, piece_bytes):
    monkeypatch.setattr(response_cuts, "_SCAN_BYTES", 211)
    monkeypatch.setattr(response_cuts, "_HEAD_BYTES", 97)
    for text in map(damaged_snapshot, [EdgeCaseGenerator(piece_bytes)] * 800):
        verdicts, readings = set(), []
        content = pa.py_buffer(text.encode())
        for first_seq, part, chunk in response_cuts.split_content(content, piece_bytes):
            verdict, rows = reference_parse_payload(chunk)
            verdicts.add(verdict)
            first_dam, first_reading, _ = part or (0, 0, None)
            readings += [
                (first_seq + seq, first_dam + dam_pos, first_reading + pos, *values)
                for seq, dam_pos, pos, *values in rows
            ]
        worst_verdict = min(
            verdicts, key=["unreadable", "empty", "malformed", "accepted"].index
        )
        assert (
            worst_verdict,
            readings if worst_verdict == "accepted" else [],
        ) == reference_parse_payload(text)
