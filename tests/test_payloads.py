"""Tests for strict JSON parsing and response validation. Malformed payloads are synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tailrace.frames import create_literal_df
from tailrace.functions.dates import parse_date_prefix
from tailrace.functions.parsing import MAX_DEPTH
from tailrace.operators import payloads
from tailrace.schemas import LANDING_OBJECTS
from tests.support import (
    NOON,
    canonical_json,
    day,
    frame,
    reading,
    response,
    rows_of,
    make_snapshot_json,
)

VALID_RESPONSE = response("d", reading("2024-11-15"))


@pytest.fixture
def files(spark):
    """Return a factory that builds a DataFrame of files, each keyed by its content."""
    return lambda texts: create_literal_df(
        spark, [(t, t) for t in texts], "key string, content string"
    )


def with_volume(literal):
    return make_snapshot_json(response("d", reading("2024-11-15", "@"))).replace(
        '"@"', literal
    )


def test_classification_requires_a_single_strict_json_value(files):
    valid = {" \n[1]\t\r": "array", "-0.5e3": "number", '"]"': "string", "null": "null"}
    valid |= {"true": "boolean", '{"a": 1, "a": 2}': "object", '{"": []}': "object"}
    invalid = [
        "1 2",
        "1,2",
        "1]",
        "1],[2",
        "{} x",
        "{}}",
        "[1,]",
        "{'a': 1}",
        "NaN",
        "[Infinity]",
    ]
    invalid += ["01e5", "{1e5: 1}", "[1e5e5]", "[--1e5]", "[1.e5]", "1e", '[""1e5]']
    invalid += [
        "01",
        "1.",
        "+1",
        '"a\tb"',
        "﻿{}",
        "{}\x00",
        "{}\x0c",
        "{} // note",
        " ",
        "TRUE",
    ]
    actual = rows_of(
        payloads.classify_contents(files([*valid, *invalid])), "key", "json_type"
    )
    assert dict(actual) == {**valid, **dict.fromkeys(invalid)}


def test_validate_files_assigns_expected_verdicts(files):
    expected = {
        **dict.fromkeys(
            [None, "", "[", make_snapshot_json(VALID_RESPONSE) + "]"], "unreadable"
        ),
        **dict.fromkeys(
            ["[]", " { } ", "null", "false", "0", "-0.00e7", '""'], "empty"
        ),
        **dict.fromkeys(
            ["true", "0.01", '" "', "[null]", "[[]]", json.dumps(VALID_RESPONSE)],
            "malformed",
        ),
        **dict.fromkeys(
            [
                make_snapshot_json(VALID_RESPONSE, {"dams": None}),
                make_snapshot_json({"dams": "[]"}),
            ],
            "malformed",
        ),
        **dict.fromkeys(["[{}]", '[{"Dams": 1}]'], "accepted"),
        **dict.fromkeys(['[{"dams": []}]', '[{"dams": [{}]}]'], "accepted"),
    }
    assert (
        dict(rows_of(payloads.validate_files(files(expected)), "key", "verdict"))
        == expected
    )


def test_measures_round_half_away_from_zero(files):
    expected = {
        "1.00005": "1.0001",
        "-1.00005": "-1.0001",
        "1.000049999999999999999999": "1",
        '"905.25"': "905.25",
        "5e-05": "0.0001",
        '"-2.5E+3"': "-2500",
        "99999999999999.99994": "99999999999999.9999",
        "9.99999999999999999e13": "99999999999999.9999",
        "1.23456789012345678e13": "12345678901234.5678",
        "0.00004" + "9" * 40: "0",
        "-0.00005" + "0" * 2000: "-0.0001",
        '"0e999"': "0",
        '"1e-999999999"': "0",
        '"0.' + "0" * 60 + '1"': "0",
    }
    contents = {
        with_volume(literal): Decimal(value) for literal, value in expected.items()
    }
    actual = rows_of(
        payloads.flatten_valid_responses(files(contents)), "key", "storage_volume"
    )
    assert dict(actual) == contents


def test_rejects_invalid_measure_values(files):
    literals = [
        "99999999999999.99995",
        "1e14",
        "1e400",
        '"1e999999999"',
        "true",
        "[1]",
        "{}",
    ]
    literals += [
        '""',
        '" 1"',
        '"1\\n"',
        '"+1"',
        '"01"',
        '".5"',
        '"1."',
        '"NaN"',
        '"1d"',
        '"١"',
    ]
    contents = list(map(with_volume, literals))
    actual = rows_of(
        payloads.list_validation_errors(files(contents)), "key", "field", "reason"
    )
    assert actual == sorted(
        (content, "storage_volume", "bad_value") for content in contents
    )


def test_validation_errors_report_position_and_field(files):
    incomplete = {"Date": "2024-11-15", "storage_volume": 1, "percentage_full": None}
    content = make_snapshot_json(
        VALID_RESPONSE,
        None,
        {"dams": {}},
        {
            "dams": [
                7,
                {"resources": None},
                {"dam_id": 7, "resources": [reading(None), []]},
            ]
        },
        response("d", {**incomplete, "storage_inflow": "x"}),
    )
    assert rows_of(payloads.list_validation_errors(files([content])).drop("key")) == [
        (1, None, None, None, "not_object"),
        (2, None, None, "dams", "not_array"),
        (3, 0, None, None, "not_object"),
        (3, 1, None, "resources", "not_array"),
        (3, 2, None, "dam_id", "bad_value"),
        (3, 2, None, "dam_name", "missing"),
        (3, 2, 0, "date", "bad_value"),
        (3, 2, 1, None, "not_object"),
        (4, 0, 0, "date", "missing"),
        (4, 0, 0, "storage_inflow", "bad_value"),
        (4, 0, 0, "storage_release", "missing"),
    ]
    assert rows_of(
        payloads.flatten_valid_responses(files([content])), "seq", "dam_id"
    ) == [(0, "d")]


def test_duplicate_json_keys_use_last_value(files):
    content = with_volume('"bad", "storage_volume": 2').replace(
        '{"dams"', '{"dams": 0, "dams"'
    )
    assert rows_of(
        payloads.flatten_valid_responses(files([content])), "storage_volume"
    ) == [(2,)]


def test_explode_preserves_all_elements_and_values(files):
    items = [
        None,
        1.5,
        'a "b"\n𝄞',
        [],
        {"dams": [1, 2], "note": None},
        {"dams": None},
        None,
    ]
    exploded_df = payloads.explode_json_arrays(files([json.dumps(items), "[]", "{}"]))
    actual = rows_of(
        exploded_df.filter("seq IS NOT NULL"), "seq", "n_entries", "response"
    )
    assert [json.loads(text) for *_, text in actual] == items
    assert [n_entries for _, n_entries, _ in actual] == [
        None,
        None,
        None,
        None,
        2,
        None,
        None,
    ]
    assert rows_of(exploded_df.filter("seq IS NULL"), "key") == [("{}",)]
    assert canonical_json(actual[5][2]) == '{"dams": null}'


def test_explode_preserves_numeric_precision(files):
    literals = ["1e400", "-1.5E-400", "1" * 60, '"1e5,"', '{"a\\" 1e5]":[2e0]}']
    exploded_df = payloads.explode_json_arrays(files([f"[{' , '.join(literals)}]"]))
    assert rows_of(exploded_df, "seq", "response") == list(enumerate(literals))
    assert rows_of(exploded_df.filter("seq < 3"), "json_type") == [("number",)] * 3
    numeric_id_json = make_snapshot_json(VALID_RESPONSE).replace('"d"', "1e5")
    assert rows_of(
        payloads.list_validation_errors(files([numeric_id_json])), "field"
    ) == [("dam_id",)]


@pytest.mark.parametrize(
    ("name", "value"),
    [
        pytest.param("note", f'"{"x" * 21_000_000}"', id="long string"),
        pytest.param("n" * 60_000, "1e5", id="long name"),
        pytest.param("deep", "[" * 1100 + "]" * 1100, id="deep"),
        pytest.param(
            "deep", '[{"é]":' * 20_000 + "1e400" + "},[[2]]]" * 20_000, id="deeper"
        ),
        *(
            pytest.param("n", "[" * n + "]" * n, id=str(n))
            for n in (MAX_DEPTH - 3, MAX_DEPTH - 2)
        ),
    ],
)
def test_parser_limits_are_not_treated_as_syntax_errors(spark, name, value):
    extra_json = f'{{"{name}":{value}}}'
    rows = [("sound", "b", NOON, f"[{extra_json}, {json.dumps(VALID_RESPONSE)}]")]
    rows += [
        ("lax", "b", NOON, f"[{extra_json}, 'a']"),
        ("short", "b", NOON, f"[{extra_json}"),
    ]
    objects_df = frame(spark, LANDING_OBJECTS, rows)
    verdicts = rows_of(payloads.validate_files(objects_df), "object_key", "verdict")
    assert verdicts == [
        ("lax", "unreadable"),
        ("short", "unreadable"),
        ("sound", "accepted"),
    ]
    objects_df = frame(spark, LANDING_OBJECTS, rows[:1])
    ((actual_json,),) = rows_of(
        payloads.explode_json_arrays(objects_df).filter("seq = 0"), "response"
    )
    fields = rows_of(
        payloads.profile_fields(payloads.extract_payload_objects(objects_df)),
        "level",
        "field",
    )
    assert (actual_json == extra_json, ("response", name) in fields, len(fields)) == (
        True,
        True,
        10,
    )


def test_oversized_value_raises_error_with_file_name(spark):
    oversized_json = F.concat(F.lit('["'), F.repeat("bucket", 2**27), F.lit('"]'))
    objects_df = frame(spark, LANDING_OBJECTS, [("huge.json", "b")]).withColumn(
        "content", oversized_json
    )
    with pytest.raises(Exception, match="too large to be read.*huge.json"):
        rows_of(payloads.validate_files(objects_df), "verdict")


def test_parse_date_prefix_accepts_only_valid_iso_dates(spark):
    valid = [
        "0001-01-01",
        "1582-10-10",
        "2024-02-29T23:59:59-12:00",
        "9999-12-31",
        "2024-11-1599",
    ]
    invalid = [
        "0000-01-01",
        "2023-02-29",
        "2024-13-01",
        "2024-1-1",
        "2024",
        " 2024-11-15",
        "",
        None,
    ]
    invalid += ["+2024-11-15", "12024-11-15", "２０２４-11-15", "x\n2024-11-15"]
    input_df = create_literal_df(
        spark, [(text,) for text in valid + invalid], "text string"
    )
    actual = dict(rows_of(input_df.select("text", parse_date_prefix(F.col("text")))))
    assert actual == {
        **{text: day(text[:10]) for text in valid},
        **dict.fromkeys(invalid),
    }


def test_profile_fields_classifies_all_numeric_literals_as_number(spark):
    content = '[{"n": 1}, {"n": -0.5}, {"n": 1e400}, {"n": 99999999999999999999}, {"n": "1"}, 7]'
    objects_df = frame(spark, LANDING_OBJECTS, [("k", "b", NOON, content)])
    profile_df = payloads.profile_fields(payloads.extract_payload_objects(objects_df))
    assert rows_of(profile_df, "json_type", "n_values") == [
        ("number", 4),
        ("string", 1),
    ]
