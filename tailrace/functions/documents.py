"""Accessors for the VARIANTs that :mod:`tailrace.functions.parsing` produces from strict JSON.

``from_json`` returns null for missing fields, JSON nulls and type mismatches alike, and accepts
single quotes. A VARIANT distinguishes them: a missing field is SQL null, a JSON null is a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.functions.parsing import (
    DEEP_MARK,
    NAME_MARK,
    NUMBER_MARK,
    JSON_STRING_PATTERN,
    bind,
)

_WHITESPACE = " \t\r\n"
_EMPTY_VALUE_PATTERN = (
    r'\A\s*(?:null|false|-?0(?:\.0+)?(?:[eE][+-]?[0-9]+)?|""|\[\s*\]|\{\s*\})\s*\z'
)
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_MARKER_PATTERN = rf'"{NUMBER_MARK}([^"]++)"|"{NAME_MARK}\w++":({JSON_STRING_PATTERN}),"{NAME_MARK}\w++="'


def json_type(valid_json: Column) -> Column:
    """Return the type of valid JSON text: object, array, string, number, boolean or null."""
    first_char = F.substring(F.ltrim(valid_json, F.lit(_WHITESPACE)), 1, 1)
    type_map = F.create_map(
        *(F.lit(item) for pair in _TYPE_BY_FIRST_CHAR.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(type_map, first_char), F.lit("number"))


def variant_type(value: Column) -> Column:
    """Return the JSON type of a VARIANT, using the same names as :func:`json_type`."""
    return (
        F.when(array_elements(value).isNotNull(), "array")
        .when(object_members(value).isNotNull(), "object")
        .otherwise(json_type(F.replace(F.to_json(value), F.lit(f'"{NUMBER_MARK}'))))
    )


def variant_to_json(value: Column) -> Column:
    """Serialize a VARIANT to JSON without losing numeric precision."""

    def decode_segment(segment: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, segment).otherwise(
            F.unhex(segment).cast("string")
        )

    def decode_markers(text: Column) -> Column:
        decoded = F.array_join(
            F.transform(F.split(text, f'"?{DEEP_MARK}"?'), decode_segment), ""
        )
        has_marker = (
            text.contains(NUMBER_MARK)
            | text.contains(NAME_MARK)
            | text.contains(DEEP_MARK)
        )
        return F.when(
            has_marker, F.regexp_replace(decoded, _MARKER_PATTERN, "$1$2")
        ).otherwise(text)

    return bind(F.to_json(value), decode_markers)


def is_empty_value(valid_json: Column) -> Column:
    """Check whether valid JSON text is null, false, zero, or an empty string, array or object."""
    return valid_json.rlike(_EMPTY_VALUE_PATTERN)


def object_members(value: Column) -> Column:
    """Return an object's members as a map of VARIANTs; null for any other value."""
    return value.try_cast("map<string,variant>")


def explode_members(df: DataFrame, column: str) -> DataFrame:
    """Explode an :func:`object_members` column into one ``field``, ``value`` row per member."""
    key = F.col("field")
    has_marker = F.col("field").startswith(NAME_MARK)
    long_name = F.col(column)[F.rtrim(key, F.lit("="))].cast("string")
    return (
        df.select("*", F.explode(column).alias("field", "value"))
        .filter(~has_marker | key.endswith("="))
        .withColumn("field", F.when(has_marker, long_name).otherwise(key))
        .drop(column)
    )


def get_member(value: Column, name: str) -> Column:
    """Return an object member by name; null if it is missing or the value is not an object."""
    return F.try_variant_get(value, f'$["{name}"]', "variant")


def array_elements(value: Column) -> Column:
    """Return an array's elements as VARIANTs; null for any other value."""
    return value.try_cast("array<variant>")


def get_string_value(value: Column) -> Column:
    """Return the value of a JSON string; null for any other type, including numbers."""
    text = value.try_cast("string")
    return F.when(
        F.to_json(value).startswith('"') & ~text.startswith(NUMBER_MARK), text
    )
