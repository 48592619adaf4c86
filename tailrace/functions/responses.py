"""Decode and validate an API response in a single pass, without a shuffle.

A response is ``{"dams": [{"dam_id", "dam_name", "resources": [{"date", <measures>}]}]}``. Elements
of ``dams`` are *entries* and elements of ``resources`` are *readings*. The decoded struct is::

    faults, entries[faults, dam_id, dam_name, readings[faults, values(date, <measures>)]]

where each ``faults`` lists that level's validation errors as ``(field, reason)``. The rules are:

* Responses, entries and readings must be objects (``not_object``).
* ``dams`` and ``resources`` must be arrays if present (``not_array``).
* An entry with readings must have a string id and name. A reading must have all four measures and
  a date string that starts with a valid date (``missing``, ``bad_value``).
* A measure must be null or a number, quoted or not, that fits the measure type (``bad_value``).

Other fields are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailrace.functions.dates import parse_date_prefix
from tailrace.functions.documents import get_string_value
from tailrace.functions.numbers import parse_measure
from tailrace.functions.parsing import bind
from tailrace.series import MEASURES

_RAW_RESPONSE_SCHEMA = "struct<dams:variant>"
_RAW_ENTRIES_SCHEMA = "array<struct<dam_id:variant,dam_name:variant,resources:variant>>"
_RAW_READINGS_SCHEMA = "array<map<string,string>>"
_ENTRY_FIELDS = ("dam_id", "dam_name")


@cache
def decode_response(column: str) -> Column:
    """Decode a VARIANT column of any shape into the struct described in the module docstring.

    Cached because the expression is slow to build and streaming jobs need it for every micro-batch.
    """
    return bind(F.col(column).try_cast(_RAW_RESPONSE_SCHEMA), _decode_response)


@cache
def decode_responses(column: str) -> Column:
    """Decode each element of a VARIANT column; null if the value is not an array."""
    return F.transform(
        F.col(column).try_cast(f"array<{_RAW_RESPONSE_SCHEMA}>"), _decode_response
    )


def is_well_formed(response: Column) -> Column:
    """Check that a decoded response has no validation errors at any level."""

    def is_valid(node: Column) -> Column:
        return F.array_size(node["faults"]) == 0

    return is_valid(response) & F.forall(
        response["entries"],
        lambda entry: is_valid(entry) & F.forall(entry["readings"], is_valid),
    )


def reading_days(response: Column) -> Column:
    """Return the date of every reading in a decoded response, including duplicates."""
    return F.flatten(
        F.transform(
            response["entries"], lambda entry: entry["readings"]["values"]["date"]
        )
    )


def get_validation_errors(response: Column) -> Column:
    """Return a decoded response's errors as ``(dam_pos, resource_pos, field, reason)`` structs."""
    null_pos = F.lit(None).cast("int")

    def locate_errors(node: Column, dam_pos: Column, resource_pos: Column) -> Column:
        position_cols = dam_pos.alias("dam_pos"), resource_pos.alias("resource_pos")
        return F.transform(
            node["faults"],
            lambda error: F.struct(
                *position_cols,
                error["field"].alias("field"),
                error["reason"].alias("reason"),
            ),
        )

    def get_entry_errors(entry: Column, dam_pos: Column) -> Column:
        reading_errors = F.transform(
            entry["readings"], lambda reading, pos: locate_errors(reading, dam_pos, pos)
        )
        return F.concat(
            locate_errors(entry, dam_pos, null_pos), F.flatten(reading_errors)
        )

    return F.concat(
        locate_errors(response, null_pos, null_pos),
        F.flatten(F.transform(response["entries"], get_entry_errors)),
    )


def _decode_response(raw: Column) -> Column:
    def build_struct(entries: Column) -> Column:
        errors = _collect_errors(raw, {"dams": _check_array_type(raw["dams"], entries)})
        return F.struct(errors, _decode_array(entries, _decode_entry).alias("entries"))

    return bind(raw["dams"].try_cast(_RAW_ENTRIES_SCHEMA), build_struct)


def _decode_entry(raw: Column) -> Column:
    def build_struct(parsed: Column) -> Column:
        reasons = {
            field: F.when(
                parsed[field].isNull() & (F.array_size(parsed["readings"]) > 0),
                F.when(raw[field].isNull(), "missing").otherwise("bad_value"),
            )
            for field in _ENTRY_FIELDS
        }
        reasons["resources"] = _check_array_type(raw["resources"], parsed["readings"])
        return F.struct(
            _collect_errors(raw, reasons),
            *(parsed[field].alias(field) for field in _ENTRY_FIELDS),
            _decode_array(parsed["readings"], _decode_reading).alias("readings"),
        )

    parsed = F.struct(
        *(get_string_value(raw[field]).alias(field) for field in _ENTRY_FIELDS),
        raw["resources"].try_cast(_RAW_READINGS_SCHEMA).alias("readings"),
    )
    return bind(parsed, build_struct)


def _decode_reading(raw: Column) -> Column:
    def get_error_reason(field: str) -> Column:
        when_missing = F.when(~F.map_contains_key(raw, field), "missing")
        if field in MEASURES:
            return when_missing.when(raw[field].isNotNull(), "bad_value")
        return when_missing.otherwise("bad_value")

    def build_struct(values: Column) -> Column:
        reasons = {
            field: F.when(values[field].isNull(), get_error_reason(field))
            for field in ("date", *MEASURES)
        }
        return F.struct(_collect_errors(raw, reasons), values.alias("values"))

    values = F.struct(
        parse_date_prefix(raw["date"]).alias("date"),
        *(parse_measure(raw[measure]).alias(measure) for measure in MEASURES),
    )
    return bind(values, build_struct)


def _decode_array(items: Column, decode: Callable[[Column], Column]) -> Column:
    return F.coalesce(F.transform(items, decode), F.array())


def _check_array_type(value: Column, array_value: Column) -> Column:
    return F.when(value.isNotNull() & array_value.isNull(), "not_array")


def _collect_errors(raw: Column, reasons: dict[str, Column]) -> Column:
    """Collect the errors with a non-null reason. A null ``raw`` is reported as ``not_object``."""

    def build_error(field: str | None, reason: Column) -> Column:
        return F.struct(
            F.lit(field).cast("string").alias("field"), reason.alias("reason")
        )

    checks = F.array(*(build_error(field, reason) for field, reason in reasons.items()))
    return (
        F.when(raw.isNull(), F.array(build_error(None, F.lit("not_object"))))
        .when(F.coalesce(*reasons.values()).isNull(), F.array())
        .otherwise(F.filter(checks, lambda check: check["reason"].isNotNull()))
        .alias("faults")
    )
