"""Strict, lossless parsing of a single JSON value into a VARIANT.

Spark's parser reads some numbers as doubles and treats very long field names and deep nesting as
syntax errors. These are therefore encoded as strings tagged with a marker, which
:mod:`tailrace.functions.documents` decodes. Field names and nesting are checked only if the first
parse attempt fails.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.frames import with_expensive_column

# Markers are random so that they cannot collide with input data.
NUMBER_MARK, NAME_MARK, DEEP_MARK, _END_MARK = (uuid.uuid4().hex for _ in range(4))
JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\(?s:.))*+"?+'

# Spark traverses a VARIANT recursively, and a thousand nesting levels can overflow a task's stack.
MAX_DEPTH = 128

_MAX_NAME_LENGTH = 50_000
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "maxStringLen": _NO_LIMIT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Match a number with an exponent or over 38 digits, and all text up to the next such number.
_INEXACT_NUMBER_PATTERN = (
    r"(?=[-0-9.]*+[eE]|[-0-9.]{39})-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
    r"(?=\s*+[,\]}])"
)
_NEXT_INEXACT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{JSON_STRING_PATTERN}|(?!{_INEXACT_NUMBER_PATTERN})[-+.0-9eE]++)*+)({_INEXACT_NUMBER_PATTERN})'
_INEXACT_PRECHECK_PATTERN = r"[0-9](?:[eE]|[0-9.]{37})"

_ROW_ID_COLUMNS = (
    "object_key",
    "event_id",
    "snapshot_id",
    "run_id",
    "dam_id",
    "seq",
    "attempt",
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def with_document(df: DataFrame, text: Column) -> DataFrame:
    """Parse ``text`` into a ``document`` VARIANT column; null unless it is one strict JSON value.

    Spark's parser ignores trailing content after the first value, so the text is wrapped in an
    array whose second element must be the end marker. Valid JSON that exceeds the 128 MB VARIANT
    limit fails the job with an error listing the row's ids.
    """
    # For duplicate keys, keep the last value, as most JSON parsers do.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    document = _build_document_expr(
        *(name for name in _ROW_ID_COLUMNS if name in df.columns)
    )
    return with_expensive_column(
        df.withColumn("_text", text), "document", document
    ).drop("_text")


@cache
def _build_document_expr(*id_columns: str) -> Column:
    """Build the expression that parses ``_text``. Cached because it is slow to construct."""
    row_ids = F.to_json(F.struct(*id_columns))
    size_error = F.raise_error(
        F.concat(F.lit("a JSON value is too large to be read: "), row_ids)
    )

    def parse_if_valid(encoded: Column) -> Column:
        return F.when(
            _is_valid_json(encoded),
            F.coalesce(_parse_variant(_encode_deep_values(encoded)), size_error),
        )

    def parse(wrapped: Column) -> Column:
        n_bytes = F.octet_length(wrapped)
        encoded = F.when(
            n_bytes > _MAX_NAME_LENGTH, _encode_long_names(wrapped)
        ).otherwise(wrapped)
        return F.coalesce(
            _parse_variant(wrapped),
            F.when(n_bytes > 2 * MAX_DEPTH, bind(encoded, parse_if_valid)),
        )

    def unwrap_single_value(parsed: Column) -> Column:
        is_single_value = F.try_variant_get(parsed, "$[1]", "string") == _END_MARK
        return F.when(is_single_value, F.try_variant_get(parsed, "$[0]", "variant"))

    wrapped = bind(
        F.concat(F.lit("["), "_text", F.lit(f',"{_END_MARK}"]')),
        _encode_inexact_numbers,
    )
    return bind(bind(wrapped, parse), unwrap_single_value)


def _parse_variant(text: Column) -> Column:
    return F.from_json(
        text, "variant", {**_STRICT_JSON_OPTIONS, "maxNestingDepth": str(MAX_DEPTH)}
    )


def _is_valid_json(text: Column) -> Column:
    """Validate JSON syntax at any size and depth by making the parser skip over the value."""
    wrapped = F.concat(F.lit('{"skipped":'), text, F.lit(f',"{_END_MARK}":true}}'))
    options = {**_STRICT_JSON_OPTIONS, "maxNestingDepth": _NO_LIMIT}
    return F.from_json(wrapped, f"`{_END_MARK}` boolean", options)[_END_MARK]


def _encode_inexact_numbers(text: Column) -> Column:
    encoded = F.regexp_replace(
        text, _NEXT_INEXACT_NUMBER_PATTERN, f'$1"{NUMBER_MARK}$2"'
    )
    return F.when(text.rlike(_INEXACT_PRECHECK_PATTERN), encoded).otherwise(text)


def _encode_long_names(text: Column) -> Column:
    """Rewrite ``"long name": value`` as ``"key": "long name", "key=": value``."""

    def encode_token(token: Column) -> Column:
        name = F.rtrim(token, F.lit(" \t\r\n:"))
        key = F.concat(F.lit(f'"{NAME_MARK}'), F.sha2(name, 256))
        is_long_name = (F.octet_length(token) > _MAX_NAME_LENGTH) & token.rlike(
            rf"\A{JSON_STRING_PATTERN}\s*:"
        )
        encoded = F.concat(key, F.lit('":'), name, F.lit(","), key, F.lit('=":'))
        return F.when(is_long_name, encoded).otherwise(token)

    tokens = F.regexp_extract_all(
        text, F.lit(rf'{JSON_STRING_PATTERN}(?:[ \t\r\n]*+:)?|[^"]++'), 0
    )
    return F.array_join(F.transform(tokens, encode_token), "")


def _encode_deep_values(valid_json: Column) -> Column:
    """Replace each array or object nested deeper than ``MAX_DEPTH`` with a hex-encoded string."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        pos = state["at"]
        offsets = state["cuts"]
        depth_delta = (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        crosses_limit = 2 * depth + depth_delta == 2 * MAX_DEPTH + 1
        new_offsets = F.array_append(
            offsets, F.when(depth_delta > 0, pos).otherwise(pos + 1)
        )
        return _scan_state(
            depth + depth_delta,
            pos + 1,
            F.when(crosses_limit, new_offsets).otherwise(offsets),
        )

    def join_segments(tokens: Column, offsets: Column) -> Column:
        def encode_segment(start: Column, index: Column) -> Column:
            end = F.coalesce(F.get(offsets, index + 1), F.size(tokens))
            text = F.array_join(F.slice(tokens, start + 1, end - start), "")
            encoded = F.concat(
                F.lit(f'"{DEEP_MARK}'), F.hex(text), F.lit(f'{DEEP_MARK}"')
            )
            return F.when(index % 2 == 1, encoded).otherwise(text)

        return F.array_join(F.transform(offsets, encode_segment), "")

    def encode_tokens(tokens: Column) -> Column:
        initial_state = _scan_state(F.lit(0), F.lit(0), F.lit([0]))
        return F.aggregate(
            tokens,
            initial_state,
            scan_token,
            lambda state: join_segments(tokens, state["cuts"]),
        )

    token_pattern = rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|{JSON_STRING_PATTERN})++'
    return bind(
        F.regexp_extract_all(valid_json, F.lit(token_pattern), 0), encode_tokens
    )


def _scan_state(depth: Column, pos: Column, offsets: Column) -> Column:
    return F.struct(depth, pos, offsets).cast(
        "struct<depth: int, at: int, cuts: array<int>>"
    )
