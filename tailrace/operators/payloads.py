"""Parse, validate and flatten JSON snapshots into typed readings.

*Files* are rows with a ``content`` string that should be a JSON array of responses. Their other
columns, such as ``object_key``, pass through. Each file is validated without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.frames import with_expensive_column
from tailrace.functions.documents import (
    explode_members,
    array_elements,
    is_empty_value,
    variant_to_json,
    json_type,
    get_member,
    variant_type,
)
from tailrace.functions.parsing import with_document
from tailrace.functions.responses import (
    decode_response,
    decode_responses,
    get_validation_errors,
    is_well_formed,
    reading_days,
)

ACCEPTED = "accepted"
# The positions of a response in its file, an entry in its response and a reading in its entry.
PAYLOAD_ORDER = ("seq", "dam_pos", "resource_pos")


def classify_contents(files: DataFrame) -> DataFrame:
    """Classify each file as ``json``, ``text`` or ``no_content``."""
    content = F.col("content")
    is_json = F.col("document").isNotNull()
    kind = F.when(is_json, "json").when(content != "", "text").otherwise("no_content")
    return with_document(files, content).select(
        *_passthrough_columns(files),
        kind.alias("kind"),
        F.when(is_json, json_type(content)).alias("json_type"),
        F.coalesce(F.length(content), F.lit(0)).cast("bigint").alias("n_chars"),
    )


def explode_json_arrays(files: DataFrame) -> DataFrame:
    """Explode each JSON array into one row per element, as JSON text with its position ``seq``.

    A file that is not a JSON array yields one row with a null ``seq``; an empty array yields none.
    """
    elements = F.coalesce(
        array_elements(F.col("document")), F.array(F.lit(None).cast("variant"))
    )
    exploded = with_document(files, F.col("content")).select(
        *_passthrough_columns(files), F.posexplode(elements).alias("seq", "element")
    )
    is_element = F.col("element").isNotNull()
    return exploded.withColumn("response", variant_to_json(F.col("element"))).select(
        *_passthrough_columns(files),
        F.when(is_element, F.col("seq")).alias("seq"),
        F.when(is_element, json_type(F.col("response"))).alias("json_type"),
        F.array_size(array_elements(get_member(F.col("element"), "dams")))
        .cast("bigint")
        .alias("n_entries"),
        "response",
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Validate each file, marking it ``unreadable``, ``empty``, ``malformed`` or ``accepted``.

    One malformed response invalidates the whole file. Accepted files keep their decoded
    ``responses`` to avoid a second parse on load.
    """
    parsed = with_document(files, F.col("content"))
    decoded = with_expensive_column(parsed, "responses", decode_responses("document"))
    verdict = (
        F.when(F.col("document").isNull(), "unreadable")
        .when(is_empty_value(F.col("content")), "empty")
        .when(F.forall("responses", is_well_formed), ACCEPTED)
        .otherwise("malformed")
    )
    responses = F.when(F.col("verdict") == ACCEPTED, F.col("responses"))
    n_readings = F.array_size(F.flatten(F.transform(responses, reading_days)))
    return decoded.withColumn("verdict", verdict).select(
        *_passthrough_columns(files),
        "verdict",
        F.array_size(responses).cast("bigint").alias("n_responses"),
        n_readings.cast("bigint").alias("n_readings"),
        responses.alias("responses"),
    )


def flatten_accepted_files(validated: DataFrame) -> DataFrame:
    """Flatten the files accepted by :func:`validate_files` to one row per reading."""
    responses = validated.select(
        "*", F.posexplode("responses").alias("seq", "response")
    )
    return explode_readings(
        responses.drop("verdict", "n_responses", "n_readings", "responses")
    )


def decode_elements(files: DataFrame) -> DataFrame:
    """Return one row per JSON array element, with its position ``seq`` and decoded ``response``."""
    exploded = with_document(files, F.col("content")).select(
        *_passthrough_columns(files),
        F.posexplode(array_elements(F.col("document"))).alias("seq", "element"),
    )
    return with_expensive_column(exploded, "response", decode_response("element")).drop(
        "element"
    )


def flatten_valid_responses(files: DataFrame) -> DataFrame:
    """Flatten all well-formed responses, even from files that also contain malformed ones."""
    return explode_readings(
        decode_elements(files).filter(is_well_formed(F.col("response")))
    )


def list_validation_errors(files: DataFrame) -> DataFrame:
    """List every validation error in files that are JSON arrays, with its location and reason."""
    decoded = decode_elements(files)
    return decoded.select(
        *_passthrough_columns(files),
        "seq",
        F.inline(get_validation_errors(F.col("response"))),
    )


def decode_bodies(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Replace a single-response body column with its ``kind`` and the decoded ``response``.

    The kind is ``invalid`` (not JSON), ``empty``, ``malformed`` or ``usable``.
    """
    parsed = with_document(df.withColumnRenamed(body_col, "_body"), F.col("_body"))
    decoded = with_expensive_column(parsed, "response", decode_response("document"))
    kind = (
        F.when(F.col("document").isNull(), "invalid")
        .when(is_empty_value(F.col("_body")), "empty")
        .when(is_well_formed(F.col("response")), "usable")
        .otherwise("malformed")
    )
    return decoded.withColumn("kind", kind).drop("_body", "document")


def summarise_bodies(df: DataFrame) -> DataFrame:
    """Replace ``body`` with its kind and, if usable, entry and reading counts and latest date."""
    response = F.when(F.col("kind") == "usable", F.col("response"))
    return decode_bodies(df).select(
        *df.drop("body").columns,
        "kind",
        F.array_size(response["entries"]).cast("bigint").alias("n_entries"),
        F.array_size(reading_days(response)).cast("bigint").alias("n_readings"),
        F.array_max(reading_days(response)).alias("newest_date"),
    )


def explode_readings(responses: DataFrame) -> DataFrame:
    """Explode a decoded ``response`` into one row per reading, with its dam id and name."""
    passthrough_cols = responses.drop("response").columns
    return (
        responses.select(
            *passthrough_cols,
            F.posexplode("response.entries").alias("dam_pos", "entry"),
        )
        .select(
            *passthrough_cols,
            "dam_pos",
            "entry.dam_id",
            "entry.dam_name",
            F.posexplode("entry.readings.values").alias("resource_pos", "reading"),
        )
        .select(
            *passthrough_cols,
            "dam_pos",
            "resource_pos",
            "dam_id",
            "dam_name",
            "reading.*",
        )
    )


def extract_payload_objects(files: DataFrame) -> DataFrame:
    """Extract each file's JSON ``objects`` by ``level``: responses, dam entries and readings."""

    def flatten_non_null(arrays: Column) -> Column:
        return F.flatten(F.array_compact(arrays))

    # Values that do not match the cast type become null, so their nested objects are skipped.
    document = F.col("document")
    objects_type = "array<map<string,variant>>"
    nested_entries = document.try_cast(f"array<struct<dams:{objects_type}>>")
    nested_readings = document.try_cast(
        f"array<struct<dams:array<struct<resources:{objects_type}>>>>"
    )
    levels = {
        "response": document.try_cast(objects_type),
        "dam": flatten_non_null(nested_entries["dams"]),
        "reading": flatten_non_null(
            flatten_non_null(nested_readings["dams"])["resources"]
        ),
    }
    parsed = with_document(files, F.col("content")).withColumns(levels)
    return parsed.unpivot(_passthrough_columns(files), list(levels), "level", "objects")


def profile_fields(objects: DataFrame) -> DataFrame:
    """Profile :func:`extract_payload_objects` fields: JSON types, counts, first and last seen."""
    file_cols = ["object_key", "landed_at"]
    exploded = objects.select(*file_cols, "level", F.explode("objects").alias("object"))
    fields = explode_members(exploded, "object").withColumn(
        "json_type", variant_type(F.col("value"))
    )
    per_file = fields.groupBy("level", "field", "json_type", *file_cols).count()
    return per_file.groupBy("level", "field", "json_type").agg(
        F.sum("count").alias("n_values"),
        F.count("*").alias("n_files"),
        F.min("landed_at").alias("first_seen"),
        F.max("landed_at").alias("last_seen"),
    )


def _passthrough_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "content"]
