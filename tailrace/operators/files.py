"""File-level results assembled from the chunks in which files were read.

A chunk with a null ``first_seq`` is a whole file. Any other chunk is a slice of a large array,
with elements numbered from ``first_seq``. A chunk with a non-null ``part`` holds a slice of one
large response and repeats the response content that encloses the slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.functions.responses import is_well_formed
from tailrace.operators.payloads import (
    ACCEPTED,
    flatten_accepted_files,
    classify_contents,
    explode_json_arrays,
    explode_readings,
)

_STATUSES_BY_SEVERITY = ("unreadable", "empty", "malformed", ACCEPTED)


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Return the object key, folder, name and size of each listed file."""
    key = F.col("object_key")
    name = F.substring_index(key, "/", -1)
    folder = F.left(key, F.length(key) - F.length(name) - 1)
    return files.select(key, folder.alias("folder"), name.alias("file_name"), "n_bytes")


def classify_files(chunks: DataFrame) -> DataFrame:
    """Classify each file as ``json``, ``text`` or ``no_content``, with its JSON type and length."""
    is_json = F.every(F.col("kind") == "json")
    n_chars = F.when(~_is_continuation_part(), F.coalesce("part.n_chars", "n_chars"))
    return (
        classify_contents(chunks)
        .groupBy("object_key")
        .agg(
            F.coalesce(F.max(F.nullif("kind", F.lit("json"))), F.lit("json")).alias(
                "kind"
            ),
            F.when(is_json, F.max("json_type")).alias("json_type"),
            # Recover the original length: each split removed a comma and added two brackets.
            (F.sum(n_chars) - F.count(n_chars) + 1).alias("n_chars"),
        )
    )


def file_verdicts(validated: DataFrame) -> DataFrame:
    """Return each file's most severe chunk verdict and, if accepted, its total counts."""
    verdicts = F.lit(list(_STATUSES_BY_SEVERITY))
    worst = F.element_at(
        verdicts, F.min(F.array_position(verdicts, F.col("verdict"))).cast("int")
    )
    chunks = validated.withColumn(
        "n_responses", F.when(~_is_continuation_part(), F.col("n_responses"))
    )
    return chunks.groupBy("bucket", "object_key", "landed_at").agg(
        worst.alias("verdict"),
        *(
            F.when(worst == ACCEPTED, F.sum(n)).alias(n)
            for n in ("n_responses", "n_readings")
        ),
    )


def drop_invalid_split_files(rows: DataFrame, invalid_files: DataFrame) -> DataFrame:
    """Drop rows that come from chunks of ``invalid_files``. Unsplit files bypass the join."""
    join_keys = ["object_key", "landed_at"]
    valid_split_rows = _filter_split_rows(rows).join(
        invalid_files.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return rows.filter(F.col("first_seq").isNull()).unionByName(valid_split_rows)


def explode_array_chunks(chunks: DataFrame) -> DataFrame:
    """Apply :func:`explode_json_arrays` to chunks.

    The first part of a split response supplies the full response text in ``whole``.
    """
    elements = explode_json_arrays(chunks)
    return elements.withColumns(
        {
            "n_entries": F.col("n_entries") + _part_offset("dam_pos"),
            "response": F.when(F.col("part").isNull(), F.col("response")).otherwise(
                F.col("whole")
            ),
        }
    ).drop("whole")


def merge_response_parts(elements: DataFrame) -> DataFrame:
    """Merge response parts from :func:`explode_array_chunks` into one row per response."""
    parts = elements.filter(F.col("part").isNotNull()).drop("part")
    agg_columns = ["n_entries", "response"]
    merged = parts.groupBy(*parts.drop(*agg_columns).columns)
    merged = merged.agg(*(F.max(name).alias(name) for name in agg_columns))
    return elements.filter(F.col("part").isNull()).drop("part").unionByName(merged)


def deduplicate_response_parts(
    rows: DataFrame, is_response_level: Column, is_entry_level: Column
) -> DataFrame:
    """Drop response-level and entry-level rows duplicated by continuation parts."""
    continues_entry = _part_offset("resource_pos") > 0
    return rows.filter(
        ~(
            is_response_level & _is_continuation_part()
            | is_entry_level & continues_entry
        )
    )


def rebase_positions(rows: DataFrame) -> DataFrame:
    """Convert ``seq``, ``dam_pos`` and ``resource_pos`` from chunk-relative to file-relative."""
    offsets = {name: _part_offset(name) for name in ("dam_pos", "resource_pos")}
    offsets["seq"] = F.coalesce("first_seq", F.lit(0))
    positions = {
        name: F.col(name) + offset
        for name, offset in offsets.items()
        if name in rows.columns
    }
    return rows.withColumns(positions).drop("first_seq", "part")


def accepted_readings(validated: DataFrame) -> DataFrame:
    """Flatten files into readings, keeping only files whose chunks are all accepted."""
    invalid_chunks = _filter_split_rows(validated).filter(F.col("verdict") != ACCEPTED)
    return rebase_positions(
        flatten_accepted_files(drop_invalid_split_files(validated, invalid_chunks))
    )


def flatten_valid_chunk_responses(decoded: DataFrame) -> DataFrame:
    """Flatten the well-formed responses in decoded chunks, dropping any with a malformed part."""
    is_valid = is_well_formed(F.col("response"))
    is_part = F.col("part").isNotNull()
    join_keys = ["object_key", "landed_at", "first_seq"]
    invalid_responses = (
        decoded.filter(is_part & ~is_valid).select(*join_keys).distinct()
    )
    valid_parts = decoded.filter(is_part).join(
        invalid_responses, join_keys, "left_anti"
    )
    return explode_readings(
        decoded.filter(~is_part & is_valid).unionByName(valid_parts)
    )


def _part_offset(name: str) -> Column:
    return F.coalesce(F.col("part")[name], F.lit(0))


def _is_continuation_part() -> Column:
    return (_part_offset("dam_pos") > 0) | (_part_offset("resource_pos") > 0)


def _filter_split_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("first_seq").isNotNull())
