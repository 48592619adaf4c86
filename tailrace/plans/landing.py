"""Queries that inspect the landing area without loading any readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.jobs.archive import compact_landing, list_landing_files
from tailrace.operators import payloads
from tailrace.operators.files import (
    classify_files,
    file_verdicts,
    rebase_positions,
    flatten_valid_chunk_responses,
    deduplicate_response_parts,
)
from tailrace.plans.trial import (
    read_landed_chunks,
    create_sandbox_landing_area,
    create_sandbox_warehouse,
)
from tailrace.sources.scratch import materialize


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its folder and size, including empty and hidden files."""
    return list_landing_files(create_sandbox_landing_area(spark, data_dir))


def landing_content_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed file as JSON, plain text or empty."""
    return classify_files(create_sandbox_landing_area(spark, data_dir).read_pieces())


def read_json_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed JSON arrays into one table of responses, preserving their order."""
    return compact_landing(
        create_sandbox_landing_area(spark, data_dir),
        create_sandbox_warehouse(spark, data_dir),
    )


def snapshot_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file and report whether it can be loaded."""
    validated = payloads.validate_files(read_landed_chunks(spark, data_dir))
    return file_verdicts(validated).drop("bucket", "landed_at")


def validate_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every validation error that blocks a file from loading, with its position and reason."""
    errors = payloads.list_validation_errors(read_landed_chunks(spark, data_dir))
    return _with_file_positions(
        deduplicate_response_parts(
            errors, F.isnull("dam_pos"), F.isnull("resource_pos")
        )
    )


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses, including those in rejected files, to one typed row per reading."""
    decoded = materialize(payloads.decode_elements(read_landed_chunks(spark, data_dir)))
    return _with_file_positions(flatten_valid_chunk_responses(decoded))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields, their JSON types and first-seen times to detect schema drift."""
    objects = payloads.extract_payload_objects(read_landed_chunks(spark, data_dir))
    level = F.col("level")
    return payloads.profile_fields(
        deduplicate_response_parts(objects, level == "response", level == "dam")
    )


def _with_file_positions(rows: DataFrame) -> DataFrame:
    return (
        rebase_positions(rows)
        .withColumn("seq", F.col("seq").cast("int"))
        .drop("bucket", "landed_at")
    )
