"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and processes
the full output of the previous stage. All but the last preserve their input columns, including any
extra ones, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.llm.decontamination import drop_contaminated
from tailrace.llm.line_dedup import drop_duplicate_lines
from tailrace.llm.packing import tokenize_and_split, pack_pieces
from tailrace.llm.quality import drop_low_quality
from tailrace.llm.queries import (
    WORD_TOKENIZER,
    load_encoder,
    read_benchmark,
    read_corpus,
)
from tailrace.llm.simhash import drop_near_duplicates
from tailrace.sources.scratch import materialized, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty documents always fail."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by at least three rows and recompute ``n_chars``.

    Each such line is kept only in the document with the largest id. No rows are dropped. Null text
    stays null, and text that loses all its lines becomes empty.
    """
    deduped_df = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group.

    Repeated rows count as duplicates, as do all documents with no words.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the dataset's benchmark. Documents with no words are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each chunk with its token ids and position in a sequence.

    Null or empty text encodes to just the end token. Duplicate rows are each packed once.
    """
    chunks_df = tokenize_and_split(docs, load_encoder(WORD_TOKENIZER))
    return pack_pieces(chunks_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet.

    A stage's output is deleted once the next has written its own; packing also writes its chunks.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_corpus(spark, sf_dir)
    with ExitStack() as stack:
        for _, stage in cleaning_stages:
            with stack.pop_all(), scratch_scope():
                docs = stack.enter_context(materialized(stage(spark, docs, sf_dir)))
        return final_stage(spark, docs, sf_dir)
