"""Predefined ``(spark, data_dir)`` queries that run each operator over a whole table.

They return counts and digests instead of the operators' texts and ids, which makes it cheap to
compare two runs or two versions of a corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.llm import (
    decontamination,
    language,
    line_dedup,
    packing,
    quality,
    simhash,
    toxicity,
)
from tailrace.llm.token_files import TokenFiles
from tailrace.llm.tokens import Encoder
from tailrace.sources.filesystem import StorePath
from tailrace.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

_SMALL_BYTES_PER_CORE = 4 * 2**20


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<table>.parquet``, repartitioning across all cores if it is too small to be split."""
    path = f"{data_dir}/{table}.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    is_small = StorePath(spark, path).n_bytes() < n_cores * _SMALL_BYTES_PER_CORE
    return df.repartition(n_cores) if is_small else df


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def load_encoder(name: str, tokenizer_dir: str | None = None) -> Encoder:
    """Load a tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Encoder(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its group."""
    groups = simhash.near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark contamination: overlapping words and matched items."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents to token files, then read them back and checksum the token ids."""
    files = TokenFiles(spark, new_scratch_path(spark, "tokens"))
    files.write(
        read_corpus(spark, data_dir), load_encoder(BYTE_TOKENIZER, tokenizer_dir)
    )
    return _with_checksum(files.read())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages with a model trained without the ``held_out`` third."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = read_corpus(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    predictions_df = language.identify_languages(docs, model)
    return predictions_df.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("mixture").alias("n_languages"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic measures, whether it fails either base rule, and ``kept``."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = quality.evaluate_quality(read_corpus(spark, data_dir), report=report)
    measures = {name: F.col(name) for name in report}
    base_failed = quality.TOO_SHORT.rejects(measures) | quality.REPETITIVE.rejects(
        measures
    )
    return evaluated_df.select(
        "doc_id", *report, base_failed.alias("base_failed"), "kept"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return each piece's position."""
    encoder = load_encoder(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_and_split(read_corpus(spark, data_dir), encoder)
    return packing.pack_pieces(_with_checksum(pieces))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier chain over the spam and toxic labels."""
    docs = read_corpus(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    labels = labels.withColumn("spam", F.col("quality") == 0)
    chain = toxicity.train_chain(docs, labels, ["spam", "toxic"])
    scored_df = toxicity.score_toxicity(docs, chain)
    return scored_df.select("doc_id", "toxic", "toxic_score", "spam_score")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a digest of its kept text."""
    deduped_df = line_dedup.trim_duplicate_lines(read_corpus(spark, data_dir))
    digest = _sha256(F.col("kept_text"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
