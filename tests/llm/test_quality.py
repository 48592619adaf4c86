"""Tests for quality metrics, rule thresholds and cascade ordering on synthetic text."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tailrace.llm import quality
from tailrace.llm.quality import QualityRule
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_query_plan, rows_of

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    rng, fragments = random.Random(0), ["a", "A", "𝄞", "<#", " ", " ", "\n", "\r", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        generate_text(150_000, syllables="a b c"),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
    docs = add_conflicting_columns(
        documents(spark, enumerate(texts)), "n_words", "kept", "words"
    )
    evaluated_df = quality.evaluate_quality(docs, report=METRIC_COLUMNS, sample_rows=10)
    expected = [
        (n, *reference_quality_metrics(text or "")) for n, text in enumerate(texts)
    ]
    assert rows_of(evaluated_df, "doc_id", *METRIC_COLUMNS) == expected
    assert not re.search("Python|Pandas|Arrow", get_query_plan(evaluated_df))


def test_each_rule_rejects_just_past_its_threshold(spark):
    words = generate_text(100).split()

    def make_text_with_repeats(n_words):
        return " ".join(words[: 100 - n_words] + words[:n_words])

    expected = {
        generate_text(50): None,
        generate_text(49): "too_short",
        make_text_with_repeats(25): None,
        make_text_with_repeats(26): "repetitive",
        generate_text(100) + "#" * 25: None,
        generate_text(100) + "#" * 26: "symbol_heavy",
        generate_text(100) + "\nagain" * 3: None,
        generate_text(100) + "\nagain" * 4: "repeated_lines",
        " ".join(word.ljust(15, "x") for word in words): None,
        " ".join(word.ljust(15, "x") for word in words) + "x": "odd_words",
        " ".join(word + "7" * len(word) for word in words): None,
        " ".join(word + "7" * len(word) for word in words) + "7": "few_letters",
        " ".join(word + word.upper() for word in words): None,
        " ".join(word + word.upper() for word in words) + "É": "shouting",
    }
    evaluated_df = quality.evaluate_quality(documents(spark, enumerate(expected)))
    actual = rows_of(evaluated_df, "doc_id", "rejected_by", "kept")
    assert actual == [
        (n, rule, rule is None) for n, rule in enumerate(expected.values())
    ]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [QualityRule(name, None) for name in ("dear", "cheap", "echo", "idle")]
    outcome_counts = {(True, False, False, False): 30, (True, True, True, False): 20}
    steps = quality.order_rules(rules, [10, 1, 2, 0.5], outcome_counts)
    assert [(step.rule.name, step.n_rejected) for step in steps] == [
        ("cheap", 20),
        ("dear", 30),
        ("idle", 0),
        ("echo", 0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark, monkeypatch):
    asserting_rule = QualityRule(
        "trap", lambda metrics: F.assert_true(metrics["n_words"] >= 50).isNotNull()
    )
    steps = [
        quality.CascadeStep(rule, 1, 0) for rule in (quality.TOO_SHORT, asserting_rule)
    ]
    monkeypatch.setattr(quality, "plan_cascade", lambda *_, **__: steps)
    rows = [
        (None, generate_text(60)),
        (None, generate_text(60)),
        (1, "short"),
        (2, None),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "rejected_by")
    assert rows_of(quality.drop_low_quality(docs)) == [(*rows[0], "mine", "mine")] * 2


def test_plan_cascade_orders_the_only_rejecting_rule_first(spark):
    docs = documents(spark, [(n, generate_text(80, n).upper()) for n in range(40)])
    first_step, *other_steps = quality.plan_cascade(docs)
    assert (first_step.rule.name, first_step.n_rejected, len(other_steps)) == (
        "shouting",
        40,
        6,
    )


def test_plan_cascade_reads_only_sampled_files(spark, tmp_path):
    table_path = str(tmp_path / "docs")
    short_docs = spark.range(80, numPartitions=40).selectExpr(
        "'short' AS text", "id AS _metadata"
    )
    short_docs.write.parquet(table_path)
    docs = spark.read.parquet(table_path)

    def count_sampled_rows(df):
        return quality.plan_cascade(df, [quality.TOO_SHORT], sample_files=20)[
            0
        ].n_rejected

    baseline_count = count_sampled_rows(docs)
    assert (
        0
        < baseline_count
        < 80
        == count_sampled_rows(docs.groupBy(*docs.columns).count())
    )

    file_name_col = docs.metadataColumn("_metadata")["file_name"]
    sampled_files = {
        row[0]
        for row in quality._sample_by_file(docs, 20).select(file_name_col).collect()
    }
    for file in (tmp_path / "docs").glob("*.parquet"):
        if file.name not in sampled_files:
            # Corrupt the unsampled file so that any attempt to read it fails.
            file.write_bytes(bytes(file.stat().st_size))
    assert count_sampled_rows(docs.repartition(3)) == baseline_count
