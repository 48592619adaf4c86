"""Heuristic quality rules, run as a cascade that short-circuits on a document's first failed rule.

All rules use built-in column expressions. Each rule's cost and rejection count are measured on a
sample, and the rules are ordered by rejections per unit cost. The order affects the runtime and
which rule is reported for a document that fails several, but never whether a document is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailrace.frames import cached
from tailrace.functions.parsing import bind
from tailrace.llm.columns import sanitized_text, with_struct_fields

SAMPLE_ROWS = 1000
SAMPLE_FILES = 64

_WHITE_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
_WINDOW_WORDS = 3

# A rule's cost is its job time minus a baseline. Below this fraction of the baseline it is noise.
_RESOLUTION = 0.02

Measures = Mapping[str, Column]


@dataclass(frozen=True)
class QualityRule:
    """A named predicate over :func:`text_measures` that is true if a document should be rejected."""

    name: str
    rejects: Callable[[Measures], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its sample runtime and the number of rows it rejected first."""

    rule: QualityRule
    seconds: float
    n_rejected: int


TOO_SHORT = QualityRule("too_short", lambda m: m["n_words"] < 50)
REPETITIVE = QualityRule(
    "repetitive", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("symbol_heavy", lambda m: 100 * m["n_symbols"] > 25 * m["n_words"]),
    QualityRule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    QualityRule(
        "odd_words",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 15 * m["n_words"]),
    ),
    QualityRule(
        "few_letters", lambda m: 100 * m["n_non_letters"] > 50 * m["word_chars"]
    ),
    QualityRule("shouting", lambda m: 100 * m["n_capitals"] > 50 * m["word_chars"]),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add the measures named in ``report``, then ``rejected_by`` and ``kept``, to every row.

    Reported measures are computed for all rows, the others only when the cascade reaches them.
    All measures are zero for null or empty text, which the default rules reject as too short. There
    is no maximum length. Only the text is evaluated, so ids and duplicate rows have no effect.
    """
    steps = plan_cascade(docs, rules, report, sample_rows)
    evaluated_df = with_struct_fields(
        docs, _build_rule_cascade([step.rule for step in steps], report)
    )
    return evaluated_df.drop("kept").withColumn("kept", F.isnull("rejected_by"))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` would mark as ``kept``."""
    steps = plan_cascade(docs, rules, sample_rows=sample_rows)
    return docs.filter(
        _build_rule_cascade([step.rule for step in steps], ())["rejected_by"].isNull()
    )


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
    sample_files: int = SAMPLE_FILES,
) -> list[CascadeStep]:
    """Profile the rules on about ``sample_rows`` random rows, then apply :func:`order_rules`.

    For a file-backed table, rows are sampled from about ``sample_files`` random files, so planning
    does not require a full scan of the corpus.
    """
    file_sample_df = _sample_by_file(docs, sample_files)
    fraction = min(1.0, sample_rows / max(file_sample_df.count(), 1))
    sample_df = (
        file_sample_df.sample(fraction, seed=0)
        .select(sanitized_text().alias("text"))
        .repartition(min(docs.sparkSession.sparkContext.defaultParallelism, 8))
        .withColumn("words", _split_words(F.col("text")))
    )
    measures = text_measures(F.col("text"), F.col("words"))
    with cached(
        sample_df.withColumns({name: measures[name] for name in report})
    ) as cached_df:
        measures |= {name: F.col(name) for name in report}
        predicates = [
            F.coalesce(rule.rejects(measures), F.lit(False)) for rule in rules
        ]
        outcome_rows = cached_df.groupBy(F.array(*predicates)).count().collect()
        outcome_counts = {tuple(failed): n_rows for failed, n_rows in outcome_rows}
        baseline = _time_predicate(cached_df, F.lit(False))
        costs = [
            max(
                _time_predicate(cached_df, predicate) - baseline, _RESOLUTION * baseline
            )
            for predicate in predicates
        ]
    return order_rules(rules, costs, outcome_counts)


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcome_counts: Mapping[tuple[bool, ...], int],
) -> list[CascadeStep]:
    """Greedily order the rules by the number of remaining rows they reject per unit cost.

    ``outcome_counts`` counts rows by which rules reject them, so a rule gets no credit for rows
    already rejected by an earlier rule. Ties are broken by lowest cost.
    """
    remaining, steps = list(range(len(rules))), []
    while remaining:
        rejections = {
            i: sum(count for failed, count in outcome_counts.items() if failed[i])
            for i in remaining
        }
        _, _, best = min((-rejections[i] / costs[i], costs[i], i) for i in remaining)
        remaining.remove(best)
        steps.append(CascadeStep(rules[best], costs[best], rejections[best]))
        outcome_counts = {
            failed: count
            for failed, count in outcome_counts.items()
            if not failed[best]
        }
    return steps


def text_measures(text: Column, words: Column) -> dict[str, Column]:
    """Return the count expressions available to rules, by name. Characters are code points.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_repeat_words`` counts the words covered by any word trigram that occurs more than
    once.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITE_SPACE}]"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _count_chars_excluding(text, f"[^{_SYMBOLS}]"),
        "n_capitals": _count_chars_excluding(text, r"\P{Lu}"),
        "n_non_letters": _count_chars_excluding(
            text, rf"[\p{{L}}\p{{M}}{_WHITE_SPACE}]"
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": bind(
            lines,
            lambda all_lines: F.size(all_lines) - F.size(F.array_distinct(all_lines)),
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _build_rule_cascade(rules: Sequence[QualityRule], report: Sequence[str]) -> Column:
    """Build the cascade expression. ``coalesce`` short-circuits on its first non-null value."""

    def find_first_failed_rule(measures: Measures) -> Column:
        names = [F.when(rule.rejects(measures), rule.name) for rule in rules]
        return F.coalesce(*names, F.lit(None).cast("string")).alias("rejected_by")

    def evaluate_rules(measures: dict[str, Column]) -> Column:
        def add_rejected_by(report_struct: Column) -> Column:
            reported = {name: report_struct[name] for name in report}
            return report_struct.withField(
                "rejected_by", find_first_failed_rule(measures | reported)
            )

        if not report:
            return F.struct(find_first_failed_rule(measures))
        return bind(
            F.struct(*(measures[name].alias(name) for name in report)), add_rejected_by
        )

    return bind(
        sanitized_text(),
        lambda text: bind(
            _split_words(text), lambda words: evaluate_rules(text_measures(text, words))
        ),
    )


def _sample_by_file(docs: DataFrame, n_files: int) -> DataFrame:
    """Return the rows of about ``n_files`` files, or all rows if file metadata is unavailable."""
    n_input_files = len(docs.inputFiles())
    if n_input_files <= n_files:
        return docs
    try:
        path = docs.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return docs
    return docs.filter(F.pmod(F.xxhash64(path), F.lit(n_input_files)) < n_files)


def _time_predicate(rows: DataFrame, predicate: Column) -> float:
    writer = (
        rows.select(F.size("words"), F.isnull("text"), predicate)
        .write.format("noop")
        .mode("append")
    )
    start_time = time.perf_counter()
    writer.save()
    return time.perf_counter() - start_time


def _split_words(text: Column) -> Column:
    # Splitting on a single literal character bypasses the regex engine.
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _count_chars_excluding(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"{char_class}++", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, sorting by 32-bit hash and then the few candidates by text."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + i] for i in range(_WINDOW_WORDS)]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda total, n: total + n)

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    candidates = _filter_duplicate_keys(
        F.transform(start_words, pack_hash_and_start),
        lambda packed: F.shiftright(packed, 32),
    )
    duplicates = _filter_duplicate_keys(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["phrase"]
    )
    return bind(F.sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose ``key`` occurs more than once. Items must sort primarily by that key."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                *(key(F.get(sorted_items, i + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_items, has_duplicate)

    return bind(F.sort_array(items), filter_sorted)
