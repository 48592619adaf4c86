"""Event bus operators: envelope parsing, rule-based routing and job latency."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrace.functions.documents import (
    variant_to_json,
    get_member,
    object_members,
    get_string_value,
)
from tailrace.functions.parsing import with_document

# Allowed strings per member name; a nested mapping describes a nested object.
Pattern = Mapping[str, "Sequence[str] | Pattern"]

# Microseconds per second, then seconds per day.
_TIME_BUCKET_SIZES = (1_000_000, 86_400)


@dataclass(frozen=True)
class RoutingRule:
    """Route events whose envelope matches ``pattern`` to each of ``targets``."""

    name: str
    pattern: Pattern
    targets: tuple[str, ...]


# Collection trigger and analysis success events. Pattern values must match what producers emit.
START_COLLECTION = RoutingRule(
    "start_collection",
    {"source": ["lambda_trigger"], "detail-type": ["SecretUpdated"]},
    ("collect", "notify"),
)
ANALYSIS_SUCCEEDED = RoutingRule(
    "analysis_succeeded",
    {
        "source": ["aws.glue"],
        "detail-type": ["Glue Job State Change"],
        "detail": {"state": ["SUCCEEDED"], "jobName": ["latest_dam_data_etl"]},
    },
    ("notify",),
)
DEFAULT_RULES = (START_COLLECTION, ANALYSIS_SUCCEEDED)

# Defaults for missing envelope members.
DEFAULT_SOURCE = "Unknown Source"
DEFAULT_DETAIL_TYPE = "Unknown DetailType"
DEFAULT_DETAIL = "{}"
DEFAULT_MESSAGE = "No details provided."


def matches_pattern(value: Column, pattern: Pattern) -> Column:
    """Check whether a VARIANT is an object with an allowed string for each ``pattern`` member."""
    if not pattern:
        raise ValueError("a pattern must name at least one member")
    conditions = []
    for name, allowed in pattern.items():
        if isinstance(allowed, str):
            raise TypeError(f"the allowed values of {name!r} must be given as a list")
        if isinstance(allowed, Mapping):
            conditions.append(matches_pattern(get_member(value, name), allowed))
        else:
            conditions.append(get_string_value(get_member(value, name)).isin(*allowed))
    return F.coalesce(reduce(operator.and_, conditions), F.lit(False))


def normalize_envelopes(events: DataFrame) -> DataFrame:
    """Extract the source, type, detail and message of each distinct event.

    Defaults apply only to missing members; a member of the wrong type becomes null.
    """

    def get_string_or_default(parent: str, name: str, default: str) -> Column:
        value = F.col(parent)[name]
        resolved = F.when(value.isNull(), default).otherwise(get_string_value(value))
        return F.when(F.col(parent).isNotNull(), resolved)

    is_readable = F.col("top").isNotNull()
    detail = F.coalesce(F.col("top")["detail"], F.parse_json(F.lit(DEFAULT_DETAIL)))
    return (
        with_document(events.dropDuplicates(["event_id"]), F.col("envelope"))
        .withColumn("top", object_members(F.col("document")))
        .withColumn("detail", F.when(is_readable, detail))
        .withColumn("inner", object_members(F.col("detail")))
        .select(
            "event_id",
            is_readable.alias("readable"),
            get_string_or_default("top", "source", DEFAULT_SOURCE).alias("source"),
            get_string_or_default("top", "detail-type", DEFAULT_DETAIL_TYPE).alias(
                "detail_type"
            ),
            F.when(F.col("inner").isNotNull(), variant_to_json(F.col("detail"))).alias(
                "detail"
            ),
            get_string_or_default("inner", "message", DEFAULT_MESSAGE).alias("message"),
        )
    )


def filter_events(events: DataFrame, pattern: Pattern) -> DataFrame:
    """Keep the events whose envelope matches ``pattern``. Supports batch and streaming."""
    parsed = with_document(events, F.col("envelope"))
    return parsed.filter(matches_pattern(F.col("document"), pattern)).drop("document")


def route_events(
    events: DataFrame, rules: Sequence[RoutingRule] = DEFAULT_RULES
) -> DataFrame:
    """Return one row per event and matched target. Supports batch and streaming.

    Duplicate events are routed once. If matching rules share a target, the first rule is reported.
    """
    targets = dict.fromkeys(target for rule in rules for target in rule.targets)
    if not targets:
        raise ValueError("routing needs at least one rule with a target")
    rule_matches = F.array(
        *(matches_pattern(F.col("document"), rule.pattern) for rule in rules)
    )

    def build_route(target: str) -> Column:
        candidates = (
            F.when(F.col("matched")[position], rule.name)
            for position, rule in enumerate(rules)
            if target in rule.targets
        )
        return F.struct(
            F.lit(target).alias("target"), F.coalesce(*candidates).alias("rule")
        )

    return (
        with_document(events, F.col("envelope"))
        .select("event_id", "emitted_at", rule_matches.alias("matched"))
        .select("event_id", F.inline(F.array(*map(build_route, targets))), "emitted_at")
        .filter(F.col("rule").isNotNull())
        .dropDuplicates(["event_id", "target", "emitted_at"])
    )


def filter_triggers_and_successes(
    events: DataFrame,
    trigger_pattern: Pattern = START_COLLECTION.pattern,
    success_pattern: Pattern = ANALYSIS_SUCCEEDED.pattern,
) -> DataFrame:
    """Keep the events that match either pattern, with ``is_trigger`` and ``is_success`` flags."""
    flagged_events = with_document(events, F.col("envelope")).select(
        "event_id",
        "emitted_at",
        matches_pattern(F.col("document"), trigger_pattern).alias("is_trigger"),
        matches_pattern(F.col("document"), success_pattern).alias("is_success"),
    )
    return flagged_events.filter(F.col("is_trigger") | F.col("is_success"))


def compute_success_latency(flagged_events: DataFrame) -> DataFrame:
    """Compute the latency from each trigger to the earliest success strictly after it.

    Ties are broken by lowest event id. This as-of join has no join key, so it is partitioned by
    time. Events are first aggregated to distinct timestamps so that bursts do not cause skew.
    """
    success_struct = F.struct(
        F.col("emitted_at").alias("succeeded_at"),
        F.col("event_id").alias("success_event_id"),
    )
    events = flagged_events.withColumn("tick", F.unix_micros("emitted_at"))
    ticks = events.groupBy("tick").agg(
        F.min(F.when(F.col("is_success"), success_struct)).alias("success")
    )
    triggers = (
        events.filter("is_trigger").select("event_id", "emitted_at", "tick").distinct()
    )
    latency_micros = F.unix_micros("next.succeeded_at") - F.col("tick")
    return triggers.join(
        _find_next_success(ticks, _TIME_BUCKET_SIZES), "tick", "left"
    ).select(
        "event_id",
        F.col("emitted_at").alias("triggered_at"),
        "next.success_event_id",
        "next.succeeded_at",
        (latency_micros / 1e6).alias("latency_seconds"),
    )


def _find_next_success(ticks: DataFrame, bucket_sizes: Sequence[int]) -> DataFrame:
    """For each distinct ``tick``, return the minimum ``success`` of all later ticks as ``next``.

    Searches within the tick's time bucket first, then falls back to a recursive search of later
    buckets. Each window partition holds one bucket; only the coarsest level is sorted globally.
    """
    lookahead_window = Window.orderBy(F.desc("tick")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    if not bucket_sizes:
        return ticks.select(
            "tick", F.min("success").over(lookahead_window).alias("next")
        )
    bucketed = ticks.withColumn("span", F.expr(f"tick DIV {bucket_sizes[0]}"))
    buckets = bucketed.groupBy(F.col("span").alias("tick")).agg(
        F.min("success").alias("success")
    )
    next_after_bucket = _find_next_success(buckets, bucket_sizes[1:]).toDF(
        "span", "beyond"
    )
    next_in_bucket = F.min("success").over(lookahead_window.partitionBy("span"))
    return bucketed.join(next_after_bucket, "span", "left").select(
        "tick", F.coalesce(next_in_bucket, "beyond").alias("next")
    )
