"""Data collection logic: request planning, retry policy and outcome classification."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailrace.functions.documents import is_empty_value
from tailrace.functions.parsing import with_document

REQUEST_KEY = ("run_id", "dam_id")
RESPONSE_KEY = (*REQUEST_KEY, "attempt")

# HTTP status codes, named for their meaning in the upstream API.
OK = 200
NO_DATA = 204
THROTTLED = 408
REJECTED = 422


@dataclass(frozen=True)
class RetryPolicy:
    """Attempt limit, delay and retryable status codes for a dam's request.

    Connection failures and 200 responses without valid JSON are always retried.
    """

    max_attempts: int = 3
    delay_seconds: float = 5.0
    retry_statuses: tuple[int, ...] = (NO_DATA, THROTTLED)

    def __post_init__(self) -> None:
        if self.max_attempts < 1 or self.delay_seconds < 0:
            raise ValueError(
                "a retry policy needs at least one attempt and no negative delay"
            )


DEFAULT_POLICY = RetryPolicy()


def drop_null_ids(registry: DataFrame) -> DataFrame:
    """Drop registry rows with a null id. Empty, padded and duplicate ids are kept."""
    return registry.filter(F.col("dam_id").isNotNull())


def build_request_url(template: str, dam_id: Column) -> Column:
    """Substitute the id for ``{dam_id}`` in the URL template, without escaping it."""
    return F.replace(F.lit(template), F.lit("{dam_id}"), dam_id)


def plan_requests(registry: DataFrame, run_ids: Sequence[int]) -> DataFrame:
    """Return one request per run and distinct registered dam id."""
    run_id = F.explode(F.lit(list(run_ids)).cast("array<bigint>")).alias("run_id")
    return drop_null_ids(registry).select("dam_id").distinct().select(run_id, "dam_id")


def flag_final_responses(responses: DataFrame, policy: RetryPolicy) -> DataFrame:
    """Add a ``final`` column that is false for retryable responses."""
    status = F.col("status_code")
    is_final = F.when(status == OK, F.col("document").isNotNull()).otherwise(
        status.isNotNull() & ~status.isin(*policy.retry_statuses)
    )
    parsed = with_document(responses, F.when(status == OK, F.col("body")))
    return parsed.withColumn("final", is_final).drop("document")


def resolve_request_outcomes(
    requests: DataFrame, responses: DataFrame, policy: RetryPolicy
) -> DataFrame:
    """Resolve each request from its first final response. A missing response is a failed attempt.

    ``outcome`` is ``ok``, ``rejected``, ``http_error`` or ``exhausted``. ``lands`` flags the ``ok``
    requests whose ``body`` is not an empty value. Failures are returned as rows rather than raised,
    so they do not affect other dams.
    """
    attempt = F.col("attempt")
    status = F.col("status_code")
    max_attempts = policy.max_attempts
    # The last attempt is the fallback when no response is final, so rank it after all final ones.
    rank = F.when(F.col("final"), attempt).when(
        attempt == max_attempts, max_attempts + 1
    )
    has_payload = F.col("final") & (status == OK) & ~is_empty_value(F.col("body"))
    selected_responses = (
        flag_final_responses(responses.filter(attempt.between(1, max_attempts)), policy)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.min(rank).alias("rank"),
            F.min_by(status, rank).alias("status_code"),
            F.min_by(has_payload, rank).alias("lands"),
            F.min_by(F.when(has_payload, F.col("body")), rank).alias("body"),
        )
    )
    outcome = (
        F.when(F.col("rank").isNull() | (F.col("rank") > max_attempts), "exhausted")
        .when(status == OK, "ok")
        .when(status == REJECTED, "rejected")
        .otherwise("http_error")
    )
    return requests.join(selected_responses, list(REQUEST_KEY), "left").select(
        *requests.columns,
        F.least("rank", F.lit(max_attempts)).alias("attempts"),
        "status_code",
        outcome.alias("outcome"),
        F.coalesce("lands", F.lit(False)).alias("lands"),
        "body",
    )


def compute_run_completeness(
    registry: DataFrame, runs: DataFrame, successes: DataFrame
) -> DataFrame:
    """Compare each run's successes, given as distinct ``(run_id, dam_id)``, with the registry.

    All counts are of registry rows, so a row with a null id makes a run incomplete.
    """
    success_counts = (
        successes.join(registry.groupBy("dam_id").count(), "dam_id")
        .groupBy("run_id")
        .agg(F.sum("count").alias("n_succeeded"))
    )
    n_registry = registry.select(F.count("*")).scalar()
    n_requested = registry.select(F.count("dam_id")).scalar()
    n_succeeded = F.coalesce("n_succeeded", F.lit(0))
    return runs.join(success_counts, "run_id", "left").select(
        *runs.columns,
        n_registry.alias("n_registry"),
        n_succeeded.alias("n_succeeded"),
        (n_requested - n_succeeded).alias("n_failed"),
        (n_registry - n_requested).alias("n_without_id"),
        (n_succeeded == n_registry).alias("complete"),
    )


def find_failure_streaks(outcomes: DataFrame, min_runs: int = 2) -> DataFrame:
    """Find streaks of consecutive runs in which no data landed for a dam.

    ``outcomes`` comes from :func:`resolve_request_outcomes`, so each dam's window partition has
    one row per run.
    """
    run_window = Window.partitionBy("dam_id").orderBy("run_id")
    annotated = outcomes.select(
        *REQUEST_KEY,
        "lands",
        F.count_if("lands").over(run_window).alias("successes_so_far"),
        F.lead("run_id").over(run_window).isNull().alias("is_newest_run"),
    )
    return (
        annotated.filter(~F.col("lands"))
        .groupBy("dam_id", "successes_so_far")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            F.count("*").alias("n_runs"),
            F.max("is_newest_run").alias("ongoing"),
        )
        .filter(F.col("n_runs") >= min_runs)
        .drop("successes_so_far")
    )


def reply_health(responses: DataFrame, window_duration: str = "5 minutes") -> DataFrame:
    """Count distinct responses by status in tumbling windows aligned to the UTC hour.

    Supports batch and streaming.
    """
    status = F.col("status_code")
    known_codes = {
        "n_ok": OK,
        "n_no_data": NO_DATA,
        "n_throttled": THROTTLED,
        "n_rejected": REJECTED,
    }
    return (
        # Duplicates share a timestamp. Including it in the key lets a watermark expire the state.
        responses.select(*RESPONSE_KEY, "replied_at", "status_code")
        .dropDuplicates([*RESPONSE_KEY, "replied_at"])
        .groupBy(F.window("replied_at", window_duration))
        .agg(
            F.count("*").alias("n_replies"),
            *(
                F.count_if(status == code).alias(name)
                for name, code in known_codes.items()
            ),
            F.count_if(status.isNull()).alias("n_unreachable"),
            F.count_if(~status.isin(*known_codes.values())).alias("n_other"),
        )
        .select(F.col("window.start").alias("period_start"), "*")
        .drop("window")
    )
