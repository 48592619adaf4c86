"""Transports for the readings API: live HTTP requests or replay of recorded responses."""

from __future__ import annotations

import datetime as dt
import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from time import sleep
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrace.frames import union_with_labels, create_literal_df, union_all
from tailrace.operators.collection import (
    RESPONSE_KEY,
    REQUEST_KEY,
    RetryPolicy,
    flag_final_responses,
    build_request_url,
)
from tailrace.schemas import API_REPLIES
from tailrace.sources.filesystem import StorePath
from tailrace.sources.scratch import materialize

Client = urllib.request.OpenerDirector

_REPLIES_PER_BATCH = 100


class Transport(Protocol):
    """Interface for fetching API responses."""

    def exchange(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return the responses to ``(run_id, dam_id)`` requests in the ``api_replies`` schema.

        The result may include unrequested responses, and some requests may have no response.
        """


@dataclass(frozen=True)
class RecordedTransport:
    """Replays recorded responses without delays, any number of times."""

    replies: DataFrame

    def exchange(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return all recorded responses; the caller joins them to the requests."""
        return self.replies


@dataclass(frozen=True)
class Credentials:
    """API credentials. Used only in request headers and never written to a column or a log."""

    api_key: str = field(repr=False)
    access_token: str = field(repr=False)

    def __post_init__(self) -> None:
        # Validate early: the HTTP client's error for an invalid header would leak the secret.
        if not all(
            secret.isascii() and secret.isprintable()
            for secret in self.headers().values()
        ):
            raise ValueError("credentials must be printable ASCII")

    def headers(self) -> dict[str, str]:
        """Return the authentication headers for a request."""
        return {"Authorization": f"Bearer {self.access_token}", "apikey": self.api_key}


@dataclass(frozen=True)
class HttpTransport:
    """Sends one GET per dam and attempt from the executors, ``concurrency`` at a time.

    ``open_client`` builds each task's HTTP client; supply one to add a proxy or certificates. If
    ``record_to`` is set, responses are appended to that Parquet directory for monitoring or replay.
    Requests already recorded are served from it, so a rerun writes no duplicates.
    """

    url_template: str
    credentials: Credentials
    concurrency: int = 8
    timeout_seconds: float = 30.0
    open_client: Callable[[], Client] = urllib.request.build_opener
    record_to: str | None = None

    def exchange(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Request every dam once, then retry in rounds with one shared delay per round.

        Only the driver sleeps, so the total delay is a few seconds however many dams fail. Each
        round is materialized before use, so actions on the result never resend a request.
        """
        path_segment = F.replace(F.url_encode("dam_id"), F.lit("+"), F.lit("%20"))
        url = build_request_url(self.url_template, path_segment).alias("url")
        send = partial(
            _send_requests,
            self.open_client,
            self.credentials.headers(),
            self.timeout_seconds,
        )
        attempt_dfs = []
        pending = requests
        recorded = self._recorded(requests.sparkSession)
        for attempt in range(1, policy.max_attempts + 1):
            if attempt > 1:
                if pending.isEmpty():
                    break
                sleep(policy.delay_seconds)
            attempt_requests = pending.select(
                *REQUEST_KEY, F.lit(attempt).alias("attempt"), url
            )
            new_requests = attempt_requests.join(
                recorded, list(RESPONSE_KEY), "left_anti"
            )
            fetched = new_requests.repartition(self.concurrency).mapInPandas(
                send, API_REPLIES.ddl
            )
            replayed = recorded.join(attempt_requests, list(RESPONSE_KEY), "left_semi")
            responses = union_with_labels("origin", sent=fetched, known=replayed)
            attempt_dfs.append(materialize(flag_final_responses(responses, policy)))
            pending = attempt_dfs[-1].where(~F.col("final"))
        all_responses = union_all(attempt_dfs)
        if self.record_to is not None:
            new_responses = API_REPLIES.conform(
                all_responses.where(F.col("origin") == "sent")
            )
            new_responses.write.mode("append").parquet(self.record_to)
        return API_REPLIES.conform(all_responses)

    def _recorded(self, spark: SparkSession) -> DataFrame:
        if self.record_to is None or not StorePath(spark, self.record_to).exists():
            return create_literal_df(spark, [], API_REPLIES.ddl)
        return spark.read.schema(API_REPLIES.ddl).parquet(self.record_to)


def _send_requests(
    open_client: Callable[[], Client],
    headers: dict[str, str],
    timeout: float,
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    client = open_client()

    def fetch(url: str) -> tuple[int | None, str | None]:
        request = urllib.request.Request(url)
        for name, value in headers.items():
            # Unredirected headers keep credentials from being forwarded to another host.
            request.add_unredirected_header(name, value)
        try:
            with client.open(request, timeout=timeout) as response:
                return response.status, response.read().decode(
                    "utf-8-sig", errors="replace"
                )
        except urllib.error.HTTPError as error:
            error.close()
            return error.code, None
        except (OSError, http.client.HTTPException):
            return None, None

    for batch in batches:
        for start in range(0, len(batch), _REPLIES_PER_BATCH):
            chunk = batch.iloc[start : start + _REPLIES_PER_BATCH]
            results = [(*fetch(url), dt.datetime.now(dt.UTC)) for url in chunk.url]
            responses = pd.DataFrame(
                results, chunk.index, ["status_code", "body", "replied_at"]
            )
            yield chunk.drop(columns="url").join(
                responses.astype({"status_code": "Int32"})
            )
