"""Distributed HTTP fetch of a request table, one response row per attempt.

The request table is repartitioned to set the fetch concurrency and each
partition is fetched by ``mapInArrow`` on the executors: the only Python that
touches every request. Each attempt lands as one row of the response log
(``schemas.RESPONSES``), so retries, timeouts and provider errors stay visible
as data. Response ids are derived from ``(request_id, attempt)``, so a task
that Spark retries after losing an executor produces the same ids, which the
readers of the log treat as replays.

Transports are plain callables ``(provider, path, timeout_s) -> Answer``. The
API key is added inside the transport (header, and for api2 also the query
string) and scrubbed from error texts; it never becomes a column.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday import schemas


# What a transport returns for one attempt: (status or None, body or None, error text or None).
Answer = tuple

Transport = Callable[[str, str, float], Answer]


@dataclass(frozen=True)
class FetchPolicy:
    """Timeout and bounded retries with exponential backoff."""

    max_attempts: int = 3
    timeout_s: float = 30.0
    backoff_s: float = 0.5
    max_backoff_s: float = 30.0
    retry_statuses: tuple[int, ...] = (429, 500, 502, 503, 504)

    def delay(self, attempt: int) -> float:
        return min(self.max_backoff_s, self.backoff_s * (2 ** (attempt - 1)))


def http_transport(hosts: dict[str, str], keys: dict[str, str], key_header: str = "x-apisports-key") -> Transport:
    """HTTPS GET against one host per provider, with the provider's key.

    ``keys`` maps provider to key; api2 also takes the key as ``APIkey`` in the
    query string. Error texts never include the key. The returned function is
    self-contained, so Spark ships it to executors by value.
    """

    def get(provider: str, path: str, timeout_s: float) -> Answer:
        import http.client
        from contextlib import closing

        key = keys.get(provider, "")
        if provider == "api2" and key:
            path = f"{path}&APIkey={key}"
        try:
            with closing(http.client.HTTPSConnection(hosts[provider], timeout=timeout_s)) as conn:
                conn.request("GET", path, headers={key_header: key})
                res = conn.getresponse()
                body = res.read().decode("utf-8", errors="replace")
            return (res.status, body, None if res.status == 200 else f"HTTP {res.status}")
        except Exception as exc:
            text = f"{type(exc).__name__}: {exc}"
            return (None, None, text.replace(key, "***") if key else text)

    return get


REQUEST_COLUMNS = ("request_id", "run_id", "provider", "feed", "league_id", "season", "league_name", "country", "page", "url")


def with_request_ids(requests: DataFrame) -> DataFrame:
    """Give every request a deterministic id from its run, provider, feed and url."""
    if "request_id" in requests.columns:
        return requests
    rid = F.abs(F.xxhash64("run_id", "provider", "feed", "url"))
    return requests.withColumn("request_id", rid)


def fetch(
    requests: DataFrame,
    transport: Transport,
    policy: FetchPolicy = FetchPolicy(),
    partitions: int | None = None,
    first_attempt: str | None = None,
) -> DataFrame:
    """Fetch every request; one output row per attempt, in the response-log schema.

    ``requests`` needs ``run_id, provider, feed, url`` and may carry
    ``request_id`` and the parameter columns. ``partitions`` sets the fetch
    concurrency. ``first_attempt`` names a column holding the attempt number to
    start from (used when retrying requests that already have attempts).
    """
    reqs = with_request_ids(requests)
    for name in REQUEST_COLUMNS:
        if name not in reqs.columns:
            dtype = schemas.RESPONSES[name].dataType if name in schemas.RESPONSES.names else "string"
            reqs = reqs.withColumn(name, F.lit(None).cast(dtype))
    start = F.col(first_attempt) if first_attempt else F.lit(1)
    reqs = reqs.select(*REQUEST_COLUMNS, start.cast("int").alias("_start"))
    if partitions:
        reqs = reqs.repartition(partitions)
    out_schema = schemas.RESPONSES
    arrow_schema = _arrow_schema()
    max_attempts, timeout_s = policy.max_attempts, policy.timeout_s
    retry_statuses = set(policy.retry_statuses)
    delays = [policy.delay(a) for a in range(1, max_attempts + 1)]
    columns = list(REQUEST_COLUMNS)

    def run(batches):
        import datetime as dt
        import hashlib
        import json
        import time

        def attempt_id(request_id, attempt):
            digest = hashlib.sha1(f"{request_id}:{attempt}".encode()).digest()
            return int.from_bytes(digest[:8], "big") >> 1

        def retryable(status, body):
            if status is None or status in retry_statuses:
                return True
            if status != 200:
                return False
            if body is None:
                return True
            try:
                json.loads(body)
            except ValueError:
                return True
            return False

        for batch in batches:
            out = {name: [] for name in out_schema.names}
            for req in batch.to_pylist():
                attempt = req["_start"] or 1
                for k in range(max_attempts):
                    began = time.monotonic()
                    fetched_at = dt.datetime.now(dt.timezone.utc)
                    status, body, error = transport(req["provider"], req["url"], timeout_s)
                    row = {c: req[c] for c in columns if c != "url"}
                    row.update(
                        response_id=attempt_id(req["request_id"], attempt),
                        attempt=attempt,
                        status=status,
                        body=body,
                        error=error,
                        elapsed_ms=int((time.monotonic() - began) * 1000),
                        fetched_at=fetched_at,
                    )
                    for name in out_schema.names:
                        out[name].append(row.get(name))
                    if k == max_attempts - 1 or not retryable(status, body):
                        break
                    time.sleep(delays[k])
                    attempt += 1
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return reqs.mapInArrow(run, out_schema)


def _arrow_schema() -> pa.Schema:
    return pa.schema(
        [
            ("response_id", pa.int64()),
            ("request_id", pa.int64()),
            ("run_id", pa.string()),
            ("provider", pa.string()),
            ("feed", pa.string()),
            ("league_id", pa.int64()),
            ("season", pa.int64()),
            ("league_name", pa.string()),
            ("country", pa.string()),
            ("page", pa.int32()),
            ("attempt", pa.int32()),
            ("status", pa.int32()),
            ("body", pa.string()),
            ("error", pa.string()),
            ("elapsed_ms", pa.int32()),
            ("fetched_at", pa.timestamp("us", tz="UTC")),
        ]
    )
