"""Retries, replays and the final attempt of each request.

Every HTTP attempt lands as one row of the response log. A request may be tried
several times, and a row may be replayed verbatim (rows equal in ``response_id``
are copies). Almost every job reads only the *final* attempt of each request: the
highest attempt number, then the latest ``fetched_at``, then the highest
``response_id``.

The final attempt is chosen by an aggregation over narrow columns only; bodies
never go through that shuffle. Jobs that need bodies parse and flatten them
map-side first and then keep the rows of final attempts (:func:`only_final`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions import json_text as jt

REQUEST_COLUMNS = (
    "run_id",
    "provider",
    "feed",
    "league_id",
    "season",
    "league_name",
    "country",
    "page",
)

ATTEMPT_COLUMNS = ("response_id", "attempt", "status", "error", "elapsed_ms", "fetched_at")


def final_order() -> Column:
    """Ordering key of attempts within a request: the greatest is final."""
    return F.struct("attempt", "fetched_at", "response_id")


def classify(responses: DataFrame) -> DataFrame:
    """Add ``parsed``, ``body_kind`` (see :func:`json_text.parsed_kind`) and ``body_chars``."""
    parsed = jt.with_parsed(responses)
    return parsed.withColumn("body_kind", jt.parsed_kind(F.col("parsed"), F.col("body"))).withColumn(
        "body_chars", F.length("body")
    )


def distinct_attempts(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``: replayed copies collapse, bodies excluded.

    Copies are equal in every column, so a ``distinct`` over the narrow columns
    keeps one row per id; it plans as a hash aggregation with map-side combining.
    """
    return responses.drop("body").distinct()


def final_attempts(
    responses: DataFrame, with_body_kind: bool = False, extra: dict[str, Column] | None = None
) -> DataFrame:
    """One row per request with its final attempt.

    Columns: ``request_id``, the request parameters, the final attempt's
    ``response_id, attempt, status, error, elapsed_ms, fetched_at`` (plus
    ``body_kind, body_chars`` when asked, plus any ``extra`` columns computed
    from the attempt row, which then has the ``parsed`` body too), ``attempts`` (distinct response ids) and
    ``first_fetched_at``.

    Bodies are classified map-side, before the shuffle, so only short codes
    travel; the aggregation is hash-based and combines partially on each
    partition, in one shuffle. Attempts are counted as the size of the set of
    distinct response ids: replayed copies collapse map-side, and the distinct
    attempts of one request are bounded by the fetch's retry limit.
    """
    narrow = classify(responses) if with_body_kind else responses
    extra = extra or {}
    for name, col in extra.items():
        narrow = narrow.withColumn(name, col)
    carried = [*REQUEST_COLUMNS, *ATTEMPT_COLUMNS]
    if with_body_kind:
        carried += ["body_kind", "body_chars"]
    carried += list(extra)
    narrow = narrow.select("request_id", *carried)
    agg = narrow.groupBy("request_id").agg(
        F.max_by(F.struct(*carried), final_order()).alias("final"),
        F.size(F.collect_set("response_id")).cast("bigint").alias("attempts"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    return agg.select("request_id", "final.*", "attempts", "first_fetched_at")


def only_final(rows: DataFrame, finals: DataFrame) -> DataFrame:
    """Rows derived from attempts, kept only when their ``response_id`` is final.

    Apply it to flattened rows, not to bodies: the left-semi join then moves
    narrow rows (or none, when adaptive execution broadcasts the measured id
    side), and bodies are parsed where they were read. Replayed copies of a
    final attempt are still present; callers drop them on the same narrow rows.
    """
    return rows.join(finals.select("response_id"), "response_id", "left_semi")


def answered(finals: DataFrame) -> DataFrame:
    """Final attempts with status 200.

    Enough for jobs that unnest bodies: one that is not JSON, or of another shape, has no rows.
    """
    return finals.where(F.col("status") == 200)


def usable(finals: DataFrame, kind: str) -> DataFrame:
    """Final attempts with status 200 and a body of the given kind."""
    return finals.where((F.col("status") == 200) & (F.col("body_kind") == kind))
