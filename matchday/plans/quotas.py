"""Request quotas: what fetching costs, how much is left, and whether retries wait long enough."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.operators import attempts
from matchday.plans.feeds import utc_date
from matchday.sources import tables


def header_number(value: Column) -> Column:
    """A header's value as a number if it is 1 to 9 ASCII digits between white space, else NULL."""
    return F.regexp_extract(value, r"^\s*([0-9]{1,9})\s*\z", 1).try_cast("bigint")


def header_values(headers: DataFrame, names: dict[str, str]) -> DataFrame:
    """Per response the smallest and greatest usable value of some headers, in any case.

    ``names`` maps output columns to header names; each gives ``<column>_least`` and
    ``<column>_most``. Repeated headers change nothing.
    """
    lower = F.lower("header_name")
    rows = headers.where(lower.isin([n.lower() for n in names.values()])).select(
        "response_id", lower.alias("name"), header_number(F.col("header_value")).alias("value")
    ).where("value is not null")
    own = lambda name: F.when(F.col("name") == name.lower(), F.col("value"))
    return rows.groupBy("response_id").agg(
        *[f(own(name)).alias(f"{c}_{end}") for c, name in names.items() for f, end in ((F.min, "least"), (F.max, "most"))]
    )


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / 3_600_000_000) * 3600)


def backoff(responses: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per attempt with the quota left, the wait asked for, and ``early``.

    An attempt is early if any lower attempt of its request was told to wait beyond it. The
    window holds one request's attempts, which the fetch's retry limit bounds.
    """
    rows = attempts.distinct_attempts(
        responses.select("response_id", "request_id", "provider", "attempt", "status", "fetched_at")
    )
    values = header_values(headers, {"remaining": "X-RateLimit-Remaining", "wait": "Retry-After"})
    rows = rows.join(values, "response_id", "left")
    until = F.unix_micros("fetched_at") + F.col("wait_most") * 1_000_000
    before = Window.partitionBy("request_id").orderBy("attempt").rangeBetween(Window.unboundedPreceding, -1)
    early = F.max(until).over(before) > F.unix_micros("fetched_at")
    return rows.withColumn("early", F.coalesce(early, F.lit(False)))


def quota_backoff_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, throttling, least quota left, longest wait and early retries per UTC hour and provider."""
    rows = backoff(tables.responses(spark, tables_dir), tables.read_table(spark, tables_dir, "response_headers"))
    return rows.groupBy(utc_hour(F.col("fetched_at")).alias("hour"), "provider").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == 429).alias("throttled"),
        F.min("remaining_least").alias("least_remaining"),
        F.max("wait_most").alias("longest_wait_s"),
        F.count_if("early").alias("early_retries"),
    )


def fetch_cost_by_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, attempts, retries, time spent and the busiest day per league, feed and UTC month.

    League searches carry no league id; their name and country tell the leagues apart.
    """
    keys = ["provider", "feed", "league_id", "league_name", "country"]
    responses = tables.responses(spark, tables_dir)
    rows = attempts.distinct_attempts(
        responses.select("response_id", "request_id", *keys, "attempt", "elapsed_ms", "fetched_at")
    ).withColumn("day", utc_date(F.col("fetched_at")))
    month = F.trunc("day", "month").alias("month")
    days = rows.groupBy("day", *keys).agg(
        F.count("*").alias("attempts"), F.count_if(F.col("attempt") > 1).alias("retries"), F.sum("elapsed_ms").alias("elapsed_ms")
    )
    months = days.groupBy(month, *keys).agg(
        F.sum("attempts").alias("attempts"), F.sum("retries").alias("retries"),
        F.sum("elapsed_ms").alias("elapsed_ms"), F.max("attempts").alias("busiest_day_attempts"),
    )
    # A request's retries may fall on several days, so requests are counted by month.
    requests = rows.groupBy(month, *keys).agg(F.count_distinct("request_id").alias("requests"))
    same = [F.col(f"m.{k}").eqNullSafe(F.col(f"r.{k}")) for k in ("month", *keys)]
    return months.alias("m").join(requests.alias("r"), same).select(
        *[f"m.{k}" for k in ("month", *keys)], "r.requests", "m.attempts", "m.retries", "m.elapsed_ms", "m.busiest_day_attempts"
    )
