"""Fetch jobs: plan requests, fetch them in parallel, follow pages and dependent rounds.

Every round lands its response rows in a Parquet folder before the next round
is planned from them, so each round is one distributed fetch, a later round
never re-runs an earlier one's requests, and nothing is collected to the
driver except the yes/no answer "are there more requests?".
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday import schemas
from matchday.functions import urls
from matchday.operators import attempts
from matchday.plans import feeds
from matchday.sources.fetch import FetchPolicy, Transport, fetch


def new_run_id(spark: SparkSession) -> str:
    """A run stamp ``yyyyMMdd-HHmmss`` (UTC) for a run starting now; one value per run."""
    return spark.range(1).select(urls.run_stamp(F.current_timestamp())).first()[0]


def land(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write fetched rows once and read them back (the fetch is never repeated)."""
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.RESPONSES).parquet(path)


def fetch_catalog(
    spark: SparkSession, catalog: DataFrame, run_id: str | None, transport: Transport, landing: str,
    policy: FetchPolicy = FetchPolicy(), partitions: int | None = None,
) -> DataFrame:
    """Plan a run's requests from the catalog and fetch them: one row per attempt.

    ``run_id`` defaults to a new run stamp; every snapshot of the run shares it.
    """
    run_id = run_id or new_run_id(spark)
    requests = urls.plan_requests(catalog).withColumn("run_id", F.lit(run_id))
    return land(spark, fetch(requests, transport, policy, partitions), landing)


def follow_pages(
    spark: SparkSession, first_pages: DataFrame, transport: Transport, landing: str,
    policy: FetchPolicy = FetchPolicy(), partitions: int | None = None,
) -> DataFrame:
    """Fetch season standings page after page until every announced page is in.

    ``first_pages`` holds ``run_id, league_id, season`` rows. Round 1 fetches
    page 1; each later round fetches the pages up to the largest total any
    usable answer reported that were not requested yet. Each page is requested in one
    round only, so the rounds end when no answer announces a new page.
    """
    keys = ["run_id", "league_id", "season"]
    requests = first_pages.select(*keys).distinct().withColumn("page", F.lit(1))
    landed: DataFrame | None = None
    for round_no in count(1):
        requests = requests.select(
            *keys, "page",
            F.lit("api1").alias("provider"), F.lit("season_standings").alias("feed"),
            urls.standings_url(F.col("league_id"), F.col("season"), F.col("page")).alias("url"),
        )
        fetched = land(spark, fetch(requests, transport, policy, partitions), f"{landing}/round={round_no}")
        landed = fetched if landed is None else landed.unionByName(fetched)
        totals = feeds.season_pages(landed).groupBy(*keys).agg(F.max("total").alias("pages"))
        wanted = totals.select(*keys, F.explode(F.sequence(F.lit(1), F.col("pages").cast("int"))).alias("page"))
        asked = landed.select(*keys, "page").distinct()
        requests = wanted.join(asked, [*keys, "page"], "left_anti")
        if requests.isEmpty():
            return landed


def league_chain(
    spark: SparkSession, catalog: DataFrame, run_id: str | None, transport: Transport, landing: str,
    default_season: int = 2022, policy: FetchPolicy = FetchPolicy(), partitions: int | None = None,
) -> DataFrame:
    """Resolve api1 leagues by name and country, then fetch their season standings and pages.

    The season of a resolved league is its catalog row's season, else ``default_season``.
    """
    run_id = run_id or new_run_id(spark)
    api1 = catalog.where((F.col("provider") == "api1") & F.col("enabled"))
    searches = fetch_catalog(spark, api1, run_id, transport, f"{landing}/search", policy, partitions)
    resolved = feeds.resolved_leagues(searches).where(F.col("league_id").isNotNull())
    seasons = api1.select(
        "league_name", F.col("country_name").alias("country"), F.col("season").alias("catalog_season")
    ).distinct()
    targets = resolved.join(seasons, ["league_name", "country"], "left").select(
        "run_id", "league_id", F.coalesce("catalog_season", F.lit(default_season)).cast("bigint").alias("season")
    )
    pages = follow_pages(spark, targets, transport, f"{landing}/standings", policy, partitions=partitions)
    return searches.unionByName(pages)


def rerun_failed(
    spark: SparkSession, responses: DataFrame, transport: Transport, landing: str,
    max_total_attempts: int = 5, policy: FetchPolicy = FetchPolicy(), partitions: int | None = None,
) -> DataFrame:
    """Retry requests whose final attempt failed, up to a bound on total attempts.

    New attempts continue the request's attempt numbers and land next to the
    old ones: the result is the old log plus the new attempts.
    """
    finals = attempts.final_attempts(responses, with_body_kind=True)
    failed = F.col("status").isNull() | (F.col("status") != 200) | F.col("body_kind").isin("no_body", "invalid_json")
    queue = finals.where(failed & (F.col("attempt") < max_total_attempts))
    requests = queue.select(
        "request_id", "run_id", "provider", "feed", "league_id", "season", "league_name", "country", "page",
        (F.col("attempt") + 1).alias("next_attempt"),
        urls.request_url(
            F.col("feed"), F.col("league_id"), F.col("season"), F.col("league_name"), F.col("country"), F.col("page")
        ).alias("url"),
    )
    rounds = []
    for left in range(1, max_total_attempts + 1):  # requests with as many attempts left
        own = requests.where(F.col("next_attempt") == max_total_attempts - left + 1)
        budget = replace(policy, max_attempts=min(policy.max_attempts, left))
        rounds.append(fetch(own, transport, budget, partitions, first_attempt="next_attempt"))
    return responses.unionByName(land(spark, reduce(DataFrame.unionByName, rounds), landing))
