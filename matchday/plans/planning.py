"""What to fetch next: a catalog that providers recognise, and requests spread over days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions import json_text as jt
from matchday.operators import attempts, flatten, models
from matchday.plans import comparison, current, feeds, quotas
from matchday.session import landed
from matchday.sinks.lake import Lake, default_root
from matchday.sources import tables

# -- league names as the providers write them ------------------------------------------------


def answered_leagues(responses: DataFrame) -> DataFrame:
    """``provider, league_id, league_name, country_name`` as the newest final answers give them.

    Only records about the requested league count. Name and country may come from different
    answers, since either can be missing or empty.
    """
    finals = attempts.answered(attempts.final_attempts(responses.where(F.col("league_id").isNotNull())))
    keep = ["provider", "response_id", "league_id", "fetched_at"]

    def records(rows: DataFrame, value: str, league: str, name: str, country: str) -> DataFrame:
        field = lambda path: jt.get_field(F.col(value), path)
        text = lambda path: F.nullif(jt.string_only(field(path)), F.lit(""))
        named = rows.select(*keep, comparison.count_value(field(league)).alias("found"), text(name).alias("league_name"), text(country).alias("country_name"))
        return named.where(F.col("found") == F.col("league_id")).drop("found")

    answers = lambda feed: responses.where((F.col("feed") == feed) & (F.col("status") == 200) & F.col("league_id").isNotNull())
    standings = records(flatten.array_elements(answers("standings"), keep), "element", "$.league_id", "$.league_name", "$.country_name")
    seasons = records(flatten.envelope_items(answers("season_standings"), keep), "item", "$.league.id", "$.league.name", "$.league.country")
    found = attempts.only_final(standings.unionByName(seasons).distinct(), finals)
    return current.newest_values(found, ["provider", "league_id"], ["league_name", "country_name"])


def corrected_catalog(catalog: DataFrame, answers: DataFrame) -> DataFrame:
    """The catalog with the names of ``answers``; ``old_league_name`` and ``old_country_name`` keep the former ones."""
    new = answers.withColumnsRenamed({"league_name": "new_name", "country_name": "new_country"})
    named = catalog.distinct().join(new, ["provider", "league_id"], "left")
    return named.select(
        "provider", "league_id", F.coalesce("new_name", "league_name").alias("league_name"),
        F.coalesce("new_country", "country_name").alias("country_name"), *[c for c in catalog.columns if c not in ("provider", "league_id", "league_name", "country_name")],
        F.col("league_name").alias("old_league_name"), F.col("country_name").alias("old_country_name"),
    )


def correct_league_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``league_catalog`` with the providers' own names, so that exact searches find the leagues.

    ``league_corrections``, published with it, lists the changed rows with old and new values.
    """
    jt.enable_duplicate_keys(spark)
    catalog, lake = tables.league_catalog(spark, tables_dir), Lake(spark, default_root(spark, tables_dir))
    named = landed(corrected_catalog(catalog, answered_leagues(tables.responses(spark, tables_dir))))
    changed = ~(F.col("league_name").eqNullSafe(F.col("old_league_name")) & F.col("country_name").eqNullSafe(F.col("old_country_name")))
    corrected = named.drop("old_league_name", "old_country_name").distinct()
    lake.replace_all({"league_catalog": corrected, "league_corrections": named.where(changed)})
    return lake.read("league_catalog", corrected.schema)


# -- requests within the providers' quotas -----------------------------------------------------

REQUEST = ("provider", "feed", "league_id", "season", "league_name", "country")


def last_usable(responses: DataFrame) -> DataFrame:
    """When each request was last answered with data, in any run and on any page."""
    rows = attempts.classify(responses.where(F.col("status") == 200))
    no_errors = (F.col("body_kind") == "object") & jt.is_empty(jt.get_field(F.col("parsed"), "$.errors"))
    usable = F.when(F.col("provider") == "api2", F.col("body_kind") == "array").when(F.col("provider") == "api1", no_errors)
    return rows.where(usable).groupBy(*REQUEST).agg(F.max("fetched_at").alias("last_usable"))


def daily_quotas(responses: DataFrame, headers: DataFrame) -> DataFrame:
    """Each provider's request limit as its newest attempt with one reports it."""
    limits = quotas.header_values(headers, {"limit": "X-RateLimit-Limit"}).where("limit_most >= 1")
    rows = responses.select("provider", "response_id", "fetched_at").join(limits, "response_id")
    return rows.groupBy("provider").agg(F.max_by("limit_most", F.struct("fetched_at", "response_id")).alias("quota"))


def fetch_plan(requests: DataFrame, usable: DataFrame, limits: DataFrame) -> DataFrame:
    """``requests`` in the order of their last data, dealt out to days of at most a quota each.

    Requests that never gave data come first. Without a known quota, ``day`` is NULL.
    """
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"u.{c}")) for c in REQUEST]
    aged = requests.alias("r").join(usable.alias("u"), same, "left").select("r.*", "u.last_usable")
    placed = models.numbered(aged, "provider", ["last_usable", "url", "league_name", "country"], "place")
    day = F.expr("(place - 1) div quota + 1")
    return placed.join(limits, "provider", "left").select(
        "provider", "place", day.alias("day"), "feed", "league_id", "season", "league_name", "country", "url", "last_usable"
    )


def plan_fetches_within_quota(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``fetch_plan``: all requests, season history included, stalest first, by day.

    Its rows are requests as :func:`matchday.sources.fetch.fetch` takes them, once they are
    given a ``run_id``. They lie in order, so reading one day skips most of the table.
    """
    jt.enable_duplicate_keys(spark)
    responses, lake = tables.responses(spark, tables_dir), Lake(spark, default_root(spark, tables_dir))
    history = feeds.season_backfill_requests(spark, tables_dir).withColumns({"provider": F.lit("api1"), "feed": F.lit("season_standings")})
    requests = feeds.request_plan(spark, tables_dir).unionByName(history, allowMissingColumns=True)
    limits = daily_quotas(responses, tables.read_table(spark, tables_dir, "response_headers"))
    plan = fetch_plan(requests, last_usable(responses), limits)
    lake.replace("fetch_plan", plan.repartitionByRange("provider", "place").sortWithinPartitions("provider", "place"))
    return lake.read("fetch_plan", plan.schema)
