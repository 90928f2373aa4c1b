"""Published tables assembled from the newest usable answers, whichever runs fetched them.

A run seldom fetches everything, and some of its answers fail. These jobs therefore pick
answers league by league and publish one table of what is known now. Answers are chosen on
narrow rows; bodies are flattened where they are read, and only their rows meet the choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday import schemas
from matchday.functions import json_text as jt
from matchday.operators import attempts, flatten, models
from matchday.plans import feeds
from matchday.session import landed
from matchday.sinks.lake import Lake, default_root
from matchday.sources import tables


def _log(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Lake]:
    jt.enable_duplicate_keys(spark)
    return tables.responses(spark, tables_dir), Lake(spark, default_root(spark, tables_dir))


# -- season tables fetched page by page -----------------------------------------------


def season_coverage(pages: DataFrame) -> DataFrame:
    """Per run, league and season, the pages announced and found, and whether none is missing.

    ``pages`` are whole answers (see :func:`feeds.season_pages`). The set of pages of one
    league season is bounded by its table.
    """
    seen = pages.groupBy("run_id", "league_id", "season").agg(
        F.max("total").alias("pages"), F.collect_set("page").alias("numbers")
    )
    found = F.size(F.filter("numbers", lambda p: (p >= 1) & (p <= F.col("pages"))))
    return seen.select("run_id", "league_id", "season", "pages", found.cast("bigint").alias("found")).withColumn(
        "complete", F.col("found") == F.col("pages")
    )


def complete_seasons(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of each league season from the newest run that fetched all its pages.

    Also returns the league seasons that no run has completely, with the run that came
    closest (then the newest) and its numbers of pages.
    """
    season = ["league_id", "season"]
    pages = feeds.season_pages(responses.where(F.col("league_id").isNotNull() & F.col("season").isNotNull()))
    pages = landed(pages.where(F.col("whole") & F.col("page").isNotNull()))
    coverage = season_coverage(pages)
    chosen = coverage.where("complete").groupBy(*season).agg(F.max_by(F.struct("run_id", "pages"), "run_id").alias("c"))
    answers = pages.join(chosen.select(*season, "c.run_id", "c.pages"), [*season, "run_id"])
    answers = answers.where(F.col("page").between(1, F.col("pages"))).groupBy(*season, "run_id", "page").agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id")
    )
    rows = responses.where((F.col("feed") == "season_standings") & (F.col("status") == 200))
    entries = flatten.season_standing_rows(flatten.envelope_items(rows, keep=["response_id"]), keep=["response_id", "item_pos"])
    entries = entries.drop(*season).join(answers.drop("page"), "response_id")
    entries = flatten.drop_replays(entries, ["response_id", "item_pos", "group_pos", "entry_pos"])
    best = coverage.groupBy(*season).agg(
        F.bool_or("complete").alias("complete"),
        F.max_by(F.struct("run_id", "pages", "found"), F.struct(F.col("found") / F.col("pages"), "run_id")).alias("b"),
    )
    missing = best.where("not complete").select(*season, "b.run_id", "b.pages", "b.found")
    return entries.select(*season, "run_id", "rank", "team_id", "team_name", "points", "goals_diff"), missing


def publish_complete_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``season_tables``, and ``incomplete_seasons`` with what no run has completely.

    A half-fetched table never replaces a whole one: until a newer run has every page, the
    last complete run stays.
    """
    responses, lake = _log(spark, tables_dir)
    rows, missing = complete_seasons(responses)
    lake.replace_all({"season_tables": rows, "incomplete_seasons": missing})
    return lake.read("season_tables", rows.schema)


# -- gold from the newest answers -----------------------------------------------------------


def newest_answers(responses: DataFrame, feed: str, per_run: bool = False) -> DataFrame:
    """The newest final array answer of a feed for each requested league: its run and response id.

    With ``per_run``, the newest of each run.
    """
    rows = responses.where((F.col("feed") == feed) & F.col("league_id").isNotNull())
    finals = attempts.usable(attempts.final_attempts(rows, with_body_kind=True), "array")
    newest = F.max_by(F.struct("run_id", "response_id"), F.struct("fetched_at", "response_id"))
    keys = [F.col("league_id").alias("requested_league"), *([F.col("run_id").alias("run")] if per_run else [])]
    answers = finals.groupBy(*keys).agg(newest.alias("a"))
    return landed(answers.select("requested_league", "a.*"))


def current_gold(responses: DataFrame) -> DataFrame:
    """Teams of every league with their standings, each from the league's newest usable answer.

    An empty array is an answer, too: it empties the league. Equal team rows of a league
    count once, repeated standings stay.
    """
    chosen = {feed: newest_answers(responses, feed) for feed in ("teams", "standings")}

    def elements(feed: str) -> DataFrame:
        return flatten.array_elements(responses.where((F.col("feed") == feed) & (F.col("status") == 200)), keep=["response_id"])

    teams = flatten.team_rows(elements("teams"), keep=["response_id"]).join(chosen["teams"], "response_id")
    teams = teams.drop("response_id").distinct()
    standings = flatten.standing_rows(elements("standings"), keep=["response_id", "pos"]).join(chosen["standings"], "response_id")
    standings = flatten.drop_replays(standings, ["response_id", "pos"])
    gold = models.gold(teams, standings, keys=("requested_league",)).join(
        chosen["teams"].select("requested_league", F.col("run_id").alias("teams_run")), "requested_league"
    )
    runs = chosen["standings"].select("requested_league", F.col("run_id").alias("standings_run"))
    return gold.join(runs, "requested_league", "left").select("requested_league", "teams_run", "standings_run", *schemas.GOLD.names)


def refresh_current_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``current_gold`` as a new version; if that fails, readers keep the last one."""
    responses, lake = _log(spark, tables_dir)
    gold = current_gold(responses)
    lake.replace("current_gold", gold)
    return lake.read("current_gold", gold.schema)


# -- silver of both providers ---------------------------------------------------------------------


def provider_records(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Team and standing records of both providers' final answers, missing values as NULL.

    Both have ``provider``, ``response_id``, ``fetched_at`` and what tells a record within
    its answer; ids and numbers are texts as the providers wrote them.
    """
    keep = ["provider", "run_id", "response_id", "fetched_at", "league", "season"]
    finals = attempts.answered(attempts.final_attempts(responses.where(F.col("feed") != "league_search")))
    ok = responses.where(F.col("status") == 200).withColumn("league", F.col("league_id").cast("string"))
    by_feed = lambda feed: ok.where(F.col("feed") == feed)
    none = F.lit(None).cast("string")

    api2 = flatten.team_rows(flatten.array_elements(by_feed("teams"), keep), [*keep, "pos"], real_nulls=True)
    entries = flatten.season_entries(flatten.envelope_items(by_feed("season_standings"), keep), [*keep, "item_pos"])
    place = ["item_pos", "group_pos", "entry_pos"]
    entry = jt.as_object(F.col("entry"), ("team", "rank"))
    entries = entries.select(*keep, *place, entry.alias("e"))
    api1 = jt.with_texts(entries, [*keep, *place], {
        "team_id": jt.get_field(F.col("e.team"), "$.id"), "team_name": jt.get_field(F.col("e.team"), "$.name"), "position": F.col("e.rank"),
    }, real_nulls=True)
    api1 = landed(flatten.drop_replays(attempts.only_final(api1, finals), ["response_id", *place]))
    api1 = api1.withColumns({"provider": F.lit("api1"), "league_id": F.col("league")})
    api2 = attempts.only_final(api2, finals).withColumn("provider", F.lit("api2"))
    teams = api2.select(*keep[:4], *models.TEAM_COLUMNS).unionByName(
        api1.select(*keep[:4], "team_id", "team_name", none.alias("team_country"), none.alias("team_founded"))
    )
    table = flatten.standing_rows(flatten.array_elements(by_feed("standings"), keep), [*keep, "pos"], real_nulls=True)
    table = flatten.drop_replays(attempts.only_final(table, finals), ["response_id", "pos"]).withColumn("provider", F.lit("api2"))
    columns = ["provider", "run_id", "league_id", "season", "team_id"]
    standings = table.select(*columns, F.col("overall_league_position").alias("position")).unionByName(api1.select(*columns, "position"))
    return teams, standings


def newest_values(records: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per key, each column from the latest record that has a value; ties to the greatest."""
    newest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("fetched_at", c))).alias(c) for c in columns]
    return records.groupBy(*keys).agg(*newest)


def publish_provider_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``provider_teams`` and ``provider_standings`` over both providers, together.

    Teams have one row per provider and team id. Standings keep every row of every final
    answer. Readers see both new tables or neither.
    """
    responses, lake = _log(spark, tables_dir)
    records, standings = provider_records(responses)
    teams = newest_values(records.where(F.col("team_id").isNotNull()), ["provider", "team_id"], list(models.TEAM_COLUMNS[1:]))
    lake.replace_all({"provider_teams": teams, "provider_standings": standings})
    return lake.read("provider_teams", teams.schema)
