"""Standings and venues compared: with match records, between providers, and over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.functions import json_text as jt
from matchday.functions import names
from matchday.operators import flatten, models
from matchday.plans import current, warehouse
from matchday.sources import tables

RECORD = {"played": "overall_league_payed", "won": "overall_league_W", "drawn": "overall_league_D", "lost": "overall_league_L"}


def count_value(v: Column) -> Column:
    """A JSON integer, or a string of ASCII digits, as a number; else NULL."""
    return F.when(~F.coalesce(jt.string_only(v).startswith("-"), F.lit(False)), jt.int_value(v))


def league_standings_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetched api2 table rebuilt from its match records, to check the provider's order.

    Teams level on points share a range of positions, since their order depends on rules the
    records don't show. ``agrees`` tells whether the provider's position lies in that range.
    Entries without a whole record count nowhere.
    """
    jt.enable_duplicate_keys(spark)
    responses = tables.responses(spark, tables_dir)
    answers = current.newest_answers(responses, "standings", per_run=True)
    elements = flatten.array_elements(responses.where((F.col("feed") == "standings") & (F.col("status") == 200)), keep=["response_id"])
    fields = (*RECORD.values(), "team_id", "overall_league_position")
    objects = elements.select("response_id", "pos", jt.as_object(F.col("element"), fields).alias("o"))
    numbers = {name: count_value(F.col(f"o.{source}")) for name, source in (RECORD | {"provider_position": "overall_league_position"}).items()}
    rows = objects.select("response_id", "pos", "o", *[v.alias(n) for n, v in numbers.items()]).dropna(subset=list(RECORD))
    rows = jt.with_texts(rows, ["response_id", "pos", *numbers], {"team_id": F.col("o.team_id")})
    rows = flatten.drop_replays(rows.join(answers, "response_id"), ["response_id", "pos"])
    # one league table of one run, a few dozen rows
    table = Window.partitionBy("response_id").orderBy(F.desc("points"))
    rows = rows.withColumn("points", 3 * F.col("won") + F.col("drawn"))
    rows = rows.withColumn("first_position", F.rank().over(table).cast("bigint")).withColumn("last_position", F.count("*").over(table))
    return rows.select(
        "run_id", F.col("requested_league").alias("league_id"), "team_id", *RECORD, "points", "first_position", "last_position",
        "provider_position", F.col("provider_position").between(F.col("first_position"), F.col("last_position")).alias("agrees"),
    )


def league_links(catalog: DataFrame) -> DataFrame:
    """api2 and api1 league ids whose catalog names and countries agree, if neither has another link."""
    named = catalog.select("provider", "league_id", "league_name", "country_name").dropna().distinct()
    named = named.withColumns({c: names.name_key(F.col(c)) for c in ("league_name", "country_name")}).distinct()
    api2, api1 = (
        named.where(F.col("provider") == p).select(F.col("league_id").alias(f"{p}_league_id"), "league_name", "country_name")
        for p in ("api2", "api1")
    )
    links = api2.join(api1, ["league_name", "country_name"]).select("api2_league_id", "api1_league_id").distinct()
    single = [links.groupBy(end).count().where("count = 1").select(end) for end in links.columns]
    return links.join(single[0], "api2_league_id", "left_semi").join(single[1], "api1_league_id", "left_semi")


def provider_position_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams of linked leagues with their current position at both providers, and the difference."""
    standings, seasons = tables.api2_standings(spark, tables_dir), warehouse.merged_season_standings(tables.api1_standings(spark, tables_dir))
    newest = standings.groupBy("league_id").agg(F.max("run_id").alias("run_id"))
    api2 = standings.join(newest, ["league_id", "run_id"]).where(F.col("overall_league_position").rlike(r"^[0-9]{1,9}\z"))
    api2 = api2.select(
        F.col("league_id").alias("league"), F.col("team_id").alias("api2_team_id"),
        F.col("overall_league_position").cast("bigint").alias("api2_position"),
    ).distinct()
    last = seasons.groupBy("league_id").agg(F.max("season").alias("season"))
    api1 = seasons.join(last, ["league_id", "season"]).where("rank is not null").select(
        F.col("league_id").alias("api1_league_id"), F.col("team_id").alias("api1_team_id"), F.col("rank").alias("api1_rank")
    )
    links = league_links(tables.league_catalog(spark, tables_dir)).withColumn("league", F.col("api2_league_id").cast("string"))
    teams = warehouse.name_pairs(tables.api2_teams(spark, tables_dir), tables.api1_standings(spark, tables_dir))
    pairs = api2.join(links, "league").join(teams.drop("name_key").distinct(), "api2_team_id").join(api1, ["api1_league_id", "api1_team_id"])
    return pairs.select(
        "api2_league_id", "api1_league_id", "api2_team_id", "api1_team_id", "api2_position", "api1_rank",
        (F.col("api2_position") - F.col("api1_rank")).alias("difference"),
    ).distinct()


def team_venue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One interval per unbroken series of a team's runs with the same venue.

    Loads without venue data say nothing and are left out. A venue that comes back later
    starts a new interval.
    """
    fields = list(flatten.VENUE_FIELDS)
    loads = tables.read_table(spark, tables_dir, "api2_teams_wide").where(F.concat(*[F.coalesce(c, F.lit("")) for c in fields]) != "")
    venue = F.struct(*fields)
    runs = loads.groupBy("team_id", "run_id").agg(F.max_by(venue, F.struct("loaded_at", *fields)).alias("venue"))
    found = models.runs_of_equal_values(runs, "team_id", ["run_id"], "venue", spark.sparkContext.defaultParallelism)
    return found.select(
        "team_id", F.col("start_run_id").alias("from_run"), F.col("end_run_id").alias("last_run"),
        F.col("next_start_run_id").alias("next_run"), F.col("size").alias("runs"), "venue.*",
    )
