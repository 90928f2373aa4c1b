"""The final gold table: current teams and standings of both providers side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.functions import json_text as jt
from matchday.functions import names
from matchday.plans import comparison, current
from matchday.session import landed
from matchday.sinks.lake import Lake, default_root
from matchday.sources import tables


def with_own_name(rows: DataFrame, league: str) -> DataFrame:
    """Add ``own_name``: the normalised team name if no other row of the league has it, else NULL.

    The window holds the rows of one league that share a name, out of one answer.
    """
    keyed = rows.withColumn("name_key", names.name_key(F.col("team_name")))
    alone = F.count("*").over(Window.partitionBy(league, "name_key")) == 1
    return keyed.withColumn("own_name", F.when(alone & ~F.col("name_key").isin("", "none"), F.col("name_key"))).drop("name_key")


def combined_gold(gold: DataFrame, seasons: DataFrame, links: DataFrame) -> DataFrame:
    """One row per pair of partners, and one per row of either provider without a partner.

    ``gold`` has the api2 teams of :func:`current.current_gold`, ``seasons`` the api1 rows of
    :func:`current.complete_seasons`, of which each league's last season counts. Partners play
    in linked leagues and share a name that nobody else has there.
    """
    api2 = with_own_name(gold, "requested_league").join(links, F.col("requested_league") == F.col("api2_league_id"), "left")
    api2 = api2.select(
        F.col("requested_league").alias("api2_league_id"), F.col("api1_league_id").alias("linked_league"), "own_name",
        F.col("team_key").alias("api2_team_id"), "team_name", "team_country", "team_founded",
        F.col("overall_league_position").alias("api2_position"),
    )
    last = seasons.groupBy("league_id").agg(F.max("season").alias("season"))
    api1 = with_own_name(seasons.join(last, ["league_id", "season"]), "league_id").select(
        F.col("league_id").alias("api1_league_id"), F.col("team_id").alias("api1_team_id"), "season",
        F.col("own_name").alias("api1_own_name"), F.col("team_name").alias("api1_team_name"),
        F.col("rank").alias("api1_rank"), "points", "goals_diff",
    )
    partners = (F.col("linked_league") == F.col("api1_league_id")) & (F.col("own_name") == F.col("api1_own_name"))
    name = F.when(F.col("api2_league_id").isNull(), F.col("api1_team_name")).otherwise(F.col("team_name"))
    return api2.join(api1, partners, "full").select(
        "api2_league_id", "api1_league_id", "api2_team_id", "api1_team_id", name.alias("team_name"), "team_country",
        "team_founded", "api2_position", "season", "api1_rank", "points", "goals_diff",
    )


def publish_combined_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``combined_gold`` as a new version; if that fails, readers keep the last one."""
    jt.enable_duplicate_keys(spark)
    responses, lake = tables.responses(spark, tables_dir), Lake(spark, default_root(spark, tables_dir))
    seasons = landed(current.complete_seasons(responses)[0])
    gold = combined_gold(current.current_gold(responses), seasons, comparison.league_links(tables.league_catalog(spark, tables_dir)))
    lake.replace("combined_gold", gold)
    return lake.read("combined_gold", gold.schema)
