"""Reports and models over the loaded raw tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame. All
of them are declarative DataFrame plans: filters and column pruning reach the
Parquet scan, aggregations combine partially before their shuffle, and
"latest row per key" picks use ``max_by`` over an ordering struct instead of
sorting every row of a key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday import schemas
from matchday.functions import names
from matchday.operators import graph, models
from matchday.sinks.lake import Lake, default_root
from matchday.sources import tables

DIGITS = r"^[0-9]+\z"


# -- gold and silver ----------------------------------------------------------------


def gold_team_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded team row with the standings of the same run, on exact id text."""
    teams = tables.api2_teams(spark, tables_dir)
    standings = tables.api2_standings(spark, tables_dir)
    return models.gold(teams, standings, keys=("run_id",))


def _publish(spark: SparkSession, tables_dir: str, table: str, df: DataFrame) -> DataFrame:
    lake = Lake(spark, default_root(spark, tables_dir))
    version = lake.write_version(table, df)
    lake.publish({table: version})
    return spark.read.schema(df.schema).parquet(lake.version_path(table, version))


def silver_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the silver teams table with an exact copy of the raw teams, run by run."""
    raw = tables.api2_teams(spark, tables_dir)
    return _publish(spark, tables_dir, "silver_teams", models.silver_teams(raw, ("run_id",)))


def silver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the silver standings table with an exact copy of the raw standings."""
    raw = tables.api2_standings(spark, tables_dir)
    return _publish(spark, tables_dir, "silver_standings", models.silver_standings(raw, ("run_id",)))


def _team_names(teams: DataFrame) -> DataFrame:
    """Smallest team name per (run, exact team id)."""
    return teams.groupBy("run_id", "team_id").agg(F.min("team_name").alias("team_name"))


def league_table_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loaded league table in numeric position order with team names.

    Positions are text; ``'10'`` sorting before ``'2'`` is fixed by reading digit
    text as an integer. Rows whose position is not digits are left out.
    """
    standings = tables.api2_standings(spark, tables_dir)
    rows = standings.where(F.col("overall_league_position").rlike(DIGITS)).select(
        "run_id",
        "league_id",
        "team_id",
        F.col("overall_league_position").try_cast("int").alias("position"),
    )
    w = Window.partitionBy("run_id", "league_id").orderBy("position", "team_id")
    ranked = rows.withColumn("place", F.row_number().over(w))
    named = ranked.join(_team_names(tables.api2_teams(spark, tables_dir)), ["run_id", "team_id"], "left")
    return named.select("run_id", "league_id", "place", "position", "team_id", "team_name")


def current_league_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest loaded table of every league with team names."""
    standings = tables.api2_standings(spark, tables_dir)
    latest = standings.groupBy("league_id").agg(F.max("run_id").alias("run_id"))
    rows = standings.join(latest, ["league_id", "run_id"], "left_semi")
    named = rows.join(_team_names(tables.api2_teams(spark, tables_dir)), ["run_id", "team_id"], "left")
    return named.select("league_id", "run_id", "team_id", "overall_league_position", "team_name")


# -- season standings (api1) ---------------------------------------------------------


def merged_season_standings(api1: DataFrame) -> DataFrame:
    """One row per (league, season, team): the latest load wins.

    Ties: greatest run_id, smallest rank (nulls last), then greatest points,
    goals_diff and team_name (nulls last). Order-independent, so merging the same
    loads again or in another order gives the same table.
    """
    rows = api1.where(F.col("team_id").isNotNull()).select(
        "league_id", "season", "team_id", "rank", "team_name", "points", "goals_diff", "run_id", "loaded_at"
    )
    order = [
        F.col("loaded_at"),
        F.col("run_id"),
        F.negative(F.col("rank")),
        F.col("points"),
        F.col("goals_diff"),
        F.col("team_name"),
    ]
    return models.latest_per_key(rows, ["league_id", "season", "team_id"], order)


def merge_season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every season standings load into the current table and publish it as a new version."""
    merged = merged_season_standings(tables.api1_standings(spark, tables_dir))
    lake = Lake(spark, default_root(spark, tables_dir))
    lake.replace("season_standings_current", merged)
    return lake.read("season_standings_current")


def season_top_teams(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """Top teams by points of every league and season (a top-k report)."""
    merged = merged_season_standings(tables.api1_standings(spark, tables_dir)).where(F.col("points").isNotNull())
    w = Window.partitionBy("league_id", "season").orderBy(
        F.col("points").desc(), F.col("goals_diff").desc_nulls_last(), F.col("team_id").asc()
    )
    ranked = merged.withColumn("place", F.row_number().over(w)).where(F.col("place") <= top)
    return ranked.select("league_id", "season", "place", "team_id", "team_name", "points", "goals_diff")


def season_points_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team's points against its previous available season in the same league."""
    merged = merged_season_standings(tables.api1_standings(spark, tables_dir)).where(F.col("points").isNotNull())
    w = Window.partitionBy("league_id", "team_id").orderBy("season")
    rows = merged.select(
        "league_id",
        "team_id",
        "season",
        "points",
        F.lag("season").over(w).alias("prev_season"),
        F.lag("points").over(w).alias("prev_points"),
    ).where(F.col("prev_season").isNotNull())
    return rows.withColumn("delta", F.col("points") - F.col("prev_points"))


def league_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams, points total, mean goal difference and leader of every league season."""
    merged = merged_season_standings(tables.api1_standings(spark, tables_dir))
    leader_order = F.when(
        F.col("points").isNotNull(),
        F.struct(F.col("points"), F.col("goals_diff"), F.negative(F.col("team_id"))),
    )
    return merged.groupBy("league_id", "season").agg(
        F.count("*").alias("teams"),
        F.sum("points").alias("total_points"),
        F.avg("goals_diff").cast("double").alias("avg_goals_diff"),
        F.max_by("team_id", leader_order).alias("leader_team_id"),
    )


def provider_rank_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded rows whose provider rank differs from the rank their points and goal difference give.

    The computed rank is SQL ``RANK()`` over distinct rows of a (run, league,
    season) table, by points then goal difference, both descending, nulls last.
    """
    rows = tables.api1_standings(spark, tables_dir).distinct()
    w = Window.partitionBy("run_id", "league_id", "season").orderBy(
        F.col("points").desc_nulls_last(), F.col("goals_diff").desc_nulls_last()
    )
    ranked = rows.withColumn("computed_rank", F.rank().over(w).cast("bigint"))
    bad = ranked.where(F.col("rank").isNull() | (F.col("rank") != F.col("computed_rank")))
    return bad.select("run_id", "league_id", "season", "team_id", "rank", "computed_rank", "points", "goals_diff")


def points_rollup_country_league(spark: SparkSession, tables_dir: str, season: int = 2025) -> DataFrame:
    """Current points of a season rolled up by country and league, with subtotals and a total."""
    merged = merged_season_standings(tables.api1_standings(spark, tables_dir)).where(F.col("season") == season)
    catalog = tables.league_catalog(spark, tables_dir).where(F.col("provider") == "api1")
    countries = catalog.groupBy("league_id").agg(F.min("country_name").alias("country"))
    rows = merged.join(countries, "league_id", "left")
    rolled = rows.rollup("country", "league_id").agg(
        F.count("*").alias("teams"),
        F.sum("points").alias("points"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "league").when(F.col("gid") == 1, "country").otherwise("total")
    return rolled.select(level.alias("level"), "country", "league_id", "teams", "points")


# -- load history -----------------------------------------------------------------


def _digit_positions(standings: DataFrame) -> DataFrame:
    return standings.where(F.col("overall_league_position").rlike(DIGITS)).select(
        "league_id", "team_id", "run_id", F.col("overall_league_position").try_cast("int").alias("position")
    )


def _league_runs(runs: DataFrame) -> DataFrame:
    """Distinct (league_id, run_id) with the league's previous run."""
    w = Window.partitionBy("league_id").orderBy("run_id")
    return runs.select("league_id", "run_id").distinct().withColumn("prev_run_id", F.lag("run_id").over(w))


def position_changes_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each team's position moved between consecutive loaded runs of its league."""
    pos = _digit_positions(tables.api2_standings(spark, tables_dir))
    best = pos.groupBy("league_id", "team_id", "run_id").agg(F.min("position").alias("position"))
    runs = _league_runs(best).where(F.col("prev_run_id").isNotNull())
    cur = best.join(runs, ["league_id", "run_id"])
    prev = best.select(
        "league_id", "team_id", F.col("run_id").alias("prev_run_id"), F.col("position").alias("prev_position")
    )
    out = cur.join(prev, ["league_id", "team_id", "prev_run_id"])
    return out.select(
        "league_id",
        "team_id",
        "run_id",
        "prev_run_id",
        "position",
        "prev_position",
        (F.col("prev_position") - F.col("position")).alias("change"),
    )


def standings_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows added and removed between consecutive loaded runs of each league."""
    pairs = tables.api2_standings(spark, tables_dir).select(
        "league_id", "run_id", "team_id", "overall_league_position"
    ).distinct()
    runs = _league_runs(pairs).where(F.col("prev_run_id").isNotNull())
    keys = ["league_id", "run_id", "team_id", "overall_league_position"]
    now = pairs.join(runs, ["league_id", "run_id"])
    before = pairs.withColumnRenamed("run_id", "prev_run_id").join(runs, ["league_id", "prev_run_id"])
    added = now.join(pairs.withColumnRenamed("run_id", "prev_run_id"), ["league_id", "prev_run_id", "team_id", "overall_league_position"], "left_anti")
    removed = before.join(pairs, keys, "left_anti")
    cols = ["league_id", "run_id", "prev_run_id", "change", "team_id", "overall_league_position"]
    return added.withColumn("change", F.lit("added")).select(*cols).unionByName(
        removed.withColumn("change", F.lit("removed")).select(*cols)
    )


def team_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned name history: one interval per unbroken stretch of loads with one name.

    Loads of a team are ordered by time, then name; a version is a maximal run of
    consecutive loads with the same name. Range partitioning spreads a team with many
    loads over many tasks.
    """
    loads = tables.api2_teams(spark, tables_dir).select("team_id", "loaded_at", "team_name").distinct()
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    partitions = int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism
    runs = models.runs_of_equal_values(loads, "team_id", ["loaded_at", "team_name"], "team_name", partitions)
    return runs.select(
        "team_id",
        "team_name",
        F.col("start_loaded_at").alias("valid_from"),
        F.col("next_start_loaded_at").alias("valid_to"),
        F.col("size").alias("loads"),
    )


def standings_as_of(spark: SparkSession, tables_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Each team's league position as it stood at ``as_of`` (default 2026-01-01 00:00 UTC)."""
    as_of = as_of or _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)
    rows = tables.api2_standings(spark, tables_dir).where(F.col("loaded_at") <= F.lit(as_of))
    latest = models.newest_per_key(
        rows, ["league_id", "team_id"], ["loaded_at", "run_id"], "overall_league_position"
    )
    return latest.select("league_id", "team_id", "overall_league_position", "run_id", "loaded_at")


def team_load_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last load, runs and rows of every team id."""
    return tables.api2_teams(spark, tables_dir).groupBy("team_id").agg(
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.count_distinct("run_id").alias("runs"),
        F.count("*").alias("rows"),
        F.max("run_id").alias("last_run"),
    )


def country_team_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct team ids and rows per country text."""
    return tables.api2_teams(spark, tables_dir).groupBy("team_country").agg(
        F.count_distinct("team_id").alias("teams"), F.count("*").alias("rows")
    )


def approx_distinct_teams_by_country(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct team ids per country; row counts exact."""
    return tables.api2_teams(spark, tables_dir).groupBy("team_country").agg(
        F.approx_count_distinct("team_id", rsd).cast("bigint").alias("teams_estimate"),
        F.count("*").alias("rows"),
    )


# -- provider union ----------------------------------------------------------------


def union_provider_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams of both providers in one silver schema, duplicates kept."""
    union = models.union_teams(tables.api2_teams(spark, tables_dir), tables.api1_standings(spark, tables_dir))
    return union.drop("loaded_at")


def union_provider_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standings of both providers in one silver schema, duplicates kept."""
    return models.union_standings(tables.api2_standings(spark, tables_dir), tables.api1_standings(spark, tables_dir))


def gold_by_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold over the provider union, joining on provider, run and exact team id."""
    teams = models.union_teams(tables.api2_teams(spark, tables_dir), tables.api1_standings(spark, tables_dir))
    standings = models.union_standings(tables.api2_standings(spark, tables_dir), tables.api1_standings(spark, tables_dir))
    joined = models.gold(teams.drop("loaded_at"), standings, keys=("provider", "run_id"), carry=("season",))
    return joined.select("provider", "run_id", *schemas.GOLD.names, "season")


def consolidate_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per team id, each attribute from the first non-null value by provider priority and recency."""
    union = models.union_teams(tables.api2_teams(spark, tables_dir), tables.api1_standings(spark, tables_dir))
    return models.consolidate(
        union, "team_id", ["team_name", "team_country", "team_founded"], {"api2": 0, "api1": 1}
    )


def staged_team_versions(api2_teams: DataFrame) -> DataFrame:
    """The latest loaded version of every team id, shaped like the published teams table."""
    order = [F.col(c) for c in ("loaded_at", "run_id", "team_name", "team_country", "team_founded")]
    latest = models.latest_per_key(
        api2_teams.select("team_id", "team_name", "team_country", "team_founded", "run_id", "loaded_at"),
        ["team_id"],
        order,
    )
    return latest.select(
        "team_id",
        "team_name",
        "team_country",
        "team_founded",
        F.col("run_id").alias("source_run"),
        F.col("loaded_at").alias("updated_at"),
    )


def merge_teams_into_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the latest version of every loaded team into the published teams table."""
    lake = Lake(spark, default_root(spark, tables_dir))
    target = schemas.bind(tables.team_master(spark, tables_dir), schemas.TEAM_MASTER)
    staged = staged_team_versions(tables.api2_teams(spark, tables_dir))
    merged = models.merge_by_key(target, staged, ["team_id"])
    lake.replace("team_master", merged)
    return lake.read("team_master", schemas.TEAM_MASTER)


# -- data quality -------------------------------------------------------------------


def teams_without_standing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team rows that find no standing in the same run (gold keeps them with NULLs)."""
    teams = tables.api2_teams(spark, tables_dir)
    standings = tables.api2_standings(spark, tables_dir).select("run_id", "team_id")
    lonely = teams.join(standings, ["run_id", "team_id"], "left_anti")
    return lonely.groupBy("run_id", "team_id", "team_name").agg(F.count("*").alias("rows"))


def orphan_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standings rows that gold drops because no team row of the run has their id."""
    standings = tables.api2_standings(spark, tables_dir)
    teams = tables.api2_teams(spark, tables_dir).select("run_id", "team_id")
    orphans = standings.join(teams, ["run_id", "team_id"], "left_anti")
    return orphans.groupBy("run_id", "league_id", "team_id", "overall_league_position").agg(
        F.count("*").alias("rows")
    )


def conflicting_team_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team ids whose rows disagree on name, country or founding year."""
    teams = tables.api2_teams(spark, tables_dir)
    out = teams.groupBy("team_id").agg(
        F.count_distinct(F.struct("team_name", "team_country", "team_founded")).alias("versions"),
        F.array_sort(F.collect_set("team_name")).alias("names"),
        F.count("*").alias("rows"),
    )
    return out.where(F.col("versions") > 1)


def standings_position_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each loaded league table holds the positions 1..n once each."""
    standings = tables.api2_standings(spark, tables_dir)
    good = F.col("overall_league_position").rlike(DIGITS)
    tables_n = standings.groupBy("run_id", "league_id").agg(
        F.count("*").alias("rows"), F.count_if(~good).alias("bad_positions")
    )
    values = (
        standings.where(good)
        .select("run_id", "league_id", F.col("overall_league_position").try_cast("bigint").alias("p"))
        .groupBy("run_id", "league_id", "p")
        .agg(F.count("*").alias("holders"))
    )
    per_table = values.join(tables_n.select("run_id", "league_id", "rows"), ["run_id", "league_id"]).groupBy(
        "run_id", "league_id"
    ).agg(
        F.count_if(F.col("holders") > 1).alias("duplicate_positions"),
        F.count_if((F.col("p") >= 1) & (F.col("p") <= F.col("rows"))).alias("covered"),
    )
    out = tables_n.join(per_table, ["run_id", "league_id"], "left").select(
        "run_id",
        "league_id",
        "rows",
        "bad_positions",
        F.coalesce(F.col("duplicate_positions"), F.lit(0)).alias("duplicate_positions"),
        (F.col("rows") - F.coalesce(F.col("covered"), F.lit(0))).alias("missing_positions"),
    )
    valid = (F.col("bad_positions") == 0) & (F.col("duplicate_positions") == 0) & (F.col("missing_positions") == 0)
    return out.withColumn("valid", valid)


def team_founded_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Founding-year text typed as an integer where it is one (``1888`` or ``1888.0``)."""
    pairs = tables.api2_teams(spark, tables_dir).groupBy("team_id", "team_founded").agg(F.count("*").alias("rows"))
    year = F.when(F.col("team_founded").rlike(r"^[0-9]{4}(\.0)?\z"), F.substring("team_founded", 1, 4).cast("int"))
    return pairs.select("team_id", "team_founded", year.alias("founded_year"), "rows")


def raw_duplicate_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicate rows in each loaded raw table."""
    parts = []
    for name in ("api2_teams", "api2_standings", "api1_standings"):
        t = tables.read_table(spark, tables_dir, name)
        # groupBy over every column treats NULLs as equal, like DISTINCT.
        copies = t.groupBy(*t.columns).agg(F.count("*").alias("n"))
        parts.append(
            copies.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count("*").alias("distinct_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def team_rules() -> list[tuple[str, object]]:
    """Validation rules of raw team rows, in order: (reason, failing condition)."""
    return [
        ("bad_id", ~F.col("team_id").rlike(r"^[1-9][0-9]*\z")),
        ("no_name", F.trim(F.col("team_name")).isin("", "None")),
        ("bad_founded", ~F.col("team_founded").rlike(r"^[0-9]{4}\z")),
    ]


def validated_teams(teams: DataFrame) -> DataFrame:
    """Raw team rows with ``reason``: the first failed rule, NULL when clean."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(team_rules()):
        reason = F.when(F.coalesce(failed, F.lit(True)), F.lit(name)).otherwise(reason)
    return teams.withColumn("reason", reason)


def validate_silver_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split raw team rows into clean silver rows and a quarantine with reasons."""
    checked = validated_teams(tables.api2_teams(spark, tables_dir))
    lake = Lake(spark, default_root(spark, tables_dir))
    path = lake.write_version("teams_checked", checked)
    checked = spark.read.parquet(lake.version_path("teams_checked", path))
    clean = lake.write_version("silver_teams_validated", checked.where(F.col("reason").isNull()).drop("reason"))
    quarantine = lake.write_version("teams_quarantine", checked.where(F.col("reason").isNotNull()))
    lake.publish({"silver_teams_validated": clean, "teams_quarantine": quarantine})
    return checked.select("run_id", "team_id", "team_name", "reason")


# -- cross-provider identity -----------------------------------------------------------


def provider_names(api2_teams: DataFrame, api1_standings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct api2 and api1 team ids with each of their normalised names (see :func:`names.name_key`)."""
    a2 = api2_teams.where(F.col("team_name").isNotNull()).select("team_id", "team_name").distinct()
    a1 = api1_standings.where(F.col("team_name").isNotNull() & F.col("team_id").isNotNull()).select(
        "team_id", "team_name"
    ).distinct()
    a2 = a2.select(F.col("team_id").alias("api2_team_id"), names.name_key(F.col("team_name")).alias("name_key"))
    a1 = a1.select(F.col("team_id").alias("api1_team_id"), names.name_key(F.col("team_name")).alias("name_key"))
    keep = ~F.col("name_key").isin("", "none")
    return a2.where(keep).distinct(), a1.where(keep).distinct()


def name_pairs(api2_teams: DataFrame, api1_standings: DataFrame) -> DataFrame:
    """api2 and api1 team ids sharing a normalised name."""
    a2, a1 = provider_names(api2_teams, api1_standings)
    return a2.join(a1, "name_key").select("api2_team_id", "api1_team_id", "name_key")


def cross_provider_team_exact_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of api2 and api1 team ids whose names agree after normalisation."""
    return name_pairs(tables.api2_teams(spark, tables_dir), tables.api1_standings(spark, tables_dir))


def team_alias_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of team ids linked through shared normalised names."""
    a2, a1 = provider_names(tables.api2_teams(spark, tables_dir), tables.api1_standings(spark, tables_dir))
    # each id is linked to its names that both providers use, so links grow with the ids
    links = a2.join(a1, "name_key", "left_semi").select(F.concat(F.lit("api2:"), "api2_team_id").alias("src"), "name_key")
    links = links.unionByName(
        a1.join(a2, "name_key", "left_semi").select(F.concat(F.lit("api1:"), F.col("api1_team_id").cast("string")).alias("src"), "name_key")
    )
    edges = links.select("src", F.concat(F.lit("name:"), "name_key").alias("dst"))
    components = graph.connected_components(spark, edges).where(~F.col("node").startswith("name:"))
    sizes = components.groupBy("cluster").agg(F.count("*").alias("size"))
    return components.join(sizes, "cluster").select("node", "cluster", "size")


def team_links(api2_teams: DataFrame, api1_standings: DataFrame, api2_standings: DataFrame) -> DataFrame:
    """One-to-one links between api2 and api1 team ids, learned from confirmed name pairs.

    Evidence for a pair is the set of normalised names both ids were loaded
    with (a renamed club keeps its link through its other names). The league
    correspondence is learned from those pairs: each api2 league maps to the
    api1 league most of its confirmed pairs point to. A pair is linked when each
    id is the other's best candidate, preferring pairs in corresponding leagues,
    then more shared names, then more supporting rows. Candidates only ever meet
    through a shared name, so no league or group is compared pair by pair.
    """
    keep = ~F.col("name_key").isin("", "none")
    a2 = (
        api2_teams.where(F.col("team_name").isNotNull())
        .groupBy("team_id", "team_name").agg(F.count("*").alias("n"))
        .select(F.col("team_id").alias("api2_team_id"), names.name_key(F.col("team_name")).alias("name_key"), "n")
        .where(keep).groupBy("api2_team_id", "name_key").agg(F.sum("n").alias("rows2"))
    )
    a1 = (
        api1_standings.where(F.col("team_name").isNotNull() & F.col("team_id").isNotNull())
        .groupBy("team_id", "team_name").agg(F.count("*").alias("n"))
        .select(F.col("team_id").alias("api1_team_id"), names.name_key(F.col("team_name")).alias("name_key"), "n")
        .where(keep).groupBy("api1_team_id", "name_key").agg(F.sum("n").alias("rows1"))
    )
    pairs = a2.join(a1, "name_key").groupBy("api2_team_id", "api1_team_id").agg(
        F.count("*").alias("shared_names"), F.sum(F.least("rows2", "rows1")).alias("evidence_rows")
    )
    league2 = api2_standings.groupBy(F.col("team_id").alias("api2_team_id")).agg(
        F.max_by("league_id", F.col("loaded_at")).alias("api2_league")
    )
    league1 = api1_standings.where(F.col("team_id").isNotNull()).groupBy(F.col("team_id").alias("api1_team_id")).agg(
        F.max_by("league_id", F.col("loaded_at")).alias("api1_league")
    )
    placed = pairs.join(league2, "api2_team_id", "left").join(league1, "api1_team_id", "left")
    votes = placed.where(F.col("api2_league").isNotNull() & F.col("api1_league").isNotNull()).groupBy(
        "api2_league", "api1_league"
    ).agg(F.count("*").alias("votes"))
    league_map = votes.groupBy("api2_league").agg(
        F.max_by("api1_league", F.struct(F.col("votes"), F.negative(F.col("api1_league")))).alias("mapped_league")
    )
    scored = placed.join(league_map, "api2_league", "left").withColumn(
        "league_consistent", F.coalesce(F.col("mapped_league") == F.col("api1_league"), F.lit(False))
    )
    rank = F.struct(
        F.col("league_consistent").cast("int"), F.col("shared_names"), F.col("evidence_rows"),
    )
    best1 = scored.groupBy("api2_team_id").agg(
        F.max_by("api1_team_id", F.struct(rank, F.negative(F.col("api1_team_id")))).alias("best_api1")
    )
    worst_first = F.struct(
        F.negative(F.col("league_consistent").cast("int")), F.negative(F.col("shared_names")),
        F.negative(F.col("evidence_rows")), F.col("api2_team_id"),
    )
    best2 = scored.groupBy("api1_team_id").agg(F.min_by("api2_team_id", worst_first).alias("best_api2"))
    mutual = (
        scored.join(best1, "api2_team_id")
        .join(best2, "api1_team_id")
        .where((F.col("best_api1") == F.col("api1_team_id")) & (F.col("best_api2") == F.col("api2_team_id")))
    )
    total = F.col("shared_names") + F.col("league_consistent").cast("int")
    return mutual.select(
        "api2_team_id",
        "api1_team_id",
        "shared_names",
        "evidence_rows",
        "league_consistent",
        (total / (total + 1)).cast("double").alias("confidence"),
    )


def cross_provider_team_linking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link the same club across providers despite different ids and name variants."""
    return team_links(
        tables.api2_teams(spark, tables_dir),
        tables.api1_standings(spark, tables_dir),
        tables.api2_standings(spark, tables_dir),
    )
