"""Jobs over the response log: fetch health, rejects, paging, league search, players.

Every job reads the log lazily; filters on feed, provider and run reach the
Parquet scan. Bodies are parsed map-side and only narrow rows are shuffled.
Replayed copies of a response (rows equal in ``response_id``) count once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday import schemas
from matchday.functions import json_text as jt
from matchday.functions import urls
from matchday.operators import attempts, flatten
from matchday.sinks import files
from matchday.sinks.lake import default_root, new_version
from matchday.sources import tables

log = logging.getLogger(__name__)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    jt.enable_duplicate_keys(spark)
    return tables.responses(spark, tables_dir)


def _failed(status: str = "status"):
    return F.col(status).isNull() | (F.col(status) != 200)


# -- attempts and fetch health --------------------------------------------------------


def latest_attempt_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retries and replays collapsed to one row per request with its final attempt."""
    finals = attempts.final_attempts(_responses(spark, tables_dir))
    return finals.select(
        "request_id",
        "run_id",
        "provider",
        "feed",
        F.col("response_id").alias("final_response_id"),
        F.col("status").alias("final_status"),
        "attempts",
        "first_fetched_at",
        F.col("fetched_at").alias("final_fetched_at"),
        F.coalesce(F.col("status") == 200, F.lit(False)).alias("succeeded"),
    )


def _empty_answer():
    """Status-200 body that is ``[]`` or an envelope whose ``response`` is ``[]``."""
    empty_array = (F.col("body_kind") == "array") & (F.size(jt.as_array(F.col("parsed"))) == 0)
    empty_envelope = (F.col("body_kind") == "object") & (
        F.size(F.try_variant_get("parsed", "$.response", "array<variant>")) == 0
    )
    return F.coalesce(empty_array | empty_envelope, F.lit(False))


def fetch_health_by_run_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, attempts, retries, failures, empty answers and time spent per run, provider and feed."""
    responses = _responses(spark, tables_dir)
    keys = ["run_id", "provider", "feed"]
    finals = attempts.final_attempts(responses, with_body_kind=True, extra={"empty": _empty_answer()})
    per_request = finals.groupBy(*keys).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.count_if(_failed()).alias("failed"),
        F.count_if((F.col("status") == 200) & F.col("empty")).alias("empty"),
    )
    per_attempt = attempts.distinct_attempts(responses.select(*keys, "response_id", "elapsed_ms")).groupBy(*keys).agg(
        F.count("*").alias("attempts"),
        F.sum("elapsed_ms").cast("bigint").alias("elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )
    out = per_request.join(per_attempt, keys)
    return out.select(*keys, "requests", "attempts", "retried", "failed", "empty", "elapsed_ms", "max_elapsed_ms")


def retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose final attempt still failed, with parameters and last error."""
    finals = attempts.final_attempts(_responses(spark, tables_dir), with_body_kind=True)
    bad = _failed() | ((F.col("status") == 200) & F.col("body_kind").isin("no_body", "invalid_json"))
    return finals.where(bad).select(
        "request_id",
        "run_id",
        "provider",
        "feed",
        "league_id",
        "season",
        "league_name",
        "country",
        "page",
        "attempts",
        F.col("status").alias("last_status"),
        F.col("error").alias("last_error"),
    )


def run_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled api2 catalog leagues per run with usable teams, standings, and both."""
    responses = _responses(spark, tables_dir).where(F.col("provider") == "api2")
    catalog = tables.league_catalog(spark, tables_dir)
    leagues = catalog.where((F.col("provider") == "api2") & F.col("enabled")).select("league_id").distinct()
    n_leagues = leagues.count()
    finals = attempts.usable(attempts.final_attempts(responses, with_body_kind=True), "array")
    per_league = (
        finals.join(leagues, "league_id", "left_semi")
        .groupBy("run_id", "league_id")
        .agg(
            F.max((F.col("feed") == "teams").cast("int")).alias("t"),
            F.max((F.col("feed") == "standings").cast("int")).alias("s"),
        )
    )
    per_run = per_league.groupBy("run_id").agg(
        F.sum("t").cast("bigint").alias("with_teams"),
        F.sum("s").cast("bigint").alias("with_standings"),
        F.count_if((F.col("t") == 1) & (F.col("s") == 1)).alias("with_both"),
    )
    runs = responses.select("run_id").distinct()
    out = runs.join(per_run, "run_id", "left")
    return out.select(
        "run_id",
        F.lit(n_leagues).cast("bigint").alias("catalog_leagues"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("with_teams", "with_standings", "with_both")],
    )


# -- rejects and archive ----------------------------------------------------------------


def rejects(responses: DataFrame) -> DataFrame:
    """Failed final responses and rejected elements as data, with a reason code.

    Body-level reasons, first match wins: ``no_answer``, ``http_error``,
    ``invalid_json``, then for api2 ``not_array``, for api1 ``not_object`` and
    ``api_errors``. Element-level: ``not_object_element`` for each non-object
    element of an accepted api2 array, with its 0-based position.
    """
    errors = jt.get_field(F.col("parsed"), "$.errors")
    has_errors = F.coalesce(
        (F.size(jt.as_array(errors)) > 0)
        | (F.size(F.try_variant_get(errors, "$", "map<string,variant>")) > 0),
        F.lit(False),
    )
    finals = attempts.final_attempts(responses, with_body_kind=True, extra={"has_errors": has_errors})
    kind = F.col("body_kind")
    reason = (
        F.when(F.col("status").isNull(), "no_answer")
        .when(F.col("status") != 200, "http_error")
        .when(kind.isin("invalid_json", "no_body"), "invalid_json")
        .when((F.col("provider") == "api2") & (kind != "array"), "not_array")
        .when((F.col("provider") == "api1") & (kind != "object"), "not_object")
        .when((F.col("provider") == "api1") & F.col("has_errors"), "api_errors")
    )
    cols = ["response_id", "request_id", "run_id", "feed"]
    body_rows = finals.select(
        *cols, reason.alias("reason"), F.lit(None).cast("int").alias("element_pos"), F.col("body_chars")
    ).where(F.col("reason").isNotNull())
    accepted = finals.where((F.col("provider") == "api2") & (F.col("status") == 200) & (kind == "array"))
    api2 = responses.where((F.col("provider") == "api2") & (F.col("status") == 200))
    elements = flatten.array_elements(api2.withColumn("body_chars", F.length("body")), keep=[*cols, "body_chars"])
    bad = elements.where(~jt.is_object(F.col("element")) | F.is_variant_null(F.col("element")))
    bad = attempts.only_final(bad.drop("element"), accepted)
    element_rows = flatten.drop_replays(bad, ["response_id", "pos"]).select(
        *cols, F.lit("not_object_element").alias("reason"), F.col("pos").alias("element_pos"), "body_chars"
    )
    return body_rows.unionByName(element_rows)


def response_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rejects to a Parquet folder per run and report counts per reason."""
    out = rejects(_responses(spark, tables_dir))
    path = f"{default_root(spark, tables_dir)}/rejects/{new_version()}"  # resolved rejects stay behind
    files.write_run_partitions(out, path)
    found = spark.read.schema(out.schema).parquet(path).select(*out.columns)
    log.info("rejects per reason: %s", {r.reason: r["count"] for r in found.groupBy("reason").count().collect()})
    return found


def response_archive_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the response log as received, partitioned by run, and replay it."""
    responses = tables.responses(spark, tables_dir)
    path = f"{default_root(spark, tables_dir)}/archive/responses"
    files.write_run_partitions(responses, path)
    return replay_archive(spark, path)


def replay_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive back as a response log: same columns, types and rows."""
    return spark.read.schema(schemas.RESPONSES).parquet(path).select(*schemas.RESPONSES.names)


# -- body profiling and envelopes --------------------------------------------------------


def _value_type(v):
    t = jt.variant_type(v)
    return (
        F.when(t == "STRING", "string")
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\(\d+,0\)$") & (
            F.regexp_extract(t, r"^DECIMAL\((\d+),", 1).cast("int") >= 19
        ), "integer")
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), "decimal")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
    )


def body_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of api2 array elements by JSON type, with their share of each feed's objects."""
    responses = _responses(spark, tables_dir).where(F.col("feed").isin("teams", "standings"))
    finals = attempts.answered(attempts.final_attempts(responses))
    elements = flatten.array_elements(responses.where(F.col("status") == 200), keep=["feed", "response_id"])
    objects = elements.where(jt.is_object(F.col("element"))).select(
        "feed", "response_id", "pos", F.try_variant_get("element", "$", "map<string,variant>").alias("m")
    )
    # One row per field, plus one marker row (NULL field) per object for the totals.
    marker = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value")))
    entries = objects.select(
        "feed", "response_id", "pos", F.explode(F.concat(F.map_entries("m"), marker)).alias("e")
    ).select(
        "feed", "response_id", "pos", F.col("e.key").alias("field"),
        F.when(F.col("e.key").isNotNull(), _value_type(F.col("e.value"))).alias("value_type"),
    )
    entries = flatten.drop_replays(attempts.only_final(entries, finals), ["response_id", "pos", "field"])
    totals = entries.where(F.col("field").isNull()).groupBy("feed").agg(F.count("*").alias("objects"))
    fields = entries.where(F.col("field").isNotNull())
    counts = fields.groupBy("feed", "field", "value_type").agg(F.count("*").alias("elements"))
    return counts.join(totals, "feed").select(
        "feed", "field", "value_type", "elements", (F.col("elements") / F.col("objects")).alias("share")
    )


def envelope_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error entries reported by api1 envelopes, per request."""
    responses = _responses(spark, tables_dir).where(F.col("provider") == "api1")
    finals = attempts.answered(attempts.final_attempts(responses))
    errors = responses.where(F.col("status") == 200).select(
        "run_id",
        "request_id",
        "feed",
        "response_id",
        F.try_variant_get(jt.parse_lenient(F.col("body")), "$.errors", "variant").alias("e"),
    )
    as_map = errors.select(
        "run_id", "request_id", "feed", "response_id",
        F.posexplode(F.try_variant_get("e", "$", "map<string,variant>")).alias("pos", "error_key", "v"),
    )
    as_list = errors.select(
        "run_id", "request_id", "feed", "response_id",
        F.posexplode(jt.as_array(F.col("e"))).alias("pos", "v"),
    ).withColumn("error_key", F.lit(None).cast("string"))
    cols = ["run_id", "request_id", "feed", "response_id", "pos", "error_key", "v"]
    rows = as_map.select(*cols).withColumn("shape", F.lit("object")).unionByName(
        as_list.select(*cols).withColumn("shape", F.lit("array"))
    )
    rows = attempts.only_final(rows.select(*cols[:-1], "shape", jt.json_text(F.col("v")).alias("error_text")), finals)
    rows = flatten.drop_replays(rows, ["response_id", "shape", "pos"])
    return rows.select("run_id", "request_id", "feed", "error_key", "error_text")


# -- paging --------------------------------------------------------------------------------


def season_pages(responses: DataFrame) -> DataFrame:
    """Usable final season-standings attempts with the page total they report.

    ``whole`` marks answers that have rows and report no errors.
    """
    rows = responses.where(F.col("feed") == "season_standings")
    parsed = F.col("parsed")
    filled = F.size(F.try_variant_get(parsed, "$.response", "array<variant>")) > 0
    extra = {
        "total": jt.integer_only(jt.get_field(parsed, "$.paging.total")),
        "whole": F.coalesce(filled, F.lit(False)) & jt.is_empty(jt.get_field(parsed, "$.errors")),
    }
    finals = attempts.final_attempts(rows, with_body_kind=True, extra=extra)
    return finals.where(
        (F.col("status") == 200) & (F.col("body_kind") == "object") & (F.col("total") >= 1)
    )


def paged_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One season-standings request per page, up to the page total the provider reported."""
    usable = season_pages(_responses(spark, tables_dir))
    groups = usable.groupBy("run_id", "league_id", "season").agg(F.max("total").alias("pages"))
    pages = groups.select(
        "run_id", "league_id", "season", F.explode(F.sequence(F.lit(1), F.col("pages").cast("int"))).alias("page")
    )
    return pages.withColumn("url", urls.standings_url(F.col("league_id"), F.col("season"), F.col("page")))


def missing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced season-standings pages that no usable response of the run delivered."""
    usable = season_pages(_responses(spark, tables_dir))
    keys = ["run_id", "league_id", "season"]
    groups = usable.groupBy(*keys).agg(F.max("total").alias("pages"))
    announced = groups.select(*keys, F.explode(F.sequence(F.lit(1), F.col("pages").cast("int"))).alias("page"))
    delivered = usable.select(*keys, "page").where(F.col("page").isNotNull()).distinct()
    return announced.join(delivered, [*keys, "page"], "left_anti")


# -- league search ---------------------------------------------------------------------------


def _league_search_items(responses: DataFrame) -> DataFrame:
    rows = responses.where(F.col("feed") == "league_search")
    finals = attempts.answered(attempts.final_attempts(rows))
    items = flatten.envelope_items(
        rows.where(F.col("status") == 200), keep=["run_id", "request_id", "response_id", "league_name", "country"]
    )
    return attempts.only_final(flatten.league_search_matches(items), finals)


def resolved_leagues(responses: DataFrame) -> DataFrame:
    """League ids from league-search answers matching name and country exactly."""
    matches = flatten.drop_replays(
        _league_search_items(responses).drop("item"), ["response_id", "item_pos"]
    )
    return matches.select(
        "run_id", "request_id", "league_name", "country", F.col("item_league_id").alias("league_id")
    )


def league_search_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve league ids from api1 league search answers (every match, no dedup)."""
    return resolved_leagues(_responses(spark, tables_dir))


def season_standings_requests(spark: SparkSession, tables_dir: str, season: int = 2022) -> DataFrame:
    """The dependent season-standings requests of resolved leagues, built without collecting."""
    resolved = resolved_leagues(_responses(spark, tables_dir)).where(F.col("league_id").isNotNull())
    pairs = resolved.select("run_id", "league_id").distinct()
    return pairs.select(
        "run_id",
        "league_id",
        F.lit(season).cast("bigint").alias("season"),
        urls.standings_url(F.col("league_id"), F.lit(season)).alias("url"),
    )


def season_backfill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season-standings requests for every season a resolved league lists."""
    items = _league_search_items(_responses(spark, tables_dir)).where(F.col("item_league_id").isNotNull())
    seasons = items.select(
        F.col("item_league_id").alias("league_id"),
        F.explode(F.try_variant_get("item", "$.seasons", "array<variant>")).alias("s"),
    )
    years = seasons.select(
        "league_id", jt.integer_only(jt.get_field(F.col("s"), "$.year")).alias("season")
    ).where(F.col("season").isNotNull()).distinct()
    return years.withColumn("url", urls.standings_url(F.col("league_id"), F.col("season")))


# -- wide teams and players ----------------------------------------------------------------


def _team_elements(responses: DataFrame):
    """Elements of status-200 teams bodies, and the usable final teams attempts."""
    rows = responses.where(F.col("feed") == "teams")
    finals = attempts.answered(attempts.final_attempts(rows))
    elements = flatten.array_elements(rows.where(F.col("status") == 200), keep=["run_id", "request_id", "response_id"])
    return elements, finals


def flatten_teams_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide team rows: badge, five venue fields and the players list as JSON text."""
    elements, finals = _team_elements(_responses(spark, tables_dir))
    rows = attempts.only_final(flatten.wide_team_rows(elements, keep=["run_id", "response_id", "pos"]), finals)
    rows = flatten.drop_replays(rows, ["response_id", "pos"])
    return rows.select("run_id", *schemas.WIDE_TEAMS.names)


def players(responses: DataFrame) -> DataFrame:
    """One row per player object of final teams responses, numbers typed."""
    elements, finals = _team_elements(responses)
    rows = flatten.player_rows(elements, keep=["run_id", "request_id", "response_id", "pos"])
    rows = flatten.drop_replays(attempts.only_final(rows, finals), ["response_id", "pos", "player_pos"])
    return rows.select(
        "run_id", "request_id", "team_id", "player_key", "player_name", "player_type",
        "player_country", "player_age", "player_goals",
    )


def team_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players of final teams responses, one row per player per fetch."""
    return players(_responses(spark, tables_dir))


def team_squad_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squad size, goalkeepers, oldest age and fetches per team id."""
    rows = players(_responses(spark, tables_dir))
    return rows.groupBy("team_id").agg(
        F.count_distinct("player_key").alias("players"),
        F.count_distinct(F.when(F.col("player_type") == "Goalkeepers", F.col("player_key"))).alias("goalkeepers"),
        F.max("player_age").alias("max_age"),
        F.count_distinct("request_id").alias("fetches"),
    )


# -- volumes and quantiles --------------------------------------------------------------------


def _distinct_rows(responses: DataFrame, cols: list[str]) -> DataFrame:
    """One row per response id over the given (narrow) columns."""
    return attempts.distinct_attempts(responses.select("response_id", *cols))


def response_latency_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of response time per provider and feed."""
    rows = _distinct_rows(_responses(spark, tables_dir).where(F.col("status").isNotNull()), ["provider", "feed", "elapsed_ms"])
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("provider", "feed").agg(F.count("*").alias("attempts"), q.alias("q"))
    return out.select(
        "provider", "feed", "attempts",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"),
    )


def body_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of body length per feed."""
    responses = _responses(spark, tables_dir).where(F.col("body").isNotNull())
    rows = _distinct_rows(responses.withColumn("chars", F.length("body")), ["feed", "chars"])
    q = F.percentile_approx("chars", [0.25, 0.5, 0.75, 0.99], accuracy)
    out = rows.groupBy("feed").agg(F.count("*").alias("bodies"), q.alias("q"), F.max("chars").alias("max_chars"))
    return out.select(
        "feed", "bodies", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("q25", "q50", "q75", "q99"))],
        F.col("max_chars").cast("int").alias("max_chars"),
    )


def heavy_leagues_by_bytes(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The leagues whose responses carry the most body text (a top-k report)."""
    responses = _responses(spark, tables_dir).where(F.col("league_id").isNotNull())
    rows = _distinct_rows(
        responses.withColumn("chars", F.coalesce(F.length("body"), F.lit(0))), ["provider", "league_id", "chars"]
    )
    per_league = rows.groupBy("provider", "league_id").agg(
        F.sum("chars").cast("bigint").alias("chars"), F.count("*").alias("attempts")
    )
    total = per_league.agg(F.sum("chars")).first()[0] or 0
    order = [F.col("chars").desc(), F.col("provider").asc(), F.col("league_id").asc()]
    heavy = per_league.orderBy(*order).limit(top)
    placed = heavy.withColumn("place", F.row_number().over(Window.orderBy(*order)))
    share = F.col("chars") / F.lit(total) if total else F.lit(None).cast("double")
    return placed.select("place", "provider", "league_id", "chars", "attempts", share.cast("double").alias("share"))


def utc_date(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")))


def daily_fetch_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily attempts, failures and body volume per provider."""
    responses = _responses(spark, tables_dir).withColumn("chars", F.coalesce(F.length("body"), F.lit(0)))
    rows = _distinct_rows(responses, ["provider", "status", "fetched_at", "chars"])
    return rows.groupBy(utc_date(F.col("fetched_at")).alias("day"), "provider").agg(
        F.count("*").alias("attempts"),
        F.count_if(_failed()).alias("failures"),
        F.sum("chars").cast("bigint").alias("chars"),
    )


# -- catalog ----------------------------------------------------------------------------------


def unknown_leagues_fetched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leagues that were fetched but have no enabled catalog row."""
    responses = _responses(spark, tables_dir).where(F.col("league_id").isNotNull())
    catalog = tables.league_catalog(spark, tables_dir)
    fetched = responses.groupBy("provider", "league_id").agg(
        F.count_distinct("response_id").alias("attempts"), F.count_distinct("run_id").alias("runs")
    )
    enabled = catalog.where(F.col("enabled")).select("provider", "league_id").distinct()
    unknown = fetched.join(enabled, ["provider", "league_id"], "left_anti")
    known = catalog.select("provider", "league_id").distinct().withColumn("in_catalog", F.lit(True))
    out = unknown.join(known, ["provider", "league_id"], "left")
    return out.select(
        "provider", "league_id", "attempts", "runs", F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog")
    )


def catalog_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated, conflicting, incomplete and badly spaced league catalog entries."""
    catalog = tables.league_catalog(spark, tables_dir)
    per_pair = catalog.groupBy("provider", "league_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in catalog.columns])).alias("variants"),
        F.count_if((F.col("provider") == "api1") & F.col("country_name").isNull()).alias("no_country"),
        F.count_if(F.col("season").isNull()).alias("no_season"),
        F.count_if(F.col("league_name").rlike(r"^\s|\s$")).alias("untrimmed"),
    )
    issues = F.array_compact(
        F.array(
            F.when(F.col("rows") > 1, F.lit("repeated")),
            F.when(F.col("variants") > 1, F.lit("conflicting")),
            F.when(F.col("no_country") > 0, F.lit("no_country")),
            F.when(F.col("no_season") > 0, F.lit("no_season")),
            F.when(F.col("untrimmed") > 0, F.lit("untrimmed_name")),
        )
    )
    return per_pair.select("provider", "league_id", F.explode(issues).alias("issue"), "rows")


def request_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request table of a run, built from the enabled catalog rows."""
    return urls.plan_requests(tables.league_catalog(spark, tables_dir))


def standings_points_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the match record of every final api2 standings row against its points.

    One row per object element of final status-200 array bodies of the standings
    feed, with played, won, drawn, lost, goals and points typed, and two flags:
    ``points_consistent`` (points = 3 x won + drawn) and ``played_consistent``
    (played = won + drawn + lost). A flag is NULL when a number is missing.
    """
    responses = _responses(spark, tables_dir).where(F.col("feed") == "standings")
    finals = attempts.answered(attempts.final_attempts(responses))
    elements = flatten.array_elements(responses.where(F.col("status") == 200), keep=["run_id", "response_id"])
    rows = attempts.only_final(flatten.standing_records(elements, keep=["run_id", "response_id", "pos"]), finals)
    rows = flatten.drop_replays(rows, ["response_id", "pos"])
    return rows.select(
        "run_id",
        *flatten.STANDING_FIELDS,
        *flatten.STANDING_RECORD_FIELDS,
        (F.col("points") == 3 * F.col("won") + F.col("drawn")).alias("points_consistent"),
        (F.col("played") == F.col("won") + F.col("drawn") + F.col("lost")).alias("played_consistent"),
    )
