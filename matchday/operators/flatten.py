"""Unnesting and flattening feed bodies into rows.

All functions take a DataFrame of response rows with a ``body`` column and keep
the other columns as they are. Parsing, unnesting and flattening run map-side in
one stage; the only shuffle any caller adds is the drop of replayed copies, and
that runs on the flattened (narrow) rows, never on bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions import json_text as jt

TEAM_FIELDS = ("team_key", "team_name", "team_country", "team_founded")
STANDING_FIELDS = ("league_id", "team_id", "overall_league_position")
VENUE_FIELDS = ("venue_name", "venue_address", "venue_city", "venue_capacity", "venue_surface")


def array_elements(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of a top-level JSON array body.

    Adds ``pos`` (0-based) and ``element`` (VARIANT). Bodies that are not JSON
    arrays give no rows; JSON null elements stay as variant nulls.
    """
    keep = keep if keep is not None else [c for c in responses.columns if c != "body"]
    items = jt.as_array(F.col("_parsed"))
    return jt.with_parsed(responses, "_parsed").select(*keep, F.posexplode(items).alias("pos", "element"))


def drop_replays(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows that replayed copies of one response produced twice.

    ``keys`` must identify a row within a response (``response_id`` plus
    positions). Runs on narrow, already-flattened rows.
    """
    return rows.dropDuplicates(keys)


def _object(element: Column, fields: tuple[str, ...]) -> Column:
    return jt.as_object(element, fields)


def team_rows(elements: DataFrame, keep: list[str] | None = None, real_nulls: bool = False) -> DataFrame:
    """Flatten team objects to the four text columns of the teams schema.

    ``team_key`` becomes ``team_id``; non-object elements are skipped. With ``real_nulls``,
    absent and null fields are NULL.
    """
    keep = keep if keep is not None else [c for c in elements.columns if c != "element"]
    obj = _object(F.col("element"), TEAM_FIELDS)
    objects = elements.select(*keep, obj.alias("o")).where(F.col("o").isNotNull())
    names = {"team_id": "team_key", "team_name": "team_name", "team_country": "team_country", "team_founded": "team_founded"}
    return jt.with_texts(objects, keep, {out: F.col(f"o.{key}") for out, key in names.items()}, real_nulls)


def standing_rows(elements: DataFrame, keep: list[str] | None = None, real_nulls: bool = False) -> DataFrame:
    """Flatten standing objects to the three text columns of the standings schema."""
    keep = keep if keep is not None else [c for c in elements.columns if c != "element"]
    obj = _object(F.col("element"), STANDING_FIELDS)
    objects = elements.select(*keep, obj.alias("o")).where(F.col("o").isNotNull())
    return jt.with_texts(objects, keep, {f: F.col(f"o.{f}") for f in STANDING_FIELDS}, real_nulls)


def season_entries(items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The objects in the inner lists of ``league.standings`` of envelope items, as variants.

    Adds ``group_pos``, ``entry_pos`` and ``entry``.
    """
    keep = keep if keep is not None else [c for c in items.columns if c != "item"]
    groups = items.select(
        *keep, F.posexplode(F.try_variant_get("item", "$.league.standings", "array<variant>")).alias("group_pos", "grp")
    )
    entries = groups.select(*keep, "group_pos", F.posexplode(jt.as_array(F.col("grp"))).alias("entry_pos", "entry"))
    return entries.where(jt.is_object(F.col("entry")))


def wide_team_rows(elements: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Team rows with badge, five venue fields and the players list as JSON text."""
    keep = keep if keep is not None else [c for c in elements.columns if c != "element"]
    obj = _object(F.col("element"), (*TEAM_FIELDS, "team_badge", "venue", "players"))
    venue = jt.as_object(F.col("o.venue"), VENUE_FIELDS)
    rows = elements.select(*keep, obj.alias("o")).where(F.col("o").isNotNull())
    rows = rows.select(*keep, "o", venue.alias("v"), F.coalesce(F.to_json(F.col("o.players")), F.lit("")).alias("players"))
    fields = {
        "team_id": F.col("o.team_key"),
        "team_name": F.col("o.team_name"),
        "team_country": F.col("o.team_country"),
        "team_founded": F.col("o.team_founded"),
        "team_badge": F.col("o.team_badge"),
        **{f: F.col(f"v.{f}") for f in VENUE_FIELDS},
    }
    texts = jt.with_texts(rows, [*keep, "players"], fields)
    return texts.select(*keep, *fields, "players")


PLAYER_FIELDS = (
    "player_key",
    "player_name",
    "player_type",
    "player_country",
    "player_age",
    "player_goals",
)


def player_rows(elements: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per player object in a team's ``players`` array, numbers typed.

    Adds ``team_id`` (text of ``team_key``) and ``player_pos`` (position in the list).
    """
    keep = keep if keep is not None else [c for c in elements.columns if c != "element"]
    obj = _object(F.col("element"), ("team_key", "players"))
    teams = elements.select(*keep, obj.alias("o")).where(F.col("o").isNotNull())
    teams = teams.select(*keep, F.col("o.team_key").alias("team_key"), F.col("o.players").alias("players"))
    teams = jt.with_texts(teams, [*keep, "players"], {"team_id": F.col("team_key")})
    teams = teams.select(*keep, "team_id", F.posexplode(jt.as_array(F.col("players"))).alias("player_pos", "p"))
    p = jt.as_object(F.col("p"), PLAYER_FIELDS)
    players = teams.select(*keep, "team_id", "player_pos", p.alias("p")).where(F.col("p").isNotNull())
    return players.select(
        *keep,
        "team_id",
        "player_pos",
        jt.integer_only(F.col("p.player_key")).alias("player_key"),
        jt.string_only(F.col("p.player_name")).alias("player_name"),
        jt.string_only(F.col("p.player_type")).alias("player_type"),
        jt.string_only(F.col("p.player_country")).alias("player_country"),
        jt.int_value(F.col("p.player_age"), "int").alias("player_age"),
        jt.int_value(F.col("p.player_goals"), "int").alias("player_goals"),
    )


def envelope_items(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per item of the ``response`` array of an envelope body.

    Adds ``item_pos`` and ``item`` (VARIANT). An absent or null ``response``
    gives no rows.
    """
    keep = keep if keep is not None else [c for c in responses.columns if c != "body"]
    items = F.try_variant_get(F.col("_parsed"), "$.response", "array<variant>")
    return jt.with_parsed(responses, "_parsed").select(*keep, F.posexplode(items).alias("item_pos", "item"))


def league_search_matches(items: DataFrame) -> DataFrame:
    """Items whose league name and country name equal the request's, exactly.

    Every match is kept (no dedup). ``item_league_id`` is ``league.id`` when it is
    an integer, else NULL. Items that are null or lack either part never match.
    """
    name = jt.string_only(jt.get_field(F.col("item"), "$.league.name"))
    country = jt.string_only(jt.get_field(F.col("item"), "$.country.name"))
    league_id = jt.integer_only(jt.get_field(F.col("item"), "$.league.id"))
    return items.where((name == F.col("league_name")) & (country == F.col("country"))).withColumn(
        "item_league_id", league_id
    )


# Match record of a season standings entry: output name -> path inside the entry.
SEASON_RECORD_PATHS = {
    "played": "$.all.played",
    "won": "$.all.win",
    "drawn": "$.all.draw",
    "lost": "$.all.lose",
    "goals_for": "$.all.goals.for",
    "goals_against": "$.all.goals.against",
}


def season_standing_rows(items: DataFrame, keep: list[str] | None = None, with_record: bool = False) -> DataFrame:
    """Typed season standings from envelope items (``league.standings[][]``).

    Adds ``group_pos`` and ``entry_pos`` and the typed columns ``rank, team_id,
    team_name, points, goals_diff, season, league_id``; with ``with_record`` also
    the match record (``played, won, drawn, lost, goals_for, goals_against``).
    """
    keep = keep if keep is not None else [c for c in items.columns if c != "item"]
    league = jt.as_object(jt.get_field(F.col("item"), "$.league"), ("id", "season", "standings"))
    with_league = items.select(*keep, league.alias("lg")).where(F.col("lg").isNotNull())
    groups = with_league.select(
        *keep,
        jt.int_value(F.col("lg.id")).alias("league_id"),
        jt.int_value(F.col("lg.season")).alias("season"),
        F.posexplode(jt.as_array(F.col("lg.standings"))).alias("group_pos", "grp"),
    )
    entries = groups.select(
        *keep,
        "league_id",
        "season",
        "group_pos",
        F.posexplode(jt.as_array(F.col("grp"))).alias("entry_pos", "entry"),
    )
    obj = jt.as_object(F.col("entry"), ("rank", "team", "points", "goalsDiff", "all"))
    entries = entries.select(*keep, "league_id", "season", "group_pos", "entry_pos", obj.alias("e"))
    entries = entries.where(F.col("e").isNotNull())
    record = []
    if with_record:
        record = [
            jt.int_value(jt.get_field(F.col("e.all"), path.replace("$.all", "$"))).alias(name)
            for name, path in SEASON_RECORD_PATHS.items()
        ]
    return entries.select(
        *keep,
        "group_pos",
        "entry_pos",
        jt.int_value(F.col("e.rank")).alias("rank"),
        jt.int_value(jt.get_field(F.col("e.team"), "$.id")).alias("team_id"),
        jt.string_only(jt.get_field(F.col("e.team"), "$.name")).alias("team_name"),
        jt.int_value(F.col("e.points")).alias("points"),
        jt.int_value(F.col("e.goalsDiff")).alias("goals_diff"),
        "season",
        "league_id",
        *record,
    )


# Record fields of a standings element as the provider names them ("payed" is the
# provider's own spelling of "played").
STANDING_RECORD_FIELDS = {
    "played": "overall_league_payed",
    "won": "overall_league_W",
    "drawn": "overall_league_D",
    "lost": "overall_league_L",
    "goals_for": "overall_league_GF",
    "goals_against": "overall_league_GA",
    "points": "overall_league_PTS",
}


def standing_records(elements: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Standing objects with their match record typed as integers.

    Ids and position keep the text rule; record counts take integers or digit
    strings, anything else is NULL.
    """
    keep = keep if keep is not None else [c for c in elements.columns if c != "element"]
    fields = (*STANDING_FIELDS, *STANDING_RECORD_FIELDS.values())
    objects = elements.select(*keep, _object(F.col("element"), fields).alias("o")).where(F.col("o").isNotNull())
    typed = objects.select(
        *keep, "o", *[jt.int_value(F.col(f"o.{src}")).alias(out) for out, src in STANDING_RECORD_FIELDS.items()]
    )
    texts = jt.with_texts(typed, [*keep, *STANDING_RECORD_FIELDS], {f: F.col(f"o.{f}") for f in STANDING_FIELDS})
    return texts.select(*keep, *STANDING_FIELDS, *STANDING_RECORD_FIELDS)
