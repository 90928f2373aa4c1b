"""Request URLs, percent-encoding and run stamps as column expressions.

The API key never becomes a column: it is added by the fetch step when a request
is sent, so request tables, responses and error texts never carry it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday import schemas

# Request paths of the four feeds, without the key.
TEAMS_PATH = "/?action=get_teams&league_id="
STANDINGS_PATH = "/?action=get_standings&league_id="
LEAGUE_SEARCH_PATH = "/leagues?name="
SEASON_STANDINGS_PATH = "/standings?league="


def percent_encode(text: Column) -> Column:
    """Percent-encode UTF-8 text, keeping ``A-Z a-z 0-9 - . _ ~ /`` as they are.

    Spark's ``url_encode`` follows HTML form rules (space as ``+``, ``*`` kept,
    ``~`` and ``/`` encoded); four replacements turn that into path encoding with
    a space as ``%20``. A literal ``+`` is already ``%2B`` at that point.
    """
    encoded = F.url_encode(text)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    return F.replace(encoded, F.lit("%2F"), F.lit("/"))


def standings_url(league_id: Column, season: Column, page: Column | None = None) -> Column:
    """``/standings?league=<id>&season=<season>[&page=<page>]``."""
    parts = [F.lit(SEASON_STANDINGS_PATH), league_id.cast("string"), F.lit("&season="), season.cast("string")]
    if page is not None:
        parts += [F.lit("&page="), page.cast("string")]
    return F.concat(*parts)


def run_stamp(ts: Column) -> Column:
    """Run stamp ``yyyyMMdd-HHmmss`` of a timestamp, in UTC."""
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")), "yyyyMMdd-HHmmss")


def plan_requests(catalog: DataFrame) -> DataFrame:
    """Requests of a run from the enabled catalog rows, each distinct request once.

    api2 leagues give a teams and a standings request; api1 leagues with a
    country give a league search by name and lower-cased country.
    """
    enabled = catalog.where(F.col("enabled"))
    api2 = enabled.where(F.col("provider") == "api2").select("provider", "league_id")
    api2 = api2.select(
        "provider",
        F.explode(
            F.array(
                F.struct(F.lit("teams").alias("feed"), F.concat(F.lit(TEAMS_PATH), F.col("league_id").cast("string")).alias("url")),
                F.struct(
                    F.lit("standings").alias("feed"),
                    F.concat(F.lit(STANDINGS_PATH), F.col("league_id").cast("string")).alias("url"),
                ),
            )
        ).alias("r"),
        "league_id",
    ).select(
        "provider",
        "r.feed",
        "league_id",
        F.lit(None).cast("string").alias("league_name"),
        F.lit(None).cast("string").alias("country"),
        "r.url",
    )
    api1 = enabled.where((F.col("provider") == "api1") & F.col("country_name").isNotNull()).select(
        "provider",
        F.lit("league_search").alias("feed"),
        F.lit(None).cast("bigint").alias("league_id"),
        "league_name",
        F.col("country_name").alias("country"),
        F.concat(
            F.lit(LEAGUE_SEARCH_PATH),
            percent_encode(F.col("league_name")),
            F.lit("&country="),
            percent_encode(F.lower(F.col("country_name"))),
        ).alias("url"),
    )
    return schemas.bind(api2.unionByName(api1).distinct(), schemas.REQUESTS)


def request_url(feed: Column, league_id: Column, season: Column, league_name: Column, country: Column, page: Column) -> Column:
    """The path of a request, rebuilt from its feed and parameter columns."""
    with_page = F.concat(
        F.lit(SEASON_STANDINGS_PATH), league_id.cast("string"), F.lit("&season="), season.cast("string"),
        F.when(page.isNotNull(), F.concat(F.lit("&page="), page.cast("string"))).otherwise(F.lit("")),
    )
    return (
        F.when(feed == "teams", F.concat(F.lit(TEAMS_PATH), league_id.cast("string")))
        .when(feed == "standings", F.concat(F.lit(STANDINGS_PATH), league_id.cast("string")))
        .when(
            feed == "league_search",
            F.concat(F.lit(LEAGUE_SEARCH_PATH), percent_encode(league_name), F.lit("&country="), percent_encode(F.lower(country))),
        )
        .when(feed == "season_standings", with_page)
    )
