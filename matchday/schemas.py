"""Declared schemas of every entity, and binding rows to them.

One ``StructType`` per entity is used for every sink (snapshot, table, export),
so the snapshot of an entity can never silently carry another entity's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


TEAMS = _strings("team_id", "team_name", "team_country", "team_founded")

STANDINGS = _strings("league_id", "team_id", "overall_league_position")

WIDE_TEAMS = _strings(
    "team_id",
    "team_name",
    "team_country",
    "team_founded",
    "team_badge",
    "venue_name",
    "venue_address",
    "venue_city",
    "venue_capacity",
    "venue_surface",
    "players",
)

SEASON_STANDINGS = T.StructType(
    [
        T.StructField("rank", T.LongType(), True),
        T.StructField("team_id", T.LongType(), True),
        T.StructField("team_name", T.StringType(), True),
        T.StructField("points", T.LongType(), True),
        T.StructField("goals_diff", T.LongType(), True),
        T.StructField("season", T.LongType(), True),
        T.StructField("league_id", T.LongType(), True),
    ]
)

GOLD = _strings(
    "team_key",
    "team_name",
    "team_country",
    "team_founded",
    "league_id",
    "team_id",
    "overall_league_position",
)

TEAM_MASTER = T.StructType(
    [
        T.StructField("team_id", T.StringType(), True),
        T.StructField("team_name", T.StringType(), True),
        T.StructField("team_country", T.StringType(), True),
        T.StructField("team_founded", T.StringType(), True),
        T.StructField("source_run", T.StringType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("request_id", T.LongType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("provider", T.StringType(), True),
        T.StructField("feed", T.StringType(), True),
        T.StructField("league_id", T.LongType(), True),
        T.StructField("season", T.LongType(), True),
        T.StructField("league_name", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("elapsed_ms", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)

RAW_TEAMS = T.StructType(
    [
        *TEAMS.fields,
        T.StructField("run_id", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("provider", T.StringType(), True),
        T.StructField("feed", T.StringType(), True),
        T.StructField("league_id", T.LongType(), True),
        T.StructField("league_name", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
    ]
)


def with_run(schema: T.StructType, first: bool = True) -> T.StructType:
    """The schema with a leading (or trailing) ``run_id`` string column."""
    run = T.StructField("run_id", T.StringType(), True)
    fields = [run, *schema.fields] if first else [*schema.fields, run]
    return T.StructType(fields)


def bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select exactly the schema's columns, by name and in order, cast to its types.

    A missing column is an error rather than a silent NULL column, so rows of one
    entity cannot be written under another entity's schema.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows lack columns {missing} of the declared schema")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
