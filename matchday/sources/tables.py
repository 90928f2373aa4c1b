"""Reading the warehouse tables that feed every job.

Tables live as Parquet under one folder, one ``<name>.parquet`` per table. Reads
are lazy, so Catalyst pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A full scan of one named table."""
    return spark.read.parquet(table_path(tables_dir, name))


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The response log, one row per HTTP attempt, bound to the declared schema."""
    return schemas.bind(read_table(spark, tables_dir, "feed_responses"), schemas.RESPONSES)


def api2_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api2_teams")


def api2_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api2_standings")


def api1_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api1_standings")


def league_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "league_catalog")


def team_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "team_master")
