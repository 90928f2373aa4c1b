"""The published teams table, kept in buckets of team ids so that a merge rewrites few of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday import schemas
from matchday.operators import models
from matchday.plans.warehouse import staged_team_versions
from matchday.session import landed
from matchday.sinks.lake import Lake, default_root
from matchday.sinks.parts import PartedTables
from matchday.sources import tables

VALUES = ("team_name", "team_country", "team_founded")
_BUCKET = T.StructField("bucket", T.LongType(), True)


def bucket(buckets: int) -> Column:
    """The bucket of a team id; it depends on the id and the number of buckets only."""
    return F.pmod(F.xxhash64("team_id"), F.lit(buckets))


class TeamsByKey:
    """One row per team id, in ``buckets`` parts. Choose buckets of some 100 MB.

    The number of buckets belongs to the stored table: use the same for every merge.
    """

    def __init__(self, lake: Lake, buckets: int = 64, name: str = "teams_by_key"):
        schema = T.StructType([_BUCKET, *schemas.TEAM_MASTER.fields])
        self.buckets = buckets
        self.store = PartedTables(lake, name, {"teams": schema}, T.StructType([_BUCKET]))

    def load(self, teams: DataFrame) -> None:
        """Replace the whole table."""
        segment = self.store.new_segment()
        self.store.write(segment, "teams", teams.withColumn("bucket", bucket(self.buckets)))
        every = self.store.lake.spark.range(self.buckets).select(F.col("id").alias("bucket"))
        self.store.replace(segment, every)

    def read(self) -> DataFrame:
        return self.store.read("teams").drop("bucket")

    def merge(self, staged: DataFrame) -> DataFrame:
        """Insert and update teams; returns the changes, also published as ``<name>_changes``.

        ``staged`` holds each team id once. Teams whose values are equal, to the letter, stay as
        they are. Only buckets with a changed team are written anew. The table and its changes
        become visible together, so a failed merge leaves both as they were.
        """
        lake, old = self.store.lake, self.read().select("team_id", F.lit(True).alias("known"), *[F.col(c).alias(c.replace("team", "old")) for c in VALUES])
        same = [F.col(c).eqNullSafe(F.col(c.replace("team", "old"))) for c in VALUES]
        both = staged.join(old, "team_id", "left").where(F.col("known").isNull() | ~(same[0] & same[1] & same[2]))
        changes = landed(both.select(
            "team_id", F.when(F.col("known"), "updated").otherwise("inserted").alias("change"),
            *[c.replace("team", "old") for c in VALUES], *VALUES, "source_run", "updated_at",
        ))
        new = changes.select(bucket(self.buckets).alias("bucket"), *schemas.TEAM_MASTER.names)
        touched = new.select("bucket").distinct()
        versions = {f"{self.store.name}_changes": lake.write_version(f"{self.store.name}_changes", changes)}
        if touched.isEmpty():
            lake.publish(versions)
        else:
            segment = self.store.new_segment()
            self.store.write(segment, "teams", models.merge_by_key(self.store.read("teams", touched), new, ["team_id"]))
            self.store.replace(segment, touched, versions)
        return lake.read(f"{self.store.name}_changes", changes.schema)


def apply_team_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the newest version of every loaded team into the teams table and return what changed."""
    master = TeamsByKey(Lake(spark, default_root(spark, tables_dir)))
    master.load(tables.team_master(spark, tables_dir))
    return master.merge(staged_team_versions(tables.api2_teams(spark, tables_dir)))
