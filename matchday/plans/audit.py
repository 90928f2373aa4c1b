"""Loaded raw tables held against the archived responses they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday import schemas
from matchday.functions import json_text as jt
from matchday.plans import ingest
from matchday.session import landed
from matchday.sinks.lake import Lake, default_root
from matchday.sources import tables


def compare_copies(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Each distinct row of either side with its number of ``source`` and ``loaded`` copies.

    Both sides need the same columns; NULLs equal each other. Copies are counted before the
    shuffle, so a row that was loaded a million times travels once per task.
    """
    columns = source.columns
    sides = source.withColumns({"s": F.lit(1), "l": F.lit(0)}).unionByName(loaded.withColumns({"s": F.lit(0), "l": F.lit(1)}))
    return sides.groupBy(*columns).agg(F.sum("s").alias("source"), F.sum("l").alias("loaded"))


def compare_loads(responses: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """Copies of each row that answers hold and that were loaded, per raw table and run.

    ``loaded`` maps an entity (``teams``, ``standings``) to its raw table. The entity's
    columns come as one struct, so that rows of all tables fit in one.
    """
    sides = []
    for entity, flattened in (("teams", ingest.flatten_api2_teams(responses)), ("standings", ingest.flatten_api2_standings(responses))):
        schema = schemas.with_run(ingest.API2_ENTITIES[entity])
        counts = compare_copies(schemas.bind(flattened, schema), schemas.bind(loaded[entity], schema))
        row = F.to_json(F.struct(*ingest.API2_ENTITIES[entity].names), {"ignoreNullFields": "false"})
        sides.append(counts.select(F.lit(f"api2_{entity}").alias("table_name"), "run_id", row.alias("row"), "source", "loaded"))
    both = sides[0].unionByName(sides[1])
    matched = F.least("source", "loaded")
    return both.select(
        "table_name", "run_id", "row", matched.alias("matched"),
        (F.col("source") - matched).alias("missing"), (F.col("loaded") - matched).alias("surplus"),
    )


def audit_raw_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw table and run, how many rows arrived, went missing or have no source.

    The missing and surplus rows themselves are published as ``raw_load_differences``, one
    row each with its columns as JSON and the numbers of copies.
    """
    jt.enable_duplicate_keys(spark)
    loaded = {"teams": tables.api2_teams(spark, tables_dir), "standings": tables.api2_standings(spark, tables_dir)}
    rows = landed(compare_loads(tables.responses(spark, tables_dir), loaded))
    Lake(spark, default_root(spark, tables_dir)).replace("raw_load_differences", rows.where("missing + surplus > 0").drop("matched"))
    return rows.groupBy("table_name", "run_id").agg(*[F.sum(c).alias(c) for c in ("matched", "missing", "surplus")])
