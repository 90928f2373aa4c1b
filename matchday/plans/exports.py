"""Run-scoped writes: CSV export of gold, appends to the raw table, partitioned snapshots."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday import schemas
from matchday.functions import json_text as jt
from matchday.operators import models
from matchday.plans import ingest
from matchday.session import landed
from matchday.sinks import files
from matchday.sinks.lake import Lake, default_root
from matchday.sinks.parts import PartedTables
from matchday.sources import tables

log = logging.getLogger(__name__)


def gold_export_order() -> list:
    """Founding year as an integer (other text last), then team key, then position."""
    return [*files.text_order("team_founded"), F.col("team_key").asc(), F.col("overall_league_position").asc()]


def export_gold(spark: SparkSession, gold_rows: DataFrame, path: str) -> DataFrame:
    """Write gold rows as CSV with a header in export order and read them back."""
    ordered = schemas.bind(gold_rows, schemas.GOLD).orderBy(*gold_export_order())
    files.write_csv(ordered, path)
    return files.read_csv(spark, path, schemas.GOLD)


def export_gold_csv(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Export one run's gold rows as CSV (default: the latest loaded run)."""
    teams = tables.api2_teams(spark, tables_dir)
    if run_id is None:
        run_id = teams.agg(F.max("run_id")).first()[0]
    teams = teams.where(F.col("run_id") == run_id)
    standings = tables.api2_standings(spark, tables_dir).where(F.col("run_id") == run_id)
    gold = models.gold(teams, standings, keys=("run_id",)).drop("run_id")
    path = f"{default_root(spark, tables_dir)}/exports/gold/run_id={run_id}"
    return export_gold(spark, gold, path)


_LOADED_RUN = T.StructType([T.StructField("run_id", T.StringType(), True)])
_RUN_TEAMS = T.StructType([schemas.RAW_TEAMS["run_id"], *[f for f in schemas.RAW_TEAMS if f.name != "run_id"]])


def raw_teams_by_run(lake: Lake) -> PartedTables:
    """The raw teams table to which runs are appended."""
    return PartedTables(lake, "raw_api2_teams", {"teams": _RUN_TEAMS}, _LOADED_RUN)


def append_raw_teams(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Append one run's flattened teams to the raw teams table, replacing that run's earlier rows.

    The table is created from the loaded rows when missing, in one folder for all runs. Each
    append adds a folder and replaces only that run's rows, so a rerun never adds rows
    twice. Nothing is appended when the run may not publish.
    """
    jt.enable_duplicate_keys(spark)
    responses = tables.responses(spark, tables_dir)
    run_id = run_id or ingest.default_run(responses, ("teams",), ())
    store = raw_teams_by_run(Lake(spark, default_root(spark, tables_dir)))
    if not store.lake.exists(store.parts_table):
        segment = store.new_segment()
        loaded = store.write(segment, "teams", tables.api2_teams(spark, tables_dir))
        store.replace(segment, loaded.select("run_id").distinct())
    check = ingest.check_run(responses, "teams", run_id)
    if check.invalid_json:
        raise ingest.InvalidBody(f"run {run_id}: teams bodies that are not JSON")
    if check.requests and check.publishable:
        segment = store.new_segment()
        store.write(segment, "teams", ingest.flatten_api2_teams(responses, run_id).withColumn("loaded_at", F.current_timestamp()))
        store.replace(segment, spark.range(1).select(F.lit(run_id).alias("run_id")))
    return store.read("teams").select(*schemas.RAW_TEAMS.names)


# -- snapshots partitioned by run ------------------------------------------------------

TEAM_SNAPSHOTS = "team_snapshots"
_SNAPSHOT = schemas.with_run(schemas.TEAMS)


def snapshot_all_runs(responses: DataFrame, lake: Lake) -> DataFrame:
    """Publish the teams of every publishable run as one table partitioned by run.

    Returns the runs left out with the reason, also published as ``team_snapshots_left_out``;
    a run whose final bodies are not JSON is reported, not fatal.
    """
    status = ingest.api2_run_status(responses.where(F.col("feed") == "teams"), with_elements=False)
    reason = F.when(F.col("invalid_json") > 0, "invalid_json").when(~F.col("publishable"), "not_publishable")
    status = landed(status.select("run_id", reason.alias("reason")))
    rows = ingest.flatten_api2_teams(responses.join(status.where("reason is null"), "run_id", "left_semi"))
    left_out = status.where("reason is not null")
    lake.publish({
        # One file per run, or several for a run that is too large for one task.
        TEAM_SNAPSHOTS: lake.write_version(TEAM_SNAPSHOTS, schemas.bind(rows, _SNAPSHOT).hint("rebalance", "run_id"), ["run_id"]),
        f"{TEAM_SNAPSHOTS}_left_out": lake.write_version(f"{TEAM_SNAPSHOTS}_left_out", left_out),
    })
    return left_out


def rewrite_snapshot(responses: DataFrame, lake: Lake, run_id: str) -> None:
    """Write one run of the published snapshots again; the folders of other runs are not touched.

    A run that may not publish is refused and keeps its rows.
    """
    check = ingest.check_run(responses, "teams", run_id)
    if not check.requests or not check.publishable:
        raise ingest.IngestionRefused(f"run {run_id}: teams may not publish")
    path = lake.version_path(TEAM_SNAPSHOTS, lake.current_version(TEAM_SNAPSHOTS))
    rows = schemas.bind(ingest.flatten_api2_teams(responses, run_id), _SNAPSHOT)
    files.replace_run(rows, path, run_id)


def snapshot_runs_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams snapshots of all runs in one run-partitioned table."""
    jt.enable_duplicate_keys(spark)
    lake = Lake(spark, default_root(spark, tables_dir))
    for r in snapshot_all_runs(tables.responses(spark, tables_dir), lake).collect():  # a row per run at most
        log.warning("teams snapshot of run %s left out: %s", r["run_id"], r["reason"])
    return lake.read(TEAM_SNAPSHOTS, _SNAPSHOT).select(*_SNAPSHOT.names)
