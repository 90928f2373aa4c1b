"""Structured Streaming jobs over the response log and the load tables.

Every job is a ``readStream`` of Parquet files with a ``foreachBatch`` sink whose
outputs are keyed by the micro-batch id:

* each output of batch *N* goes to ``.../batch_id=N`` and is written with
  overwrite, so a batch that is replayed after a failure replaces its own
  output instead of adding to it;
* replayed responses are dropped against a narrow index of the response ids
  that earlier batches kept, partitioned by fetch month and batch so each
  batch only reads the months it touches;
* keyed "current" tables are upserted into a new version per batch through the
  lake's publication log, so readers always see a complete version.

With the checkpoint in a shared folder, a stopped query restarts where it
stopped, and the final tables equal what the batch jobs compute from the whole
input. ``availableNow`` triggers drain the input and stop, which is how the
jobs are run here; a ``processingTime`` trigger keeps them running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday import schemas
from matchday.functions import json_text as jt
from matchday.operators import attempts, flatten, models
from matchday.plans import ingest
from matchday.sinks.lake import Lake, default_root, path_exists
from matchday.sources import tables


def utc_day(ts):
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")))


def batch_path(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output so that a replay of the batch replaces it."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All batch outputs under ``path`` (only batches before ``before`` if given)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])
    df = spark.read.schema(full).parquet(path)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df.select(*schema.names)


def run_stream(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
) -> None:
    """Run ``process`` for every micro-batch until the available input is drained."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


#: Bytes of files in a micro-batch. Each batch has its own writes and publications, whatever
#: its size, so a backlog of many small files is taken in few batches.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, path: str, schema: T.StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A Parquet table read as a stream of its files, in arrival (file) order.

    A micro-batch takes files up to ``batch_bytes``, and at least one.
    ``path`` may be a folder of files or a single file; a single file is streamed
    from its folder with a file-name filter, since file streams watch folders.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1]):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def response_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The response log read as a stream."""
    return file_stream(spark, path, schemas.RESPONSES, batch_bytes)


# -- exactly once per response -------------------------------------------------------

_SEEN_INDEX = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("day", T.DateType(), True),
        T.StructField("month", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)


def keep_new_responses(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """This batch's responses not seen in an earlier batch, written to the archive.

    Copies of a response carry the same ``fetched_at``, so earlier ids are only
    looked up in the fetch months present in the batch: the index of kept ids
    is partitioned by fetch month and batch, and the batch's few months prune
    it (a month keeps the number of index folders small while late rows and
    replays, which arrive within days, still fall in the months read). Returns
    the archived rows read back, which cuts the lineage for the batch's other
    outputs.
    """
    seen_path, archive_path = f"{root}/seen_ids", f"{root}/archive"
    # Bodies are small when packed but slow to parse, so they are dealt out by cores, not by bytes.
    rows = (
        batch.repartition(2 * spark.sparkContext.defaultParallelism, "response_id")
        .dropDuplicates(["response_id"])
        .withColumn("day", utc_day(F.col("fetched_at")))
        .withColumn("month", F.date_format(F.col("day"), "yyyy-MM"))
    )
    # A micro-batch spans a handful of fetch months (late rows arrive within days).
    months = [r["month"] for r in rows.select("month").distinct().collect()]
    if months and path_exists(spark, seen_path):
        earlier = spark.read.schema(_SEEN_INDEX).parquet(seen_path).where(
            F.col("month").isin(months) & (F.col("batch_id") < batch_id)
        )
        rows = rows.join(earlier.select("day", "response_id"), ["day", "response_id"], "left_anti")
    write_batch(rows.select(*schemas.RESPONSES.names, "day", "month"), archive_path, batch_id)
    kept = spark.read.parquet(batch_path(archive_path, batch_id))
    (
        kept.select("response_id", "day", "month", F.lit(batch_id).cast("bigint").alias("batch_id"))
        .repartition("month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "batch_id")
        .parquet(seen_path)
    )
    return kept.select(*schemas.RESPONSES.names)


def stream_root(spark: SparkSession, tables_dir: str, name: str) -> str:
    return f"{default_root(spark, tables_dir)}/streams/{name}"


def _responses_path(tables_dir: str) -> str:
    return tables.table_path(tables_dir, "feed_responses")


# -- jobs ------------------------------------------------------------------------------


def stream_dedup_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each response attempt once in the response archive, replays dropped."""
    root = stream_root(spark, tables_dir, "dedup_responses")

    def process(batch: DataFrame, batch_id: int) -> None:
        keep_new_responses(spark, batch, batch_id, root)

    run_stream(response_stream(spark, _responses_path(tables_dir)), process, f"{root}/_checkpoint")
    return read_batches(spark, f"{root}/archive", schemas.RESPONSES)


_STREAM_TEAMS = T.StructType([T.StructField("response_id", T.LongType(), True), *schemas.with_run(schemas.TEAMS).fields])
_REJECTS = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("feed", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)


def _rejected_bodies(rows: DataFrame, wanted: str) -> DataFrame:
    kind = F.col("body_kind")
    reason = F.when(kind == "invalid_json", "invalid_json").when(kind != wanted, f"not_{wanted}")
    # A filter on the reason would move below the parse and repeat it in each of its branches.
    return attempts.classify(rows.where(F.col("status") == 200)).select(
        "response_id", "run_id", "feed", F.explode(F.array_compact(F.array(reason))).alias("reason")
    )


def stream_ingest_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten teams responses as they land; rejected bodies go to a rejects table."""
    jt.enable_duplicate_keys(spark)
    root = stream_root(spark, tables_dir, "ingest_teams")

    def process(batch: DataFrame, batch_id: int) -> None:
        kept = keep_new_responses(spark, batch.where(F.col("feed") == "teams"), batch_id, root)
        ok = kept.where(F.col("status") == 200)
        elements = flatten.array_elements(ok, keep=["response_id", "run_id"])
        rows = flatten.team_rows(elements, keep=["response_id", "run_id"])
        write_batch(schemas.bind(rows, _STREAM_TEAMS), f"{root}/raw_teams", batch_id)
        write_batch(_rejected_bodies(kept, "array"), f"{root}/rejects", batch_id)

    run_stream(response_stream(spark, _responses_path(tables_dir)), process, f"{root}/_checkpoint")
    return read_batches(spark, f"{root}/raw_teams", _STREAM_TEAMS)


_STREAM_SEASON = T.StructType(
    [
        T.StructField("response_id", T.LongType(), True),
        T.StructField("run_id", T.StringType(), True),
        *schemas.SEASON_STANDINGS.fields,
    ]
)


def stream_ingest_season_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type api1 season standings responses as they land, once per response."""
    jt.enable_duplicate_keys(spark)
    root = stream_root(spark, tables_dir, "ingest_season_standings")

    def process(batch: DataFrame, batch_id: int) -> None:
        kept = keep_new_responses(spark, batch.where(F.col("feed") == "season_standings"), batch_id, root)
        ok = kept.where(F.col("status") == 200)
        items = flatten.envelope_items(ok, keep=["response_id", "run_id"])
        rows = flatten.season_standing_rows(items, keep=["response_id", "run_id"])
        write_batch(schemas.bind(rows, _STREAM_SEASON), f"{root}/season_standings", batch_id)
        write_batch(_rejected_bodies(kept, "object"), f"{root}/rejects", batch_id)

    run_stream(response_stream(spark, _responses_path(tables_dir)), process, f"{root}/_checkpoint")
    return read_batches(spark, f"{root}/season_standings", _STREAM_SEASON)


_WINDOW_DELTAS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("provider", T.StringType(), True),
        T.StructField("attempts", T.LongType(), True),
        T.StructField("failures", T.LongType(), True),
    ]
)


def stream_fetch_health_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly attempts and failures per provider by fetch time; late rows still count.

    Each batch adds its counts for the windows it touches; the windows table is
    the sum of those additions, so a late row updates its own (old) window.
    """
    root = stream_root(spark, tables_dir, "fetch_health_windows")

    def process(batch: DataFrame, batch_id: int) -> None:
        kept = keep_new_responses(spark, batch, batch_id, root)
        deltas = kept.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"), "provider").agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("status").isNull() | (F.col("status") != 200)).alias("failures"),
        )
        write_batch(deltas, f"{root}/window_counts", batch_id)

    run_stream(response_stream(spark, _responses_path(tables_dir)), process, f"{root}/_checkpoint")
    deltas = read_batches(spark, f"{root}/window_counts", _WINDOW_DELTAS)
    return deltas.groupBy("window_start", "provider").agg(
        F.sum("attempts").cast("bigint").alias("attempts"), F.sum("failures").cast("bigint").alias("failures")
    )


_CANDIDATES = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("feed", T.StringType(), True),
        T.StructField("response_id", T.LongType(), True),
        T.StructField("attempt", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body_kind", T.StringType(), True),
        T.StructField("objects", T.LongType(), True),
    ]
)


def stream_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each run's api2 entities may publish, maintained as responses stream in.

    Each batch keeps, per request, its best attempt so far (narrow rows, bodies
    already reduced to a kind and an object count); the status is computed from
    the best attempt over all batches, so arrival order does not matter.
    """
    jt.enable_duplicate_keys(spark)
    root = stream_root(spark, tables_dir, "run_status")

    def process(batch: DataFrame, batch_id: int) -> None:
        kept = keep_new_responses(spark, batch.where(F.col("provider") == "api2"), batch_id, root)
        rows = attempts.classify(kept).select(
            "request_id", "run_id", "feed", "response_id", "attempt", "fetched_at", "status", "body_kind",
            ingest.object_count(F.col("parsed")).cast("bigint").alias("objects"),
        )
        cols = [c for c in _CANDIDATES.names if c != "request_id"]
        best = rows.groupBy("request_id").agg(F.max_by(F.struct(*cols), attempts.final_order()).alias("b"))
        write_batch(best.select("request_id", "b.*"), f"{root}/candidates", batch_id)

    run_stream(response_stream(spark, _responses_path(tables_dir)), process, f"{root}/_checkpoint")
    candidates = read_batches(spark, f"{root}/candidates", _CANDIDATES)
    cols = [c for c in _CANDIDATES.names if c != "request_id"]
    finals = candidates.groupBy("request_id").agg(F.max_by(F.struct(*cols), attempts.final_order()).alias("b"))
    finals = finals.select("request_id", "b.*")
    ok = (F.col("status") == 200) & (F.col("body_kind") == "array")
    out = finals.groupBy("run_id", F.col("feed").alias("entity")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status").isNull() | (F.col("status") != 200)).alias("failed"),
        F.count_if((F.col("status") == 200) & (F.col("body_kind") != "array")).alias("not_array"),
        F.coalesce(F.sum(F.when(ok, F.col("objects"))), F.lit(0)).cast("bigint").alias("elements"),
    )
    return out.withColumn("publishable", (F.col("failed") == 0) & (F.col("not_array") == 0))


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return file_stream(spark, tables.table_path(tables_dir, name), schema)


_STANDINGS_LOADS = T.StructType(
    [
        *schemas.STANDINGS.fields,
        T.StructField("run_id", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)


def newest_standings(rows: DataFrame) -> DataFrame:
    """Per (league, team): latest load, then greatest run, then smallest position text."""
    best = models.newest_per_key(
        rows, ["league_id", "team_id"], ["loaded_at", "run_id"], "overall_league_position"
    )
    return best.select("league_id", "team_id", "overall_league_position", "run_id", "loaded_at")


def stream_latest_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the current standings table up to date from streamed standings loads."""
    root = stream_root(spark, tables_dir, "latest_standings")
    lake = Lake(spark, root)

    def process(batch: DataFrame, batch_id: int) -> None:
        incoming = newest_standings(batch)
        if lake.exists("current_standings"):
            incoming = incoming.unionByName(lake.read("current_standings"))
        lake.replace("current_standings", newest_standings(incoming))

    run_stream(table_stream(spark, tables_dir, "api2_standings", _STANDINGS_LOADS), process, f"{root}/_checkpoint")
    if not lake.exists("current_standings"):
        return spark.createDataFrame([], newest_standings(spark.createDataFrame([], _STANDINGS_LOADS)).schema)
    return lake.read("current_standings")


def stream_merge_team_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert streamed team loads into the published teams table, batch by batch.

    A staged row always replaces the original target row; among staged rows the
    newest load wins, so a late older load changes nothing and a replayed batch
    gives the same table.
    """
    root = stream_root(spark, tables_dir, "merge_team_master")
    lake = Lake(spark, root)
    order_cols = ["updated_at", "source_run", "team_name", "team_country", "team_founded"]

    def process(batch: DataFrame, batch_id: int) -> None:
        from matchday.plans.warehouse import staged_team_versions

        if lake.exists("team_master"):
            current = lake.read("team_master")
        else:
            target = schemas.bind(tables.team_master(spark, tables_dir), schemas.TEAM_MASTER)
            current = target.withColumn("_staged", F.lit(0))
        staged = staged_team_versions(batch).withColumn("_staged", F.lit(1))
        both = current.unionByName(staged)
        order = [F.col("_staged"), *[F.when(F.col("_staged") == 1, F.col(c)) for c in order_cols]]
        merged = models.latest_per_key(both, ["team_id"], order)
        lake.replace("team_master", merged.select(*schemas.TEAM_MASTER.names, "_staged"))

    teams_schema = tables.api2_teams(spark, tables_dir).schema
    run_stream(table_stream(spark, tables_dir, "api2_teams", teams_schema), process, f"{root}/_checkpoint")
    if not lake.exists("team_master"):
        return schemas.bind(tables.team_master(spark, tables_dir), schemas.TEAM_MASTER)
    return lake.read("team_master").select(*schemas.TEAM_MASTER.names)
