"""Layered models: silver copies, the gold join, provider unions, consolidation, merges.

Every function maps DataFrames to a DataFrame and leaves physical choices to
Catalyst and adaptive execution: equi-joins become sort-merge or broadcast joins
according to measured sizes, and skewed join keys are split by AQE's skew-join
handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday import schemas
from matchday.session import ensure_checkpoint_dir

TEAM_COLUMNS = ("team_id", "team_name", "team_country", "team_founded")
STANDING_COLUMNS = ("league_id", "team_id", "overall_league_position")


def silver_teams(raw_teams: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Silver teams: the raw team columns, no filter, cast or dedup."""
    return raw_teams.select(*keys, *TEAM_COLUMNS)


def silver_standings(raw_standings: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Silver standings: the raw standing columns, positions kept as text."""
    return raw_standings.select(*keys, *STANDING_COLUMNS)


def gold(
    teams: DataFrame, standings: DataFrame, keys: tuple[str, ...] = (), carry: tuple[str, ...] = ()
) -> DataFrame:
    """Every team with its standings: a left outer join on exact team id text.

    ``keys`` (such as ``run_id`` or ``provider``) must also match. The team's id
    is renamed ``team_key`` so both ids survive; a team without a standing keeps
    NULL standing columns, a standing without a team is dropped, and repeated
    rows on either side multiply. NULL ids never match. ``carry`` names extra
    standings columns to keep.
    """
    t = teams.select(*keys, F.col("team_id").alias("team_key"), "team_name", "team_country", "team_founded")
    extra = list(carry)
    s = standings.select(*[F.col(k).alias(f"_s_{k}") for k in keys], *STANDING_COLUMNS, *extra)
    cond = F.col("team_key") == F.col("team_id")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_s_{k}"))
    return t.join(s, cond, "left").select(*keys, *schemas.GOLD.names, *extra)


def union_teams(api2_teams: DataFrame, api1_standings: DataFrame) -> DataFrame:
    """Teams of both providers in one schema with a ``provider`` column.

    api2 rows keep their text columns; api1 rows give the id as decimal text and
    no country or founding year. Duplicates are kept and ids stay text, so ids of
    the two providers never need a common numeric type.
    """
    api2 = api2_teams.select(
        F.lit("api2").alias("provider"), "run_id", *TEAM_COLUMNS, "loaded_at"
    )
    api1 = api1_standings.select(
        F.lit("api1").alias("provider"),
        "run_id",
        F.col("team_id").cast("string").alias("team_id"),
        "team_name",
        F.lit(None).cast("string").alias("team_country"),
        F.lit(None).cast("string").alias("team_founded"),
        "loaded_at",
    )
    return api2.unionByName(api1)


def union_standings(api2_standings: DataFrame, api1_standings: DataFrame) -> DataFrame:
    """Standings of both providers in one schema; api1 rank becomes the position text."""
    api2 = api2_standings.select(
        F.lit("api2").alias("provider"),
        "run_id",
        *STANDING_COLUMNS,
        F.lit(None).cast("bigint").alias("season"),
    )
    api1 = api1_standings.select(
        F.lit("api1").alias("provider"),
        "run_id",
        F.col("league_id").cast("string").alias("league_id"),
        F.col("team_id").cast("string").alias("team_id"),
        F.col("rank").cast("string").alias("overall_league_position"),
        "season",
    )
    return api2.unionByName(api1)


def consolidate(union: DataFrame, key: str, columns: list[str], priority: dict[str, int]) -> DataFrame:
    """One row per key, each column from the best row where it is not NULL.

    Best means: lowest provider priority number, then latest ``loaded_at``, then
    the greatest value. Each column is chosen independently with ``max_by`` over
    an ordering struct, a plain aggregation that combines partially on each
    partition before the shuffle, so a hot key costs one partial row per task.
    """
    prio = F.lit(None).cast("int")
    for provider, rank in priority.items():
        prio = F.when(F.col("provider") == provider, F.lit(rank)).otherwise(prio)
    rows = union.where(F.col(key).isNotNull()).withColumn("_prio", -F.coalesce(prio, F.lit(1 << 20)))
    aggs = []
    for c in columns:
        order = F.when(F.col(c).isNotNull(), F.struct(F.col("_prio"), F.col("loaded_at"), F.col(c)))
        aggs.append(F.max_by(F.col(c), order).alias(c))
    aggs.append(F.count_distinct("provider").cast("int").alias("providers"))
    return rows.groupBy(key).agg(*aggs)


def latest_per_key(rows: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The greatest row per key under the ordering ``order`` (a list of columns).

    Expressed as ``max_by(struct(row), struct(order))`` so it aggregates
    partially before the shuffle instead of sorting every row of a hot key.
    """
    cols = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    return best.select(*keys, "_row.*")


def merge_by_key(target: DataFrame, staged: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: staged rows replace target rows with the same key, others stay.

    ``staged`` must hold each key once. Implemented as an anti-join plus union,
    so merging the same staged rows twice gives the same table.
    """
    kept = target.join(staged.select(*keys), keys, "left_anti")
    return kept.unionByName(staged.select(*target.columns))


def newest_per_key(rows: DataFrame, keys: list[str], newest: list[str], smallest: str) -> DataFrame:
    """Per key, the row with the greatest ``newest`` columns, ties to the smallest ``smallest``.

    Two aggregations instead of a window over each key: the greatest ``newest``
    tuple is found with a partially combined ``max``, then only the rows at that
    tuple are kept (adaptive execution splits a hot key on this join) and the
    smallest remaining value is taken, again combined partially. A key holding a
    third of all rows therefore never lands whole in one task's sort.
    """
    top = rows.groupBy(*keys).agg(F.max(F.struct(*newest)).alias("_top"))
    at_top = rows.join(top, keys).where(F.struct(*newest).eqNullSafe(F.col("_top")))
    return at_top.groupBy(*keys).agg(
        *[F.first(F.col(f"_top.{c}")).alias(c) for c in newest], F.min(smallest).alias(smallest)
    )


def runs_of_equal_values(rows: DataFrame, key: str, order: list[str], value: str, partitions: int) -> DataFrame:
    """Maximal runs of consecutive equal ``value`` per ``key`` in ``order``.

    ``rows`` must be distinct on ``(key, *order)``. Returns one row per run:
    ``key``, ``value``, the ``order`` columns of its first row prefixed
    ``start_``, ``size`` (rows in the run), ``end_<order[0]>`` (of its last row) and
    ``next_start_<order[0]>`` (of the next run's first row, NULL for the last run).

    Gaps and islands without a window per key: the rows are range-partitioned
    on ``(key, *order)``, so a key with a huge number of rows is spread over
    several partitions. Each partition finds its run starts with a window over
    the partition itself; what a partition needs from the ones before it (the
    last row, the latest run start) comes from a table of one row per
    partition, bounded by ``partitions`` and broadcast. The two intermediate
    tables each feed several steps, so they are written once with
    ``checkpoint()`` (to the session's checkpoint folder), which also keeps the
    partition ids fixed if a task is recomputed.
    """
    ordering = [key, *order]
    ranged = rows.repartitionByRange(partitions, *ordering).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid").orderBy(*ordering)
    full_key = F.struct(*[F.col(c) for c in ordering])
    ensure_checkpoint_dir(rows.sparkSession)
    t = ranged.withColumn("_prev", F.lag(F.struct(F.col(key).alias("k"), F.col(value).alias("v"))).over(w))
    t = t.checkpoint()

    # One row per non-empty partition: its last row and, for the fix-up, the
    # last row of the partition before it.
    last = t.groupBy("_pid").agg(
        F.max_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")), full_key).alias("_last")
    )
    by_pid = Window.orderBy("_pid")
    last = last.withColumn("_carry_row", F.lag("_last").over(by_pid))
    t = t.join(F.broadcast(last.select("_pid", "_carry_row")), "_pid")
    prev = F.coalesce(F.col("_prev"), F.col("_carry_row"))
    starts = prev.isNull() | (prev["k"] != F.col(key)) | ~prev["v"].eqNullSafe(F.col(value))
    t = t.withColumn("_start", F.when(starts, full_key))

    # Latest run start at or before each row: within the partition, else carried.
    t = t.withColumn("_run", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    carry = t.groupBy("_pid").agg(F.max("_start").alias("_last_start"))
    carry = carry.withColumn(
        "_carry_start", F.max("_last_start").over(by_pid.rowsBetween(Window.unboundedPreceding, -1))
    )
    t = t.join(F.broadcast(carry.select("_pid", "_carry_start")), "_pid")
    t = t.withColumn("_run", F.coalesce(F.col("_run"), F.col("_carry_start")))
    # The run a start row ends: the run of the row just before it (same key only).
    t = t.withColumn("_prev_run", F.coalesce(F.lag("_run").over(w), F.col("_carry_start"))).checkpoint()

    runs = t.groupBy(key, "_run").agg(F.first(value).alias(value), F.count("*").alias("size"), F.max(order[0]).alias("end"))
    ends = t.where(F.col("_start").isNotNull() & prev.isNotNull() & (prev["k"] == F.col(key))).select(
        F.col(key), F.col("_prev_run").alias("_run"), F.col(order[0]).alias(f"next_start_{order[0]}")
    )
    out = runs.join(ends, [key, "_run"], "left")
    return out.select(
        key, value, *[F.col(f"_run.{c}").alias(f"start_{c}") for c in order], "size",
        F.col("end").alias(f"end_{order[0]}"), f"next_start_{order[0]}",
    )


def numbered(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the place of each row within its ``key``, from 1, in ascending ``order``, nulls first.

    The rows are range-partitioned, so a key with most of them is spread over many tasks. Each
    task numbers its own rows; a table of one row per key and partition says where it starts.
    """
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    ranged = rows.repartitionByRange(partitions, key, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(key, "_pid").agg(F.count("*").alias("_n"))
    starts = counts.select(key, "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(key, "_pid").orderBy(*order))
    placed = ranged.withColumn("_own", own).join(starts, [key, "_pid"])
    return placed.select(*rows.columns, (F.col("_before") + F.col("_own")).alias(name))
