"""Shards of near-equal size through a fixed number of virtual slots.

A record's slot is a hash of its key and never changes. A small slot map says which
shard holds each slot; it is stored in versions. Growing or rebalancing edits the map
and moves only whole slots, so records are never hashed anew.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.llm.storage import written

SLOTS = 8192


@dataclass(frozen=True)
class SlotMap:
    """``shard_of[slot]`` for every virtual slot; ``version`` grows with each edit."""

    version: int
    shards: int
    shard_of: tuple[int, ...]


def slot_of(*keys: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; rows whose keys are null share one slot."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(slots)).cast("int")


def slot_loads(rows: DataFrame, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and rows of each slot from ``rows(slot, size)``: at most ``slots`` numbers each."""
    loads, counts = [0] * slots, [0] * slots
    for r in rows.groupBy("slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
        loads[r.slot], counts[r.slot] = r["size"], r.n
    return loads, counts


def first_map(loads: list[int], shards: int) -> SlotMap:
    """Give each slot, largest first, to the shard that holds the fewest bytes so far."""
    heap = [(0, s) for s in range(shards)]
    shard_of = [0] * len(loads)
    for slot in sorted(range(len(loads)), key=lambda s: (-loads[s], s)):
        held, shard = heapq.heappop(heap)
        shard_of[slot] = shard
        heapq.heappush(heap, (held + loads[slot], shard))
    return SlotMap(1, shards, tuple(shard_of))


def rebalance(current: SlotMap, loads: list[int], shards: int | None = None) -> SlotMap:
    """The next version: slots leave shards above the mean for the emptiest shard.

    ``shards`` may be larger than before. A slot moves only if that narrows the gap
    between the two shards, so a balanced map keeps every slot where it is.
    """
    shards = shards or current.shards
    if shards < current.shards:
        raise ValueError("a slot map can't lose shards; move their slots first")
    held = [0] * shards
    members: list[list[int]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(current.shard_of):
        held[shard] += loads[slot]
        members[shard].append(slot)
    shard_of = list(current.shard_of)
    mean = sum(held) / shards
    least = [(h, s) for s, h in enumerate(held)]
    heapq.heapify(least)
    for shard in sorted(range(shards), key=lambda s: -held[s]):
        for slot in sorted(members[shard], key=lambda s: -loads[s]):
            if held[shard] <= mean:
                break
            while held[least[0][1]] != least[0][0]:
                heapq.heapreplace(least, (held[least[0][1]], least[0][1]))
            to = least[0][1]
            if loads[slot] and held[to] + loads[slot] < held[shard]:
                held[shard] -= loads[slot]
                held[to] += loads[slot]
                shard_of[slot] = to
    return SlotMap(current.version + 1, shards, tuple(shard_of))


def save_map(spark: SparkSession, path: str, slot_map: SlotMap) -> None:
    """Add a version below ``path``; earlier versions stay readable. Fails if it exists."""
    rows = [(slot, shard) for slot, shard in enumerate(slot_map.shard_of)]
    table = spark.createDataFrame(rows, "slot int, shard int").withColumn("shards", F.lit(slot_map.shards))
    table.coalesce(1).write.mode("error").parquet(f"{path}/version={slot_map.version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
    """The given version of the map, or the newest."""
    table = spark.read.parquet(path)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    rows = table.where(F.col("version") == version).orderBy("slot").collect()
    if not rows:
        raise ValueError(f"no version {version} of the slot map in {path}")
    return SlotMap(version, rows[0].shards, tuple(r.shard for r in rows))


def record_sizes(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, slot``: a document takes its UTF-8 bytes and 16 more."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sizes = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sizes.withColumn("slot", slot_of("doc_id", "text_crc32", slots=slots))


def assign(docs: DataFrame, shards: int, map_path: str, slots: int = SLOTS) -> DataFrame:
    """Place every document in one of ``shards`` shards of near-equal bytes.

    Returns ``doc_id, size, text_crc32, shard, position, virtual_slot, map_version``.
    ``position`` counts the documents of a shard from 0 without gaps. The map is stored
    at ``map_path``: the first call makes version 1, later calls rebalance the newest.
    Null texts take 16 bytes; repeated rows get places of their own; an empty table
    gives no rows. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    sizes = written(record_sizes(docs, slots), "record-sizes")
    loads, counts = slot_loads(sizes, slots)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(map_path)
    stored = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)
    slot_map = rebalance(load_map(spark, map_path), loads, shards) if stored else first_map(loads, shards)
    save_map(spark, map_path, slot_map)
    first, used = [0] * slots, [0] * shards
    for slot, shard in enumerate(slot_map.shard_of):
        first[slot] = used[shard]
        used[shard] += counts[slot]
    places = spark.createDataFrame(list(zip(range(slots), slot_map.shard_of, first)), "slot int, shard int, first long")
    within = Window.partitionBy("slot").orderBy("doc_id", "text_crc32")
    return (
        sizes.withColumn("nth", F.row_number().over(within) - 1)
        .join(F.broadcast(places), "slot")
        .select(
            "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth")).alias("position"),
            F.col("slot").alias("virtual_slot"), F.lit(slot_map.version).alias("map_version"),
        )
    )
