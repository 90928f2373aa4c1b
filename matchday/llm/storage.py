"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import ctypes
import gc
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.session import ensure_checkpoint_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path below the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


#: Rows that go to a Python worker at once. Spark's own 10,000 whole texts fill much memory on both sides.
BATCH = 1000
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send BATCH rows at once to the Python workers of what runs inside."""
    before = spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, str(BATCH))
    try:
        yield
    finally:
        spark.conf.set(BATCH_CONF, before)


def written(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once to the shared folder and read it from there.

    Later steps neither recompute it nor depend on an executor that may be lost. With
    ``rows_per_file``, costly work on few bytes can be spread over more tasks.
    """
    path = shared_path(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Ids that may be broadcast: 16 MB of numbers. More of them meet the documents in a shuffle.
BROADCAST_IDS = 1_000_000


def matching(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents whose ``doc_id`` is among ``ids``, or with ``left_anti`` the others.

    Whole texts are shuffled only if the ids are too many to send to every task.
    """
    ids = written(ids.select("doc_id").distinct(), "ids")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with one of each group of equal rows, as a load that ran twice leaves them.

    Only rows whose ``doc_id`` comes back are shuffled.
    """
    again = written(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if again.isEmpty():
        return docs
    return matching(docs, again, "left_anti").unionByName(written(matching(docs, again).distinct(), "repeated-rows"))


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of the documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


_kept: dict[str, Any] = {}


def kept(key: str, make: Callable[[], Any]) -> Any:
    """What a Python worker keeps from one task to the next, such as a tokenizer and its cache.

    Only the newest thing is kept. A worker that starts anew makes it again.
    """
    if key not in _kept:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        let_go()
        _kept[key] = make()
    return _kept[key]


def free_memory() -> None:
    """Return to the system what Arrow and the C library hold back; executors have little beside the JVM."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def let_go() -> None:
    """Free what earlier operators left in this Python worker, which Spark uses for many tasks.

    Operators that keep nothing call it with each batch: a tokenizer's caches would otherwise
    add to their own needs.
    """
    if _kept:
        _kept.clear()
        gc.collect()  # the caches refer to each other
    free_memory()
