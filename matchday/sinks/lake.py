"""Versioned tables on a shared file system: replace safely, publish atomically.

A table is a folder of immutable versions, ``<root>/<table>/v=<version>``. Each
write goes to a fresh version folder; readers follow the publication log
``<root>/_published``, whose newest row per table names the visible version.

* A failed write leaves only an unreferenced folder behind, so the previous
  version stays visible.
* Several tables are published together with **one** append to the log (one
  job, committed by Spark's output committer), so readers see all of a run's
  versions or none of them. The log is partitioned by table, so finding a
  table's version reads only that table's entries.
* A journal ``<root>/_journal`` (partitioned by job and run) records which
  writes of a run completed, so a stopped run can resume and redo only what is
  missing.

The log and journal are tiny Spark tables; only their newest row per table is
ever read on the driver.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("published_at", T.TimestampType(), False),
        T.StructField("seq", T.LongType(), False),
    ]
)

_JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType(), False),
        T.StructField("run_id", T.StringType(), False),
        T.StructField("step", T.StringType(), False),
        T.StructField("table", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("written_at", T.TimestampType(), False),
    ]
)

ROOT_CONF = "spark.matchday.lake.root"


def default_root(spark: SparkSession, tables_dir: str | None = None) -> str:
    """Shared root for job outputs.

    The setting ``spark.matchday.lake.root`` wins; otherwise a folder under the
    session's warehouse directory. When ``tables_dir`` is given, outputs derived
    from different input folders are kept apart.
    """
    base = spark.conf.get(ROOT_CONF, None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/matchday"
    if tables_dir is None:
        return base
    digest = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12]
    return f"{base}/inputs-{digest}"


def new_version() -> str:
    """A sortable, unique version name: UTC time to the microsecond plus a nonce."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _missing(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset exists at ``path``."""
    try:
        spark.read.format("parquet").load(path).schema
        return True
    except Exception as exc:  # the analyzer raises when the path is missing
        if _missing(exc):
            return False
        raise


def _small_rows(spark: SparkSession, schema: T.StructType, path: str, order: list[str]) -> list:
    """All rows of a small dataset in ``order``, or ``[]`` when it does not exist."""
    try:
        return spark.read.schema(schema).parquet(path).orderBy(*order).collect()
    except Exception as exc:
        if _missing(exc):
            return []
        raise


class Lake:
    """Versioned Parquet tables under one shared root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths ---------------------------------------------------------------
    def version_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/v={version}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/_published"

    @property
    def journal_path(self) -> str:
        return f"{self.root}/_journal"

    # -- writing -------------------------------------------------------------
    def write_version(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new, not yet visible version and return its name."""
        version = new_version()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(table, version))
        return version

    def _rows(self, schema: T.StructType, rows: list[tuple]) -> DataFrame:
        """A small DataFrame of literal rows, built in the JVM (no Python workers)."""
        structs = [
            F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(schema.fields, row)]) for row in rows
        ]
        return self.spark.range(1).select(F.inline(F.array(*structs))).coalesce(1)

    def publish(self, versions: dict[str, str]) -> None:
        """Make the given versions visible, all in one commit."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        seq = int(_dt.datetime.now(_dt.timezone.utc).timestamp() * 1_000_000)
        rows = [(t, v, now, seq) for t, v in sorted(versions.items())]
        self._rows(_LOG_SCHEMA, rows).write.mode("append").partitionBy("table").parquet(self.log_path)

    def replace(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a new version of one table and switch readers to it."""
        version = self.write_version(table, df, partition_by)
        self.publish({table: version})
        return version

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        """Write new versions of several tables, then switch readers to all of them at once."""
        self.publish({table: self.write_version(table, df) for table, df in tables.items()})

    # -- reading -------------------------------------------------------------
    def current_version(self, table: str) -> str | None:
        # One row per publication of this table.
        schema = T.StructType([f for f in _LOG_SCHEMA.fields if f.name != "table"])
        rows = _small_rows(self.spark, schema, f"{self.log_path}/table={table}", ["seq", "version"])
        return rows[-1]["version"] if rows else None

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The visible version of a table; an error when it was never published."""
        version = self.current_version(table)
        if version is None:
            raise LookupError(f"table {table!r} has no published version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.version_path(table, version))

    def exists(self, table: str) -> bool:
        return self.current_version(table) is not None

    # -- journal of a run's completed writes ---------------------------------
    def record_step(self, job: str, run_id: str, step: str, table: str, version: str) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        entry = self._rows(_JOURNAL_SCHEMA, [(job, run_id, step, table, version, now)])
        entry.write.mode("append").partitionBy("job", "run_id").parquet(self.journal_path)

    def completed_steps(self, job: str, run_id: str, published_marker: str = "__published__") -> dict[str, tuple[str, str]]:
        """``step -> (table, version)`` of the writes a run completed since it last published."""
        path = f"{self.journal_path}/job={job}/run_id={run_id}"
        schema = T.StructType([f for f in _JOURNAL_SCHEMA.fields if f.name not in ("job", "run_id")])
        # A run's journal holds a handful of rows, one per write.
        rows = _small_rows(self.spark, schema, path, ["written_at", "version"])
        steps: dict[str, tuple[str, str]] = {}
        for r in rows:
            if r["step"] == published_marker:
                steps = {}
            else:
                steps[r["step"]] = (r["table"], r["version"])
        return steps
