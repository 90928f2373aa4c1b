"""File sinks: per-run Parquet snapshots, run-partitioned layouts, CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday import schemas


def snapshot_path(root: str, entity: str, provider: str, run_id: str) -> str:
    """``<root>/snapshots/<entity>/<provider>/run_id=<run>``."""
    return f"{root.rstrip('/')}/snapshots/{entity}/{provider}/run_id={run_id}"


def write_snapshot(df: DataFrame, root: str, entity: str, provider: str, run_id: str, schema: T.StructType) -> str:
    """Write one run's rows of an entity, bound to the entity's declared schema.

    Rewriting the same run replaces that run's snapshot only.
    """
    path = snapshot_path(root, entity, provider, run_id)
    schemas.bind(df, schema).write.mode("overwrite").parquet(path)
    return path


def write_run_partitions(df: DataFrame, path: str, partition_col: str = "run_id") -> None:
    """Write rows partitioned by run, replacing only the partitions present in ``df``.

    Uses dynamic partition overwrite, so runs absent from ``df`` stay untouched.
    The rows are rebalanced on the partition column first: adaptive execution
    then writes about one file per run, splitting a run that is too large for
    one task instead of leaving every task to write a small file per run.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_run_partitions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a run-partitioned folder with the declared schema.

    With the schema given, partition values such as ``20250701-060003`` or ids
    like ``007`` are never reinterpreted as numbers.
    """
    return spark.read.schema(schema).parquet(path)


CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On read, an unquoted empty field must become NULL and a quoted one ``''``:
# the null marker is a character that never occurs in the data.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001", "emptyValue": "", "multiLine": "true"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header where NULL is an empty field and ``''`` is ``""``.

    Leading and trailing spaces are kept; fields with commas, quotes or line
    breaks are quoted with doubled quotes. The rows go to one file so that the
    order of a sorted DataFrame survives; use it for reports, not bulk data.
    """
    writer = df.coalesce(1).write.mode("overwrite")
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back into exactly the same rows."""
    reader = spark.read.schema(schema)
    for key, value in CSV_READ_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def text_order(col: str) -> list:
    """Sort keys putting integer text first in numeric order, other text after."""
    as_int = F.when(F.col(col).rlike(r"^-?[0-9]+\z"), F.col(col).try_cast("bigint"))
    return [as_int.asc_nulls_last()]


def replace_run(df: DataFrame, path: str, run_id: str) -> None:
    """Make ``df`` the rows of one run in a layout partitioned by run, also if there are none."""
    df.where(F.col("run_id") == run_id).drop("run_id").write.mode("overwrite").parquet(f"{path}/run_id={run_id}")
