"""Spark session helpers.

Jobs take the session they are given. :func:`local_session` builds one for
local runs and tests; :func:`ensure_checkpoint_dir` only fills in a checkpoint
folder when the cluster did not name one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as is.
    Only when it is unset (local runs, tests) is a folder under the session's
    warehouse directory used instead.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    fallback = f"{warehouse}/_checkpoints/{uuid.uuid4().hex}"
    spark.conf.set(CHECKPOINT_CONF, fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def landed(rows: DataFrame) -> DataFrame:
    """Rows that several later steps read, computed once and kept in the checkpoint folder."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "matchday") -> SparkSession:
    """A local session with the settings the jobs assume: UTC, AQE, no UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
