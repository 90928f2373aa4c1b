"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parent.parent
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))
# Python workers must import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (str(REPO), os.environ.get("PYTHONPATH", "")) if p)


def data_dir(name: str) -> str:
    """A folder of test tables under ``$TEST_DATA_DIR`` (``sf0.01``, ``odd``...)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    from matchday.session import ensure_checkpoint_dir

    scratch = tempfile.mkdtemp(prefix="matchday-tests-")
    from pyspark.sql import SparkSession

    spark = (
        SparkSession.builder.master("local[8]")
        .appName("matchday-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    yield spark


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="matchday-case-")


def normalise(value):
    """Make Spark and DuckDB values comparable."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duckdb(tables_dir: str, sql: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = sorted((tuple(normalise(v) for v in r) for r in res.fetchall()), key=repr)
    return cols, rows
