"""Versioned tables, resumable refresh, CSV export and partitioned layouts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from matchday import schemas
from matchday.plans import exports
from matchday.sinks import files
from matchday.sinks.lake import Lake
from matchday.sources import tables


def test_failed_replace_keeps_previous_version(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.replace("t", spark.createDataFrame([(1,), (2,)], "x int"))
    failing = spark.range(5).select(F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error("boom")).alias("x"))
    with pytest.raises(Exception):
        lake.replace("t", failing)
    assert sorted(r.x for r in lake.read("t").collect()) == [1, 2]


def test_publish_is_all_or_nothing(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    a = lake.write_version("a", spark.createDataFrame([(1,)], "x int"))
    b = lake.write_version("b", spark.createDataFrame([(2,)], "x int"))
    assert not lake.exists("a") and not lake.exists("b")
    lake.publish({"a": a, "b": b})
    assert lake.current_version("a") == a and lake.current_version("b") == b


def test_csv_export_round_trip_and_order(spark, tmp_path):
    # Made-up gold rows with spaces, commas, quotes, empty strings and NULLs.
    rows = [
        ("2", " Spaced ", "A,B", "1901", "1", "2", "3"),
        ("1", 'Quote "Q"', "", "1888", None, None, None),
        ("3", "Plain", "C", "1888.0", "", "3", ""),
        ("4", "Plain", "C", "True", "1", "4", "1"),
        ("0", "Zero", "C", "1888", "1", "0", "10"),
    ]
    df = spark.createDataFrame(rows, schemas.GOLD)
    back = exports.export_gold(spark, df, str(tmp_path / "gold.csv"))
    got = [tuple(r) for r in back.collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)
    assert [r[0] for r in got] == ["0", "1", "2", "3", "4"]


def test_partitioned_snapshot_rewrites_only_its_run(spark, tmp_path):
    path = str(tmp_path / "snap")
    schema = schemas.with_run(schemas.TEAMS)
    first = spark.createDataFrame([("r1", "007", "A", "X", "1900"), ("r2", "", "B", "Y", "1901")], schema)
    files.write_run_partitions(first, path)
    files.write_run_partitions(spark.createDataFrame([("r1", "8", "C", "Z", "1902")], schema), path)
    got = sorted(tuple(r) for r in files.read_run_partitions(spark, path, schema).select(*schema.names).collect())
    assert got == [("r1", "8", "C", "Z", "1902"), ("r2", "", "B", "Y", "1901")]


def test_append_raw_teams_twice_is_idempotent(spark):
    folder = data_dir("sf0.001")
    first = rows_of_spark(exports.append_raw_teams(spark, folder).drop("loaded_at"))
    second = rows_of_spark(exports.append_raw_teams(spark, folder).drop("loaded_at"))
    assert first == second
