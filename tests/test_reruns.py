"""Rules that hold when jobs run again, find nothing, or meet odd bodies. All bodies are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchday import schemas
from matchday.functions import json_text as jt
from matchday.operators.graph import connected_components
from matchday.plans import exports, feeds, warehouse

TEAM = '[{"team_key": 1, "team_name": "Reds"}]'


def log(spark, *attempts):
    """Responses ``(request_id, attempt, run_id, feed, status, body)``."""
    rows = [(i, r, run, "api2", feed, 1, None, None, None, None, n, status, body, None, 5, None) for i, (r, n, run, feed, status, body) in enumerate(attempts)]
    return spark.createDataFrame(rows, schemas.RESPONSES).withColumn("fetched_at", F.timestamp_seconds(F.col("response_id")))


@pytest.fixture()
def tables(spark, scratch_dir):
    jt.enable_duplicate_keys(spark)
    spark.conf.set("spark.matchday.lake.root", f"{scratch_dir}/lake")
    spark.createDataFrame([], schemas.RAW_TEAMS).write.parquet(f"{scratch_dir}/api2_teams.parquet")

    def put(*attempts) -> str:
        log(spark, *attempts).write.mode("overwrite").parquet(f"{scratch_dir}/feed_responses.parquet")
        return scratch_dir

    yield put
    spark.conf.unset("spark.matchday.lake.root")


@pytest.mark.parametrize("body", ["[1] junk", "[1][2]", "[]]", "[1],[2]", '[{"a": 1}]<html>', "[1", ""])
def test_text_after_a_json_value_is_not_json(spark, body):
    row = spark.createDataFrame([(body,)], "b string").select(jt.body_kind(F.col("b")), jt.parse_lenient(F.col("b")).isNull()).first()
    assert tuple(row) == ("invalid_json", True)


@pytest.mark.parametrize("body,kind", [(" [1] \n", "array"), ("null", "json_null"), ('{"a": [1, "end"]}', "object"), ("3", "scalar"), (None, "no_body")])
def test_whole_json_values(spark, body, kind):
    assert spark.createDataFrame([(body,)], "b string").select(jt.body_kind(F.col("b"))).first()[0] == kind


def test_digits_before_a_line_break_are_not_a_number(spark):
    value = F.parse_json(F.col("b"))
    assert spark.createDataFrame([('"7\\n"',)], "b string").select(jt.int_value(value)).first()[0] is None
    assert not spark.createDataFrame([("7\n",)], "b string").select(F.col("b").rlike(warehouse.DIGITS)).first()[0]


def test_appending_a_run_that_is_now_empty_removes_its_rows(spark, tables):
    assert exports.append_raw_teams(spark, tables((1, 1, "r1", "teams", 200, TEAM)), "r1").count() == 1
    assert exports.append_raw_teams(spark, tables((1, 1, "r1", "teams", 200, "[]")), "r1").count() == 0


def test_snapshots_of_all_runs_hold_only_current_rows(spark, tables):
    assert exports.snapshot_runs_partitioned(spark, tables((1, 1, "r1", "teams", 200, TEAM))).count() == 1
    assert exports.snapshot_runs_partitioned(spark, tables((1, 1, "r1", "teams", 200, "[]"))).count() == 0


def test_rejects_go_once_a_retry_succeeds(spark, tables):
    failed = (1, 1, "r1", "teams", 502, "<html>")
    assert [r.reason for r in feeds.response_rejects(spark, tables(failed)).collect()] == ["http_error"]
    assert feeds.response_rejects(spark, tables(failed, (1, 2, "r1", "teams", 200, TEAM))).count() == 0


def test_long_chains_form_one_cluster(spark):
    edges = spark.range(200).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r.cluster for r in connected_components(spark, edges).collect()} == {0}
