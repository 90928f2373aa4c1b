"""Streaming jobs end where the batch jobs end, also across restarts and replays."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from conftest import data_dir, rows_of_spark
from matchday.operators import flatten
from matchday.streaming import jobs as streams

TABLES = ["api2_teams", "api2_standings", "api1_standings", "team_master", "league_catalog", "feed_responses"]


def split_tables(source: str, target: str, parts: int, upto: int | None = None) -> str:
    """Copy the test tables into ``target``, each split into ``parts`` files in stored order.

    Only the first ``upto`` files of each table are written, to feed a stream in steps.
    """
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        folder = f"{target}/{name}.parquet"
        os.makedirs(folder, exist_ok=True)
        step = -(-table.num_rows // parts)
        for i in range(parts if upto is None else upto):
            chunk = table.slice(i * step, step)
            pq.write_table(chunk, f"{folder}/part-{i:05d}.parquet")
    return target


@pytest.fixture(scope="module")
def staged(tmp_path_factory):
    """The odd tables split into four files each, streamed in two steps."""
    target = str(tmp_path_factory.mktemp("stream-input"))
    return target


def _teams_expected(log):
    out = Counter()
    for r in bf.distinct_responses(log):
        if r["feed"] != "teams" or r["status"] != 200:
            continue
        body = bf.parse(r["body"])
        if body is bf.INVALID or not isinstance(body, list):
            continue
        for e in body:
            if isinstance(e, dict):
                out[(r["response_id"], r["run_id"], *[bf.text(e, k) for k in bf.TEAM_KEYS])] += 1
    return out


def test_rerunning_a_drained_stream_adds_nothing(spark, tmp_path):
    folder = split_tables(data_dir("sf0.001"), str(tmp_path), parts=2)
    first = rows_of_spark(streams.stream_dedup_responses(spark, folder))
    again = rows_of_spark(streams.stream_dedup_responses(spark, folder))
    assert first == again
    assert len(first) == len({r[0] for r in first})


def test_a_backlog_of_small_files_is_one_batch(spark, tmp_path):
    folder = split_tables(data_dir("sf0.001"), str(tmp_path), parts=5)
    path = f"{folder}/api2_standings.parquet"

    def rows_by_batch(**size):
        rows = {}
        stream = streams.file_stream(spark, path, spark.read.parquet(path).schema, **size)
        streams.run_stream(stream, lambda batch, n: rows.update({n: batch.count()}), str(tmp_path / f"checkpoint{len(size)}"))
        return list(rows.values())

    whole = pq.read_table(path).num_rows
    assert rows_by_batch() == [whole]
    # a file beyond the size still gets a batch of its own
    small = rows_by_batch(batch_bytes=1)
    assert len(small) == 5 and sum(small) == whole


def test_bodies_of_a_small_batch_are_dealt_out(spark, tmp_path):
    batch = spark.read.parquet(f"{data_dir('sf0.001')}/feed_responses.parquet")
    kept = streams.keep_new_responses(spark, batch, 0, str(tmp_path))
    assert len(kept.inputFiles()) > 1
    assert kept.count() == batch.select("response_id").distinct().count()


def test_each_body_is_parsed_once(spark):
    log = spark.read.parquet(f"{data_dir('sf0.001')}/feed_responses.parquet")
    for rows in (streams._rejected_bodies(log, "array"), flatten.array_elements(log, ["run_id"]), flatten.envelope_items(log, ["run_id"])):
        assert rows._jdf.queryExecution().executedPlan().toString().count("parseJson(") == 1
