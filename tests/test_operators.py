"""Operators checked against direct Python versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from matchday.operators import models


def python_runs(rows):
    """Gaps and islands per key, written directly."""
    out = []
    by_key = {}
    for k, t, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key.setdefault(k, []).append((t, v))
    for k, seq in by_key.items():
        runs = []
        for t, v in seq:
            if runs and runs[-1][1] == v:
                runs[-1][2] += 1
            else:
                runs.append([t, v, 1])
        for i, (start, v, n) in enumerate(runs):
            nxt = runs[i + 1][0] if i + 1 < len(runs) else None
            out.append((k, v, start, n, nxt))
    return sorted(out, key=repr)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_runs_of_equal_values_across_partitions(spark, partitions):
    rng = random.Random(partitions)
    base = dt.datetime(2026, 1, 1)
    rows = set()
    # One hot key with most of the rows, so it spans several range partitions.
    for key, count in (("hot", 400), ("a", 30), ("b", 5), ("c", 1)):
        for i in range(count):
            rows.add((key, base + dt.timedelta(hours=rng.randint(0, 10_000)), rng.choice(["X", "Y", "x "])))
    df = spark.createDataFrame(sorted(rows), "k string, t timestamp, v string")
    got = models.runs_of_equal_values(df, "k", ["t", "v"], "v", partitions)
    got = sorted(
        ((r.k, r.v, r.start_t, r.size, r.next_start_t) for r in got.collect()), key=repr
    )
    assert got == python_runs(rows)


def test_newest_per_key_breaks_ties_by_smallest(spark):
    rows = [
        ("k1", 2, "r1", "10"), ("k1", 2, "r1", "9"), ("k1", 1, "r9", "1"),
        ("k2", 5, "r2", "b"), ("k2", 5, "r3", "z"),
    ]
    df = spark.createDataFrame(rows, "k string, t int, run string, pos string")
    got = {tuple(r) for r in models.newest_per_key(df, ["k"], ["t", "run"], "pos").select("k", "t", "run", "pos").collect()}
    assert got == {("k1", 2, "r1", "10"), ("k2", 5, "r3", "z")}


def test_latest_per_key_and_merge(spark):
    target = spark.createDataFrame([("1", "old"), ("2", "keep")], "id string, v string")
    staged = spark.createDataFrame([("1", "new"), ("3", "add")], "id string, v string")
    merged = {tuple(r) for r in models.merge_by_key(target, staged, ["id"]).collect()}
    assert merged == {("1", "new"), ("2", "keep"), ("3", "add")}
    again = {tuple(r) for r in models.merge_by_key(spark.createDataFrame(sorted(merged), "id string, v string"), staged, ["id"]).collect()}
    assert again == merged
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("a", 3, "z"), ("b", None, "w")], "k string, t int, v string")
    got = {tuple(r) for r in models.latest_per_key(rows, ["k"], [F.col("t"), F.col("v")]).collect()}
    assert got == {("a", 3, "z"), ("b", None, "w")}
