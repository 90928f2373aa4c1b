"""Tables that are replaced part by part: merged teams, appended runs, snapshots of single runs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

import bruteforce as bf
from conftest import data_dir
from matchday import schemas
from matchday.functions import json_text as jt
from matchday.plans import exports, master
from matchday.sinks.lake import Lake
from matchday.sources import tables

AT = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_changed_teams(spark, name):
    folder = data_dir(name)
    best: dict = {}
    for r in bf.load(folder, "api2_teams"):
        key = (r["loaded_at"], r["run_id"])
        if r["team_id"] not in best or key > best[r["team_id"]][0]:
            best[r["team_id"]] = (key, r)
    old = {r["team_id"]: r for r in bf.load(folder, "team_master")}
    changes = {r.team_id: r for r in master.apply_team_changes(spark, folder).collect()}
    staged = {r.team_id: r for r in master.staged_team_versions(tables.api2_teams(spark, folder)).collect()}
    values = lambda r: tuple(r[c] for c in master.VALUES) if r else (None,) * 3
    assert set(changes) == {i for i, r in staged.items() if i not in old or values(r) != values(old[i])}
    for i, r in changes.items():
        assert (r.change, (r.old_name, r.old_country, r.old_founded)) == ("updated" if i in old else "inserted", values(old.get(i)))
        assert (values(r), r.source_run, r.updated_at) == (values(staged[i]), staged[i].source_run, staged[i].updated_at)
        assert (r.updated_at, r.source_run) == best[i][0]


def test_a_merge_writes_only_buckets_with_changes(spark, scratch_dir):
    team = lambda i, name, run: (str(i), name, None, "1900", run, AT)
    teams = master.TeamsByKey(Lake(spark, scratch_dir), buckets=16)
    teams.load(spark.createDataFrame([team(i, f"t{i}", "r0") for i in range(200)], schemas.TEAM_MASTER))
    staged = spark.createDataFrame([team(5, "new", "r1"), team(6, "t6", "r1"), team(900, "more", "r1")], schemas.TEAM_MASTER)
    assert Counter(r.change for r in teams.merge(staged).collect()) == {"updated": 1, "inserted": 1}
    rows = {r.team_id: (r.team_name, r.source_run) for r in teams.read().collect()}
    assert rows == {str(i): (f"t{i}", "r0") for i in range(200)} | {"5": ("new", "r1"), "900": ("more", "r1")}
    assert len(Counter(r.segment for r in teams.store.parts().collect())) == 2
    assert min(Counter(r.segment for r in teams.store.parts().collect()).values()) <= 2
    before = teams.store.parts().collect()
    assert teams.merge(staged).count() == 0 and teams.store.parts().collect() == before


def test_a_failed_merge_changes_nothing(spark, scratch_dir, monkeypatch):
    teams = master.TeamsByKey(Lake(spark, scratch_dir), buckets=4)
    teams.load(spark.createDataFrame([("1", "old", None, None, "r0", AT)], schemas.TEAM_MASTER))
    staged = spark.createDataFrame([("1", "new", None, None, "r1", AT)], schemas.TEAM_MASTER)
    with monkeypatch.context() as m:
        m.setattr(Lake, "publish", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            teams.merge(staged)
    assert teams.read().first().team_name == "old" and not teams.store.lake.exists("teams_by_key_changes")
    assert teams.merge(staged).count() == 1 and teams.read().first().team_name == "new"


def test_one_run_of_the_snapshots_is_written_again(spark, scratch_dir):
    # answers made up for this test
    def answers(name):
        rows = [(i, i, run, "api2", "teams", 1, None, None, None, None, 1, 200, '[{"team_key": "007", "team_name": "%s"}]' % name, None, 5, AT) for i, run in enumerate(("r1", "r2"))]
        return spark.createDataFrame([*rows, (9, 9, "r3", "api2", "teams", 1, None, None, None, None, 1, 200, "<html>", None, 5, AT)], schemas.RESPONSES)

    jt.enable_duplicate_keys(spark)
    lake = Lake(spark, scratch_dir)
    assert [tuple(r) for r in exports.snapshot_all_runs(answers("old"), lake).collect()] == [("r3", "invalid_json")]
    exports.rewrite_snapshot(answers("new"), lake, "r2")
    rows = lake.read(exports.TEAM_SNAPSHOTS, schemas.with_run(schemas.TEAMS)).collect()
    assert sorted((r.run_id, r.team_id, r.team_name) for r in rows) == [("r1", "007", "old"), ("r2", "007", "new")]
    with pytest.raises(exports.ingest.IngestionRefused):
        exports.rewrite_snapshot(answers("new"), lake, "r3")
