"""Combined gold, the corrected catalog and the fetch plan against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from conftest import data_dir
from matchday.operators import models
from matchday.plans import combined, feeds, planning
from matchday.sinks.lake import Lake, default_root
from matchday.sources import tables
from test_comparison import digits
from test_current_answers import complete_seasons, counted, current_gold


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def log(folder):
    return bf.load(folder, "feed_responses")


def test_combined_gold(spark, folder, log):
    named = defaultdict(set)
    for r in bf.load(folder, "league_catalog"):
        if r["league_name"] is not None and r["country_name"] is not None:
            named[bf.name_key(r["league_name"]), bf.name_key(r["country_name"])].add((r["provider"], r["league_id"]))
    links = {(a, b) for ids in named.values() for p, a in ids for q, b in ids if (p, q) == ("api2", "api1")}
    ends = [Counter(link[k] for link in links) for k in (0, 1)]
    linked = {a: b for a, b in links if ends[0][a] == ends[1][b] == 1}
    gold, seasons = list(current_gold(log).elements()), list(complete_seasons(log).elements())
    last = {}
    for row in seasons:
        last[row[0]] = max(last.get(row[0], row[1]), row[1])
    seasons = [r for r in seasons if r[1] == last[r[0]]]
    key = lambda name: None if name is None else bf.name_key(name)
    own, theirs = Counter((r[0], key(r[4])) for r in gold), Counter((r[0], key(r[5])) for r in seasons)
    partner = {(r[0], key(r[5])): r for r in seasons if theirs[r[0], key(r[5])] == 1 and key(r[5]) not in (None, "", "none")}
    expected, taken = Counter(), set()
    for r in gold:
        place = (linked.get(r[0]), key(r[4]))
        b = partner.get(place) if own[r[0], key(r[4])] == 1 else None
        taken |= {place} if b else set()
        expected[r[0], b and b[0], r[3], b and b[4], *r[4:7], r[9], *((b[1], b[3], *b[6:8]) if b else [None] * 4)] += 1
    for r in seasons:
        if (r[0], key(r[5])) not in taken:
            expected[None, r[0], None, r[4], r[5], None, None, None, r[1], r[3], *r[6:8]] += 1
    assert counted(combined.publish_combined_gold(spark, folder)) == expected


def test_partners_need_a_name_of_their_own(spark):
    # teams made up for this test
    gold = [(1, "t1", " Red  Star", "X", "1900", "1"), (1, "t2", "Blues", "X", "1901", "2"), (1, "t3", "BLUES", "X", "1902", "3"), (2, "t4", "Red Star", "Y", "", "1"), (1, "t5", "None", "X", "", "4")]
    seasons = [(9, 2024, 5, "red star", 1, 10, 3), (9, 2024, 6, "blues", 2, 8, 1), (9, 2023, 7, "Old", 1, 1, 1), (9, 2024, 8, "None", 3, 1, 1)]
    rows = combined.combined_gold(
        spark.createDataFrame(gold, "requested_league long, team_key string, team_name string, team_country string, team_founded string, overall_league_position string"),
        spark.createDataFrame(seasons, "league_id long, season long, team_id long, team_name string, rank long, points long, goals_diff long"),
        spark.createDataFrame([(1, 9)], "api2_league_id long, api1_league_id long"),
    ).collect()
    assert {(r.api2_team_id, r.api1_team_id) for r in rows} == {("t1", 5), ("t2", None), ("t3", None), ("t4", None), ("t5", None), (None, 6), (None, 8)}


def test_corrected_catalog(spark, folder, log):
    found: dict = defaultdict(list)
    for f, body in bf.usable_bodies(log, "standings", list):
        found[f["provider"], f["league_id"]] += [(f["fetched_at"], e.get("league_id"), e.get("league_name"), e.get("country_name")) for e in body if isinstance(e, dict)]
    for f, body in bf.usable_bodies(log, "season_standings", dict):
        for item in body["response"] if isinstance(body.get("response"), list) else []:
            league = item.get("league") if isinstance(item, dict) else None
            if isinstance(league, dict):
                found[f["provider"], f["league_id"]].append((f["fetched_at"], league.get("id"), league.get("name"), league.get("country")))
    catalog, expected, changes = bf.load(folder, "league_catalog"), set(), 0
    for r in catalog:
        new = dict(r)
        for k, column in ((2, "league_name"), (3, "country_name")):
            values = [(v[0], v[k]) for v in found[r["provider"], r["league_id"]] if digits(v[1]) == r["league_id"] and isinstance(v[k], str) and v[k]]
            new[column] = max(values)[1] if values else r[column]
        changes += new != r
        expected.add(tuple(new[c] for c in ("provider", "league_id", "league_name", "country_name", "season", "enabled", "added_at")))
    rows = planning.correct_league_catalog(spark, folder)
    assert rows.columns == ["provider", "league_id", "league_name", "country_name", "season", "enabled", "added_at"]
    assert set(counted(rows)) == set(counted(spark.createDataFrame(list(expected), rows.schema))) and rows.count() == len(expected)
    listed = Lake(spark, default_root(spark, folder)).read("league_corrections")
    assert (listed.count() > 0) == (changes > 0)
    again = planning.corrected_catalog(rows, planning.answered_leagues(tables.responses(spark, folder)))
    assert counted(again.select(*rows.columns)) == counted(rows)


def test_fetch_plan(spark, folder, log):
    usable: dict = {}
    for r in log:
        body = bf.parse(r["body"]) if r["status"] == 200 and r["body"] is not None else bf.INVALID
        good = isinstance(body, list) if r["provider"] == "api2" else isinstance(body, dict) and body.get("errors") in (None, [], {}, "")
        if good:
            key = tuple(r[c] for c in planning.REQUEST)
            usable[key] = max(usable.get(key, r["fetched_at"]), r["fetched_at"])
    limits, attempts = defaultdict(list), {r["response_id"]: r for r in log}
    for h in bf.load(folder, "response_headers"):
        value = re.fullmatch(r"\s*([0-9]{1,9})\s*", h["header_value"] or "", re.ASCII)
        if h["header_name"].lower() == "x-ratelimit-limit" and value and int(value[1]) and h["response_id"] in attempts:
            r = attempts[h["response_id"]]
            limits[r["provider"]].append((r["fetched_at"], r["response_id"], int(value[1])))
    requests = [r.asDict() | {"season": None} for r in feeds.request_plan(spark, folder).collect()]
    requests += [r.asDict() | {"provider": "api1", "feed": "season_standings", "league_name": None, "country": None} for r in feeds.season_backfill_requests(spark, folder).collect()]
    expected = Counter()
    for provider in {r["provider"] for r in requests}:
        own = [(usable.get(tuple(r[c] for c in planning.REQUEST)), r) for r in requests if r["provider"] == provider]
        own.sort(key=lambda o: (o[0] is not None, o[0] and o[0].timestamp(), o[1]["url"], o[1]["league_name"] or "", o[1]["country"] or ""))
        for n, (at, r) in enumerate(own):
            day = n // max(limits[provider])[2] + 1 if limits[provider] else None
            expected[provider, n + 1, day, r["feed"], r["league_id"], r["season"], r["league_name"], r["country"], r["url"], at and at.replace(tzinfo=None)] += 1
    assert counted(planning.plan_fetches_within_quota(spark, folder)) == expected


def test_places_of_a_common_key(spark):
    rows = spark.range(1000).select(F.when(F.col("id") % 5 == 0, "b").otherwise("a").alias("k"), (999 - F.col("id")).alias("v"))
    placed = models.numbered(rows, "k", ["v"], "place").collect()
    for k in "ab":
        own = sorted((r.v, r.place) for r in placed if r.k == k)
        assert [p for _, p in own] == list(range(1, len(own) + 1))
