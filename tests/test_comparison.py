"""Rebuilt standings, provider positions and venue intervals against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

import bruteforce as bf
from conftest import data_dir
from matchday.plans import comparison, warehouse
from matchday.sources import tables
from test_current_answers import counted, newest


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def digits(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else int(v) if isinstance(v, str) and re.fullmatch("[0-9]+", v) else None


def test_standings_by_round(spark, folder):
    answers, expected = defaultdict(list), Counter()
    for f, body in bf.usable_bodies(bf.load(folder, "feed_responses"), "standings", list):
        if f["league_id"] is not None:
            answers[f["run_id"], f["league_id"]].append((f, body))
    for key, own in answers.items():
        rows = []
        for e in newest(own)[1]:
            record = [digits(e.get(k)) for k in comparison.RECORD.values()] if isinstance(e, dict) else [None]
            if None not in record:
                rows.append((bf.text(e, "team_id"), *record, 3 * record[1] + record[2], digits(e.get("overall_league_position"))))
        for r in rows:
            first, last = 1 + sum(o[5] > r[5] for o in rows), sum(o[5] >= r[5] for o in rows)
            expected[*key, *r[:6], first, last, r[6], None if r[6] is None else first <= r[6] <= last] += 1
    assert expected and counted(comparison.league_standings_by_round(spark, folder)) == expected


def test_provider_positions(spark, folder):
    named = defaultdict(set)
    for r in bf.load(folder, "league_catalog"):
        if r["league_name"] is not None and r["country_name"] is not None:
            named[bf.name_key(r["league_name"]), bf.name_key(r["country_name"])].add((r["provider"], r["league_id"]))
    links = {(a, b) for ids in named.values() for p, a in ids for q, b in ids if (p, q) == ("api2", "api1")}
    ends = [Counter(link[k] for link in links) for k in (0, 1)]
    standings, teams, seasons = (bf.load(folder, t) for t in ("api2_standings", "api2_teams", "api1_standings"))
    pairs = {p[:2] for p in bf.name_pairs(teams, seasons)}
    merged = [r.asDict() for r in warehouse.merged_season_standings(tables.api1_standings(spark, folder)).collect()]
    expected = set()
    for a, b in links:
        if ends[0][a] == ends[1][b] == 1:
            own = [r for r in standings if r["league_id"] == str(a)]
            theirs = [r for r in merged if r["league_id"] == b]
            for r in own:
                if r["run_id"] == max(o["run_id"] for o in own) and re.fullmatch("[0-9]{1,9}", r["overall_league_position"]):
                    for t in theirs:
                        if t["season"] == max(o["season"] for o in theirs) and t["rank"] is not None and (r["team_id"], t["team_id"]) in pairs:
                            p = int(r["overall_league_position"])
                            expected.add((a, b, r["team_id"], t["team_id"], p, t["rank"], p - t["rank"]))
    found = [tuple(r) for r in comparison.provider_position_comparison(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_venue_intervals(spark, folder):
    best: dict = {}
    for r in bf.load(folder, "api2_teams_wide"):
        venue = tuple(r[c] for c in bf.VENUE)
        if any(venue):
            order = (r["loaded_at"], [(v is not None, (v or "").encode()) for v in venue])
            key = (r["team_id"], r["run_id"])
            best[key] = max(best.get(key, (order, venue)), (order, venue), key=lambda x: x[0])
    expected = set()
    for team, runs in groupby(sorted(best, key=lambda k: (k[0].encode(), k[1])), key=lambda k: k[0]):
        series = [(v, [r for _, r in own]) for v, own in ((v, list(own)) for v, own in groupby(runs, key=lambda k: best[k][1]))]
        for i, (venue, own) in enumerate(series):
            expected.add((team, own[0], own[-1], series[i + 1][1][0] if i + 1 < len(series) else None, len(own), *venue))
    found = [tuple(r) for r in comparison.team_venue_changes(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected
