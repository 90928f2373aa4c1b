"""Published tables of newest answers, load audits and quotas against plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
from conftest import data_dir, normalise
from matchday.plans import audit, current, quotas
from matchday.sinks.lake import Lake, default_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def log(folder):
    return bf.load(folder, "feed_responses")


def counted(df) -> Counter:
    return Counter(tuple(bf.as_comparable(normalise(v)) for v in r) for r in df.collect())


def newest(answers):
    return max(answers, key=lambda a: (a[0]["fetched_at"], a[0]["response_id"]))


def complete_seasons(log) -> Counter:
    runs: dict = defaultdict(lambda: defaultdict(list))
    totals: Counter = Counter()
    for f, body in bf.usable_bodies(log, "season_standings", dict):
        total = bf.integer((body.get("paging") or {}).get("total")) if isinstance(body.get("paging"), dict) else None
        key = (f["league_id"], f["season"], f["run_id"])
        if None in key or f["page"] is None or total is None or total < 1:
            continue
        if isinstance(body.get("response"), list) and body["response"] and body.get("errors") in (None, [], {}, ""):
            runs[key][f["page"]].append((f, body))
            totals[key] = max(totals[key], total)
    best: dict = {}
    for (league, season, run), pages in runs.items():
        if all(p in pages for p in range(1, totals[league, season, run] + 1)):
            best[league, season] = max(best.get((league, season), ""), run)
    out: Counter = Counter()
    for (league, season), run in best.items():
        for page in range(1, totals[league, season, run] + 1):
            f, body = newest(runs[league, season, run][page])
            for row, n in bf.season_standings_rows([f]).items():
                rank, team, name, points, diff = row[:5]
                out[league, season, run, rank, team, name, points, diff] += n
    return out


def test_season_tables_come_from_complete_runs(spark, folder, log):
    expected = complete_seasons(log)
    assert expected and counted(current.publish_complete_seasons(spark, folder)) == expected
    missing = Lake(spark, default_root(spark, folder)).read("incomplete_seasons").collect()
    assert not {(r.league_id, r.season) for r in missing} & {k[:2] for k in expected}
    assert all(r.found < r.pages for r in missing)


def test_a_half_fetched_season_keeps_the_last_whole_one(spark):
    # answers made up for this test
    def answer(i, run, page, total, team, errors="[]"):
        body = '{"errors":%s,"paging":{"total":%d},"response":[{"league":{"standings":[[{"team":{"id":%d}}]]}}]}' % (errors, total, team)
        return (i, i, run, "api1", "season_standings", 7, 2024, None, None, page, 1, 200, body, None, 5, dt.datetime(2025, 7, 1, 6, 0, i))

    from matchday import schemas

    first = [answer(1, "a", 1, 2, 11), answer(2, "a", 2, 2, 12)]
    second = [answer(3, "b", 1, 3, 21), answer(4, "b", 3, 3, 23)]
    rows = lambda log: sorted((r.run_id, r.team_id) for r in current.complete_seasons(spark.createDataFrame(log, schemas.RESPONSES))[0].collect())
    assert rows(first + second) == [("a", 11), ("a", 12)]
    assert rows(first + second + [answer(5, "b", 2, 3, 22, '["quota"]')]) == [("a", 11), ("a", 12)]
    assert rows(first + second + [answer(5, "b", 2, 3, 22)]) == [("b", 21), ("b", 22), ("b", 23)]
    missing = current.complete_seasons(spark.createDataFrame(second, schemas.RESPONSES))[1].collect()
    assert [tuple(r) for r in missing] == [(7, 2024, "b", 3, 2)]


def current_gold(log) -> Counter:
    chosen: dict = {"teams": {}, "standings": {}}
    for feed, leagues in chosen.items():
        for f, body in bf.usable_bodies(log, feed, list):
            if f["league_id"] is not None:
                leagues[f["league_id"]] = newest([(f, body), leagues.get(f["league_id"], (f, body))])
    out: Counter = Counter()
    for league, (f, body) in chosen["teams"].items():
        table = chosen["standings"].get(league)
        standings = [tuple(bf.text(e, k) for k in ("league_id", "team_id", "overall_league_position")) for e in (table[1] if table else []) if isinstance(e, dict)]
        for team in {tuple(bf.text(e, k) for k in bf.TEAM_KEYS) for e in body if isinstance(e, dict)}:
            for s in [s for s in standings if s[1] == team[0]] or [(None, None, None)]:
                out[league, f["run_id"], table[0]["run_id"] if table else None, *team, *s] += 1
    return out


def test_current_gold(spark, folder, log):
    assert counted(current.refresh_current_gold(spark, folder)) == current_gold(log)


def test_provider_silver(spark, folder, log):
    value = lambda obj, key: None if obj.get(key) is None else bf.text(obj, key)
    records = defaultdict(list)
    for f, body in bf.usable_bodies(log, "teams", list):
        for e in body:
            if isinstance(e, dict):
                records["api2", value(e, "team_key")].append((f["fetched_at"], [value(e, k) for k in bf.TEAM_KEYS[1:]]))
    for f, body in bf.usable_bodies(log, "season_standings", dict):
        for item in body.get("response") if isinstance(body.get("response"), list) else []:
            league = item.get("league") if isinstance(item, dict) else None
            for group in (league.get("standings") or []) if isinstance(league, dict) else []:
                for e in group if isinstance(group, list) else []:
                    if isinstance(e, dict):
                        team = e.get("team") if isinstance(e.get("team"), dict) else {}
                        records["api1", value(team, "id")].append((f["fetched_at"], [value(team, "name"), None, None]))
    expected = set()
    for (provider, team), own in records.items():
        if team is not None:
            best = [max(((at, v[k].encode()) for at, v in own if v[k] is not None), default=(None, None))[1] for k in range(3)]
            expected.add((provider, team, *[b if b is None else b.decode() for b in best]))
    assert {tuple(r) for r in current.publish_provider_silver(spark, folder).collect()} == expected
    standings = Lake(spark, default_root(spark, folder)).read("provider_standings")
    assert standings.where("provider = 'api2'").count() == sum(bf.api2_standings_rows(log).values())
    assert standings.where("provider = 'api1'").count() == sum(bf.season_standings_rows(log).values())


def test_raw_load_audit(spark, folder, log):
    source = {"api2_teams": Counter(bf.api2_teams_rows(log)), "api2_standings": bf.api2_standings_rows(log)}
    expected: dict = defaultdict(lambda: [0, 0, 0])
    for table, rows in source.items():
        columns = {"api2_teams": ("team_id", "team_name", "team_country", "team_founded"), "api2_standings": ("league_id", "team_id", "overall_league_position")}[table]
        loaded = Counter((r["run_id"], *[r[c] for c in columns]) for r in bf.load(folder, table))
        for row in rows | loaded:
            both = min(rows[row], loaded[row])
            for k, n in enumerate((both, rows[row] - both, loaded[row] - both)):
                expected[table, row[0]][k] += n
    found = {(r.table_name, r.run_id): [r.matched, r.missing, r.surplus] for r in audit.audit_raw_loads(spark, folder).collect()}
    assert found == expected
    differences = Lake(spark, default_root(spark, folder)).read("raw_load_differences").groupBy().sum("missing", "surplus").first()
    assert tuple(differences) == (sum(v[1] for v in expected.values()), sum(v[2] for v in expected.values()))


def test_quota_backoff(spark, folder, log):
    values = defaultdict(list)
    for r in bf.load(folder, "response_headers"):
        if r["header_value"] is not None and re.fullmatch(r"[0-9]{1,9}", r["header_value"].strip(), re.A):
            values[r["response_id"], r["header_name"].lower()].append(int(r["header_value"]))
    by_request, hours = defaultdict(list), defaultdict(list)
    rows = bf.distinct_responses(log)
    for r in rows:
        by_request[r["request_id"]].append(r)
    for r in rows:
        early = any(
            o["attempt"] < r["attempt"] and w and o["fetched_at"] + dt.timedelta(seconds=max(w)) > r["fetched_at"]
            for o in by_request[r["request_id"]] for w in [values.get((o["response_id"], "retry-after"))]
        )
        hours[r["fetched_at"].replace(minute=0, second=0, microsecond=0), r["provider"]].append((r, early))
    expected = set()
    for key, own in hours.items():
        of = lambda name: [v for r, _ in own for v in values.get((r["response_id"], name), [])]
        expected.add((*key, len(own), sum(r["status"] == 429 for r, _ in own), min(of("x-ratelimit-remaining"), default=None), max(of("retry-after"), default=None), sum(e for _, e in own)))
    found = {tuple(normalise(v) for v in r) for r in quotas.quota_backoff_by_hour(spark, folder).collect()}
    assert found == expected


def test_fetch_cost(spark, folder, log):
    groups = defaultdict(list)
    for r in bf.distinct_responses(log):
        groups[r["fetched_at"].date().replace(day=1), *[r[k] for k in ("provider", "feed", "league_id", "league_name", "country")]].append(r)
    expected = {
        (*key, len({r["request_id"] for r in own}), len(own), sum(r["attempt"] > 1 for r in own), sum(r["elapsed_ms"] for r in own), max(Counter(r["fetched_at"].date() for r in own).values()))
        for key, own in groups.items()
    }
    assert {tuple(r) for r in quotas.fetch_cost_by_league(spark, folder).collect()} == expected
