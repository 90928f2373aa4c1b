"""JSON jobs against the plain-Python versions in ``bruteforce``."""

from __future__ import annotations

from collections import Counter

import pytest

import bruteforce as bf
from conftest import data_dir
from matchday.functions import json_text as jt
from matchday.plans import feeds, warehouse
from matchday.sources import tables

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def log(folder):
    return bf.load(folder, "feed_responses")


def _responses(spark, folder):
    jt.enable_duplicate_keys(spark)
    return tables.responses(spark, folder)


def _counter(df, convert=lambda r: r):
    return Counter(convert(tuple(r)) for r in df.collect())


def test_league_search_resolve(spark, folder, log):
    assert _counter(feeds.league_search_resolve(spark, folder)) == bf.league_search_rows(log)


def test_season_standings_requests(spark, folder, log):
    expected = {
        (run, lid, 2022, f"/standings?league={lid}&season=2022")
        for (run, _, _, _, lid) in bf.league_search_rows(log)
        if lid is not None
    }
    got = {tuple(r) for r in feeds.season_standings_requests(spark, folder).collect()}
    assert got == expected


def test_flatten_teams_wide(spark, folder, log):
    def convert(r):
        *head, players = r
        head = [bf.as_comparable(v) for v in head]
        if players == "":
            return (*head, "")
        parsed = bf.json.loads(players)
        kind = "json" if isinstance(parsed, (dict, list)) else "scalar"
        return (*head, (kind, bf.canonical(parsed)))

    assert _counter(feeds.flatten_teams_wide(spark, folder), convert) == bf.wide_team_rows(log)


def test_team_players(spark, folder, log):
    assert _counter(feeds.team_players(spark, folder)) == bf.player_rows(log)


def test_team_squad_summary(spark, folder, log):
    per_team = {}
    for (run, req, team, key, name, ptype, country, age, goals), n in bf.player_rows(log).items():
        t = per_team.setdefault(team, {"players": set(), "gk": set(), "age": None, "fetches": set()})
        if key is not None:
            t["players"].add(key)
            if ptype == "Goalkeepers":
                t["gk"].add(key)
        if age is not None:
            t["age"] = age if t["age"] is None else max(t["age"], age)
        t["fetches"].add(req)
    expected = {(k, len(v["players"]), len(v["gk"]), v["age"], len(v["fetches"])) for k, v in per_team.items()}
    assert {tuple(r) for r in feeds.team_squad_summary(spark, folder).collect()} == expected


def test_response_rejects(spark, folder, log):
    assert _counter(feeds.response_rejects(spark, folder)) == bf.reject_rows(log)


def test_body_field_profile(spark, folder, log):
    got = {(r.feed, r.field, r.value_type): (r.elements, round(r.share, 9)) for r in feeds.body_field_profile(spark, folder).collect()}
    expected = {k: (n, round(s, 9)) for k, (n, s) in bf.field_profile(log, {}).items()}
    assert got == expected


def test_envelope_errors(spark, folder, log):
    got = _counter(feeds.envelope_errors(spark, folder), lambda r: (*r[:4], bf.as_comparable(r[4])))
    expected = Counter()
    for (run, req, feed, key, t), n in bf.envelope_error_rows(log).items():
        expected[(run, req, feed, key, t)] += n
    assert got == expected


def test_paged_requests_and_missing_pages(spark, folder, log):
    groups = bf.season_page_groups(log)
    pages = {
        (run, lid, season, p, f"/standings?league={lid}&season={season}&page={p}")
        for (run, lid, season), g in groups.items()
        for p in range(1, g["total"] + 1)
    }
    assert {tuple(r) for r in feeds.paged_requests(spark, folder).collect()} == pages
    missing = {
        (run, lid, season, p)
        for (run, lid, season), g in groups.items()
        for p in range(1, g["total"] + 1)
        if p not in g["pages"]
    }
    assert {tuple(r) for r in feeds.missing_pages(spark, folder).collect()} == missing


def test_season_backfill_requests(spark, folder, log):
    expected = set()
    for f, body in bf.usable_bodies(log, "league_search", dict):
        for item in body.get("response") or []:
            if not isinstance(item, dict):
                continue
            league, country = item.get("league"), item.get("country")
            if not isinstance(league, dict) or not isinstance(country, dict):
                continue
            if league.get("name") != f["league_name"] or country.get("name") != f["country"]:
                continue
            lid = bf.integer(league.get("id"))
            if lid is None:
                continue
            for s in item.get("seasons") or []:
                year = bf.integer(s.get("year")) if isinstance(s, dict) else None
                if year is not None:
                    expected.add((lid, year, f"/standings?league={lid}&season={year}"))
    assert {tuple(r) for r in feeds.season_backfill_requests(spark, folder).collect()} == expected


def _within(values, value, q, tol=0.01):
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == value]
    return any((q - tol) * n <= r <= (q + tol) * n for r in ranks) or any(
        abs(r - q * n) <= max(1, tol * n) for r in ranks
    )


def test_latency_and_size_quantiles(spark, folder, log):
    rows = bf.distinct_responses(log)
    lat = {}
    for r in rows:
        if r["status"] is not None:
            lat.setdefault((r["provider"], r["feed"]), []).append(r["elapsed_ms"])
    for r in feeds.response_latency_quantiles(spark, folder).collect():
        values = lat[(r.provider, r.feed)]
        assert r.attempts == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within(values, v, q)
    sizes = {}
    for r in rows:
        if r["body"] is not None:
            sizes.setdefault(r["feed"], []).append(len(r["body"]))
    for r in feeds.body_size_quantiles(spark, folder).collect():
        values = sizes[r.feed]
        assert (r.bodies, r.max_chars) == (len(values), max(values))
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)):
            assert _within(values, v, q)


def test_approx_distinct_teams(spark, folder):
    teams = bf.load(folder, "api2_teams")
    exact, rows = {}, Counter()
    for r in teams:
        exact.setdefault(r["team_country"], set()).add(r["team_id"])
        rows[r["team_country"]] += 1
    import math

    for r in warehouse.approx_distinct_teams_by_country(spark, folder).collect():
        n = len(exact[r.team_country])
        assert math.floor(n * 0.95) <= r.teams_estimate <= math.ceil(n * 1.05)
        assert r.rows == rows[r.team_country]


def test_cross_provider_pairs_and_clusters(spark, folder):
    a2, a1 = bf.load(folder, "api2_teams"), bf.load(folder, "api1_standings")
    pairs = bf.name_pairs(a2, a1)
    assert {tuple(r) for r in warehouse.cross_provider_team_exact_match(spark, folder).collect()} == pairs
    assert {tuple(r) for r in warehouse.team_alias_clusters(spark, folder).collect()} == bf.clusters(pairs)


def test_team_links_are_one_to_one_and_supported(spark, folder):
    a2, a1 = bf.load(folder, "api2_teams"), bf.load(folder, "api1_standings")
    pairs = {(i2, i1) for i2, i1, _ in bf.name_pairs(a2, a1)}
    links = [tuple(r) for r in warehouse.cross_provider_team_linking(spark, folder).collect()]
    assert links
    assert len({r[0] for r in links}) == len(links) == len({r[1] for r in links})
    assert all((r[0], r[1]) in pairs for r in links)
    # An id pair that only ever meets the other through one name is linked when unambiguous.
    partners2, partners1 = {}, {}
    for i2, i1 in pairs:
        partners2.setdefault(i2, set()).add(i1)
        partners1.setdefault(i1, set()).add(i2)
    unique = {(i2, i1) for i2, i1 in pairs if partners2[i2] == {i1} and partners1[i1] == {i2}}
    assert unique <= {(r[0], r[1]) for r in links}


def test_standings_points_check(spark, folder, log):
    fields = ["overall_league_payed", "overall_league_W", "overall_league_D", "overall_league_L",
              "overall_league_GF", "overall_league_GA", "overall_league_PTS"]
    expected = Counter()
    for f, body in bf.usable_bodies(log, "standings", list):
        for e in body:
            if not isinstance(e, dict):
                continue
            played, won, drawn, lost, gf, ga, pts = [bf.number(e.get(k)) for k in fields]
            points_ok = None if None in (pts, won, drawn) else pts == 3 * won + drawn
            played_ok = None if None in (played, won, drawn, lost) else played == won + drawn + lost
            ids = [bf.text(e, k) for k in ("league_id", "team_id", "overall_league_position")]
            expected[(f["run_id"], *ids, played, won, drawn, lost, gf, ga, pts, points_ok, played_ok)] += 1
    got = _counter(feeds.standings_points_check(spark, folder), lambda r: tuple(bf.as_comparable(v) for v in r))
    assert got == expected
