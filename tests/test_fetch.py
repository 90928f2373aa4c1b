"""Distributed fetch, page following, dependent rounds and reruns with an in-process transport.

The transport and its answers are made up for the tests; no network is used.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from matchday import schemas
from matchday.functions import json_text as jt
from matchday.plans import feeds, fetching
from matchday.sources.fetch import FetchPolicy, fetch

FAST = FetchPolicy(max_attempts=3, timeout_s=1.0, backoff_s=0.0, max_backoff_s=0.0)
SECRET = "made-up-key-123"


def flaky_transport(fail_first: set[str], pages: int = 3):
    """Answers by path; paths in ``fail_first`` time out on their first call in a worker."""
    calls: dict[str, int] = {}

    def get(provider, path, timeout_s):
        import json as _json
        from urllib.parse import parse_qs, unquote, urlsplit

        calls[path] = calls.get(path, 0) + 1
        if path in fail_first and calls[path] == 1:
            return (None, None, f"timeout talking to host with key {SECRET}".replace(SECRET, "***"))
        q = {k: v[0] for k, v in parse_qs(urlsplit(path).query).items()}
        if urlsplit(path).path == "/leagues":
            item = {"league": {"id": 7, "name": unquote(q["name"])}, "country": {"name": unquote(q["country"]).title()}}
            return (200, _json.dumps({"response": [item], "paging": {"current": 1, "total": 1}}), None)
        if urlsplit(path).path == "/standings":
            page = int(q.get("page", 1))
            entry = {"rank": page, "team": {"id": page, "name": "T"}, "points": 10, "goalsDiff": 1}
            league = {"id": int(q["league"]), "season": int(q["season"]), "standings": [[entry]]}
            return (200, _json.dumps({"paging": {"current": page, "total": pages}, "response": [{"league": league}]}), None)
        return (200, _json.dumps([{"team_key": q.get("league_id"), "team_name": "X"}]), None)

    return get


def test_fetch_retries_and_keeps_key_out(spark):
    requests = spark.createDataFrame(
        [("r1", "api2", "teams", "/?action=get_teams&league_id=1"), ("r1", "api2", "teams", "/?action=get_teams&league_id=2")],
        "run_id string, provider string, feed string, url string",
    )
    rows = fetch(requests, flaky_transport({"/?action=get_teams&league_id=1"}), FAST, partitions=2).collect()
    by_url = {}
    for r in rows:
        by_url.setdefault(r.request_id, []).append(r)
    attempts = sorted(len(v) for v in by_url.values())
    assert attempts == [1, 2]
    assert all(SECRET not in json.dumps(r.asDict(), default=str) for r in rows)
    again = fetch(requests, flaky_transport({"/?action=get_teams&league_id=1"}), FAST, partitions=2).collect()
    assert sorted(r.response_id for r in again) == sorted(r.response_id for r in rows)


def test_follow_pages_fetches_every_announced_page(spark, tmp_path):
    first = spark.createDataFrame([("r1", 7, 2025)], "run_id string, league_id bigint, season bigint")
    landed = fetching.follow_pages(spark, first, flaky_transport(set(), pages=3), str(tmp_path), FAST)
    pages = sorted(r.page for r in landed.where(F.col("status") == 200).collect())
    assert pages == [1, 2, 3]


def test_follow_pages_when_each_page_announces_one_more(spark, tmp_path):
    jt.enable_duplicate_keys(spark)

    def growing(provider, path, timeout_s):
        page = int(path.partition("page=")[2].partition("&")[0] or 1)
        return 200, json.dumps({"paging": {"current": page, "total": min(page + 1, 14)}, "response": []}), None

    first = spark.createDataFrame([("r1", 7, 2025)], "run_id string, league_id bigint, season bigint")
    landed = fetching.follow_pages(spark, first, growing, str(tmp_path), FAST)
    assert sorted(r.page for r in landed.collect()) == list(range(1, 15))


def test_rerun_failed_stays_within_each_requests_bound(spark, tmp_path):
    jt.enable_duplicate_keys(spark)
    # made-up failures after one and after four attempts
    failed = spark.createDataFrame(
        [(n, n, "r1", "api2", "teams", n, None, None, None, None, n, 502, "<html>", "HTTP 502", 5, None) for n in (1, 4)],
        schemas.RESPONSES,
    ).withColumn("fetched_at", F.current_timestamp())
    out = fetching.rerun_failed(spark, failed, lambda provider, path, timeout_s: (502, "<html>", "HTTP 502"), str(tmp_path), max_total_attempts=5, policy=FAST)
    attempts = sorted((r.request_id, r.attempt) for r in out.collect())
    assert attempts == [(1, a) for a in range(1, 2 + FAST.max_attempts) if a <= 5] + [(4, 4), (4, 5)]


def test_league_chain_resolves_then_fetches_standings(spark, tmp_path):
    jt.enable_duplicate_keys(spark)
    catalog = spark.createDataFrame(
        [("api1", 41, "Top Flight", "Norland", 2025, True), ("api2", 88, "Top Flight", "Norland", 2025, True)],
        "provider string, league_id bigint, league_name string, country_name string, season bigint, enabled boolean",
    )
    out = fetching.league_chain(spark, catalog, "r1", flaky_transport(set(), pages=2), str(tmp_path), policy=FAST)
    feeds_seen = sorted((r.feed, r.page) for r in out.collect())
    assert feeds_seen == [("league_search", None), ("season_standings", 1), ("season_standings", 2)]
    assert {r.league_id for r in out.where(F.col("feed") == "season_standings").collect()} == {7}


def test_rerun_failed_continues_attempt_numbers(spark, tmp_path):
    jt.enable_duplicate_keys(spark)
    failed = spark.createDataFrame(
        [(1, 10, "r1", "api2", "teams", 3, None, None, None, None, 1, 502, "<html>", "HTTP 502", 5, None)],
        schemas.RESPONSES,
    ).withColumn("fetched_at", F.current_timestamp())
    out = fetching.rerun_failed(spark, failed, flaky_transport(set()), str(tmp_path), policy=FAST)
    rows = sorted((r.request_id, r.attempt, r.status) for r in out.collect())
    assert rows == [(10, 1, 502), (10, 2, 200)]
    assert feeds.rejects(out).where(F.col("request_id") == 10).count() == 0
