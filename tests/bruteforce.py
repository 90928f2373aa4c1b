"""Plain-Python versions of the JSON jobs, written straight from their rules.

They load the whole response log into memory, so they only suit the small test
tables; the Spark jobs must give the same rows.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict

import duckdb

INVALID = object()


def load(tables_dir: str, table: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    res = con.execute(f"SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')")
    cols = [d[0] for d in res.description]
    out = []
    for row in res.fetchall():
        rec = dict(zip(cols, row))
        for k, v in rec.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                rec[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(rec)
    return out


def distinct_responses(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault(r["response_id"], r)
    return list(seen.values())


def finals(rows: list[dict]) -> dict[int, dict]:
    """Final attempt per request: highest attempt, then latest fetched_at, then highest response_id."""
    best: dict[int, dict] = {}
    for r in distinct_responses(rows):
        key = (r["attempt"], r["fetched_at"], r["response_id"])
        cur = best.get(r["request_id"])
        if cur is None or key > (cur["attempt"], cur["fetched_at"], cur["response_id"]):
            best[r["request_id"]] = r
    return best


def parse(body):
    if body is None:
        return INVALID
    try:
        return json.loads(body)
    except ValueError:
        return INVALID


def text(obj: dict, key: str):
    """The text of a key under the loader's rules; JSON texts are returned parsed-equal markers."""
    if key not in obj:
        return ""
    v = obj[key]
    if v is None:
        return "None"
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return ("json", canonical(v))


def canonical(v):
    """A hashable form of a JSON value where 1 and 1.0 are equal."""
    if isinstance(v, dict):
        return tuple(sorted((k, canonical(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(canonical(x) for x in v)
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)) and not (isinstance(v, float) and (math.isinf(v) or math.isnan(v))):
        return float(v)
    return v


def as_comparable(value):
    """Spark's JSON text of objects and arrays, in the form :func:`text` returns."""
    if isinstance(value, str) and value[:1] in "[{":
        try:
            parsed = json.loads(value)
        except ValueError:
            return value
        if isinstance(parsed, (dict, list)):
            return ("json", canonical(parsed))
    return value


def usable_bodies(rows: list[dict], feed: str | None, kind: type, provider: str | None = None):
    """(final attempt row, parsed body) for final status-200 bodies of the given JSON type."""
    for f in finals(rows).values():
        if feed is not None and f["feed"] != feed:
            continue
        if provider is not None and f["provider"] != provider:
            continue
        if f["status"] != 200:
            continue
        body = parse(f["body"])
        if body is INVALID or not isinstance(body, kind):
            continue
        yield f, body


TEAM_KEYS = ("team_key", "team_name", "team_country", "team_founded")


def api2_teams_rows(rows):
    out = set()
    for f, body in usable_bodies(rows, "teams", list):
        for e in body:
            if isinstance(e, dict):
                out.add((f["run_id"], *[text(e, k) for k in TEAM_KEYS]))
    return out


def api2_standings_rows(rows):
    out = Counter()
    for f, body in usable_bodies(rows, "standings", list):
        for e in body:
            if isinstance(e, dict):
                out[(f["run_id"], *[text(e, k) for k in ("league_id", "team_id", "overall_league_position")])] += 1
    return out


def number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
        n = int(v)
        return n if -(2**63) <= n < 2**63 else None
    return None


def integer(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**63) <= v < 2**63 else None


def string(v):
    return v if isinstance(v, str) else None


def season_standings_rows(rows):
    out = Counter()
    for f, body in usable_bodies(rows, "season_standings", dict):
        items = body.get("response")
        if not isinstance(items, list):
            continue
        for item in items:
            if not isinstance(item, dict) or not isinstance(item.get("league"), dict):
                continue
            league = item["league"]
            groups = league.get("standings")
            if not isinstance(groups, list):
                continue
            for group in groups:
                if not isinstance(group, list):
                    continue
                for e in group:
                    if not isinstance(e, dict):
                        continue
                    team = e.get("team") if isinstance(e.get("team"), dict) else {}
                    out[
                        (
                            number(e.get("rank")),
                            number(team.get("id")),
                            string(team.get("name")),
                            number(e.get("points")),
                            number(e.get("goalsDiff")),
                            number(league.get("season")),
                            number(league.get("id")),
                            f["run_id"],
                        )
                    ] += 1
    return out


def league_search_rows(rows):
    out = Counter()
    for f, body in usable_bodies(rows, "league_search", dict):
        items = body.get("response")
        if not isinstance(items, list):
            continue
        for item in items:
            if not isinstance(item, dict):
                continue
            league, country = item.get("league"), item.get("country")
            if not isinstance(league, dict) or not isinstance(country, dict):
                continue
            if league.get("name") == f["league_name"] and country.get("name") == f["country"] and isinstance(
                league.get("name"), str
            ):
                out[(f["run_id"], f["request_id"], f["league_name"], f["country"], integer(league.get("id")))] += 1
    return out


VENUE = ("venue_name", "venue_address", "venue_city", "venue_capacity", "venue_surface")


def wide_team_rows(rows):
    out = Counter()
    for f, body in usable_bodies(rows, "teams", list):
        for e in body:
            if not isinstance(e, dict):
                continue
            venue = e.get("venue") if isinstance(e.get("venue"), dict) else {}
            players = ("json", canonical(e["players"])) if "players" in e else ""
            if "players" in e and not isinstance(e["players"], (dict, list)):
                players = ("scalar", canonical(e["players"]))
            out[
                (
                    f["run_id"],
                    *[text(e, k) for k in TEAM_KEYS],
                    text(e, "team_badge"),
                    *[text(venue, k) for k in VENUE],
                    players,
                )
            ] += 1
    return out


def player_rows(rows):
    out = Counter()
    for f, body in usable_bodies(rows, "teams", list):
        for e in body:
            if not isinstance(e, dict) or not isinstance(e.get("players"), list):
                continue
            team_id = text(e, "team_key")
            for p in e["players"]:
                if not isinstance(p, dict):
                    continue
                age, goals = number(p.get("player_age")), number(p.get("player_goals"))
                out[
                    (
                        f["run_id"],
                        f["request_id"],
                        team_id,
                        integer(p.get("player_key")),
                        string(p.get("player_name")),
                        string(p.get("player_type")),
                        string(p.get("player_country")),
                        age if age is not None and -(2**31) <= age < 2**31 else None,
                        goals if goals is not None and -(2**31) <= goals < 2**31 else None,
                    )
                ] += 1
    return out


def reject_rows(rows):
    out = Counter()
    for f in finals(rows).values():
        body = parse(f["body"])
        chars = len(f["body"]) if f["body"] is not None else None
        base = (f["response_id"], f["request_id"], f["run_id"], f["feed"])
        reason = None
        if f["status"] is None:
            reason = "no_answer"
        elif f["status"] != 200:
            reason = "http_error"
        elif body is INVALID:
            reason = "invalid_json"
        elif f["provider"] == "api2" and not isinstance(body, list):
            reason = "not_array"
        elif f["provider"] == "api1" and not isinstance(body, dict):
            reason = "not_object"
        elif f["provider"] == "api1" and isinstance(body.get("errors"), (list, dict)) and len(body["errors"]) > 0:
            reason = "api_errors"
        if reason:
            out[(*base, reason, None, chars)] += 1
        elif f["provider"] == "api2":
            for i, e in enumerate(body):
                if not isinstance(e, dict):
                    out[(*base, "not_object_element", i, chars)] += 1
    return out


def value_type(v):
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    if isinstance(v, str):
        return "string"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "decimal"
    if isinstance(v, dict):
        return "object"
    return "array"


def field_profile(rows, raw_bodies: dict[int, str]):
    """Field types of api2 objects; ints written with a point count as decimals."""
    counts, totals = Counter(), Counter()
    for f, body in usable_bodies(rows, None, list, provider="api2"):
        if f["feed"] not in ("teams", "standings"):
            continue
        for e in body:
            if not isinstance(e, dict):
                continue
            totals[f["feed"]] += 1
            for k, v in e.items():
                counts[(f["feed"], k, value_type(v))] += 1
    return {k: (n, n / totals[k[0]]) for k, n in counts.items()}


def json_text(v):
    return v if isinstance(v, str) else ("json", canonical(v)) if isinstance(v, (dict, list)) else json.dumps(v)


def envelope_error_rows(rows):
    out = Counter()
    for f, body in usable_bodies(rows, None, dict, provider="api1"):
        errors = body.get("errors")
        if isinstance(errors, dict):
            for k, v in errors.items():
                out[(f["run_id"], f["request_id"], f["feed"], k, json_text(v))] += 1
        elif isinstance(errors, list):
            for v in errors:
                out[(f["run_id"], f["request_id"], f["feed"], None, json_text(v))] += 1
    return out


def season_page_groups(rows):
    groups: dict[tuple, dict] = defaultdict(lambda: {"total": 0, "pages": set()})
    for f, body in usable_bodies(rows, "season_standings", dict):
        paging = body.get("paging")
        total = integer(paging.get("total")) if isinstance(paging, dict) else None
        if total is None or total < 1:
            continue
        g = groups[(f["run_id"], f["league_id"], f["season"])]
        g["total"] = max(g["total"], total)
        g["pages"].add(f["page"])
    return groups


def name_key(name: str) -> str:
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", name).casefold().strip())


def name_pairs(api2_teams, api1_standings):
    a2 = defaultdict(set)
    for r in api2_teams:
        if r["team_name"] is not None:
            a2[name_key(r["team_name"])].add(r["team_id"])
    a1 = defaultdict(set)
    for r in api1_standings:
        if r["team_name"] is not None and r["team_id"] is not None:
            a1[name_key(r["team_name"])].add(r["team_id"])
    out = set()
    for key, ids in a2.items():
        if key in ("", "none"):
            continue
        for i2 in ids:
            for i1 in a1.get(key, ()):
                out.add((i2, i1, key))
    return out


def clusters(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i2, i1, _ in pairs:
        a, b = find(f"api2:{i2}"), find(f"api1:{i1}")
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    out = set()
    for nodes in members.values():
        smallest = min(nodes)
        for n in nodes:
            out.add((n, smallest, len(nodes)))
    return out
