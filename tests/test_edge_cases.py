"""Edge cases of the text rules, flattening, the gold join and the league search.

All bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from matchday import schemas
from matchday.functions import json_text as jt
from matchday.functions import names, urls
from matchday.operators import attempts
from matchday.plans import feeds

TEAMS_BODY = json.dumps(
    [
        {"team_key": "11", "team_name": "Alder Town", "team_country": "Norland", "team_founded": "1901", "extra": {"a": 1}},
        {"team_key": 12, "team_name": "Birch & Vale", "team_country": "Norland", "team_founded": 1888},
        {"team_key": "13", "team_name": "Cedar, FC", "team_founded": None},
        None,
        "junk",
        7,
        ["x"],
        {},
        {"team_key": None, "team_name": "Élan", "team_country": "", "team_founded": True},
    ]
)

STANDINGS_BODY = json.dumps(
    [
        {"league_id": "1", "team_id": "11", "overall_league_position": "2"},
        {"league_id": "2", "team_id": 11, "overall_league_position": 10},
        {"league_id": "1", "team_id": "12"},
        {"league_id": "1", "team_id": "013", "overall_league_position": "3"},
        {"league_id": "1", "overall_league_position": "4"},
        None,
    ]
)

T0 = dt.datetime(2026, 1, 1, 6, 0, 0)


def response(rid, req, feed, body, status=200, attempt=1, run="20260101-060000", provider="api2", **params):
    base = {name: None for name in schemas.RESPONSES.names}
    base.update(
        response_id=rid, request_id=req, run_id=run, provider=provider, feed=feed, attempt=attempt, status=status,
        body=body, elapsed_ms=10, fetched_at=T0 + dt.timedelta(seconds=rid),
    )
    base.update(params)
    return tuple(base[name] for name in schemas.RESPONSES.names)


@pytest.fixture(scope="module")
def edge_responses(spark):
    jt.enable_duplicate_keys(spark)
    rows = [
        response(1, 1, "teams", "<html>oops</html>", status=200),
        response(2, 1, "teams", TEAMS_BODY, attempt=2),
        response(2, 1, "teams", TEAMS_BODY, attempt=2),  # a replayed copy
        response(3, 2, "standings", STANDINGS_BODY),
    ]
    return spark.createDataFrame(rows, schemas.RESPONSES)


@pytest.mark.parametrize(
    "literal,expected",
    [
        ('"a"', "a"),
        ("7", "7"),
        ("1.50", "1.5"),
        ("1888.0", "1888.0"),
        ("-0.25", "-0.25"),
        ("12345678.5", "12345678.5"),
        ("1e20", "1e+20"),
        ("0.00001", "1e-05"),
        ("1.5e300", "1.5e+300"),
        ("true", "True"),
        ("false", "False"),
        ("null", "None"),
        ('{"b": 1, "a": [1, 2]}', '{"a":[1,2],"b":1}'),
        ('"  spaced  "', "  spaced  "),
    ],
)
def test_value_text_rules(spark, literal, expected):
    jt.enable_duplicate_keys(spark)
    df = spark.createDataFrame([(f'{{"k": {literal}}}',)], "body string")
    v = jt.get_field(jt.parse_lenient(F.col("body")), "$.k")
    assert jt.with_texts(df, [], {"k": v}).first()[0] == expected


def test_absent_key_and_repeated_key(spark):
    jt.enable_duplicate_keys(spark)
    df = spark.createDataFrame([('{"a": "first", "a": "last"}',)], "body string")
    v = jt.parse_lenient(F.col("body"))
    got = jt.with_texts(df, [], {"a": jt.get_field(v, "$.a"), "m": jt.get_field(v, "$.missing")}).first()
    assert tuple(got) == ("last", "")


@pytest.mark.parametrize(
    "body,kind",
    [("[]", "array"), ('{"error": 404}', "object"), ("null", "json_null"), ("<html>", "invalid_json"),
     (None, "no_body"), ("  [1]", "array"), ("3", "scalar"), ('"[', "invalid_json")],
)
def test_body_kinds(spark, body, kind):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(jt.body_kind(F.col("body"))).first()[0] == kind


def test_final_attempt_and_replays(spark, edge_responses):
    finals = attempts.final_attempts(edge_responses).collect()
    by_request = {r.request_id: r for r in finals}
    assert by_request[1].response_id == 2 and by_request[1].attempts == 2


def test_league_search_resolution(spark):
    body = json.dumps(
        {
            "response": [
                {"league": {"id": 1, "name": "Top Flight"}, "country": {"name": "Norland"}},
                {"league": {"id": 2, "name": "Top Flight"}, "country": {"name": "Sudland"}},
                {"league": {"id": 3, "name": "top flight"}, "country": {"name": "Norland"}},
                {"league": {"id": 4, "name": "Top Flight"}},
                {"league": {"id": 5, "name": "Top Flight"}, "country": {"name": "Norland"}},
                {},
                None,
            ]
        }
    )
    rows = [
        response(1, 1, "league_search", body, provider="api1", league_name="Top Flight", country="Norland"),
        response(2, 2, "league_search", "{}", provider="api1", league_name="Top Flight", country="Norland"),
    ]
    df = spark.createDataFrame(rows, schemas.RESPONSES)
    got = sorted(r.league_id for r in feeds.resolved_leagues(df).collect())
    assert got == [1, 5]


def test_percent_encoding(spark):
    df = spark.createDataFrame([("Top Flight/2 ~x*y+z é",)], "s string")
    assert df.select(urls.percent_encode(F.col("s"))).first()[0] == "Top%20Flight/2%20~x%2Ay%2Bz%20%C3%A9"


def test_name_key(spark):
    df = spark.createDataFrame([("  FC   Straße ",), ("Café United",), (None,)], "n string")
    got = [r[0] for r in df.select(names.name_key(F.col("n"))).collect()]
    assert got == ["fc strasse", "café united", None]


def test_value_text_matches_python_for_many_values(spark):
    """Seeded random values: floats of any magnitude with up to 15 significant digits,
    integers up to 64 bits, strings, booleans and nulls print as Python prints them."""
    import random

    import bruteforce as bf

    rng = random.Random(20260110)
    values = []
    for _ in range(4000):
        kind = rng.random()
        if kind < 0.5:
            x = rng.uniform(-1, 1) * 10 ** rng.randint(-30, 30)
            values.append(float(f"{x:.{rng.randint(1, 15)}g}"))
        elif kind < 0.7:
            values.append(rng.randint(-(2**63), 2**63 - 1))
        elif kind < 0.8:
            values.append(float(rng.randint(-(10**9), 10**9)))
        else:
            values.append(rng.choice([True, False, None, "", " 07 ", "é́", "x,y"]))
    bodies = [(i, json.dumps({"k": v})) for i, v in enumerate(values)]
    df = spark.createDataFrame(bodies, "i int, body string")
    jt.enable_duplicate_keys(spark)
    out = jt.with_texts(df, ["i"], {"k": jt.get_field(jt.parse_lenient(F.col("body")), "$.k")})
    for r in out.collect():
        assert r.k == bf.text({"k": values[r.i]}, "k"), bodies[r.i]


def test_run_stamp_is_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 6, 30, 6, 0, 3, tzinfo=dt.timezone.utc),)], "ts timestamp")
    assert df.select(urls.run_stamp(F.col("ts"))).first()[0] == "20260630-060003"


def _random_value(rng):
    kind = rng.randrange(9)
    if kind == 0:
        return None
    if kind == 1:
        return rng.choice([True, False])
    if kind == 2:
        return rng.randint(-(10**6), 10**6)
    if kind == 3:
        return float(f"{rng.uniform(-1e5, 1e5):.{rng.randint(0, 6)}f}")
    if kind == 4:
        return rng.choice(["", " x ", "Ünïcode", "07", "None", "a,b"])
    if kind == 5:
        return {"n": rng.randint(0, 9)}
    if kind == 6:
        return [rng.randint(0, 9), "s"]
    return str(rng.randint(1000, 2000))
