"""The HTTPS transport with a connection class that answers from memory."""

from __future__ import annotations

import http.client

import pytest

from matchday.sources.fetch import http_transport

KEY = "made-up-key"  # invented for this test


@pytest.fixture()
def sent(monkeypatch):
    calls = []

    class Connection:
        def __init__(self, host, timeout):
            self.host, self.timeout = host, timeout

        def request(self, method, path, headers):
            calls.append((self.host, self.timeout, method, path, headers))
            if "broken" in path:
                raise OSError(f"cannot reach {path}")

        def getresponse(self):
            status = 429 if "busy" in calls[-1][3] else 200
            return type("Response", (), {"status": status, "read": lambda self: b'{"a": "\xff"}'})()

        def close(self):
            calls.append("closed")

    monkeypatch.setattr(http.client, "HTTPSConnection", Connection)
    return calls


def test_key_is_sent_and_never_shown(sent):
    get = http_transport({"api1": "one.invalid", "api2": "two.invalid"}, {"api1": KEY, "api2": KEY})
    assert get("api1", "/leagues?id=1", 3.0) == (200, '{"a": "�"}', None)
    assert sent == [("one.invalid", 3.0, "GET", "/leagues?id=1", {"x-apisports-key": KEY}), "closed"]
    assert get("api2", "/busy?x=1", 3.0)[::2] == (429, "HTTP 429")
    assert sent[2][3] == f"/busy?x=1&APIkey={KEY}"
    status, body, error = get("api2", "/broken?x=1", 3.0)
    assert status is body is None and "cannot reach" in error and KEY not in error
    assert sent[-1] == "closed"


def test_unknown_provider_is_an_error_row(sent):
    status, body, error = http_transport({}, {})("api1", "/leagues", 1.0)
    assert status is body is None and "KeyError" in error and sent == []
