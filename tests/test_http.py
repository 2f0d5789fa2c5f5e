import datetime as dt
import os

import pytest

from tidemark.sources.http import fetch_responses


class Scripted:
    """Made-up transport for the test: answers from a script keyed by url, one entry per attempt."""

    def __init__(self, script):
        self.script = {k: list(v) for k, v in script.items()}

    def __call__(self, url, timeout, headers):
        return self.script[url].pop(0)


def test_retries_until_ok_and_lands_every_attempt(spark):
    requests = spark.createDataFrame(
        [(1, 10, "gold", "u1"), (2, 10, "fx", "u2"), (3, 11, "gold", "u3")],
        "request_id long, run_id long, endpoint string, url string")
    script = {
        "u1": [(200, '{"price": 1}', None)],
        "u2": [(None, None, "timeout"), (503, "<html>busy</html>", "HTTP 503"), (200, '{"rates": {}}', None)],
        "u3": [(500, "x", "HTTP 500"), (500, "x", "HTTP 500"), (500, "x", "HTTP 500")],
    }
    rows = fetch_responses(requests, Scripted(script), attempts=3, concurrency=1).collect()
    by_url = {}
    for r in rows:
        by_url.setdefault(r.url, []).append(r)
    assert [r.attempt for r in by_url["u1"]] == [1]
    assert [(r.attempt, r.status) for r in by_url["u2"]] == [(1, None), (2, 503), (3, 200)]
    assert [r.status for r in by_url["u3"]] == [500, 500, 500]
    assert all(isinstance(r.requested_at, dt.datetime) and r.landed_at >= r.requested_at for r in rows)


def _echo(url, timeout, headers):
    """Made-up transport for the test: fails unless it gets the token and parameters it expects."""
    good = {"http://gold?a=1": {"x-access-token": "made-up-token"}, "http://coins?a=1&ids=btc%2Ceth": {}}
    return (200, "{}", None) if good.get(url) == headers else (400, None, "HTTP 400")


def test_headers_and_parameters_are_sent_but_not_landed(spark):
    requests = spark.createDataFrame([(1, 10, "gold", "http://gold?a=1"), (2, 10, "crypto", "http://coins?a=1")],
                                     "request_id long, run_id long, endpoint string, url string")
    rows = fetch_responses(requests, _echo, attempts=1, headers={"gold": {"x-access-token": "made-up-token"}},
                           params={"crypto": {"ids": "btc,eth"}}).collect()
    assert {(r.url, r.status) for r in rows} == {("http://gold?a=1", 200), ("http://coins?a=1", 200)}
    assert "made-up-token" not in str(rows)


class CutOff:
    """Made-up transport for the test: notes what is sent, and ends the task at one url until told otherwise."""

    def __init__(self, log, stop_at=None):
        self.log, self.stop_at = log, stop_at

    def __call__(self, url, timeout, headers):
        if url == self.stop_at:
            raise SystemError("the task is lost")
        with open(self.log, "a") as file:
            file.write(url + "\n")
        return (503, "busy", "HTTP 503") if url == "u1" else (200, f'{{"of": "{url}"}}', None)


def test_landed_attempts_are_not_sent_again(spark, workdir):
    requests = spark.createDataFrame([(i, 10, "gold", f"u{i}") for i in range(4)],
                                     "request_id long, run_id long, endpoint string, url string")
    log, landing = os.path.join(workdir, "sent"), os.path.join(workdir, "landing")
    with pytest.raises(Exception, match="the task is lost"):
        fetch_responses(requests, CutOff(log, "u3"), attempts=2, concurrency=1, landing=landing)
    rows = fetch_responses(requests, CutOff(log), attempts=2, concurrency=1, landing=landing).collect()
    assert sorted(open(log).read().split()) == ["u0", "u1", "u1", "u2", "u3"]
    assert sorted((r.url, r.attempt, r.status, r.body) for r in rows) == [
        ("u0", 1, 200, '{"of": "u0"}'), ("u1", 1, 503, "busy"), ("u1", 2, 503, "busy"),
        ("u2", 1, 200, '{"of": "u2"}'), ("u3", 1, 200, '{"of": "u3"}')]
    assert all(r.requested_at <= r.landed_at for r in rows)
