"""Fetching HTTP requests on executors and landing every attempt.

A table of requests (request_id, run_id, endpoint, url) is spread over a fixed
number of partitions, which caps how many requests run at once. Each task sends
its requests through a *transport* - a callable ``(url, timeout) -> (status,
body, error)`` - retrying failures up to ``attempts`` times, and yields one row
per attempt, ready to append to ``api_responses``. The default transport uses
the standard library; tests pass their own.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable, Mapping
from urllib.parse import urlencode

import pandas as pd
from pyspark.sql import DataFrame

from ..session import materialize

Transport = Callable[[str, float, Mapping[str, str]], tuple]
ByEndpoint = Mapping[str, Mapping[str, str]]

ATTEMPT_SCHEMA = ("request_id long, run_id long, endpoint string, url string, attempt int, "
                  "requested_at timestamp_ntz, landed_at timestamp_ntz, status int, body string, error string")


def urllib_transport(url: str, timeout: float, headers: Mapping[str, str]) -> tuple[int | None, str | None, str | None]:
    """GET ``url``; (status, body, error). 4xx/5xx keep their body; transport errors have no status."""
    import urllib.error
    import urllib.request
    try:
        with urllib.request.urlopen(urllib.request.Request(url, headers=dict(headers)), timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", "replace") if e.fp else None
        return e.code, body, f"HTTP {e.code}"
    except Exception as e:
        return None, None, f"{type(e).__name__}: {e}"


class _LandedAttempts:
    """Answers of attempts, each written to a file of its own in a shared folder as soon as it is there."""

    def __init__(self, folder: str):
        from pyarrow import fs
        self._missing = fs.FileType.NotFound
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.files.create_dir(self.folder, recursive=True)

    def read(self, name: str) -> tuple | None:
        path = f"{self.folder}/{name}.json"
        if self.files.get_file_info(path).type == self._missing:
            return None
        with self.files.open_input_stream(path) as file:
            sent, landed, *answer = json.loads(file.read())
        return dt.datetime.fromisoformat(sent), dt.datetime.fromisoformat(landed), *answer

    def write(self, name: str, sent: dt.datetime, landed: dt.datetime, *answer) -> None:
        part = f"{self.folder}/{name}.{uuid.uuid4().hex}.part"
        with self.files.open_output_stream(part) as file:
            file.write(json.dumps([sent.isoformat(), landed.isoformat(), *answer]).encode())
        self.files.move(part, f"{self.folder}/{name}.json")


def fetch_responses(requests: DataFrame, transport: Transport | None = None, timeout: float = 10.0,
                    attempts: int = 3, retry_delay: float = 0.0, concurrency: int = 8,
                    headers: ByEndpoint | None = None, params: ByEndpoint | None = None,
                    landing: str | None = None) -> DataFrame:
    """Send every request on the executors and return one row per attempt.

    An attempt fails on a transport error or a status other than 200 and is
    retried after ``retry_delay`` seconds, up to ``attempts`` attempts in all.
    The result is checkpointed, so downstream steps never fetch twice.

    ``headers`` and ``params`` (query parameters) go with the requests of their
    endpoint. They may hold access tokens, so the rows keep only the plain url.

    ``landing`` is a folder that all executors share, as a path or URI. With it, every attempt lands there at once.
    A task that is repeated, or a later call with the same folder, takes landed attempts from there and sends only the
    others. Request ids must then be unique; polls that should ask again need a new folder.
    """
    send, headers, params = transport or urllib_transport, headers or {}, params or {}

    def fetch(batches):
        landed = _LandedAttempts(landing) if landing else None
        for pdf in batches:
            out = []
            for req in pdf.itertuples(index=False):
                query = urlencode(params.get(req.endpoint, {}))
                url = req.url + ("&" if "?" in req.url else "?") + query if query else req.url
                for attempt in range(1, attempts + 1):
                    name = f"{req.request_id}-{attempt}"
                    answer = known = landed.read(name) if landed else None
                    if not known:
                        sent = dt.datetime.utcnow()
                        status, body, error = send(url, timeout, headers.get(req.endpoint, {}))
                        answer = sent, dt.datetime.utcnow(), status, body, error
                        if landed:
                            landed.write(name, *answer)
                    out.append((req.request_id, req.run_id, req.endpoint, req.url, attempt, *answer))
                    if answer[2] == 200:
                        break
                    if retry_delay and not known:
                        time.sleep(retry_delay)
            yield pd.DataFrame(out, columns=["request_id", "run_id", "endpoint", "url", "attempt",
                                             "requested_at", "landed_at", "status", "body", "error"])

    fetched = (requests.select("request_id", "run_id", "endpoint", "url")
               .repartition(concurrency).mapInPandas(fetch, ATTEMPT_SCHEMA))
    # Land the attempts once: a later recomputation must not send the requests again.
    return materialize(fetched)


#: Query parameters of the price services.
PRICE_PARAMS = {"crypto": {"ids": "bitcoin,ethereum", "vs_currencies": "usd"}}


def poll_price_endpoints(requests: DataFrame, gold_token: str, transport: Transport | None = None,
                         landing: str | None = None) -> DataFrame:
    """Send gold, coin and rate requests with what each service needs: three attempts of 10 seconds at most.

    The gold service takes its access token as a header; it appears in no returned column.
    With a ``landing`` folder, a poll that was cut off goes on where it stopped.
    """
    return fetch_responses(requests, transport, timeout=10.0, attempts=3,
                           headers={"gold": {"x-access-token": gold_token}}, params=PRICE_PARAMS, landing=landing)
