"""Fetching activity pages from the fitness service, distributed by account.

``ActivityApiClient`` fetches one page with an OAuth refresh-token flow,
retries and rate-limit handling. ``fetch_pages`` runs it on the executors:
requests are hash-partitioned by account, each task fetches its accounts'
pages in order with one client per account (one token, one rate budget), and
the responses come back as rows ``(account, page, per_page, status, body,
attempts, token_refreshes, waited_seconds, fetched_at)``.

The transport is pluggable: the default speaks HTTPS with ``urllib``.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Response from a transport: HTTP status, headers, body text.
Response = tuple[int, dict[str, str], str]
Transport = Callable[[str, str, dict[str, str], dict[str, str]], Response]

FETCH_SCHEMA = (
    "account string, page int, per_page int, status int, body string, attempts int, "
    "token_refreshes int, waited_seconds double, fetched_at timestamp"
)


def urllib_transport(method: str, url: str, headers: dict[str, str], params: dict[str, str]) -> Response:
    """HTTPS with certificate verification; GET sends params in the query, POST as a form."""
    data = None
    if method == "GET":
        url = url + ("&" if "?" in url else "?") + urllib.parse.urlencode(params)
    else:
        data = urllib.parse.urlencode(params).encode()
    req = urllib.request.Request(url, data=data, headers=headers, method=method)
    try:
        with urllib.request.urlopen(req, timeout=60) as resp:
            return resp.status, dict(resp.headers.items()), resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, dict(err.headers.items()), err.read().decode("utf-8", errors="replace")


@dataclass
class ActivityApiClient:
    """One account's session with the activities endpoint."""

    token_url: str
    activities_url: str
    client_id: str
    client_secret: str
    refresh_token: str
    transport: Transport = urllib_transport
    max_attempts: int = 5
    backoff_seconds: float = 2.0
    sleep: Callable[[float], None] = time.sleep
    access_token: str | None = None
    token_refreshes: int = 0
    waited: float = field(default=0.0)

    def refresh(self) -> None:
        """Trade the refresh token for a new access token."""
        status, _, body = self.transport(
            "POST",
            self.token_url,
            {},
            {
                "client_id": self.client_id,
                "client_secret": self.client_secret,
                "refresh_token": self.refresh_token,
                "grant_type": "refresh_token",
            },
        )
        if status != 200:
            raise PermissionError(f"token refresh failed with HTTP {status}")
        doc = json.loads(body)
        self.access_token = doc["access_token"]
        self.refresh_token = doc.get("refresh_token", self.refresh_token)
        self.token_refreshes += 1

    def _wait(self, seconds: float) -> None:
        self.waited += seconds
        self.sleep(seconds)

    def fetch_page(self, page: int, per_page: int) -> tuple[int, str, int]:
        """Fetch one page; returns (status, body, attempts).

        401 refreshes the token once per attempt, 429 waits for the advertised
        reset (or backs off), 5xx backs off; other statuses are final.
        """
        if self.access_token is None:
            self.refresh()
        status, body = 0, ""
        for attempt in range(1, self.max_attempts + 1):
            status, headers, body = self.transport(
                "GET",
                self.activities_url,
                {"Authorization": f"Bearer {self.access_token}"},
                {"page": str(page), "per_page": str(per_page)},
            )
            if status == 200:
                return status, body, attempt
            if status == 401:
                self.refresh()
            elif status == 429:
                retry_after = headers.get("Retry-After")
                self._wait(float(retry_after) if retry_after else self.backoff_seconds * 2 ** (attempt - 1))
            elif 500 <= status < 600:
                self._wait(self.backoff_seconds * 2 ** (attempt - 1))
            else:
                return status, body, attempt
        return status, body, self.max_attempts


def fetch_pages(
    requests: DataFrame, client_for: Callable[[str], ActivityApiClient], partitions: int | None = None
) -> DataFrame:
    """Fetch ``(account, page, per_page)`` requests on the executors.

    ``client_for(account)`` builds a client (credentials, transport) on the
    executor; it must be picklable. Requests are partitioned by account and
    sorted by page, so one account's pages share a client and a rate budget.
    """
    parts = partitions or requests.sparkSession.sparkContext.defaultParallelism
    ordered = requests.select("account", "page", "per_page").repartition(parts, "account").sortWithinPartitions(
        "account", "page"
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        clients: dict[str, ActivityApiClient] = {}
        for batch in batches:
            out = []
            for account, page, per_page in batch[["account", "page", "per_page"]].itertuples(index=False):
                client = clients.get(account)
                if client is None:
                    client = clients[account] = client_for(account)
                before_refresh, before_wait = client.token_refreshes, client.waited
                status, body, attempts = client.fetch_page(int(page), int(per_page))
                out.append(
                    {
                        "account": account,
                        "page": int(page),
                        "per_page": int(per_page),
                        "status": int(status),
                        "body": body,
                        "attempts": int(attempts),
                        "token_refreshes": client.token_refreshes - before_refresh,
                        "waited_seconds": float(client.waited - before_wait),
                        "fetched_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)).tz_localize(None),
                    }
                )
            yield pd.DataFrame(out, columns=[c.split()[0] for c in FETCH_SCHEMA.split(", ")])

    return ordered.mapInPandas(run, FETCH_SCHEMA)


def fetch_plan(accounts: DataFrame) -> DataFrame:
    """Requests for every enabled account: pages 1..``pages`` of ``per_page`` records."""
    return accounts.where(F.col("enabled") & (F.col("pages") >= 1)).select(
        "account", "athlete_id", F.explode(F.sequence(F.lit(1), F.col("pages"))).alias("page"), "per_page"
    )
