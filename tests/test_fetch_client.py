import json

from stridespark.plans.fetch import fetch_schedule_plan
from stridespark.sources.api import ActivityApiClient, fetch_pages
from tests.compare import duck


class Scripted:
    """Made-up service for the test: answers token posts and serves scripted page responses."""

    def __init__(self, responses):
        self.responses = list(responses)
        self.calls = []

    def __call__(self, method, url, headers, params):
        self.calls.append((method, headers.get("Authorization"), dict(params)))
        if method == "POST":
            return 200, {}, json.dumps({"access_token": f"token-{len(self.calls)}"})
        return self.responses.pop(0)


def client(transport, **kw):
    waits = []
    c = ActivityApiClient("t", "a", "id", "secret", "refresh", transport=transport, sleep=waits.append, **kw)
    return c, waits


def test_expired_token_is_refreshed_and_retried():
    t = Scripted([(401, {}, "{}"), (200, {}, "[]")])
    c, _ = client(t)
    assert c.fetch_page(1, 30) == (200, "[]", 2)
    assert c.token_refreshes == 2
    tokens = [h for m, h, _ in t.calls if m == "GET"]
    assert tokens[0] != tokens[1]


def test_rate_limit_waits_for_advertised_reset():
    t = Scripted([(429, {"Retry-After": "7"}, "{}"), (500, {}, ""), (200, {}, "[{}]")])
    c, waits = client(t, backoff_seconds=1.0)
    assert c.fetch_page(2, 50) == (200, "[{}]", 3)
    assert waits == [7.0, 2.0]


def test_gives_up_after_max_attempts_and_passes_final_errors():
    t = Scripted([(500, {}, "")] * 3)
    c, _ = client(t, max_attempts=3)
    assert c.fetch_page(1, 30)[0] == 500
    t = Scripted([(404, {}, "missing")])
    c, _ = client(t)
    assert c.fetch_page(1, 30) == (404, "missing", 1)


def test_requests_carry_page_and_size():
    t = Scripted([(200, {}, "[]")])
    c, _ = client(t)
    c.fetch_page(3, 200)
    assert t.calls[-1][2] == {"page": "3", "per_page": "200"}


def test_fetch_pages_runs_on_executors(spark):
    requests = spark.createDataFrame(
        [("a1", 1, 30), ("a1", 2, 30), ("b2", 1, 50)], "account string, page int, per_page int"
    )

    def client_for(account):
        return ActivityApiClient(
            "t", "a", "id", "s", "r",
            transport=lambda m, u, h, p: (200, {}, json.dumps({"access_token": "x"}))
            if m == "POST" else (200, {}, json.dumps([{"id": int(p["page"])}])),
            sleep=lambda s: None,
        )

    rows = sorted(tuple(r) for r in fetch_pages(requests, client_for).select("account", "page", "status", "body").collect())
    assert rows == [("a1", 1, 200, '[{"id": 1}]'), ("a1", 2, 200, '[{"id": 2}]'), ("b2", 1, 200, '[{"id": 1}]')]


def test_schedule_has_a_request_for_each_page_of_enabled_accounts(spark, small_dir):
    got = sorted(tuple(r) for r in fetch_schedule_plan(spark, small_dir).collect())
    _, rows = duck(
        small_dir,
        "SELECT account, athlete_id, unnest(range(1, pages + 1))::INT AS page, per_page FROM accounts WHERE enabled AND pages >= 1",
    )
    assert got == sorted(rows)
