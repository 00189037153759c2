"""Fetch jobs: plan the page requests of all accounts and fetch them from the fitness service.

Fetching runs on the executors with token refresh, retries and rate-limit waits
(see ``stridespark.sources.api``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stridespark.plans.inputs import inputs
from stridespark.sources.api import ActivityApiClient, fetch_pages, fetch_plan


def fetch_schedule_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page requests that a live fetch issues for every enabled account."""
    return fetch_plan(inputs(spark, data_dir).accounts).select("account", "athlete_id", "page", "per_page")


def fetch_accounts(spark: SparkSession, data_dir: str, client_for: Callable[[str], ActivityApiClient]) -> DataFrame:
    """Fetch every enabled account's pages with live clients built by ``client_for``."""
    inp = inputs(spark, data_dir)
    return fetch_pages(fetch_plan(inp.accounts), client_for)
