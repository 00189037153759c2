"""Erasing athletes who left from the snapshots, the fetched pages and the activity history.

What remains is written beside the stored tables, which stay as they are until their owner
replaces them. A run that failed therefore loses nothing and can simply be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridespark.plans.history import settled_history
from stridespark.plans.inputs import Inputs, inputs
from stridespark.session import fresh_work_path
from stridespark.sinks.files import clustered_for_write


class TraceLeftError(AssertionError):
    """Raised when the remaining data still holds something of an erased athlete."""


@dataclass
class Remaining:
    """The stored data without the erased athletes, and the snapshots that had to be rewritten for it."""

    snapshot_rows: DataFrame
    api_pages: DataFrame
    history: DataFrame
    rewritten: DataFrame


def athletes_who_left(accounts: DataFrame) -> DataFrame:
    """``athlete_id`` of every athlete none of whose accounts is enabled."""
    enabled = accounts.groupBy("athlete_id").agg(F.max("enabled").alias("enabled"))
    return enabled.where(~F.col("enabled") & F.col("athlete_id").isNotNull()).select("athlete_id")


def write_remaining(inp: Inputs, left: DataFrame, history: DataFrame, path: str) -> Remaining:
    """Write all data but that of the athletes in ``left`` (``athlete_id``) to ``path``.

    Only snapshots that hold rows of these athletes are written again, each into a folder of
    its own; the rows of all others are read from where they lie. Pages go with the account
    they were fetched for.
    """
    spark, rows, pages = inp.spark, inp.snapshot_rows, inp.api_pages

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    touched = written(rows.join(left, "athlete_id", "left_semi").select("entry").distinct(), "rewritten")
    cleaned = rows.join(touched, "entry", "left_semi").join(left, "athlete_id", "left_anti").select(rows.columns)
    parts = clustered_for_write(cleaned.withColumn("snapshot", F.col("entry")), ["snapshot"])
    parts.write.mode("overwrite").partitionBy("snapshot").parquet(f"{path}/snapshot_rows")
    kept = rows.join(touched, "entry", "left_anti").select(rows.columns)
    again = spark.read.schema(cleaned.schema).parquet(f"{path}/snapshot_rows").select(rows.columns)
    theirs = inp.accounts.join(left, "athlete_id", "left_semi").select("account")
    return Remaining(
        snapshot_rows=kept.unionByName(again),
        api_pages=written(pages.join(theirs, "account", "left_anti").select(pages.columns), "api_pages"),
        history=written(history.join(left, "athlete_id", "left_anti").select(history.columns), "history"),
        rewritten=touched,
    )


def assert_erased(remaining: Remaining, left: DataFrame, accounts: DataFrame) -> None:
    """Fail if the remaining data holds a snapshot row, a page or a history row of these athletes."""
    theirs = accounts.join(left, "athlete_id", "left_semi").select("account")
    for name, found in (
        ("snapshot rows", remaining.snapshot_rows.join(left, "athlete_id", "left_semi")),
        ("pages", remaining.api_pages.join(theirs, "account", "left_semi")),
        ("history", remaining.history.join(left, "athlete_id", "left_semi")),
    ):
        if not found.isEmpty():
            raise TraceLeftError(f"the remaining {name} still hold erased athletes")


def erasure_report(inp: Inputs, left: DataFrame, history: DataFrame) -> DataFrame:
    """Per athlete in ``left``: the accounts, snapshots, rows, activities, pages and history rows stored of them."""
    # Counted by (snapshot, id) first, so an athlete with very many rows doesn't land in one task whole.
    held = inp.snapshot_rows.join(left, "athlete_id", "left_semi").groupBy("athlete_id", "entry", "id").agg(F.count("*").alias("n"))
    rows = held.groupBy("athlete_id").agg(
        F.count_distinct("entry").alias("snapshots"), F.sum("n").alias("rows"), F.count_distinct("id").alias("activities")
    )
    fetched = inp.api_pages.groupBy("account").agg(F.count("*").alias("n"))
    accounts = inp.accounts.join(fetched, "account", "left").groupBy("athlete_id")
    accounts = accounts.agg(F.count("*").alias("accounts"), F.sum("n").alias("pages"))
    merged = history.groupBy("athlete_id").agg(F.count("*").alias("history_rows"))
    report = left
    for part in (accounts, rows, merged):
        report = report.join(part, "athlete_id", "left")
    columns = ["accounts", "snapshots", "rows", "activities", "pages", "history_rows"]
    return report.select("athlete_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in columns])


def athlete_erasure(spark: SparkSession, data_dir: str, left: list[int] | None = None, out: str | None = None) -> DataFrame:
    """Write the stored data without the athletes in ``left`` and certify for each what was removed.

    By default these are the athletes none of whose accounts is enabled. The job fails
    if what it wrote still holds a trace of them.
    """
    inp = inputs(spark, data_dir)
    path = out or fresh_work_path(spark, "athlete_erasure")
    gone = athletes_who_left(inp.accounts) if left is None else spark.createDataFrame([(i,) for i in set(left)], "athlete_id long")
    # Cached, not written: a stored copy of the former history would be a trace itself.
    history = settled_history(inp).persist(StorageLevel.MEMORY_AND_DISK)
    assert_erased(write_remaining(inp, gone, history, path), gone, inp.accounts)
    certificate = erasure_report(inp, gone, history)
    certificate.write.mode("overwrite").parquet(f"{path}/certificate")
    history.unpersist()
    return spark.read.schema(certificate.schema).parquet(f"{path}/certificate")
