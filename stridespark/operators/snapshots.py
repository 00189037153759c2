"""Choosing snapshots from a listing of the landing folder.

A candidate is an entry whose name starts with ``my_activity_data``, ends with
``.csv`` (both case-sensitive) and holds 14 consecutive digits; the first such
run is its stamp. Stamps compare as text. Snapshot order is by stamp, and at
equal stamps the smaller entry counts as the later snapshot, so the newest
snapshot is the greatest stamp with the smallest entry among equals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridespark.functions.text import parse_start_date, readable_start_date, snapshot_day, snapshot_stamp

SNAPSHOT_PREFIX = "my_activity_data"
SNAPSHOT_SUFFIX = ".csv"
OUTPUT_PREFIX = "transformed_activity_data"


class NoSnapshotError(LookupError):
    """Raised when the landing folder holds no candidate snapshot."""


def snapshot_name_filter(
    manifest: DataFrame, prefix: str = SNAPSHOT_PREFIX, suffix: str = SNAPSHOT_SUFFIX
) -> DataFrame:
    """Listing rows whose entry starts with ``prefix`` and ends with ``suffix`` (case-sensitive)."""
    entry = F.col("entry")
    return manifest.where(entry.startswith(prefix) & entry.endswith(suffix))


def candidate_snapshots(
    files: DataFrame, prefix: str = SNAPSHOT_PREFIX, suffix: str = SNAPSHOT_SUFFIX
) -> DataFrame:
    """``(entry, stamp)`` for every candidate entry of a listing."""
    return (
        snapshot_name_filter(files.select("entry"), prefix, suffix)
        .distinct()
        .withColumn("stamp", snapshot_stamp("entry"))
        .where(F.col("stamp").isNotNull())
    )


def with_snapshot_order(candidates: DataFrame) -> DataFrame:
    """Add ``seq``, a struct that sorts candidates in snapshot order.

    ``seq = (stamp, tie)`` where ``tie`` ranks entries sharing a stamp so that
    the smaller entry is later. The window is partitioned by stamp, so it never
    gathers the listing into one task.
    """
    tie = F.row_number().over(Window.partitionBy("stamp").orderBy(F.col("entry").desc()))
    return candidates.withColumn("seq", F.struct(F.col("stamp"), tie.alias("tie")))


def latest_snapshot(candidates: DataFrame) -> DataFrame:
    """The newest candidate as a one-row DataFrame (top-1, no full sort)."""
    return candidates.orderBy(F.col("stamp").desc(), F.col("entry").asc()).limit(1)


def latest_entry(candidates: DataFrame) -> str:
    """Name of the newest candidate; only that one row reaches the driver."""
    row = latest_snapshot(candidates).select("entry").first()
    if row is None:
        raise NoSnapshotError("no candidate snapshot in the landing listing")
    return row["entry"]


def candidate_rows(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Snapshot rows of candidate entries, each tagged with the candidate's columns.

    The candidate side is one row per snapshot file; it is broadcast only after
    its size is checked.
    """
    return rows.join(candidates, on="entry", how="inner")


def snapshot_files_summary(files: DataFrame, rows: DataFrame, entry: str) -> DataFrame:
    """One row for ``entry``: its stamp, files listed under it and rows read from it."""
    marks = (
        files.where(F.col("entry") == entry)
        .select(F.lit(1).alias("f"), F.lit(0).alias("r"))
        .unionByName(rows.where(F.col("entry") == entry).select(F.lit(0).alias("f"), F.lit(1).alias("r")))
    )
    return (
        marks.agg(F.sum("f").alias("files"), F.sum("r").alias("rows"))
        .select(
            F.lit(entry).alias("entry"),
            snapshot_stamp(F.lit(entry)).alias("stamp"),
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def output_file_check(files: DataFrame, prefix: str = OUTPUT_PREFIX) -> DataFrame:
    """Per curated output folder: how many CSV parts it holds, and the part when exactly one."""
    is_csv = F.col("path").endswith(".csv")
    return (
        files.where(F.col("entry").startswith(prefix))
        .groupBy("entry")
        .agg(
            F.count(F.when(is_csv, 1)).alias("csv_files"),
            F.min(F.when(is_csv, F.col("path"))).alias("first_csv"),
        )
        .select(
            "entry",
            F.col("csv_files").cast("bigint").alias("csv_files"),
            (F.col("csv_files") == 1).alias("ok"),
            F.when(F.col("csv_files") == 1, F.col("first_csv")).alias("csv_path"),
        )
    )


def assert_outputs_ok(checks: DataFrame, entries: list[str]) -> None:
    """Strict mode: fail unless every named output folder holds exactly one CSV part."""
    found = {r["entry"]: r["ok"] for r in checks.where(F.col("entry").isin(entries)).select("entry", "ok").collect()}
    bad = [e for e in entries if not found.get(e, False)]
    if bad:
        raise ValueError(f"output folders without exactly one CSV part: {', '.join(bad)}")


def start_date_check(rows: DataFrame, candidates: DataFrame, newest: str | None) -> DataFrame:
    """Per candidate: its rows, those whose start date can't be read, and whether it has none of these."""
    unreadable = ~readable_start_date("start_date")
    tagged = rows.select("entry", unreadable.alias("bad")).join(candidates.select("entry"), "entry")
    counts = tagged.groupBy("entry").agg(F.count("*").alias("rows"), F.count_if("bad").alias("unreadable"))
    bad = F.coalesce("unreadable", F.lit(0)).cast("bigint")
    return candidates.join(counts, "entry", "left").select(
        "entry", "stamp", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), bad.alias("unreadable"),
        (bad == 0).alias("ok"), F.coalesce(F.col("entry") == F.lit(newest), F.lit(False)).alias("is_newest"),
    )


def missing_snapshot_days(candidates: DataFrame) -> DataFrame:
    """Calendar days between the first and last candidate day with no candidate."""
    days = candidates.select(snapshot_day("stamp").alias("day")).where(F.col("day").isNotNull()).distinct()
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day")).where(
        F.col("day").isNotNull()
    )
    return calendar.join(days, on="day", how="left_anti")


def snapshot_profile(rows: DataFrame, candidates: DataFrame, newest: str | None) -> DataFrame:
    """Per candidate: row, activity, athlete and in-file repeat counts and the start range.

    Counts are pre-aggregated per (entry, id) and (entry, athlete) before the
    per-entry totals, so one very large snapshot never lands in one task whole.
    """
    tagged = rows.join(candidates.select("entry"), on="entry", how="inner")
    start = parse_start_date("start_date")
    per_id = tagged.groupBy("entry", "id").agg(
        F.count(F.lit(1)).alias("n"), F.min(start).alias("lo"), F.max(start).alias("hi")
    )
    per_entry = per_id.groupBy("entry").agg(
        F.sum("n").alias("rows"),
        F.count("id").alias("activities"),
        F.count(F.when((F.col("n") > 1) & F.col("id").isNotNull(), 1)).alias("repeated_ids"),
        F.min("lo").alias("first_start"),
        F.max("hi").alias("last_start"),
    )
    athletes = (
        tagged.select("entry", "athlete_id").distinct().groupBy("entry").agg(F.count("athlete_id").alias("athletes"))
    )
    return (
        candidates.join(per_entry, on="entry", how="left")
        .join(athletes, on="entry", how="left")
        .select(
            "entry",
            "stamp",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("activities", F.lit(0)).cast("bigint").alias("activities"),
            F.coalesce("athletes", F.lit(0)).cast("bigint").alias("athletes"),
            F.coalesce("repeated_ids", F.lit(0)).cast("bigint").alias("repeated_ids"),
            "first_start",
            "last_start",
            (F.col("entry") == F.lit(newest)).alias("is_newest")
            if newest is not None
            else F.lit(False).alias("is_newest"),
        )
    )
