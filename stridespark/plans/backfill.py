"""Filling the days that the daily ingest missed from the recorded fetch runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridespark.functions.text import snapshot_day
from stridespark.operators import pages as page_ops
from stridespark.operators import snapshots as ops
from stridespark.plans.inputs import inputs
from stridespark.session import fresh_work_path, stored
from stridespark.sinks.files import list_folders, path_exists
from stridespark.sinks.flat import write_flat_snapshots


def landing_gap_backfill(spark: SparkSession, data_dir: str, landing: str | None = None) -> DataFrame:
    """Write a CSV snapshot for every fetch run of a day without one, and report what each such day gained.

    A run counts by the day in its stamp, whenever its pages were fetched, if any of its
    records is usable. Snapshots that ``landing`` already holds count as listed, so a second
    run finds nothing to do; existing snapshots are never touched. ``new_activities`` are ids
    that no listed snapshot holds. Days that no run can fill are reported with zeros.
    """
    inp = inputs(spark, data_dir)
    root = landing or fresh_work_path(spark, "landing")
    listed = inp.snapshot_files.select("entry")
    if path_exists(spark, root):
        listed = listed.union(spark.createDataFrame([(name,) for name in list_folders(spark, root)], "entry string"))
    candidates = ops.candidate_snapshots(listed)
    missing = stored(ops.missing_snapshot_days(candidates))

    # Whole runs are chosen before any body is parsed.
    run_day = F.when(F.col("run_stamp").rlike(r"\A[0-9]{14}\z"), snapshot_day("run_stamp"))
    pages = inp.api_pages.withColumn("day", run_day).join(missing, "day", "left_semi").drop("day")
    records = stored(page_ops.page_records(page_ops.counted_attempts(pages)).select("run_stamp", "record"))
    write_flat_snapshots(records, root)

    ids = records.select(run_day.alias("day"), "run_stamp", F.try_variant_get("record", "$.id", "bigint").alias("id"))
    per_id = ids.groupBy("day", "id").agg(F.count("*").alias("rows"))
    known = ops.candidate_rows(inp.snapshot_rows.select("entry", "id"), candidates).select("id").distinct()
    gained = (
        per_id.join(known.withColumn("known", F.lit(True)), "id", "left")
        .groupBy("day")
        .agg(
            F.sum("rows").alias("rows"),
            F.count("id").alias("activities"),
            F.count_if(F.col("id").isNotNull() & F.col("known").isNull()).alias("new_activities"),
        )
    )
    runs = ids.groupBy("day").agg(F.count_distinct("run_stamp").alias("snapshots"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("snapshots", "rows", "activities", "new_activities")]
    return missing.join(runs, "day", "left").join(gained, "day", "left").select("day", *counts)
