"""Publishing snapshots atomically into a landing folder.

All snapshots of a batch are written in one Spark job into a staging folder
(one sub-folder per snapshot, with ``_SUCCESS`` once the job commits). Only
then is each sub-folder renamed to its final name in the landing folder.
A reader listing the landing folder therefore sees either no snapshot or a
complete one, never a half-written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridespark.operators.snapshots import candidate_snapshots
from stridespark.plans.inputs import inputs
from stridespark.session import fresh_work_path
from stridespark.sinks.files import list_folders, publish, write_csv
from stridespark.sources.landing import file_manifest, read_snapshot_csv


def publish_snapshots(spark: SparkSession, rows: DataFrame, landing: str, staging: str) -> list[str]:
    """Write ``rows`` grouped by ``entry`` to ``staging``, then rename each into ``landing``."""
    write_csv(rows, staging, partition_by=["entry"])
    entries = [d.split("=", 1)[1] for d in list_folders(spark, staging) if d.startswith("entry=")]
    return [publish(spark, f"{staging}/entry={e}", f"{landing.rstrip('/')}/{e}") for e in entries]


def published_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Per snapshot in the landing folder: part files and rows read back."""
    manifest = file_manifest(spark, landing)
    parts = manifest.groupBy("entry").agg(F.count(F.lit(1)).alias("part_files"))
    rows = (
        read_snapshot_csv(spark, landing.rstrip("/") + "/*/*.csv")
        .select(F.regexp_extract(F.input_file_name(), r"/([^/]+)/[^/]+$", 1).alias("entry"))
        .groupBy("entry")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return parts.join(rows, "entry", "left").select(
        "entry", F.col("part_files").cast("bigint"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def atomic_snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every candidate snapshot's rows into a fresh landing folder and list what readers see."""
    inp = inputs(spark, data_dir)
    cands = candidate_snapshots(inp.snapshot_files).select("entry")
    rows = inp.snapshot_rows.join(cands, "entry", "left_semi")
    base = fresh_work_path(spark, "atomic_snapshot_publish")
    publish_snapshots(spark, rows, f"{base}/landing", f"{base}/staging")
    return published_summary(spark, f"{base}/landing")
