"""Session settings and shared folders.

Every job pins the session time zone to UTC: activity starts, snapshot stamps
and date bounds are all UTC instants.

Jobs that write (curated output, history tables, snapshots) write under a work
root. It comes from ``spark.stridespark.work.dir`` when set, else from a folder
next to the cluster's checkpoint directory (``spark.checkpoint.dir``). Only
when neither is configured - a local session, as in tests - a checkpoint folder
of our own is created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.stridespark.work.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, accept JSON objects that repeat a key, and return the session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, registering a local one only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="stridespark-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession) -> str:
    """Root folder for the outputs this package writes."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/") + "/stridespark-work"
    spark.conf.set(WORK_DIR_CONF, root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the work root."""
    return "/".join([work_root(spark), *[p.strip("/") for p in parts]])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the work root that no earlier call has used."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to a fresh folder under the work root and read them back, which cuts their lineage."""
    path = fresh_work_path(rows.sparkSession, "stored")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
