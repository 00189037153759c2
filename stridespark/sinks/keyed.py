"""Id-keyed tables that are found by their folder and updated in one step.

A table is a folder of versions, each Parquet bucketed and sorted by the key. An
update reads the newest finished version bucket by bucket, without a shuffle of
that side, merges the incoming rows and writes the next version. A version
counts once its ``_SUCCESS`` file exists, which Spark writes last: a job that dies
halfway leaves the table as it was, and a new process finds the same table
through its folder. The catalog name only points at the newest version.

Earlier versions are left for readers that still use them; remove them by the
storage's own retention rules. A table has one writer at a time.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridespark.sinks.files import list_folders, path_exists

BUCKETS_CONF = "spark.stridespark.table.buckets"


def bucket_count(spark: SparkSession) -> int:
    """Buckets of id-keyed tables: the configured count, else the shuffle partition count,
    so joins on the key line up with the session's shuffles."""
    configured = spark.conf.get(BUCKETS_CONF, None)
    return int(configured or spark.conf.get("spark.sql.shuffle.partitions"))


def latest_per_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (then by the remaining columns)."""
    rest = [c for c in rows.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]))
    return rows.groupBy(key).agg(best.alias("b")).select(key, *[F.col(f"b.{c}").alias(c) for c in rows.columns if c != key])


def folder_table(prefix: str, data_dir: str) -> str:
    """A table name that belongs to one data folder."""
    return f"{prefix}_{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}"


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder name of the newest finished version of the table at ``path``."""
    if not path_exists(spark, path):
        return None
    versions = sorted((v for v in list_folders(spark, path) if v.startswith("v-")), reverse=True)
    return next((v for v in versions if path_exists(spark, f"{path}/{v}/_SUCCESS")), None)


def open_table(spark: SparkSession, name: str, path: str, key: str) -> DataFrame | None:
    """Point catalog name ``name`` at the newest finished version under ``path``; None if there is none."""
    version = newest_version(spark, path)
    if version is None:
        return None
    location = f"{path}/{version}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(location).schema)
    buckets = int(version.split("-")[2])
    release_name(spark, name)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet "
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return spark.table(name)


def release_name(spark: SparkSession, name: str) -> None:
    """Free a catalog name that points at files elsewhere; a table that owns its files is not ours to drop."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"table {name} exists and owns its files")
        spark.sql(f"DROP TABLE {name}")


def write_version(spark: SparkSession, name: str, rows: DataFrame, key: str, path: str) -> DataFrame:
    """Make ``rows`` (one per key) the next version of the table at ``path`` and open it as ``name``."""
    buckets = bucket_count(spark)
    newest = newest_version(spark, path)
    number = int(newest.split("-")[1]) + 1 if newest else 1
    unique = uuid.uuid4().hex
    staged = f"{name}_{unique}"
    (
        rows.repartition(buckets, key)
        .write.bucketBy(buckets, key)
        .sortBy(key)
        .option("path", f"{path}/v-{number:010d}-{buckets}-{unique}")
        .saveAsTable(staged)
    )
    spark.sql(f"DROP TABLE {staged}")  # the name only; the files are the new version
    return open_table(spark, name, path, key)


def replace_rows(spark: SparkSession, name: str, rows: DataFrame, key: str, path: str) -> DataFrame:
    """Put ``rows`` (one per key) into the table at ``path`` in place of stored rows with the same key; others stay."""
    stored = open_table(spark, name, path, key)
    if stored is not None:
        rows = stored.select(rows.columns).join(rows.select(key), key, "left_anti").unionByName(rows)
    return write_version(spark, name, rows, key, path)


def upsert(
    spark: SparkSession,
    name: str,
    updates: DataFrame,
    key: str,
    path: str,
    order: list[str] | None = None,
    combine: dict[str, Callable[[Column, Column], Column]] | None = None,
) -> DataFrame:
    """Merge ``updates`` into the table at ``path``, keyed by ``key``, and open it as ``name``.

    With ``order``, the greater version wins per key, stored or incoming. With
    ``combine``, ``updates`` holds one row per key and each value column is made of
    the stored and the incoming value; either is null where its side has no row.
    Merging the same rows again changes nothing as long as ``combine`` allows it.
    """
    if bool(order) == bool(combine):
        raise ValueError("upsert needs either an order or functions to combine")
    incoming = latest_per_key(updates, key, order) if order else updates
    values = [c for c in incoming.columns if c != key]
    stored = open_table(spark, name, path, key)
    if stored is None:
        return write_version(spark, name, incoming, key, path)
    s = stored.select(key, F.struct(*values).alias("s"))
    both = s.join(incoming.select(key, F.struct(*values).alias("u")), on=key, how="full_outer")
    if combine:
        merged = both.select(key, *[combine[c](F.col(f"s.{c}"), F.col(f"u.{c}")).alias(c) for c in values])
    else:
        ranked = order + [c for c in values if c not in order]
        # greatest() skips a missing side.
        best = F.greatest(*[F.when(F.col(side).isNotNull(), F.struct(*[F.col(f"{side}.{c}") for c in ranked])) for side in "su"])
        merged = both.withColumn("best", best).select(key, *[F.col(f"best.{c}").alias(c) for c in values])
    return write_version(spark, name, merged, key, path)
