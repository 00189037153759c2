"""File sinks for snapshots and curated output, and atomic publishing.

Writers never replace a folder the same job reads from, and a snapshot is
written to a staging folder first and moved under its final name only when
complete, so a reader listing the landing folder never picks a half-written one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridespark.schemas import CSV_OPTIONS


def _norm(path: str) -> str:
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            path = path[len(scheme):]
    return path.rstrip("/")


def assert_not_an_input(out: str, inputs: list[str]) -> None:
    """Refuse to overwrite a path the job reads (or a folder holding one)."""
    o = _norm(out)
    for src in inputs:
        s = _norm(src)
        if s == o or s.startswith(o + "/") or o.startswith(s + "/"):
            raise ValueError(f"refusing to overwrite {out!r}: the job reads {src!r}")


def text_safe(df: DataFrame) -> DataFrame:
    """Turn array and struct columns into text so a CSV sink accepts them.

    Numeric arrays print as ``[1.5, 2.5]``; other nested values become JSON.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.NumericType):
            cols.append(F.col(f"`{f.name}`").cast("string").alias(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def clustered_for_write(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Cluster rows by the output partition columns before a partitioned write.

    The REBALANCE hint lets adaptive execution split a very large partition
    value over several tasks and pack small ones together, so each output
    folder gets a few well-sized files instead of one file per task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_csv(df: DataFrame, path: str, single_file: bool = False, partition_by: list[str] | None = None) -> str:
    """Overwrite ``path`` with CSV in the shared dialect (header, RFC 4180 quoting).

    ``single_file`` funnels the output into one part for readers that demand
    exactly one file; leave it off for large outputs.
    """
    out = clustered_for_write(text_safe(df), partition_by)
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode("overwrite").options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def write_json_lines(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite ``path`` with JSON Lines, one record per line, nulls kept."""
    writer = clustered_for_write(df, partition_by).write.mode("overwrite").option("ignoreNullFields", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return path


def write_text_lines(df: DataFrame, column: str, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite ``path`` with one line per row holding ``column`` as it is."""
    lines = df.select(*(partition_by or []), F.col(column).alias("value"))
    writer = clustered_for_write(lines, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop-supported file system)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (a listing call, no data read)."""
    fs, p = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def publish(spark: SparkSession, staged: str, final: str) -> str:
    """Move a completely written folder from its staging path to its final name.

    A folder of that name is replaced: it is moved beside the staging path first
    and left there, since it may be someone's only copy. Renames are atomic on HDFS
    and local disks; object stores copy instead, so readers there also check ``_SUCCESS``.
    """
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, final)
    if fs.exists(dst):
        _, aside = _fs(spark, f"{staged.rstrip('/')}-replaced-{uuid.uuid4().hex}")
        if not fs.rename(dst, aside):
            raise OSError(f"could not move {final} aside")
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staged} as {final}")
    return final


def write_and_publish(spark: SparkSession, write, staging_root: str, final: str) -> str:
    """Write with ``write(path)`` into a fresh staging folder, then publish it as ``final``."""
    staged = f"{staging_root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    write(staged)
    return publish(spark, staged, final)


def _staging_for(root: str) -> str:
    return root.rstrip("/") + "_staging"


def csv_snapshot_sink(df: DataFrame, root: str, stamp: str, staging: str | None = None) -> str:
    """Write flat rows as snapshot ``<root>/my_activity_data_<stamp>.csv`` (a folder of parts).

    The rows are written to a staging folder outside ``root`` and published
    by rename once complete.
    """
    final = f"{root.rstrip('/')}/my_activity_data_{stamp}.csv"
    return write_and_publish(df.sparkSession, lambda p: write_csv(df, p), staging or _staging_for(root), final)


def json_snapshot_sink(df: DataFrame, root: str, stamp: str, staging: str | None = None) -> str:
    """Write nested records as JSON Lines snapshot ``<root>/my_activity_data_<stamp>.json``."""
    final = f"{root.rstrip('/')}/my_activity_data_{stamp}.json"
    return write_and_publish(df.sparkSession, lambda p: write_json_lines(df, p), staging or _staging_for(root), final)


def json_lines_snapshot_sink(lines: DataFrame, column: str, root: str, stamp: str, staging: str | None = None) -> str:
    """Write records that are JSON text already as snapshot ``<root>/my_activity_data_<stamp>.json``."""
    final = f"{root.rstrip('/')}/my_activity_data_{stamp}.json"
    return write_and_publish(lines.sparkSession, lambda p: write_text_lines(lines, column, p), staging or _staging_for(root), final)
