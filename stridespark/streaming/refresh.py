"""Incremental refresh of the curated output as snapshot files land.

The landing listing is consumed as a stream (``binaryFile`` over the landing
folder in production, or any stream of listing rows). Each micro-batch looks
only at its new files: when a candidate newer than the newest one seen so far
arrives, the curated output is rebuilt from it; late older snapshots and
non-candidate files change nothing. The stream's checkpoint records which files
were seen; the newest stamp seen is kept beside it, so a restart processes only
new files and still compares against everything seen before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridespark.operators.curate import curate
from stridespark.operators.snapshots import candidate_snapshots, latest_snapshot
from stridespark.schemas import CURATED, MANIFEST
from stridespark.sinks.files import path_exists, path_is_dir, write_csv
from stridespark.sources.landing import conform_snapshot, read_csv_exact

NEWEST_STATE = "newest_seen"

# The fixed schema of Spark's binaryFile source; ``content`` is never selected.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def landing_listing_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream of ``(path, entry, length, modification_time)`` for files landing under ``root``."""
    root = root.rstrip("/")
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", F.col("modificationTime").alias("modification_time"))
    )
    relative = F.substring_index(F.regexp_extract("path", r"^(?:file:)?(.*)$", 1), root + "/", -1)
    return files.select("path", F.split(relative, "/").getItem(0).alias("entry"), "length", "modification_time")


def listing_stream_from_folder(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream listing rows stored as Parquet files in ``folder``, oldest file first."""
    reader = spark.readStream.schema(MANIFEST)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _newer(a: tuple[str, str] | None, b: tuple[str, str] | None) -> bool:
    """Whether candidate ``a`` (stamp, entry) comes after ``b`` in snapshot order."""
    if a is None:
        return False
    if b is None:
        return True
    return a[0] > b[0] or (a[0] == b[0] and a[1] < b[1])


def rows_from_table(rows: DataFrame):
    """Snapshot reader over a table of snapshot rows tagged with ``entry``."""
    return lambda entry: conform_snapshot(rows.where(F.col("entry") == entry).drop("entry"))


def rows_from_folder(spark: SparkSession, root: str):
    """Snapshot reader over a landing folder: the CSV files under ``<root>/<entry>``."""
    from stridespark.sources.landing import read_snapshot_csv

    def read(entry: str) -> DataFrame:
        base = f"{root.rstrip('/')}/{entry}"
        return read_snapshot_csv(spark, base if entry.endswith(".csv") and not path_is_dir(spark, base) else base + "/*.csv")

    return read


def refresh_batch(spark: SparkSession, batch: DataFrame, rows, out: str, state: str) -> None:
    """Rebuild the curated output when this batch brings a newer candidate than any seen.

    ``rows`` is a table of snapshot rows tagged with ``entry``, or a function
    from an entry to its rows (see :func:`rows_from_folder`).
    """
    best = latest_snapshot(candidate_snapshots(batch)).first()
    if best is None:
        return
    incoming = (best["stamp"], best["entry"])
    seen = None
    if path_exists(spark, state):
        row = spark.read.parquet(state).first()
        if row is not None:
            seen = (row["stamp"], row["entry"])
    if not _newer(incoming, seen):
        return
    reader = rows if callable(rows) else rows_from_table(rows)
    write_csv(curate(reader(incoming[1])), out)
    spark.createDataFrame([incoming], "stamp string, entry string").coalesce(1).write.mode("overwrite").parquet(state)


def run_incremental_refresh(
    spark: SparkSession,
    listing: DataFrame,
    rows: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start (and, with ``available_now``, drain) the refresh stream; returns the query handle."""
    state = checkpoint.rstrip("/") + "/" + NEWEST_STATE

    def on_batch(batch: DataFrame, _epoch: int) -> None:
        refresh_batch(spark, batch, rows, out, state)

    writer = listing.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint.rstrip("/") + "/stream")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_refreshed(spark: SparkSession, out: str) -> DataFrame:
    """The refreshed curated output as written (empty text stays empty text)."""
    return read_csv_exact(spark, out.rstrip("/") + "/*.csv", CURATED)
