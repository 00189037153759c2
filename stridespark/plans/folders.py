"""The ingest, curate and explore flow over real landing folders.

* ``ingest_pipeline``: fetched pages -> decoded records -> flattened rows
  (nested leaves joined with ``_``, arrays as text) -> a CSV snapshot, or the
  records unflattened -> a JSON Lines snapshot; published atomically.
* ``curate_pipeline``: list the landing folder, pick the newest CSV snapshot,
  read it with declared types bound by column name, curate, overwrite ``out``.
* ``explore_pipeline``: read the curated folder back and answer the dashboard's
  questions for a date range and an optional picked label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridespark.operators import explore as ops
from stridespark.operators.curate import curate
from stridespark.operators.snapshots import candidate_snapshots, latest_entry
from stridespark.session import use_utc
from stridespark.sinks.files import assert_not_an_input, json_lines_snapshot_sink, write_csv
from stridespark.sinks.flat import flat_table, read_headers, write_flat_snapshots
from stridespark.sources.landing import file_manifest, read_curated_csv, read_snapshot_csv
from stridespark.sources.pages import json_records_decode


def ingest_pipeline(pages: DataFrame, root: str, stamp: str, fmt: str = "csv") -> str | None:
    """Decode ``(account, page, body)`` pages and publish them with all their fields as one snapshot under ``root``.

    Returns the snapshot's path, or None if a CSV snapshot would hold no record.
    """
    use_utc(pages.sparkSession)
    records = json_records_decode(pages, schema=None)
    if fmt == "csv":
        groups = write_flat_snapshots(records.select(F.lit(stamp).alias("run_stamp"), "record"), root)
        return f"{root.rstrip('/')}/{groups[0].entries[0]}" if groups else None
    if fmt == "json":
        return json_lines_snapshot_sink(records.select(F.to_json("record").alias("line")), "line", root, stamp)
    raise ValueError("fmt must be 'csv' or 'json'")


def curate_pipeline(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Curate the newest CSV snapshot found under ``root`` into ``out`` and return the curated rows."""
    assert_not_an_input(out, [root])
    manifest = file_manifest(spark, root)
    entry = latest_entry(candidate_snapshots(manifest))
    parts = [r["path"] for r in manifest.where((F.col("entry") == entry) & F.col("path").endswith(".csv")).select("path").collect()]
    curated = curate(read_snapshot_csv(spark, parts))
    write_csv(curated, out)
    return curated


def landing_csv_table(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Register all CSV snapshots in ``root`` as catalog name ``name``, whatever their headers.

    Snapshots are files or folders of parts whose names end in ``.csv``. Columns are matched
    by name and read as text; ``entry`` names the snapshot each row came from.
    """
    entries = [r.entry for r in file_manifest(spark, root).where("endswith(entry, '.csv')").select("entry").distinct().collect()]
    return flat_table(spark, name, root, read_headers(spark, root, entries))


def explore_pipeline(spark: SparkSession, folder: str, start=None, end=None, label: str | None = None,
                     end_mode: str = "day") -> dict[str, DataFrame]:
    """The dashboard's views of a curated folder: preview, bounds, filtered rows, labels, lookup."""
    curated = read_curated_csv(spark, folder)
    filtered = ops.with_labels(ops.date_range_filter(curated, start, end, end_mode))
    return {
        "preview": ops.preview(curated),
        "bounds": ops.date_bounds(curated),
        "filtered": filtered,
        "labels": ops.distinct_labels(filtered),
        "lookup": ops.activity_lookup(filtered, label),
    }
