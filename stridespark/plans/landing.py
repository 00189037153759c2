"""Jobs over the landing folder's listing: output checks, gaps, profiles, catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridespark.functions.text import readable_start_date
from stridespark.operators import snapshots as ops
from stridespark.plans.inputs import inputs
from stridespark.session import fresh_work_path, work_path
from stridespark.sinks.catalog import append_new_rows, create_table_if_absent, external_table
from stridespark.sinks.keyed import folder_table

LANDING_TABLE = "landing_snapshot_rows"
LANDING_FILES_TABLE = "landing_snapshot_files"
CSV_SNAPSHOTS_VIEW = "landing_csv_snapshots"
WAREHOUSE_TABLE = "raw.global_activity"
STAGE_COLUMNS = ["entry", "id", "name", "distance", "moving_time", "elapsed_time", "start_date", "kudos_count", "athlete_id"]


def output_file_check(spark: SparkSession, data_dir: str, strict_for: list[str] | None = None) -> DataFrame:
    """Per curated output folder, its CSV part count and the part when exactly one.

    ``strict_for`` names folders the dashboard reads; the job fails unless each
    holds exactly one CSV part.
    """
    inp = inputs(spark, data_dir)
    checks = ops.output_file_check(inp.snapshot_files)
    if strict_for:
        ops.assert_outputs_ok(checks, strict_for)
    return checks


def missing_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without a candidate snapshot between the first and the last snapshot day."""
    inp = inputs(spark, data_dir)
    return ops.missing_snapshot_days(ops.candidate_snapshots(inp.snapshot_files))


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate snapshot: rows, activities, athletes, in-file repeats and start range."""
    inp = inputs(spark, data_dir)
    cands = ops.candidate_snapshots(inp.snapshot_files)
    newest = ops.latest_entry(cands)
    return ops.snapshot_profile(inp.snapshot_rows, cands, newest)


class UnreadableStartError(ValueError):
    """Raised when the newest snapshot holds start dates that can't be read."""


def start_date_strict_check(spark: SparkSession, data_dir: str, strict: bool = False, quarantine_to: str | None = None) -> DataFrame:
    """Per candidate snapshot, the rows whose start date can't be read and so would vanish from every date filter.

    These rows go to a quarantine folder with their text. With ``strict`` the job fails
    if the snapshot that the curate job reads has any.
    """
    inp = inputs(spark, data_dir)
    cands = ops.candidate_snapshots(inp.snapshot_files)
    bad = ops.candidate_rows(inp.snapshot_rows.where(~readable_start_date("start_date")), cands)
    folder = quarantine_to or work_path(spark, "start_date_strict_check", folder_table("quarantine", data_dir))
    bad.write.mode("overwrite").parquet(folder)
    newest = ops.latest_snapshot(cands).select("entry").first()
    checks = ops.start_date_check(inp.snapshot_rows, cands, newest and newest.entry)
    if strict and (row := checks.where("is_newest and not ok").first()):
        raise UnreadableStartError(f"{row.unreadable} start dates of {row.entry} can't be read; see {folder}")
    return checks


def external_stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All CSV snapshot files of the landing folder under one lasting catalog name.

    ``landing_csv_snapshots`` is a catalog view with all columns of the stored
    snapshots, limited to entries listed with a name that ends in ``.csv``.
    """
    inp = inputs(spark, data_dir)
    external_table(spark, LANDING_TABLE, inp.path("snapshot_rows"), "parquet")
    external_table(spark, LANDING_FILES_TABLE, inp.path("snapshot_files"), "parquet")
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW {CSV_SNAPSHOTS_VIEW} AS
        SELECT r.* FROM {LANDING_TABLE} r
        LEFT SEMI JOIN {LANDING_FILES_TABLE} f ON r.entry = f.entry AND endswith(f.entry, '.csv')
        """
    )
    return spark.table(CSV_SNAPSHOTS_VIEW).select(*STAGE_COLUMNS)


def load_global_activity(spark: SparkSession, data_dir: str, table: str = WAREHOUSE_TABLE) -> DataFrame:
    """Create the warehouse placeholder table if absent and append the staged rows.

    An existing table keeps its rows. The table remembers the rows it was loaded with,
    so a load that is run again adds only what the staged files gained since.
    """
    inp = inputs(spark, data_dir)
    create_table_if_absent(spark, table, location=fresh_work_path(spark, "warehouse", "global_activity"))
    append_new_rows(inp.global_activity, table, fresh_work_path(spark, "warehouse", "global_activity_loads"))
    return spark.table(table)
