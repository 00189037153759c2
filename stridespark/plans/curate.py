"""Curate jobs: pick the newest snapshot and turn it into the curated table.

The newest snapshot is resolved first on the small listing (a top-1, one row
to the driver), then the snapshot rows are scanned with an equality filter on
``entry`` that pushes down to the Parquet scan. The curate step is a single
projection, and the curated folder is overwritten with CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridespark.functions.text import coordinate_pair
from stridespark.operators.curate import curate
from stridespark.operators.snapshots import (
    candidate_rows,
    candidate_snapshots,
    latest_entry,
    snapshot_files_summary,
    with_snapshot_order,
)
from stridespark.plans.inputs import Inputs, inputs
from stridespark.schemas import CURATED
from stridespark.session import stored, work_path
from stridespark.sinks.files import assert_not_an_input, write_csv
from stridespark.sources.landing import conform_snapshot, read_csv_exact

CURATED_FOLDER = "transformed_activity_data_final"

# Columns reported by the backfill and per-athlete jobs; their written output
# carries all 23 curated columns.
BACKFILL_COLUMNS = [
    "entry", "stamp", "id", "athlete_id", "name", "start_date", "distance_km", "moving_time_min",
    "elapsed_time_min", "average_speed_km", "max_speed_km", "average_cadence_reelle", "allure_min_km",
]
PER_ATHLETE_COLUMNS = [
    "athlete_id", "entry", "id", "name", "start_date", "distance_km", "moving_time_min",
    "elapsed_time_min", "average_speed_km", "allure_min_km", "kudos_count",
]


def latest_snapshot_rows(inp: Inputs) -> tuple[str, DataFrame]:
    """The newest candidate's entry and its rows bound to the flat schema."""
    entry = latest_entry(candidate_snapshots(inp.snapshot_files))
    rows = inp.snapshot_rows.where(F.col("entry") == entry).drop("entry")
    return entry, conform_snapshot(rows)


def curate_latest(inp: Inputs) -> DataFrame:
    """The curated table of the newest snapshot (lazy, nothing written)."""
    _, rows = latest_snapshot_rows(inp)
    return curate(rows)


def run_curate(inp: Inputs, out_root: str, single_file: bool = False) -> tuple[DataFrame, str]:
    """Curate the newest snapshot and overwrite ``<out_root>/transformed_activity_data_final``."""
    curated = curate_latest(inp)
    folder = f"{out_root.rstrip('/')}/{CURATED_FOLDER}"
    assert_not_an_input(folder, [inp.path("snapshot_rows"), inp.path("snapshot_files")])
    write_csv(curated, folder, single_file=single_file)
    return curated, folder


def curate_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the newest CSV snapshot into the 23-column table and overwrite the output."""
    inp = inputs(spark, data_dir)
    curated, _ = run_curate(inp, work_path(spark, "curate_latest_snapshot"))
    return curated


def latest_snapshot_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the snapshot the curate job reads, with its file and row counts."""
    inp = inputs(spark, data_dir)
    entry = latest_entry(candidate_snapshots(inp.snapshot_files))
    return snapshot_files_summary(inp.snapshot_files, inp.snapshot_rows, entry)


def sql_view_query(spark: SparkSession, data_dir: str, view: str = "activity_data") -> DataFrame:
    """Register the curated activities as a view and select four columns with SQL."""
    inp = inputs(spark, data_dir)
    curate_latest(inp).createOrReplaceTempView(view)
    return spark.sql(f"SELECT name, start_date, distance_km, elapsed_time_min FROM {view}")


def coordinates_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric start/end latitude and longitude per activity of the newest snapshot."""
    inp = inputs(spark, data_dir)
    _, rows = latest_snapshot_rows(inp)
    first = rows.groupBy("id").agg(
        F.min(F.struct("start_latlng", "end_latlng")).alias("c")
    )
    start = coordinate_pair("c.start_latlng")
    end = coordinate_pair("c.end_latlng")
    return first.select(
        "id",
        start["lat"].alias("start_lat"),
        start["lng"].alias("start_lng"),
        end["lat"].alias("end_lat"),
        end["lng"].alias("end_lng"),
    )


def curate_all(inp: Inputs) -> DataFrame:
    """Every candidate snapshot curated, with entry, stamp, id and athlete in front."""
    cands = candidate_snapshots(inp.snapshot_files)
    rows = candidate_rows(conform_snapshot(inp.snapshot_rows), cands)
    return curate(rows, keep=("entry", "stamp", "id", "athlete_id"))


BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("entry", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        *CURATED.fields,
        T.StructField("stamp", T.StringType()),
    ]
)


def curate_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: curate every candidate snapshot and write it partitioned by stamp.

    Returns the written backfill read back with its declared types, so the
    (largest) curate job runs once.
    """
    inp = inputs(spark, data_dir)
    out = work_path(spark, "curate_all_snapshots", "curated_by_stamp")
    assert_not_an_input(out, [inp.path("snapshot_rows")])
    write_csv(curate_all(inp), out, partition_by=["stamp"])
    return read_csv_exact(spark, out, BACKFILL_SCHEMA).select(*BACKFILL_COLUMNS)


def curate_latest_per_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per athlete, their rows of the newest snapshot that holds any of them, curated.

    The choice is a grouped max of the snapshot order per athlete (partially
    aggregated map-side, so a very active athlete does not skew it). It is stored,
    one row per athlete, so the planner knows its size: as long as it is small, the
    rows are filtered in place without shuffling them by a possibly hot (athlete,
    snapshot) key; beyond, adaptive execution splits a hot key.
    """
    inp = inputs(spark, data_dir)
    cands = with_snapshot_order(candidate_snapshots(inp.snapshot_files))
    rows = candidate_rows(conform_snapshot(inp.snapshot_rows), cands)
    chosen = rows.groupBy("athlete_id").agg(F.max(F.struct("seq", "entry")).alias("m")).select(
        "athlete_id", F.col("m.entry").alias("entry")
    )
    picked = rows.join(stored(chosen), on=["athlete_id", "entry"], how="inner")
    return curate(picked, keep=("athlete_id", "entry", "id")).select(*PER_ATHLETE_COLUMNS)
