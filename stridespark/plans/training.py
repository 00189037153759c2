"""Jobs over athletes' histories, built from the activity history of all candidate snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridespark.functions.metrics import average_speed_kmh, distance_km, moving_time_min, pace_min_km
from stridespark.operators import training as ops
from stridespark.operators.snapshots import candidate_rows, candidate_snapshots
from stridespark.plans.history import settled_history
from stridespark.plans.inputs import inputs
from stridespark.session import stored, work_path
from stridespark.sinks.keyed import folder_table, replace_rows

WAREHOUSE_ACTIVITIES = "warehouse_activities"


def double_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities recorded while another of the same athlete was running, and the seconds that count twice."""
    return ops.double_recordings(settled_history(inputs(spark, data_dir)))


def training_load_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's training hours day by day, of the last week and of the last four weeks."""
    return ops.training_load(settled_history(inputs(spark, data_dir)))


def personal_best_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run with which an athlete improved a personal best over a race distance."""
    return ops.personal_bests(settled_history(inputs(spark, data_dir)))


def year_in_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's year: totals, longest streak, longest activity, favourite gear."""
    return ops.year_review(settled_history(inputs(spark, data_dir)))


def training_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connected areas where each athlete's activities start, with the activities in each."""
    inp = inputs(spark, data_dir)
    rows = candidate_rows(inp.snapshot_rows.select("entry", "athlete_id", "id", "start_latlng"), candidate_snapshots(inp.snapshot_files).select("entry"))
    return ops.training_places(rows, stored)


def warehouse_activity_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity history with athlete names and metrics as a lasting warehouse table, one row per id.

    The table is created if absent. A later load replaces the rows of the ids it brings.
    An athlete's names come from the account created first.
    """
    inp = inputs(spark, data_dir)
    chosen = F.min(F.struct("created_at", "account", "display_name", "home_city"))
    athletes = inp.accounts.groupBy("athlete_id").agg(chosen.alias("a"), F.count("*").alias("accounts"))
    speed = average_speed_kmh("average_speed")
    rows = settled_history(inp).join(athletes, "athlete_id", "left").select(
        "id", "athlete_id", "a.display_name", "a.home_city", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        "name", "sport_type", "start_date", "gear_id",
        distance_km("distance").alias("distance_km"), moving_time_min("moving_time").alias("moving_time_min"),
        speed.alias("average_speed_km"), pace_min_km(speed).alias("allure_min_km"),
    )
    table = folder_table(WAREHOUSE_ACTIVITIES, data_dir)
    return replace_rows(spark, table, rows, "id", work_path(spark, "warehouse", table)).select(rows.columns)
