"""Explore jobs: the dashboard's preview, date filter, label picker and lookup.

They read the curated output back from its CSV folder, as the dashboard does,
so every job first runs the curate job into its own work folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridespark.operators import explore as ops
from stridespark.plans.curate import run_curate
from stridespark.plans.inputs import inputs
from stridespark.session import work_path
from stridespark.sources.landing import read_curated_csv

# The range the dashboard's sample questions use.
SAMPLE_START = dt.date(2024, 12, 1)
SAMPLE_END = dt.date(2024, 12, 24)

PREVIEW_COLUMNS = [
    "name", "start_date", "distance_km", "moving_time_min", "elapsed_time_min", "average_speed_km",
    "max_speed_km", "average_cadence_reelle", "allure_min_km", "kudos_count", "gear_id",
]
RANGE_COLUMNS = [
    "name", "start_date", "distance_km", "elapsed_time_min", "allure_min_km", "kudos_count",
    "start_date_formatted", "date_nom_course",
]
LOOKUP_COLUMNS = [
    "name", "start_date", "distance_km", "elapsed_time_min", "allure_min_km", "kudos_count", "date_nom_course",
]


def curated_from_output(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Run the curate job into the job's work folder and read the output back."""
    inp = inputs(spark, data_dir)
    _, folder = run_curate(inp, work_path(spark, job))
    return read_curated_csv(spark, folder)


def labelled_range(spark, data_dir, job, start=None, end=None, end_mode="day") -> DataFrame:
    curated = curated_from_output(spark, data_dir, job)
    return ops.with_labels(ops.date_range_filter(curated, start, end, end_mode))


def explore_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The five most recent curated activities."""
    curated = curated_from_output(spark, data_dir, "explore_preview")
    return ops.preview(curated, n).select(*PREVIEW_COLUMNS)


def explore_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last activity dates, the default date filter."""
    return ops.date_bounds(curated_from_output(spark, data_dir, "explore_date_bounds"))


def explore_range_filter(
    spark: SparkSession, data_dir: str, start=SAMPLE_START, end=SAMPLE_END
) -> DataFrame:
    """Activities from ``start`` to ``end``, whole end day included, with their labels."""
    return labelled_range(spark, data_dir, "explore_range_filter", start, end, "day").select(*RANGE_COLUMNS)


def explore_range_filter_midnight(
    spark: SparkSession, data_dir: str, start=SAMPLE_START, end=SAMPLE_END
) -> DataFrame:
    """The dashboard's original filter: the end bound is midnight starting the end day."""
    return labelled_range(spark, data_dir, "explore_range_filter_midnight", start, end, "midnight").select(
        *RANGE_COLUMNS
    )


def explore_labels(spark: SparkSession, data_dir: str, start=SAMPLE_START, end=SAMPLE_END) -> DataFrame:
    """Distinct labels in the range, as offered by the activity picker."""
    return ops.distinct_labels(labelled_range(spark, data_dir, "explore_labels", start, end, "day"))


def explore_lookup(
    spark: SparkSession, data_dir: str, start=SAMPLE_START, end=SAMPLE_END, label: str | None = None
) -> DataFrame:
    """Activities in the range whose label equals the picked one.

    Without a label, the greatest label of the range (in code-point order) is
    picked, standing in for the user's choice.
    """
    ranged = labelled_range(spark, data_dir, "explore_lookup", start, end, "day")
    if label is None:
        label = ranged.agg(F.max("date_nom_course").alias("m")).first()["m"]
    return ops.activity_lookup(ranged, label).select(*LOOKUP_COLUMNS)


def activity_label_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that point at more than one curated activity (default bounds)."""
    return ops.label_collisions(labelled_range(spark, data_dir, "activity_label_collisions"))
