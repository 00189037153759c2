import datetime as dt

import pytest
from pyspark.sql import functions as F

from stridespark.operators import explore as ops
from stridespark.plans import explore as plans

EXPLORE_JOBS = [
    "explore_date_bounds",
    "explore_range_filter",
    "explore_range_filter_midnight",
    "explore_labels",
    "explore_lookup",
    "activity_label_collisions",
]


def test_preview_takes_latest_starts(spark, odd_dir):
    preview = plans.explore_preview(spark, odd_dir).collect()
    curated = plans.curated_from_output(spark, odd_dir, "preview_check")
    top = [r["start_date"] for r in curated.orderBy(F.col("start_date").desc_nulls_last()).limit(5).collect()]
    assert len(preview) == min(5, curated.count())
    assert sorted([r["start_date"] for r in preview], reverse=True) == top


def test_midnight_rows_are_within_day_rows(spark, odd_dir):
    day = plans.explore_range_filter(spark, odd_dir).collect()
    midnight = plans.explore_range_filter_midnight(spark, odd_dir).collect()
    from collections import Counter

    assert not (Counter(map(tuple, midnight)) - Counter(map(tuple, day)))


def _dated(spark):
    # Made-up activities around the 2024-03-01..03 range; row 8 has no start.
    rows = [
        (1, "2024-02-29 23:59:59", "Before"),
        (2, "2024-03-01 00:00:00", "First"),
        (3, "2024-03-02 06:00:00", "Loop"),
        (4, "2024-03-02 18:00:00", "Loop"),
        (5, "2024-03-02 20:00:00", None),
        (6, "2024-03-03 00:00:00", "Midnight"),
        (7, "2024-03-03 07:00:00", "Morning"),
        (8, None, "Undated"),
    ]
    df = spark.createDataFrame(rows, "id int, start string, name string")
    return df.select("id", F.to_timestamp("start").alias("start_date"), "name")


def test_range_modes_and_labels(spark):
    df = _dated(spark)
    lo, hi = dt.date(2024, 3, 1), dt.date(2024, 3, 3)
    day = ops.with_labels(ops.date_range_filter(df, lo, hi, "day"))
    midnight = ops.with_labels(ops.date_range_filter(df, lo, hi, "midnight"))
    assert sorted(r.id for r in day.collect()) == [2, 3, 4, 5, 6, 7]
    assert sorted(r.id for r in midnight.collect()) == [2, 3, 4, 5, 6]
    assert ops.distinct_labels(midnight).count() == 4
    assert ops.distinct_labels(day).count() == 5
    assert sorted(r.id for r in ops.activity_lookup(day, "2024-03-02 - Loop").collect()) == [3, 4]
    assert ops.activity_lookup(day, None).count() == 0
    assert ops.date_range_filter(df, hi, lo).count() == 0


def test_default_bounds(spark):
    df = _dated(spark)
    row = ops.date_bounds(df).first()
    assert (row.first_day, row.last_day) == (dt.date(2024, 2, 29), dt.date(2024, 3, 3))
    assert ops.date_range_filter(df).count() == 7
