"""The dashboard's questions over the curated table, as lazy DataFrames.

Widget values become arguments: a date range (defaulting to the table's own
first and last days), an activity label picked from the distinct labels, and
the preview size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridespark.functions.text import activity_label, utc_day_start

END_MODES = ("day", "midnight")


def with_labels(df: DataFrame) -> DataFrame:
    """Add ``start_date_formatted`` (the parsed start) and ``date_nom_course`` (date - name)."""
    return df.withColumns(
        {
            "start_date_formatted": F.col("start_date"),
            "date_nom_course": activity_label("start_date", "name"),
        }
    )


def date_bounds(df: DataFrame) -> DataFrame:
    """First and last UTC activity dates; nulls skipped, both null on an empty table."""
    return df.agg(
        F.to_date(F.min("start_date")).alias("first_day"),
        F.to_date(F.max("start_date")).alias("last_day"),
    )


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def resolve_bounds(df: DataFrame, start=None, end=None) -> tuple[dt.date | None, dt.date | None]:
    """Fill missing bounds from :func:`date_bounds` (one row to the driver)."""
    start, end = _as_date(start), _as_date(end)
    if start is None or end is None:
        row = date_bounds(df).first()
        start = start if start is not None else row["first_day"]
        end = end if end is not None else row["last_day"]
    return start, end


def date_range_filter(df: DataFrame, start=None, end=None, end_mode: str = "day") -> DataFrame:
    """Keep rows starting within ``[start 00:00, end]`` UTC.

    ``end_mode="day"`` includes the whole end day (``< end + 1 day``);
    ``"midnight"`` keeps the dashboard's original bound, midnight at the start
    of the end day, inclusive. Null starts drop out and reversed bounds give no
    rows. The predicate is on the stored start column, so it can push down.
    """
    if end_mode not in END_MODES:
        raise ValueError(f"end_mode must be one of {END_MODES}")
    start, end = resolve_bounds(df, start, end)
    if start is None or end is None:
        return df.where(F.lit(False))
    lo = utc_day_start(F.lit(start))
    if end_mode == "day":
        hi = utc_day_start(F.lit(end + dt.timedelta(days=1)))
        keep = (F.col("start_date") >= lo) & (F.col("start_date") < hi)
    else:
        hi = utc_day_start(F.lit(end))
        keep = (F.col("start_date") >= lo) & (F.col("start_date") <= hi)
    return df.where(keep)


def preview(df: DataFrame, n: int = 5, order_by: list | None = None) -> DataFrame:
    """The ``n`` most recent activities, null starts last (a top-k, no full sort)."""
    order = order_by or [F.col("start_date").desc_nulls_last()]
    return df.orderBy(*order).limit(n)


def distinct_labels(df: DataFrame) -> DataFrame:
    """Distinct labels (null included once) with their row count and latest start."""
    return df.groupBy("date_nom_course").agg(
        F.count(F.lit(1)).alias("activities"),
        F.max("start_date").alias("latest_start"),
    )


def activity_lookup(df: DataFrame, label: str | None) -> DataFrame:
    """Rows whose label equals ``label`` exactly; no label, or a null one, matches nothing."""
    if label is None:
        return df.where(F.lit(False))
    return df.where(F.col("date_nom_course") == F.lit(label))


def label_collisions(df: DataFrame) -> DataFrame:
    """Non-null labels held by two or more rows, with how many distinct starts they cover."""
    return (
        df.where(F.col("date_nom_course").isNotNull())
        .groupBy("date_nom_course")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("start_date").alias("distinct_starts"),
        )
        .where(F.col("rows") >= 2)
    )
