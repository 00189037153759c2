"""What athletes' histories tell about their training: double recordings, load, bests, places, a year's review."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridespark.functions.text import coordinate_cell
from stridespark.operators.components import component_of
from stridespark.operators.running import best_before, last_per_key

#: Race distances in metres with the excess that a recording may show.
RACES = {"5k": (5_000, 5_250), "10k": (10_000, 10_500), "half": (21_097.5, 22_152.375), "marathon": (42_195, 44_304.75)}


def double_recordings(history: DataFrame) -> DataFrame:
    """Activities that start while an earlier one of the same athlete still runs, and for how many of their seconds.

    All earlier ones have started by then, so together they cover the time up to the
    latest of their ends. Activities without a start or of no length don't count.
    """
    lasting = history.where("start_date is not null and elapsed_time > 0").select("athlete_id", "id", "start_date", "elapsed_time")
    lasting = lasting.withColumn("ends", F.expr("unix_micros(start_date) + elapsed_time * 1000000"))
    lasting = best_before(lasting, ["athlete_id"], ["start_date", "id"], "ends", "covered_until")
    covered = F.least("ends", "covered_until") - F.expr("unix_micros(start_date)")
    overlap = F.ceil(covered / 1_000_000).cast("bigint")
    return lasting.where(F.col("covered_until").isNotNull() & (covered > 0)).select("athlete_id", "id", "start_date", "elapsed_time", overlap.alias("overlap_sec"))


def training_load(history: DataFrame) -> DataFrame:
    """Moving hours of each athlete and calendar day, of the last 7 and 28 days, and how the two compare."""
    days = (
        history.where("start_date is not null")
        .groupBy("athlete_id", F.to_date("start_date").alias("day"))
        .agg(F.sum(F.coalesce("moving_time", F.lit(0)) / 3600).alias("day_hours"))
    )
    calendar = days.groupBy("athlete_id").agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select("athlete_id", F.explode("days").alias("day"))
    every_day = calendar.join(days, ["athlete_id", "day"], "left").withColumn("day_hours", F.coalesce("day_hours", F.lit(0.0)))

    def last(n: int):
        # The calendar has no gaps, so rows are days.
        return F.sum("day_hours").over(Window.partitionBy("athlete_id").orderBy("day").rowsBetween(1 - n, Window.currentRow))

    loads = every_day.select("athlete_id", "day", "day_hours", last(7).alias("week_hours"), last(28).alias("month_hours"))
    return loads.withColumn("load_ratio", F.when(F.col("month_hours") != 0, (F.col("week_hours") / 7) / (F.col("month_hours") / 28)))


def personal_bests(history: DataFrame, races: dict[str, tuple[float, float]] = RACES) -> DataFrame:
    """Runs over a race's distance that were faster than all runs of the athlete before them. Ranges must not overlap."""
    race = F.coalesce(*[F.when(F.col("distance").between(low, high), F.lit(name)) for name, (low, high) in races.items()])
    runs = history.where("sport_type = 'Run' and start_date is not null and moving_time > 0").select(
        "athlete_id", race.alias("race"), "id", "start_date", "distance", "moving_time"
    )
    key, order = ["athlete_id", "race"], ["start_date", "id"]
    runs = best_before(runs.where("race is not null"), key, order, "moving_time", "former", F.min, F.least)
    bests = runs.where("former is null or moving_time < former")
    gain = F.col("former") - F.col("moving_time")
    return bests.select(*key, "id", "start_date", "distance", "moving_time", gain.alias("gain_sec"), last_per_key(bests, key, order).alias("is_current"))


def training_places(rows: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connected areas of grid cells in which each athlete's activities start.

    ``rows`` holds ``athlete_id``, ``id`` and ``start_latlng``. Cells that touch, corners
    included, belong to one area, which is named by its least cell.
    """
    starts = rows.select("athlete_id", "id", coordinate_cell("start_latlng").alias("c")).where("c.lat_cell is not null and c.lng_cell is not null")
    starts = store(starts.select(F.struct("athlete_id", "c.lat_cell", "c.lng_cell").alias("cell"), "id").distinct())
    cells = store(starts.select("cell").distinct())
    # Half of the neighbours is enough: each pair of touching cells is met from one side.
    steps = [(0, 1), (1, -1), (1, 0), (1, 1)]
    beside = [F.struct(F.col("cell.athlete_id").alias("athlete_id"), (F.col("cell.lat_cell") + a).alias("lat_cell"), (F.col("cell.lng_cell") + b).alias("lng_cell")) for a, b in steps]
    touching = cells.select(F.col("cell").alias("other"), F.explode(F.array(*beside)).alias("cell")).join(cells, "cell")
    areas = component_of(touching.select("cell", "other"), store)
    place = F.coalesce("component", "cell")
    return (
        starts.join(areas.withColumnRenamed("node", "cell"), "cell", "left")
        .groupBy(place.alias("place"), "cell", "id").agg(F.lit(1))
        .groupBy("place").agg(F.count_distinct("cell").alias("cells"), F.count_distinct("id").alias("activities"))
        .select("place.*", "cells", "activities")
    )


def year_review(history: DataFrame) -> DataFrame:
    """Per athlete and UTC year: totals, longest series of active days, longest activity, most used gear."""
    dated = history.where("start_date is not null").withColumn("year", F.year("start_date")).withColumn("day", F.to_date("start_date"))
    key = ["athlete_id", "year"]
    longest = F.max(F.struct(F.coalesce("distance", F.lit(float("-inf"))).alias("d"), (-F.col("id")).alias("i")))
    totals = dated.groupBy(*key).agg(
        F.count("*").alias("activities"), F.sum(F.col("distance") / 1000).alias("distance_km"), (-longest.i).alias("longest_id")
    )
    days = dated.select(*key, "day").distinct()
    # Consecutive days share the date that lies their rank before them.
    series = F.date_sub("day", F.row_number().over(Window.partitionBy(*key).orderBy("day")))
    runs = days.withColumn("series", series).groupBy(*key, "series").agg(F.count("*").alias("n"), F.min("day").alias("first"))
    streaks = runs.groupBy(*key).agg(F.sum("n").alias("active_days"), F.max(F.struct("n", "first")).alias("s"))
    gear = dated.where("gear_id is not null").groupBy(*key, "gear_id").agg(F.count("*").alias("n"))
    top = gear.groupBy(*key).agg(F.min(F.struct(-F.col("n"), "gear_id")).alias("g"))
    joined = totals.join(streaks, key).join(top, key, "left")
    return joined.select(
        *key, "activities", "active_days", "distance_km", F.col("s.n").alias("streak_days"), F.col("s.first").alias("streak_start"),
        "longest_id", F.col("g.gear_id").alias("top_gear"),
    )
