"""Curating snapshot rows into the typed activity table.

Keeps the 16 activity fields, renames six with their unit and derives seven
metrics. All of it is one projection: no shuffle, no Python, whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridespark.functions.metrics import (
    average_speed_kmh,
    distance_km,
    elapsed_time_min,
    max_speed_kmh,
    moving_time_min,
    pace_min_km,
    step_cadence,
)
from stridespark.functions.text import parse_start_date
from stridespark.schemas import CURATE_INPUT_COLUMNS, CURATED, UNIT_RENAMES


def curated_columns() -> list[Column]:
    """The 23 curated columns as expressions over flat snapshot columns."""
    kept = []
    for name in CURATE_INPUT_COLUMNS:
        out = UNIT_RENAMES.get(name, name)
        expr = parse_start_date(name) if name == "start_date" else F.col(name)
        kept.append(expr.alias(out))
    speed_kmh = average_speed_kmh("average_speed")
    derived = [
        distance_km("distance").alias("distance_km"),
        moving_time_min("moving_time").alias("moving_time_min"),
        elapsed_time_min("elapsed_time").alias("elapsed_time_min"),
        speed_kmh.alias("average_speed_km"),
        max_speed_kmh("max_speed").alias("max_speed_km"),
        step_cadence("average_cadence").alias("average_cadence_reelle"),
        pace_min_km(speed_kmh).alias("allure_min_km"),
    ]
    typed = {f.name: f.dataType for f in CURATED.fields}
    return [c.cast(typed[n]).alias(n) for c, n in zip(kept + derived, [f.name for f in CURATED.fields])]


def select_activity_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the 16 activity fields in order, plus any ``keep`` columns in front."""
    return df.select(*keep, *CURATE_INPUT_COLUMNS)


def rename_with_units(df: DataFrame) -> DataFrame:
    """Rename the six fields that carry a unit (positions unchanged)."""
    return df.withColumnsRenamed(UNIT_RENAMES)


def curate(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat snapshot rows -> curated rows, one for one; ``keep`` columns go first."""
    return df.select(*[F.col(k) for k in keep], *curated_columns())
