"""Column expressions: each takes and returns a ``Column`` and stays inside codegen."""

from stridespark.functions.metrics import (
    average_speed_kmh,
    distance_km,
    elapsed_time_min,
    max_speed_kmh,
    moving_time_min,
    pace_min_km,
    step_cadence,
)
from stridespark.functions.text import (
    activity_label,
    array_to_text,
    coordinate_pair,
    parse_start_date,
    snapshot_day,
    snapshot_name,
    snapshot_stamp,
    utc_day_start,
)

__all__ = [
    "activity_label",
    "array_to_text",
    "average_speed_kmh",
    "coordinate_pair",
    "distance_km",
    "elapsed_time_min",
    "max_speed_kmh",
    "moving_time_min",
    "pace_min_km",
    "parse_start_date",
    "snapshot_day",
    "snapshot_name",
    "snapshot_stamp",
    "step_cadence",
    "utc_day_start",
]
