"""Activity metrics derived from the raw units.

Spark's ``round`` on a double rounds half away from zero on the shortest
decimal text of the value, so 1005 m is 1.01 km. That is the rounding the
curated table is defined with; ``bround`` or a binary rounding would differ.
Null in gives null out for every metric.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance_km(metres: Column | str) -> Column:
    """Metres to kilometres, two places."""
    return F.round(_col(metres) / 1000, 2)


def moving_time_min(seconds: Column | str) -> Column:
    """Moving seconds to decimal minutes, two places."""
    return F.round(_col(seconds) / 60, 2)


def elapsed_time_min(seconds: Column | str) -> Column:
    """Elapsed seconds to decimal minutes, two places."""
    return F.round(_col(seconds) / 60, 2)


def average_speed_kmh(mps: Column | str) -> Column:
    """Average speed from m/s to km/h, two places."""
    return F.round(_col(mps) * 3.6, 2)


def max_speed_kmh(mps: Column | str) -> Column:
    """Peak speed from m/s to km/h, two places."""
    return F.round(_col(mps) * 3.6, 2)


def step_cadence(cadence: Column | str) -> Column:
    """The service reports half the step rate; double it, no decimals."""
    return F.round(_col(cadence) * 2, 0)


def pace_min_km(kmh: Column | str) -> Column:
    """Pace in decimal minutes per km from the already rounded km/h speed.

    A speed of zero (or one that rounded to zero) has no pace: null.
    """
    return F.round(F.try_divide(F.lit(60.0), _col(kmh)), 2)
