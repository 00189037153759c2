"""Running bests over ordered rows, without gathering a key's rows in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_before(
    rows: DataFrame, key: list[str], order: list[str], value: str, name: str, best: Callable = F.max, best_of: Callable = F.greatest
) -> DataFrame:
    """``rows`` with ``name``, the best ``value`` of all rows of the same key that stand before a row; null for the first.

    ``order`` starts with a timestamp. A key's rows are cut by calendar day: each day
    is ordered by itself, and the best of all earlier days comes from the days' own bests.
    """
    cut = F.to_date(order[0])
    days = rows.groupBy(*key, cut.alias("_day")).agg(best(value).alias("_best"))
    earlier = Window.partitionBy(*key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*key, "_day", best("_best").over(earlier).alias("_carried"))
    same_day = Window.partitionBy(*key, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_day", cut).withColumn("_before", best(value).over(same_day))
    joined = placed.join(carried, [*key, "_day"])
    # greatest() and least() skip a missing side.
    return joined.withColumn(name, best_of("_before", "_carried")).drop("_day", "_before", "_carried")


def last_per_key(rows: DataFrame, key: list[str], order: list[str]) -> Column:
    """Whether a row is its key's last; for rows that are few per key."""
    return F.lead(order[0]).over(Window.partitionBy(*key).orderBy(*order)).isNull()
