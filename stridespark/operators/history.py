"""Activity history across snapshots.

A daily snapshot holds only the newest activities of the accounts fetched that
day, so older activities fall off. Merging every candidate snapshot in snapshot
order keeps them. An activity's *version* in one snapshot is its row there (the
row with the greatest ``kudos_count`` when it repeats); its *content* is every
flat column. Contents compare null-safely (null equals null).

The history itself needs one aggregation per id (:func:`id_states`). Jobs that
compare snapshots start from :func:`snapshot_versions`, one row per (snapshot,
id); their per-id groups are bounded by the number of snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridespark.functions.metrics import average_speed_kmh, pace_min_km
from stridespark.functions.text import parse_start_date
from stridespark.schemas import SNAPSHOT_COLUMNS

CONTENT_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c != "id"]

HISTORY_VALUES = [
    "athlete_id", "name", "sport_type", "start_date", "distance", "moving_time", "elapsed_time",
    "total_elevation_gain", "average_speed", "kudos_count", "gear_id",
]


def snapshot_versions(rows: DataFrame, ordered_candidates: DataFrame) -> DataFrame:
    """One row per (candidate entry, id): ``entry, stamp, seq, id`` and the content columns.

    ``ordered_candidates`` carries ``entry, stamp, seq`` (see
    ``with_snapshot_order``). Among repeats of an id in one snapshot the row
    with the greatest ``kudos_count`` wins; remaining ties go to the greatest
    content, so the result is deterministic.
    """
    tagged = rows.join(ordered_candidates.select("entry", "stamp", "seq"), on="entry")
    best = F.max(F.struct(F.col("kudos_count").alias("k"), F.struct(*CONTENT_COLUMNS).alias("c")))
    return (
        tagged.groupBy("entry", "stamp", "seq", "id")
        .agg(best.alias("v"))
        .select("entry", "stamp", "seq", "id", *[F.col(f"v.c.{c}").alias(c) for c in CONTENT_COLUMNS])
    )


def content(prefix: str = "") -> F.Column:
    """The content struct of a version row (optionally of columns with a prefix)."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in CONTENT_COLUMNS])


def content_mark() -> F.Column:
    """A 64-bit hash of the content, to compare versions of one id without shuffling their columns.

    The hash function skips nulls, so which columns are null is hashed as well.
    """
    return F.xxhash64(content(), *[F.col(c).isNull() for c in CONTENT_COLUMNS])


def settled_rows(rows: DataFrame) -> DataFrame:
    """Snapshot rows with the history's values only, in the order that settles ties between versions.

    Of rows that share snapshot, id and kudos the greatest counts, comparing the values
    from ``athlete_id`` to ``gear_id``: text by code point, null lowest.
    """
    start = {"start_date": parse_start_date("start_date")}
    return rows.select("entry", "id", *[start.get(c, F.col(c)).alias(c) for c in HISTORY_VALUES])


def id_states(rows: DataFrame, ordered_candidates: DataFrame, values: list[str] = CONTENT_COLUMNS) -> DataFrame:
    """What the history needs to know of each id: ``id, latest, first_stamp, entries``.

    ``latest`` is the greatest row by snapshot order, kudos and content; ``entries``
    the snapshots that hold the id. States of separate row sets merge (see
    ``STATE_MERGE``) into the state of all rows, in any order and however often.
    Repeats combine before the only shuffle.
    """
    tagged = rows.join(ordered_candidates.select("entry", "stamp", "seq"), on="entry")
    latest = F.struct("seq", "entry", F.col("kudos_count").alias("kudos"), F.struct(*values).alias("content"))
    return tagged.groupBy("id").agg(
        F.max(latest).alias("latest"), F.min("stamp").alias("first_stamp"), F.collect_set("entry").alias("entries")
    )


def _either(stored: F.Column, incoming: F.Column) -> F.Column:
    none = F.array().cast("array<string>")
    return F.array_union(F.coalesce(stored, none), F.coalesce(incoming, none))


#: How two states of one id become one.
STATE_MERGE = {"latest": F.greatest, "first_stamp": F.least, "entries": _either}


def history_from_states(states: DataFrame) -> DataFrame:
    """One row per id: its latest version's values, first/last stamp, last entry, snapshot count."""
    values = {c: F.col(f"latest.content.{c}") for c in HISTORY_VALUES}
    values["start_date"] = parse_start_date(values["start_date"])
    return states.select(
        "id",
        *[value.alias(c) for c, value in values.items()],
        "first_stamp",
        F.col("latest.seq.stamp").alias("last_stamp"),
        F.col("latest.entry").alias("last_entry"),
        F.size("entries").cast("bigint").alias("snapshots"),
    )


def with_previous_version(versions: DataFrame) -> DataFrame:
    """Add ``cur``, the mark of a version's content, and ``prev``, that of the id's previous version (null if none)."""
    by_id = Window.partitionBy("id").orderBy("seq")
    return versions.withColumn("cur", content_mark()).withColumn("prev", F.lag("cur").over(by_id))


def merge_log(versions: DataFrame, ordered_candidates: DataFrame) -> DataFrame:
    """Per candidate, merged in snapshot order into an id-keyed store starting empty:
    ids inserted, updated and unchanged, and ids stored after the merge.

    Equal to merging one snapshot at a time: an id's stored content before a
    snapshot is its content in its previous containing snapshot.
    """
    status = with_previous_version(versions).select(
        "entry",
        F.when(F.col("prev").isNull(), "inserted")
        .when(~F.col("prev").eqNullSafe(F.col("cur")), "updated")
        .otherwise("unchanged")
        .alias("status"),
    )
    per_entry = status.groupBy("entry").agg(
        F.count(F.when(F.col("status") == "inserted", 1)).alias("inserted"),
        F.count(F.when(F.col("status") == "updated", 1)).alias("updated"),
        F.count(F.when(F.col("status") == "unchanged", 1)).alias("unchanged"),
    )
    # One row per snapshot file: a running total over the small listing.
    running = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ordered_candidates.join(per_entry, on="entry", how="left")
        .select(
            "entry",
            "stamp",
            "seq",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "updated", "unchanged")],
        )
        .withColumn("stored", F.sum("inserted").over(running).cast("bigint"))
        .drop("seq")
    )


def snapshot_neighbours(ordered_candidates: DataFrame) -> DataFrame:
    """``entry, place, previous_entry, next_entry`` of each candidate in snapshot order.

    The window runs over the listing (one row per snapshot file), not over rows.
    """
    order = Window.orderBy("seq")
    return ordered_candidates.select(
        "entry",
        F.row_number().over(order).alias("place"),
        F.lag("entry").over(order).alias("previous_entry"),
        F.lead("entry").over(order).alias("next_entry"),
    )


def snapshot_changes(versions: DataFrame, ordered_candidates: DataFrame) -> DataFrame:
    """Activities added, removed or changed between each candidate and the one before it.

    Each version is compared with the same id's versions before and after it: a gap
    before it means that the id was added there, a gap behind it that the next
    snapshot lacks it.
    """
    placed = versions.join(snapshot_neighbours(ordered_candidates), on="entry")
    by_id = Window.partitionBy("id").orderBy("place")
    compared = placed.withColumn("cur", content()).select(
        "entry",
        "previous_entry",
        "next_entry",
        "id",
        F.coalesce(F.lag("place").over(by_id) == F.col("place") - 1, F.lit(False)).alias("in_previous"),
        F.coalesce(F.lead("place").over(by_id) == F.col("place") + 1, F.lit(False)).alias("in_next"),
        F.lag("cur").over(by_id).eqNullSafe(F.col("cur")).alias("same"),
    )
    arrival = F.when(~F.col("in_previous"), "added").when(~F.col("same"), "changed")
    departure = F.when(~F.col("in_next"), "removed")
    changes = F.array(
        F.struct("entry", "previous_entry", arrival.alias("change")),
        F.struct(F.col("next_entry").alias("entry"), F.col("entry").alias("previous_entry"), departure.alias("change")),
    )
    return (
        compared.select("id", F.explode(changes).alias("c"))
        .where("c.entry is not null and c.previous_entry is not null and c.change is not null")
        .select("c.entry", "c.previous_entry", "id", "c.change")
    )


def activity_versions(versions: DataFrame) -> DataFrame:
    """Every distinct consecutive version of each activity with the stamps it was seen."""
    by_id = Window.partitionBy("id").orderBy("seq")
    marked = with_previous_version(versions).withColumn(
        "version",
        F.sum(F.when(F.col("prev").isNull() | ~F.col("prev").eqNullSafe(F.col("cur")), 1).otherwise(0))
        .over(by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("int"),
    )
    grouped = marked.groupBy("id", "version").agg(
        F.min("stamp").alias("first_stamp"),
        F.max("stamp").alias("last_stamp"),
        F.max(F.struct("seq", "name", "kudos_count")).alias("v"),
    )
    newest = Window.partitionBy("id")
    return grouped.select(
        "id",
        "version",
        "first_stamp",
        "last_stamp",
        F.col("v.name").alias("name"),
        F.col("v.kudos_count").alias("kudos_count"),
        (F.col("version") == F.max("version").over(newest)).alias("is_current"),
    )


def weekly_volume(history: DataFrame) -> DataFrame:
    """Per athlete and calendar week (Monday start, UTC): count, km, hours and climb."""
    return (
        history.where(F.col("start_date").isNotNull())
        .groupBy("athlete_id", F.to_date(F.date_trunc("week", "start_date")).alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("activities"),
            F.sum(F.col("distance") / 1000).alias("distance_km"),
            F.sum(F.col("moving_time") / 3600).alias("moving_hours"),
            F.sum("total_elevation_gain").alias("elevation_m"),
        )
    )


def gear_usage(history: DataFrame) -> DataFrame:
    """Per piece of gear: activities, athletes, km, hours and first/last use."""
    return (
        history.where(F.col("gear_id").isNotNull())
        .groupBy("gear_id")
        .agg(
            F.count(F.lit(1)).alias("activities"),
            F.count_distinct("athlete_id").alias("athletes"),
            F.sum(F.col("distance") / 1000).alias("distance_km"),
            F.sum(F.col("moving_time") / 3600).alias("moving_hours"),
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
        )
    )


def approx_unique(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct activities and athletes (mergeable, one pass)."""
    return rows.agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("activities"),
        F.approx_count_distinct("athlete_id", rsd).cast("double").alias("athletes"),
    )


def pace_quantiles(history: DataFrame, sport: str = "Run", accuracy: int = 10_000) -> DataFrame:
    """Per athlete: run count and approximate median and 90th-percentile pace (min/km)."""
    kmh = average_speed_kmh("average_speed")
    paced = history.where(F.col("sport_type") == sport).select(
        "athlete_id", pace_min_km(kmh).alias("pace"), kmh.alias("kmh")
    )
    return (
        paced.where(F.col("pace").isNotNull() & (F.col("kmh") != 0))
        .groupBy("athlete_id")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.percentile_approx("pace", [0.5, 0.9], accuracy).alias("q"),
        )
        .select("athlete_id", "runs", F.col("q")[0].alias("p50_pace"), F.col("q")[1].alias("p90_pace"))
    )
