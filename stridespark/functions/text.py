"""String and date expressions: snapshot stamps, start dates, labels, coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fourteen consecutive digits, yyyyMMddHHmmss, anywhere in a snapshot name.
STAMP_PATTERN = r"[0-9]{14}"

# An instant as the fitness service writes it, with nothing around it.
INSTANT_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

# A bracketed pair of numbers such as "[48.85, 2.35]", spaces allowed.
_NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
PAIR_PATTERN = rf"^\[\s*({_NUMBER})\s*,\s*({_NUMBER})\s*\]$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_stamp(name: Column | str) -> Column:
    """The first run of 14 digits in a snapshot name, or null when there is none."""
    found = F.regexp_extract(_col(name), STAMP_PATTERN, 0)
    return F.when(found != "", found)


def snapshot_day(stamp: Column | str) -> Column:
    """The calendar day named by the first eight digits of a stamp; null when they are no date."""
    return F.to_date(F.try_to_timestamp(F.substring(_col(stamp), 1, 8), F.lit("yyyyMMdd")))


def snapshot_name(stamp: Column | str, prefix: str = "my_activity_data", ext: str = "csv") -> Column:
    """``<prefix>_<stamp>.<ext>``, the name a snapshot is published under."""
    return F.concat(F.lit(prefix + "_"), _col(stamp), F.lit("." + ext))


def stamp_of(ts: Column | str) -> Column:
    """A timestamp as the 14-digit stamp text (UTC session)."""
    return F.date_format(_col(ts), "yyyyMMddHHmmss")


def stamp_instant(stamp: Column | str) -> Column:
    """The UTC instant a 14-digit stamp names; null when it is not a valid date."""
    return F.try_to_timestamp(_col(stamp), F.lit("yyyyMMddHHmmss"))


def parse_start_date(text: Column | str) -> Column:
    """ISO 8601 start text such as ``2024-03-01T07:00:00Z`` as a UTC instant.

    Text that is not a timestamp gives null instead of failing the job.
    """
    return F.try_to_timestamp(_col(text))


def readable_start_date(text: Column | str) -> Column:
    """Whether a text is exactly one start date: ``yyyy-MM-ddTHH:mm:ss``, up to six decimals and ``Z`` or an offset.

    It must name a day and time that exist. Null, empty and padded text isn't readable.
    """
    return F.coalesce(_col(text).rlike(INSTANT_PATTERN) & F.try_to_timestamp(_col(text)).isNotNull(), F.lit(False))


def utc_day_start(day: Column | str) -> Column:
    """Midnight UTC at the start of a date (or of a timestamp's date)."""
    return F.to_date(_col(day)).cast("timestamp")


def activity_label(start: Column | str, name: Column | str) -> Column:
    """``yyyy-MM-dd - <name>``; null when the name (or date) is null."""
    return F.concat(F.date_format(_col(start), "yyyy-MM-dd"), F.lit(" - "), _col(name))


def coordinate_pair(text: Column | str) -> Column:
    """Parse ``"[lat, lng]"`` text into ``struct<lat: double, lng: double>``.

    Null, ``"[]"`` and anything that is not a bracketed pair of two numbers
    give a struct of nulls.
    """
    t = F.trim(_col(text))
    ok = t.rlike(PAIR_PATTERN)
    lat = F.when(ok, F.regexp_extract(t, PAIR_PATTERN, 1).cast("double"))
    lng = F.when(ok, F.regexp_extract(t, PAIR_PATTERN, 2).cast("double"))
    return F.struct(lat.alias("lat"), lng.alias("lng"))


def coordinate_cell(text: Column | str, per_degree: int = 100) -> Column:
    """The grid cell of ``"[lat, lng]"`` text as ``struct<lat_cell: bigint, lng_cell: bigint>``; null without two numbers.

    Cells are cut on the decimal digits of the text, so 0.29 lies in cell 29 although
    its nearest double times 100 is less.
    """
    t = F.trim(_col(text))

    def cell(group: int) -> Column:
        number = F.regexp_extract(t, PAIR_PATTERN, group)
        exact = F.floor(number.try_cast("decimal(38,28)") * per_degree)
        return F.coalesce(exact.try_cast("bigint"), F.floor(number.try_cast("double") * per_degree).try_cast("bigint"))

    return F.when(t.rlike(PAIR_PATTERN), F.struct(cell(1).alias("lat_cell"), cell(2).alias("lng_cell")))


def array_to_text(arr: Column | str) -> Column:
    """A numeric array as the text a CSV snapshot stores, such as ``[1.5, 2.5]`` or ``[]``."""
    return _col(arr).cast("string")
