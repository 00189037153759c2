"""The landing folder: listing its files and reading CSV snapshots and curated output.

A snapshot is either a single CSV file ``my_activity_data_<stamp>.csv`` or a
folder of that name holding ``part-*.csv`` files. Listings of either kind are
normalised to ``(path, entry, length, modification_time)`` where ``entry`` is
the first path segment under the landing root, so both kinds look alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridespark.schemas import CSV_EXACT_READ, CSV_OPTIONS, CURATED, REQUIRED_SNAPSHOT_COLUMNS, SNAPSHOT_ROW


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` recursively, without reading file content.

    Uses the ``binaryFile`` source and never selects ``content``, so only the
    listing is touched. Note that Spark hides names starting with ``_`` or ``.``.
    """
    root = root.rstrip("/")
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", F.col("modificationTime").alias("modification_time"))
    )
    relative = F.regexp_replace(F.col("path"), r"^.*?" + _escape(root.split("://")[-1].lstrip("/")) + "/", "")
    return listing.select(
        "path",
        F.split(relative, "/").getItem(0).alias("entry"),
        "length",
        "modification_time",
    )


def _escape(text: str) -> str:
    special = set(r".^$*+?{}[]\|()")
    return "".join("\\" + ch if ch in special else ch for ch in text)


def read_snapshot_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read CSV snapshot files with declared types, binding columns by name.

    The header of the files decides which activity fields are present; each is
    read as text and cast to its declared type, absent optional fields become
    typed nulls and a missing required field raises. Extra columns are kept.
    """
    raw = spark.read.options(**{**CSV_EXACT_READ, "inferSchema": "false"}).csv(path)
    return conform_snapshot(raw)


def conform_snapshot(df: DataFrame) -> DataFrame:
    """Bind a snapshot by column name to the declared flat activity schema."""
    present = set(df.columns)
    missing = [c for c in REQUIRED_SNAPSHOT_COLUMNS if c not in present]
    if missing:
        raise ValueError(f"snapshot lacks required columns: {', '.join(missing)}")
    typed = []
    for field in SNAPSHOT_ROW.fields:
        if field.name in present:
            value = F.col(field.name)
            if not isinstance(field.dataType, T.StringType) and isinstance(df.schema[field.name].dataType, T.StringType):
                value = F.nullif(value, F.lit(""))
            typed.append(value.cast(field.dataType).alias(field.name))
        else:
            typed.append(F.lit(None).cast(field.dataType).alias(field.name))
    extras = [F.col(c) for c in df.columns if c not in {f.name for f in SNAPSHOT_ROW.fields}]
    return df.select(*typed, *extras)


def read_curated_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the curated output folder (any number of CSV parts) with its declared schema.

    As in the dashboard's reader, an empty text field counts as missing.
    """
    df = (
        spark.read.schema(CURATED)
        .options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .csv(folder.rstrip("/") + "/*.csv")
    )
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in CURATED.fields
        ]
    )


def read_csv_exact(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV this package wrote, with declared types and empty strings kept apart from nulls."""
    return spark.read.schema(schema).options(**CSV_EXACT_READ).option("enforceSchema", "false").csv(path)
