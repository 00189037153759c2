"""Declared schemas of every table the package reads or writes.

Types are declared rather than inferred: inference costs an extra pass, types
an all-empty column as string and binds CSV columns by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Flat activity columns of a CSV snapshot, in the order the flattening step
# writes them: top-level fields first, nested leaves last (path joined by "_").
SNAPSHOT_ROW = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("moving_time", T.LongType()),
        T.StructField("elapsed_time", T.LongType()),
        T.StructField("total_elevation_gain", T.DoubleType()),
        T.StructField("sport_type", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("kudos_count", T.LongType()),
        T.StructField("gear_id", T.StringType()),
        T.StructField("start_latlng", T.StringType()),
        T.StructField("end_latlng", T.StringType()),
        T.StructField("average_speed", T.DoubleType()),
        T.StructField("max_speed", T.DoubleType()),
        T.StructField("average_cadence", T.DoubleType()),
        T.StructField("average_heartrate", T.DoubleType()),
        T.StructField("max_heartrate", T.DoubleType()),
        T.StructField("suffer_score", T.DoubleType()),
        T.StructField("manual", T.BooleanType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("route_detail_surface", T.StringType()),
    ]
)

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_ROW.fields]

# Fields a snapshot must carry for the curate job to run at all.
REQUIRED_SNAPSHOT_COLUMNS = ("name", "start_date", "distance", "moving_time", "elapsed_time")

# The 16 activity fields the curate job keeps, in output order.
CURATE_INPUT_COLUMNS = [
    "name",
    "distance",
    "moving_time",
    "elapsed_time",
    "total_elevation_gain",
    "start_date",
    "kudos_count",
    "gear_id",
    "start_latlng",
    "end_latlng",
    "average_speed",
    "max_speed",
    "average_cadence",
    "average_heartrate",
    "max_heartrate",
    "suffer_score",
]

# The six renames that add a unit suffix.
UNIT_RENAMES = {
    "distance": "distance_m",
    "moving_time": "moving_time_sec",
    "elapsed_time": "elapsed_time_sec",
    "total_elevation_gain": "total_elevation_gain_m",
    "average_speed": "average_speed_m_sec",
    "max_speed": "max_speed_m_sec",
}

CURATED = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("distance_m", T.DoubleType()),
        T.StructField("moving_time_sec", T.LongType()),
        T.StructField("elapsed_time_sec", T.LongType()),
        T.StructField("total_elevation_gain_m", T.DoubleType()),
        T.StructField("start_date", T.TimestampType()),
        T.StructField("kudos_count", T.LongType()),
        T.StructField("gear_id", T.StringType()),
        T.StructField("start_latlng", T.StringType()),
        T.StructField("end_latlng", T.StringType()),
        T.StructField("average_speed_m_sec", T.DoubleType()),
        T.StructField("max_speed_m_sec", T.DoubleType()),
        T.StructField("average_cadence", T.DoubleType()),
        T.StructField("average_heartrate", T.DoubleType()),
        T.StructField("max_heartrate", T.DoubleType()),
        T.StructField("suffer_score", T.DoubleType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("moving_time_min", T.DoubleType()),
        T.StructField("elapsed_time_min", T.DoubleType()),
        T.StructField("average_speed_km", T.DoubleType()),
        T.StructField("max_speed_km", T.DoubleType()),
        T.StructField("average_cadence_reelle", T.DoubleType()),
        T.StructField("allure_min_km", T.DoubleType()),
    ]
)

CURATED_COLUMNS = [f.name for f in CURATED.fields]

# One raw activity record as the fitness service returns it. Keys absent from
# a record decode as null.
RAW_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("resource_state", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("moving_time", T.LongType()),
        T.StructField("elapsed_time", T.LongType()),
        T.StructField("total_elevation_gain", T.DoubleType()),
        T.StructField("type", T.StringType()),
        T.StructField("sport_type", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("kudos_count", T.LongType()),
        T.StructField("manual", T.BooleanType()),
        T.StructField("gear_id", T.StringType()),
        T.StructField("start_latlng", T.ArrayType(T.DoubleType())),
        T.StructField("end_latlng", T.ArrayType(T.DoubleType())),
        T.StructField("average_speed", T.DoubleType()),
        T.StructField("max_speed", T.DoubleType()),
        T.StructField("average_cadence", T.DoubleType()),
        T.StructField("has_heartrate", T.BooleanType()),
        T.StructField("average_heartrate", T.DoubleType()),
        T.StructField("max_heartrate", T.DoubleType()),
        T.StructField("suffer_score", T.DoubleType()),
        T.StructField("device_name", T.StringType()),
        T.StructField(
            "athlete",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("resource_state", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "route",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField(
                        "detail",
                        T.StructType([T.StructField("surface", T.StringType())]),
                    ),
                ]
            ),
        ),
    ]
)

# The warehouse placeholder table.
GLOBAL_ACTIVITY = T.StructType(
    [
        T.StructField("test_1", T.StringType()),
        T.StructField("test_2", T.DecimalType(38, 0)),
    ]
)

# Listing of a landing folder.
MANIFEST = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("entry", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
    ]
)

# CSV dialect shared by every CSV writer and reader: RFC 4180 quoting (quotes
# doubled, fields with separators, quotes or line breaks quoted), multi-line
# records, no white-space trimming and microsecond timestamps with an offset.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

# Reading our own CSV back exactly: Spark writes an empty string as "" and a
# null as an empty field. With the default null marker both read as null; a
# marker that never occurs in text keeps "" as an empty string.
CSV_EXACT_READ = {**CSV_OPTIONS, "nullValue": "\u0000"}
