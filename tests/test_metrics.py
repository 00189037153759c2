import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stridespark.operators.curate import curate
from stridespark.operators.snapshots import candidate_snapshots, latest_entry
from stridespark.schemas import CURATED_COLUMNS, SNAPSHOT_ROW

SCHEMA = "distance double, moving_time long, elapsed_time long, average_speed double, max_speed double, average_cadence double"

# distance, moving, elapsed, avg speed, max speed, cadence -> km, moving min, elapsed min, km/h, max km/h, steps, pace
CASES = [
    ((10000.0, 3000, 3120, 3.333, 4.5, 85.2), (10.0, 50.0, 52.0, 12.0, 16.2, 170.0, 5.0)),
    ((1005.0, 502, 531, 2.001, 2.5, 85.25), (1.01, 8.37, 8.85, 7.2, 9.0, 171.0, 8.33)),
    ((2002.0, 1000, 1000, 2.002, 2.5, 80.0), (2.0, 16.67, 16.67, 7.21, 9.0, 160.0, 8.32)),
    ((0.0, 0, 1800, 0.0, 0.0, None), (0.0, 0.0, 30.0, 0.0, 0.0, None, None)),
    ((1.0, 1000, 1000, 0.001, 0.1, 0.0), (0.0, 16.67, 16.67, 0.0, 0.36, 0.0, None)),
    ((21097.5, 6963, 7001, 3.03, 5.125, 88.7), (21.1, 116.05, 116.68, 10.91, 18.45, 177.0, 5.5)),
    ((12200.0, 0, 3911, None, None, None), (12.2, 0.0, 65.18, None, None, None, None)),
    ((8050.0, 0, 2574, None, None, None), (8.05, 0.0, 42.9, None, None, None, None)),
    ((4840.0, 0, 1536, None, None, None), (4.84, 0.0, 25.6, None, None, None, None)),
]


def _flat(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in SNAPSHOT_ROW.fields if f.name not in df.columns]
    return df.select("*", *others)


def test_metric_cases(spark):
    out = curate(_flat(spark, [c for c, _ in CASES])).collect()
    derived = ["distance_km", "moving_time_min", "elapsed_time_min", "average_speed_km", "max_speed_km",
               "average_cadence_reelle", "allure_min_km"]
    got = sorted(tuple(r[c] for c in derived) for r in out)
    assert got == sorted(e for _, e in CASES)


def test_curated_layout(spark):
    assert curate(_flat(spark, [CASES[0][0]])).columns == CURATED_COLUMNS


def _half_up(x: float, places: int) -> float:
    q = decimal.Decimal(1).scaleb(-places)
    return float(decimal.Decimal(repr(x)).quantize(q, rounding=decimal.ROUND_HALF_UP))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.floats(0, 100000, allow_nan=False).map(lambda v: round(v, 1)),
                          st.integers(0, 50000), st.floats(0, 12, allow_nan=False).map(lambda v: round(v, 3))),
                min_size=1, max_size=20))
def test_rounding_is_half_up_on_decimal_text(spark, rows):
    df = _flat(spark, [(d, m, m, s, s, None) for d, m, s in rows])
    out = curate(df).select("distance_m", "moving_time_sec", "average_speed_m_sec", "distance_km",
                             "moving_time_min", "average_speed_km", "allure_min_km").collect()
    assert len(out) == len(rows)
    for r in out:
        assert r.distance_km == _half_up(r.distance_m / 1000, 2)
        assert r.moving_time_min == _half_up(r.moving_time_sec / 60, 2)
        kmh = _half_up(r.average_speed_m_sec * 3.6, 2)
        assert r.average_speed_km == kmh
        assert r.allure_min_km == (None if kmh == 0 else _half_up(60 / kmh, 2))


@settings(max_examples=20, deadline=None)
@given(st.permutations([
    "my_activity_data_20240101060000.csv", "my_activity_data_20240102060000.csv",
    "my_activity_data_20240102060000_copy.csv", "my_activity_data_20240103060000.json",
    "my_activity_data_20240104060000.CSV", "my_activity_data_20240105.csv", "other_20240106060000.csv",
]))
def test_newest_pick_ignores_listing_order(spark, entries):
    listing = spark.createDataFrame([(e,) for e in entries], "entry string")
    assert latest_entry(candidate_snapshots(listing)) == "my_activity_data_20240102060000.csv"


def test_no_candidate_is_a_clear_error(spark):
    listing = spark.createDataFrame([("other.csv",), ("my_activity_data.csv",)], "entry string")
    with pytest.raises(LookupError):
        latest_entry(candidate_snapshots(listing))


def test_select_rename_and_names(spark):
    import datetime as dt

    from stridespark.functions.text import snapshot_name, snapshot_stamp, stamp_of
    from stridespark.operators.curate import rename_with_units, select_activity_columns

    flat = _flat(spark, [CASES[0][0]]).withColumn("id", F.lit(5).cast("long"))
    kept = rename_with_units(select_activity_columns(flat, keep=("id",)))
    assert kept.columns[:3] == ["id", "name", "distance_m"] and "max_speed_m_sec" in kept.columns
    df = spark.createDataFrame([(dt.datetime(2024, 7, 3, 6, 0, 5),)], "ts timestamp")
    row = df.select(snapshot_name(stamp_of("ts")).alias("n")).select("n", snapshot_stamp("n").alias("s")).first()
    assert (row.n, row.s) == ("my_activity_data_20240703060005.csv", "20240703060005")
