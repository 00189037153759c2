import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from stridespark.operators.snapshots import candidate_snapshots, latest_entry
from stridespark.plans.folders import curate_pipeline, explore_pipeline, ingest_pipeline, landing_csv_table
from stridespark.sinks.files import csv_snapshot_sink
from stridespark.sources.landing import file_manifest, read_curated_csv, read_snapshot_csv
from stridespark.sources.pages import BadPageError, json_records_decode

# Made-up activity records for the tests.
FULL = {
    "id": 1, "name": "Morning Run", "distance": 10000.0, "moving_time": 3000, "elapsed_time": 3120,
    "total_elevation_gain": 42.0, "type": "Run", "sport_type": "Run", "start_date": "2024-03-02T06:00:00Z",
    "kudos_count": 4, "manual": False, "gear_id": "g1", "start_latlng": [40.5, 3.25], "end_latlng": [40.75, 3.5],
    "average_speed": 3.333, "max_speed": 4.5, "average_cadence": 85.2, "has_heartrate": True,
    "average_heartrate": 150.0, "max_heartrate": 170.0, "suffer_score": 30.0,
    "athlete": {"id": 7, "resource_state": 1}, "route": {"id": "r1", "detail": {"surface": "trail"}},
}
NO_HR = {k: v for k, v in FULL.items() if k not in ("average_heartrate", "max_heartrate", "has_heartrate")} | {"id": 2}
NO_GPS = FULL | {"id": 3, "start_latlng": [], "end_latlng": [], "route": None}
ODD_NAMES = [
    'Loop, "the big one"', "line one\nline two", "ends with \\", "  padded  ", "Côte d'Azur", "NA", "émoji 🏃",
]


def _pages(spark, records_per_page):
    rows = [("acct", i + 1, json.dumps(recs)) for i, recs in enumerate(records_per_page)]
    return spark.createDataFrame(rows, "account string, page int, body string")


@pytest.fixture()
def landing(scratch):
    path = os.path.join(scratch, f"landing-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path


def test_decode_keeps_order_and_absent_keys(spark):
    recs = json_records_decode(_pages(spark, [[FULL, NO_HR], [NO_GPS], []])).orderBy("page", "pos").collect()
    assert [(r.page, r.pos, r.record.id) for r in recs] == [(1, 0, 1), (1, 1, 2), (2, 0, 3)]
    assert recs[1].record.average_heartrate is None
    assert recs[2].record.route is None and recs[2].record.start_latlng == []


@pytest.mark.parametrize("body", ["not json", json.dumps({"message": "denied"}), "[1, 2]", '[{"id": 1}'])
def test_decode_rejects_bad_pages(spark, body):
    pages = spark.createDataFrame([("acct", 1, body)], "account string, page int, body string")
    with pytest.raises(BadPageError):
        json_records_decode(pages).collect()


def test_ingest_curate_explore_end_to_end(spark, landing, scratch):
    named = [FULL | {"id": 10 + i, "name": n} for i, n in enumerate(ODD_NAMES)]
    ingest_pipeline(_pages(spark, [[FULL, NO_HR]]), landing, "20240301060000")
    ingest_pipeline(_pages(spark, [named[:4], named[4:] + [NO_GPS]]), landing, "20240303060000")
    ingest_pipeline(_pages(spark, [[FULL]]), landing, "20240303060000", fmt="json")
    # A back-filled older snapshot that lands last must not be picked.
    ingest_pipeline(_pages(spark, [[NO_HR]]), landing, "20240201060000")
    manifest = file_manifest(spark, landing)
    assert latest_entry(candidate_snapshots(manifest)) == "my_activity_data_20240303060000.csv"
    out = os.path.join(scratch, f"curated-{uuid.uuid4().hex}")
    curated = curate_pipeline(spark, landing, out)
    assert curated.count() == len(named) + 1
    back = read_curated_csv(spark, out)
    assert sorted(r.name for r in back.collect() if r.name) == sorted(ODD_NAMES + ["Morning Run"])
    row = back.where(F.col("name") == "Morning Run").first()
    assert (row.distance_km, row.moving_time_min, row.average_speed_km, row.allure_min_km) == (10.0, 50.0, 12.0, 5.0)
    assert row.start_latlng == "[]" and row.average_cadence_reelle == 170.0
    views = explore_pipeline(spark, out, dt.date(2024, 3, 1), dt.date(2024, 3, 2), "2024-03-02 - NA")
    assert views["filtered"].count() == len(named) + 1
    assert views["lookup"].count() == 1
    assert views["preview"].count() == 5


def test_snapshot_reader_binds_by_name_and_checks_required(spark, scratch):
    folder = os.path.join(scratch, f"drift-{uuid.uuid4().hex}")
    reordered = spark.createDataFrame(
        [("2024-03-01T07:00:00Z", 1000.0, "Drift", 300, 320, 5)],
        "start_date string, distance double, name string, moving_time long, elapsed_time long, extra int",
    )
    csv_snapshot_sink(reordered, folder, "20240301070000")
    snap = read_snapshot_csv(spark, f"{folder}/my_activity_data_20240301070000.csv")
    row = snap.first()
    assert (row.name, row.distance, row.average_heartrate, row.extra) == ("Drift", 1000.0, None, "5")
    missing = spark.createDataFrame([("x", 1)], "name string, moving_time int")
    csv_snapshot_sink(missing, folder, "20240302070000")
    with pytest.raises(ValueError):
        read_snapshot_csv(spark, f"{folder}/my_activity_data_20240302070000.csv")


def test_landing_table_covers_csv_snapshots_only(spark, landing):
    ingest_pipeline(_pages(spark, [[FULL, NO_HR]]), landing, "20240301060000")
    ingest_pipeline(_pages(spark, [[NO_GPS]]), landing, "20240302060000")
    ingest_pipeline(_pages(spark, [[FULL]]), landing, "20240303060000", fmt="json")
    table = landing_csv_table(spark, "landing_probe_" + uuid.uuid4().hex[:8], landing)
    counts = {r.entry: r["count"] for r in table.groupBy("entry").count().collect()}
    assert counts == {"my_activity_data_20240301060000.csv": 2, "my_activity_data_20240302060000.csv": 1}


def test_single_part_output_passes_the_strict_check(spark, scratch):
    from stridespark.operators.snapshots import assert_outputs_ok, output_file_check
    from stridespark.sinks.files import write_csv

    root = os.path.join(scratch, f"outputs-{uuid.uuid4().hex}")
    df = spark.range(100).select(F.col("id"), F.lit("x").alias("name")).repartition(4)
    write_csv(df, f"{root}/transformed_activity_data_final", single_file=True)
    write_csv(df, f"{root}/transformed_activity_data_parts")
    checks = output_file_check(file_manifest(spark, root))
    got = {r.entry: (r.csv_files, r.ok) for r in checks.collect()}
    assert got["transformed_activity_data_final"] == (1, True)
    assert got["transformed_activity_data_parts"][1] is False
    assert_outputs_ok(checks, ["transformed_activity_data_final"])
    with pytest.raises(ValueError):
        assert_outputs_ok(checks, ["transformed_activity_data_parts"])


def test_landing_table_matches_columns_by_name(spark, landing):
    for name, text in (("a.csv", "name,distance\nrun,5\n"), ("b.csv", "distance,extra,Name\n7,x,ride\n"), ("c.csv", "name,distance\nwalk,\n"), ("d.txt", "no\n")):
        with open(os.path.join(landing, name), "w") as file:
            file.write(text)
    table = "landing_order_" + uuid.uuid4().hex[:8]
    landing_csv_table(spark, table, landing)
    rows = {tuple(r) for r in spark.newSession().table(table).select("entry", "filled", "name", "distance", "extra").collect()}
    assert rows == {("a.csv", 2, "run", "5", None), ("b.csv", 3, "ride", "7", "x"), ("c.csv", 1, "walk", None, None)}


#: Made-up records whose keys clash with each other and with columns of our own.
CLASHING = [
    {"id": 1, "page": 3, "account": "a", "athlete_id": 5, "athlete": {"id": 7, "Id": 8}, "Name": "upper", "name": "lower", "run_stamp": "x", "filled": 9},
    {"id": 2, "new": {"deep": {"er": [1, "two", None]}}, "new_deep": 1, "a.b": 1, "a": {"b": 2}, "": "", "odd, \"key\"\n": True, "end_of_row": 0},
    {"id": None},
    {},
]


def test_ingest_keeps_every_field_of_any_record(spark, landing):
    path = ingest_pipeline(_pages(spark, [CLASHING]), landing, "20240301060000")
    ingest_pipeline(_pages(spark, [[{"id": 3, "Name": "alone"}]]), landing, "20240302060000")
    assert path.endswith("/my_activity_data_20240301060000.csv")
    table = landing_csv_table(spark, "landing_clash_" + uuid.uuid4().hex[:8], landing)
    rows = {(r.entry[17:25], r.id): r.asDict() for r in table.collect()}
    assert len(rows) == 4 - 1 + 1 and table.count() == 5  # two records have no id
    first, second, third = rows["20240301", "1"], rows["20240301", "2"], rows["20240302", "3"]
    assert (first["name"], first["page"], first["account"], first["athlete_id"], first["filled"]) == ("lower", "3", "a", "7", 10)
    values = sorted(v for k, v in second.items() if v is not None and k not in ("entry", "filled"))
    assert values == sorted(["", "2", '[1, "two", null]', "1", "1", "2", "true", "0"]) and second["filled"] == 7
    assert third["name"] is None and "alone" in third.values()
    assert ingest_pipeline(_pages(spark, [[]]), landing, "20240303060000") is None


def test_replaced_snapshots_are_never_lost(spark, landing):
    for name in ("one", "two", "three"):
        ingest_pipeline(_pages(spark, [[{"id": 1, "name": name}]]), landing, "20240301060000")
    assert [r.name for r in landing_csv_table(spark, "landing_again_" + uuid.uuid4().hex[:8], landing).collect()] == ["three"]
    aside = spark.read.option("header", True).option("recursiveFileLookup", True).csv(f"{landing}_staging")
    assert sorted(r.name for r in aside.collect()) == ["one", "two"]


def test_a_name_of_a_table_that_owns_its_files_is_not_taken(spark, landing):
    spark.sql("CREATE TABLE owned_rows_header_0 (x INT) USING parquet")
    spark.sql("INSERT INTO owned_rows_header_0 VALUES (1)")
    ingest_pipeline(_pages(spark, [[FULL]]), landing, "20240301060000")
    with pytest.raises(ValueError, match="owns its files"):
        landing_csv_table(spark, "owned_rows", landing)
    assert spark.table("owned_rows_header_0").count() == 1
