import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from stridespark.operators.curate import curate
from stridespark.operators.history import history_from_states, id_states
from stridespark.operators.snapshots import candidate_snapshots, with_snapshot_order
from stridespark.schemas import MANIFEST, SNAPSHOT_ROW
from stridespark.sources.landing import conform_snapshot
from stridespark.streaming import history, refresh


def _rows(spark, data):
    # Made-up snapshot rows: (entry, id, name, kudos, athlete).
    base = spark.createDataFrame(data, "entry string, id long, name string, kudos_count long, athlete_id long")
    filled = [
        F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in SNAPSHOT_ROW.fields
    ]
    return base.select("entry", *filled).withColumns(
        {
            "distance": F.lit(5000.0),
            "moving_time": F.lit(1500).cast("long"),
            "elapsed_time": F.lit(1600).cast("long"),
            "average_speed": F.lit(3.3),
            "start_date": F.lit("2024-03-01T07:00:00Z"),
        }
    )


def _listing(spark, entries):
    t0 = dt.datetime(2024, 3, 1)
    return spark.createDataFrame(
        [(f"/landing/{e}", e, 10, t0 + dt.timedelta(hours=i)) for i, e in enumerate(entries)], MANIFEST
    )


ROWS = [
    ("my_activity_data_20240301060000.csv", 1, "Old", 1, 7),
    ("my_activity_data_20240303060000.csv", 1, "", 5, 7),
    ("my_activity_data_20240303060000.csv", 2, None, 2, 8),
    ("my_activity_data_20240303060000.csv", 2, None, 3, 8),
    ("my_activity_data_20240302060000.csv", 3, "Middle", 1, 8),
    ("other_20240304060000.csv", 9, "Ignored", 1, 9),
]


def test_refresh_follows_newest_and_ignores_late_older(spark, scratch):
    base = os.path.join(scratch, f"refresh-{uuid.uuid4().hex}")
    rows = _rows(spark, ROWS)
    arrivals = [
        ["my_activity_data_20240301060000.csv"],
        ["my_activity_data_20240303060000.csv", "other_20240304060000.csv"],
        ["my_activity_data_20240302060000.csv"],
    ]
    for i, entries in enumerate(arrivals[:2]):
        _listing(spark, entries).coalesce(1).write.parquet(f"{base}/listing/a{i}")
    refresh.run_incremental_refresh(
        spark, refresh.listing_stream_from_folder(spark, f"{base}/listing/*", 1), rows, f"{base}/out", f"{base}/ck"
    )
    _listing(spark, arrivals[2]).coalesce(1).write.parquet(f"{base}/listing/a2")
    refresh.run_incremental_refresh(
        spark, refresh.listing_stream_from_folder(spark, f"{base}/listing/*", 1), rows, f"{base}/out", f"{base}/ck"
    )
    got = sorted((repr(r.name), r.kudos_count) for r in refresh.read_refreshed(spark, f"{base}/out").collect())
    newest = rows.where(F.col("entry") == "my_activity_data_20240303060000.csv").drop("entry")
    want = sorted((repr(r.name), r.kudos_count) for r in curate(conform_snapshot(newest)).collect())
    assert got == want
    assert (repr(""), 5) in got


def test_history_stream_equals_batch_history(spark, scratch):
    base = os.path.join(scratch, f"history-{uuid.uuid4().hex}")
    rows = _rows(spark, ROWS)
    cands = with_snapshot_order(candidate_snapshots(_listing(spark, [r[0] for r in ROWS])))
    # The newest snapshot arrives first, the oldest last.
    for i, entry in enumerate(sorted({r[0] for r in ROWS}, reverse=True)):
        rows.where(F.col("entry") == entry).coalesce(1).write.parquet(f"{base}/rows/a{i}")
    table = "history_stream_test_" + uuid.uuid4().hex[:8]
    for _ in range(2):
        history.run_history_stream(spark, history.rows_stream_from_folder(spark, f"{base}/rows/*", 2), cands, f"{base}/ck", table)
    cols = ["id", "name", "kudos_count", "last_stamp", "snapshots"]
    got = sorted(tuple(map(repr, r)) for r in history.read_history(spark, f"{base}/ck", table).select(*cols).collect())
    batch = history_from_states(id_states(rows, cands))
    want = sorted(tuple(map(repr, r)) for r in batch.select(*cols).collect())
    assert got == want
    assert tuple(map(repr, (1, "", 5, "20240303060000", 2))) in got


def test_refresh_over_a_real_landing_folder(spark, scratch):
    from stridespark.sinks.files import csv_snapshot_sink

    base = os.path.join(scratch, f"landing-stream-{uuid.uuid4().hex}")
    rows = _rows(spark, ROWS)
    for entry in ["my_activity_data_20240303060000.csv", "my_activity_data_20240301060000.csv"]:
        stamp = entry.split("_")[-1].split(".")[0]
        csv_snapshot_sink(rows.where(F.col("entry") == entry).drop("entry"), f"{base}/landing", stamp)
    listing = refresh.landing_listing_stream(spark, f"{base}/landing")
    reader = refresh.rows_from_folder(spark, f"{base}/landing")
    refresh.run_incremental_refresh(spark, listing, reader, f"{base}/out", f"{base}/ck")
    got = sorted((repr(r.name), r.kudos_count) for r in refresh.read_refreshed(spark, f"{base}/out").collect())
    assert got == [(repr(""), 5), (repr(None), 2), (repr(None), 3)]
