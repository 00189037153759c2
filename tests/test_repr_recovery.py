import json

from stridespark.sources.repr_snapshots import recover_repr_snapshots
from tests.test_plans import plan_text


def test_printouts_round_trip_to_the_same_records(spark):
    # Made-up records printed the way an old raw snapshot stored them.
    records = [
        {"id": 1, "name": "Côte d'Azur \"run\"", "manual": False, "gear_id": None, "start_latlng": [43.5, 7.25]},
        {"id": 2, "name": "Back\\slash", "route": {"id": "r1", "detail": {}}, "kudos_count": 3, "distance": 1005.0},
        {"id": 3, "name": "emoji 🏃", "average_speed": 1e-05, "end_latlng": []},
    ]
    files = spark.createDataFrame(
        [("my_activity_data_20240101000000.json", str(records)), ("broken.json", "[{'id': 1,"), ("empty.json", "[]")],
        "entry string, text string",
    )
    out = recover_repr_snapshots(files).collect()
    good = sorted((r.pos, json.loads(r.record)) for r in out if r.entry.startswith("my_") and r.recovered)
    assert [rec for _, rec in good] == records
    assert [r.recovered for r in out if r.entry == "broken.json"] == [False]
    assert [r for r in out if r.entry == "empty.json"] == []


def test_code_in_printout_is_never_run(spark):
    # Made-up hostile text: it must be rejected, not evaluated.
    files = spark.createDataFrame([("x.json", "[__import__('os').getcwd()]")], "entry string, text string")
    (row,) = recover_repr_snapshots(files).collect()
    assert row.recovered is False


def test_a_worker_gets_few_printouts_at_a_time(spark):
    # An Arrow batch may hold 64 MB of text, and its copies in a worker ten times that.
    files = spark.createDataFrame([("a.json", "[]")], "entry string, text string")
    text = plan_text(recover_repr_snapshots(files))
    assert "BatchEvalPython" in text and "Arrow" not in text
