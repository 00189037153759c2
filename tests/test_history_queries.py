import math

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridespark.operators.history import CONTENT_COLUMNS, merge_log, snapshot_changes, snapshot_versions, with_previous_version
from stridespark.plans import history as plans
from stridespark.schemas import SNAPSHOT_ROW
from tests.compare import duck

HISTORY_JOBS = [
    "activity_history",
    "snapshot_merge_log",
    "snapshot_changes",
    "activity_versions",
    "athlete_weekly_volume",
    "gear_usage",
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_unique_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    est = plans.approx_unique_activities(spark, data_dir).first()
    _, exact = duck(data_dir, "SELECT count(DISTINCT id), count(DISTINCT athlete_id) FROM snapshot_rows")
    ids, athletes = exact[0]
    assert abs(est.activities - ids) <= 0.05 * ids
    assert abs(est.athletes - athletes) <= 0.05 * athletes


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_pace_quantiles_rank_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.athlete_id: r for r in plans.approx_pace_quantiles(spark, data_dir).collect()}
    history = plans.activity_history(spark, data_dir)
    runs = history.where("sport_type = 'Run'").select("athlete_id", "average_speed").collect()
    paces: dict[int, list[float]] = {}
    con = duckdb.connect()
    for r in runs:
        if r.average_speed is None:
            continue
        kmh, pace = con.execute(
            "SELECT k, CAST(round(CAST(CAST(60 / nullif(k, 0) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) "
            "FROM (SELECT CAST(round(CAST(CAST(? * 3.6 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS k)",
            [r.average_speed],
        ).fetchone()
        if pace is None or kmh == 0:
            continue
        paces.setdefault(r.athlete_id, []).append(pace)
    assert set(got) == set(paces)
    for athlete, values in paces.items():
        values.sort()
        n = len(values)
        row = got[athlete]
        assert row.runs == n
        for q, est in ((0.5, row.p50_pace), (0.9, row.p90_pace)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_changes_between_neighbouring_snapshots(spark):
    """Made-up snapshots a to d, of which c is empty: content goes back and forth, ids leave and return."""
    cands = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 4)], "entry string, seq int")
    seen = [("a", 1, "x"), ("b", 1, "y"), ("d", 1, "x"), ("a", 2, None), ("b", 2, None), ("b", 3, "z")]
    versions = spark.createDataFrame(seen, "entry string, id long, name string")
    for column in CONTENT_COLUMNS:
        if column != "name":
            versions = versions.withColumn(column, F.lit(None).cast("string"))
    got = {tuple(r) for r in snapshot_changes(versions, cands).collect()}
    assert got == {
        ("b", "a", 1, "changed"), ("b", "a", 3, "added"),
        ("c", "b", 1, "removed"), ("c", "b", 2, "removed"), ("c", "b", 3, "removed"),
        ("d", "c", 1, "added"),
    }


def merged(spark, rows):
    """The merge log of made-up snapshots a to d, given as (entry, id, values that aren't null)."""
    cands = spark.createDataFrame([(e, e, i) for i, e in enumerate("abcd")], "entry string, stamp string, seq int")
    schema = T.StructType([*SNAPSHOT_ROW.fields, T.StructField("entry", T.StringType())])
    full = [tuple({"entry": entry, "id": id_, **values}.get(c) for c in schema.names) for entry, id_, values in rows]
    versions = snapshot_versions(spark.createDataFrame(full, schema), cands)
    return versions, {r.entry: (r.inserted, r.updated, r.unchanged, r.stored) for r in merge_log(versions, cands).collect()}


def test_merge_log_tells_contents_apart(spark):
    """Snapshot d is empty."""
    _, log = merged(spark, [
        # The same value in another column is another content.
        ("a", 1, {"average_heartrate": 150.0}), ("b", 1, {"max_heartrate": 150.0}), ("c", 1, {"max_heartrate": 150.0}),
        ("a", 2, {}), ("b", 2, {"name": ""}), ("c", 2, {}),
        # Zeros of either sign are equal, and so are values that aren't numbers.
        ("a", 3, {"distance": 0.0, "max_speed": math.nan}), ("c", 3, {"distance": -0.0, "max_speed": math.nan}),
        # Rows without an id count as one activity.
        ("a", None, {"name": "x"}), ("a", None, {"name": "w"}), ("b", None, {"name": "x"}),
        # Of repeats the most kudos win, then the greatest content.
        ("b", 4, {"kudos_count": 2, "name": "p"}), ("b", 4, {"kudos_count": 1, "name": "z"}),
        ("c", 4, {"kudos_count": 2, "name": "o"}), ("c", 4, {"kudos_count": 2, "name": "p"}), ("c", 4, {"name": "q"}),
    ])
    assert log == {"a": (4, 0, 0, 4), "b": (1, 2, 1, 5), "c": (0, 1, 3, 5), "d": (0, 0, 0, 5)}


def test_versions_are_compared_without_their_columns(spark):
    """What the window over an activity's versions shuffles doesn't grow with their columns."""
    versions, _ = merged(spark, [("a", 1, {"name": "x"}), ("b", 1, {"name": "y"})])
    compared = with_previous_version(versions).select("entry", "cur", "prev")
    assert dict(compared.dtypes) == {"entry": "string", "cur": "bigint", "prev": "bigint"}
