import pytest

from stridespark.plans import publish as plans
from stridespark.sinks.files import publish
from tests.compare import duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_published_snapshots_hold_all_rows(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.entry: r.rows for r in plans.atomic_snapshot_publish(spark, data_dir).collect()}
    _, rows = duck(
        data_dir,
        """
        SELECT entry, count(*) FROM snapshot_rows
        WHERE entry IN (SELECT entry FROM snapshot_files WHERE starts_with(entry, 'my_activity_data')
                        AND ends_with(entry, '.csv') AND regexp_matches(entry, '[0-9]{14}'))
        GROUP BY entry
        """,
    )
    assert got == dict(rows)


def test_publishing_twice_replaces_the_first(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "id long, name string")
    df.write.csv(f"{scratch}/stage-one")
    spark.createDataFrame([(1, "b")], "id long, name string").write.csv(f"{scratch}/stage-two")
    publish(spark, f"{scratch}/stage-one", f"{scratch}/landing/snap.csv")
    publish(spark, f"{scratch}/stage-two", f"{scratch}/landing/snap.csv")
    assert [r._c1 for r in spark.read.csv(f"{scratch}/landing/snap.csv").collect()] == ["b"]
