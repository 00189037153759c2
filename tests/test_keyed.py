import os
import uuid

import pytest

from stridespark.sinks.keyed import newest_version, open_table, upsert

@pytest.fixture()
def path(scratch):
    return os.path.join(scratch, f"keyed-{uuid.uuid4().hex}")


def _merge(spark, path, rows):
    return upsert(spark, "keyed_probe", spark.createDataFrame(rows, "id long, at int, name string"), "id", path, order=["at"])


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_greater_version_wins_and_repeats_change_nothing(spark, path):
    first = [(1, 1, "a"), (1, 2, "b"), (2, 5, None)]
    assert _rows(_merge(spark, path, first)) == [(1, 2, "b"), (2, 5, None)]
    later = [(1, 1, "late"), (2, 6, "c"), (3, 1, "new")]
    want = [(1, 2, "b"), (2, 6, "c"), (3, 1, "new")]
    assert _rows(_merge(spark, path, later)) == want
    assert _rows(_merge(spark, path, later)) == want


def test_unfinished_version_is_ignored(spark, path):
    _merge(spark, path, [(1, 1, "a")])
    # What a job leaves that died while writing the next version.
    half = f"{path}/v-0000000009-8-{uuid.uuid4().hex}"
    os.makedirs(half)
    open(f"{half}/part-00000.parquet", "w").close()
    assert newest_version(spark, path) != os.path.basename(half)
    assert _rows(open_table(spark, "keyed_probe", path, "id")) == [(1, 1, "a")]
    assert _rows(_merge(spark, path, [(2, 1, "b")])) == [(1, 1, "a"), (2, 1, "b")]


def test_stored_side_is_not_shuffled(spark, path):
    _merge(spark, path, [(1, 1, "a")])
    plan = open_table(spark, "keyed_probe", path, "id").groupBy("id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_table_is_found_by_its_folder_alone(spark, path):
    _merge(spark, path, [(1, 1, "a")])
    # A new process starts with an empty catalog.
    spark.sql("DROP TABLE keyed_probe")
    assert _rows(_merge(spark, path, [(2, 1, "b")])) == [(1, 1, "a"), (2, 1, "b")]
