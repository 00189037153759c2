import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stridespark.plans import erasure
from stridespark.plans.history import settled_history
from stridespark.plans.inputs import inputs
from stridespark.plans.reference_sql import reference_sql
from stridespark.sinks.files import list_folders, path_exists
from tests.compare import TABLES, assert_same, duck

CANDIDATES = r"SELECT DISTINCT entry FROM snapshot_files WHERE entry LIKE 'my\_activity\_data%.csv' ESCAPE '\' AND regexp_matches(entry, '[0-9]{14}')"


@pytest.fixture(scope="module")
def gappy_dir(odd_dir, scratch):
    """The odd tables with a listing that lacks every snapshot of two days in three."""
    folder = f"{scratch}/gappy"
    os.makedirs(folder)
    for table in set(TABLES) - {"snapshot_files"}:
        os.symlink(f"{odd_dir}/{table}.parquet", f"{folder}/{table}.parquet")
    listed = "SELECT * FROM snapshot_files WHERE coalesce(try_cast(regexp_extract(entry, '[0-9]{8}') AS int), 0) % 3 = 0"
    duck(odd_dir, f"COPY ({listed}) TO '{folder}/snapshot_files.parquet' (FORMAT parquet)")
    return folder


def _snapshots(spark, landing: str) -> set[str]:
    return set(list_folders(spark, landing)) if path_exists(spark, landing) else set()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_erasure_certifies_what_was_stored(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(erasure.athlete_erasure(spark, data_dir), data_dir, reference_sql("athlete_erasure"))


def _all(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_erasure_leaves_everyone_else_as_they_were(spark, odd_dir, scratch):
    inp = inputs(spark, odd_dir)
    busiest = inp.snapshot_rows.groupBy("athlete_id").count().orderBy("count", ascending=False).first().athlete_id
    gone = spark.createDataFrame([(busiest,), (-1,)], "athlete_id long")
    history = settled_history(inp)
    for _ in range(2):  # a run can be repeated
        left = erasure.write_remaining(inp, gone, history, f"{scratch}/erasure")
    theirs = [r.account for r in inp.accounts.where(f"athlete_id = {busiest}").collect()]
    others = inp.snapshot_rows.where(f"athlete_id <> {busiest}")
    assert _all(left.snapshot_rows) == _all(others)
    assert _all(left.history) == _all(history.where(f"athlete_id <> {busiest}"))
    assert _all(left.api_pages) == _all(inp.api_pages.where(~F.col("account").isin(theirs)))
    assert _all(left.rewritten) == _all(inp.snapshot_rows.where(f"athlete_id = {busiest}").select("entry").distinct())
    erasure.assert_erased(left, gone, inp.accounts)


def test_a_trace_fails_the_erasure(spark, odd_dir):
    inp = inputs(spark, odd_dir)
    gone = inp.snapshot_rows.select("athlete_id").limit(1)
    untouched = erasure.Remaining(inp.snapshot_rows, inp.api_pages, settled_history(inp), gone)
    with pytest.raises(erasure.TraceLeftError):
        erasure.assert_erased(untouched, gone, inp.accounts)
