import datetime as dt
import os
import uuid
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from stridespark.operators import explore as ops
from stridespark.plans.curate import run_curate
from stridespark.plans.inputs import inputs
from stridespark.sources.landing import read_csv_exact
from stridespark.schemas import CURATED

starts = st.lists(
    st.one_of(st.none(), st.datetimes(dt.datetime(2024, 2, 25), dt.datetime(2024, 3, 8))), min_size=0, max_size=30
)
days = st.dates(dt.date(2024, 2, 24), dt.date(2024, 3, 9))


@settings(max_examples=25, deadline=None)
@given(starts, days, days)
def test_midnight_rows_are_a_subset_of_day_rows(spark, values, lo, hi):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, start_date timestamp")
    day = Counter(r.id for r in ops.date_range_filter(df, lo, hi, "day").collect())
    midnight = Counter(r.id for r in ops.date_range_filter(df, lo, hi, "midnight").collect())
    assert not (midnight - day)
    expected = {i for i, v in enumerate(values) if v is not None and lo <= v.date() <= hi}
    assert set(day) == expected


def test_repeated_overwrite_changes_nothing(spark, small_dir, scratch):
    out = os.path.join(scratch, f"twice-{uuid.uuid4().hex}")
    inp = inputs(spark, small_dir)
    _, folder = run_curate(inp, out)
    first = Counter(tuple(r) for r in read_csv_exact(spark, folder + "/*.csv", CURATED).collect())
    _, folder = run_curate(inp, out)
    second = Counter(tuple(r) for r in read_csv_exact(spark, folder + "/*.csv", CURATED).collect())
    assert first == second
    assert sum(first.values()) == run_curate(inp, out)[0].count()
