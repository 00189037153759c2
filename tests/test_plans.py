import contextlib
import io

from stridespark.plans import curate, history
from stridespark.plans.inputs import inputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_curate_is_one_projection_over_a_pushed_down_scan(spark, small_dir):
    text = plan_text(curate.curate_latest(inputs(spark, small_dir)))
    assert "Exchange" not in text
    assert not any(node in text for node in PYTHON_NODES)
    assert "PushedFilters: [IsNotNull(entry), EqualTo(entry," in text
    read_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "route_id" not in read_schema and "athlete_id" not in read_schema


def test_candidate_filter_reaches_the_row_scan(spark, small_dir):
    text = plan_text(history.history_of(inputs(spark, small_dir)))
    assert "StringStartsWith(entry,my_activity_data)" in text
