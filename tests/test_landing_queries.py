import os

import pandas as pd
import pytest

from stridespark.plans import landing as plans
from stridespark.plans.reference_sql import reference_sql
from tests.compare import assert_same

LANDING_JOBS = [
    "output_file_check",
    "missing_snapshot_days",
    "snapshot_profile",
    "external_stage_table",
    "load_global_activity",
]


@pytest.mark.parametrize("name", LANDING_JOBS)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    # The expected rows are those of one load, so each load has a table of its own.
    own = {"table": f"raw.loaded_from_{which}"} if name == "load_global_activity" else {}
    df = getattr(plans, name)(spark, data_dir, **own)
    assert_same(df, data_dir, reference_sql(name))


def test_strict_output_check(spark, small_dir):
    with pytest.raises(ValueError):
        plans.output_file_check(spark, small_dir, strict_for=["transformed_activity_data_v2"])
    assert plans.output_file_check(spark, small_dir, strict_for=["transformed_activity_data_final"]).count() >= 1


def test_load_keeps_rows_that_are_there_and_adds_once(spark, tiny_dir):
    table = "raw.earlier_activity"
    spark.sql("CREATE DATABASE IF NOT EXISTS raw")
    spark.sql(f"CREATE TABLE {table} (test_1 STRING, test_2 DECIMAL(38,0)) USING parquet")
    spark.sql(f"INSERT INTO {table} VALUES ('here before', 1)")
    staged = spark.read.parquet(f"{tiny_dir}/global_activity.parquet").count()
    for _ in range(2):
        assert plans.load_global_activity(spark, tiny_dir, table).count() == staged + 1
    assert spark.table(table).where("test_1 = 'here before'").count() == 1


def test_load_adds_what_the_staged_files_gained(spark, scratch):
    table, data_dir = "raw.growing_activity", f"{scratch}/growing"
    file = f"{data_dir}/global_activity.parquet/first.parquet"
    os.makedirs(os.path.dirname(file))

    def stage(path, *names):
        pd.DataFrame({"test_1": names, "test_2": range(len(names))}).to_parquet(path)

    def load():
        return sorted(r.test_1 for r in plans.load_global_activity(spark, data_dir, table).collect())

    stage(file, "a", "b")
    assert load() == ["a", "b"]
    stage(file.replace("first", "second"), "a", "c")
    assert load() == load() == ["a", "a", "b", "c"]
    stage(file, "a", "b", "d")
    assert load() == load() == ["a", "a", "b", "c", "d"]


def test_stage_name_lists_all_columns_of_csv_entries(spark, small_dir):
    plans.external_stage_table(spark, small_dir)
    view = spark.newSession().table(plans.CSV_SNAPSHOTS_VIEW)
    assert view.columns == spark.read.parquet(f"{small_dir}/snapshot_rows.parquet").columns
    assert view.where("NOT endswith(entry, '.csv')").isEmpty()
