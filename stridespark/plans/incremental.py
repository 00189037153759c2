"""The activity history kept up to date by merging only newly arrived snapshots.

A history lies in a folder: ``states`` is an id-keyed table with what is known of each
activity, ``merged`` a ledger with one part for each run, naming the snapshots it merged.
The ledger is written last. A run that dies before that is done again by the next one,
and since merging the same rows twice changes nothing, nothing is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridespark.operators import history as ops
from stridespark.plans.history import ordered_candidates, settled_history
from stridespark.plans.inputs import Inputs, inputs
from stridespark.session import fresh_work_path
from stridespark.sinks.files import list_folders, path_exists
from stridespark.sinks.keyed import folder_table, open_table, upsert

LEDGER = "run int, entry string, stamp string"
CUT = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


class HistoryMismatchError(AssertionError):
    """Raised when the merged history differs from one built anew."""


def _name(path: str) -> str:
    return folder_table("history_states", path)


def merged_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """``(run, entry, stamp)`` of every snapshot that finished runs have merged into the history at ``path``."""
    ledger = f"{path}/merged"
    runs = [r for r in list_folders(spark, ledger) if path_exists(spark, f"{ledger}/{r}/_SUCCESS")] if path_exists(spark, ledger) else []
    return spark.read.schema(LEDGER).parquet(*[f"{ledger}/{r}" for r in runs]) if runs else spark.createDataFrame([], LEDGER)


def new_snapshots(inp: Inputs, path: str, before: dt.datetime | None = None) -> list[str]:
    """Candidates that arrived, by the latest change of their files, before a time and aren't merged yet.

    One name for each new snapshot comes to the driver, like a folder listing.
    """
    arrived = inp.snapshot_files.groupBy("entry").agg(F.max("modification_time").alias("at"))
    waiting = ordered_candidates(inp).join(arrived, "entry")
    if before is not None:
        waiting = waiting.where(F.col("at") < F.lit(before))
    return sorted(r.entry for r in waiting.join(merged_snapshots(inp.spark, path), "entry", "left_anti").select("entry").collect())


def merge_new_snapshots(inp: Inputs, path: str, before: dt.datetime | None = None) -> int:
    """Merge the new snapshots into the history at ``path`` and return the run's number.

    Their names filter the scan of the stored rows, so rows of merged snapshots aren't read.
    """
    spark = inp.spark
    run = (merged_snapshots(spark, path).agg(F.max("run")).first()[0] or 0) + 1
    entries = new_snapshots(inp, path, before)
    if not entries:
        return run
    candidates = ordered_candidates(inp).where(F.col("entry").isin(entries))
    rows = ops.settled_rows(inp.snapshot_rows.where(F.col("entry").isin(entries)))
    states = ops.id_states(rows, candidates, ops.HISTORY_VALUES).withColumn("runs", F.array(F.lit(run)))
    none = F.array().cast("array<int>")
    merge = ops.STATE_MERGE | {"runs": lambda s, u: F.array_union(F.coalesce(s, none), F.coalesce(u, none))}
    upsert(spark, _name(path), states, "id", f"{path}/states", combine=merge)
    ledger = candidates.select(F.lit(run).alias("run"), "entry", "stamp")
    ledger.coalesce(1).write.mode("overwrite").parquet(f"{path}/merged/run-{run:06d}")
    return run


def read_history(spark: SparkSession, path: str, run: int) -> DataFrame:
    """The history at ``path`` with ``change``: what ``run`` did to each id (inserted, updated or kept)."""
    states = open_table(spark, _name(path), f"{path}/states", "id")
    touched = F.array_contains("runs", run)
    change = F.when(~touched, "kept").when(F.size("runs") == 1, "inserted").otherwise("updated")
    return ops.history_from_states(states).join(states.select("id", change.alias("change")), "id")


def assert_same_history(merged: DataFrame, rebuilt: DataFrame) -> None:
    """Fail unless both frames hold the same rows."""
    merged = merged.select(rebuilt.columns)
    for which, rows in (("too many", merged.exceptAll(rebuilt)), ("missing", rebuilt.exceptAll(merged))):
        if found := rows.select("id").head(3):
            raise HistoryMismatchError(f"the merged history has rows {which}, such as of ids {[r.id for r in found]}")


def activity_history_incremental(spark: SparkSession, data_dir: str, cut: dt.datetime = CUT) -> DataFrame:
    """The history after two runs, of which the second merges what arrived from ``cut`` on, checked against a rebuild."""
    inp = inputs(spark, data_dir)
    path = fresh_work_path(spark, "activity_history_incremental")
    first = merge_new_snapshots(inp, path, before=cut)
    second = merge_new_snapshots(inp, path)
    history = read_history(spark, path, max(second, first + 1))
    assert_same_history(history, settled_history(inp))
    return history
