"""History jobs: merge all candidate snapshots into an id-keyed activity history.

``activity_history`` writes the history as a table bucketed by id, so later
merges and joins on id read it without a shuffle of the stored side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridespark.operators import history as ops
from stridespark.operators.snapshots import candidate_snapshots, with_snapshot_order
from stridespark.plans.inputs import Inputs, inputs
from stridespark.session import work_path
from stridespark.sinks.keyed import folder_table, upsert, write_version
from stridespark.sources.landing import conform_snapshot

HISTORY_TABLE = "activity_history"
MERGED_TABLE = "merged_snapshots"


def ordered_candidates(inp: Inputs) -> DataFrame:
    return with_snapshot_order(candidate_snapshots(inp.snapshot_files))


def versions_of(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    cands = ordered_candidates(inp)
    return ops.snapshot_versions(conform_snapshot(inp.snapshot_rows), cands), cands


def states_of(inp: Inputs) -> DataFrame:
    return ops.id_states(conform_snapshot(inp.snapshot_rows), ordered_candidates(inp))


def history_of(inp: Inputs) -> DataFrame:
    return ops.history_from_states(states_of(inp))


def settled_history(inp: Inputs) -> DataFrame:
    """The activity history with ties between equally late versions settled by their values."""
    return ops.history_from_states(ops.id_states(ops.settled_rows(inp.snapshot_rows), ordered_candidates(inp), ops.HISTORY_VALUES))


def activity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per activity ever seen in a candidate snapshot, holding its latest version.

    Written as table ``activity_history``, bucketed by id; the former version stays until
    the new one is complete.
    """
    history = history_of(inputs(spark, data_dir))
    return write_version(spark, HISTORY_TABLE, history, "id", work_path(spark, "history", HISTORY_TABLE))


def snapshot_merge_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate, merged in snapshot order: ids inserted, updated, unchanged and stored.

    The merged ids are kept in a table of their own for each data folder, which a
    further run finds again; snapshots merged before leave it unchanged.
    """
    inp = inputs(spark, data_dir)
    name = folder_table(MERGED_TABLE, data_dir)
    upsert(spark, name, states_of(inp), "id", work_path(spark, "merged", name), combine=ops.STATE_MERGE)
    versions, cands = versions_of(inp)
    return ops.merge_log(versions, cands)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities added, removed or changed from each candidate to the next."""
    inp = inputs(spark, data_dir)
    versions, cands = versions_of(inp)
    return ops.snapshot_changes(versions, cands)


def activity_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct version of each activity with the stamps it was valid."""
    versions, _ = versions_of(inputs(spark, data_dir))
    return ops.activity_versions(versions)


def athlete_weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per athlete and calendar week: activities, km, moving hours and climb."""
    return ops.weekly_volume(history_of(inputs(spark, data_dir)))


def gear_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per piece of gear: use across the activity history."""
    return ops.gear_usage(history_of(inputs(spark, data_dir)))


def approx_unique_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct activities and athletes over every stored snapshot row."""
    inp = inputs(spark, data_dir)
    return ops.approx_unique(inp.snapshot_rows.select("id", "athlete_id"))


def approx_pace_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per athlete: approximate median and 90th-percentile running pace over the history."""
    return ops.pace_quantiles(history_of(inputs(spark, data_dir)))
