"""Continuous activity history from a stream of snapshot rows.

Each micro-batch (rows in any order, of any snapshots) is reduced to one state per
id: its latest version, first stamp and the snapshots that hold it. States are
merged into an id-keyed table beside the stream's checkpoint. The merge gives the
same result in any order and however often, so a batch replayed after a failure
changes nothing, and a back-filled old snapshot can't override a newer version.
A new process goes on with the table it finds there.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stridespark.operators.history import STATE_MERGE, history_from_states, id_states
from stridespark.schemas import SNAPSHOT_ROW
from stridespark.sinks.keyed import open_table, upsert


def rows_stream_from_folder(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream snapshot rows (``entry`` plus the flat columns) stored as Parquet in ``folder``."""
    schema = T.StructType([T.StructField("entry", T.StringType()), *SNAPSHOT_ROW.fields])
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _states_path(checkpoint: str) -> str:
    return checkpoint.rstrip("/") + "/states"


def run_history_stream(
    spark: SparkSession,
    rows: DataFrame,
    ordered_candidates: DataFrame,
    checkpoint: str,
    table: str,
    available_now: bool = True,
):
    """Start (and, with ``available_now``, drain) the history stream; ``table`` names its id states."""
    ordered = ordered_candidates.persist(StorageLevel.MEMORY_AND_DISK)

    def on_batch(batch: DataFrame, _epoch: int) -> None:
        upsert(spark, table, id_states(batch, ordered), "id", _states_path(checkpoint), combine=STATE_MERGE)

    writer = rows.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint.rstrip("/") + "/stream")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        ordered.unpersist()
    return query


def read_history(spark: SparkSession, checkpoint: str, table: str) -> DataFrame:
    """The history as of the last finished batch of the stream with this checkpoint."""
    states = open_table(spark, table, _states_path(checkpoint), "id")
    if states is None:
        raise ValueError(f"no batch has finished yet under {checkpoint}")
    return history_from_states(states)
