"""Helpers shared by the corpus operators: table access, stored intermediates, worker caches."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stridespark.session import checkpoint_dir
from stridespark.sources.tables import read_table

__all__ = ["WorkerCache", "numbered", "read_table", "send_few_texts", "stored", "texts", "tokenizer_file"]


def texts(column, rows: int = 256) -> Iterator[str]:
    """The values of an Arrow string column as Python text, few at a time; null counts as empty."""
    for start in range(0, len(column), rows):
        for value in column.slice(start, rows).to_pylist():
            yield value or ""


def send_few_texts(spark: SparkSession, rows: int = 1_000) -> None:
    """Have the session hand Python workers at most ``rows`` rows at a time.

    Texts can be long: with Spark's default of 10,000 rows, a batch and its copies
    take hundreds of megabytes of an executor.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, str(rows))


def stored(df: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    Cuts the lineage at a copy every executor can reach, so a lost executor costs
    only its running tasks. Files stay until the checkpoint folder is cleaned.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, a row's number from 0 within its group in the given order, and ``total``, the group's rows.

    Groups must not be null. Rows are dealt out by ranges of group and order, so
    even a group with most of the rows spreads over all tasks; each range counts
    its rows, and the counts before it make up the offset. Rows that are equal in
    group and order are numbered in any order.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(rows.repartitionByRange(ranges, group, *order).withColumn("range", F.spark_partition_id()))
    counts = dealt.groupBy(group, "range").count()
    whole = Window.partitionBy(group)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        group, "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"), F.sum("count").over(whole).alias("total")
    )
    place = F.row_number().over(Window.partitionBy(group, "range").orderBy(*order))
    own = dealt.withColumn("place", place.cast("long"))
    return own.join(offsets, [group, "range"]).withColumn("place", F.col("offset") + F.col("place") - 1).drop("range", "offset")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WorkerCache(dict):
    """A dict that computes missing values and empties itself when it holds ``limit`` keys.

    Emptying only costs time, so memory stays bounded however many keys a task meets.
    """

    def __init__(self, compute: Callable, limit: int = 600_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value
