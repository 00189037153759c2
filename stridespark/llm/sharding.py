"""Shards of nearly equal bytes whose equal texts stay together.

Groups of equal texts are scheduled longest first, each to the shard with the
least load. Groups under 1 / 32,768 of all bytes are bundled by their hash before
that, and a bundle is scheduled like a group: however many documents there are,
the driver orders at most 65,536 of them.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stridespark.llm.common import read_table, stored

BUNDLES = 32_768
#: Parts into which the rows of each shard are numbered side by side.
CELLS = 2_048


def longest_first(units: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """The shard of each unit, given ``(bytes, unit)``; ties go to the smaller unit and shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, unit in sorted(units, key=lambda x: (-x[0], x[1])):
        load, shard = heapq.heappop(loads)
        placed[unit] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def shard_rows(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, size, text_crc32, shard, slot)`` of every row.

    ``size`` is the text's UTF-8 bytes plus one; null text has none and equals only
    other null and empty texts. ``slot`` numbers a shard's rows from 0 without
    gaps. Repeated rows stay together and get a slot each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.sha2(text, 256).alias("content"),
        )
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    # Large groups keep a number of their own above the bundles'.
    groups = rows.groupBy("content").agg(F.sum("size").alias("bytes"))
    bundle = F.pmod(F.xxhash64("content"), F.lit(BUNDLES))
    large = groups.where(F.col("bytes") * BUNDLES >= total).select("content", "bytes")
    own = {r.content: (BUNDLES + i, r.bytes) for i, r in enumerate(large.orderBy("content").collect())}
    spark = docs.sparkSession
    numbers = spark.createDataFrame([(c, unit) for c, (unit, _) in own.items()], "content string, own long")
    numbered = rows.join(F.broadcast(numbers), "content", "left").withColumn("unit", F.coalesce("own", bundle))
    bundles = numbered.where("own is null").groupBy("unit").agg(F.sum("size").alias("bytes")).collect()
    placed = longest_first([(r.bytes, r.unit) for r in bundles] + [(size, unit) for unit, size in own.values()], shards)
    plan = spark.createDataFrame(list(placed.items()), "unit long, shard int")
    sharded = numbered.join(F.broadcast(plan), "unit").withColumn("cell", F.pmod(F.xxhash64("id", "content"), F.lit(CELLS)))

    counts = sharded.groupBy("shard", "cell").count()
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("id", "content"))
    return sharded.withColumn("place", place).join(F.broadcast(offsets), ["shard", "cell"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write all rows and columns of ``docs`` as Parquet, a folder ``shard=N`` for each shard.

    Ids must be unique. An input column named ``shard`` gives way to the new one.
    """
    places = shard_rows(docs, shards, id_col, text_col).select(id_col, "shard")
    docs.drop("shard").join(places, id_col).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document under the law of equal bytes."""
    placed = shard_rows(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
