"""Recovering raw snapshots that were saved as Python object printouts.

Old raw snapshots hold ``str(records)``: Python literal syntax (single quotes,
``True``/``False``/``None``) instead of JSON. Each file's whole text is
evaluated as a literal (never executed) by a small Python helper and
re-encoded as JSON; parsing, exploding and validation then run natively.
"""

from __future__ import annotations

import ast
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridespark.functions.json import is_object, parsed_body, variant_elements
from stridespark.sources.landing import file_manifest


# Not an Arrow function: Arrow hands a worker up to 64 MB of text at a time, whose
# copies take many times that. Plain functions get a hundred rows at a time.
@F.udf(T.StringType(), useArrow=False)
def python_literal_as_json(text: str | None) -> str | None:
    """Python literal text -> JSON text; null when the text is not a plain literal."""
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None
    try:
        return json.dumps(value, ensure_ascii=False, allow_nan=False)
    except (TypeError, ValueError):
        return None


# Printout text decoded per task: literal evaluation is CPU-bound, so tasks are
# far smaller than those of a plain scan.
BYTES_PER_TASK = 4 << 20


def read_repr_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Whole-file texts of the printout snapshots under ``root`` as ``(entry, text)``.

    ``entry`` is the first path segment under ``root``. Every file is read
    whole (never a prefix). The decode stage gets one task per
    ``BYTES_PER_TASK`` of text, sized from the listing, which reads no content.
    """
    size = file_manifest(spark, root).agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // BYTES_PER_TASK))
    root = root.rstrip("/")
    texts = (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .text(root)
        .select(F.input_file_name().alias("path"), F.col("value").alias("text"))
    )
    relative = F.substring_index("path", root.split("://")[-1].removeprefix("file:") + "/", -1)
    return texts.select(F.split(relative, "/").getItem(0).alias("entry"), "text").repartition(tasks)


def recover_repr_snapshots(files: DataFrame, name: str = "entry", text: str = "text") -> DataFrame:
    """``(entry, text)`` printouts -> one row per record: entry, pos, record (JSON), recovered.

    A file whose text is not a list of records gives one row with
    ``recovered = false``; a file holding an empty list gives no rows. Each
    text is decoded exactly once.
    """
    parsed = files.select(F.col(name).alias("entry"), parsed_body(python_literal_as_json(F.col(text))).alias("v"))
    elements = variant_elements("v")
    ok = F.coalesce(elements.isNotNull() & F.forall(elements, is_object), F.lit(False))
    # Flag and elements are computed once per file, before exploding, so the
    # per-record rows carry them as plain columns.
    checked = parsed.select("entry", ok.alias("recovered"), F.when(ok, elements).alias("elements"))
    exploded = checked.select("entry", "recovered", F.posexplode_outer("elements").alias("pos", "record"))
    return exploded.where(~F.col("recovered") | F.col("pos").isNotNull()).select(
        "entry",
        F.col("pos").cast("int").alias("pos"),
        F.to_json("record").alias("record"),
        "recovered",
    )
