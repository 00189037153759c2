"""Removal of lines that repeat across documents.

Two Bloom filters over line hashes, "seen once" and "seen twice", find the lines
that may occur in more than one document. Only those lines are shuffled, as SHA-256
digests of their whole text, to confirm the repeat and pick the first document
to keep it.
Of the whole texts, only those that lose a line are shuffled, to meet its number.
A filter never misses a repeat, so a full filter only costs time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridespark.llm.common import read_table, stored

WHITE = b" \t\n\v\f\r"
HASHES = 4
CHUNK_BYTES = 1 << 16
#: 32 MB for a filter at most; beyond some 200 million lines more lines are suspected.
MAX_FILTER_BITS = 1 << 28
#: A key that makes up more than one in this many suspected lines is looked up instead of shuffled.
HOT_SHARE = 1_000


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: the text without white space at its ends, A-Z lower-cased."""
    return line.strip(WHITE).lower()


def _has_length(key: bytes, least: int) -> bool:
    """Whether a key has ``least`` code points, decoding it only where its bytes leave that open."""
    return len(key) >= least and (len(key) >= 4 * least or key.isascii() or len(key.decode()) >= least)


def _documents(batches, least: int) -> Iterator[tuple[object, list[tuple[int, bytes]]]]:
    """Each document's id with the numbers and keys of its lines that are long enough."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            ids, texts = (c.slice(start, 256) for c in batch.columns)
            for doc_id, text in zip(ids.to_pylist(), texts.cast(pa.binary()).to_pylist()):
                keys = enumerate(map(line_key, (text or b"").split(b"\n")))
                yield doc_id, [(i, key) for i, key in keys if _has_length(key, least)]


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The filter bits of each hash, a row for each."""
    steps = (hashes >> np.uint64(32)) | np.uint64(1)
    return (hashes[:, None] + np.arange(HASHES, dtype=np.uint64) * steps[:, None]) & np.uint64(bits - 1)


def _holds(bloom: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((bloom[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def _add(bloom: np.ndarray, places: np.ndarray) -> None:
    flat = places.ravel()
    np.bitwise_or.at(bloom, flat >> np.uint64(3), np.left_shift(1, flat & np.uint64(7)).astype(np.uint8))


def _line_count(text: Column) -> Column:
    """Lines of a text; null is one empty line."""
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return F.coalesce(breaks, F.lit(0)).cast("long") + 1


def twice_seen_filter(docs: DataFrame, id_col: str, text_col: str, least: int) -> np.ndarray:
    """A Bloom filter that holds every line key found in at least two documents.

    Each task fills a pair of filters. Pairs merge without the lines: what two
    "once" filters have in common was seen twice. Filters travel in chunks, so no
    task merges more than a chunk of each.
    """
    lines = docs.agg(F.sum(_line_count(F.col(text_col)))).first()[0] or 0
    bits = min(MAX_FILTER_BITS, max(8 * CHUNK_BYTES, 1 << int(8 * lines).bit_length()))

    def fill(batches):
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)

        def flush(hashes: list[int]) -> None:
            found, counts = np.unique(np.array(hashes, np.uint64), return_counts=True)
            places = _places(found, bits)
            _add(twice, places[_holds(once, places) | (counts > 1)])
            _add(once, places)

        waiting: list[int] = []
        for _, keys in _documents(batches, least):
            waiting += {xxhash.xxh3_64_intdigest(key) for _, key in keys}
            if len(waiting) > 100_000:
                flush(waiting)
                waiting = []
        if waiting:
            flush(waiting)
        zip_ = zstandard.ZstdCompressor(level=1).compress
        for chunk, start in enumerate(range(0, bits // 8, CHUNK_BYTES)):
            pair = [x[start : start + CHUNK_BYTES] for x in (once, twice)]
            if pair[0].any():
                columns = [pa.array([chunk]), *(pa.array([zip_(x.tobytes())], pa.binary()) for x in pair)]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "once", "twice"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        once, twice = np.zeros(CHUNK_BYTES, np.uint8), np.zeros(CHUNK_BYTES, np.uint8)
        unzip = zstandard.ZstdDecompressor().decompress
        for more_once, more_twice in zip(rows.once, rows.twice):
            more = np.frombuffer(unzip(more_once), np.uint8)
            twice |= np.frombuffer(unzip(more_twice), np.uint8) | (once & more)
            once |= more
        return pd.DataFrame({"chunk": [rows.chunk[0]], "twice": [twice.tobytes()]})

    pairs = docs.select(id_col, text_col).mapInArrow(fill, "chunk long, once binary, twice binary")
    merged = np.zeros(bits // 8, np.uint8)
    for row in pairs.groupBy("chunk").applyInPandas(merge, "chunk long, twice binary").toLocalIterator():
        merged[row.chunk * CHUNK_BYTES : (row.chunk + 1) * CHUNK_BYTES] = np.frombuffer(row.twice, np.uint8)
    return merged


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 10) -> DataFrame:
    """Lines that another document holds first: ``(<id_col>, lines array<int>)``, numbered from 0.

    A line belongs to the smallest id among the documents that hold its key; keys
    under ``least`` code points repeat freely. Null text is one empty line. Rows
    without an id take no part.
    """
    known = docs.where(F.col(id_col).isNotNull())
    spark, id_type = docs.sparkSession, docs.schema[id_col].dataType
    shared = spark.sparkContext.broadcast(twice_seen_filter(known, id_col, text_col, least))

    def suspects(batches):
        twice = shared.value
        ids, numbers, keys = [], [], []

        def checked() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
            held = np.flatnonzero(_holds(twice, _places(hashes, 8 * len(twice))))
            digests = pa.array([hashlib.sha256(keys[i]).digest() for i in held], pa.binary())
            rows = [pa.array([ids[i] for i in held]), pa.array([numbers[i] for i in held], pa.int32()), digests]
            return pa.RecordBatch.from_arrays(rows, ["id", "line", "digest"]) if len(held) else None

        for doc_id, found in _documents(batches, least):
            for number, key in found:
                ids.append(doc_id)
                numbers.append(number)
                keys.append(key)
            if len(keys) > 20_000:
                if batch := checked():
                    yield batch
                ids, numbers, keys = [], [], []
        if keys and (batch := checked()):
            yield batch

    schema = T.StructType([T.StructField("id", id_type), T.StructField("line", T.IntegerType()), T.StructField("digest", T.BinaryType())])
    lines = stored(known.select(id_col, text_col).mapInArrow(suspects, schema))
    owners = lines.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"))
    repeats = stored(owners.where("first < last").withColumn("hot", F.col("n") * HOT_SHARE > lines.count()).drop("last", "n"))
    # Fewer than HOT_SHARE lines can be hot. All others may be many, so they are never broadcast.
    hot = F.broadcast(repeats.where("hot").drop("hot"))
    common = lines.join(hot, "digest").select("id", "line", "first")
    rare = lines.join(hot, "digest", "left_anti").join(repeats.where("not hot").hint("merge"), "digest").select("id", "line", "first")
    late = common.union(rare).where(F.col("id") > F.col("first"))
    return late.groupBy(F.col("id").alias(id_col)).agg(F.collect_list("line").alias("lines"))


DEDUP_RESULT = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])


@F.pandas_udf(DEDUP_RESULT)
def _without_lines(text: pd.Series, lines: pd.Series) -> pd.DataFrame:
    rows = []
    for whole, drop in zip(text, lines):
        split, gone = (whole or "").split("\n"), set() if drop is None else set(drop.tolist())
        rows.append(("\n".join([x for i, x in enumerate(split) if i not in gone]), len(split), len(gone)))
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def _bitmap(ids: DataFrame, id_col: str) -> tuple[DataFrame, Callable[[Column], tuple[Column, Column]]]:
    """A bitmap of hashed ids as rows ``(bucket, marks)``, and the bucket and bit of an id.

    It has 16 bits for each id, but 32 MB at most; an id that isn't held may still find its bit set.
    """
    bits = min(MAX_FILTER_BITS, 16 * ids.count() + 1)

    def place(value: Column) -> tuple[Column, Column]:
        number = F.pmod(F.xxhash64(value), F.lit(bits)) + 1
        return F.bitmap_bucket_number(number), F.bitmap_bit_position(number)

    bucket, bit = place(F.col(id_col))
    return ids.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("marks")), place


def dedup_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 10, result: str = "line_dedup"
) -> DataFrame:
    """All rows and columns of ``docs`` with a struct column ``result``: text, n_lines, n_dropped.

    ``text`` is what remains, lines joined by a line break; ``n_lines`` counts the
    lines before. An input column named like ``result`` gives way to it.
    """
    repeats = stored(repeated_lines(docs, id_col, text_col, least).select(F.col(id_col).alias("id"), "lines"))
    marks, place = _bitmap(repeats, "id")
    # Packed, the input's columns can't clash with those that are looked up.
    columns = [c for c in docs.columns if c.lower() != result.lower()]
    row = F.col("row")
    text, bit = row[text_col], place(row[id_col])[1]
    byte = F.conv(F.hex(F.substring("marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    loses = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    packed = docs.select(F.struct(*columns).alias("row"), place(F.col(id_col))[0].alias("bucket"))
    looked_up = packed.join(F.broadcast(marks), "bucket", "left")
    unpacked = [row[c].alias(c) for c in columns]
    whole = F.struct(F.coalesce(text, F.lit("")).alias("text"), _line_count(text).alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
    unchanged = looked_up.where(~loses).select(*unpacked, whole.alias(result))
    met = looked_up.where(loses).join(repeats.hint("merge"), row[id_col] == F.col("id"), "left")
    return unchanged.union(met.select(*unpacked, _without_lines(text, "lines").alias(result)))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and dropped, and a digest of the remaining text, of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select(
        "doc_id", "line_dedup.n_lines", "line_dedup.n_dropped", F.sha2("line_dedup.text", 256).alias("kept_sha256")
    )
