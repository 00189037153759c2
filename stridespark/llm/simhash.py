"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints that differ in at most two of 64 bits are linked. The 64 bits are
cut into segments of 23, 23 and 18. However two errors fall, some segment has
none while the next one (in a ring) has at most one. A key is therefore a whole
segment plus a codeword of the binary Golay code near the next segment: the
code's nearest word lies at most 3 bits from any 23-bit word, so at most 4 bits
from a neighbour's, and each fingerprint lists the codewords within 4 bits.
Fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridespark.llm.common import read_table, stored, texts
from stridespark.llm.components import connected_components, spanning_links

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the binary Golay code of 23 bits.
GOLAY_GENERATOR = 0b110001110101
WORD_BITS = 23
SEGMENTS = ((0, 23), (23, 23), (46, 18))
MAX_DISTANCE = 2
#: Fingerprints that one task compares with each other for one key.
BLOCK = 4096


# --- fingerprints ---------------------------------------------------------------------------


def shingles(text: str, size: int = 3) -> list[bytes]:
    """Runs of ``size`` words, repeats included; all words of a shorter text, none of an empty one."""
    words = text.encode().lower().split()
    if len(words) <= size:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(size)))))


def fingerprint(text: str, size: int = 3) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes."""
    pieces = shingles(text, size)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(pieces), 100_000):
        part = pieces[start : start + 100_000]
        hashes = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in part), ">u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(pieces)).tobytes(), "big") if pieces else 0


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """``(id, bits long)`` of every row; the sign bit is the fingerprint's first."""

    def run(batches):
        for batch in batches:
            bits = np.fromiter((fingerprint(x, size) for x in texts(batch.column(1))), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "bits"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, bits long")


# --- Golay code -----------------------------------------------------------------------------


def _remainder(word: int) -> int:
    for bit in range(WORD_BITS - 1, 10, -1):
        if word >> bit & 1:
            word ^= GOLAY_GENERATOR << (bit - 11)
    return word


def _error_table() -> np.ndarray:
    """For each of 2048 remainders, the up to 6 bit patterns of weight 4 or less that have it; -1 fills up."""
    of_bit = [_remainder(1 << i) for i in range(WORD_BITS)]
    rows: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(WORD_BITS), weight):
            remainder = pattern = 0
            for i in bits:
                remainder ^= of_bit[i]
                pattern |= 1 << i
            rows[remainder].append(pattern)
    return np.array([r + [-1] * (max(map(len, rows)) - len(r)) for r in rows], np.int64)


def near_codewords(words: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """The number (upper 12 bits) of each codeword within 4 bits of each 23-bit word; -1 fills up."""
    remainder = np.zeros(len(words), np.int64)
    for i in range(WORD_BITS):
        remainder ^= np.where(words >> i & 1, _remainder(1 << i), 0)
    near = errors[remainder]
    return np.where(near < 0, -1, (words[:, None] ^ near) >> 11)


def fuzzy_keys(bits: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints and the row each belongs to; any two within 2 bits share a key."""
    parts = [(bits.view(np.uint64) >> np.uint64(s) & np.uint64((1 << n) - 1)).astype(np.int64) for s, n in SEGMENTS]
    keys, rows = [], []
    for i, whole in enumerate(parts):
        near = near_codewords(parts[(i + 1) % 3], errors)
        row, column = np.nonzero(near >= 0)
        keys.append((i << 35) | (whole[row] << 12) | near[row, column])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


# --- links ----------------------------------------------------------------------------------


def near_links(prints: DataFrame, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within 2 bits, given distinct ``(id, bits)``.

    Where many fingerprints share a key, they are dealt into blocks, and each pair
    of blocks is compared apart from the others. Of the links found together, only
    as many are returned as it takes to connect the same fingerprints.
    """
    errors = _error_table()

    def emit_keys(batches):
        for batch in batches:
            keys, rows = fuzzy_keys(batch.column(1).to_numpy(), errors)
            yield pa.RecordBatch.from_arrays([pa.array(keys), *(c.take(pa.array(rows)) for c in batch.columns)], ["key", "id", "bits"])

    def compare(batches):
        waiting, last = [], None
        for batch in batches:
            table = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            cuts = np.flatnonzero((np.diff(table[0]) != 0) | (np.diff(table[1]) != 0)) + 1
            groups = [0, *cuts.tolist(), batch.num_rows]
            found = []
            for start, end in zip(groups, groups[1:]):
                name = (table[0][start], table[1][start])
                if name != last:
                    found += _links_within(waiting)
                    waiting, last = [], name
                waiting.append((table[2][start:end], table[3][start:end]))
            yield _link_rows(found, batch.schema.field(2).type)
            id_type = batch.schema.field(2).type
        if waiting:
            yield _link_rows(_links_within(waiting), id_type)

    id_type = prints.schema["id"].dataType.simpleString()
    keyed = prints.select("id", "bits").mapInArrow(emit_keys, f"key long, id {id_type}, bits long")
    shared = keyed.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / block).alias("blocks"))
    own = F.expr("pmod(xxhash64(id), blocks)")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda s: F.least(own, s) * F.col("blocks") + F.greatest(own, s))
    dealt = keyed.join(shared, "key").select("key", F.explode(cells).alias("cell"), "id", "bits")
    return (
        dealt.repartition("key", "cell")
        .sortWithinPartitions("key", "cell")
        .mapInArrow(compare, f"a {id_type}, b {id_type}")
        .distinct()
    )


def _links_within(parts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple]:
    if not parts:
        return []
    ids, bits = (np.concatenate(x) for x in zip(*parts)) if len(parts) > 1 else parts[0]
    if len(ids) == 2:
        return [(ids[0], ids[1])] if int(bits[0] ^ bits[1]).__and__((1 << 64) - 1).bit_count() <= MAX_DISTANCE else []
    bits = bits.view(np.uint64)
    links = spanning_links(len(ids), lambda i, others: np.bitwise_count(bits[others] ^ bits[i]) <= MAX_DISTANCE)
    return [(ids[i], ids[j]) for i, j in links]


def _link_rows(links: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, id_type), pa.array(b, id_type)], ["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3) -> DataFrame:
    """``(<id_col>, fingerprint, component_id)``: the smallest id reachable over links, itself included.

    Documents of one fingerprint count as one node, so copies cost nothing beyond
    the first. Null and empty texts have fingerprint zero and are linked like any
    other. Rows without an id keep a fingerprint but get no component.
    """
    prints = stored(with_fingerprints(docs, id_col, text_col, size))
    nodes = stored(prints.where("id is not null").groupBy("bits").agg(F.min("id").alias("id")))
    groups = connected_components(near_links(nodes))
    named = nodes.join(groups, "id", "left").select("bits", F.coalesce("component_id", "id").alias("component_id"))
    joined = prints.join(named, "bits", "left")
    component = F.when(F.col("id").isNotNull(), F.col("component_id"))
    return joined.select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), component.alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
