"""Byte-level BPE encoding and decoding of whole texts over a shuffle of distinct words.

Texts are taken apart into pre-tokens ("words"). A block of documents keeps one
list of its distinct words and, for every document, the positions as a stream of
word numbers. The lists are dealt out by word, so all copies of a word meet in
one task and are encoded once; their token ids return to the block, where the
streams put the documents together again. Decoding looks token ids up in the
token-byte table.

Only distinct words per block cross the shuffle as text. A very frequent word
costs one entry per block, however many documents hold it.
"""

from __future__ import annotations

import base64
import pickle
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridespark.llm.common import WorkerCache, read_table, send_few_texts, texts, tokenizer_file
from stridespark.llm.pretokens import PATTERN, has_unsettled_character, split_pretokens

BLOCK_CHARS = 24_000_000
#: Words after which the documents of a block go on in a further row.
ROW_WORDS = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    id_col: str = "doc_id",
    text_col: str = "text",
    block_chars: int = BLOCK_CHARS,
    decoded: bool = False,
) -> DataFrame:
    """Token ids of every text: ``(<id_col>, ids array<int>)``, one row for each input row.

    With ``decoded``, a further column ``decoded`` holds the bytes that the ids stand for.

    Null text is encoded as empty text. Repeated rows and repeated ids keep a row
    each; other columns are ignored. A text longer than ``block_chars`` forms a
    block of its own. ``docs`` must come from a stored table, so that a task run
    again after a lost executor meets the same rows in the same order.
    """
    spark = docs.sparkSession
    send_few_texts(spark)
    shared = spark.sparkContext.broadcast(pickle.dumps(ranks))
    token_bytes = spark.sparkContext.broadcast(_TokenBytes(token_table(ranks))) if decoded else None
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_field = docs.schema[id_col]
    # A row holds either the words of one bucket (words = true) or the streams of some documents.
    schema = T.StructType(
        [
            T.StructField("bucket", T.IntegerType()),
            T.StructField("block", T.LongType()),
            T.StructField("words", T.BooleanType()),
            T.StructField("ids", T.ArrayType(id_field.dataType)),
            T.StructField("payload", T.BinaryType()),
        ]
    )
    encoded_schema = T.StructType([T.StructField(id_col, id_field.dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    if decoded:
        encoded_schema.add("decoded", T.BinaryType())

    def take_apart(batches):
        block = _Block(buckets)
        for batch in batches:
            for key, text in zip(batch.column(0), texts(batch.column(1))):
                block.add(key, text)
                if block.chars >= block_chars:
                    yield from block.rows(batch.schema.field(0).type)
                    block = _Block(buckets, block.number + 1)
            id_type = batch.schema.field(0).type
        if block.streams:
            yield from block.rows(id_type)

    def encode_words(batches):
        of = WorkerCache(_encoding(shared.value).encode_ordinary, 200_000)
        for batch in batches:
            payloads = [
                _encode_pack(payload, of) if is_words else payload
                for is_words, payload in zip(batch.column(2).to_pylist(), batch.column(4).to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(payloads, pa.binary())], schema=batch.schema)

    def put_together(batches):
        number, packs, lookup = None, [], None
        for batch in batches:
            for row, (block, is_words, payload) in enumerate(zip(*(batch.column(i).to_pylist() for i in (1, 2, 4)))):
                if block != number:
                    number, packs, lookup = block, [], None
                if is_words:
                    packs.append(payload)
                    continue
                lookup = lookup or _WordIds(packs)
                sizes, words = _unpack_streams(payload)
                ids, places = lookup.take(words)
                offsets = places[np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])]
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                columns = [batch.column(3).slice(row, 1).flatten(), lists]
                yield pa.RecordBatch.from_arrays(columns + ([token_bytes.value.of(ids, offsets)] if decoded else []), encoded_schema.names)

    parts = docs.select(id_col, text_col).mapInArrow(take_apart, schema)
    encoded = parts.repartition(buckets, "bucket").mapInArrow(encode_words, schema)
    blocks = encoded.repartition(buckets, "block").sortWithinPartitions("block", F.desc("words"), "bucket")
    return blocks.mapInArrow(put_together, encoded_schema)


def token_table(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each token id."""
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def decoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[Column], Column]:
    """A function from a column of token ids to the bytes they stand for; null ids give null."""
    shared = spark.sparkContext.broadcast(token_table(ranks))

    @F.pandas_udf("binary")
    def decode(column: pd.Series) -> pd.Series:
        token_bytes = shared.value.__getitem__
        return pd.Series([None if ids is None else b"".join(map(token_bytes, ids.tolist())) for ids in column], dtype=object)

    return decode


class _Block:
    """Documents of one task that share a list of distinct words."""

    def __init__(self, buckets: int, number: int = 0):
        self.buckets, self.number, self.chars = buckets, number, 0
        self.words: dict[str, int] = {}
        self.ids: list = []
        self.streams: list[np.ndarray] = []

    def add(self, key, text: str) -> None:
        words = self.words
        pieces = split_pretokens(text)
        if not text.isascii() and any(has_unsettled_character(p) for p in pieces if p not in words):
            pieces = [text]  # the library alone knows how to split it
        self.streams.append(np.fromiter((words.setdefault(p, len(words)) for p in pieces), np.uint32, len(pieces)))
        self.ids.append(key)
        self.chars += len(text)

    def groups(self) -> list[slice]:
        """Runs of documents that share a row."""
        row = np.cumsum([len(s) for s in self.streams]) // ROW_WORDS
        cuts = (np.flatnonzero(np.diff(row)) + 1).tolist()
        return [slice(*ends) for ends in zip([0, *cuts], [*cuts, len(row)])]

    def rows(self, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        """The words by bucket, then the streams. Words are numbered by falling frequency, which compresses well."""
        block = (TaskContext.get().partitionId() << 32) + self.number
        words, n = list(self.words), len(self.words)
        counts = np.zeros(n, np.int64)
        for group in self.groups():
            counts += np.bincount(np.concatenate(self.streams[group]), minlength=n)
        order = np.argsort(-counts, kind="stable")
        number = np.empty(n, np.uint32)
        number[order] = np.arange(n, dtype=np.uint32)
        bucket = np.fromiter((xxhash.xxh3_64_intdigest(words[i]) % self.buckets for i in order), np.int64, n)
        by_bucket = np.argsort(bucket, kind="stable")
        ends = np.searchsorted(bucket[by_bucket], np.arange(self.buckets + 1))
        for b in np.flatnonzero(np.diff(ends)):
            numbers = by_bucket[ends[b] : ends[b + 1]]
            pack = _zip(pickle.dumps((_small(np.diff(numbers, prepend=0)), [words[i] for i in order[numbers]])))
            yield _part_row(b, block, True, pa.nulls(1, pa.list_(id_type)), pack)
        for row, group in enumerate(self.groups()):
            ids = pa.array([[key.as_py() for key in self.ids[group]]], pa.list_(id_type))
            yield _part_row(row % self.buckets, block, False, ids, _pack_streams(self.streams[group], number))


def _part_row(bucket: int, block: int, words: bool, ids: pa.Array, payload: bytes) -> pa.RecordBatch:
    columns = [pa.array([bucket], pa.int32()), pa.array([block], pa.int64()), pa.array([words]), ids, pa.array([payload], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "block", "words", "ids", "payload"])


class _WordIds:
    """The token ids of a block's words by word number, from the packs of all buckets."""

    def __init__(self, packs: list[bytes]):
        nothing = [(np.zeros(0, np.int64),) * 3]
        found = [pickle.loads(_unzip(pack)) for pack in packs] or nothing
        numbers = np.concatenate([np.cumsum(steps, dtype=np.int64) for steps, _, _ in found])
        lengths = np.concatenate([lengths for _, lengths, _ in found]).astype(np.int64)
        self.ids = np.concatenate([ids.astype(np.int32) for _, _, ids in found])
        self.starts, self.lengths = np.empty(len(numbers), np.int64), np.empty(len(numbers), np.int64)
        self.starts[numbers], self.lengths[numbers] = np.cumsum(lengths) - lengths, lengths

    def take(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words one after another, and where each word's begin, plus the end."""
        return _gather(self.ids, self.starts, self.lengths, words)


class _TokenBytes:
    """The bytes of all tokens, one after another."""

    def __init__(self, table: list[bytes]):
        self.bytes = np.frombuffer(b"".join(table), np.uint8)
        self.lengths = np.fromiter(map(len, table), np.int64, len(table))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def of(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The bytes of documents whose token ids lie between ``offsets``."""
        found, places = _gather(self.bytes, self.starts, self.lengths, ids)
        ends = places[offsets].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(found)])


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``values`` one after another, and where each begins, plus the end."""
    lengths = lengths[which]
    places = np.concatenate([[0], np.cumsum(lengths)])
    shift = np.repeat(starts[which] - places[:-1], lengths)
    return values[shift + np.arange(len(shift))], places


def _zip(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(data)


def _unzip(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def _small(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def _pack_streams(streams: list[np.ndarray], number: np.ndarray) -> bytes:
    """Word numbers of some documents, with bytes of equal rank side by side."""
    planes = number[np.concatenate(streams)].view(np.uint8).reshape(-1, 4).T
    return _zip(pickle.dumps((_small(np.array([len(s) for s in streams])), np.ascontiguousarray(planes))))


def _unpack_streams(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    sizes, planes = pickle.loads(_unzip(payload))
    return sizes, np.ascontiguousarray(planes.T).view(np.uint32).ravel()


def _encode_pack(pack: bytes, of: WorkerCache) -> bytes:
    steps, words = pickle.loads(_unzip(pack))
    ids = [of[word] for word in words]
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter((i for word in ids for i in word), np.int64, int(lengths.sum()))
    return _zip(pickle.dumps((steps, _small(lengths), _small(flat))))


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=pickle.loads(ranks), special_tokens={})


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    encoded = encode(read_table(spark, data_dir, "documents"), ranks, decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
