"""Token counts of whole texts without a shuffle of pre-tokens.

A bounded sample of the documents shows which pre-tokens are frequent; their
token counts go to every worker as one compact table. Each worker looks pre-tokens up there
first, then in a cache of its own, and encodes only what neither holds. The
counts equal the tokenizer's own for every text, whichever tier answers.
"""

from __future__ import annotations

import heapq
import json
import pickle
from collections import Counter
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridespark.llm.common import WorkerCache, read_table, texts, tokenizer_file
from stridespark.llm.pretokens import has_unsettled_character, split_pretokens

TABLE_SIZE = 32_768
SAMPLE_DOCUMENTS = 5_000
COUNTER_LIMIT = 400_000
UNSETTLED = -(1 << 60)


def frequent_pretokens(docs: DataFrame, text_col: str = "text", size: int = TABLE_SIZE, sample: int = SAMPLE_DOCUMENTS) -> list[str]:
    """The up to ``size`` most frequent pre-tokens of about ``sample`` documents drawn from all.

    The choice only affects speed. What reaches the driver, distinct pre-tokens with
    their counts, is bounded by the sample and not by the corpus, so none is shuffled.
    """
    drawn = docs.select(text_col).sample(min(1.0, sample / max(1, docs.count())), seed=1)

    def heavy(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in texts(batch.column(0)):
                counts.update(text.split(" "))
                if len(counts) > COUNTER_LIMIT:
                    counts = Counter(dict(heapq.nlargest(COUNTER_LIMIT // 2, counts.items(), key=lambda x: x[1])))
        least = counts.total() // (8 * size)
        pieces: Counter = Counter()
        for chunk, n in counts.items():
            if n > least:
                for piece in split_pretokens(" " + chunk):
                    pieces[piece] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(pieces), pa.string()), pa.array(list(pieces.values()), pa.int64())], ["piece", "n"]
        )

    counted = drawn.mapInArrow(heavy, "piece string, n long").toArrow().group_by("piece").aggregate([("n", "sum")])
    return counted.sort_by([("n_sum", "descending"), ("piece", "ascending")])["piece"].slice(0, size).to_pylist()


def token_counter(
    docs: DataFrame, tokenizer_json: str, text_col: str = "text", table_size: int = TABLE_SIZE
) -> Callable[[Column], Column]:
    """A function from a text column to its token counts, tuned to the texts of ``docs``.

    ``tokenizer_json`` is the content of a byte-level BPE file of the ``tokenizers``
    library. Counts leave out begin, end and added special tokens; the strings of
    special tokens inside a text count as the library counts them by default.
    Null text counts as empty.
    """
    spec = json.loads(tokenizer_json)
    if spec["normalizer"] or spec["pre_tokenizer"] != spec["pre_tokenizer"] | {"type": "ByteLevel", "add_prefix_space": False}:
        raise ValueError("token_counter needs a byte-level tokenizer without normalizer or prefix space")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    frequent = [p for p in frequent_pretokens(docs, text_col, table_size) if not has_unsettled_character(p)]
    lengths = [len(x.ids) for x in tokenizer.encode_batch(frequent, add_special_tokens=False)]
    table = pickle.dumps(dict(zip(frequent, lengths)))
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, table))

    @F.pandas_udf("long")
    def count(column: pd.Series) -> pd.Series:
        of = _text_counter(*shared.value)
        return pd.Series([of(text or "") for text in column], dtype="int64")

    return count


@lru_cache(maxsize=1)
def _text_counter(tokenizer_json: str, table: bytes) -> Callable[[str], int]:
    """Built once in each worker, so its cache of rare pre-tokens outlives a task."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    frequent = pickle.loads(table)
    added = [token["content"] for token in json.loads(tokenizer_json)["added_tokens"]]
    split_added = regex.compile("|".join(map(regex.escape, added)) or r"(?!)").split

    def whole(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    rare = WorkerCache(lambda piece: UNSETTLED if has_unsettled_character(piece) else whole(piece))

    def count(text: str) -> int:
        parts = split_added(text)
        total = len(parts) - 1
        for part in parts:
            total += sum([frequent.get(piece) or rare[piece] for piece in split_pretokens(part)])
        return total if total >= 0 else whole(text)

    return count


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 512
) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = read_table(spark, data_dir, "documents")
    with open(tokenizer_file("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as file:
        count = token_counter(docs, file.read())
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
