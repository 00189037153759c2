import os

import pytest
import tiktoken
from tokenizers import Tokenizer

from stridespark.llm import bpe, token_counts
from stridespark.llm.common import WorkerCache, tokenizer_file
from stridespark.llm.pretokens import PATTERN


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))


def _json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("table_size", [10, 1000])
def test_counts_equal_the_library(docs, documents, table_size):
    library = Tokenizer.from_str(_json())
    count = token_counts.token_counter(docs, _json(), table_size=table_size)
    got = {r.doc_id: r.n for r in docs.select("doc_id", count(docs.text).alias("n")).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in documents}


def test_count_of_an_empty_table(no_docs):
    count = token_counts.token_counter(no_docs, _json())
    assert no_docs.select(count(no_docs.text)).collect() == []


@pytest.mark.parametrize("block_chars", [100, bpe.BLOCK_CHARS])
def test_encoding_equals_the_library_and_decodes_to_the_text(spark, docs, documents, ranks, block_chars):
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(docs, ranks, block_chars=block_chars)
    assert encoded.columns == ["doc_id", "ids"]
    got = {r.doc_id: (r.ids, bytes(r.text).decode()) for r in encoded.withColumn("text", bpe.decoder(spark, ranks)("ids")).collect()}
    assert got == {i: (library.encode_ordinary(t or ""), t or "") for i, t in documents}
    both = bpe.encode(docs, ranks, block_chars=block_chars, decoded=True).collect()
    assert {r.doc_id: (r.ids, bytes(r.decoded).decode()) for r in both} == got


def test_repeated_rows_and_null_ids_keep_a_row_each(spark, scratch, ranks):
    path = f"{scratch}/repeated-rows"
    spark.createDataFrame([(1, "x y"), (1, "x y"), (None, None)], "doc_id long, text string").write.parquet(path)
    got = sorted((r.doc_id or 0, len(r.ids)) for r in bpe.encode(spark.read.parquet(path), ranks).collect())
    assert got == [(0, 0), (1, 2), (1, 2)]


def test_encoding_an_empty_table(no_docs, ranks):
    assert bpe.encode(no_docs, ranks).collect() == []


def test_cache_empties_itself():
    cache = WorkerCache(str, limit=3)
    assert [cache[i] for i in (1, 2, 3, 4, 1)] == ["1", "2", "3", "4", "1"] and len(cache) == 2
