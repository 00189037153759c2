"""A training corpus from raw documents: drop toxic texts, repeated lines, near-duplicates and
benchmark passages, then turn what remains into token ids.

Each stage takes the documents its predecessor kept, written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridespark.llm import bpe, decontamination, line_dedup, simhash, toxicity
from stridespark.llm.common import read_table, stored, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain doesn't reject; null texts are judged like empty ones, repeated rows alike."""
    score = toxicity.toxicity_scorer(spark, sf_dir)
    return docs.where(score(F.col("text")).toxic < toxicity.REJECT_AT)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that one with a smaller id holds; null texts become empty."""
    result = "line_dedup" + "_" * max(map(len, docs.columns))  # longer than any column's name
    kept = line_dedup.dedup_lines(docs, result=result)
    text = F.col(result).text
    changed = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return kept.select(*(changed.get(c, F.col(c)).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each near-duplicate group.

    Texts without words are equal, so one of them stays. Rows that repeat an id stay or go together.
    """
    later = simhash.near_duplicates(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no window of a benchmark text; those without words repeat none."""
    matches = decontamination.benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    found = matches.where(F.size("hits") > 0).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to: ``(doc_id, ids, decoded)``; null texts count as empty."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return bpe.encode(docs, ranks, decoded=True).withColumn("decoded", F.col("decoded").cast("string"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
