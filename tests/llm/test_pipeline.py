import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stridespark.llm.common import stored
from stridespark.llm.simhash import near_duplicates

WORDLESS = "text IS NULL OR trim(translate(text, '\\n\\r\\t', '')) = ''"


@pytest.fixture(scope="module")
def odd(docs):
    """Null, empty, long and repeated texts, clashing column names, and three rows that stand twice."""
    first = docs.orderBy("doc_id").limit(3)
    return stored(docs.withColumn("line_dedup", F.lit("own")).union(first.withColumn("line_dedup", F.lit("own"))))


def ids(df) -> list[int]:
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_toxicity_keeps_texts_without_words(spark, odd, tiny_dir):
    kept = corpus_pipeline.drop_toxic(spark, odd, tiny_dir)
    assert kept.columns == odd.columns
    assert ids(kept.where(WORDLESS)) == ids(odd.where(WORDLESS))


def test_line_dedup_keeps_every_row_and_other_columns(spark, odd, tiny_dir):
    kept = corpus_pipeline.drop_repeated_lines(spark, odd, tiny_dir)
    assert kept.columns == odd.columns and ids(kept) == ids(odd)
    assert kept.where("text IS NULL OR n_chars != length(text) OR line_dedup != 'own'").isEmpty()


def test_one_of_each_near_duplicate_group_stays(spark, odd, tiny_dir):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd, tiny_dir)
    firsts = {r.component_id for r in near_duplicates(odd).collect()}
    assert kept.columns == odd.columns and set(ids(kept)) == firsts
    assert ids(kept) == [i for i in ids(odd) if i in firsts]
    assert kept.where(WORDLESS).select("doc_id").distinct().count() == 1


def test_only_documents_with_benchmark_passages_go(spark, odd, tiny_dir):
    passage = spark.read.parquet(f"{tiny_dir}/benchmark.parquet").where("length(text) > 100").first().text
    leak = odd.limit(1).withColumn("doc_id", F.lit(5_000).cast("long")).withColumn("text", F.lit(f"before {passage} after"))
    kept = corpus_pipeline.drop_benchmark_passages(spark, stored(odd.union(leak)), tiny_dir)
    assert kept.columns == odd.columns and ids(kept) == ids(odd)


def test_encoding_returns_every_text(spark, odd, tiny_dir):
    encoded = corpus_pipeline.encode_texts(spark, odd, tiny_dir)
    assert sorted((r.doc_id, r.decoded) for r in encoded.collect()) == sorted((r.doc_id, r.text or "") for r in odd.collect())


def test_stages_accept_an_empty_table(spark, odd, tiny_dir):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.limit(0), tiny_dir).collect() == [], name
