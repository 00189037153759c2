import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stridespark.llm import quality, toxicity


def test_toxicity_on_documents_it_did_not_learn_from(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    known = labels.where("doc_id % 3 > 0")
    chain = toxicity.ToxicityChain.fit(toxicity.labelled_toxicity(docs, known), toxicity.CATEGORIES)
    unseen = docs.join(labels.where("doc_id % 3 = 0"), "doc_id")
    rows = unseen.select("toxic", (chain.scorer(spark)(F.col("text")).toxic >= toxicity.REJECT_AT).alias("rejected")).toPandas()
    toxic = rows.toxic == 1
    assert rows.rejected[toxic].mean() > 0.85 and rows.rejected[~toxic].mean() < 0.005


def test_quality_on_held_out_documents(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = quality.document_quality(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id").toPandas()
    assert len(rows) > 500 and (rows.predicted == rows.quality).mean() > 0.97


@pytest.mark.parametrize("n", [0, 10, 1_001, 1_999, 2_000, 5_000])
def test_share_of_marked_words_counts_every_word(n):
    tokens = ["end." if i % 4 == 1 else "word" for i in range(n)]
    *_, marked, _ = quality.structure(" ".join(tokens), tokens, len(set(tokens)), 0)
    assert marked == pytest.approx(tokens.count("end.") / max(1, n))


def test_pairwise_sum_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(0)
    size = quality.WORD_HASHES + quality.STATISTICS
    model = quality.FactorisationMachine(0.3, rng.normal(size=size), rng.normal(size=(size, quality.FACTORS)), np.zeros(quality.STATISTICS), np.ones(quality.STATISTICS))
    words, statistics = [np.array([3, 70, 900])], rng.normal(size=(1, quality.STATISTICS)) / 3
    x = np.zeros(size)
    x[words[0]], x[quality.WORD_HASHES :] = 1 / np.sqrt(3), statistics[0]
    used = np.flatnonzero(x)
    pairs = sum(x[i] * x[j] * (model.vectors[i] @ model.vectors[j]) for i in used for j in used if i < j)
    assert model.probability(words, statistics)[0] == pytest.approx(1 / (1 + np.exp(-(0.3 + model.weights @ x + pairs))))


def test_odd_rows_get_scores_and_no_labels_do_not_fail(spark, docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    chain = toxicity.ToxicityChain.fit(toxicity.labelled_toxicity(docs, none), toxicity.CATEGORIES)
    score = quality.quality_scorer(spark, quality.fit_quality(docs, none))
    for frame, n in ((docs, docs.count()), (no_docs, 0)):
        rows = frame.select(chain.scorer(spark)(F.col("text")).toxic.alias("toxic"), score(F.col("text"), F.col("n_chars")).alias("good")).collect()
        assert len(rows) == n and all(0 <= r.toxic <= 1 and 0 <= r.good <= 1 for r in rows)


def test_pipeline_stages_keep_the_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir))
        assert docs.columns == columns, name
    assert before * 0.75 < docs.count() < before
    last = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert last.count() == docs.count() and last.where("ids IS NULL").isEmpty()
    decoded = last.join(docs, "doc_id")
    assert decoded.count() == docs.count() and decoded.where("NOT decoded <=> text").isEmpty()
