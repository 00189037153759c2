import uuid
import zlib

from stridespark.llm import sharding


def test_shards_keep_copies_together_and_are_even(docs, documents):
    rows = sharding.shard_rows(docs, shards=3).collect()
    texts = dict(documents)
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in documents}
    shard_of: dict = {}
    for r in rows:
        shard_of.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert all(len(shards) == 1 for shards in shard_of.values())
    for shard in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))


def test_longest_first():
    assert sharding.longest_first([(1, 1), (5, 2), (4, 3), (3, 4), (3, 5)], 2) == {2: 0, 3: 1, 4: 1, 5: 0, 1: 1}


def test_small_groups_are_bundled_evenly(spark):
    frame = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', int(id % 50)) || id AS text")
    loads = sharding.shard_rows(frame).groupBy("shard").sum("size").collect()
    sizes = [r[1] for r in loads]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 60


def test_written_shards_hold_all_rows(spark, docs, scratch):
    path = f"{scratch}/{uuid.uuid4().hex}"
    sharding.write_shards(docs, path, shards=2)
    assert spark.read.parquet(path).drop("shard").exceptAll(docs.select(spark.read.parquet(path).drop("shard").columns)).isEmpty()
    assert spark.read.parquet(path).count() == docs.count()


def test_empty_table(no_docs):
    assert sharding.shard_rows(no_docs).collect() == []
