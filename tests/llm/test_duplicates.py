import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stridespark.llm import embeddings, line_dedup, simhash
from stridespark.llm.components import connected_components

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
WHITE = " \t\n\v\f\r"


def _groups(nodes, linked) -> dict:
    """Smallest reachable node of each, by repeated search."""
    group = {}
    for node in sorted(nodes):
        if node not in group:
            reached = [node]
            while reached:
                x = reached.pop()
                if x not in group:
                    group[x] = node
                    reached += [y for y in nodes if y not in group and linked(x, y)]
    return group


def test_line_dedup_equals_brute_force(docs, documents):
    holders: dict = {}
    for i, text in documents:
        for line in (text or "").split("\n"):
            holders.setdefault(line.strip(WHITE).translate(UPPER), set()).add(i)
    expected = {}
    for i, text in documents:
        lines = (text or "").split("\n")
        keys = [line.strip(WHITE).translate(UPPER) for line in lines]
        kept = [line for line, key in zip(lines, keys) if len(key) < 10 or min(holders[key]) == i]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    got = line_dedup.dedup_lines(docs, result="key")
    assert sorted(got.columns) == sorted(docs.columns)
    assert {r.doc_id: tuple(r.key) for r in got.collect()} == expected


def test_a_full_filter_changes_nothing(docs, monkeypatch):
    plain = {r.doc_id: r.lines for r in line_dedup.repeated_lines(docs).collect()}
    monkeypatch.setattr(line_dedup, "_holds", lambda bloom, places: np.ones(len(places), bool))
    full = {r.doc_id: r.lines for r in line_dedup.repeated_lines(docs).collect()}
    assert plain and {k: sorted(v) for k, v in full.items()} == {k: sorted(v) for k, v in plain.items()}


def test_near_duplicates_equal_brute_force(docs, documents):
    prints = {}
    for i, text in documents:
        words = [w for w in (text or "").translate(UPPER).replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
        pieces = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in pieces]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = _groups(list(prints), lambda x, y: (prints[x] ^ prints[y]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_every_pair_within_two_bits_shares_a_key():
    rng, errors = np.random.default_rng(1), simhash._error_table()
    for word in rng.integers(0, 1 << 64, 20, np.uint64):
        near = [word, *(word ^ np.uint64(1 << a) ^ np.uint64((1 << b) if b != a else 0) for a in range(64) for b in range(a, 64))]
        keys, rows = simhash.fuzzy_keys(np.array(near, np.uint64).view(np.int64), errors)
        assert set(rows[np.isin(keys, keys[rows == 0])]) == set(range(len(near)))


@pytest.mark.parametrize("block", [4, 1000])
def test_links_of_a_crowded_key_survive_blocks(spark, block):
    prints = [0b1111 << s for s in range(30)] + [(1 << a) | (1 << b) for a in range(12) for b in range(a)]
    frame = spark.createDataFrame(list(enumerate(dict.fromkeys(prints))), "id long, bits long")
    rows = {r.id: r.bits for r in frame.collect()}
    got = {r.id: r.component_id for r in connected_components(simhash.near_links(frame, block)).collect()}
    assert {i: got.get(i, i) for i in rows} == _groups(list(rows), lambda x, y: (rows[x] ^ rows[y]).bit_count() <= 2)


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 200)] + [(500, i) for i in range(501, 600)] + [(7, 7)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 201)} | {i: 500 for i in range(500, 600)}


@pytest.mark.parametrize("tile", [16, embeddings.TILE])
def test_embedding_links_equal_brute_force(spark, tile, monkeypatch):
    monkeypatch.setattr(embeddings.embedding_links, "__defaults__", (tile,))
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    vectors = [(c + rng.normal(size=24) * 0.25).tolist() for c in centres for _ in range(10)]
    vectors += [vectors[0], vectors[0], [x * 3 for x in vectors[1]], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] * 24, [], None, [1.0, 2.0]]
    rows = [(i, v, None if i % 17 == 5 else i % 2) for i, v in enumerate(vectors)]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}

    def linked(x, y):
        both = x in units and y in units and rows[x][2] == rows[y][2] and len(units[x]) == len(units[y])
        return bool(both and x != y and units[x] @ units[y] >= 0.93)

    group = _groups([i for i, *_ in rows], linked)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("vector", F.lit(1))
    got = {r.vec_id: tuple(r)[1:] for r in embeddings.embedding_duplicates(frame).collect()}
    assert got == {i: (sum(linked(i, j) for j in group), group[i], group[i] == i) for i in group}
    assert any(n for n, *_ in got.values())


def test_tiles_that_lie_apart_are_not_compared(spark):
    rng = np.random.default_rng(8)
    centres = np.linalg.qr(rng.normal(size=(32, 32)))[0][:16]
    vectors = np.repeat(centres, 40, axis=0) + rng.normal(size=(640, 32)) * 0.05
    rows = [(0, v.tolist(), i, 1) for i, v in enumerate(vectors)]
    distinct = spark.createDataFrame(rows, "label int, vector array<double>, id long, copies long")
    depth = 4
    dealt = embeddings.tile_pairs(distinct, 0.93, 40, embeddings.fit_spaces(distinct, depth), depth)
    tiles, pairs = dealt.select("own").distinct().count(), dealt.select("first", "second").distinct().count()
    assert tiles >= 16 and pairs < tiles * (tiles + 1) / 3
    assert dealt.count() < len(rows) * tiles * 2 / 3
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (units @ units.T >= 0.93).sum(axis=1) - 1
    found = embeddings.embedding_links(distinct, 0.93, 40).where("n > 0").groupBy("id").agg(F.sum("n").alias("n"))
    assert {r.id: r.n for r in found.collect()} == {i: n for i, n in enumerate(expected.tolist()) if n}


def test_empty_tables(spark, no_docs):
    assert line_dedup.dedup_lines(no_docs).collect() == []
    assert simhash.near_duplicates(no_docs).collect() == []
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embeddings.embedding_duplicates(none).collect() == []
