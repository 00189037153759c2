import random
import re

import pytest

from stridespark.llm import decontamination

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
FOUND = ["hits", "items"]


def _words(text):
    return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (text or "").translate(UPPER))


def _brute_force(docs, items):
    expected = {}
    for doc_id, text in docs:
        words, hits, found = _words(text), set(), set()
        for item_id, item in items:
            wanted = _words(item)
            length = min(10, len(wanted))
            windows = {tuple(wanted[s : s + length]) for s in range(len(wanted) - length + 1)} if length else set()
            for s in range(len(words) - length + 1):
                if tuple(words[s : s + length]) in windows:
                    hits |= set(range(s, s + length))
                    found |= {str(item_id)} if item_id is not None else set()
        expected[doc_id] = (len(words), sorted(hits), sorted(found))
    return expected


@pytest.fixture(scope="module")
def benchmark():
    """Made-up items: passages, a short one, one word, copies, repeated words, none, and words of no document."""
    rng = random.Random(2)
    vocabulary = ["the", "of", "Élan", "Zwölf", "a1", "kilo", "mango", "Tapir", "wolke", "x"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(25))) for i in range(8)]
    return items + [(20, "tapir Mango, the"), (21, "unicum"), (22, items[0][1]), (None, items[1][1]), (23, "the " * 14), (24, None), (25, "!?"), (26, "absent words " * 8)]


def test_matches_equal_brute_force(spark, benchmark):
    rng = random.Random(3)
    texts = [item for _, item in benchmark if item]
    docs = [(0, None), (1, ""), (2, "the tapir mango the, THE unicum."), (3, "the " * 40)]
    for i in range(4, 40):
        words = rng.choice(texts).split()
        start = rng.randrange(len(words))
        docs.append((i, "intro x the " * (i % 3) + "; ".join(words[start : start + rng.choice([9, 10, 11, 25])]) + " of the end"))
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, item int, words int")
    items = spark.createDataFrame([(i, t, "x") for i, t in benchmark], "item_id int, text string, doc_id string")
    got = {r.doc_id: (r.n_words, sorted(r.hits), r.items) for r in decontamination.benchmark_matches(frame, items).collect()}
    assert got == _brute_force(docs, benchmark)


def test_proximity_finds_a_passage_with_an_inserted_word(spark):
    passage = "zebra one two three four five six seven eight yak"
    docs = spark.createDataFrame([(1, passage), (2, passage.replace("four", "four and")), (3, passage.replace("four", "and " * 9))], "doc_id long, text string")
    items = spark.createDataFrame([(7, passage)], "item_id int, text string")
    got = {r.doc_id: (r["items"], r.near_items) for r in decontamination.benchmark_matches(docs, items).collect()}
    assert got[1] == (["7"], ["7"]) and got[2][0] == got[3][0] == [] and got[2][1] == ["7"]


def test_empty_tables(spark, no_docs, docs):
    items = spark.createDataFrame([], "item_id int, text string")
    assert all(not r.hits for r in decontamination.benchmark_matches(docs, items).collect())
    some = spark.createDataFrame([(1, "a b c")], "item_id int, text string")
    assert decontamination.benchmark_matches(no_docs, some).collect() == []


@pytest.mark.parametrize("groups", [decontamination.DOC_GROUPS, 1])
def test_documents_without_passages_are_still_counted(spark, monkeypatch, groups):
    """Made-up rows: passages, none, no text, no id, an id that comes twice. In one group, all documents are looked at again."""
    monkeypatch.setattr(decontamination, "DOC_GROUPS", groups)
    rows = [(1, "so red green blue"), (2, "red and blue"), (3, None), (4, ""), (None, "red green blue"), (5, "red green blue"), (5, "a b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, "Red green blue")], "item_id int, text string")
    found = [(r.doc_id, r.n_words, sorted(r.hits), r["items"]) for r in decontamination.benchmark_matches(frame, items).collect()]
    hit = ["7"]
    assert sorted(found, key=str) == sorted([(1, 4, [1, 2, 3], hit), (2, 3, [], []), (3, 0, [], []), (4, 0, [], []), (None, 3, [], []), (5, 3, [0, 1, 2], hit), (5, 2, [], [])], key=str)
