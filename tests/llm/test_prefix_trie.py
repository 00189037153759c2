import hashlib
import re
from collections import defaultdict

import pytest

from stridespark.llm.prefix_trie import gather_turns, prefix_trie

#: Made up: conversations that share beginnings, among them copies, one within another, long ones and one without turns.
CONVERSATIONS = {
    1: [("user", "hello there"), ("assistant", "hi"), ("user", "bye now")],
    2: [("user", "hello there"), ("assistant", "hi")],
    30: [("user", "hello there"), ("assistant", "hi")],
    4: [("user", "hello there"), ("user", "hi")],
    5: [("user", ""), ("", "")],
    6: [],
    20_007: [("user", "hello there"), ("assistant", "hi")],
    8: [("us", "erhello there")],
    9: [("user", "a b c")] * 300,
    10: [("user", "a b c")] * 299 + [("user", "a\t b \x0b d")],
}


def expected(conversations: dict[int, list]) -> set[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return {
        (
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, ids in members.items()
    }


def frame(spark, conversations: dict[int, list]):
    return spark.createDataFrame(list(conversations.items()), "conv_id long, turns array<struct<role string, text string>>")


@pytest.mark.parametrize("container_size", [1, 3, 2_000])
def test_nodes_equal_those_of_a_plain_trie(spark, container_size):
    rows = [tuple(r) for r in prefix_trie(frame(spark, {k: v[:12] for k, v in CONVERSATIONS.items()}), container_size).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == expected({k: v[:12] for k, v in CONVERSATIONS.items()})


def test_long_conversations_and_no_conversations(spark):
    assert {tuple(r) for r in prefix_trie(frame(spark, CONVERSATIONS)).collect()} == expected(CONVERSATIONS)
    assert prefix_trie(frame(spark, {})).collect() == []


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", None, 0), (1, None, None, "x", 0), (1, 1, "a", "y", 0), (1, 1, "a", "y", 0), (None, 1, "a", "z", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(table).collect()}
    assert found == {1: [("", "x"), ("a", "y"), ("a", "y"), ("b", "")]}
