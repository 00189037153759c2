"""The prefix trie of conversations, built as a burst trie.

Every conversation is a sequence of turns; each distinct beginning is a node. Equal
conversations are counted once. The others start in one container under the root.
A container too large for one task is burst: its head becomes a node of the upper
trie, and its members go on to containers by their next turn. What remains small
is sorted and swept into nodes, each container in one task. The sums of the heads
follow from the tops of the containers below them, level by level.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridespark.llm.common import stored

#: Different conversations that a container may hold before it is burst.
CONTAINER_SIZE = 2_000
WORD = r"[^\x20\x09-\x0D]+"
#: Conversation ids are joined in stretches of this many numbers before their digest is made.
STRETCH = 10_000

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: A node with its place in the upper trie; ``head`` and ``parent`` are null below a container's top.
PLACED = f"head string, parent string, {NODE}"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def gather_turns(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``(conv_id, turns)`` from a row for each turn: an array of role and text in the order of the turns.

    A null turn number comes first, null role and text become empty, and rows of
    equal turn number are ordered by role and text. Rows without an id are left out.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), *[F.coalesce(c, F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    gathered = rows.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """``(turns, first, n, ends)`` of each distinct sequence of turns.

    ``turns`` holds a 128-bit code and the number of words of each turn; ``first`` is the
    smallest id, ``n`` the number of conversations and ``ends`` the digest of their ids.
    """

    def coded(turn):
        content = F.concat(F.length(turn.role).cast("string"), F.lit(":"), turn.role, turn.text)
        return F.struct(F.substring(F.sha2(content, 256), 1, 32).alias("code"), F.regexp_count(turn.text, F.lit(WORD)).alias("words"))

    turns = F.transform("turns", coded)
    coded_rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), turns.alias("turns"))
    rows = stored(coded_rows.withColumn("sequence", F.sha2(F.array_join("turns.code", ""), 256)))

    ids = F.sort_array(F.collect_list("conv_id"))
    stretches = rows.groupBy("sequence", F.expr(f"conv_id div {STRETCH}").alias("stretch")).agg(ids.alias("ids"))
    stretches = stretches.select("sequence", "stretch", F.get("ids", F.lit(0)).alias("first"), F.size("ids").alias("n"), F.array_join("ids", ",").alias("ids"))

    def digests(batches):
        sequence = None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["sequence"] != sequence:
                    if sequence is not None:
                        found.append((sequence, first, n, digest.hexdigest()))
                    sequence, first, n, digest = row["sequence"], row["first"], 0, hashlib.sha256()
                digest.update(("," if n else "").encode() + row["ids"].encode())
                n += row["n"]
            yield _batch(found, ["sequence", "first", "n", "ends"], [pa.string(), pa.int64(), pa.int64(), pa.string()])
        if sequence is not None:
            yield _batch([(sequence, first, n, digest.hexdigest())], ["sequence", "first", "n", "ends"], [pa.string(), pa.int64(), pa.int64(), pa.string()])

    ordered = stretches.repartition("sequence").sortWithinPartitions("sequence", "stretch")
    members = ordered.mapInArrow(digests, "sequence string, first long, n long, ends string")
    named = members.withColumn("conv_id", F.col("first"))
    return rows.join(named, ["sequence", "conv_id"]).select("turns", "first", "n", "ends")


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)


@dataclass
class Node:
    """A beginning that conversations share. ``above`` is the parent's number in its container."""

    depth: int
    words: int
    above: int
    first: int | None = None
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str = NO_ENDS

    def take(self, first: int, convs: int) -> None:
        self.first = first if self.first is None else min(self.first, first)
        self.convs += convs


@dataclass
class Container:
    """The nodes of conversations that share a head, swept from their sorted sequences."""

    head: str
    parent: str | None
    depth: int
    nodes: list[Node] = field(default_factory=list)
    open: list[int] = field(default_factory=list)
    last: list[str] = field(default_factory=list)

    def add(self, codes: list[str], words: list[int], first: int, n: int, ends: str) -> None:
        """Take the next sequence in sorted order: close what it doesn't share with the last one, open the rest."""
        if not self.nodes:
            self.nodes.append(Node(self.depth, words[self.depth - 1] if self.depth else 0, -1))
            self.open.append(0)
        suffix = codes[self.depth :]
        shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(suffix, self.last)))
        del self.open[shared + 1 :]
        for depth in range(self.depth + shared, len(codes)):
            self.nodes.append(Node(depth + 1, words[depth], self.open[-1]))
            self.open.append(len(self.nodes) - 1)
        node = self.nodes[self.open[-1]]
        node.take(first, n)
        node.ends, self.last = ends, suffix

    def rows(self) -> list[tuple]:
        """All nodes with the sums of their subtrees; a parent always stands before its children."""
        for node in reversed(self.nodes):
            node.leaves += not node.children
            node.saved += (node.convs - 1) * node.words
            if node.above >= 0:
                above = self.nodes[node.above]
                above.take(node.first, node.convs)
                above.children += 1
                above.leaves += node.leaves
                above.saved += node.saved
        return [
            (*((None, None) if n.above >= 0 else (self.head, self.parent)), n.first, n.depth, self.nodes[n.above].first if n.above >= 0 else None,
             n.convs, n.children, n.leaves, n.saved, n.ends)
            for n in self.nodes
        ]


def sweep(containers: DataFrame) -> DataFrame:
    """The nodes of all containers ``(head, parent, depth, turns, first, n, ends)``."""
    text, number = pa.string(), pa.int64()
    names = [part.split()[0] for part in PLACED.split(", ")]
    types = [text, text, *[number] * 7, text]

    def swept(batches):
        container = None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if container is None or container.head != row["head"]:
                    found += container.rows() if container else []
                    container = Container(row["head"], row["parent"], row["depth"])
                container.add(row["codes"], row["words"], row["first"], row["n"], row["ends"])
            yield _batch(found, names, types)
        if container:
            yield _batch(container.rows(), names, types)

    flat = containers.select("head", "parent", "depth", F.col("turns.code").alias("codes"), F.col("turns.words").alias("words"), "first", "n", "ends")
    return flat.repartition("head").sortWithinPartitions("head", "codes").mapInArrow(swept, PLACED)


def prefix_trie(conversations: DataFrame, container_size: int = CONTAINER_SIZE) -> DataFrame:
    """The nodes of the trie over ``(conv_id, turns)``, a row for each distinct beginning.

    Columns: ``conv_id``, the smallest id that begins so; ``depth`` in turns, 0 for the
    root; ``parent_conv_id``, null for the root; ``n_convs`` that begin so;
    ``n_children``; ``n_leaves`` in the subtree; ``saved_tokens``, the words of turns that
    needn't be read again if each node is read once, over the subtree; ``ends_sha256``,
    the digest of the comma-joined ids that end there.

    Ids are whole numbers, one row each. A conversation without turns ends at the root.
    An empty table has no nodes. A task holds a conversation as a code and a number for
    each turn. Bursting takes a round for each turn that more than ``container_size``
    different conversations share.
    """
    left = stored(distinct_sequences(conversations)).select(
        F.lit("").alias("head"), F.lit(None).cast("string").alias("parent"), F.lit(0).alias("depth"), F.lit(0).alias("words"), "turns", "first", "n", "ends"
    )
    containers, heads = None, []
    while True:
        large = left.groupBy("head").count().where(F.col("count") > container_size).select("head", F.lit(True).alias("large"))
        marked = stored(left.join(large, "head", "left"))
        small = marked.where("large is null").drop("large", "words")
        containers = small if containers is None else containers.union(small)
        burst = marked.where("large")
        if burst.isEmpty():
            break
        heads.append(burst)
        following = F.get("turns", F.col("depth"))
        left = burst.where(F.size("turns") > F.col("depth")).select(
            F.sha2(F.concat("head", following.code), 256).alias("head"),
            F.col("head").alias("parent"),
            (F.col("depth") + 1).alias("depth"),
            following.words.alias("words"),
            *("turns", "first", "n", "ends"),
        )

    nodes = stored(sweep(containers))
    tops = nodes.where("head is not null")
    # From the deepest heads up: a head's sums are those of the nodes right below it and of what ends at it.
    upper = None
    for depth, burst in reversed(list(enumerate(heads))):
        below = tops.where(F.col("depth") == depth + 1)
        upper_here = stored(_head_nodes(burst, below if upper is None else below.union(upper)))
        tops = tops if upper is None else tops.union(upper)
        upper = upper_here
    if upper is None:
        return nodes.drop("head", "parent")
    tops = tops.union(upper)
    parents = tops.select(F.col("head").alias("parent"), F.col("conv_id").alias("above"))
    linked = tops.join(parents, "parent", "left").withColumn("parent_conv_id", F.col("above"))
    inner = nodes.where("head is null").drop("head", "parent")
    return inner.union(linked.select(inner.columns))


def _head_nodes(burst: DataFrame, below: DataFrame) -> DataFrame:
    """The nodes at the heads of burst containers, from their members and the nodes right below."""
    own = burst.groupBy("head").agg(F.first("parent").alias("parent"), F.first("depth").cast("long").alias("depth"), F.first("words").alias("words"))
    ending = burst.where(F.size("turns") == F.col("depth")).select("head", "first", "n", "ends")
    children = below.groupBy(F.col("parent").alias("head")).agg(
        F.min("conv_id").alias("least"), F.sum("n_convs").alias("convs"), F.count("*").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"),
    )
    n_convs = F.col("convs") + F.coalesce("n", F.lit(0))
    return own.join(children, "head").join(ending, "head", "left").select(
        "head", "parent", F.least("least", "first").alias("conv_id"), "depth", F.lit(None).cast("long").alias("parent_conv_id"),
        n_convs.alias("n_convs"), "n_children", "n_leaves", (F.col("saved") + (n_convs - 1) * F.col("words")).alias("saved_tokens"),
        F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
