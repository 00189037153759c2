"""A Merkle manifest: one root digest for a dataset, and for every row the siblings that prove it.

The rows of a group are leaves in order; runs of three nodes become their parent
until one is left, the group's subroot. The subroots make up the root in the
same way. A parent hashes its children's digests one after another and keeps a copy
of the hash state before each of them. To see what the root would be with another
leaf, the state before its slot is resumed with the new digest and the siblings
to the right only; nothing to the left is hashed again.

Nodes are dealt out in chunks of whole subtrees. Chunks are built side by side, their
tops are the next tier's nodes, and the way down hands each chunk the path above it.
So a task holds one chunk, however large a group is.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridespark.llm.common import numbered, stored

FANOUT = 3
#: Levels of the subtree that one task builds at a time: 2,187 leaves.
LEVELS = 7


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 over the columns' values, each led by its UTF-8 length and a colon; null is a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@dataclass
class Level:
    """The nodes of one level and, for each of their parents, the hash states before its children."""

    nodes: list[bytes]
    states: list[list]

    def siblings(self, place: int) -> tuple[bytes, bytes]:
        """What stands to the left and to the right of a node in its run."""
        start = place - place % FANOUT
        return b"".join(self.nodes[start:place]), b"".join(self.nodes[place + 1 : start + FANOUT])


class Subtree:
    """The levels above some leaves, up to a single top."""

    def __init__(self, leaves: list[str], levels: int):
        self.levels: list[Level] = []
        nodes = [leaf.encode() for leaf in leaves]
        for _ in range(levels):
            states, parents = [], []
            for start in range(0, len(nodes), FANOUT):
                state, before = hashlib.sha256(), []
                for child in nodes[start : start + FANOUT]:
                    before.append(state.copy())
                    state.update(child)
                states.append(before)
                parents.append(state.hexdigest().encode())
            self.levels.append(Level(nodes, states))
            nodes = parents
        self.top = nodes[0].decode()

    def path(self, place: int) -> list[tuple[str, str]]:
        """The siblings of a leaf and of the nodes above it, level by level."""
        found = []
        for level in self.levels:
            left, right = level.siblings(place)
            found.append((left.decode(), right.decode()))
            place //= FANOUT
        return found

    def fold(self, place: int, digest: str) -> str:
        """The top if the leaf at ``place`` were ``digest``."""
        node = digest.encode()
        for level in self.levels:
            state = level.states[place // FANOUT][place % FANOUT].copy()
            state.update(node)
            state.update(level.siblings(place)[1])
            node, place = state.hexdigest().encode(), place // FANOUT
        return node.decode()


class Trunk:
    """The way from a subtree's top to the root, with the hash states before its slots."""

    def __init__(self, lefts, rights):
        self.steps = [(hashlib.sha256(left.encode()), right.encode()) for left, right in zip(lefts, rights)]

    def fold(self, digest: str) -> str:
        for before, right in self.steps:
            state = before.copy()
            state.update(digest.encode())
            state.update(right)
            digest = state.hexdigest()
        return digest


def _subtree(rows: pd.DataFrame, levels: int) -> Subtree:
    """The levels above a chunk; they end early if the chunk is its family's only one."""
    height = next((h for h in range(levels) if FANOUT**h >= rows.total.iloc[0]), levels)
    return Subtree(rows.digest.tolist(), height)


def _chunks(nodes: DataFrame, levels: int):
    return nodes.withColumn("chunk", F.expr(f"place div {FANOUT**levels}")).groupBy("family", "chunk")


def _tiers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` (family, place, total, digest) and the chunks' tops above them, until each family has a single node."""

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        family, chunk, total = rows.family.iloc[0], rows.chunk.iloc[0], -(-rows.total.iloc[0] // FANOUT**levels)
        return pd.DataFrame({"family": [family], "place": [chunk], "total": [total], "digest": [_subtree(rows, levels).top]})

    tiers = [nodes]
    while (tiers[-1].agg(F.max("total")).first()[0] or 1) > 1:
        narrow = tiers[-1].select("family", "place", "total", "digest")
        tiers.append(stored(_chunks(narrow, levels).applyInPandas(top, "family string, place long, total long, digest string")))
    return tiers


def _ways(tiers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The way to the root from each node of the lowest tier: ``(family, place, lefts, rights)``.

    ``above`` has it for the single nodes on top. ``lefts`` and ``rights`` hold the
    joined siblings on either side, level by level.
    """

    def down(rows: pd.DataFrame, tops: pd.DataFrame) -> pd.DataFrame:
        rows, top = rows.sort_values("place"), tops.iloc[0]
        subtree = _subtree(rows, levels)
        paths = [subtree.path(place) for place in range(len(rows))]
        lefts, rights = ([[step[side] for step in path] + list(rest) for path in paths] for side, rest in enumerate((top.lefts, top.rights)))
        return pd.DataFrame({"family": rows.family.tolist(), "place": rows.place.tolist(), "lefts": lefts, "rights": rights})

    for tier in reversed(tiers[:-1]):
        chunks, tops = _chunks(tier.select("family", "place", "total", "digest"), levels), above.groupBy("family", "place")
        above = chunks.cogroup(tops).applyInPandas(down, "family string, place long, lefts array<string>, rights array<string>")
    return above


def merkle_manifest(
    rows: DataFrame, group_col: str, id_col: str, leaf_col: str = "leaf", claimed_col: str | None = None, levels: int = LEVELS
) -> DataFrame:
    """``(<id_col>, leaf, subroot, root, siblings, folded_root)``, one row for each input row.

    Leaves stand by id within their group, groups by the bytes of their text with
    null first; repeated ids are ordered by their leaf. ``siblings`` holds the
    digests that stand beside the row's path, level by level up to the root, left to
    right. ``folded_root`` is the root recomputed from them and the digest in
    ``claimed_col``, by default the leaf itself: it equals ``root`` if the claimed
    row is the stored one. An empty table gives an empty manifest.
    """
    family = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(
        family.alias("family"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"), F.col(claimed_col or leaf_col).alias("claimed")
    )
    leaves = stored(numbered(leaves, "family", ["id", "digest"]))
    tiers = _tiers(leaves, levels)

    subroots = tiers[-1].select(F.lit("all").alias("top"), "family", "digest")
    subroots = stored(numbered(subroots, "top", ["family"]).withColumnRenamed("family", "name").withColumnRenamed("top", "family"))
    upper = _tiers(subroots, levels)
    nothing = F.array().cast("array<string>")
    root = upper[-1].select("family", "place", nothing.alias("lefts"), nothing.alias("rights"))
    root_digest = upper[-1].select("family", F.col("digest").alias("root"))
    tops = _ways(upper, root, levels).join(subroots, ["family", "place"]).join(root_digest, "family")
    tops = stored(tops.select(F.col("name").alias("family"), F.lit(0).cast("long").alias("place"), "lefts", "rights", F.col("digest").alias("subroot"), "root"))
    ways = _ways(tiers[1:] or tiers, tops.select("family", "place", "lefts", "rights"), levels)
    ways = ways.join(tops.select("family", "subroot", "root"), "family")

    def prove(part: pd.DataFrame, tops: pd.DataFrame) -> pd.DataFrame:
        part, top = part.sort_values("place"), tops.iloc[0]
        subtree, trunk = _subtree(part, levels), Trunk(top.lefts, top.rights)
        outer = "".join(side for step in zip(top.lefts, top.rights) for side in step)
        beside = ["".join(side for step in subtree.path(place) for side in step) + outer for place in range(len(part))]
        return pd.DataFrame(
            {
                "id": part.id.tolist(),
                "leaf": part.digest.tolist(),
                "subroot": top.subroot,
                "root": top.root,
                "siblings": [[text[i : i + 64] for i in range(0, len(text), 64)] for text in beside],
                "folded_root": [trunk.fold(subtree.fold(place, digest)) for place, digest in enumerate(part.claimed)],
            }
        )

    id_type = rows.schema[id_col].dataType.simpleString()
    proved = _chunks(leaves, levels).cogroup(ways.groupBy("family", "place")).applyInPandas(
        prove, f"id {id_type}, leaf string, subroot string, root string, siblings array<string>, folded_root string"
    )
    return proved.withColumnRenamed("id", id_col)


def manifest_digests(manifest: DataFrame) -> DataFrame:
    """A manifest with its siblings as one digest, and whether each claimed row is the stored one."""
    return manifest.withColumn("proof_sha256", F.sha2(F.array_join("siblings", ""), 256)).drop("siblings").withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )
