import hashlib

import pytest

from stridespark.llm.merkle import leaf_digest, manifest_digests, merkle_manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str], place: int) -> tuple[str, list[str]]:
    """The top of a tree of threes, and the siblings on the way up from a leaf."""
    siblings = []
    while len(nodes) > 1:
        run = place // 3 * 3
        siblings += nodes[run:place] + nodes[place + 1 : run + 3]
        nodes, place = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], place // 3
    return nodes[0], siblings


#: Groups of one row, of less and of more than a chunk, with null and empty names and texts.
ROWS = (
    [(i, "big", f"text {i}\nend") for i in range(40)]
    + [(100 + i, None, None) for i in range(4)]
    + [(200, "", ""), (300, "é", "ü\n"), (301, "z", "same"), (302, "z", "same"), (-5, "z", "x\n" * 5_000)]
    + [(400 + i, f"s{i}", "t") for i in range(12)]
)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree_and_finds_changed_rows(spark, levels):
    table = spark.createDataFrame([(*r, "x", 1) for r in ROWS], "id long, source string, text string, family string, place int")
    rows = table.selectExpr("*", "translate(text, '\n', '') as copy").select(
        "*", leaf_digest("id", "source", "text").alias("leaf"), leaf_digest("id", "source", "copy").alias("claimed")
    )
    manifest = merkle_manifest(rows, "source", "id", claimed_col="claimed", levels=levels)
    found = {r.id: r for r in manifest.collect()}
    checked = {r.id: r for r in manifest_digests(manifest).collect()}
    assert len(found) == len(ROWS)

    names = sorted({s for _, s, _ in ROWS}, key=lambda s: (s is not None, (s or "").encode()))
    groups = {name: sorted(r for r in ROWS if r[1] == name) if name is not None else sorted((r for r in ROWS if r[1] is None), key=lambda r: r[0]) for name in names}
    subroots = [tree([leaf(*r) for r in groups[name]], 0)[0] for name in names]
    for g, name in enumerate(names):
        for place, row in enumerate(groups[name]):
            subroot, siblings = tree([leaf(*r) for r in groups[name]], place)
            root, upper = tree(subroots, g)
            got = found[row[0]]
            assert (got.leaf, got.subroot, got.root, list(got.siblings)) == (leaf(*row), subroot, root, siblings + upper)
            whole = "\n" not in (row[2] or "")
            assert checked[row[0]].verified == whole
            assert (got.folded_root == root) == whole
            assert checked[row[0]].proof_sha256 == digest(*siblings, *upper)
            copy = [leaf(*r[:2], r[2] and r[2].replace("\n", "")) if r == row else leaf(*r) for r in groups[name]]
            assert got.folded_root == tree([*subroots[:g], tree(copy, 0)[0], *subroots[g + 1 :]], 0)[0]


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, None, "abc")], "id long, source string, leaf string")
    row = merkle_manifest(one, "source", "id").first()
    assert (row.leaf, row.subroot, row.root, row.folded_root, row.siblings) == ("abc",) * 4 + ([],)
    assert merkle_manifest(one.limit(0), "source", "id").collect() == []
