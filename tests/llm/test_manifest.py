"""Merkle manifests against a plain recursion over all rows."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from linkrank.llm.manifest import leaf_digest, merkle_manifest, siblings_digest
from linkrank.workspace import Workspace

hashed = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[str]], list[list[tuple[str, str]]]]:
    """Root, and for each node its siblings with their side, from the bottom up."""
    ways, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, covered = [], []
        for at in range(0, len(nodes), 2):
            pair = nodes[at : at + 2]
            for k, own in enumerate(spans[at : at + 2]):
                for i in own:
                    ways[i].append(("<>"[k == 0], pair[1 - k]) if len(pair) == 2 else ("=", ""))
            parents.append(hashed(*pair))
            covered.append(sum(spans[at : at + 2], []))
        nodes, spans = parents, covered
    return nodes[0], ways


def _expected(rows):
    """``id, leaf, subroot, root, proof`` of every row."""
    groups = {}
    for id, group, leaf in rows:
        groups.setdefault((group is not None, group or ""), []).append((id is not None, id or 0, leaf))
    trees = {g: (_tree([leaf for *_, leaf in sorted(own)]), sorted(own)) for g, own in sorted(groups.items())}
    root, upper = _tree([tree[0] for tree, _ in trees.values()])
    out = []
    for ((subroot, ways), own), above in zip(trees.values(), upper):
        for (named, id, leaf), way in zip(own, ways):
            out.append((id if named else None, leaf, subroot, root, "".join(a + b for a, b in way + above)))
    return out


@pytest.mark.parametrize("sizes", [[1], [1, 1, 1], [70, 1, 2, 33, 64, 5], [9, 0, 17]])
def test_manifest_equals_recursion(spark, work, sizes):
    names = [None, "en", "Z", "é", "", "de"]
    rows = [(100 * g + i, names[g], hashed(str((g, i)))) for g, size in enumerate(sizes) for i in range(size)]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "id long, group string, leaf string")
    wrong = F.col("id") % 5 == 0
    found = merkle_manifest(frame.withColumn("presented", F.when(wrong, F.sha2("leaf", 256))), work, bits=2).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted([tuple(r)[:5] for r in found], key=key) == sorted(_expected(rows), key=key)
    assert all(r["verified"] == (r["id"] % 5 != 0) == (r["folded_root"] == r["root"]) for r in found)


def test_repeated_and_missing_ids_and_an_empty_table(spark, work):
    rows = [(None, "a", "x"), (3, "a", "z"), (3, "a", "y"), (3, "a", "y"), (None, None, "q")]
    frame = spark.createDataFrame(rows, "id long, group string, leaf string").withColumn("presented", F.lit(None).cast("string"))
    found = merkle_manifest(frame, work).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted([tuple(r)[:5] for r in found], key=key) == sorted(_expected(rows), key=key)
    assert all(r["verified"] for r in found)
    assert merkle_manifest(frame.where("false"), Workspace(spark, "empty")).collect() == []


def test_leaf_and_siblings_digests(spark):
    long = "é" * 3_000_000
    rows = [(7, None, "é|", long), (-1, "", None, None)]
    found = spark.createDataFrame(rows, "a long, b string, c string, d string").select(leaf_digest(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()
    assert [r[0] for r in found] == [hashed("1:7", "-", "3:é|", "6000000:", long), hashed("2:-1", "0:", "-", "-")]
    proof = spark.range(1).select(siblings_digest(F.lit("<ab=>cd"))).first()[0]
    assert proof == hashed("abcd")
