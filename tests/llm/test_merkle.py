"""Manifests against a tree built in plain Python over rows made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from eventframe.llm.merkle import build_manifest, folded_root, leaf_digest, proof_digest

SCHEMA = "doc_id long, source string, text string, root string, tree int, siblings int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and the siblings of every node, level by level."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for own in run:
                for i in below[own]:
                    siblings[i].append("".join(nodes[j] for j in run if j != own))
        below = [[i for j in run for i in below[j]] for run in runs]
        nodes = [digest(*(nodes[j] for j in run)) for run in runs]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for doc_id, source, text in rows:
        groups.setdefault(source, []).append((doc_id, leaf(doc_id, source, text)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    subtrees = [tree([node for _, node in groups[name]]) for name in names]
    root, upper = tree([subroot for subroot, _ in subtrees])
    return [
        (doc_id, node, subroot, root, digest(*own, *above))
        for name, (subroot, siblings), above in zip(names, subtrees, upper, strict=True)
        for (doc_id, node), own in zip(groups[name], siblings, strict=True)
    ]


def manifest(spark, rows):
    docs = spark.createDataFrame([(*row, "x", 1, 2) for row in rows], SCHEMA)
    changed = F.when(F.col("doc_id") % 7 == 3, F.lit("changed")).otherwise(F.col("text"))
    leaves = docs.select("*", leaf_digest("doc_id", "source", "text").alias("leaf"), leaf_digest("doc_id", "source", changed).alias("seen"))
    return build_manifest(leaves, "source", "doc_id")


def test_manifest_matches_plain_tree(spark):
    rows = [(i * 3 % 5003, "hot", f"text {i}") for i in range(4400)]
    rows += [(i, f"source {i}", None if i % 2 else "é") for i in range(40)]
    rows += [(i, None, "") for i in range(17)] + [(i, "", "long " * 50_000) for i in range(16)]
    rows += [(None, "hot", None), (None, None, "x"), (5, "hot", "b"), (5, "hot", "a"), (5, "hot", "a"), (1, "Ａ", "-"), (1, "𝒳", "0:")]
    proven = manifest(spark, rows).select(
        "doc_id", "leaf", "subroot", "root", proof_digest("siblings"), folded_root("leaf", "siblings"), folded_root("seen", "siblings")
    )
    got = [tuple(r) for r in proven.collect()]
    assert sorted((r[:5] for r in got), key=repr) == sorted(expected(rows), key=repr)
    assert all(r[5] == r[3] for r in got)
    assert all((r[6] == r[3]) == (r[0] is None or r[0] % 7 != 3) for r in got)


def test_small_and_empty_manifests(spark):
    assert manifest(spark, []).collect() == []
    (row,) = manifest(spark, [(1, None, None)]).collect()
    assert row.root == row.subroot == row.leaf == leaf(1, None, None) and row.siblings == []
