"""A Merkle tree over a dataset, so that any row can be checked against one digest of them all.

Every group of rows has a tree of its own, and a tree over the groups joins
their roots.  A tree is built level by level.  The children of a parent are
spread over one column per slot by conditional aggregates.  All columns, put
together and hashed, give the parent; all but a child's own give its siblings,
which prove the child to be part of the tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventframe.llm.corpus import settle
from eventframe.operators.numbering import number_rows

FANOUT = 16
ADDED = ["subroot", "root", "siblings"]


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values, each preceded by its length, so that values can't run into each other."""

    def framed(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _placed(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` as nodes: ``at``, their place in their tree from 0, and ``width``, the leaves of that tree."""
    return number_rows(leaves, order, ["tree"]).withColumnsRenamed({"place": "at", "total": "width"})


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes`` (``tree``, ``at``, ``width``, ``child``), lowest first, and the roots of all trees.

    ``child`` is a struct with the digest in ``node``.  Each row of a level is a
    parent: ``slot_0`` to ``slot_15`` are its children and ``node`` its digest.
    A tree that has come down to one node hands it on unchanged.
    """
    levels = []
    widest = nodes.agg(F.max("width")).first()[0] or 1
    while widest > 1 or not levels:
        own = F.col("at") % FANOUT
        slots = [F.first(F.when(own == i, F.col("child")), ignorenulls=True).alias(f"slot_{i}") for i in range(FANOUT)]
        parents = nodes.groupBy("tree", F.floor(F.col("at") / FANOUT).alias("at"), "width").agg(*slots)
        together = F.sha2(F.concat_ws("", *(f"slot_{i}.node" for i in range(FANOUT))), 256)
        node = F.when(F.col("width") == 1, F.col("slot_0.node")).otherwise(together)
        levels.append(settle(parents.withColumn("node", node), "level"))
        nodes = levels[-1].select("tree", "at", F.ceil(F.col("width") / FANOUT).alias("width"), F.struct("node").alias("child"))
        widest = -(-widest // FANOUT)
    return levels, levels[-1].select("tree", "node")


def _proven(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest children of ``levels`` with their ``siblings`` on every level up to the root, lowest first.

    ``roots`` has ``tree``, ``siblings`` of the tree's root in the tree above it,
    and columns to hand down.
    """
    handed = [c for c in roots.columns if c not in ("tree", "siblings")]
    above = roots.withColumn("at", F.lit(0).cast("long"))
    for level in reversed(levels):
        children = []
        for i in range(FANOUT):
            left = F.concat_ws("", F.lit(""), *(f"slot_{j}.node" for j in range(i)))
            right = F.concat_ws("", F.lit(""), *(f"slot_{j}.node" for j in range(i + 1, FANOUT)))
            children.append(F.struct(F.lit(i).alias("slot"), left.alias("left"), right.alias("right"), F.col(f"slot_{i}").alias("child")))
        present = F.filter(F.array(*children), lambda c: c["child"].isNotNull())
        beside = F.when(F.col("width") > 1, F.array(F.struct("left", "right"))).otherwise(F.array())
        above = (
            level.select("tree", "at", "width", present.alias("children"))
            .join(above, ["tree", "at"])
            .select("tree", "at", "width", "siblings", *handed, F.inline("children"))
            .select(
                "tree",
                (F.col("at") * FANOUT + F.col("slot")).alias("at"),
                F.concat(beside, "siblings").alias("siblings"),
                *handed,
                "child",
            )
        )
        if level is not levels[0]:
            above = above.drop("child")
    return above


def build_manifest(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Prove every row of ``rows`` to be part of the dataset.

    ``rows`` has ``leaf``, the row's digest, and the columns ``group`` and
    ``order``; others are carried along and should be small.  Within a group,
    rows follow each other by ``order``, nulls first, then by ``leaf``, so the
    digests don't depend on how equal rows are stored.  Groups follow each other
    by the bytes of their name, the null group first.

    Adds ``subroot``, the group's digest, ``root``, that of the dataset, and
    ``siblings``, one entry (``left``, ``right``) per level from the row up.
    Columns of these names are replaced.  No rows give no rows.
    """
    own = [c for c in rows.columns if c not in ADDED]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = settle(rows.select(F.struct(*own).alias("row"), tree.alias("tree"), F.col(order).alias("order"), "leaf"), "leaves")
    child = F.struct(F.col("leaf").alias("node"), "row").alias("child")
    levels, subroots = _grown(_placed(leaves, "order", "leaf").select("tree", "at", "width", child))

    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    child = F.struct("node", "name").alias("child")
    upper, root = _grown(_placed(groups, "name").select("tree", "at", "width", child))

    nothing = F.array().cast("array<struct<left:string,right:string>>")
    tops = _proven(upper, root.select("tree", F.col("node").alias("root"), nothing.alias("siblings")))
    tops = tops.select(F.col("child.name").alias("tree"), F.col("child.node").alias("subroot"), "root", "siblings")
    return _proven(levels, tops).select("child.row.*", *ADDED)


def proof_digest(siblings: Column | str) -> Column:
    """SHA-256 of all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column | str, siblings: Column | str) -> Column:
    """The dataset's digest as it follows from a row's digest and its siblings; any change to the row changes it."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
