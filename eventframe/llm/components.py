"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventframe.llm.corpus import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach.

    ``links`` has ``a`` and ``b``, in any order, repeated or not.  Returns
    ``node`` and ``component`` for each node that has a link to another one.

    Each step points a node's larger neighbours, then its smaller ones, to the
    smallest neighbour.  The graph turns into one star per component within
    a number of steps that grows with the logarithm of its size.  No step
    gathers a node's neighbours: it needs only their minimum.
    """
    edges = settle(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = settle(small.union(least).distinct(), "links")
