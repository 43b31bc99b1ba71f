"""Approximate nearest neighbours by permutations of pivots.

A vector is represented by its nearest pivots, in order.  Vectors close to each
other see the pivots in a similar order, which the footrule distance measures.
The index posts every vector under its pivots, block by block.  A search adds
up, pivot by pivot, how close each posted vector's places are to the query's,
and computes the exact similarity for the best-placed share only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventframe.llm.corpus import one_per_id, read_table, settle

PIVOTS = 256
PLACES = 32  # nearest pivots that represent a vector
RERANKED = 0.3  # share of each block whose similarity is computed exactly
BLOCK = 4096  # vectors, or queries, in a block


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, finite in every component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _pivot_places(pivots: np.ndarray):
    def places(batches):
        for batch in batches:
            vectors = _matrix(pa.chunked_array([batch.column("vector")]))
            nearest = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :PLACES].astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([row.tobytes() for row in nearest], type=pa.binary())],
                names=[*batch.schema.names, "places"],
            )

    return places


def build_index(vectors: DataFrame, pivots: int = PIVOTS) -> DataFrame:
    """Every usable row of ``vectors`` (``vec_id``, ``vector``) with its nearest pivots and its block.

    The pivots, 256 at most, are the vectors whose ids hash lowest.  Vectors of
    another length than the most common one are left out, as are those without
    an id.  Of rows that share an id, the one with the smallest vector counts.
    """
    good = vectors.select("vec_id", "vector").where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    good = one_per_id(good, "vec_id")
    width = good.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = width.width if width else 0
    good = good.where(F.size("vector") == width)
    chosen = np.array(
        [r.vector for r in good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()], dtype=np.float64
    ).reshape(-1, max(1, width))
    chosen = chosen / np.linalg.norm(chosen, axis=1, keepdims=True)
    placed = good.mapInArrow(
        _pivot_places(chosen), good.schema.simpleString()[len("struct<") : -1] + ",places:binary"
    )
    return settle(placed, "pivot_places")


def _search(nearest: int):
    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        none = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not len(queries) or not len(block):
            return none
        ids, vectors = block.column("vec_id").to_numpy(), _matrix(block.column("vector"))
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        places = np.frombuffer(b"".join(block.column("places").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        width = places.shape[1]
        # The inverted files: for each pivot, the vectors that have it among their places, and at which place.
        pivot = places.ravel()
        order = np.argsort(pivot, kind="stable")
        posted, place = order // width, (order % width).astype(np.int32)
        starts = np.searchsorted(pivot[order], np.arange(257))
        share = min(len(ids), int(np.ceil(RERANKED * len(ids))) + nearest + 1)  # the query itself may be among them
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for query_id, query, own in zip(
            queries.column("vec_id").to_pylist(),
            _matrix(queries.column("vector")),
            queries.column("places").to_pylist(),
            strict=True,
        ):
            # The footrule distance falls by 2 * (width - the later place) for every pivot that both have.
            shared = np.zeros(len(ids), dtype=np.int32)
            for at, p in enumerate(own):
                files = slice(starts[p], starts[p + 1])
                shared[posted[files]] += width - np.maximum(place[files], at)
            bar = np.partition(shared, len(ids) - share)[len(ids) - share]
            close = np.flatnonzero((shared >= bar) & (ids != query_id))  # all that tie with the last
            scores = (vectors[close] * query).sum(axis=1) / (lengths[close] * np.sqrt((query * query).sum()))
            best = np.lexsort((ids[close], -scores))[:nearest]
            found.append((np.full(len(best), query_id), ids[close][best], scores[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return search


def nearest_neighbours(index: DataFrame, queries: DataFrame, nearest: int = 5) -> DataFrame:
    """The ``nearest`` rows of ``index`` by cosine for each row of ``queries``, itself a part of the index.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``.  A query's own id is no neighbour.  With fewer other
    rows, all of them are returned.  Queries and index meet block by block.
    """
    lanes = 1 + index.count() // BLOCK
    query_lanes = 1 + queries.count() // BLOCK

    def dealt(rows: DataFrame, own: str, own_lanes: int, other: str, other_lanes: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_lanes))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_lanes - 1).cast("long")))
        )

    blocks = dealt(index, "block", lanes, "query_block", query_lanes).groupBy("block", "query_block")
    asked = dealt(queries, "query_block", query_lanes, "block", lanes).groupBy("block", "query_block")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.cogroup(blocks)
        .applyInArrow(_search(nearest), "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    index = build_index(rows)
    return nearest_neighbours(index, index.where("vec_id % 50 = 0"))
