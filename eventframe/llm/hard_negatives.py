"""Hard negatives for contrastive training, by an inverted multi-index.

For an anchor, rows of the same label that score highest are its positives.
Hard negatives are rows of other labels that score almost as high as a positive:
high enough to teach something, low enough not to be positives without a label.

Vectors are cut into two halves, each with a codebook of its own, and a pair of
codewords forms a cell.  No row of a cell can score higher than the sum of its
two half scores, each raised by the cell's radius.  A search visits the cells in
falling order of that bound and stops as soon as no cell left can change its
result, so the result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventframe.llm.corpus import one_per_id, settle

SCALE = 256  # a component x becomes floor(SCALE * x)
LARGEST = 1 << 25  # components beyond are cut to this, so that scores fit 64 bits
CODEWORDS = 16  # in each codebook
SAMPLE = 4096  # rows that the codebooks are fitted on
BLOCK = 8192  # rows, or anchors, searched in one task
VISIT = 512  # rows scored at once


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1 if len(column) else 0)


def _codewords(vectors: np.ndarray, count: int, steps: int = 8) -> np.ndarray:
    """Centres of ``vectors`` by k-means, starting from the first distinct ones."""
    if not vectors.size:
        return vectors[:1]
    centres = np.unique(vectors, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(count, len(centres))).astype(int)]
    for _ in range(steps):
        nearest = _nearest(vectors, centres)
        filled = np.unique(nearest)
        centres[filled] = [vectors[nearest == i].mean(axis=0) for i in filled]
    return centres


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - (centres * centres).sum(axis=1) / 2, axis=1)


class CellIndex:
    """The rows of a block, ordered by cell, with the radius of every codeword."""

    def __init__(self, rows: pa.Table, codebooks: tuple[np.ndarray, np.ndarray]):
        vectors = _matrix(rows.column("vector"))
        self.codebooks, self.middle = codebooks, codebooks[0].shape[1]
        halves = vectors[:, : self.middle], vectors[:, self.middle :]
        words = [_nearest(half, book) for half, book in zip(halves, codebooks, strict=True)]
        # The last term covers rounding.
        slack = 1e-9 * np.sqrt((vectors * vectors).sum(axis=1).max())
        self.radii = []
        for half, book, word in zip(halves, codebooks, words, strict=True):
            radius = np.zeros(len(book))
            np.maximum.at(radius, word, np.linalg.norm(half - book[word], axis=1))
            self.radii.append(radius + slack)
        cell = words[0] * len(codebooks[1]) + words[1]
        order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1)).tolist()
        self.ids, self.labels = (rows.column(c).to_numpy()[order] for c in ("vec_id", "label"))
        self.vectors = vectors[order]
        self.largest = np.abs(vectors).max(initial=0)

    def _falling_cells(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """Cells and their bounds, highest bound first."""
        bounds, orders = [], []
        for half, book, radius in zip((query[: self.middle], query[self.middle :]), self.codebooks, self.radii, strict=True):
            bound = book @ half + np.linalg.norm(half) * radius
            orders.append(np.argsort(-bound).tolist())
            bounds.append(bound[orders[-1]].tolist())
        (first, second), (rows, columns) = bounds, orders
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            yield -bound, rows[i] * len(columns) + columns[j]
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))

    def visit(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Row numbers and their scores, a few cells at a time, and a bound on all scores still to come."""
        exact = self.largest * np.abs(query).max(initial=0) * len(query) < 1 << 53
        query_as = query if exact else query.astype(np.int64)

        def scored(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            rows = np.concatenate(found) if found else np.zeros(0, dtype=np.int64)
            vectors = self.vectors[rows]
            return rows, ((vectors if exact else vectors.astype(np.int64)) @ query_as).astype(np.int64)

        found, count = [], 0
        for bound, cell in self._falling_cells(query):
            start, end = self.starts[cell], self.starts[cell + 1]
            if start == end:
                continue
            if count >= VISIT:
                yield *scored(found), bound
                found, count = [], 0
            found.append(np.arange(start, end))
            count += end - start
        yield *scored(found), -np.inf


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores and their ids, ties by smaller id."""
    if len(scores) > 4 * count:  # the rest can't be among them
        bar = np.partition(scores, len(scores) - count)[len(scores) - count]
        scores, ids = scores[scores >= bar], ids[scores >= bar]
    order = np.lexsort((ids, -scores))[:count]
    return scores[order], ids[order]


def _positives(index: CellIndex, anchor: dict, query: np.ndarray, count: int) -> Iterator[tuple]:
    """The anchor's best rows of its own label in a block."""
    scores, ids = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for rows, found, rest in index.visit(query):
        fits = (index.labels[rows] == anchor["label"]) & (index.ids[rows] != anchor["vec_id"])
        scores, ids = _best(np.append(scores, found[fits]), np.append(ids, index.ids[rows[fits]]), count)
        if len(scores) == count and scores[-1] > rest:
            break
    yield from ((anchor["vec_id"], i, s) for i, s in zip(ids.tolist(), scores.tolist(), strict=True))


def _negatives(index: CellIndex, anchor: dict, query: np.ndarray, count: int, least: int, most: int) -> Iterator[tuple]:
    """For each of the anchor's positives, the best rows of other labels in a block whose score lies in its window."""
    none = np.zeros(0, dtype=np.int64)
    # Scores from -(-least * p // 100) to most * p // 100 are those with least * p <= 100 * score <= most * p.
    open_windows = [(p["vec_id"], p["score"], -(-least * p["score"] // 100), most * p["score"] // 100, none, none) for p in anchor["positives"]]
    done = []
    for rows, found, rest in index.visit(query):
        other = index.labels[rows] != anchor["label"]
        found, found_ids = found[other], index.ids[rows[other]]
        still_open = []
        for positive, score, low, high, scores, ids in open_windows:
            fits = (found >= low) & (found <= high)
            scores, ids = _best(np.append(scores, found[fits]), np.append(ids, found_ids[fits]), count)
            certain = low > high or rest < low or (len(scores) == count and scores[-1] > rest)
            (done if certain else still_open).append((positive, score, low, high, scores, ids))
        open_windows = still_open
        if not open_windows:
            break
    for positive, score, _, _, scores, ids in done:
        yield from ((anchor["vec_id"], positive, score, i, s) for i, s in zip(ids.tolist(), scores.tolist(), strict=True))


def _in_blocks(anchors: DataFrame, rows: DataFrame, codebooks: tuple, find: Callable, names: list[str], block: int) -> DataFrame:
    """What ``find`` yields for every anchor in every block of rows, as integer columns ``names``."""

    def search(asked: pa.Table, kept: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(asked) and len(kept):
            index = CellIndex(kept, codebooks)
            for anchor, query in zip(asked.drop_columns(["vector"]).to_pylist(), _matrix(asked.column("vector")), strict=True):
                found.extend(find(index, anchor, query))
        columns = zip(*found, strict=True) if found else [[] for _ in names]
        return pa.table({name: pa.array(values, type=pa.int64()) for name, values in zip(names, columns, strict=True)})

    row_lanes, anchor_lanes = 1 + rows.count() // block, 1 + anchors.count() // block

    def dealt(frame: DataFrame, own: str, own_lanes: int, other: str, other_lanes: int):
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_lanes - 1).cast("long")))
        frame = frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_lanes))).withColumn(other, every)
        return frame.groupBy("row_lane", "anchor_lane")

    return (
        dealt(anchors, "anchor_lane", anchor_lanes, "row_lane", row_lanes)
        .cogroup(dealt(rows, "row_lane", row_lanes, "anchor_lane", anchor_lanes))
        .applyInArrow(search, ", ".join(f"{name} long" for name in names))
    )


def _ranked(found: DataFrame, group: list[str], score: str, vec_id: str, count: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _scaled(rows: DataFrame) -> DataFrame:
    """The usable rows, one per id, with integer vectors."""
    number = F.col("vector")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select("vec_id", "vector", F.col("label").cast("long").alias("label"))
    good = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    width = good.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    good = good.where(F.size("vector") == (width.width if width else 0))

    def whole(x: Column) -> Column:
        return F.floor(F.least(F.greatest(x.cast("double") * SCALE, F.lit(-LARGEST)), F.lit(LARGEST))).cast("int")

    return settle(one_per_id(good.withColumn("vector", F.transform(number, whole)), "vec_id"), "scaled_vectors")


def mine_negatives(
    rows: DataFrame,
    anchors: Column | str,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    block: int = BLOCK,
) -> DataFrame:
    """Hard negatives of those ``rows`` (``vec_id``, ``vector``, ``label``, an integer) that meet the condition ``anchors``.

    A score is the inner product of two vectors, scaled to integers.  Higher
    scores come first, ties by smaller ``vec_id``.  For each of an anchor's first
    ``positives`` other rows of the same label, returns the first ``negatives``
    rows of other labels that score from ``least`` to ``most`` percent of the
    positive: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  With fewer rows, all are returned.

    Rows with a null id, label or vector, or with a component that is null or not
    finite, take no part, nor do vectors of another length than the most common
    one.  Of rows that share an id, the one with the smallest vector counts.
    """
    index = _scaled(rows)
    sample = index.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    sample = _matrix(sample.column("vector"))
    middle = -(-sample.shape[1] // 2)
    codebooks = _codewords(sample[:, :middle], CODEWORDS), _codewords(sample[:, middle:], CODEWORDS)

    asked = index.where(anchors)
    names = ["anchor_id", "vec_id", "score"]
    near = _in_blocks(asked, index, codebooks, partial(_positives, count=positives), names, block)
    near = _ranked(near, ["anchor_id"], "score", "vec_id", positives)
    targets = near.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    asked = settle(asked.join(targets.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "anchors")

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    find = partial(_negatives, count=negatives, least=least, most=most)
    found = _in_blocks(asked, index, codebooks, find, names, block)
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
