"""Groups of near-duplicate documents by MinHash with Bayesian verification.

1. Every text's set of word shingles gives a MinHash signature; runs of its
   values, the bands, are bucket keys.  Documents with equal sets are one node
   from here on.
2. Each bucket points its members to its smallest one.  The connected groups
   of these pointers hold every pair of documents that share a bucket, without
   a list of pairs.
3. Small groups are dealt out in cells of bounded size.  In a cell, signatures
   are compared a batch at a time.  A pair is dropped as soon as the posterior
   probability that it is similar enough falls below the accepted miss
   probability.  The survivors are verified on their full shingle sets.
4. In a large group, each text is first verified against the one it shares most
   buckets with, which joins most true copies.  Buckets that still hold texts not
   joined yet are compared by stored signatures.  Only texts with a surviving
   pair are fetched, and meet in cells as above.
5. Verified links make the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframe.llm.components import connected_components
from eventframe.llm.corpus import likely_in, read_table, settle
from eventframe.llm.words import shingle_set, text_slices, word_hashes

BAND_ROWS = 6  # signature values per band
MISS = 1e-6  # accepted probability of missing a pair at the threshold
STEP = 32  # signature values compared before each decision
CELL = 256  # texts per block of a cell
CELL_SHINGLES = 1 << 21  # shingles per block of a cell, for long texts
SCREENED = 4 * STEP  # signature values stored, a byte each, to compare the members of large groups
SCREENED_CELLS = 4  # blocks of texts whose signatures make one block


def band_count(similarity: float, rows: int = BAND_ROWS, miss: float = MISS) -> int:
    """Bands needed so that a pair at ``similarity`` shares none with probability ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log1p(-(similarity**rows))) if similarity < 1 else 1


class MinHash:
    """Signatures of ``size`` values: minima of random linear maps of the shingle hashes."""

    def __init__(self, size: int):
        random = np.random.default_rng(7)
        self.factor = (random.integers(0, 1 << 31, size, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
        self.shift = random.integers(0, 1 << 32, size, dtype=np.uint32)[:, None]

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factor), 0xFFFFFFFF, dtype=np.uint32)
        for at in range(0, len(values), 512):
            np.minimum(least, (self.factor * values[at : at + 512] + self.shift).min(axis=1), out=least)
        return least


def fewest_matches(similarity: float, size: int, miss: float = MISS) -> list[tuple[int, int]]:
    """For each number of compared values, the matches below which a pair is dropped.

    With a uniform prior, the posterior probability of at least ``similarity``
    after m matches in n values is that of at most m successes in n + 1 trials.
    """
    out = []
    for n in range(STEP, size + 1, STEP):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append((n, m))
    return out


def _sketches(size: int, similarity: float):
    bands = band_count(similarity)
    minhash = MinHash(max(SCREENED, bands * BAND_ROWS))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.random.default_rng(11).integers(1, 1 << 62, (1, BAND_ROWS), dtype=np.uint64) * np.uint64(2)
        weights += np.uint64(1)
        salt = np.arange(bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                words, at = word_hashes(data, offsets, lower=True)
                counts = np.zeros(last - first, dtype=np.int64)
                digests = np.zeros((2, last - first), dtype=np.uint64)
                keys = np.zeros((last - first, bands), dtype=np.uint64)
                stored = [b""] * (last - first)
                for i in range(last - first):
                    shingles = shingle_set(words[at[i] : at[i + 1]], size)
                    if len(shingles):
                        counts[i] = len(shingles)
                        digests[:, i] = shingles.sum(), (shingles * (shingles >> np.uint64(17))).sum()
                        signature = minhash(shingles)
                        stored[i] = ((signature[:SCREENED] * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()
                        runs = signature[: bands * BAND_ROWS].reshape(bands, BAND_ROWS).astype(np.uint64)
                        keys[i] = (runs * weights).sum(axis=1) * np.uint64(0xD6E8FEB86659FD93) + salt
                ends = np.arange(last - first + 1, dtype=np.int32) * bands
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        pa.array(counts),
                        *(pa.array(x.view(np.int64)) for x in digests),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64))),
                        pa.array(stored, type=pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"],
                )

    return sketch


def _pairs_left(signatures: np.ndarray, rules: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i < j) whose signatures leave the required similarity possible."""
    pairs = [np.zeros((2, 0), dtype=np.int64)]
    columns = np.ascontiguousarray(signatures.T)
    for at in range(0, len(signatures), CELL):
        n, fewest = rules[0]
        matches = np.zeros((min(CELL, len(signatures) - at), len(signatures) - at), dtype=np.uint8)
        for column in columns[:n, at:]:
            matches += column[:CELL, None] == column[None, :]
        left, right = np.nonzero(np.triu(matches >= fewest, 1))
        found = matches[left, right].astype(np.int64)
        left, right = left + at, right + at
        for (done, _), (n, fewest) in zip(rules, rules[1:], strict=False):
            found = found + (signatures[left, done:n] == signatures[right, done:n]).sum(axis=1)
            kept = found >= fewest
            left, right, found = left[kept], right[kept], found[kept]
        pairs.append(np.stack([left, right]))
    left, right = np.concatenate(pairs, axis=1)
    return left, right


def _roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each of ``count`` nodes."""
    root = np.arange(count)
    while len(left):
        before = root.copy()
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            break
    return root


def _verified(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which of the pairs have 100 * intersection >= percent * union on the full sets."""
    sizes = np.array([len(s) for s in sets])
    common = np.zeros(len(left), dtype=np.int64)
    root = _roots(len(sets), left, right)
    place = np.zeros(len(sets), dtype=np.int64)
    of_pair = root[left]
    for r in np.unique(of_pair):
        members = np.flatnonzero(root == r)
        place[members] = np.arange(len(members))
        pairs = of_pair == r
        shingles = np.concatenate([sets[i] for i in members])
        owner = np.repeat(np.arange(len(members)), sizes[members])
        _, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
        shared = times > 1
        column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
        overlap = np.zeros((len(members), len(members)), dtype=np.float64)
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        for at in range(0, int(shared.sum()), 4096):
            a, b = np.searchsorted(column, (at, at + 4096))
            has = np.zeros((len(members), 4096), dtype=np.float32)
            has[owner[a:b], column[a:b] - at] = 1
            overlap += has @ has.T
        common[pairs] = overlap[place[left[pairs]], place[right[pairs]]].astype(np.int64)
    return (common > 0) & (100 * common >= percent * (sizes[left] + sizes[right] - common))


def _shingle_sets(texts: pa.ChunkedArray, size: int) -> list[np.ndarray]:
    sets: list[np.ndarray] = []
    for _, _, data, offsets in text_slices(texts):
        words, at = word_hashes(data, offsets, lower=True)
        sets += [shingle_set(words[a:b], size) for a, b in zip(at, at[1:], strict=False)]
    return sets


def _cell_links(size: int, percent: int):
    bands = band_count(percent / 100)
    minhash = MinHash(STEP * max(4, bands * BAND_ROWS // STEP))
    rules = fewest_matches(percent / 100, len(minhash.factor))

    def links(cell: pa.Table) -> pa.Table:
        sets = _shingle_sets(cell.column("text"), size)
        ids = cell.column("doc_id").to_numpy()
        left, right = _pairs_left(np.array([minhash(s) for s in sets]), rules)
        same = _verified(sets, left, right, percent)
        root = _roots(len(ids), left[same], right[same])  # a tree of links connects as much as all of them
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return links


def _head_links(size: int, percent: int):
    """Links between texts and their heads; a row without ``head`` is a head's own text."""

    def links(cell: pa.Table) -> pa.Table:
        sets = _shingle_sets(cell.column("text"), size)
        ids = cell.column("doc_id").to_numpy()
        is_head = cell.column("head").is_null().to_numpy()
        heads, members = np.flatnonzero(is_head), np.flatnonzero(~is_head)
        heads = heads[np.argsort(ids[heads], kind="stable")]
        wanted = cell.column("head").drop_null().to_numpy()
        partners = heads[np.searchsorted(ids[heads], wanted)]
        same = _verified(sets, members, partners, percent)
        return pa.table({"a": ids[members[same]], "b": ids[partners[same]]})

    return links


def _screen(similarity: float):
    """Members of a cell with a surviving partner they aren't joined to, and the blocks of texts where the two meet."""
    rules = fewest_matches(similarity, SCREENED)

    def screen(cell: pa.Table) -> pa.Table:
        nodes, joined, large, block = (cell.column(c).to_numpy() for c in ("node", "joined", "large", "block"))
        signatures = np.frombuffer(b"".join(cell.column("signature").to_pylist()), dtype=np.uint8).reshape(-1, SCREENED)
        left, right = _pairs_left(signatures, rules)
        apart = (joined[left] != joined[right]) & (large[left] == large[right])
        left, right = left[apart], right[apart]
        i, j = np.minimum(block[left], block[right]), np.maximum(block[left], block[right])
        member, i, j = np.unique(np.stack([np.append(left, right), np.append(i, i), np.append(j, j)]), axis=1)
        return pa.table({"node": nodes[member], "large": large[member], "i": i.astype(np.int32), "j": j.astype(np.int32)})

    return screen


def _blocks(count: str, shingles: str, cell: int) -> Column:
    """Blocks needed for ``count`` texts with ``shingles`` shingles in all."""
    return F.greatest(F.ceil(F.col(count) / cell), F.ceil(F.col(shingles) / CELL_SHINGLES)).cast("int")


def _large_group_cells(
    texts: DataFrame, nodes: DataFrame, pointers: DataFrame, large: DataFrame, shingle_words: int, percent: int, cell: int
) -> tuple[DataFrame, DataFrame]:
    """Links to heads within large groups, and the cells in which the texts still apart have to meet.

    ``large`` has ``node``, its group ``large`` and its ``block`` of texts there.
    """
    votes = pointers.join(large, F.col("a") == F.col("node"), "left_semi").groupBy("a", "b").count()
    heads = votes.groupBy("a").agg(F.max_by("b", F.struct("count", -F.col("b"))).alias("head"))
    lengths = nodes.groupBy("node").agg(F.max("n_shingles").alias("n_shingles"))
    followers = heads.join(lengths, F.col("a") == F.col("node")).select("node", "head", "n_shingles")
    followers = settle(followers, "followers")
    counts = followers.groupBy("head").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    counts = counts.select("head", _blocks("n", "shingles", cell).alias("parts"))
    total = followers.agg(F.count("*").alias("n"), F.coalesce(F.sum("n_shingles"), F.lit(0)).alias("shingles"))
    shared = 1 + (total.select(_blocks("n", "shingles", cell).alias("n")).first().n or 0)
    # A head with many followers has cells of its own; the others share some.
    own = F.when(F.col("parts") > 1, F.col("head"))
    place = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("node"), "parts")).otherwise(F.pmod(F.xxhash64("head"), F.lit(shared)))
    places = F.when(F.col("parts") > 1, F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("head"), F.lit(shared)))
    )
    seats = followers.join(counts, "head").select("node", "head", own.alias("own"), place.alias("place"))
    seats = seats.union(counts.select(F.col("head").alias("node"), F.lit(None).cast("long"), own, F.explode(places)))
    seats = settle(seats, "seats")
    links = settle(
        likely_in(texts, "doc_id", seats, "node")
        .join(seats, F.col("doc_id") == F.col("node"))
        .select("doc_id", "text", "head", "own", "place")
        .groupBy("own", "place")
        .applyInArrow(_head_links(shingle_words, percent), "a long, b long"),
        "head_links",
    )
    joined = connected_components(links).withColumnRenamed("component", "joined")
    members = settle(
        large.join(joined, "node", "left").select("node", "large", "block", F.coalesce("joined", "node").alias("joined")),
        "members",
    )
    posted = nodes.join(members, "node").select(members["*"], "signature", F.explode("bands").alias("bucket"))
    open_buckets = (
        posted.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("joined").alias("low"), F.max("joined").alias("high"))
        .where("low <> high")
        .select("bucket", F.ceil(F.col("n") / (SCREENED_CELLS * cell)).cast("int").alias("parts"), "n")
    )
    open_buckets = settle(open_buckets, "open_buckets")
    shared = 1 + (open_buckets.where("parts = 1").agg(F.sum("n")).first()[0] or 0) // (SCREENED_CELLS * cell)
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    meetings = F.when(
        F.col("parts") > 1,
        F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda other: F.struct(F.least(part, other).alias("i"), F.greatest(part, other).alias("j")),
        ),
    ).otherwise(
        F.array(F.struct(F.pmod(F.xxhash64("bucket"), F.lit(shared)).cast("int").alias("i"), F.lit(-1).alias("j")))
    )
    cells = (
        posted.join(open_buckets, "bucket")
        .withColumn("own", F.when(F.col("parts") > 1, F.col("bucket")))
        .select("node", "large", "block", "joined", "signature", "own", F.inline(meetings).alias("own_i", "own_j"))
        # Small rows, much work: a stated number of partitions keeps Spark from merging them into few tasks.
        .repartition(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "own", "own_i", "own_j")
        .groupBy("own", "own_i", "own_j")
        .applyInArrow(_screen(percent / 100), "node long, large long, i int, j int")
        .distinct()
    )
    return links, cells


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, cell: int = CELL) -> DataFrame:
    """The component of near-duplicates each row of ``docs`` (``doc_id``, ``text``) belongs to.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Two documents are linked if their sets of ``shingle_words``-word shingles
    have 100 * intersection >= ``percent`` * union.  Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links) and ``kept`` (whether that is the row itself).

    A null, empty or blank text has no shingles and no links.  Rows that repeat
    a ``doc_id`` are one document, linked by any of its texts.  Rows with a null
    ``doc_id`` take no part: null component, kept.

    ``cell`` is the number of texts that meet in one task as a block.  It changes
    memory and speed, not the result.
    """
    sketches = settle(
        docs.select("doc_id", "text").mapInArrow(
            _sketches(shingle_words, percent / 100),
            "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary",
        ),
        "sketches",
    )
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    nodes = settle(
        named.join(sets, ["set_a", "set_b"]).where("doc_id = node").select("node", "n_shingles", "bands", "signature"), "nodes"
    )
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head <> last")
    pointers = buckets.join(heads, "bucket").where("node <> head").select(F.col("node").alias("a"), F.col("head").alias("b"))
    pointers = settle(pointers, "pointers")
    groups = connected_components(pointers)
    groups = groups.join(nodes.groupBy("node").agg(F.max("n_shingles").alias("n_shingles")), "node")
    groups = settle(groups, "groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    sizes = settle(sizes.withColumn("blocks", _blocks("n", "shingles", cell)), "group_sizes")
    small = sizes.where("blocks = 1").agg(F.sum("n").alias("n"), F.sum("shingles").alias("shingles"))
    shared = 1 + (small.select(_blocks("n", "shingles", cell).alias("n")).first().n or 0)
    placed = groups.join(sizes.select("component", "blocks"), "component")
    large = placed.where("blocks > 1").select(
        "node", F.col("component").alias("large"), F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")
    )
    texts = docs.select("doc_id", "text")
    head_links, large_cells = _large_group_cells(texts, nodes, pointers, large, shingle_words, percent, cell)
    cells = settle(
        placed.where("blocks = 1")
        .select(
            "node",
            F.lit(None).cast("long").alias("large"),
            F.pmod(F.xxhash64("component"), F.lit(shared)).cast("int").alias("i"),
            F.lit(-1).alias("j"),
        )
        .union(large_cells),
        "cells",
    )
    links = (
        likely_in(texts, "doc_id", cells, "node")
        .join(cells, F.col("doc_id") == F.col("node"))
        .select("doc_id", "text", "large", "i", "j")
        .groupBy("large", "i", "j")
        .applyInArrow(_cell_links(shingle_words, percent), "a long, b long")
        .union(head_links)
    )
    components = connected_components(links)
    # Equal sets share the node's component; ids with several texts tie their nodes together.
    repeated = named.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id")
    ties = named.join(repeated, "doc_id").join(sets, ["set_a", "set_b"]).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    if not ties.isEmpty():
        components = connected_components(components.toDF("a", "b").union(ties))
    return (
        sketches.join(sets, ["set_a", "set_b"], "left")
        .withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node")))
        .join(components, "node", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates of all documents: three-word shingles, similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
