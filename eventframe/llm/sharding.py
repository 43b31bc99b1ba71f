"""Shards of near-equal size that never separate equal texts.

Documents with one text form an atomic group.  The groups stand in a fixed
order, and the order is cut into contiguous shards so that the largest shard
is as small as possible: a binary search over the shard capacity, where a
greedy fill tells whether a capacity suffices.

The driver never sees the groups.  It searches over sums per block of the
order, a few thousand numbers at any corpus size, and asks for a finer sum
only where a cut may fall, until the cuts stand between single groups.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventframe.llm.corpus import read_table, settle

ORDER_BITS = 60  # places in the order of groups
FIRST_BITS = 12  # leading bits of a place that name its block in the first sum
MORE_BITS = 8  # bits by which a block that may hold a cut is split
HEAVY_SHARE = 64  # a group above 1/64 of an even shard is placed singly: at most 64 per shard
ROWS_PER_RUN = 4096  # rows numbered together


@dataclass(frozen=True)
class Block:
    """The groups whose place, without its last ``bits`` bits, is ``prefix``."""

    prefix: int
    bits: int
    size: int
    largest: int
    groups: int

    @property
    def start(self) -> int:
        return self.prefix << self.bits


def greedy_cuts(blocks: list[Block], capacity: int, most: int, generous: bool) -> list[tuple[int, int]] | None:
    """Fill shards in order up to ``capacity``; None if more than ``most`` are needed.

    Each cut is (index of the block it falls in, size of that block before
    the cut).  A cut inside a block of several groups is not known exactly:
    ``generous`` takes the shard as filled to the brim, else as short by
    nearly the block's largest group.
    """
    cuts: list[tuple[int, int]] = []
    load = 0
    for i, block in enumerate(blocks):
        taken = 0
        while load + block.size - taken > capacity:
            room = capacity - load
            if block.groups > 1:
                step = room if generous else max(0, room - block.largest + 1)
            else:
                step = 0
            if not step and not load:  # not even one group fits
                return None
            taken += step
            cuts.append((i, taken))
            if len(cuts) >= most:
                return None
            load = 0
        load += block.size - taken
    return cuts


def smallest_capacity(blocks: list[Block], shards: int, generous: bool) -> int:
    """Binary search for the least capacity with which the greedy fill needs at most ``shards``."""
    total = sum(b.size for b in blocks)
    low, high = max(1, -(-total // shards)), max(1, 2 * total)
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(blocks, middle, shards, generous) is None:
            low = middle + 1
        else:
            high = middle
    return low


def _sums(groups: DataFrame, bits: int) -> list[Block]:
    rows = (
        groups.groupBy(F.shiftright("place", bits).alias("prefix"))
        .agg(F.sum("size").alias("size"), F.max("size").alias("largest"), F.count("*").alias("groups"))
        .collect()
    )
    return sorted((Block(r.prefix, bits, r.size, r.largest, r.groups) for r in rows), key=lambda b: b.start)


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Places at which shards 1, 2, ... start, for groups of ``place`` and ``size``.

    The driver holds sums of blocks only.  Blocks in which a cut may fall are
    summed again at finer places until the capacity is exact.
    """
    bits = ORDER_BITS - FIRST_BITS
    blocks = _sums(groups, bits)
    while blocks:
        low = smallest_capacity(blocks, shards, generous=True)
        high = smallest_capacity(blocks, shards, generous=False)
        ends = greedy_cuts(blocks, high, shards, generous=True) or []
        begins = greedy_cuts(blocks, low, 10 * shards + len(blocks), generous=False) or []
        begins += [(len(blocks) - 1, 0)] * (len(ends) - len(begins))
        open_ = {
            i
            for (a, _), (b, _) in zip(begins, ends, strict=False)
            for i in range(min(a, b), max(a, b) + 1)
            if blocks[i].groups > 1 and blocks[i].bits
        }
        if not open_:
            cuts = greedy_cuts(blocks, high, shards, generous=False) or []
            return [blocks[i].start for i, _ in cuts]
        finest = min(blocks[i].bits for i in open_)
        coarse = [blocks[i] for i in sorted(open_)]
        wanted = F.lit(False)
        for width in {b.bits for b in coarse}:
            wanted = wanted | F.shiftright("place", width).isin([b.prefix for b in coarse if b.bits == width])
        finer = _sums(groups.where(wanted), max(0, finest - MORE_BITS))
        blocks = sorted([b for i, b in enumerate(blocks) if i not in open_] + finer, key=lambda b: b.start)
    return []


def _place_heavy(heavy: list[tuple[int, int]], total: int, shards: int) -> tuple[dict[int, int], dict[int, int]]:
    """Own shards for groups larger than an even share, places in the order for the other heavy ones.

    Heavy groups are dealt out evenly, largest first, and each lot gets the
    place at which its shard will start, so a cut need not dodge it.
    """
    heavy = sorted(heavy, key=lambda g: (-g[1], g[0]))
    alone: dict[int, int] = {}
    rest, free = total, shards
    while heavy and free > 1 and heavy[0][1] * free >= rest:
        group, size = heavy.pop(0)
        free -= 1
        alone[group] = free
        rest -= size
    lots = [(0, i) for i in range(free)]
    members: list[list[int]] = [[] for _ in range(free)]
    for group, size in heavy:
        load, i = heapq.heappop(lots)
        members[i].append(group)
        heapq.heappush(lots, (load + size, i))
    loads = [load for load, _ in sorted(lots, key=lambda x: x[1])]
    light = max(1, rest - sum(loads))
    places: dict[int, int] = {}
    before = 0.0
    for load, lot in zip(loads, members, strict=True):
        at = int(min(before / light, 1.0) * ((1 << ORDER_BITS) - (1 << 20)))
        places |= {group: at + k for k, group in enumerate(lot)}
        before += max(0.0, rest / free - load)
    return alone, places


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every row of ``docs`` (``doc_id``, ``text``) into one of ``shards`` shards of near-equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard,
    gapless from 0.  Rows with equal texts share a shard; a null text counts as
    an empty one.  A null or repeated ``doc_id`` is carried along: every row
    gets a slot of its own.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = settle(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - ORDER_BITS).alias("text_group"),
        ),
        "shard_rows",
    )
    totals = rows.agg(F.sum("size").alias("size"), F.count("*").alias("n")).first()
    groups = rows.groupBy("text_group").agg(F.sum("size").alias("size"))
    bar = (totals.size or 0) // (shards * HEAVY_SHARE)
    heavy = [(r.text_group, r.size) for r in groups.where(F.col("size") > bar).collect()] if totals.n else []
    alone, places = _place_heavy(heavy, totals.size or 0, shards)

    def looked_up(table: dict[int, int]):
        if not table:
            return F.lit(None).cast("long")
        pairs = [F.struct(F.lit(k).cast("long").alias("k"), F.lit(v).cast("long").alias("v")) for k, v in table.items()]
        return F.map_from_entries(F.array(*pairs))[F.col("text_group")]

    placed = groups.withColumn("own", looked_up(alone)).withColumn("place", F.coalesce(looked_up(places), "text_group"))
    cuts = minimax_cuts(
        placed.where("own is null").groupBy("place").agg(F.sum("size").alias("size")), shards - len(alone)
    )
    place = F.coalesce(looked_up(places), F.col("text_group"))
    shard = sum(((place >= F.lit(cut)).cast("int") for cut in cuts), F.lit(0))
    runs = 1 + totals.n // (shards * ROWS_PER_RUN)
    sharded = rows.withColumns(
        {
            "shard": F.coalesce(looked_up(alone).cast("int"), shard),
            "run": F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit(7)), F.lit(runs)),
        }
    )
    starts = (
        sharded.groupBy("shard", "run")
        .agg(F.count("*").alias("n"))
        .withColumn(
            "before",
            F.sum("n").over(Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select("shard", "run", F.coalesce("before", F.lit(0)).alias("before"))
    )
    in_run = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32", "size"))
    return (
        sharded.withColumn("in_run", in_run)
        .join(starts, ["shard", "run"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("in_run") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of all documents, near equal in bytes."""
    return shard_documents(read_table(spark, data_dir, "documents"), 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
