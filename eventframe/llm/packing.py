"""Packing of tokenized documents into sequences of fixed length, with a proof of how close it comes.

Each partition packs its pieces best-fit decreasing and computes a lower bound
on the sequences that any packing needs, from dual-feasible functions.  A
partition that meets its bound is settled, but for its emptiest sequence.  The
others keep their fullest sequences and give up the rest.  The pieces given up
meet in fewer partitions and are packed again.  What ends up in one partition is
packed in other orders too, until it meets its bound or the tries are used up.

Only lengths are packed.  The pieces themselves join their places at the end.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframe.llm.corpus import read_table, settle
from eventframe.llm.words import SEGMENT, text_slices

LENGTH = 2048
SEPARATOR = 0  # the id after each document
LANE = 20_000  # pieces packed together
ROUNDS = 5
TRIES = 500
PLACED = 400_000  # pieces placed in all tries together

# How the byte-level vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoder(path: str):
    """A tokenizer for a byte-level BPE vocabulary in the JSON format of the tokenizers library.

    Its ids are in the order of its merges, so they serve as merge ranks.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    other = [b for b in range(256) if b not in printed]
    byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("stored", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _library(path: str):
    """The tokenizers library on the same vocabulary: slower, but without a limit on runs of white space."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> list[int]:
    """The token ids of a text by the vocabulary file ``path``."""
    try:
        return _encoder(path).encode(text, allowed_special="all")
    except ValueError:  # a million white-space characters in a row are too many for its pattern
        return _library(path).encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, vocabulary: str | None = None, length: int = LENGTH) -> DataFrame:
    """The token ids of every row of ``docs`` (``doc_id``, ``text``) and a separator, cut into pieces.

    A document longer than ``length`` tokens is cut so that all pieces but the
    first have exactly ``length``.  Returns ``doc_id``, ``piece``, ``start``,
    ``length`` and ``ids`` (unsigned 32-bit little-endian integers).  A null
    text is an empty one: its piece is the separator alone.  ``vocabulary`` is
    the vocabulary file, by default ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names on the executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        for batch in batches:
            column = batch.column("text")
            for first, last, _, _ in text_slices(column, SEGMENT):
                rows: list[tuple[int, int, int, int]] = []
                ids: list[bytes] = []
                for row, text in enumerate(column.slice(first, last - first).to_pylist(), first):
                    tokens = np.array([*token_ids(text or "", path), SEPARATOR], dtype="<u4")
                    at, piece = 0, 0
                    size = (len(tokens) - 1) % length + 1
                    while at < len(tokens):
                        rows.append((row, piece, at, size))
                        ids.append(tokens[at : at + size].tobytes())
                        at, piece, size = at + size, piece + 1, length
                row, piece, start, size = (np.array(x) for x in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(row)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(size),
                        pa.array(ids, type=pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary"
    )


def least_sequences(lengths: np.ndarray, capacity: int = LENGTH) -> int:
    """A lower bound on the sequences needed for ``lengths``, by two families of dual-feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    many, total = np.cumsum(count), np.cumsum(count * size)
    cut = np.arange(0, capacity // 2 + 1)
    # Above capacity - cut a piece counts as a whole sequence, below cut as nothing.
    large = many[-1] - many[capacity - cut]
    middle = total[capacity - cut] - np.where(cut > 0, total[np.maximum(cut, 1) - 1], 0)
    best = int((large + -(-middle // capacity)).max())
    for k in range(1, 33):  # lengths rounded down to k-ths, but for exact multiples of 1 / (k + 1)
        parts, rest = np.divmod((k + 1) * size, capacity)
        value = np.where(rest == 0, size * k, parts * capacity)
        best = max(best, int(-(-(count * value).sum() // (k * capacity))))
    return best


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int = LENGTH, order: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the room left in each sequence.

    The longest pieces go first, unless ``order`` says otherwise, each to the
    fullest sequence with room for it.
    """
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a sequence with room r exists
    left: list[int] = []
    for i in (np.argsort(-lengths, kind="stable") if order is None else order).tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(left)
            left.append(capacity)
        sequence[i], offset[i] = chosen, capacity - room
        left[chosen] = room - size
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return sequence, offset, np.array(left, dtype=np.int64)


def repacked(lengths: np.ndarray, capacity: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`best_fit_decreasing`, trying nearly decreasing orders too while the lower bound isn't met."""
    best = best_fit_decreasing(lengths, capacity)
    random = np.random.default_rng(len(lengths))
    bound = least_sequences(lengths, capacity) if len(lengths) else 0
    tries = min(TRIES, PLACED // max(1, len(lengths)))
    for i in range(tries):
        if len(best[2]) == bound:
            break
        noise = random.uniform(1 - (i + 1) / (2 * tries), 1, len(lengths))
        best = min(best, best_fit_decreasing(lengths, capacity, np.argsort(-lengths * noise, kind="stable")), key=lambda p: len(p[2]))
    return best


def _lane_packer(capacity: int, turn: int, last: bool):
    """Packs the pieces of one lane and marks those whose sequence is final."""

    def pack(rows: pa.Table) -> pa.Table:
        lengths = rows.column("length").to_numpy()
        sequence, offset, left = (repacked if last else best_fit_decreasing)(lengths, capacity)
        if last:
            settled = np.ones(len(left), dtype=bool)
        elif len(left) == least_sequences(lengths, capacity):
            settled = np.arange(len(left)) != left.argmax()
        else:
            settled = left <= capacity // 256
        number = (turn << 56) + (rows.column("lane")[0].as_py() << 24) + sequence
        for name, values in (("sequence_id", number), ("offset", offset), ("settled", settled[sequence])):
            rows = rows.append_column(name, pa.array(values))
        return rows.drop_columns(["lane"])

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = LENGTH, lane: int = LANE) -> DataFrame:
    """Give every row of ``pieces`` (``length`` from 1 to ``capacity``) a place in a sequence.

    Returns the rows with ``sequence_id`` and ``offset``; the pieces of a
    sequence follow one another from offset 0 without gaps.  Equal rows get a
    place each.  About ``lane`` pieces are packed together.  Columns named
    ``row``, ``sequence_id`` or ``offset`` are replaced.
    """
    own = [c for c in pieces.columns if c not in ("row", "sequence_id", "offset")]
    stored = settle(pieces.select(*own).withColumn("row", F.monotonically_increasing_id()), "pieces")
    waiting = stored.select("row", F.col("length").cast("long").alias("length"))
    done: list[DataFrame] = []
    for turn in range(ROUNDS):
        lanes = 1 + waiting.count() // lane
        last = lanes == 1 or turn == ROUNDS - 1
        packed = settle(
            waiting.withColumn("lane", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(lanes)))
            .groupBy("lane")
            .applyInArrow(
                _lane_packer(capacity, turn, last), "row long, length long, sequence_id long, offset long, settled boolean"
            ),
            "packed",
        )
        done.append(packed.where("settled").select("row", "sequence_id", "offset"))
        if last:
            break
        waiting = packed.where("not settled").select("row", "length")
    return stored.join(reduce(DataFrame.unionByName, done), "row").select(*own, "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 2048 tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
