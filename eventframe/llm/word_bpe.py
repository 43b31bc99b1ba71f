"""Byte-pair encoding with word-end symbols, and its decoding.

A word starts as a doubly linked list of byte symbols.  A priority queue holds
the merge rank of every adjacent pair; the best pair is merged, its new
neighbours are queued, and queue entries whose symbols have changed since are
skipped.  Words repeat, so each task keeps the ids of those it has met.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventframe.llm.corpus import read_table
from eventframe.llm.words import text_slices

WORD_END = "</w>"
KNOWN_WORDS = 800_000  # chunks and words whose ids a Python worker keeps, about 200 MB; it starts anew beyond
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
WHITE_SPACE = regex.compile(r"[^\P{White_Space} ]")
FINAL_SIGMA = str.maketrans("Σ", "σ")  # lower case here ignores a letter's place in its word


class WordBpe(dict):
    """Ids of text chunks without white space, as 32-bit integers; a chunk not yet met is encoded on lookup."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        other = [b for b in range(256) if b not in printed]
        letters = {b: chr(b) for b in printed} | {b: chr(256 + i) for i, b in enumerate(other)}
        vocab = model["vocab"]
        self.inner = [vocab[letters[b]] for b in range(256)]
        self.final = [vocab[letters[b] + WORD_END] for b in range(256)]
        self.merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(model["merges"])
        }
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        names = vocab | self.special
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.names = [""] * (max(names.values()) + 1)
        for name, i in names.items():
            self.names[i] = name

    def merged(self, word: str) -> list[int]:
        """The ids of one word."""
        data = word.encode()
        symbols = [self.inner[b] for b in data[:-1]]
        symbols.append(self.final[data[-1]])
        count = len(symbols)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        merges = self.merges
        queue = []
        for i in range(count - 1):
            found = merges.get((symbols[i], symbols[i + 1]))
            if found:
                queue.append((found[0], i, symbols[i], symbols[i + 1], found[1]))
        heapq.heapify(queue)
        while queue:
            _, i, left, right, whole = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= count or symbols[j] != right:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = whole, -1
            after[i] = k = after[j]
            if k < count:
                before[k] = i
                found = merges.get((whole, symbols[k]))
                if found:
                    heapq.heappush(queue, (found[0], i, whole, symbols[k], found[1]))
            h = before[i]
            if h >= 0:
                found = merges.get((symbols[h], whole))
                if found:
                    heapq.heappush(queue, (found[0], h, symbols[h], whole, found[1]))
        return [s for s in symbols if s >= 0]

    def __missing__(self, chunk: str) -> bytes:
        words = WORDS.findall(chunk)
        if words == [chunk]:
            ids = np.array(self.merged(chunk), dtype=np.int32).tobytes()
        else:  # punctuation varies around the same words
            ids = b"".join(map(self.__getitem__, words))
        if len(chunk) <= 64:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, as 32-bit integers."""
        parts = self.split.split(text) if self.split and "<|" in text else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
                continue
            if not part.isascii():
                if "Cn" in map(unicodedata.category, set(part)):  # perhaps letters newer than Python's Unicode tables
                    part = self.normalizer.normalize_str(part)
                    out += (np.array(self.merged(part[a:b]), dtype=np.int32).tobytes() for _, (a, b) in self.splitter.pre_tokenize_str(part))
                    continue
                part = unicodedata.normalize("NFC", part).translate(FINAL_SIGMA)
            out += map(self.__getitem__, WHITE_SPACE.sub(" ", part).lower().split(" "))
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's strings of ``ids``, one after the other."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=1)
def _loaded(path: str) -> WordBpe:
    return WordBpe(path)


def encode_and_decode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every row of ``docs`` (``doc_id``, ``text``), and the text they decode to.

    Returns ``doc_id``, ``ids`` and ``decoded``.  A null text is an empty one, with
    no ids.  Null and repeated ids are carried along.  ``vocabulary`` is a file in
    the JSON format of the tokenizers library, by default ``word_bpe_49k.json``
    in the folder that the environment variable ``TOKENIZER_DIR`` names on the
    executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        for batch in batches:
            column = batch.column("text")
            for first, last, _, _ in text_slices(column):
                encoded = [bpe.encode(t or "") for t in column.slice(first, last - first).to_pylist()]
                ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)], dtype=np.int32)
                ids = np.frombuffer(b"".join(encoded), dtype=np.int32)
                decoded = [bpe.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                        pa.array(decoded, type=pa.string()),
                    ],
                    names=["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    return encode_and_decode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
