"""The whole pipeline on texts made up for the test, odd rows included."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline
from eventframe.workspace import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length string, row int, node string"


def _folder(spark, rows, labels) -> str:
    folder = fresh_dir(spark, "corpus")
    rows = [(i, text, "en", None, len(text or ""), "x", 1, "y") for i, text in rows]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_drop_what_they_should_and_sequences_decode(spark):
    from tokenizers import Tokenizer

    random = np.random.default_rng(9)
    clean = {i: " ".join(f"word{x}" for x in random.integers(0, 900, 80)) for i in range(200)}
    clean[150] = " ".join(f"word{x}" for x in random.integers(0, 90_000, 4000))
    junk = {i: " ".join(f"W{x}!!" for x in random.integers(0, 900, 80)) for i in range(200, 260)}
    copies = {1000: clean[7], 1001: clean[8] + " more"}
    short = {2000: "too short to keep", 2001: "", 2002: None}
    rows = [row for part in (clean, junk, copies, short) for row in part.items()]
    # An id with two texts keeps the first of them; a repeated row counts once; a text without an id stays.
    other, without = (" ".join(f"word{x}" for x in random.integers(0, 900, 80)) for _ in range(2))
    rows += [(3, other), (4, clean[4]), (None, without), (None, None)]
    kept = {**clean, 3: min(clean[3], other), None: without}

    packed = corpus_pipeline.run(spark, _folder(spark, rows, [(i, int(i < 200)) for i in range(260)])).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, np.frombuffer(r.ids, "<u4").tolist(), r.doc_id, r.start))
    texts: dict = {}
    for parts in sequences.values():
        tokens = [x for _, ids, _, _ in sorted(parts, key=lambda p: p[0]) for x in ids]
        assert len(tokens) <= 2048
        for offset, ids, doc_id, start in parts:
            assert tokens[offset : offset + len(ids)] == ids
            texts.setdefault(doc_id, []).append((start, ids))
    decoded = {i: tokenizer.decode([x for _, ids in sorted(parts) for x in ids][:-1]) for i, parts in texts.items()}
    assert decoded == kept


def test_empty_tables_give_no_sequences(spark):
    assert corpus_pipeline.run(spark, _folder(spark, [], [])).collect() == []
    assert corpus_pipeline.run(spark, _folder(spark, [(1, None), (None, "")], [(1, 1), (9, None)])).collect() == []
