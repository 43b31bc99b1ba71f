"""Corpus operators against brute force, exact round trips and held-out labels.

All rows are made up for the tests, odd ones included: null and repeated ids,
null, empty and long texts, ties, and further columns with clashing names.
"""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventframe.llm import license_scan, near_dedup, packing, permutation_index, quality_classifier
from eventframe.llm import quality_rules, sharding, url_rules, warc_store, word_bpe
from eventframe.workspace import fresh_dir

SCHEMA = "doc_id long, text string, shard string, place long, words string, node long, score string, lane int"
random = np.random.default_rng(3)
VOCABULARY = [f"w{i}" for i in range(400)]


def _prose(words: int) -> str:
    return " ".join(random.choice(VOCABULARY, words))


def _texts() -> list[tuple[int | None, str | None]]:
    base = _prose(120).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (5, 40, 80, 119)]
    far = " ".join(base[:60]) + " " + _prose(60)
    odd = [None, "", " \n\t ", "one", "One", "two words", "a b\x00c é 世界 K İ ﬁ", "<|endoftext|> x", "it's 12 o'clock\u3000now"]
    long = "\n".join(["the same line again and again"] * 3000) + _prose(5000)
    licences = ["Released under the MIT License.", "All rights reserved. CC BY-NC 4.0, licensed under cc by-nc 4.0"]
    texts = [" ".join(base), *near, far, *odd, long, *licences, *(_prose(int(n)) for n in random.integers(1, 300, 40))]
    return [*enumerate(texts), (None, "without id"), (None, None), (3, near[2]), (3, near[2]), (900, texts[0]), (901, texts[0])]


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, "x", 2, "x", 3) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _key(row):
    return repr(tuple(row))


def test_shards_are_even_atomic_and_gapless(docs, rows):
    got = sharding.shard_documents(docs, 4).collect()
    assert Counter((r.doc_id, r.text_crc32) for r in got) == Counter((i, zlib.crc32((t or "").encode())) for i, t in rows)
    assert len({(r.text_crc32, r.size, r.shard) for r in got}) == len({(r.text_crc32, r.size) for r in got})
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and slots


def test_minimax_cuts_match_brute_force(spark):
    for shards in (2, 3):
        sizes = [int(x) for x in random.integers(1, 50, 9)]
        places = sorted(int(x) for x in random.integers(0, 1 << 60, 9))
        groups = spark.createDataFrame(list(zip(places, sizes, strict=True)), "place long, size long")
        cuts = sharding.minimax_cuts(groups, shards)
        loads = Counter()
        for place, size in zip(places, sizes, strict=True):
            loads[sum(place >= cut for cut in cuts)] += size
        best = min(
            max(sum(sizes[a:b]) for a, b in zip((0, *ends), (*ends, 9), strict=True))
            for ends in combinations(range(1, 9), shards - 1)
        )
        assert max(loads.values()) == best


def _smallest_reachable(rows, size: int, percent: int) -> dict[int, int]:
    """Each id's component of near-duplicates, by comparing all pairs of texts."""
    sets: dict[int, list[frozenset]] = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        grams = [tuple(words[k : k + size]) for k in range(len(words) - size + 1)] or [tuple(words)] * bool(words)
        if i is not None:
            sets.setdefault(i, []).append(frozenset(grams))
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if any(x and y and 100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, rows, size, percent):
    group = _smallest_reachable(rows, size, percent)
    got = near_dedup.near_duplicates(docs, size, percent).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.component_id == (None if r.doc_id is None else group[r.doc_id])
        assert r.kept == (r.doc_id is None or r.doc_id == group[r.doc_id])
    assert len({group[i] for i in range(5)}) == 1


def test_near_duplicates_in_groups_larger_than_a_cell(spark):
    form = _prose(200)
    texts = [f"{form} {_prose(int(n))}" for n in random.integers(15, 90, 150)]  # look alike, some too much
    drifting = _prose(150).split()
    for _ in range(80):  # each one close to the one before, the ends far apart
        drifting[int(random.integers(150))] = "changed"
        texts.append(" ".join(drifting))
    original = _prose(150).split()
    texts.append(" ".join(original))
    for _ in range(60):  # copies close to the original, but not to each other
        copy = list(original)
        for at in random.integers(0, 150, 3):
            copy[at] = "other" + str(random.integers(1000))
        texts.append(" ".join(copy))
    order = [int(i) for i in random.permutation(len(texts))]
    rows = [*zip(order, texts, strict=True), (order[0], texts[-1]), (order[1], ""), (order[2], None), (order[3], texts[3])]
    group = _smallest_reachable(rows, 3, 85)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    for cell in (8, 50):
        got = near_dedup.near_duplicates(frame, 3, 85, cell).collect()
        assert len(got) == len(rows) and {r.doc_id: r.component_id for r in got} == group
    assert 5 < len(set(group.values())) < len(group) - 100


def test_packing_keeps_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.token_pieces(docs, length=512)
    placed = packing.pack_pieces(pieces, 512).collect()
    expected = {(i, *encoder.encode(t or "", add_special_tokens=False).ids, 0): t for i, t in rows}
    assert sum(r.length for r in placed) == sum(len(encoder.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)
    whole = {}
    for r in sorted(placed, key=lambda r: r.start):
        assert r.length == len(r.ids) // 4 <= 512 and (r.piece == 0 or r.length == 512)
        whole.setdefault(r.doc_id, []).append(np.frombuffer(r.ids, "<u4").tolist())
    for i in range(12):
        if i != 3:  # this id has several texts
            assert (i, *(x for piece in whole[i] for x in piece)) in expected
    sequences: dict[int, list] = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(parts)])]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512
    assert packing.least_sequences(np.array([r.length for r in placed]), 512) <= len(sequences)


def test_packing_over_several_lanes_stays_near_the_bound(spark):
    lengths = [int(x) for x in np.append(random.integers(1, 400, 3000), random.integers(300, 513, 600))]
    pieces = spark.createDataFrame([(i, x, "x") for i, x in enumerate(lengths)], "row long, length int, lane string")
    placed = packing.pack_pieces(pieces, 512, lane=300).collect()
    assert sorted(r.length for r in placed) == sorted(lengths) and {r.lane for r in placed} == {"x"}
    sequences: dict[int, list] = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        assert [offset for offset, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 512
    together = len(packing.best_fit_decreasing(np.array(lengths), 512)[2])
    # Each of the dozen lanes may end with a few sequences that only pieces of another lane would fill.
    assert packing.least_sequences(np.array(lengths), 512) <= len(sequences) <= together + 36


def _fewest(lengths: list[int], capacity: int) -> int:
    """Sequences in an optimal packing, by trying all sets of pieces."""
    best = {0: (1, 0)}  # pieces packed: sequences, tokens in the last one
    for packed in range(1, 1 << len(lengths)):
        options = []
        for i, size in enumerate(lengths):
            if packed >> i & 1:
                count, filled = best[packed ^ 1 << i]
                options.append((count, filled + size) if filled + size <= capacity else (count + 1, size))
        best[packed] = min(options)
    return best[len(best) - 1][0]


def test_small_packings_are_nearly_always_optimal():
    excess = []
    for _ in range(60):
        lengths = random.integers(5, 60, 10)
        excess.append(len(packing.repacked(lengths, 64)[2]) - _fewest(lengths.tolist(), 64))
    assert set(excess) <= {0, 1} and sum(excess) <= 3


@pytest.mark.parametrize("text", [" " * 1_100_000 + "x", "a" + "\n \u3000" * 400_000])
def test_very_long_white_space_is_encoded(text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.token_ids(text, path) == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_lower_bound_never_exceeds_a_packing():
    for _ in range(200):
        lengths = random.integers(1, 65, random.integers(1, 40))
        sequence, _, left = packing.best_fit_decreasing(lengths, 64)
        assert packing.least_sequences(lengths, 64) <= len(left) == sequence.max() + 1


def test_word_bpe_equals_the_tokenizers_library(docs, rows):
    from tokenizers import Tokenizer

    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for i, text in rows:
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        expected.append((i, ids, theirs.decode(ids, skip_special_tokens=False)))
    assert sorted(word_bpe.encode_and_decode(docs).collect(), key=_key) == sorted(expected, key=_key)


def test_word_bpe_agrees_on_every_code_point():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ours, theirs = word_bpe.WordBpe(path), Tokenizer.from_file(path)
    texts = [f"It{chr(c)}s a{chr(c)} 1" for c in range(0x32400) if not 0xD800 <= c < 0xE000]
    for text, found in zip(texts, theirs.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ours.encode(text), np.int32).tolist() == found.ids, ascii(text)


def test_licence_phrases_and_notices(docs, rows):
    lower = str.maketrans(license_scan.UPPER, license_scan.LOWER)
    expected = []
    for i, text in rows:
        words = re.findall(license_scan.WORD, (text or "").translate(lower))
        at = [k for p in license_scan.PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        expected.append((i, len(words), len(at), min(at, default=None), max(at, default=None)))
    got = license_scan.scan_licences(docs)
    assert sorted(map(tuple, got.select("doc_id", "n_words", "n_base", "first_word", "last_word").collect()), key=_key) == sorted(expected, key=_key)
    labels = {r.labels for r in got.where("labels <> ''").collect()}
    assert labels == {"mit", "cc-by,cc-by-nc,reserved"}


def test_text_quoting_every_notice_gets_every_label(spark):
    # A third-party notices file, made up for the test, among texts that make the words of one notice common.
    text = "\n\n".join(notice for _, notice, _ in license_scan.NOTICES)
    texts = [(0, text), *((i, license_scan.NOTICES[0][1]) for i in range(1, 4))]
    scanned = license_scan.scan_licences(spark.createDataFrame(texts, "doc_id long, text string"))
    got = scanned.where("doc_id = 0").first()
    expected = {label for label, _, _ in license_scan.NOTICES} | set(got.base_labels.split(","))
    assert (set(got.labels.split(",")), got.base_labels, got.score) == (expected, "cc-by,gpl", 1.0)


def test_many_notices_make_the_same_plan(spark):
    # Made-up notices, some sharing all but one word, and texts that quote them whole, in part and broken up.
    notices = [(f"l{i}", f"this made up notice number {i} covers {_prose(12)}", f"notice number {i}") for i in range(500)]
    notices.append(("none", "a notice without its phrase", "another phrase"))
    texts = [f"{_prose(30)} {notice} {_prose(5)}" for _, notice, _ in notices[:40]]
    texts += [notices[7][1].rsplit(" ", 9)[0], notices[8][1].replace("number", "number x"), " ".join(n for _, n, _ in notices[:3])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def scan(known):
        return license_scan.scan_licences(docs, spark.createDataFrame(known, "label string, notice string, phrase string"))

    many = scan(notices)
    assert {r.doc_id: r.labels for r in many.collect()} == {**{i: f"l{i}" for i in range(40)}, 40: "l7", 41: "", 42: "l0,l1,l2"}
    plans = [re.findall(r"[*+:\- ]*(\w+)", line)[0] for frame in (many, scan(notices[:5])) for line in frame._jdf.queryExecution().optimizedPlan().toString().splitlines()]
    assert plans[: len(plans) // 2] == plans[len(plans) // 2 :]


def test_rule_measurements_and_ablations(docs, rows):
    expected = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected.append((i, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)))
    ledger = quality_rules.rule_ledger(docs)
    assert sorted(map(tuple, ledger.select("doc_id", *quality_rules.MEASURES).collect()), key=_key) == sorted(expected, key=_key)
    rules = quality_rules.POLICIES[2]
    masks = [r.failed for r in ledger.collect()]
    for r in quality_rules.ablations(ledger, rules).collect():
        bit = 1 << quality_rules.RULES[r.rule][0]
        assert (r.rejected, r.rejected_alone) == (sum(bool(m & bit) for m in masks), sum(m == bit for m in masks))


def test_classifier_tells_held_out_texts_apart(spark, docs, empty):
    made = [(i, _prose(60) if i % 3 else " ".join(f"{w}!!" for w in _prose(60).split()), int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(made, "doc_id long, text string, quality int")
    model = quality_classifier.train_on_labels(table.drop("quality"), table.drop("text"))
    scored = table.where(quality_classifier.held_out(F.col("doc_id"))).withColumn(
        "p", quality_classifier.quality_score("text", model)
    )
    held = scored.collect()
    assert len(held) > 80 and all((r.p >= quality_classifier.ACCEPT) == (r.quality == 1) for r in held)
    odd = docs.select(quality_classifier.quality_score("text", model).alias("p")).collect()
    assert all(0 <= r.p <= 1 for r in odd)
    untrained = quality_classifier.train_on_labels(empty, table.drop("text"))
    assert untrained.score(np.array([1, 2])) == 0.5


def test_indicators_of_many_texts_need_little_memory():
    texts = pa.array([f"{i} {i} " + "some words of a text " * 200 for i in range(1500)])
    tracemalloc.start()
    try:
        found = sum(len(features) > 0 for features in quality_classifier.text_features(texts))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == len(texts)
    assert most < 2 * texts.nbytes


def test_archive_gives_back_exact_records(spark):
    big = "<p>" + "x" * 200
    pages = [(1, "http://a/", big), (2, "http://b/\r\nWARC-Type: revisit", big), (3, None, None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (1, "http://a/", big)]
    path = fresh_dir(spark, "archive")
    warc_store.write_archive(spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string"), path)
    got = warc_store.read_archive(spark, path).collect()
    assert Counter(r.page_id for r in got) == Counter(p[0] for p in pages)
    html = {p[0]: (p[2] or "").encode() for p in pages}
    for r in got:
        assert r.payload == html[r.page_id] and r.payload_digest == hashlib.sha256(r.payload).hexdigest()
        assert (r.record_type, r.refers_to_id) == (("revisit", "<urn:page:1>") if r.page_id == 2 else ("response", None))
        head, body = r.record.split(b"\r\n\r\n", 1)
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert body[length:] == b"\r\n\r\n" and body[:length].endswith(b"" if r.page_id == 2 else r.payload)
    assert spark.read.parquet(f"{path}/payloads").count() == 3


def test_nearest_neighbours(spark):
    vectors = random.normal(size=(3000, 16)).round(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None] * 16), (5003, [float("nan")] * 16), (5004, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    index = permutation_index.build_index(table)
    assert index.count() == 3000
    got = permutation_index.nearest_neighbours(index, index.where("vec_id % 100 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = 0
    for q in range(0, 3000, 100):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and q not in [r.vec_id for r in own]
        assert all(abs(r.score - unit[q] @ unit[r.vec_id]) < 1e-12 for r in own)
        found += len({r.vec_id for r in own} & set(np.argsort(-(unit @ unit[q]), kind="stable")[1:6].tolist()))
    assert found >= 0.9 * 150
    twice = permutation_index.build_index(table.where("vec_id < 40").union(table.where("vec_id < 20")))
    assert [r.vec_id for r in twice.orderBy("vec_id").collect()] == list(range(40))
    few = permutation_index.build_index(table.where("vec_id < 3"))
    assert permutation_index.nearest_neighbours(few, few).count() == 6


def test_url_rules(spark):
    urls = {
        "HTTPS://Blog.Example.NET/en/1?x": ("blog.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://a.b.example.com/de/#f": ("a.b.example.com", "/de/", "example.com/de/", "block"),
        "ftp://net": ("net", "", None, "allow"),
        "http://x.org/fr/?a://b": ("x.org", "/fr/", "org/fr/", "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, rule string")
    rules = spark.createDataFrame([*url_rules.RULES, ("block", None, "/")], "action string, host string, path string")
    got = sorted(url_rules.judge_urls(pages, rules, lanes=3).collect(), key=_key)
    assert list(map(tuple, got)) == sorted(((i, *v) for i, v in enumerate(urls.values()) for _ in range(2)), key=_key)


def test_empty_tables(spark, empty):
    assert sharding.shard_documents(empty).count() == 0
    assert near_dedup.near_duplicates(empty).count() == 0
    assert packing.pack_pieces(packing.token_pieces(empty)).count() == 0
    assert word_bpe.encode_and_decode(empty).count() == 0
    assert license_scan.scan_licences(empty).count() == 0
    assert quality_rules.rule_ledger(empty).count() == 0
    none = spark.createDataFrame([], "page_id long, url string, html string, vec_id long, vector array<float>")
    rules = spark.createDataFrame(url_rules.RULES, "action string, host string, path string")
    assert url_rules.judge_urls(none, rules).count() == 0
    path = fresh_dir(spark, "archive")
    warc_store.write_archive(none, path)
    assert warc_store.read_archive(spark, path).count() == 0
    index = permutation_index.build_index(none)
    assert permutation_index.nearest_neighbours(index, index).count() == 0
