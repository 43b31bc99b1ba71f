"""Hard negatives against an exhaustive search over vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from eventframe.llm.hard_negatives import SCALE, mine_negatives

SCHEMA = "vec_id long, vector array<float>, label int, rank string, score string, row_lane int"


def expected(rows, positives=5, negatives=3, least=50, most=95, every=10):
    kept = [(i, [int(np.floor(SCALE * float(x))) for x in v], label) for i, v, label in rows]
    found = []
    for anchor, query, label in kept:
        if anchor % every:
            continue
        scored = [(-sum(a * b for a, b in zip(query, v, strict=True)), i, other) for i, v, other in kept if i != anchor]
        for score, positive, _ in sorted(s for s in scored if s[2] == label)[:positives]:
            hard = sorted(s for s in scored if s[2] != label and least * -score <= 100 * -s[0] <= most * -score)
            found += [(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(hard[:negatives], 1)]
    return sorted(found)


def mined(spark, rows, **options):
    frame = spark.createDataFrame([(*row, "x", "y", 1) for row in rows], SCHEMA)
    return sorted(tuple(r) for r in mine_negatives(frame, "vec_id % 10 = 0", **options).collect())


def _vectors(kind: str) -> np.ndarray:
    random = np.random.default_rng(11)
    if kind == "clusters":  # most cells can be skipped
        return random.normal(size=(12, 16))[random.integers(0, 12, 700)] + random.normal(scale=0.05, size=(700, 16))
    if kind == "copies":  # a third of all rows are one vector
        return np.where(np.arange(700)[:, None] % 3 == 0, np.float64(0.5), random.normal(size=(700, 7)))
    if kind == "large":  # inner products beyond the whole numbers that doubles hold
        return random.normal(scale=90_000, size=(300, 5))
    return random.normal(size=(300, 1))


@pytest.mark.parametrize("kind", ["clusters", "copies", "large", "one number"])
def test_matches_exhaustive_search(spark, kind):
    random = np.random.default_rng(12)
    vectors = np.clip(_vectors(kind), -131_000, 131_000).astype(np.float32)
    rows = [(i, [float(x) for x in v], int(random.integers(0, 4))) for i, v in enumerate(vectors)]
    for options in ({"block": 150}, {"positives": 2, "negatives": 7, "least": 20, "most": 100}):
        window = {k: v for k, v in options.items() if k != "block"}
        assert mined(spark, rows, **options) == expected(rows, **window)


def test_unusable_rows_take_no_part(spark):
    good = [(i, [1.0, i / 40], i % 3) for i in range(40)] + [(50, [0.0, 0.0], 1)]
    nan, infinite = float("nan"), float("inf")
    bad = [(None, [1.0, 1.0], 1), (60, None, 1), (70, [1.0, None], 1), (80, [nan, 1.0], 1), (90, [1.0, -infinite], 1)]
    bad += [(100, [1.0, 1.0], None), (110, [1.0], 1), (120, [], 1), (20, [9.0, 9.0], 2), (20, [9.0, 9.0], 2)]
    assert mined(spark, good + bad) == expected(good)
    assert mined(spark, bad[:6]) == mined(spark, []) == mined(spark, good[:1]) == []
