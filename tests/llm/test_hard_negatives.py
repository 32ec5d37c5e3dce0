"""Hard negatives against a plain search over all rows."""

import math

import numpy as np
import pytest

from rowtally.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, anchor boolean, rank string"


def brute(rows, least=80, k=5):
    """All inner products of every anchor, as exact integers."""
    usable = {}
    for i, v, label, anchor, _ in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = min(usable.get(i, (label, v, anchor)), (label, v, anchor))
    ints = {i: [math.floor(256 * x) for x in v] for i, (_, v, _) in usable.items()}
    out = []
    for a, (label, _, anchor) in usable.items():
        if not anchor:
            continue
        scores = sorted((-sum(x * y for x, y in zip(ints[a], ints[b])), b) for b in usable if b != a)
        for s, p in [x for x in scores if usable[x[1]][0] == label][:k]:
            close = [(t, n) for t, n in scores if usable[n][0] != label and least * -s <= 100 * -t <= 100 * -s][:k]
            out += [(a, p, r, n, -s, -t) for r, (t, n) in enumerate(close, 1)]
    return sorted(out)


def found(spark, rows):
    return sorted(tuple(r) for r in H.hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect())


@pytest.mark.parametrize("bucket", [3, 50, 2048])
def test_equals_a_search_over_all_rows(spark, monkeypatch, bucket):
    monkeypatch.setattr(H, "BUCKET", bucket)
    monkeypatch.setattr(H, "ANCHORS_PER_PASS", 20)
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8))
    vectors = np.float32(centres[random.integers(0, 6, 300)] + random.normal(size=(300, 8)) * 0.4) * random.uniform(0.1, 2, (300, 1)).astype("f4")
    rows = [(i, [float(x) for x in v], int(random.integers(0, 3)), i % 8 == 0, "x") for i, v in enumerate(vectors)]
    rows += [(300 + i, rows[8][1], i % 3, i == 4, "x") for i in range(20)]  # ties
    expected = brute(rows)
    assert len(expected) > 300
    assert found(spark, rows) == expected


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0], 1, True, None), (1, [1.0, 0.0], 1, False, None), (2, [0.9, 0.1], 2, False, None),
            (3, None, 1, True, None), (4, [1.0, None], 2, False, None), (5, [float("nan"), 1.0], 2, False, None),
            (6, [float("inf"), 1.0], 2, False, None), (7, [1.0, 0.0], None, True, None), (None, [1.0, 0.0], 2, True, None),
            (8, [0.0, 0.0], 2, True, None), (2, [0.9, 0.1], 2, False, None), (9, [], 1, False, None), (10, [-1.0, 0.0], 2, False, None)]
    padded = [(i, v + [0.0] * (2 - len(v)) if v is not None else v, *rest) for i, v, *rest in rows]
    assert found(spark, rows) == brute(padded) != []
    assert found(spark, []) == []


def test_scores_beyond_doubles_are_exact(spark):
    rows = [(i, [float(np.float32(x)), 3.0], i % 2, i == 0, None) for i, x in enumerate([5e6, 4e6, 3.9e6, 3.8e6, 3.7e6, 3.6e6])]
    assert found(spark, rows) == brute(rows) != []
