"""Repeated passages against a plain table of all strings of the length."""

import random

import numpy as np
import pytest

from rowtally.llm import repeated_passages as R
from rowtally.llm.suffix_order import suffix_order

SCHEMA = "doc_id long, text string, kept string, spans long"


def brute(rows, length):
    first = {}
    texts = [(d, (t or "").encode()) for d, t, *_ in rows]
    for d, t in texts:
        for i in range(len(t) - length + 1) if d is not None else ():
            first[t[i:i + length]] = min(d, first.get(t[i:i + length], d))
    out = []
    for d, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1) if d is not None else ():
            if first[t[i:i + length]] < d:
                gone[i:i + length] = b"\1" * length
        edges = [i for i in range(len(t) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(t) else 0)]
        out.append((d, len(t), bytes(c for c, g in zip(t, gone) if not g), list(zip(edges[::2], edges[1::2]))))
    return sorted(out, key=str)


def found(spark, rows, length):
    out = R.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), length=length).collect()
    return sorted(((r.doc_id, r.n_bytes, bytes(r.kept), [tuple(s) for s in r.spans]) for r in out), key=str)


@pytest.mark.parametrize("letters", [1, 2, 5, 200])
@pytest.mark.parametrize("depth", [2, 10, 1000])
def test_suffixes_are_sorted(letters, depth):
    pick = np.random.default_rng(letters)
    for n in (0, 1, 2, 3, 4, 5, 6, 7, 30, 31, 32, 400):
        text = pick.integers(1, letters + 1, n)
        order = suffix_order(text, depth)
        assert sorted(order) == list(range(n))
        heads = [text[i:i + depth].tolist() for i in order]
        assert heads == sorted(heads)


@pytest.mark.parametrize("slice_bytes, common", [(100, 5000), (2 << 20, 5000), (300, 3)])
def test_equals_a_table_of_all_strings(spark, monkeypatch, slice_bytes, common):
    monkeypatch.setattr(R, "SLICE", slice_bytes)
    monkeypatch.setattr(R, "COMMON", common)
    monkeypatch.setattr(R, "KEYS_PER_GROUP", 40)
    pick = random.Random(slice_bytes + common)
    passages = ["".join(pick.choice("abcdé ") for _ in range(pick.randrange(5, 90))) for _ in range(25)]
    rows = [(d, "".join(pick.choice(passages) if pick.random() < 0.4 else "".join(pick.choice("abc xyz") for _ in range(pick.randrange(60)))
                        for _ in range(pick.randrange(12))), None, 1) for d in range(80)]
    rows += [(80, "a" * 700, None, 1), (81, "a" * 30, None, 1), (82, "ab" * 300, None, 1), (83, "ba" * 200 + "a" * 700, None, 1)]
    expected = brute(rows, 20)
    assert sum(len(r[3]) for r in expected) > 50
    assert found(spark, rows, 20) == expected


def test_odd_rows(spark):
    long = "".join(random.Random(1).choices("abcdefgh \n", k=2_500_000))
    rows = [(5, None, None, 1), (6, "", None, 1), (7, "x" * 50, None, 1), (7, "x" * 50, None, 1), (None, "x" * 60, None, 1), (9, "x" * 60, None, 1),
            (1, long, None, 1), (2, long[2_000_000:2_200_000] + "!", None, 1)]
    result = found(spark, rows, 50)
    assert [r for r in result if r[0] == 2] == [(2, 200_001, b"!", [(0, 200_000)])]
    assert [r for r in result if r[0] not in (1, 2)] == brute(rows[:6], 50)
    assert found(spark, [], 50) == []


def test_slices_are_gathered_before_they_are_dealt():
    """Rows grow with the texts or with the groups, not with their product."""
    slices = [{"part": np.arange(500), "keys": np.arange(500, dtype=np.uint64) + k} for k in range(40)]
    batches = list(R._in_parts(iter(slices)))
    assert sum(b.num_rows for b in batches) == 500
    assert R._numbers(batches[0].column("keys")[7:8].to_pylist()).tolist() == [7 + k for k in range(40)]
