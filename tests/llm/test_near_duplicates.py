import random
import re

import numpy as np

from rowtally.llm import near_duplicates as module
from rowtally.llm.near_duplicates import SLOTS, near_duplicates, parity_sketch, superminhash

SCHEMA = "doc_id long, text string, component_id string, band int"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Components over all pairs with at least 75 % similarity."""
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "One two"), (4, "one  TWO"), (5, "one two three"), (6, "x " * 300)]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([6, 60, 200]))
        rows += [(len(rows) + k, edited(rng, base, rng.choice([0, 0, 1, 2, 4, 6]))) for k in range(12)]
    rng.shuffle(rows)
    found = near_duplicates(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(rows)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(7, "a b c d e f", None, 0)] * 2 + [(None, "a b c d e f", None, 0), (9, "a b c d e f", None, 0)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (7, 7, True), (7, 7, True), (9, 7, False)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_groups_of_copies(spark, monkeypatch):
    monkeypatch.setattr(module, "LARGE_GROUP", 20)
    rows = [(i, f"one two three four five {i % 3 if i % 3 < 2 else i // 9}", None, 0) for i in range(90)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force([r[:2] for r in rows])


def test_signature_estimates_similarity_with_less_variance_than_independent_hashes():
    rng = np.random.default_rng(1)
    estimates = []
    for _ in range(300):
        hashes = rng.integers(0, 2**63, 40, dtype=np.uint64)
        a, b = superminhash(hashes[:30]), superminhash(hashes[10:])
        estimates.append((a == b).mean())
    assert abs(np.mean(estimates) - 0.5) < 0.01
    assert np.var(estimates) < 0.25 / SLOTS


def test_parity_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(2)
    for size in (1, 20, 3000):
        hashes = rng.integers(0, 2**63, size + 10, dtype=np.uint64)
        a, b = parity_sketch(hashes[:size]), parity_sketch(hashes[10:])
        assert np.bitwise_count(a ^ b).sum() <= len(np.setxor1d(hashes[:size], hashes[10:]))
