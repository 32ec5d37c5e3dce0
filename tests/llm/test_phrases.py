"""Collocations against plain counting of all phrases."""

import random
import re
from collections import Counter

import pytest

from rowtally.llm import phrases as P

SCHEMA = "doc_id long, text string, lang string, rank long, phrase string"


def brute(rows, least, top):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    out = []
    for lang in totals:
        found = []
        for (its, *words), a in frequent.items():
            text = f" {' '.join(words)} "
            if its != lang or any(q[0] == lang and len(q) > len(words) + 1 and text in f" {' '.join(q[1:])} " and 100 * b >= 80 * a
                                  for q, b in frequent.items()):
                continue
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.append((-score, -a, text.strip().encode(), left, right))
        out += [(lang, i, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def found(spark, rows, **options):
    return sorted(tuple(r) for r in P.collocations(spark.createDataFrame(rows, SCHEMA), **options).collect())


@pytest.mark.parametrize("slices", [200, 8 << 20])
def test_equals_counting_all_phrases(spark, monkeypatch, slices):
    monkeypatch.setattr(P, "COUNTED_TEXT", slices)
    monkeypatch.setattr(P, "WORDS_PER_GROUP", 500)
    pick = random.Random(3)
    vocabulary = ["the", "The", "of", "été", "x", "new", "york", "zz", "a b", "—"]
    rows = []
    for i in range(120):
        words = [pick.choice(vocabulary) if pick.random() < 0.7 else "in New York city" for _ in range(pick.randrange(0, 40))]
        rows.append((i, "".join(w + pick.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for w in words), pick.choice(["en", "fr", None, "und"]), 1, "p"))
    expected = brute(rows, 5, 40)
    assert len(expected) > 60
    assert found(spark, rows, least=5, top=40) == expected


def test_odd_texts(spark):
    rows = [(1, None, "en", None, None), (2, "", None, None, None), (3, " .,\n ", "en", None, None), (None, "a b " * 50000, "en", None, None),
            (3, "a b " * 3, "en", None, None), (3, "a b " * 3, "en", None, None), (4, "w" * 300000, "en", None, None)]
    assert found(spark, rows) == brute(rows, 30, 2000) != []
    assert found(spark, []) == []
    assert found(spark, rows[:3]) == []
