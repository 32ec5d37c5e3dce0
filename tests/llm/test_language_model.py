import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rowtally.llm import language_model
from rowtally.llm.elias_fano import EliasFano
from rowtally.llm.language_model import PRIORS, STEPS, fit_language_model, score_texts

TRAINING = ["the cat sat on the mat", "The cat sat\ton a hat", "the cat", "", None, "é " * 50]
TEXTS = ["the cat sat", "the dog sat on", None, "", "é é the THE"]


def tokens(text):
    return [*(text or "").lower().split(), "</end>"]


def runs(text, length):
    """Each token with up to length - 1 tokens before it; the first word of a text follows an end."""
    all_tokens = ["</end>", *tokens(text)]
    return [tuple(all_tokens[i - length + 1:i + 1]) if i >= length - 1 else None for i in range(1, len(all_tokens))]


def brute_force(text, order):
    words = Counter(w for t in TRAINING for w in tokens(t))
    total = sum(words.values())
    plain = [(words[w] + 0.5) / (total + 0.5 * (len(words) + 1)) for w in tokens(text)]
    smooth = plain
    for length in range(2, order + 1):
        counts = Counter(r for t in TRAINING for r in runs(t, length) if r)
        contexts = Counter()
        for run, n in counts.items():
            contexts[run[:-1]] += n
        prior = PRIORS[min(length - 2, 1)]
        smooth = [(counts[r] + prior * p) / (contexts[r[:-1]] + prior) if r else p
                  for r, p in zip(runs(text, length), smooth, strict=True)]
    return len(plain), sum(w in words for w in tokens(text)), sum(map(math.log10, plain)), sum(map(math.log10, smooth))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
@pytest.mark.parametrize("small_files", [False, True])
def test_scores_equal_brute_force_within_quantisation(spark, tmp_path, monkeypatch, order, small_files):
    if small_files:  # several files a level, and common contexts spread over them
        monkeypatch.setattr(language_model, "TOKENS_PER_FILE", 10)
        monkeypatch.setattr(language_model, "TOKENS_PER_CONTEXT", 2)
    training = spark.createDataFrame([(t,) for t in TRAINING], "text string").repartition(3)
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(TEXTS)], "doc_id long, text string, score double")
    model = fit_language_model(training, str(tmp_path / "model"), order=order)
    assert len(model.levels) == order - 1
    for row in score_texts(docs, model).collect():
        n, known, base, score = brute_force(TEXTS[row.doc_id], order)
        assert (row.n_tokens, row.n_known) == (n, known)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(score, abs=n / STEPS)


def test_moved_numbers_take_no_more_bytes_than_the_largest_needs():
    for top in (0, 255, 256, 2**40 - 1, 2**64 - 1):
        numbers = np.array([0, top // 3, top], dtype=np.uint64)
        moved = language_model._planes(numbers)
        assert language_model._from_planes(moved).tolist() == numbers.tolist()
        assert len(moved) == 1 + 3 * max(1, (top.bit_length() + 7) // 8)


def test_untrained_model(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = fit_language_model(none, str(tmp_path / "model"))
    rows = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).collect()
    assert [(r.n_tokens, r.n_known, r.score) for r in rows] == [(3, 0, 0.0)]
    assert score_texts(none, model).count() == 0


def test_elias_fano_finds_and_returns_numbers():
    rng = np.random.default_rng(0)
    for n, universe in ((0, 9), (1, 1), (5, 100), (1000, 1000), (1000, 2**62), (70_000, 2**40)):
        values = np.sort(rng.integers(0, universe, n, dtype=np.uint64))
        packed = EliasFano.build(values, universe)
        assert (packed[np.arange(n)] == values).all()
        wanted = np.concatenate([values, rng.integers(0, universe, 300, dtype=np.uint64)])
        first = {int(v): i for i, v in reversed(list(enumerate(values)))}
        assert packed.find(wanted).tolist() == [first.get(int(v), -1) for v in wanted]


def test_elias_fano_searches_crowded_numbers_and_wide_gaps():
    values = np.sort(np.concatenate([np.arange(300), np.full(100, 7), np.arange(90_000, 90_010), [2**30]])).astype(np.uint64)
    packed = EliasFano.build(values, 2**31)
    assert (packed[np.arange(len(values))] == values).all()
    assert packed.find(np.array([7, 299, 300, 90_009, 2**30, 2**30 + 1])).tolist() == [7, 399, -1, 409, 410, -1]
    assert packed.steps(np.arange(len(values) - 1)).tolist() == np.diff(values).tolist()


def test_keys_tell_all_pairs_apart():
    for words in (1, 2, 37):
        model = language_model.Model("", [0], 100, words, [])
        contexts, last = np.divmod(np.arange(words * words), words)
        assert len(np.unique(language_model._keys(model, 0, contexts, last))) == words * words


def test_words_after_a_common_one_are_found_in_few_steps(spark, tmp_path, monkeypatch):
    text = " ".join(f"a w{i}" for i in range(3000))
    model = fit_language_model(spark.createDataFrame([(text,)], "text string"), str(tmp_path / "model"), order=2)
    words = np.unique(language_model._tokens(pa.array([text]))[0])
    numbers, counts = language_model._open(model).look_up(words)
    common = np.argmax(counts)
    reads, lows = [], EliasFano._lows
    monkeypatch.setattr(EliasFano, "_lows", lambda self, at: reads.append(len(at)) or lows(self, at))
    _, _, shares = language_model._find(model, 0, np.full(len(words), numbers[common]), np.full(len(words), counts[common]), numbers)
    assert (shares > 0).sum() == 3000
    assert len(reads) < 8
