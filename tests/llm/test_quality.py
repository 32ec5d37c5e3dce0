import random

import pyarrow as pa

from rowtally.llm import quality
from rowtally.llm.quality import fit_quality, keep_quality, score_quality
from rowtally.llm.words import column_words


def text(rng, good):
    words = [f"{a}{b}" for a in "abcdefgh" for b in "klmnop"]
    return " ".join(w if good else w + "!!" for w in rng.choices(words, k=rng.randrange(5, 60)))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, i % 3 > 0), int(i % 3 > 0), 0.5) for i in range(900)]
    rows += [(None, "a b", 1, 0.5), (2000, "a b", None, 0.5), (2001, None, 1, 0.5), (2002, "", 1, 0.5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int, score double")
    weights = fit_quality(frame.where("doc_id % 4 != 0 OR doc_id > 900"), "doc_id", "text", "quality")
    scored = score_quality(frame, weights).collect()
    assert len(scored) == len(rows)
    assert all(0 <= r.score <= 1 for r in scored)
    held_out = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 4 == 0]
    assert sum(held_out) >= 0.98 * len(held_out)
    kept = keep_quality(frame, weights, 0.5)
    assert kept.columns == frame.columns
    assert kept.count() == sum(r.score >= 0.5 for r in scored)


def test_without_labels_nothing_is_learnt(spark):
    none = spark.createDataFrame([], "doc_id long, text string, quality int")
    weights = fit_quality(none, "doc_id", "text", "quality")
    assert not weights.any()
    assert score_quality(none, weights).count() == 0


def test_features_of_many_texts_lie_in_one_array():
    texts = ["", None, "a b a", "B", "a a a c"] * 40
    examples = list(quality._examples(pa.array(texts)))
    for text, (places, values) in zip(texts, examples, strict=True):
        alone = quality.features(column_words(pa.array([text], pa.string()))[0])
        assert (places.tolist(), values.tolist()) == (alone[0].tolist(), alone[1].tolist())
    assert len({id(places.base) for places, _ in examples}) == 1
