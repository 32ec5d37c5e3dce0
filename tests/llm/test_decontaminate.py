import random

from hypothesis import given
from hypothesis import strategies as st

from rowtally.llm.decontaminate import benchmark_matches, edit_distance_within


def test_finds_exact_and_edited_items_and_leaves_clean_texts(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("ale", "on", "ire", "ust", "eé")]
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate([6, 13, 30, 60, 200])]
    items += [(90, None), (91, ""), (92, "the of"), (3, items[3][1])]
    docs, leaks = [(1000, None), (1001, ""), (1002, "the of the of"), (None, items[2][1])], {(None, 2)}
    for i in range(60):
        filler = [" ".join(rng.choices(words, k=rng.choice([0, 5, 80]))) for _ in range(2)]
        if i % 2:
            item, text = items[i % 5]
            parts = text.upper().split(" ")
            if i % 3 == 0 and len(parts) > 20:  # about one word in twelve misspelt
                parts = [p[1:] if k % 12 == 5 else p for k, p in enumerate(parts)]
            docs.append((i, f"{filler[0]}\n{'  '.join(parts)} {filler[1]}"))
            leaks.add((i, item))
        else:
            docs.append((i, " ".join(filler)))
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    found = benchmark_matches(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == leaks
    assert len(found) == len(leaks)
    assert benchmark_matches(frame, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_finds_items_whose_edits_are_spread_over_all_words(spark):
    rng = random.Random(11)
    words = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("aleve", "ontas", "irels", "ustil", "eéran")]
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate([5, 9, 12, 25, 40, 90, 300])]
    docs, leaks = [], {}
    for i, text in items:  # texts with made-up typos: in every second word, and as many as count at even or random places
        most = len(text) * 15 // 100
        spots = [[k * 14 + 3 for k in range(len(text) // 14)], [k * len(text) // most + 2 for k in range(most)]]
        for places in spots + [rng.sample(range(len(text)), most) for _ in range(10)]:
            edited = "".join("#" if k in places else c for k, c in enumerate(text))
            leaks[len(docs), i] = len(places)
            docs.append((len(docs), f"{' '.join(rng.choices(words, k=3))} {edited} {rng.choice(words)}"))
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == set(leaks)
    assert all(r.edits <= leaks[r.doc_id, r.item_id] for r in found)


def test_finds_items_in_scripts_without_blanks_and_of_few_long_words(spark):
    items = [(1, "水在标准大气压下多少度沸腾"), (2, "เมืองหลวงของประเทศไทยคือเมืองอะไร"), (3, "日本の首都はどこですか"), (4, "水沸腾"), (5, "the capital"),
             (6, "Donaudampfschifffahrtsgesellschaft Hauptversammlungsprotokoll")]
    docs = [(i, f"前文。{text}?后文 the end") for i, text in items] + [(7, "水在标准的大气压下多少度沸腾")]
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 1, 0), (2, 2, 0), (3, 3, 0), (6, 6, 0), (7, 1, 1)]


@given(st.text("abc", min_size=1, max_size=8), st.text("abc", max_size=14))
def test_edit_distance_is_exact(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(last[j - 1] + (c != d), last[j] + 1, row[-1] + 1))
    assert edit_distance_within(item.encode(), text.encode()) == min(row)
