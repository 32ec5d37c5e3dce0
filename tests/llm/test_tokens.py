import os
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtally.llm.packing import closest_lengths, pack_documents
from rowtally.llm.token_files import read_token_files, write_token_files
from rowtally.llm.tokenize import word_tokenizer

FILES = {name: os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}
PIECES = ["a", "The", "don't", " ", "  ", "\n", "\t", "\r\n", ".", ",", "é", "Σ", "<|endoftext|>", "\x1c", "\x00", "12",
          " ", " ", "é", "漢字", "😀", "İ", "\u0301", "ΑΣ", "'s"]
ROWS = [(5, "one two three"), (2, None), (9, ""), (1, "x" * 5000 + " é漢 " * 900), (None, "no id"), (5, "one two three"),
        (3, " blanks  around \n")]
SCHEMA = "doc_id long, text string, ids string, start int"


@cache
def tokenizers(name):
    return word_tokenizer(Path(FILES[name]).read_text(encoding="utf-8")), Tokenizer.from_file(FILES[name])


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), max_size=5))
def test_ids_equal_the_tokenizers(name, texts):
    ours, plain = tokenizers(name)
    assert [x.tolist() for x in ours.encode(pa.array(texts, pa.string()))] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", FILES)
def test_unusual_white_space_does_not_shift_other_words(name):
    ours, plain = tokenizers(name)
    texts = ["q\u2003r", "\u2003 \u2003", "unseen1 unseen2", "a\u2003b \u2003 c", "unseen3 unseen4"]
    assert [x.tolist() for x in ours.encode(pa.array(texts))] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def expected(name):
    plain = Tokenizer.from_file(FILES[name])
    return [(i, [*plain.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in ROWS]


def test_packing_keeps_every_id_once_and_leaves_no_gap(spark):
    docs = spark.createDataFrame([(*r, "x", 0) for r in ROWS], SCHEMA).coalesce(1)
    pieces = pack_documents(docs, FILES["byte_bpe_50k.json"], capacity=64).collect()
    sequences, texts = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        texts.setdefault(p.doc_id, []).append((p.start, ids))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 64 or end & (end - 1) == 0
    for doc_id, ids in expected("byte_bpe_50k.json"):
        copies = 2 if doc_id == 5 else 1
        parts = sorted(texts[doc_id])
        assert sum(len(x) for _, x in parts) == copies * len(ids)
        assert all(ids[start:start + len(x)] == x for start, x in parts)


@given(st.dictionaries(st.integers(1, 12), st.integers(1, 3), max_size=6), st.integers(0, 30))
def test_closest_lengths_are_the_best_subset(counts, room):
    sums = {0}
    for length, n in counts.items():
        sums = {s + k * length for s in sums for k in range(n + 1)}
    chosen = closest_lengths(counts, room)
    assert sum(chosen) == max(s for s in sums if s <= room)
    assert all(chosen.count(x) <= counts[x] for x in chosen)


def test_token_files_round_trip_in_document_order(spark, tmp_path):
    docs = spark.createDataFrame([(*r, "x", 0) for r in ROWS], SCHEMA).repartition(3)
    corpus = write_token_files(docs, str(tmp_path / "corpus"), FILES["word_bpe_49k.json"])
    read = sorted(read_token_files(spark, corpus).collect(), key=lambda r: r.start)
    wanted = sorted(expected("word_bpe_49k.json"), key=lambda r: (r[0] is not None, r[0]))
    start = 0
    for row, (doc_id, ids) in zip(read, wanted, strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = write_token_files(docs.limit(0), str(tmp_path / "none"), FILES["word_bpe_49k.json"])
    assert read_token_files(spark, empty).count() == 0
