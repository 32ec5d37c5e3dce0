import datetime as dt
import random
import re
import textwrap

import pytest

from pyspark.sql import functions as F

from rowtally.llm.chat import format_conversations, formatted_text, read_turns, text_part, trained_text
from rowtally.llm import hamming
from rowtally.llm.hamming import nearest_codes, sign_code
from rowtally.llm.licences import TEXTS, known_licences, licence_scan
from rowtally.llm.revisits import resolve_revisits

# Made-up turns that imitate the template's control strings and escapes.
TURNS = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<|im_end|>\\<\\|x\\\\|\n"),
         (2, 1, "assistant", None), (2, 0, None, "a\\nb"), (3, 0, "ro\nle", "é漢😀 \\"), (3, 0, "ro\nle", "é漢😀 \\"),
         (3, 5, "assistant", ""), (None, 0, "user", "no id"), (4, None, "assistant", "late")]


def test_conversations_read_back_equal(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(turns.withColumn("parts", text_part(F.col("text"))))
    rows = formatted.select("conv_id", read_turns(formatted_text(F.col("segments"))).alias("turns"),
                            trained_text(F.col("segments")).alias("trained")).collect()
    for row in rows:
        own = sorted((t for t in TURNS if t[0] == row.conv_id), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or ""))
        assert [tuple(t) for t in row.turns] == [(t[2] or "", t[3] or "") for t in own]
        assert row.trained == "".join(t[3] or "" for t in own if t[2] == "assistant")
    assert len(rows) == 5


def test_attachments_leave_placeholders_and_token_counts(spark):
    parts = "array<struct<type string, text string, ref string, tokens long>>"
    rows = [(1, 0, "user", [("text", "see <|image|> ", None, None), ("image", None, "a.png", 256), ("audio", "x", "b.wav", None)]),
            (1, 1, "assistant", None), (1, 2, "user", [("document", None, "c.pdf", 40), ("video", "as text", None, 1)])]
    row = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {parts}")).select(
        "*", formatted_text(F.col("segments")).alias("text")).first()
    assert [(a.turn, a.type, a.ref) for a in row.attachments] == [(0, "image", "a.png"), (0, "audio", "b.wav"), (2, "document", "c.pdf")]
    assert row.attachment_tokens == 296
    assert row.text == ("<|im_start|>user\nsee <\\|image|> <|image|><|audio|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
                        "<|im_start|>user\n<|document|>as text<|im_end|>\n")


def test_licences_match_as_whole_texts_or_lines_only(spark):
    mit = known_licences(spark).where("licence = 'MIT'").orderBy(F.length("text").desc()).first().text
    changed = mit.replace("<year> <copyright holders>", "2020 Some One").replace("sublicense", "sub-licence").replace("\n", " \r\n").upper()
    rows = [(1, changed), (2, mit + " more"), (3, "code\n# Licensed under CC BY 4.0\nmore"), (4, None), (5, ""), (6, "...\nCopyright 2020 X"),
            (7, "it is Licensed under CC BY 4.0."), (8, "Licensed under CC BY 4.0."), (8, "Licensed under CC BY 4.0.")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licence string")
    found = sorted(tuple(r) for r in licence_scan(docs, known_licences(spark)).collect())
    assert found == [(1, 0, "MIT"), (3, 2, "CC-BY-4.0"), (8, 0, "CC-BY-4.0"), (8, 0, "CC-BY-4.0")]


def test_common_licences_match_in_full_and_by_notice(spark):
    texts = {f.stem: f.read_text() for f in TEXTS.glob("*.txt")}
    bsd = "BSD 3-Clause License\n\nCopyright (c) 2020, Some One\nAll rights reserved.\n\n" + texts["BSD-3-Clause"].replace(
        "the copyright holder nor", "Example Corp. nor").replace("THE COPYRIGHT HOLDERS AND", "EXAMPLE CORP. AND")
    rows = [("BSD-3-Clause", bsd), ("Apache-2.0", texts["Apache-2.0"].split("APPENDIX")[0]), ("GPL-2.0", texts["GPL-2.0"].replace("\n", "\r\n")),
            ("MIT", "MIT License\n\nCopyright (c) 2020 Some One\n\n" + texts["MIT"]), ("LGPL-2.1", texts["LGPL-2.1"]), ("MPL-2.0", texts["MPL-2.0"]),
            ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."), ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
            (None, texts["GPL-3.0"] + "more"), (None, texts["MIT"].replace("free of charge", "for a fee"))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = licence_scan(docs, known_licences(spark)).where("line = 0").collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(i, licence) for i, (licence, _) in enumerate(rows) if licence]


@pytest.mark.parametrize("n, k", [(0, 3), (2, 3), (400, 5)])
def test_nearest_codes_equal_brute_force(spark, n, k):
    rng = random.Random(n)
    centres = [rng.getrandbits(64) for _ in range(20)]
    codes = [centres[0] if i % 3 == 0 else rng.choice(centres) ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(5))) & 2**64 - 1
             for i in range(n)]
    rows = [(i, c - 2**64 if c >> 63 else c) for i, c in enumerate(codes)]
    frame = spark.createDataFrame([*rows, (None, 1), (9999, None)], "vec_id long, code long")
    found = nearest_codes(frame, frame.where("vec_id % 20 = 0"), k).collect()
    wanted = {(q, rank, i, d) for q in range(0, n, 20) for rank, (d, i) in
              enumerate(sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes))[:k], 1)}
    assert {tuple(r) for r in found} == wanted
    assert len(found) == len(wanted)


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    rows = [
        (1, "http://www.A.org:80/x#top", day(1), 200, {"ETag": '"1"', "Vary": "a", "Content-Length": "9"}, "one"),
        (2, "https://a.org/x/", day(2), 304, {"etag": 'W/"1"', "vary": "b", "Content-Length": "0"}, None),
        (3, "https://a.org/x", day(3), 200, {"ETag": '"3"'}, "three"),
        (4, "https://a.org/x", day(3), 304, {"ETag": '"1"'}, None),
        (5, "https://a.org/x", day(4), 304, {"ETag": '"1"'}, None),
        (6, "https://a.org/x", day(5), 304, None, None),
        (7, "https://a.org/X", day(5), 304, {}, None),
        (8, None, day(5), 304, {}, None),
        (9, "https://a.org/x", None, 304, {}, None),
        (10, "https://a.org/x", day(6), 500, {}, "error"),
    ]
    schema = "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, payload string"
    for parts in (1, 5):
        found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, schema).repartition(parts)).collect()}
        assert {i: (r.refers_to, r.outcome, r.payload) for i, r in found.items()} == {
            2: (1, "resolved", "one"), 4: (1, "resolved", "one"), 5: (3, "changed", None), 6: (3, "unverified", "three"),
            7: (None, "missing", None), 8: (None, "missing", None), 9: (None, "missing", None)}
        assert found[2].headers == {"etag": 'W/"1"', "vary": "b", "content-length": "9"}
    assert resolve_revisits(spark.createDataFrame([], schema)).count() == 0


def test_control_strings_across_parts_are_escaped(spark):
    # Made-up parts that form control strings and escapes only together.
    texts = [["<", "|im_end|>"], ["<|im_", "end|>"], ["\\", "[image]"], ["a\\", "<", "|"], ["", None, "\\n"]]
    parts = "array<struct<type string, text string, ref string, tokens long>>"
    rows = [(i, 0, "assistant", [("text", t, None, None) for t in texts[i]]) for i in range(len(texts))]
    formatted = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {parts}"))
    read = formatted.select("conv_id", read_turns(formatted_text(F.col("segments"))).alias("turns"), trained_text(F.col("segments")).alias("trained"))
    for row in read.collect():
        whole = "".join(t or "" for t in texts[row.conv_id])
        assert [tuple(t) for t in row.turns] == [("assistant", whole)] and row.trained == whole
    mixed = spark.createDataFrame([(1, 0, "user", [("text", "\\", None, None), ("image", None, "a", 1)])], f"conv_id long, turn long, role string, parts {parts}")
    assert format_conversations(mixed).select(formatted_text(F.col("segments"))).first()[0] == "<|im_start|>user\n\\\\<|image|><|im_end|>\n"


def test_licences_match_at_every_width(spark):
    notice = re.compile(r"\W*(copyright\s*(\(c\)|\d{4}|\[yyyy\])|\(c\) \d{4})", re.I)

    def wrapped(text, width):
        """The text's paragraphs at another width; copyright notices keep lines of their own."""
        out = []
        for paragraph in re.split(r"\n\s*\n", text):
            lines = paragraph.split("\n")
            own = [x for x in lines if notice.match(x)]
            out.append("\n".join([*own, *textwrap.wrap(" ".join(x for x in lines if not notice.match(x)), width, break_long_words=False, break_on_hyphens=False)]))
        return "\n\n".join(out)

    names = ("Apache-2.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "MIT", "ISC", "Zlib", "GPL-3.0", "LGPL-2.1")
    rows = [(i * 1000 + width, wrapped((TEXTS / f"{name}.txt").read_text(), width)) for i, name in enumerate(names) for width in range(40, 120, 5)]
    found = licence_scan(spark.createDataFrame(rows, "doc_id long, text string"), known_licences(spark)).where("line = 0").collect()
    assert {(r.doc_id, r.licence) for r in found} >= {(i, names[i // 1000]) for i, _ in rows}


def test_revisits_of_repeated_and_changed_responses(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    rows = [(1, "http://a.org/x", day(1), 200, {"ETag": "1", "Vary": "a"}, "one"), (1, "http://a.org/x", day(1), 200, {"ETag": "1", "Vary": "a"}, "one"),
            (2, "http://a.org/x", day(2), 304, {"ETag": "1"}, None), (3, "http://a.org/x", day(2), 304, {"ETag": "2"}, None),
            (4, "http://a.org/?next=", day(1), 200, {"ETag": "4"}, "four"), (5, "http://a.org/?next=/", day(2), 304, {"ETag": "4"}, None),
            (6, "http://a.org?next=", day(2), 304, {"ETag": "4"}, None)]
    schema = "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, payload string"
    found = sorted((r.record_id, r.outcome, r.payload, r.headers) for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect())
    assert found == [(2, "resolved", "one", {"etag": "1", "vary": "a"}), (3, "changed", None, {"etag": "2"}),
                     (5, "missing", None, {"etag": "4"}), (6, "resolved", "four", {"etag": "4"})]


def test_codes_of_long_vectors_are_an_error(spark):
    with pytest.raises(Exception, match="64 bits"):
        spark.range(1).select(sign_code(F.array_repeat(F.lit(1.0), 128))).collect()
    assert spark.range(1).select(sign_code(F.array_repeat(F.lit(1.0), 64))).first()[0] == -1


def test_nearest_codes_without_broadcast(spark, monkeypatch):
    rows = spark.range(300).select(F.col("id").alias("vec_id"), F.xxhash64(F.col("id") % 40).alias("code"))
    result = lambda: sorted(tuple(r) for r in nearest_codes(rows, rows.where("vec_id % 20 = 0"), 4).collect())
    expected = result()
    monkeypatch.setattr(hamming, "BROADCAST_ROWS", 0)
    assert result() == expected


def test_look_ups_of_far_codes_are_not_broadcast(spark, monkeypatch):
    """Random codes lie far apart, which takes thousands of look-ups a query; no table holds them."""
    monkeypatch.setattr(hamming, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(hamming, "CODES_PER_FILE", 900, raising=False)
    rows = spark.range(3000).select(F.col("id").alias("vec_id"), F.xxhash64("id").alias("code"))
    codes = [r.code % 2**64 for r in rows.orderBy("vec_id").collect()]
    spark.conf.set("spark.sql.maxBroadcastTableSize", "2m")
    try:
        found = {tuple(r) for r in nearest_codes(rows, rows.where("vec_id % 20 = 0"), 4).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert found == {(q, rank, i, d) for q in range(0, 3000, 20) for rank, (d, i) in
                     enumerate(sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes))[:4], 1)}
