"""Finding known licences by the digest of a canonical form of the whole text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtally.session import join_small

# Spellings that licence texts vary without a change of meaning: variant, canonical.  They are replaced inside words
# too, so "ise" covers "authorised"; no canonical spelling holds a variant.
SPELLINGS = (
    ("acknowledgement", "acknowledgment"), ("analogue", "analog"), ("cancelled", "canceled"), ("centre", "center"),
    ("favour", "favor"), ("fulfill", "fulfil"), ("holder", "owner"), ("https", "http"), ("isation", "ization"),
    ("ise", "ize"), ("labour", "labor"), ("licence", "license"), ("willful", "wilful"),
)

# Names of owners stand between these canonical phrases and do not count.
_OWNERS = (r"(softwareisprovidedby|softwareisprovidedasisand|neitherthenameof|innoeventshall).{1,200}?"
           r"(?=asis|disclaims|northenamesof|beliable)")

# One file per wording, named after the licence; what follows "_" tells several wordings apart.
TEXTS = Path(__file__).with_name("licence_texts")

# Short licences are kept from their first sentence on; these titles may precede it.
TITLES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "BSD 0-Clause License", "0BSD License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "BSD 2-Clause Simplified License", "BSD License",
                     "The BSD License", "Simplified BSD License", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "BSD 3-Clause New or Revised License",
                     "BSD License", "The BSD License", "New BSD License", "Modified BSD License"),
    "BSL-1.0": ("Boost Software License - Version 1.0 - August 17th, 2003", "Boost Software License 1.0"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"),
    "MIT": ("MIT License", "The MIT License", "MIT License (MIT)", "The MIT License (MIT)", "The MIT License (Expat)"),
    "Unlicense": ("The Unlicense", "Unlicense"),
    "Zlib": ("zlib License", "The zlib License", "The zlib/libpng License"),
}

# Addresses of the Free Software Foundation over the years, which its licences quote.
_ADDRESS = re.compile(r"51 Franklin (St|Street), Fifth Floor,?\s+Boston,\s+MA\s+02110-1301,?\s+USA")
_ADDRESSES = ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
              "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA", "675 Mass Ave, Cambridge, MA 02139, USA")

_GNU = (("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")), ("AGPL", "GNU Affero General Public License", ("3.0",)),
        ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")), ("LGPL", "GNU Library General Public License", ("2.0",)),
        ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")))
_VERSIONED = (("Apache", "Apache License", ("1.1", "2.0")), ("MPL", "Mozilla Public License", ("1.0", "1.1", "2.0")),
              ("EPL", "Eclipse Public License", ("1.0", "2.0")), ("BSL", "Boost Software License", ("1.0",)),
              ("OFL", "SIL Open Font License", ("1.0", "1.1")))
_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
            ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
_SUBJECTS = ("", *(f"{s} is " for s in ("This work", "This software", "This program", "This project", "This code", "This file")))
_VERBS = ("licensed under", "released under", "distributed under", "licensed under the terms of", "released under the terms of",
          "distributed under the terms of")


def _names() -> Iterator[tuple[str, str]]:
    """Licences and what notices call them."""
    for licence, titles in TITLES.items():
        for title in titles:
            name = title.removeprefix("The ")
            if name != "BSD License":  # alone, this names several licences
                yield licence, f"the {name}"
    for prefix, name, versions in _GNU + _VERSIONED:
        for version in versions:
            for number in {version, version.removesuffix(".0")}:
                for form in (f"the {name}, version {number}", f"the {name} {number}", f"the {name} v{number}"):
                    yield f"{prefix}-{version}", form
    for short, name in _COMMONS:
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            for form in (f"CC {short} {version}", f"Creative Commons {name} {version}"):
                for words in (form, f"{form} License", f"{form} {'International' if version == '4.0' else 'Unported'} License"):
                    yield f"CC-{short}-{version}", words
                    yield f"CC-{short}-{version}", f"the {words}"
    yield from (("CC0-1.0", "CC0 1.0"), ("CC0-1.0", "CC0 1.0 Universal"))


def notices() -> Iterator[tuple[str, str]]:
    """Licences and one-line notices that stand for them."""
    names = list(_names())
    for licence, name in names:
        for subject in _SUBJECTS:
            for verb in _VERBS:
                yield licence, f"{subject}{verb} {name}."
    for licence in {n[0] for n in names} | {f.stem.split("_")[0] for f in TEXTS.glob("*.txt")}:
        for suffix in ("", "-only", "-or-later", "+") if licence.startswith(("GPL", "LGPL", "AGPL", "GFDL")) else ("",):
            yield licence, f"SPDX-License-Identifier: {licence}{suffix}"


def full_texts() -> Iterator[tuple[str, str]]:
    """Licences and their full texts, with and without the parts that copies leave out."""
    for file in sorted(TEXTS.glob("*.txt")):
        licence, text = file.stem.split("_")[0], file.read_text(encoding="utf-8")
        for title in ("", *TITLES.get(licence, ())):
            for reserved in ("", "All rights reserved.") if licence in TITLES else ("",):
                for address in _ADDRESSES if _ADDRESS.search(text) else ("",):
                    whole = f"{title}\n{reserved}\n{_ADDRESS.sub(address, text)}"
                    yield licence, whole
                    terms, end, _ = whole.partition("END OF TERMS AND CONDITIONS")
                    if end:  # without the advice on how to apply the terms
                        yield licence, terms
                        yield licence, terms + end


# A line that states who holds the copyright: a sign, a year or a name follows.  Terms that wrap to a line which
# begins with "copyright notice" or "(c) You must" stay.
_NOTICE = (r"(?md)^[^\w\n]*(?:(?i:copyright)\s*(?:(?i:\(c\))|©|[<\[{]?(?:\d{4}|(?i:yyyy|year)\b))|©|(?i:\(c\))[ \t]*\d{4}"
           r"|Copyright (?:by )?(?:[Tt]he )?(?!Holder|Notice|Owner|Licen|Law|Act|Statement)[A-Z][a-z]).*$")


def canonical_lines(text: Column) -> Column:
    """A text's lines without copyright notices, letter case, punctuation, blanks and spelling variants.

    Line breaks become single newlines, so lines keep their numbers.
    """
    lines = F.replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    kept = F.regexp_replace(lines, _NOTICE, "")
    words = F.regexp_replace(F.lower(kept), r"[^\p{L}\p{N}\n]+", " ")  # blanks keep variants from arising between words
    for variant, canonical in SPELLINGS:
        words = F.replace(words, F.lit(variant), F.lit(canonical))
    return F.replace(words, F.lit(" "), F.lit(""))


def joined_lines(lines: Column) -> Column:
    """Canonical lines as one text: where lines break does not count."""
    return F.replace(lines, F.lit("\n"), F.lit(""))


def without_owners(canonical: Column) -> Column:
    """A canonical text without the owners' names that licences quote in their terms."""
    quotes = canonical.contains("softwareisprovided") | canonical.contains("neitherthenameof")
    return F.when(quotes, F.regexp_replace(canonical, _OWNERS, "$1")).otherwise(canonical)


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licence texts and notices."""
    return spark.createDataFrame([*full_texts(), *notices()], "licence string, text string")


def licence_scan(texts: DataFrame, known: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 licence_col: str = "licence", licence_text_col: str = "text") -> DataFrame:
    """Find texts, and single lines of texts, that are a known licence or notice as a whole.

    Returns one row per match: ``doc_id``, ``line`` (0: the whole text, else the
    line's number from 1) and ``licence``.  Several identifiers of one canonical
    text give a row each; repeated rows match as often as they occur.  Null and
    empty texts, and texts of nothing but punctuation or copyright lines, match
    nothing.
    """
    digest = F.sha2(without_owners(F.col("canonical")), 256)
    wanted = (known.select(F.col(licence_col).alias("licence"),
                           joined_lines(canonical_lines(F.col(licence_text_col))).alias("canonical"))
              .where("canonical != ''").select("licence", digest.alias("digest")).distinct())
    units = F.when(F.size("lines") > 1, F.concat(F.array("whole"), "lines")).otherwise(F.array("whole"))
    found = (texts.select(F.col(id_col).alias("doc_id"), canonical_lines(F.col(text_col).cast("string")).alias("text"))
             .select("doc_id", joined_lines(F.col("text")).alias("whole"), F.split("text", "\n").alias("lines"))
             .select("doc_id", F.posexplode(units).alias("line", "canonical")).where("canonical != ''")
             .select("doc_id", "line", digest.alias("digest")))
    return join_small(found, wanted, "digest").select("doc_id", "line", "licence")
