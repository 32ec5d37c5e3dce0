"""Chat conversations with typed content parts as training text, and back.

Turns are framed by control strings that start with ``<|``.  Texts and roles
are escaped, so no content can be taken for a control string, and reading the
formatted text back gives the original turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|im_start|>", "<|im_end|>"
# Parts other than text, and the placeholder each leaves in the text.
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
TRAINED_ROLE = "assistant"


def _escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _unescape(text: Column) -> Column:
    """Undo the escapes; splitting at doubled backslashes first leaves only single ones, which mark an escape."""
    pieces = F.transform(F.split(text, r"\\\\"), lambda p: F.replace(F.replace(p, F.lit("<\\|"), F.lit("<|")),
                                                                    F.lit("\\n"), F.lit("\n")))
    return F.array_join(pieces, "\\")


def _visit(part: Column) -> Column:
    """What a content part adds to the turn: its text with backslashes doubled, or a single backslash and its type."""
    text = F.replace(F.coalesce(part["text"], F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.when(part["type"].isin(*PLACEHOLDERS), F.concat(F.lit("\\["), part["type"], F.lit("]"))).otherwise(text)


def _flatten(parts: Column) -> Column:
    """The parts as one escaped text with placeholders.

    Control strings are escaped after the parts are joined, as neighbouring texts
    can form one.
    """
    def finish(piece: Column) -> Column:
        piece = F.replace(piece, F.lit("<|"), F.lit("<\\|"))
        for kind, placeholder in PLACEHOLDERS.items():
            piece = F.replace(piece, F.lit(f"\\[{kind}]"), F.lit(placeholder))
        return piece

    joined = F.array_join(F.transform(parts, _visit), "")
    return F.array_join(F.transform(F.split(joined, r"\\\\"), finish), "\\\\")


def text_part(text: Column) -> Column:
    """A text as the content parts of a turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("long").alias("tokens")))


def format_conversations(turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         parts_col: str = "parts") -> DataFrame:
    """Format each conversation for training.

    ``parts`` is an array of (type, text, ref, tokens).  Parts are flattened in
    order: text as it is, images, audio and documents as placeholders; parts of
    an unknown type count as text.  Returns per conversation ``conv_id``,
    ``segments`` (text and whether it is trained on; joined they are the
    formatted text), ``attachments`` (turn, type, ref, tokens, in the order of
    their placeholders) and ``attachment_tokens``, what those expand to.

    Turns are ordered by number, then role and content; repeated rows are
    repeated turns.  Null roles, parts and texts are empty.  Rows without an id
    form one conversation.  A conversation is one value, so its turns meet in
    one task; different conversations never do more than share one.
    """
    role = F.replace(_escape(F.coalesce(F.col(role_col).cast("string"), F.lit(""))), F.lit("\n"), F.lit("\\n"))
    parts = F.coalesce(F.col(parts_col), F.array())
    attached = F.transform(F.filter(parts, lambda p: p["type"].isin(*PLACEHOLDERS)),
                           lambda p: F.struct(F.col(turn_col).alias("turn"), p["type"].alias("type"),
                                              p["ref"].alias("ref"), p["tokens"].alias("tokens")))
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"),
                    _flatten(parts).alias("text"), attached.alias("attached"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(TURN), t["role"], F.lit("\n")).alias("text"), F.lit(False).alias("trained")),
        F.struct(t["text"].alias("text"), (t["role"] == TRAINED_ROLE).alias("trained")),
        F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("trained")))))
    attachments = F.flatten(F.transform("turns", lambda t: t["attached"]))
    return (turns.groupBy(F.col(id_col).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", segments.alias("segments"), attachments.alias("attachments"))
            .withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"),
                                                         lambda n, a: n + F.coalesce(a["tokens"], F.lit(0)))))


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) in a formatted conversation; placeholders stay as they are."""
    framed = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda t: t != "")
    return F.transform(framed, lambda t: F.struct(
        _unescape(F.substring_index(t, "\n", 1)).alias("role"),
        _unescape(F.substring_index(F.substr(t, F.locate("\n", t) + 1), END, 1)).alias("text")))


def trained_text(segments: Column) -> Column:
    """The original text of everything under the loss mask, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: _unescape(s["text"])), "")
