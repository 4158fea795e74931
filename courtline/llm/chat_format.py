"""Conversations as training text, with typed content parts and a loss mask.

A turn has a role and an array of parts. A part has a ``type`` (text, image,
audio or document; null and unknown types count as text), a ``text``, and for
attachments a ``ref`` and the sizes from which its tokens are counted. A
visitor per type turns each part into text: its own text, or a placeholder that
stands for the attachment.

The format is ``<turn:ROLE>CONTENT</turn>`` and a line end per turn. Inside
roles and texts ``\\``, ``<`` and ``>`` are written as ``\\b``, ``\\l`` and
``\\g``, so no text can be mistaken for a marker and everything reads back.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = ("struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>")
#: Tokens that a model spends on an attachment, from its sizes.
TOKENS = {
    "image": lambda part: F.ceil(part["width"] / 28) * F.ceil(part["height"] / 28),
    "audio": lambda part: F.ceil(part["seconds"] * 25),
    "document": lambda part: part["pages"].cast("long") * 1024,
}
_ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))
_END = "</turn>\n"


def escape(text: Column) -> Column:
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(_ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def text_part(text: Column) -> Column:
    """The parts of a turn that is one text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *(
        F.lit(None).cast(kind).alias(name) for name, kind in (
            ("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int")))))


def _visit(part: Column) -> Column:
    """(text, type, ref, tokens) of a part; an attachment's text is its placeholder."""
    tokens, kind = F.lit(None).cast("long"), F.lit("text")
    for name, count in TOKENS.items():
        own = part["type"] == name
        tokens = F.when(own, F.coalesce(count(part).cast("long"), F.lit(0))).otherwise(tokens)
        kind = F.when(own, F.lit(name)).otherwise(kind)
    return F.struct(
        F.when(tokens.isNull(), escape(F.coalesce(part["text"], F.lit("")))).otherwise(F.concat(F.lit("<"), kind, F.lit(">"))).alias("text"),
        kind.alias("type"), part["ref"].alias("ref"), tokens.alias("tokens"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, parts).

    Returns conv_id, n_turns, formatted, loss (start and length in code points
    of each text part of an assistant), attachments (type, ref, tokens and
    start of each placeholder, in order) and n_attachment_tokens. Turns are
    ordered by ``turn``, equal ones by role and content; every row is a turn.
    Rows without conv_id form one conversation. A null role is empty.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit("<turn:"), escape(role), F.lit(">"))
    rows = turns.select("conv_id", "turn", role.alias("role"), head.alias("head"),
                        F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), _visit).alias("parts"))
    rows = rows.withColumn("content", F.concat("head", F.array_join("parts.text", ""), F.lit(_END)))
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    rows = rows.select(
        "conv_id", "role", "content", "parts", "head", F.row_number().over(by_turn).alias("place"),
        (F.sum(F.length("content").cast("long")).over(by_turn.rowsBetween(Window.unboundedPreceding, 0))
         - F.length("content")).alias("start"))
    placed = F.transform("parts", lambda part, i: F.struct(
        (F.col("start") + F.length("head") + F.length(F.array_join(F.slice("parts.text", F.lit(1), i), ""))).alias("start"),
        F.length(part["text"]).cast("long").alias("length"), part["type"].alias("type"), part["ref"].alias("ref"),
        part["tokens"].alias("tokens"), (F.col("role") == "assistant").alias("learnt")))
    whole = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "content", placed.alias("parts")))).alias("turns"))
    parts = F.flatten("turns.parts")
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.content", "").alias("formatted"),
        F.transform(F.filter(parts, lambda p: p["learnt"] & (p["type"] == "text")),
                    lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"))).alias("loss"),
        F.transform(F.filter(parts, lambda p: p["type"] != "text"), lambda p: F.struct(
            p["type"].alias("type"), p["ref"].alias("ref"), p["tokens"].alias("tokens"), p["start"].alias("start"))).alias("attachments")
    ).withColumn("n_attachment_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda total, n: total + n))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text, as an array of (role, text).

    Placeholders stay in the text as they are.
    """
    turns = F.split(formatted, _END)
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda turn: F.struct(
        unescape(F.substring(F.substring_index(turn, ">", 1), 7, 2 ** 31 - 1)).alias("role"),
        unescape(turn.substr(F.length(F.substring_index(turn, ">", 1)) + 2, F.length(turn))).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(F.transform(loss, lambda span: unescape(
        formatted.substr((span["start"] + 1).cast("int"), span["length"].cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format text conversations (conv_id, turn, role, text) and read them back.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, each
    followed by a line end), loss_chars and loss_sha256 (the text under the
    loss mask), and formatted_chars.
    """
    formatted = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    return formatted.select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("learnt")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
