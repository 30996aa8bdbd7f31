r"""Chat turns as one training text with a loss mask, readable back without loss.

A turn is written ``<s>[role] text</s>``. A deterministic parser reads every turn back; where what
it finds differs from the source, the turn's text, and then also its role, is written with a
backslash after each ``<``, ``[``, ``]`` and ``\``, which breaks every control string and can be
undone. Ordinary turns stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, NAMED, CLOSE = "<s>[", "] ", "</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\]\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\]\\])\\", "$1")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    pieces = F.split(formatted, CLOSE, -1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substr(piece, F.lit(len(OPEN) + 1)), NAMED, 1)
        text = F.substr(piece, F.length(role) + len(OPEN) + len(NAMED) + 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(NAMED), text, F.lit(CLOSE))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` has the columns conv_id, turn, role and text; others are not read. A null role or text
    counts as an empty one, turns with the same number are ordered by role and text, and repeated
    rows are repeated turns. Rows without a conv_id form one conversation. ``loss_spans`` holds the
    start and end (exclusive, in characters from 0) of each text that the model learns to write.
    A conversation must fit one value (2 GB); only its own rows are gathered together.
    """
    role, text = F.col("role"), F.col("text")
    plain = _render(role, text)
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    escaped = _render(role, escape(text))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    rendered = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn(
            "piece",
            F.when(parse_turns(plain) == source, plain)
            .when(parse_turns(escaped) == source, escaped)
            .otherwise(_render(escape(role), escape(text))),
        )
        .withColumn("end", F.sum(F.length("piece")).over(in_order))
        .select(
            "conv_id", "end", "piece", (role == learned_role).alias("learned"),
            (F.col("end") - F.length("piece") + F.length(role) + len(OPEN) + len(NAMED)).alias("text_start"),
        )
    )
    pieces = F.sort_array(F.collect_list(F.struct("end", "piece", "learned", "text_start")))
    return rendered.groupBy("conv_id").agg(pieces.alias("pieces")).select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"),
        F.transform(
            F.filter("pieces", lambda p: p["learned"]),
            lambda p: F.struct(p["text_start"].alias("start"), (p["end"] - len(CLOSE)).alias("end")),
        ).alias("loss_spans"),
    )


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order, with nothing between."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))),
        "",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what is read back from the formatted text.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per turn), loss_chars
    and loss_sha256 (of the text under the loss mask) and formatted_chars.
    """
    read = parse_turns(F.col("formatted"))
    return (
        format_conversations(turns)
        .withColumn("turns", read)
        .withColumn("learned", learned_text(F.col("formatted"), F.col("loss_spans")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
