"""Chat formatting: one string per conversation, with a loss mask, by Spark expressions.

The turns of a conversation are collected as structs and sorted; neighbours of the same
role are merged into one marked block. Control strings inside texts are escaped so that
only the template's own marks end a turn, and can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A block reads: TURN role TEXT text, then NEXT text for each merged turn, then END.
TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"

# What may follow "<" or "[" in a control string of this template or of common others.
CONTROL = r"\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>"


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string.

    Strings that already look escaped get one more, so ``unescape`` restores any text.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*+)(?={CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*+)(?={CONTROL})", r"$1$2")


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """Format conversations given as rows of conv_id, turn, role and text.

    Returns conv_id, formatted, and loss_spans: an array of (start, length) in characters
    of ``formatted`` from 0, one for each text of the role ``learn``, without any mark.
    Null texts and roles are empty. Null turn numbers come first; repeated turn numbers
    are ordered by role and text, and all are kept. A null conv_id is one conversation.
    Other columns are not read.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    every = F.col("_turns")

    def part(turn: Column, i: Column) -> Column:
        joins = F.get(every, i - 1)["role"].eqNullSafe(turn["role"])
        goes_on = F.get(every, i + 1)["role"].eqNullSafe(turn["role"])
        return F.struct(
            F.when(joins, F.lit(NEXT))
            .otherwise(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT)))
            .alias("before"),
            escape(turn["text"]).alias("body"),
            F.when(goes_on, empty).otherwise(F.lit(END)).alias("after"),
            (turn["role"] == learn).alias("learn"),
        )

    def add(state: Column, part: Column) -> Column:
        start, length = state["at"] + F.length(part["before"]), F.length(part["body"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct(
            (start + length + F.length(part["after"])).alias("at"),
            F.when(part["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    nothing = F.struct(
        F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")
    )
    return grouped.select("conv_id", F.transform(every, part).alias("_parts")).select(
        "conv_id",
        F.array_join(
            F.transform("_parts", lambda p: F.concat(p["before"], p["body"], p["after"])), ""
        ).alias("formatted"),
        F.aggregate("_parts", nothing, add)["spans"].alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array<struct<role, text>>, as they were."""

    def pieces(text: Column, mark: str) -> Column:
        return F.split(text, mark.replace("|", r"\|"), -1)

    def block(text: Column) -> Column:
        halves = pieces(text, TEXT)
        body = F.element_at(halves, 2)
        texts = pieces(F.substring(body, F.lit(1), F.length(body) - len(END)), NEXT)
        role = unescape(F.element_at(halves, 1))
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = pieces(formatted, TURN)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), block))


def read_learned(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    texts = F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))
    return F.array_join(texts, "")
