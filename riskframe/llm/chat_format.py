"""Format conversations for training, and read them back.

A block holds the consecutive turns of one speaker::

    <|user|>first text<|next|>second text<|end|>

Control strings inside a text get a backslash after their first character; one
that already has backslashes there gets one more.  Taking one away restores
the text, so formatting loses nothing.  The control strings of other common
templates are escaped too, since texts often carry them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT, END = "<|next|>", "<|end|>"
# What follows the first character of a control string: <| <s> </s> [INST] [/INST]
_CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + _CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` and ``formatted``.

    Concatenated, the segments' texts are ``formatted``; ``loss`` marks those a
    model learns from, the texts of role ``learn_from``.  Turns are ordered by
    turn, then role and text, so that equal turn numbers give one fixed result.
    Null texts and roles count as empty; turns without a number come first; rows
    without a conversation id form one conversation of their own.
    """
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def role_at(i: Column) -> Column:
        return F.element_at("turns", i)["role"]

    starts = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (i == 1) | (role_at(i) != role_at(F.greatest(i - 1, F.lit(1)))),
    )
    merged = sorted_turns.withColumn("starts", starts).select(
        "conv_id",
        F.transform(
            "starts",
            lambda start, k: F.struct(
                role_at(start).alias("role"),
                F.transform(
                    F.slice("turns", start, F.coalesce(F.get("starts", k + 1), F.size("turns") + 1) - start),
                    lambda t: t["text"],
                ).alias("texts"),
            ),
        ).alias("blocks"),
    )

    def mark(text: Column) -> Column:
        return F.struct(text.alias("text"), F.lit(False).alias("loss"))

    def segments(block: Column) -> Column:
        texts = F.flatten(F.transform(block["texts"], lambda text, i: F.array(
            mark(F.when(i == 0, F.concat(F.lit("<|"), F.url_encode(block["role"]), F.lit("|>"))).otherwise(NEXT)),
            F.struct(escape(text).alias("text"), (block["role"] == learn_from).alias("loss")),
        )))
        return F.concat(texts, F.array(mark(F.lit(END))))

    return merged.select("conv_id", F.flatten(F.transform("blocks", segments)).alias("segments")).select(
        "conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted")
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns (role, text) of each formatted conversation and the text it is learned from."""
    blocks = F.filter(F.split("formatted", r"<\|end\|>", -1), lambda block: block != "")

    def turns(block: Column) -> Column:
        role = F.url_decode(F.regexp_extract(block, r"^<\|([^|]*)\|>", 1))
        body = F.regexp_replace(block, r"^<\|[^|]*\|>", "")
        return F.transform(
            F.split(body, r"<\|next\|>", -1),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return formatted.select(
        "conv_id", "formatted", F.flatten(F.transform(blocks, turns)).alias("turns"),
        F.array_join(learned, "").alias("learned"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what the formatted conversations hold when read back."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_conversations(formatted).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
