"""Conversations as training text with a loss mask, in Spark expressions only.

Each conversation becomes one string. Neighbouring turns of one role form one
block::

    <|turn|>user<|text|>first<|next|>second<|end|><|turn|>assistant<|text|>answer<|end|>

A text may itself contain control strings of this or another chat template.
They get one backslash after their first character, which reading back removes,
so a stored text can neither end its turn nor fake one, and nothing is lost.

Defined cases: a null role or text is empty; turns of one conversation are
ordered by turn number (null first), then role and text; repeated rows are
repeated turns; a null conversation id is a conversation of its own; other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"

# What follows the first character of a control string: this template's "<|", and
# the sentence, instruction and system marks of other public chat templates.
_REST = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, segments, formatted`` for ``turns(conv_id, turn, role, text)``.

    ``segments`` holds the formatted string in pieces ``(text, loss)``; the loss
    mask is set on the texts of ``trained_role`` alone.
    """
    said = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    positions = F.sequence(F.lit(0), F.size("turns") - 1)
    opening = F.filter(
        positions, lambda i: (i == 0) | (F.col("turns")[i]["role"] != F.col("turns")[F.greatest(i - 1, F.lit(0))]["role"])
    )
    blocks = F.transform(
        "starts",
        lambda start, k: F.struct(
            F.col("turns")[start]["role"].alias("role"),
            F.slice("turns", start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start)["text"].alias("texts"),
        ),
    )

    def piece(text: Column | str, loss: Column | bool) -> Column:
        return F.struct(
            (F.lit(text) if isinstance(text, str) else text).alias("text"),
            (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"),
        )

    def rendered(block: Column) -> Column:
        head = F.concat(F.lit(TURN), escape(block["role"]), F.lit(TEXT))
        body = F.flatten(
            F.transform(
                block["texts"],
                lambda text, i: F.array(
                    piece(F.when(i == 0, head).otherwise(F.lit(NEXT)), False),
                    piece(escape(text), block["role"] == trained_role),
                ),
            )
        )
        return F.concat(body, F.array(piece(END, False)))

    return (
        collected.withColumn("starts", opening)
        .select("conv_id", blocks.alias("blocks"))
        .select("conv_id", F.flatten(F.transform("blocks", rendered)).alias("segments"))
        .select("conv_id", "segments", F.array_join(F.col("segments")["text"], "").alias("formatted"))
    )


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns that a formatted conversation holds."""

    def literal(mark: str) -> str:
        return mark.replace("|", r"\|")

    def turns(block: Column) -> Column:
        parts = F.split(block, literal(TEXT))
        texts = F.split(F.regexp_replace(parts[1], literal(END) + r"\z", ""), literal(NEXT))
        return F.transform(texts, lambda text: F.struct(unescape(parts[0]).alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, literal(TURN))
    return F.flatten(F.transform(F.slice(blocks, 2, F.greatest(F.size(blocks) - 1, F.lit(0))), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what its formatted text gives back.

    Comparing them with digests of the source rows proves the format lossless.
    """
    learned = F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""
    )
    return (
        format_conversations(turns)
        .select(
            "conv_id",
            read_turns(F.col("formatted")).alias("read"),
            learned.alias("learned"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            F.size("read").cast("long").alias("n_turns"),
            F.sha2(
                F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256
            ).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
