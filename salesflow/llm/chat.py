"""Chat formatting with Spark expressions, and reading the formatted text back.

A block of the template holds adjacent turns of one role:

    <|turn|>assistant<|says|>first text<|+|>second text<|end|>

Inside roles and texts every ``<|`` is written ``<\\|``, with one more backslash
for each that already stands there, so no text can form a marker and reading
back removes exactly what was added.

A null role or text is an empty one.  Turns with equal numbers are ordered by
role and text; repeated rows are turns of their own.  Rows without a
conversation id form one conversation.  Other columns are ignored, and an empty
table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import let

TURN, SAYS, JOINT, END = "<|turn|>", "<|says|>", "<|+|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``formatted`` text."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def marked(ordered: Column) -> Column:
        def one(t: Column, i: Column) -> Column:
            opens = F.coalesce(F.get(ordered, i - 1)["role"] != t["role"], F.lit(True))
            closes = F.coalesce(F.get(ordered, i + 1)["role"] != t["role"], F.lit(True))
            head = F.when(opens, F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS))).otherwise(F.lit(JOINT))
            return F.concat(head, escape(t["text"]), F.when(closes, F.lit(END)).otherwise(F.lit("")))

        return F.array_join(F.transform(ordered, one), "")

    return chats.select("conv_id", let(F.col("turns"), marked).alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of ``role`` and ``text``."""

    def of_block(block: Column) -> Column:
        def of_parts(parts: Column) -> Column:
            role = unescape(F.substring(parts[0], len(TURN) + 1, 1 << 30))
            texts = F.split(parts[1], r"<\|\+\|>")
            return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

        return let(F.split(block, r"<\|says\|>"), of_parts)

    blocks = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda block: block != "")
    return F.flatten(F.transform(blocks, of_block))


def loss_text(turns: Column) -> Column:
    """What a model is trained to say: the assistant's texts, joined."""
    said = F.filter(turns, lambda t: t["role"] == "assistant")
    return F.array_join(F.transform(said, lambda t: t["text"]), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of every formatted conversation, taken from reading it back."""
    chats = format_chats(turns).withColumn("turns", read_turns(F.col("formatted")))
    chats = chats.withColumn("loss", loss_text(F.col("turns")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
