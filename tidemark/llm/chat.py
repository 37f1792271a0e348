"""Chat formatting: one training string per conversation, built by column expressions only.

A conversation reads ``<|start|>role<|text|>words<|end|>`` for each speaker.
Neighbouring turns of one role share a block, joined by ``<|next|>``.  Control
strings inside texts are escaped by a backslash after their first character, so
no text can open or close a turn and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

# Starts of control strings: this template's, and the common ones of other chat models.
CONTROL = r"(\||/?s>|<?/?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


def format_chats(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with ``formatted`` and its ``segments``.

    ``segments`` (text, loss) concatenate to ``formatted``; ``loss`` marks the
    words to learn from, those of ``learn_role``.  Turns are ordered by
    ``turn``, ties by role and text; repeated rows stay.  A NULL role or text
    counts as empty; turns without ``conv_id`` form one conversation.  Other
    columns are dropped.  A conversation becomes one row, so it must fit a task.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct(F.col("turn"), role.alias("role"), text.alias("text")))).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        same = (i > 0) & (F.element_at("turns", F.greatest(i, F.lit(1)))["role"] == t["role"])
        opening = F.concat(F.when(i > 0, F.lit("<|end|>")).otherwise(F.lit("")),
                           F.lit("<|start|>"), escape(t["role"]), F.lit("<|text|>"))
        return F.array(F.struct(F.when(same, F.lit("<|next|>")).otherwise(opening).alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(t["text"]).alias("text"), (t["role"] == F.lit(learn_role)).alias("loss")))

    end = F.array(F.struct(F.lit("<|end|>").alias("text"), F.lit(False).alias("loss")))
    chats = chats.select("conv_id", F.concat(F.flatten(F.transform("turns", pieces)), end).alias("segments"))
    return chats.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_chats(chats: DataFrame) -> DataFrame:
    """Add ``turns`` (role, text) as read back from ``formatted``."""
    def block(b: Column) -> Column:
        cut = F.split(b, r"<\|text\|>")
        return F.transform(F.split(F.element_at(cut, 2), r"<\|next\|>"),
                           lambda t: F.struct(unescape(F.element_at(cut, 1)).alias("role"), unescape(t).alias("text")))

    blocks = F.split(F.regexp_replace("formatted", r"^<\|start\|>|<\|end\|>$", ""), r"<\|end\|><\|start\|>")
    return chats.withColumn("turns", F.flatten(F.transform(blocks, block)))


def digest_chats(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and return counts and SHA-256 digests of turns and learned text."""
    chats = read_chats(format_chats(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return (chats.withColumn("learned", learned)
                 .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                         F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                         F.length("formatted").cast("long").alias("formatted_chars")))


def run_format_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every conversation of the table, read back from its formatted text."""
    return digest_chats(read_table(spark, folder, "conversations"))
