"""Chat transcripts as training text, with Spark expressions only.

A conversation becomes ``<|im_start|>role<|im_sep|>text<|im_end|>`` blocks.
Adjacent turns of one role share a block, with ``<|im_more|>`` between their
texts, so the turns can be read back as they were.  Control strings inside
roles and texts are escaped: ``<|`` gets a backslash in between (and one more
where backslashes stand there already), which is undone on reading.

The result is a list of segments, each with a flag: the loss counts for the
assistant's texts alone, never for markers or other roles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, MORE, END = "<|im_start|>", "<|im_sep|>", "<|im_more|>", "<|im_end|>"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chats(conversations: DataFrame) -> DataFrame:
    """``conv_id, segments`` (an array of ``text, loss``) for every conversation.

    Turns are ordered by ``turn`` (nulls first), ties by role and text; all
    repeated rows stay.  A null text or role counts as empty, and rows with a
    null ``conv_id`` form one conversation.
    """
    rows = conversations.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def role(at: Column) -> Column:
        return F.get("turns", at)["role"]

    def segments(turn: Column, at: Column) -> Column:
        joined, last = turn["role"].eqNullSafe(role(at - 1)), ~turn["role"].eqNullSafe(role(at + 1))
        opening = F.when(joined, F.lit(MORE)).otherwise(F.concat(F.lit(START), escape(turn["role"]), F.lit(SEPARATOR)))
        part = [(opening, F.lit(False)), (escape(turn["text"]), turn["role"] == LEARNT_ROLE),
                (F.when(last, F.lit(END)).otherwise(F.lit("")), F.lit(False))]
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in part))

    return turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def joined_text(segments: Column) -> Column:
    """The whole training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_chats(formatted: Column) -> Column:
    """Turns of a formatted conversation: an array of ``role, text``, the inverse of the formatting."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>", -1), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.substring(block, F.lit(len(START) + 1), F.length(block)), r"<\|im_sep\|>", -1)
        return F.transform(F.split(parts[1], r"<\|im_more\|>", -1), lambda text: F.struct(
            unescape(parts[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and describe what was read.

    ``conv_id, n_turns, turns_sha256`` (over role and text of each turn, a new
    line after each), ``loss_chars, loss_sha256`` (over the text that the loss
    counts for) and ``formatted_chars``.
    """
    chats = format_chats(conversations).select("conv_id", "segments", joined_text(F.col("segments")).alias("formatted"))
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = chats.select("conv_id", read_chats(F.col("formatted")).alias("turns"),
                        F.array_join(learnt, "").alias("learnt"), F.length("formatted").alias("size"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learnt").cast("bigint").alias("loss_chars"),
                       F.sha2("learnt", 256).alias("loss_sha256"), F.col("size").cast("bigint").alias("formatted_chars"))
