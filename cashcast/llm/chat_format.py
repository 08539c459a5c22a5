"""Conversations as single training texts with a mask of what to learn.

A block of turns by one role reads

    <|im_start|>role<|im_sep|>text<|im_end|>

and adjacent turns of the same role share a block, their texts parted by <|im_sep|>. Inside
roles and texts a backslash is put after the "<" of every "<|" (and of every "<", backslashes
and "|"), so no text can imitate a control string and taking one backslash out restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text", learn: str = "assistant") -> DataFrame:
    """One row per conversation: its id, formatted (the whole text) and segments.

    segments are the pieces of the formatted text in order, each with learn: true for texts of
    the role to learn from, false for all markup and other texts. Null roles and texts count as
    empty. Turns are in order of their number, null first, then of role and text, so ties and
    repeated rows have a fixed order and each is a turn. Rows with a null id form one
    conversation. Other columns are dropped. All turns of one conversation meet in one task,
    since they end up in one value.
    """
    turn = F.struct(
        F.col(order).alias("at"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    rows = turns.select(F.col(conversation).alias(conversation), turn.alias("turn"))
    rows = rows.groupBy(conversation).agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    # Where each block of one role starts, and where the next one does.
    first = F.filter(
        F.sequence(F.lit(0), F.size("turns") - 1),
        lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]),
    )
    rows = rows.withColumn("first", first)
    blocks = F.transform("first", lambda at, i: F.slice("turns", at + 1, F.coalesce(F.get("first", i + 1), F.size("turns")) - at))
    rows = rows.withColumn("blocks", blocks)

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learn"))

    def of_block(block: Column) -> Column:
        who = F.get(block, F.lit(0))["role"]
        head = F.array(segment(F.concat(F.lit(START), escaped(who)), F.lit(False)))
        texts = F.transform(block, lambda t: F.array(segment(F.lit(SEPARATOR), F.lit(False)), segment(escaped(t["text"]), who == learn)))
        return F.concat(head, F.flatten(texts), F.array(segment(F.lit(END), F.lit(False))))

    rows = rows.withColumn("segments", F.flatten(F.transform("blocks", of_block)))
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    return rows.select(conversation, whole.alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of role and text, merged blocks parted again."""
    def of_block(block: Column) -> Column:
        parts = F.split(F.substring(block, F.lit(1), F.length(block) - len(END)), SEPARATOR.replace("|", r"\|"), -1)
        who = unescaped(F.get(parts, F.lit(0)))
        return F.transform(F.slice(parts, F.lit(2), F.size(parts) - 1), lambda t: F.struct(who.alias("role"), unescaped(t).alias("text")))

    blocks = F.split(formatted, START.replace("|", r"\|"), -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks) - 1), of_block))


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What a reader gets back from formatted conversations, as counts and hashes.

    n_turns and turns_sha256 (of role, line feed, text, line feed per turn) cover all turns;
    loss_chars and loss_sha256 the text to learn from; formatted_chars the formatted text.
    """
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescaped(s["text"]))
    rows = formatted.withColumns({"turns": turns, "learned": F.array_join(learned, "")})
    return rows.select(
        conversation,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
