"""Chat logs as training text with a loss mask.

A log row is an event of a conversation.  ``message`` opens a message, ``delta``
adds streamed text to it, ``edit`` replaces what it holds so far, and
``regenerate`` empties it for a new answer; a message that gets none is dropped.
Rows are taken by turn; rows of one turn by role and text.  A log without a ``kind`` column holds messages only.

Assistant messages are rendered as ``<s>text</s>`` and all others as
``[INST]role``, a line break, ``text[/INST]``.  Where a text holds one of these
marks, a backslash inside breaks it up; one more is added where some are there
already, so reading takes one away and gives back the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEXT_TURN = r"(?=<s>|\[INST\])"
OPEN_USER, CLOSE_USER, OPEN_REPLY, CLOSE_REPLY = "[INST]", "[/INST]", "<s>", "</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\[/?|</?)(\\*)(INST\]|s>)", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\[/?|</?)\\(\\*)(INST\]|s>)", r"$1$2$3")


def final_messages(log: DataFrame) -> DataFrame:
    """``conv_id``, ``n`` (order), ``role`` and ``text`` of the messages that the events leave.

    A null role or text counts as an empty one.
    """
    kind = F.coalesce("kind", F.lit("message")) if "kind" in log.columns else F.lit("message")
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    events = (
        log.select("conv_id", "turn", role, text, kind.alias("kind"))
        .withColumn("at", F.row_number().over(order))
        .withColumn("n", F.sum(F.when(F.col("kind") == "message", 1).otherwise(0)).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    last_edit = F.coalesce(F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("at"))), F.lit(0))
    added = F.when(F.col("kind") == "regenerate", "").otherwise(F.col("text"))
    parts = F.sort_array(F.collect_list(F.struct("at", added.alias("text"))))
    return (
        events.groupBy("conv_id", "n")
        .agg(F.min_by("role", "at").alias("role"), parts.alias("parts"), last_edit.alias("from"), (F.max_by("kind", "at") == "regenerate").alias("dropped"))
        .where(~F.col("dropped"))
        .select("conv_id", "n", "role", F.array_join(F.transform(F.filter("parts", lambda p: p["at"] >= F.col("from")), lambda p: p["text"]), "").alias("text"))
    )


def format_chats(log: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` text and ``loss_spans``, the assistant texts in it.

    Spans count characters from 0, with their end left out.
    """
    reply = F.col("role") == "assistant"
    opening = F.when(reply, F.lit(OPEN_REPLY)).otherwise(F.concat(F.lit(OPEN_USER), F.url_encode("role"), F.lit("\n")))
    closing = F.when(reply, F.lit(CLOSE_REPLY)).otherwise(F.lit(CLOSE_USER))
    before = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    turns = (
        final_messages(log)
        .withColumn("turn", F.concat(opening, escape(F.col("text")), closing))
        .withColumn("start", F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)))
        .withColumn("end", F.col("start") + F.length("turn"))
        .withColumn("span", F.when(reply, F.struct((F.col("start") + len(OPEN_REPLY)).alias("start"), (F.col("end") - len(CLOSE_REPLY)).alias("end"))))
    )
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("n", "turn", "span"))).alias("turns")).select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (``role`` and ``text``) that a formatted conversation holds."""

    def turn(t: Column) -> Column:
        line_break = F.instr(t, "\n")
        reply = t.startswith(OPEN_REPLY)
        role = F.when(reply, F.lit("assistant")).otherwise(
            F.url_decode(t.substr(F.lit(len(OPEN_USER) + 1), line_break - len(OPEN_USER) - 1))
        )
        text = F.when(
            reply, t.substr(F.lit(len(OPEN_REPLY) + 1), F.length(t) - len(OPEN_REPLY + CLOSE_REPLY))
        ).otherwise(t.substr(line_break + 1, F.length(t) - line_break - len(CLOSE_USER)))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.split(formatted, NEXT_TURN), turn)


def chat_digests(log: DataFrame) -> DataFrame:
    """Formats every conversation and reads it back: turns, and all text under the loss mask, as digests."""
    hashed = lambda text: F.sha2(text.cast("binary"), 256)
    masked = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["end"] - s["start"])))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        format_chats(log)
        .select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("loss"))
        .select(
            "conv_id",
            F.size("turns").cast("bigint").alias("n_turns"),
            hashed(F.array_join(lines, "")).alias("turns_sha256"),
            F.length("loss").cast("bigint").alias("loss_chars"),
            hashed(F.col("loss")).alias("loss_sha256"),
            F.length("formatted").cast("bigint").alias("formatted_chars"),
        )
    )
