"""Conversations as training text with marked turns and a loss mask.

A turn is written as its start mark, role, line feed, text, end mark and line
feed. Words in a text that look like a mark must not start or end a turn. So
every written turn is parsed again, and where the parser doesn't give back what
was written, the turn is written anew with its marks escaped. Everything here
consists of column expressions, so texts never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LINE = "<|line|>"  # a line feed inside an escaped role
MARKS = r"\|(im_start|im_end|line)\|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without marks: each gets one ``~`` more after its ``<``."""
    return F.regexp_replace(text, f"<(~*){MARKS}", "<$1~|$2|>")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, f"<(~*)~{MARKS}", "<$1|$2|>")


def _head(role: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"))


def parsed(formatted: Column) -> Column:
    """Turns ``(role, text)`` of a formatted conversation, as they were before escaping.

    A turn that doesn't follow the grammar is null in the list."""
    def turn(written: Column, at: Column) -> Column:
        lead = F.when(at == 0, F.lit(START)).otherwise(F.lit("\n" + START))
        body = F.substring(written, F.length(lead) + 1, F.length(written))
        line = F.locate("\n", body)
        role = F.replace(F.substring(body, F.lit(1), line - 1), F.lit(LINE), F.lit("\n"))
        return F.when(written.startswith(lead) & (line > 0) & ~body.contains(START), F.struct(
            unescaped(role).alias("role"), unescaped(F.substring(body, line + 1, F.length(body))).alias("text")))

    written = F.split(formatted, re.escape(END))
    whole = F.element_at(written, -1).isin("", "\n")
    return F.transform(F.slice(written, F.lit(1), F.size(written) - F.when(whole, 1).otherwise(0)), turn)


def _settled(role: Column, text: Column) -> Column:
    """Role and text as they are written: the first form that parses back to the turn.

    The escaped form always does, as it holds no mark and escaping can be undone."""
    turn = F.array(F.struct(role.alias("role"), text.alias("text")))
    forms = [(role, text), (F.replace(escaped(role), F.lit("\n"), F.lit(LINE)), escaped(text))]
    tried = [F.when(parsed(F.concat(_head(r), t, F.lit(END + "\n"))) == turn, F.struct(r.alias("role"), t.alias("text")))
             for r, t in forms]
    return F.coalesce(*tried, F.raise_error(F.lit("a turn can't be written so that it is read back")).cast(
        "struct<role:string,text:string>"))


def format_chats(conversations: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns`` and ``segments``, a list of
    ``(text, trained)`` in order. The joined texts are the formatted conversation
    (:func:`formatted`); the trained ones, the texts of ``trained_role``, are its
    loss mask.

    Turns go by number, those without one first, equal numbers by role and text.
    A null role or text counts as empty. Turns without a ``conv_id`` form one
    conversation, and repeated rows are turns of their own. Other columns are
    left out. A conversation is one row, so it has to fit into a task's memory."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    turns = turns.withColumn("written", _settled(F.col("role"), F.col("text")))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "written")))

    def segments(turn: Column) -> Column:
        parts = ((_head(turn["written"]["role"]), False), (turn["written"]["text"], turn["role"] == trained_role), (END + "\n", False))
        return F.array(*[F.struct((F.lit(t) if isinstance(t, str) else t).alias("text"), F.lit(on).alias("trained"))
                         for t, on in parts])

    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def chat_report(conversations: DataFrame) -> DataFrame:
    """Digests of what is read back from every formatted conversation: its turns, and
    the text under its loss mask."""
    chats = format_chats(conversations).select("conv_id", "segments", formatted(F.col("segments")).alias("formatted"))
    turns = F.transform(parsed(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescaped(s["text"]))
    read = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), turns.alias("turns"),
                        F.array_join(trained, "").alias("loss"))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")
