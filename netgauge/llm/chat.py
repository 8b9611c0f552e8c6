r"""Chat conversations as training text, with the assistant's words marked for the loss.

A message is ``<|im_start|>role<|im_sep|>text<|im_end|>``. Adjacent turns of one
role form one message, their texts set apart by ``<|im_turn|>``. Inside roles
and texts a backslash is doubled and ``<|`` becomes ``<\|``, so no text can
start a control string, and ``unescaped`` gives the text back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, TURN, END = "<|im_start|>", "<|im_sep|>", "<|im_turn|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """``text`` without control strings; null becomes empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(text, F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments``.

    ``segments`` (text, in_loss) join to ``formatted``; those in the loss hold
    the texts of ``learn_role``. ``turns`` has conv_id, turn, role and text, and
    other columns are ignored. Turns are ordered by turn, ties by role and text;
    repeated rows stay. Null roles and texts count as empty, a null turn comes
    first, and null conv_ids form one conversation.
    """
    rows = turns.select("conv_id", F.struct("turn", escaped(F.col("role")).alias("role"), escaped(F.col("text")).alias("text")).alias("t"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    # Positions where the role changes, then the turns between two such positions as one message.
    firsts = gathered.withColumn(
        "firsts",
        F.expr("filter(sequence(0, size(turns) - 1), i -> i = 0 or turns[i].role != turns[greatest(i - 1, 0)].role)"),
    )
    messages = firsts.select(
        "conv_id",
        F.expr(
            """transform(firsts, (f, i) -> struct(
                 turns[f].role as role,
                 transform(slice(turns, f + 1, coalesce(get(firsts, i + 1), size(turns)) - f), t -> t.text) as texts))"""
        ).alias("messages"),
    )

    def segment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    def message(m: Column) -> Column:
        off, learnt = F.lit(False), m["role"] == F.lit(learn_role)
        head = segment(F.concat(F.lit(START), m["role"], F.lit(SEP)), off)
        texts = F.transform(
            m["texts"],
            lambda t, i: F.array(segment(F.when(i > 0, F.lit(TURN)).otherwise(F.lit("")), off), segment(t, learnt)),
        )
        return F.concat(F.array(head), F.flatten(texts), F.array(segment(F.lit(END), off)))

    return messages.select("conv_id", F.flatten(F.transform("messages", message)).alias("segments")).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"
    )


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` (role, text), read back from the formatted text alone."""

    def turns(message: Column) -> Column:
        parts = F.split(message, "<\\|im_sep\\|>", 2)
        role = unescaped(F.substring(parts[0], len(START) + 1, 1 << 30))
        return F.transform(
            F.split(parts[1], "<\\|im_turn\\|>", -1),
            lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")),
        )

    messages = F.split("formatted", "<\\|im_end\\|>", -1)
    return formatted.withColumn("turns", F.flatten(F.transform(F.slice(messages, 1, F.size(messages) - 1), turns)))
