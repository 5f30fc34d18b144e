"""Training examples from conversations: one for every assistant turn.

An example is the formatted conversation up to and including one reply. All earlier turns are its context,
and only the text of that reply is trainable. All of it is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, SEPARATOR, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
"""What stands before a turn's role, between role and text, and after the text."""

# Strings that chat formats give a meaning to, this one's among them: a bracket and what must follow it.
# Inside texts, a backslash is put behind the bracket; texts that hold such a backslash get one more.
_MEANING = r"(?=\||/?s>|<SYS>>|</SYS>>|/?INST\])"
_BARE = rf"([<\[])(\\*){_MEANING}"
_ESCAPED = rf"([<\[])\\(\\*){_MEANING}"


def escaped(text: Column) -> Column:
    """The text with its control strings made harmless; :func:`unescaped` undoes it exactly."""
    return F.regexp_replace(text, _BARE, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def assistant_examples(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", reply_role: str = "assistant"
) -> DataFrame:
    """``conv_id, example, text, loss_start, loss_end``: one row for every turn of ``reply_role``.

    ``example`` is the place of the reply in its conversation, from 1. The characters of ``text`` from
    ``loss_start`` (counted from 0) up to ``loss_end`` are trainable. Where a conversation goes on after its
    last reply, one more row holds all of it, with nothing trainable. Turns are taken by number, those without one
    first; equal numbers by role and text. Null roles and texts count as empty, repeated rows as turns of
    their own, and rows without a conversation form one. An empty table gives no rows.

    The examples of a conversation repeat its first turns, so they take room with the square of its length.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        *[F.coalesce(F.col(c), F.lit("")).alias(a) for c, a in ((role_col, "role"), (text_col, "text"))],
    )
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    written = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), escaped(t["text"]).alias("text")))
    parts = F.transform("written", lambda t: F.concat(F.lit(OPEN), escaped(t["role"]), F.lit(SEPARATOR), t["text"], F.lit(CLOSE)))
    replies = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.element_at("turns", i)["role"] == reply_role)
    ready = talks.select("conv_id", written.alias("written"), F.array_union(replies, F.array(F.size("turns"))).alias("ends")).select(
        "conv_id", "written", parts.alias("parts"), "ends"
    )
    examples = ready.select("conv_id", "written", "parts", F.explode("ends").alias("example"))
    last = F.element_at("written", F.col("example"))
    length = F.when(last["role"] == reply_role, F.length(last["text"])).otherwise(0)
    return examples.select(
        "conv_id", "example", F.array_join(F.slice("parts", F.lit(1), F.col("example")), "").alias("text"), length.alias("length")
    ).select("conv_id", "example", "text", (F.length("text") - len(CLOSE) - F.col("length")).alias("loss_start"), (F.length("text") - len(CLOSE)).alias("loss_end"))


def parsed_turns(text: Column) -> Column:
    """The turns of a formatted text as array<struct<role, text>>, exactly as they went in."""
    pieces = F.filter(F.split(text, CLOSE.replace("|", r"\|"), -1), lambda p: p != "")
    fields = F.transform(pieces, lambda p: F.split(F.substring(p, len(OPEN) + 1, F.length(p)), SEPARATOR.replace("|", r"\|"), 2))
    return F.transform(fields, lambda f: F.struct(unescaped(f[0]).alias("role"), unescaped(f[1]).alias("text")))


def examples_report(examples: DataFrame) -> DataFrame:
    """Read the examples back, one row per conversation.

    ``n_turns`` and ``turns_sha256`` describe all turns (``role``, line break, text, line break), ``loss_chars``
    and ``loss_sha256`` all trainable text in order, ``formatted_chars`` the length of all examples.
    """
    reply = unescaped(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", reply.alias("reply")))), lambda r: r["reply"]), "").alias("loss"),
        F.sum(F.length("text")).alias("formatted_chars"),
    ).select("conv_id", parsed_turns(F.col("whole")).alias("turns"), "loss", "formatted_chars")
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
