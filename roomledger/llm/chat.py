"""Chat formatting: conversations become training text with a loss mask.

Everything is a Spark expression.  A conversation's turns are collected and
sorted, adjacent turns of one role are merged into a block, and the blocks are
joined::

    <|turn|>user
    Hello<|end|>
    <|turn|>assistant
    Hi.<|more|>How can I help?<|end|>

``<|more|>`` stands between merged turns, so the turns can be read back.
Control strings inside a text get a backslash after their first character
(``<\\|end|>``), one more if they have some already, which is undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, MORE, END = "<|turn|>", "<|more|>", "<|end|>\n"
TRAINED_ROLE = "assistant"
# What follows the first character of a control string, of this template or of others in wide use.
_REST = r"(?=\\*(?:\||/?s>|/?INST\]|/?SYS>>))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])" + _REST, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\" + _REST, "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``segments``.

    A segment has ``text`` and ``loss``; the texts in order are the formatted
    conversation, and a model is trained on those with ``loss`` (what the
    assistant says).  ``turns`` has ``conv_id``, ``turn``, ``role`` and
    ``text``; other columns are ignored.  A null text or role is empty, a line
    break in a role becomes a space, repeated turns are all kept (ordered by
    role and text), and a null turn number comes first.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"[\r\n]+", " ")
    said = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    escaped = F.transform("said", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    collected = turns.groupBy("conv_id").agg(said.alias("said")).select("conv_id", escaped.alias("turns"))
    at = lambda i: F.get("turns", i)
    # a block begins where the role changes, and ends where the next one begins
    begins = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (at(i)["role"] != at(i - 1)["role"]))
    ends = F.concat(F.slice("begins", 2, F.size("begins")), F.array(F.size("turns")))
    blocks = F.zip_with("begins", ends, lambda a, b: F.struct(at(a)["role"].alias("role"), F.slice("turns", a + 1, b - a)["text"].alias("texts")))
    segment = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    def lay_out(block: Column) -> Column:
        said = F.flatten(F.transform(block["texts"], lambda t, i: F.array(segment(F.when(i == 0, "").otherwise(MORE), False), segment(t, True))))
        trained = F.concat(F.array(segment(F.concat(F.lit(TURN), block["role"], F.lit("\n")), False)), said, F.array(segment(F.lit(END), False)))
        whole = F.concat(F.lit(TURN), block["role"], F.lit("\n"), F.array_join(block["texts"], MORE), F.lit(END))
        return F.when(block["role"] == TRAINED_ROLE, F.filter(trained, lambda s: s["loss"] | (s["text"] != ""))).otherwise(F.array(segment(whole, False)))

    return collected.withColumn("begins", begins).select("conv_id", F.flatten(F.transform(blocks, lay_out)).alias("segments"))


def formatted_text(segments: Column | str = "segments") -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.col(segments)["text"] if isinstance(segments, str) else segments["text"], "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    blocks = F.split(formatted, r"<\|turn\|>")
    turns = lambda role, texts: F.transform(texts, lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    def parse(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        said = F.substring_index(F.substring(block, F.length(role) + 2, F.length(block)), END, 1)
        return turns(role, F.split(said, r"<\|more\|>"))

    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks)), parse))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the result."""
    joined = lambda parts: F.array_join(parts, "")
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return (
        format_conversations(turns)
        .select("conv_id", formatted_text().alias("formatted"), joined(trained).alias("trained"))
        .withColumn("turns", read_turns(F.col("formatted")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))), 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
