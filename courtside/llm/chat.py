"""Training examples from conversations: one for each assistant turn, with all turns before it as context.

The template writes a turn as ``<turn role>text</turn>`` and a line break.  Inside roles and texts, ``&``, ``<`` and
``>`` are written as ``&amp;``, ``&lt;`` and ``&gt;``, so no text can be taken for a mark and all can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.tables import stored

END = "</turn>\n"


def escape(text: Column) -> Column:
    for plain, written in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_examples(turns: DataFrame) -> DataFrame:
    """Examples of the conversations in ``turns`` (conv_id, turn, role, text).

    Each assistant turn gives one row: ``conv_id``, ``example`` (the number of turns it holds), ``text``, and the
    part to be trained on, ``loss_chars`` characters from ``loss_from`` (counted from 1), which is that turn's text
    as written.  If turns follow the last assistant turn, one more row holds the whole conversation with nothing to
    train on (``loss_chars`` 0), so that no turn is lost.

    Turns are ordered by ``turn``, then role and text; repeated rows are turns of their own.  A null role or text
    counts as empty, and rows without a ``conv_id`` form one conversation.
    """
    clean = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    whole = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    written = whole.withColumn("written", F.transform("turns", lambda t: F.concat(
        F.lit("<turn "), escape(t["role"]), F.lit(">"), escape(t["text"]), F.lit(END))))
    examples = (written.select("conv_id", "written", F.posexplode("turns").alias("place", "last"))
                .where((F.col("last.role") == "assistant") | (F.col("place") == F.size("written") - 1))
                .withColumn("example", F.col("place") + 1)
                .withColumn("text", F.array_join(F.slice("written", F.lit(1), F.col("example")), "")))
    loss = F.when(F.col("last.role") == "assistant", F.char_length(escape(F.col("last.text")))).otherwise(0)
    return examples.withColumn("loss_chars", loss).select(
        "conv_id", "example", "text", (F.char_length("text") - len(END) - F.col("loss_chars") + 1).alias("loss_from"), "loss_chars")


def read_examples(examples: DataFrame) -> DataFrame:
    """Each conversation as its examples tell it: ``turns`` (role, text), ``losses`` and ``formatted_chars``.

    The turns come from the longest example.  ``losses`` are the trained texts in order, and ``formatted_chars`` is the
    length of all examples.
    """
    trained = F.when(F.col("loss_chars") > 0, unescape(F.expr("substring(text, loss_from, loss_chars)"))).otherwise("")
    parts = F.transform(F.split("whole", END), lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len("<turn ") + 1)), ">", 1)).alias("role"),
        unescape(F.substring_index(p, ">", -1)).alias("text")))
    return (examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"), F.sum(F.char_length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("example", trained.alias("text")))).alias("trained"))
        .select("conv_id", F.slice(parts, F.lit(1), F.size(parts) - 1).alias("turns"),
                F.col("trained.text").alias("losses"), "formatted_chars"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations, write the examples, and describe what is read back: one row per conversation."""
    told = read_examples(stored(format_examples(turns), "chat-examples"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("losses", "")
    return told.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
                       F.char_length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
                       "formatted_chars")
