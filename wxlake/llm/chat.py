"""Format conversations as training text, with Spark expressions only.

A message starts with ``<|start|>`` and its role, then ``<|text|>`` and its
text, and ends with ``<|end|>`` and a newline.  Turns of one role in a row become
one message whose texts are parted by ``<|more|>``.  Inside roles and texts a
backslash is put into whatever looks like the start of a control string:
``<|`` becomes ``<\\|`` and ``<\\|`` becomes ``<\\\\|``, so nothing is ambiguous
and everything can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, MORE, END = "<|start|>", "<|text|>", "<|more|>", "<|end|>\n"
#: The role whose texts are learned.
LEARNED = "assistant"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, segments`` for every conversation.

    ``segments`` are the pieces that ``formatted`` is joined from, each with
    ``learned``: whether it is under the loss mask.  Those are the texts of the
    assistant and nothing else.

    Turns are ordered by ``turn``, a null one first; turns that share a number
    are ordered by role and text, and repeated rows stay.  A null role or text
    counts as empty.  Rows without ``conv_id`` form one conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns"))
    places = F.sequence(F.lit(0), F.size("turns") - 1)
    begins = F.filter(places, lambda k: (k == 0) | (F.get("turns", k).role != F.get("turns", k - 1).role))
    chats = chats.select("conv_id", "turns", begins.alias("begins"))

    def message(begin: Column, number: Column) -> Column:
        end = F.coalesce(F.get("begins", number + 1), F.size("turns"))
        own = F.slice("turns", begin + 1, end - begin)
        return F.struct(F.get("turns", begin).role.alias("role"), F.transform(own, lambda x: x.text).alias("texts"))

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def segments(message: Column) -> Column:
        learned = message.role == LEARNED
        head = F.concat(F.lit(START), escape(message.role), F.lit(TEXT))
        texts = F.transform(
            message.texts,
            lambda text, k: F.array(
                segment(F.when(k == 0, head).otherwise(F.lit(MORE)), F.lit(False)), segment(escape(text), learned)
            ),
        )
        return F.concat(F.flatten(texts), F.array(segment(F.lit(END), F.lit(False))))

    chats = chats.select("conv_id", F.transform("begins", message).alias("messages"))
    chats = chats.select("conv_id", F.flatten(F.transform("messages", segments)).alias("segments"))
    return chats.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def read_chats(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role, text``."""

    def turns(message: Column) -> Column:
        head = F.split(F.substr(message, F.lit(len(START) + 1)), r"<\|text\|>", 2)
        texts = F.split(F.get(head, F.lit(1)), r"<\|more\|>", -1)
        role = unescape(F.get(head, F.lit(0))).alias("role")
        return F.transform(texts, lambda text: F.struct(role, unescape(text).alias("text")))

    messages = F.split(formatted, r"<\|end\|>\n", -1)
    return F.flatten(F.transform(F.slice(messages, 1, F.size(messages) - 1), turns))


def chat_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from every formatted conversation: its turns and
    the learned text, as counts and SHA-256 digests."""
    chats = format_chats(turns)
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s.learned), lambda s: unescape(s.text))
    read = chats.select("conv_id", "formatted", read_chats(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
