"""Conversations from messages that quote one another.

Replies repeat what they answer in lines that start with ``>``, once for each level. Every quoted line
is normalised, hashed and linked to the latest earlier message of the same conversation that wrote it.
The message most lines of the first level come from is the one replied to; if none of them is known, the
next level decides. Following replies back to the first message gives each message its place. Only lines
found in an earlier message leave the text. What else starts with ``>``, such as a console session or a
quote from elsewhere, is part of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.storage import written

QUOTE_MARKS = r"^(?: ?>)+"
# A line that introduces a quote, such as "On Monday Kim wrote:".
ATTRIBUTION = r"(?m)^[^\n>]*\bwrote:[ \t]*\n(?= ?>)"


def quote_level(line: Column) -> Column:
    """How many times a line is quoted; zero for the author's own."""
    marks = F.regexp_extract(line, QUOTE_MARKS, 0)
    return F.length(F.replace(marks, F.lit(" "), F.lit("")))


def _words(line: Column) -> Column:
    """A line in the form in which quotes are compared; empty for a blank one."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, QUOTE_MARKS, ""), r"\s+", " ")))


def without_quotes(text: Column, passages: Column) -> Column:
    """The text without the quoted lines whose hashes are among ``passages``, trimmed; null stays null.

    With the first such line go the lines that introduce quotes and blank quoted ones.
    """
    def stays(line: Column) -> Column:
        return (quote_level(line) == 0) | ((_words(line) != "") & ~F.array_contains(passages, F.xxhash64(_words(line))))

    own = F.array_join(F.filter(F.split(F.regexp_replace(text, ATTRIBUTION, ""), "\n"), stays), "\n")
    return F.trim(F.when(F.size(passages) > 0, own).otherwise(text), F.lit(" \n\t\r"))


def _passages(messages: DataFrame) -> DataFrame:
    """One row per line that is not blank: its message, quote level and the hash of its words."""
    lines = messages.select("conversation", "message", F.explode(
        F.split(F.regexp_replace("text", ATTRIBUTION, ""), "\n")).alias("line"))
    return (lines.select("conversation", "message", quote_level(F.col("line")).alias("level"), _words(F.col("line")).alias("words"))
                 .where("words != ''")
                 .select("conversation", "message", "level", F.xxhash64("words").alias("passage")).distinct())


def quoted_passages(messages: DataFrame) -> DataFrame:
    """Quoted passages with the latest earlier message (``parent``) that wrote each; those of no message are left out."""
    earlier = (Window.partitionBy("conversation", "passage").orderBy("message")
                     .rangeBetween(Window.unboundedPreceding, -1))
    written_by = F.max(F.when(F.col("level") == 0, F.col("message"))).over(earlier)
    return _passages(messages).withColumn("parent", written_by).where("level > 0 AND parent IS NOT NULL")


def reply_links(quoted: DataFrame) -> DataFrame:
    """The message (``parent``) that each quoting message answers.

    The outermost quote level with a known message decides. If it quotes several, the one with most passages
    is the parent, the later if even.
    """
    counts = quoted.groupBy("conversation", "message", "level", "parent").agg(F.count(F.lit(1)).alias("passages"))
    return counts.groupBy("conversation", "message").agg(
        F.max(F.struct(-F.col("level"), "passages", "parent"))["parent"].alias("parent"))


def _reply_places(links: DataFrame) -> DataFrame:
    """Each reply with its ``parent``, the first message (``root``) and its ``depth`` below it.

    ``root`` starts as the parent and moves up; the stretch it spans doubles in every round.
    """
    places = written(links.select("conversation", "message", "parent", F.col("parent").alias("root"),
                                  F.lit(1).cast("long").alias("depth"), F.lit(True).alias("open")), "reply-places")
    while places.where("open").limit(1).count():
        upper = places.select("conversation", F.col("message").alias("root"), F.col("root").alias("next"),
                              F.col("depth").alias("more"), F.col("open").alias("next_open"))
        # A message that answers nothing has no row of its own and is a root.
        places = written(places.join(upper, ["conversation", "root"], "left").select(
            "conversation", "message", "parent", F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("next_open", F.lit(False)).alias("open")), "reply-places")
    return places.drop("open")


def thread_messages(messages: DataFrame, conversation_column: str = "conv_id", order_column: str = "turn",
                    text_column: str = "text") -> DataFrame:
    """``messages`` without quotes of earlier messages in the text, plus ``reply_to``, ``reply_root`` and ``reply_depth``.

    ``order_column`` numbers the messages of a conversation in the order they were sent. ``reply_to`` is
    the number of the message answered, null for none, ``reply_root`` that of the first message of the thread,
    and ``reply_depth`` how many replies lead from there to this one; sorted by conversation, root, depth and
    number, every message follows the one it answers. Null texts stay null, repeated rows stay repeated, and
    messages with a null conversation or number answer nothing. Input columns with these names are replaced.
    """
    rows = F.struct(*[c for c in messages.columns if c not in ("reply_to", "reply_root", "reply_depth", text_column)])
    packed = messages.select(F.col(conversation_column).alias("conversation"),
                             F.col(order_column).cast("long").alias("message"),
                             F.col(text_column).alias("text"), rows.alias("row"))
    known = packed.where("conversation IS NOT NULL AND message IS NOT NULL")
    quoted = written(quoted_passages(known), "quoted-passages")
    # A message's own quoted lines, so no longer than its text.
    found = quoted.groupBy("conversation", "message").agg(F.collect_set("passage").alias("passages"))
    places = _reply_places(reply_links(quoted)).join(found, ["conversation", "message"])
    passages = F.coalesce("passages", F.array().cast("array<bigint>"))
    return packed.join(places, ["conversation", "message"], "left").select(
        "row.*", without_quotes(F.col("text"), passages).alias(text_column), F.col("parent").alias("reply_to"),
        F.coalesce("root", "message").alias("reply_root"), F.coalesce("depth", F.lit(0)).alias("reply_depth"))
