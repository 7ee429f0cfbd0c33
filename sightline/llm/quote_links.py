"""Conversations from messages that quote each other.

A reply repeats what it answers behind ``>`` marks, one more mark per level.
Taking one mark off a reply's quotation gives back the quoted message's words
and what that message quoted itself.  Both are hashed together and joined to
the messages; where no message has these words in answer to those, the words
alone decide, and then single paragraphs.  Every level of quotation is looked
up: where the message answered is empty or unknown, the reply follows the
nearest known one quoted below it.  Of several messages with the quoted text,
the newest one before the reply is its parent.  Following the links gives
conversations in reply order, without quotations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.common import SPACES, staged, text_or_empty

QUOTE_MARKS = r"^[ \t]*(>[ \t]?)+"
LINE_BREAK = "\r?\n"
EMPTY_LINES = r"\n[\x20\x09-\x0D]*\n"


def _level(line: Column) -> Column:
    """How many quote marks a line begins with."""
    marks = F.regexp_extract(line, QUOTE_MARKS, 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))


def own_words(text: Column) -> Column:
    """A message without the lines that it quotes."""
    return F.trim(F.array_join(F.filter(F.split(text, LINE_BREAK), lambda line: ~line.rlike(QUOTE_MARKS)), "\n"))


def passage_keys(messages: DataFrame) -> DataFrame:
    """The hashes of what each message says (level 0) and quotes (deeper levels), regardless of case and white space.

    One row per passage: message_id, level, rank, length and key.  A level is
    hashed together with the next one (rank 2), by itself (rank 1) and by
    paragraph (rank 0); a paragraph ends at an empty line or another level.
    """
    lines = F.transform(
        F.split(text_or_empty(), LINE_BREAK),
        lambda line: F.struct(_level(line).alias("level"), F.regexp_replace(line, QUOTE_MARKS, "").alias("words")),
    )

    def plain(words: Column) -> Column:
        return F.lower(F.trim(F.regexp_replace(words, SPACES, " ")))

    def at(level: Column) -> Column:
        """The lines of a level, with an empty one in place of every other."""
        return F.array_join(F.transform("lines", lambda x: F.when(x["level"] == level, x["words"]).otherwise("")), "\n")

    def passage(rank: int, words: Column, *further: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"), F.length(words).alias("length"), F.unhex(F.md5(F.concat_ws("\n", words, *further))).alias("key")
        )

    # A text with many levels is long by its marks alone, so a row per level stays in proportion.
    levels = (
        messages.select("message_id", lines.alias("lines"))
        .select("message_id", "lines", F.explode(F.array_distinct(F.transform("lines", lambda x: x["level"]))).alias("level"))
        .select("message_id", "level", at(F.col("level")).alias("said"), plain(at(F.col("level") + 1)).alias("answered"))
        .withColumn("words", plain(F.col("said")))
        .where("words != ''")
    )
    paragraphs = F.array_distinct(F.filter(F.transform(F.split("said", EMPTY_LINES), plain), lambda words: words != ""))
    whole = F.array(passage(2, F.col("words"), F.col("answered")), passage(1, F.col("words")))
    return levels.select("message_id", "level", F.inline(F.concat(whole, F.transform(paragraphs, lambda words: passage(0, words)))))


def link_replies(keys: DataFrame) -> DataFrame:
    """message_id and parent_id: the newest earlier message with the quoted text; none for messages that quote nothing known.

    The least deep level with a known passage decides, and in it the highest
    rank, then the longest paragraph.  Thousands of messages may share a text,
    so the search runs over slices of the sorted hashes and ids, and a slice
    without an answer takes the newest message of the slices before it.
    """
    # A message's quotations sort before its own words, so it never finds itself.
    order = ["message_id", "said"]
    text = ["key", "rank"]
    sliced = staged(
        keys.withColumn("said", F.col("level") == 0).repartitionByRange(*text, *order).withColumn("slice", F.spark_partition_id()),
        "quoted-passages",
    )
    said_by = F.when(F.col("said"), F.col("message_id"))
    so_far = Window.partitionBy(*text, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices_before = Window.partitionBy(*text).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        sliced.groupBy(*text, "slice").agg(F.max(said_by).alias("newest"))
        .select(*text, "slice", F.max("newest").over(slices_before).alias("carried"))
        .where("carried is not null")
    )
    found = (
        sliced.withColumn("near", F.max(said_by).over(so_far)).where("not said")
        .join(carried, [*text, "slice"], "left")
        .select("message_id", "level", "rank", "length", F.coalesce("near", "carried").alias("parent"))
    )
    best = F.max(F.struct((-F.col("level")).alias("nearness"), "rank", "length", "parent"))
    return found.where("parent < message_id").groupBy("message_id").agg(best["parent"].alias("parent_id"))


def build_conversations(messages: DataFrame) -> DataFrame:
    """One row per message: conversation_id, reply_depth, message_id, parent_id, role and text without quotations.

    ``messages`` holds message_id (ascending in time), role and text.  A
    conversation is named by its first message; rows are in reply order when
    sorted by reply_depth and message_id.  Messages that quote nothing known
    begin a conversation; null and empty texts stay as empty messages of their
    own, and repeated rows stay repeated.  Messages with a null id are linked to
    nothing: each stands by itself, at depth 0 of a conversation without a name.
    """
    named = messages.where("message_id is not null")
    # Every message points to an ancestor and knows how far up it is; each round
    # doubles the distance, so a thread of a million replies takes 20 rounds.  Those
    # that have arrived at a first message take no part in later rounds.
    up = staged(link_replies(staged(passage_keys(named), "passage-keys")), "reply-links")
    climbing = up.select("message_id", F.col("parent_id").alias("ancestor"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("arrived"))
    arrived = climbing.where("arrived")
    while not climbing.isEmpty():
        above = arrived.unionByName(climbing).select(
            F.col("message_id").alias("next_id"), F.col("ancestor").alias("next"), F.col("depth").alias("more"), F.col("arrived").alias("at_top")
        )
        further = staged(
            climbing.join(above, F.col("ancestor") == F.col("next_id"), "left").select(
                "message_id",
                F.coalesce("next", "ancestor").alias("ancestor"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.coalesce("at_top", F.lit(True)).alias("arrived"),
            ),
            "reply-roots",
        )
        arrived = arrived.unionByName(further.where("arrived"))
        climbing = further.where("not arrived")
    found = arrived.join(up, "message_id").select(F.col("message_id").alias("reply_id"), "ancestor", "depth", "parent_id")
    said = [m.select("message_id", "role", own_words(text_or_empty()).alias("text")) for m in (named, messages.where("message_id is null"))]
    # Kept out of the join, which would bring all null ids to one task.
    alone = said[1].select("*", *[F.lit(None).cast(found.schema[c].dataType).alias(c) for c in found.columns])
    return said[0].join(found, F.col("message_id") == F.col("reply_id"), "left").unionByName(alone).select(
        F.coalesce("ancestor", "message_id").alias("conversation_id"),
        F.coalesce("depth", F.lit(0)).cast("long").alias("reply_depth"),
        "message_id",
        "parent_id",
        "role",
        "text",
    )
