"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.session import staged

__all__ = ["SPACES", "pick_rows", "row_key", "split_words", "staged", "text_or_empty"]

# White space as the text rules define it: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def split_words(text: Column, breaks: str = SPACES) -> Column:
    """The non-empty parts of ``text`` between matches of ``breaks``."""
    return F.array_remove(F.split(text, breaks), "")


def row_key(text: Column) -> Column:
    """Names a row by its id and ``text``, so that rows without an id stay apart; they sort behind all others."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.unhex(F.sha2(text, 256)).alias("text"))


def pick_rows(docs: DataFrame, text: Column, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each key, made with ``text``, in the column row_key of ``kept``.

    ``kept`` names a key as often as ``docs`` has it.
    """
    counts = staged(kept.groupBy("row_key").agg(F.count(F.lit(1)).alias("n")), "kept-rows")
    keyed = docs.withColumn("row_key", row_key(text))
    picked = keyed.join(counts.where("n = 1"), "row_key", "left_semi")
    repeated = counts.where("n > 1")
    # Only rows that are there more than once need to be brought together.
    if not repeated.isEmpty():
        picked = picked.unionByName(keyed.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]))
    return picked.select(*docs.columns)
