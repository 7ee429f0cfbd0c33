"""Licence scan by diagonal voting.

Every rolling word k-gram of every text is hashed and joined to the places
where that k-gram stands in a small table of licence phrases and notices.  A
match of text position p and template position t votes for the diagonal
p - t: the words of one quotation all vote for the same diagonal.  Votes are small
rows, counted before anything is compared.  Each diagonal with a vote is then
compared with its template once, word by word, so that a changed word costs one
word and not every k-gram around it.  Diagonals that differ by a few
inserted or missing words are merged, and a span counts when enough of its
template's words are found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.common import split_words, text_or_empty

# Words are runs of digits, letters and non-ASCII characters.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Short phrases that must stand word for word, and the label of each.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Opening words of common licence notices, and the label of each.
NOTICES = {
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at": "apache-2.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation": "gpl-notice",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

SHORT_GRAM, LONG_GRAM = 2, 4


def _words(text: Column) -> Column:
    return split_words(F.lower(text), WORD_BREAKS)


def _paired(values: str, distance: int) -> Column:
    """Hash of each element with the one ``distance`` places on."""
    return F.zip_with(values, F.expr(f"slice({values}, {distance + 1}, greatest(size({values}), 1))"), lambda a, b: F.xxhash64(a, b))


def _grams(texts: DataFrame) -> DataFrame:
    """Adds ``grams``: the hashes of all 2-word windows, then those of all 4-word windows, one per word each."""
    return texts.withColumn("pairs", _paired("words", 1)).withColumn("grams", F.concat("pairs", _paired("pairs", 2))).drop("pairs")


def _exploded(grams: DataFrame, *keep: str) -> DataFrame:
    """One row per k-gram: its hash, its size ``k`` and the position of its first word."""
    long = F.col("i") >= F.size("words")
    # An outer explode: before a plain one Spark would compute all k-grams once more, to drop texts without any.
    return grams.select(*keep, "words", F.posexplode_outer("grams").alias("i", "gram")).select(
        *keep,
        "words",
        "gram",
        F.when(long, F.lit(LONG_GRAM)).otherwise(F.lit(SHORT_GRAM)).alias("k"),
        (F.col("i") - F.when(long, F.size("words")).otherwise(0)).alias("at"),
    )


def template_positions(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Every k-gram of the templates with its position: 2-grams of the phrases, 4-grams of the notices."""
    rows = [(i, text, label, k) for i, (text, label, k) in enumerate(
        [(t, label, SHORT_GRAM) for t, label in phrases.items()] + [(t, label, LONG_GRAM) for t, label in notices.items()]
    )]
    templates = spark.createDataFrame(rows, "template int, text string, label string, own_k int")
    grams = _exploded(_grams(templates.withColumn("words", _words(F.col("text")))), "template", "label", "own_k")
    return grams.where((F.col("k") == F.col("own_k")) & (F.col("at") + F.col("k") <= F.size("words"))).select(
        "template",
        "label",
        F.col("k").alias("template_k"),
        F.col("gram").alias("template_gram"),
        F.col("at").alias("template_at"),
        F.size("words").alias("template_size"),
        F.col("words").alias("template_words"),
    )


def _row_keys(text: Column) -> list[Column]:
    """What tells rows apart, also those that share an id or have none."""
    return [F.col("doc_id"), F.xxhash64(text).alias("text_hash")]


def license_spans(
    docs: DataFrame,
    phrases: dict[str, str] | None = None,
    notices: dict[str, str] | None = None,
    min_cover: float = 0.8,
) -> DataFrame:
    """Places of licence phrases and notices: doc_id, text_hash, label, exact, first_word, last_word, cover.

    ``exact`` marks phrases, which must be complete; notices count from
    ``min_cover`` of their words on.  Null and empty texts have no places.
    text_hash tells texts of one id, or without an id, apart; the places of
    wholly equal rows are given once.  Other columns of ``docs`` are ignored.
    """
    templates = template_positions(docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    words = docs.select(*_row_keys(text_or_empty()), _words(text_or_empty()).alias("words"))
    # The templates are a few hundred k-grams, however many documents there are.
    hits = _exploded(_grams(words), "doc_id", "text_hash").join(F.broadcast(templates), F.col("gram") == F.col("template_gram"))
    # A vote carries the few words that lie along its template.
    diagonal = F.col("at") - F.col("template_at")
    begin = F.greatest(diagonal, F.lit(0))
    along = F.slice("words", begin + 1, F.col("template_size") + diagonal - begin)
    row, template = ["doc_id", "text_hash"], ["template", "label", "template_k", "template_size"]
    votes = (
        hits.select(*row, *template, "template_words", "at", "k", diagonal.alias("diagonal"), along.alias("along"))
        .groupBy(*row, *template, "diagonal")
        .agg(F.first("along").alias("along"), F.first("template_words").alias("template_words"), F.min("at").alias("start"), (F.max("at") + F.max("k") - 1).alias("end"))
    )
    missing = F.greatest(-F.col("diagonal"), F.lit(0))
    in_place = F.filter(
        F.sequence(F.lit(0), F.col("template_size") - 1), lambda i: F.get("along", i - missing) == F.get("template_words", i)
    )
    # Neighbouring diagonals belong to one place: a word more or less shifts the rest of a notice by one.
    in_order = Window.partitionBy(*row, "template").orderBy("start", "diagonal")
    slack = F.floor(F.col("template_size") / 10)
    apart = (F.abs(F.col("diagonal") - F.lag("diagonal").over(in_order)) > slack) | (
        F.col("start") > F.lag("end").over(in_order) + 1 + slack
    ) | (F.col("template_k") == SHORT_GRAM)
    merged = (
        votes.select(*row, *template, "diagonal", "start", "end", in_place.alias("found"))
        .withColumn("place", F.sum(F.when(apart, 1).otherwise(0)).over(in_order))
        .groupBy(*row, *template, "place")
        .agg(
            F.min("start").alias("first_word"),
            F.max("end").alias("last_word"),
            (F.size(F.array_distinct(F.flatten(F.collect_set("found")))) / F.col("template_size")).alias("cover"),
        )
    )
    exact = F.col("template_k") == SHORT_GRAM
    return merged.where(F.when(exact, F.col("cover") == 1).otherwise(F.col("cover") >= min_cover)).select(
        *row, "label", exact.alias("exact"), "first_word", "last_word", "cover"
    )


def license_labels(docs: DataFrame, **options) -> DataFrame:
    """One row per document with its licence labels, found or not.

    Documents without a match get zero places, null positions, empty labels
    and score 0; the score is the best cover of any template.  Every row has
    the labels of its own text, whether its id is missing or repeated.
    """
    def labels(kept: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(kept, F.col("label")))), ",")

    exact = F.col("exact")
    found = license_spans(docs, **options).groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(
        F.count(F.when(exact, 1)).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.lit(True)).alias("labels"),
        F.max("cover").alias("score"),
    )
    return (
        docs.select(*_row_keys(text_or_empty()), F.size(_words(text_or_empty())).cast("long").alias("n_words"))
        .join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
            F.col("first_word").cast("long").alias("first_word"),
            F.col("last_word").cast("long").alias("last_word"),
            F.coalesce("base_labels", F.lit("")).alias("base_labels"),
            F.coalesce("labels", F.lit("")).alias("labels"),
            F.coalesce("score", F.lit(0.0)).cast("double").alias("score"),
        )
    )
