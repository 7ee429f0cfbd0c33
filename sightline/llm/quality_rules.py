"""Quality rules with thresholds that follow the corpus.

A few measures of each text (symbols, repeated lines, repeated word windows,
word length) are summed up per language and source in mergeable quantile
sketches.  A document fails when a measure lies far beyond the usual range of
its own language and source, so a source of code or tables is not judged by
the standards of prose.  Two fixed rules remain: very short texts, and texts
that mostly repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import SPACES, split_words, staged, text_or_empty

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each measure, and the least spread that counts as usual: it keeps groups in
# which nearly all documents measure the same from failing slight deviations.
MEASURES = {
    "symbol_share": 0.03,
    "dup_line_share": 0.10,
    "repeat_share": 0.10,
    "word_length": 1.0,
}


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out a single time."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeat_words(words: str) -> Column:
    """Words covered by 3-word windows that occur more than once in the text."""
    rest = f"greatest(size({words}), 1)"
    seconds, thirds = F.expr(f"slice({words}, 2, {rest})"), F.expr(f"slice({words}, 3, {rest})")
    hashed = F.zip_with(F.zip_with(words, seconds, lambda a, b: F.xxhash64(a, b)), thirds, lambda h, c: F.xxhash64(h, c))
    windows = F.when(F.size(words) >= 3, F.slice(hashed, F.lit(1), F.size(words) - 2)).otherwise(F.array().cast("array<bigint>"))

    def covered(ordered: Column) -> Column:
        """``ordered``: (hash, position) of all windows, equal ones side by side."""
        def same(e: Column, other: Column) -> Column:
            return F.coalesce(e["h"] == other["h"], F.lit(False))

        repeated = F.filter(ordered, lambda e, i: same(e, F.get(ordered, i - 1)) | same(e, F.get(ordered, i + 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda e: F.array(e["at"], e["at"] + 1, e["at"] + 2)))))

    def count(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(_once(ordered, covered))

    return _once(windows, count)


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of each text: doc_id, lang, source, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    prepared = docs.select("doc_id", "lang", "source", text.alias("text"), split_words(text).alias("words"))
    return prepared.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACES, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        _once(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        _repeat_words("words").cast("long").alias("n_repeat_words"),
    )


def _shares(counts: DataFrame) -> DataFrame:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return counts.withColumns({
        "symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    })


def usual_ranges(measured: DataFrame, reach: float = 3.0, sketch_size: int = 200) -> DataFrame:
    """Upper limits per language and source: the third quartile plus ``reach`` times the interquartile range.

    Quartiles come from mergeable sketches of all documents, so a group may
    hold any share of the rows.
    """
    sketches = measured.groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(m, F.lit(sketch_size)).alias(m) for m in MEASURES]
    )
    def limit(measure: str, least: float) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(measure, F.lit(q)) for q in (0.25, 0.75))
        return (high + reach * F.greatest(high - low, F.lit(least))).alias(f"{measure}_limit")

    return sketches.select(
        F.col("lang").alias("group_lang"), F.col("source").alias("group_source"), *[limit(m, least) for m, least in MEASURES.items()]
    )


def judge_quality(docs: DataFrame, reach: float = 3.0) -> DataFrame:
    """Measures and verdict of every document: the counts, base_failed, kept, and the rules it failed.

    Null and empty texts have no words and fail.  Null languages and sources
    form groups of their own.  Other columns of ``docs`` are ignored.
    """
    measured = _shares(staged(text_measures(docs), "quality-measures"))
    limits = usual_ranges(measured, reach)
    joined = measured.join(
        limits,
        F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source")),
        "left",
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    failed = F.filter(
        F.array(*[F.when(F.col(m) > F.col(f"{m}_limit"), F.lit(m)) for m in MEASURES]), lambda rule: rule.isNotNull()
    )
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(failed) == 0)).alias("kept"),
        failed.alias("failed_rules"),
    )
