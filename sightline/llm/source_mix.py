"""Mixing sources to target weights along a training run.

Each source has a weight that changes linearly from the start to the end of
training.  The integral of its weight is its share of all words; shares are
capped at a number of passes over the source.  A document's place among its
source's words is turned into a training position by inverting the source's
cumulative demand, and documents are range-sorted by that position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.common import split_words, staged, text_or_empty

# A source's documents are dealt to this many slices of a hash, so that running
# totals never need one task to hold a whole source.
SLICES = 4096
# Documents are large, medium or small by their share of a source's partial pass.
TIERS = (0.1, 0.01)


def rank_weights(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0), tilt: float = 0.5) -> DataFrame:
    """Weights for the sources in code-point order, null last, repeating ``cycle``.

    Every other source starts ``tilt`` above its mean weight and ends as far
    below it, the rest the other way round.
    """
    names = docs.select("source").distinct()
    # One row per source: a dimension, not the documents.
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    mean = F.element_at(F.array(*[F.lit(w) for w in cycle]), (rank % len(cycle) + 1).cast("int"))
    lean = F.when(rank % 2 == 0, tilt).otherwise(-tilt)
    return names.select("source", (mean * (1 + lean)).alias("start_weight"), (mean * (1 - lean)).alias("end_weight"))


def _targets(sources: DataFrame, max_passes: float) -> DataFrame:
    """Adds ``target``: shares of all words by mean weight, at most ``max_passes`` times a source's size.

    What capped sources leave is dealt to the others by weight until no
    source is above its cap; each step caps at least one more source.
    """
    cap = F.col("source_size") * max_passes
    level = 0.0
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        full = F.col("mean_weight") * level >= cap
        left, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("mean_weight"))), F.lit(0.0))
        ).first()
        new = (total - left) / weight if weight else level
        if new <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("mean_weight") * level))
        level = new


def _size() -> Column:
    """Words of a document."""
    return F.size(split_words(text_or_empty())).cast("long")


def _position(share: Column) -> Column:
    """Time in 0..1 at which a source has met ``share`` of its demand: the inverse of its integrated weight."""
    start, end = F.col("start_weight"), F.col("end_weight")
    slope = end - start
    root = F.sqrt(F.greatest(start * start + slope * share * (start + end), F.lit(0.0)))
    return F.when(F.abs(slope) < 1e-9 * (start + end), share).otherwise((root - start) / slope)


def _needs(placed: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds to each source the words that its partial pass needs of each tier, given what larger tiers gave."""
    needs = sources.withColumns({"seen": F.lit(0.0), "given": F.lit(0.0)})
    for tier in range(len(TIERS) + 1):
        own = placed.where(F.col("tier") == tier).select(F.col("source").alias("own"), "size", "middle")
        totals = own.groupBy("own").agg(F.sum("size").alias("tier_size"))
        need = F.when(F.col("source_size") > 0, F.col("extra") * F.col("seen") / F.col("source_size") - F.col("given")).otherwise(0.0)
        same = F.col("planned").eqNullSafe(F.col("own"))
        needs = needs.join(totals, same, "left").drop("own").withColumn("seen", F.col("seen") + F.coalesce("tier_size", F.lit(0)))
        needs = needs.withColumn(f"need{tier}", need).drop("tier_size")
        if tier < len(TIERS):
            limits = needs.select("planned", f"need{tier}")
            gave = own.join(limits, same).where(F.col("middle") < F.col(f"need{tier}")).groupBy("own").agg(F.sum("size").alias("gave"))
            needs = needs.join(gave, same, "left").withColumn("given", F.col("given") + F.coalesce("gave", F.lit(0))).drop("own", "gave")
    return needs.drop("seen", "given")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, max_passes: int = 3) -> DataFrame:
    """How often and when each document is trained on.

    ``weights`` holds source, start_weight and end_weight (default: ranked
    weights).  Returns doc_id, source, size, source_size, target, copies,
    taken (size times copies) and positions, the ascending training positions
    of its copies.  Documents are used whole: all of a source's documents as
    often as its target holds them, and some once more, picked by a hash, until
    the target is met.  Null and empty texts have size 0, are never taken and
    have no positions.  A null source is a source of its own.  Rows that share
    an id and source are mixed one by one.
    """
    weights = rank_weights(docs) if weights is None else weights
    # Documents without an id are shuffled by their text.
    shuffled = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), text_or_empty()))
    sized = staged(
        docs.select("doc_id", "source", _size().alias("size"), shuffled.alias("shuffled")),
        "mix-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    mean = (F.col("start_weight") + F.col("end_weight")) / 2
    named = weights.select(F.col("source").alias("weighed"), "start_weight", "end_weight", mean.alias("mean_weight"))
    # One small file: Spark then sees its size and need not shuffle documents by source.
    sources = staged(totals.join(named, F.col("source").eqNullSafe(F.col("weighed"))).drop("weighed").coalesce(1), "mix-sources")
    sources = _targets(sources, float(max_passes)).withColumnRenamed("source", "planned")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("passes", passes).withColumn("extra", F.col("target") - F.col("passes") * F.col("source_size"))

    # The last, partial pass takes documents in hash order, large ones first:
    # what they miss or overshoot, the smaller ones make good.
    tier = sum((F.when(F.col("size") <= F.col("extra") * part, 1).otherwise(0) for part in TIERS), F.lit(0))
    dealt = sized.join(sources.select("planned", "extra"), F.col("source").eqNullSafe(F.col("planned"))).select(
        "doc_id", "source", "size", "shuffled", tier.alias("tier"), F.pmod("shuffled", F.lit(SLICES)).cast("int").alias("slice")
    )
    # Sums per slice are combined before the shuffle, and the running total
    # over them has a bounded number of rows per source.
    before = Window.partitionBy("of_source", "of_tier").orderBy("of_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        dealt.groupBy(*[F.col(c).alias(f"of_{c}") for c in ("source", "tier", "slice")]).agg(F.sum("size").alias("slice_size"))
        .select("of_source", "of_tier", "of_slice", F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("slice_start"))
    )
    in_slice = Window.partitionBy("source", "tier", "slice").orderBy("shuffled", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = staged(
        dealt.withColumn("end_in_slice", F.sum("size").over(in_slice))
        .join(slices, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("tier") == F.col("of_tier")) & (F.col("slice") == F.col("of_slice")))
        .select("doc_id", "source", "size", "shuffled", "tier", (F.col("slice_start") + F.col("end_in_slice") - F.col("size") / 2).alias("middle")),
        "mix-places",
    )
    placed = placed.join(staged(_needs(placed, sources).coalesce(1), "mix-needs"), F.col("source").eqNullSafe(F.col("planned")))
    needed = F.element_at(F.array(*[f"need{t}" for t in range(len(TIERS) + 1)]), F.col("tier") + 1)
    copies = F.when(F.col("size") == 0, 0).otherwise(F.col("passes") + F.when(F.col("middle") < needed, 1).otherwise(0)).cast("int")
    # Where in its source's demand a copy falls: a pass's words are spread evenly by the hash.
    spread = F.shiftrightunsigned("shuffled", 11) / F.lit(float(1 << 53))

    def share(turn: Column) -> Column:
        length = F.when(turn < F.col("passes"), F.col("source_size")).otherwise(F.col("extra"))
        return _position((turn * F.col("source_size") + spread * length) / F.col("target"))

    return placed.withColumn("copies", copies).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("size") * F.col("copies")).alias("taken"),
        F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.greatest(F.col("copies") - 1, F.lit(0))), share))
        .otherwise(F.array().cast("array<double>"))
        .alias("positions"),
    )


def training_order(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents as trained on: one row per copy, with the columns of ``docs`` and training_position, range-sorted by it."""
    # Rows alike in id, source and size are interchangeable here: each takes one of their plans.
    plans = mixed.where("copies > 0").groupBy(F.struct("doc_id", "source", "size").alias("alike")).agg(F.collect_list("positions").alias("plans"))
    in_turn = Window.partitionBy("alike").orderBy(text_or_empty())
    return (
        docs.withColumn("alike", F.struct("doc_id", "source", _size().alias("size")))
        .withColumn("turn", F.row_number().over(in_turn) - 1)
        .join(plans, "alike")
        .select(*docs.columns, F.explode(F.get("plans", F.col("turn"))).alias("training_position"))
        .orderBy("training_position", "doc_id")
    )
