"""Exact percentiles of groups of any size.

Spark's own exact percentile brings all distinct values of a group into one
task.  Here a first count by narrow ranges of values tells which range holds
the wanted ranks, and only the values of that range are counted one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges per doubling of a value: neighbouring ones differ by about a hundredth.
RANGES_PER_OCTAVE = 64


def percentiles(rows: DataFrame, by: list[str], values: list[str], fractions: tuple[float, ...]) -> DataFrame:
    """Per group: ``<value>_<i>``, the interpolated percentile ``fractions[i]`` of each column of ``values``.

    Nulls are left out; a group gets null where a column has no value, and no
    row where no column has one.  Values must be finite.  ``rows`` is read
    twice and should be a stored table if it takes long to compute.
    """
    listed = F.array(*[F.struct(F.lit(i).alias("which"), F.col(name).cast("double").alias("value")) for i, name in enumerate(values)])
    single = rows.select(*by, F.explode(listed).alias("v")).select(*by, "v.*").where("value is not null")
    size = F.log2(F.abs("value") + 1) * RANGES_PER_OCTAVE
    single = single.withColumn("range", (F.signum("value") * F.floor(size)).cast("long"))

    group = [*by, "which"]
    in_order = Window.partitionBy(*group).orderBy("range")
    counts = single.groupBy(*group, "range").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("upto", F.sum("n").over(in_order)).withColumn("total", F.sum("n").over(Window.partitionBy(*group)))
    # The wanted place between two ranks, counted from 0.
    places = [F.struct(F.lit(i).alias("fraction"), ((F.col("total") - 1) * F.lit(float(q))).alias("place")) for i, q in enumerate(fractions)]
    ranks = counts.withColumn("p", F.explode(F.array(*places))).withColumn(
        "rank", F.explode(F.array_distinct(F.array(F.floor("p.place"), F.ceil("p.place"))))
    )
    wanted = ranks.where((F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("n"))).groupBy(*group, "range").agg(
        F.first(F.col("upto") - F.col("n")).alias("before"), F.collect_set(F.struct("p.fraction", "p.place", "rank")).alias("ranks")
    )

    exact = single.join(wanted.select(*group, "range"), [*group, "range"], "left_semi").groupBy(*group, "range", "value").agg(F.count(F.lit(1)).alias("n"))
    exact = exact.withColumn("within", F.sum("n").over(Window.partitionBy(*group, "range").orderBy("value")))
    found = exact.join(wanted, [*group, "range"]).select(*group, "value", "n", (F.col("before") + F.col("within")).alias("upto"), F.explode("ranks").alias("r"))
    found = found.where((F.col("r.rank") < F.col("upto")) & (F.col("r.rank") >= F.col("upto") - F.col("n")))
    # Each value counts by its closeness to the place; a place that is a rank has one value.
    share = F.when(F.col("r.place") == F.col("r.rank"), 1.0).otherwise(1 - F.abs(F.col("r.place") - F.col("r.rank")))
    picked = found.groupBy(*group, "r.fraction").agg(F.sum(F.col("value") * share).alias("value"))
    columns = [
        F.max(F.when((F.col("which") == w) & (F.col("fraction") == i), F.col("value"))).alias(f"{name}_{i}")
        for w, name in enumerate(values)
        for i in range(len(fractions))
    ]
    return picked.groupBy(*by).agg(*columns)


def lower_medians(rows: DataFrame, by: list[str], value: str) -> DataFrame:
    """Per group: ``median``, the lower middle one of its values, and ``n``, their number; for columns of few distinct values."""
    counts = rows.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_count"))
    same = [F.lit(0), *map(F.col, by)]
    upto = F.sum("_count").over(Window.partitionBy(*same).orderBy(value))
    ranked = counts.select(*by, value, upto.alias("upto"), F.sum("_count").over(Window.partitionBy(*same)).alias("n"))
    return ranked.where(2 * F.col("upto") >= F.col("n")).groupBy(*by).agg(F.min(value).alias("median"), F.first("n").alias("n"))


def null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """``left`` with the columns of ``right``, joined on ``keys``, of which nulls equal each other."""
    renamed = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = reduce(lambda a, b: a & b, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
    return left.join(renamed, same, how).drop(*[f"_{key}" for key in keys])
