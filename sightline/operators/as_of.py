"""As-of join: what was last known at a given time.

Rows of both sides are ordered only within an hour of their key.  What earlier
hours leave behind is one row each, so a key with a long or crowded history is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_as_of(marks: DataFrame, facts: DataFrame, keys: list[str], at: str, bucket_seconds: int = 3600) -> DataFrame:
    """Every row of ``marks`` with ``latest``: the newest row of ``facts`` with equal ``keys``, at its time or before.

    Both sides have the columns ``keys`` and the timestamp ``at``.  ``latest`` is
    a struct of ``at`` and the other columns of ``facts``, null if there is none.
    Facts of the same time are ranked by those columns in their order, nulls
    lowest.  Missing keys equal each other, and a missing time comes before all
    others.
    """
    fact = F.struct(at, *[c for c in facts.columns if c not in (*keys, at)])
    # A struct key groups and joins rows with missing parts as well.
    hour = F.struct(F.struct(*keys).alias("key"), F.floor(F.unix_micros(at) / F.lit(bucket_seconds * 1_000_000)).alias("hour"))
    known = facts.select(hour.alias("slot"), F.col(at).alias("time"), fact.alias("fact"))
    asked = marks.select(hour.alias("slot"), F.col(at).alias("time"), F.struct(*marks.columns).alias("mark"))

    so_far = Window.partitionBy("slot").orderBy("time", F.col("mark").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = (
        known.unionByName(asked, allowMissingColumns=True)
        .withColumn("within", F.max("fact").over(so_far)).where(F.col("mark").isNotNull())
    )
    # Hours that hold a mark ask for the newest fact of the hours before.
    hours = known.groupBy("slot").agg(F.max("fact").alias("newest")).unionByName(
        asked.select("slot").distinct(), allowMissingColumns=True
    ).groupBy("slot").agg(F.max("newest").alias("newest"))
    earlier = Window.partitionBy("slot.key").orderBy("slot.hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("slot", F.max("newest").over(earlier).alias("before"))
    return within.join(before, "slot").select("mark.*", F.coalesce("within", "before").alias("latest"))
