"""Places in a global order, numbered by many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.session import staged

# Spark's increasing ids hold the partition above this bit and the row in it below.
PARTITION = 2**33


def numbered(rows: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``rows`` with their place 1, 2, ... in ``order``, which should leave no ties.

    Rows are sorted by range over all tasks and stored with their place within
    the range; only the sizes of the ranges come together.
    """
    in_ranges = staged(rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "ranked")
    ranges = F.floor(F.col("_id") / PARTITION).alias("_range")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = in_ranges.groupBy(ranges).agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select("_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_id") % PARTITION + 1
    return in_ranges.withColumn("_range", ranges).join(offsets, "_range").withColumn(name, place.cast("long")).drop("_id", "_range", "_before")
