"""A player's rounded moving average, computed in slices that know nothing of each other.

The average is rounded after every value, so two stretches cannot be combined
by a formula.  But a stretch pulls all starting averages together: after some
eighty values, the lowest and the highest possible start end at most a few
whole numbers apart.  A slice is therefore described by the least end and, for
each greater end, the least start that reaches it.  With these few numbers the
averages at the slices' borders follow one from the other, and every slice can
then be worked out by itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# No player measures a petabit a second.  Values outside 0..HIGHEST are followed one by one.
HIGHEST = 2**40
# More ends than this are not listed: the slice was too short to pull the starts together.
MOST_ENDS = 8


def _smoothed(avg: Column, value: Column) -> Column:
    return F.floor(F.lit(0.7) * avg + F.lit(0.3) * value + F.lit(0.5))


def next_average(avg: Column, value: Column) -> Column:
    """The average after one more value; an average of 0 starts anew."""
    return F.when(avg == 0, value).otherwise(_smoothed(avg, value))


def average_after(values: Column, start: Column) -> Column:
    """The average after all ``values``."""
    return F.aggregate(values, start.cast("long"), next_average)


def running_averages(values: Column, start: Column) -> Column:
    """The average after each of ``values``; time grows with the square of their number."""
    grown = F.aggregate(
        values, F.array(start.cast("long")), lambda done, value: F.array_append(done, next_average(F.element_at(done, -1), value))
    )
    return F.slice(grown, 2, F.greatest(F.size(values), F.lit(1)))


def _least_start(values: Column, end: Column) -> Column:
    """The least start whose average after ``values`` is ``end`` or more: one step back per value."""

    def before(end: Column, value: Column) -> Column:
        near = F.ceil((end - F.lit(0.5) - F.lit(0.3) * value) / F.lit(0.7))
        # The division may be off by a rounding error; the forward step decides.
        return (
            F.when(_smoothed(near - 1, value) >= end, near - 1)
            .when(_smoothed(near, value) >= end, near)
            .otherwise(near + 1)
        )

    return F.aggregate(F.reverse(values), end.cast("long"), before)


def is_usual(values: Column) -> Column:
    """Whether all values lie in the range for which :func:`summary` holds."""
    return F.forall(values, lambda v: v.between(0, HIGHEST))


def summary(values: Column) -> Column:
    """What a slice does to any average: ``from_zero``, ``least`` end and the ``steps`` to greater ends.

    ``steps`` is null if too many ends are possible.
    """
    least, greatest = average_after(values, F.lit(1)), average_after(values, F.lit(HIGHEST))
    ends = F.when(greatest > least, F.sequence(least + 1, greatest)).otherwise(F.array().cast("array<bigint>"))
    return F.struct(
        average_after(values, F.lit(0)).alias("from_zero"),
        least.alias("least"),
        F.when(greatest - least <= MOST_ENDS, F.transform(ends, lambda end: _least_start(values, end))).alias("steps"),
    )


def average_after_slice(start: Column, slice_: Column) -> Column:
    """The average after a slice with a ``summary``, or with its ``values`` where they are kept."""
    known = slice_["summary"]
    return (
        F.when(slice_["values"].isNotNull(), average_after(slice_["values"], start))
        .when(start == 0, known["from_zero"])
        .otherwise(known["least"] + F.size(F.filter(known["steps"], lambda step: step <= start)))
    )
