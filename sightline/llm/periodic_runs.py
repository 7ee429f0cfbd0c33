"""Stretches of text that repeat the same words over and over.

Two places of a text from which the same words follow, for as long as possible
and with different words on their left, are a maximal pair.  Such a pair whose
places lie close enough together for the common words to reach over several
times the distance is a whole run: it begins at the first place, its period is
the distance, and it needs no extending.

The pairs come from the tree of intervals of suffixes with common first words,
built from the leaves up.  An interval keeps its places in text order, each in
the class of the word on its left.  When two intervals meet, each place of the
smaller is compared with its neighbours in the larger: places between two
periods of a run would make a shorter period, so no others can begin a run.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sightline.llm.common import text_or_empty
from sightline.session import ship_package

Run = tuple[int, int, int]


def repeated_suffixes(words: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order that share their first ``shortest`` words with another, and how many each shares with the next.

    ``words`` holds one number per distinct word.  Suffixes are ranked by
    their first word, then by twice as many words each time, until all that
    still have equals are told apart.  Fewer than ``shortest`` shared words count as 0.
    """
    n = len(words)
    open_ = np.argsort(words, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(words[open_]) != 0][:n])
    sizes = np.diff(np.r_[first, n])
    rank = np.empty(n, dtype=np.int64)
    rank[open_] = np.repeat(first, sizes)
    open_ = open_[np.repeat(sizes > 1, sizes)]
    ranks, width, chosen = [rank.copy()], 1, open_
    while len(open_):
        after = open_ + width
        key = rank[open_] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.argsort(key)
        open_, key = open_[order], key[order]
        old = rank[open_]
        first = np.flatnonzero(np.r_[True, np.diff(key) != 0])
        sizes = np.diff(np.r_[first, len(key)])
        begin = np.flatnonzero(np.r_[True, np.diff(old) != 0])
        group = np.repeat(begin, np.diff(np.r_[begin, len(old)]))
        rank[open_] = old + np.repeat(first, sizes) - group
        open_ = open_[np.repeat(sizes > 1, sizes)]
        width *= 2
        ranks.append(rank.copy())
        if width <= shortest:
            chosen = open_
    chosen = chosen[np.argsort(rank[chosen])]
    shared = np.zeros(len(chosen), dtype=np.int64)
    if len(chosen):
        one, two = chosen[:-1], chosen[1:]
        for level in range(len(ranks) - 1, -1, -1):
            a, b = one + shared[:-1], two + shared[:-1]
            equal = (a < n) & (b < n) & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
            shared[:-1] += equal << level
        shared[shared < shortest] = 0
    return chosen, shared


def find_runs(words: np.ndarray, min_length: int = 6, min_periods: int = 4) -> list[Run]:
    """Start, length and smallest period of every run, by start and period."""
    # The fewest words that the two places of a run of any period have in common.
    shortest = min(max(min_length - period, (min_periods - 1) * period) for period in range(1, min_length + 1))
    places, shared = repeated_suffixes(words, shortest)
    left = [-1, *words.tolist()]
    periods: dict[tuple[int, int], int] = {}

    def meet(some: list[int], others: list[int], common: int) -> list[int]:
        """Note the runs between two intervals whose places share ``common`` words, and join the intervals."""
        if len(some) > len(others):
            some, others = others, some
        furthest = common // (min_periods - 1)
        for place in some:
            at = bisect(others, place)
            for other in others[max(at - 1, 0) : at + 1]:
                period = abs(place - other)
                if period <= furthest and common + period >= min_length and left[place] != left[other]:
                    start = min(place, other)
                    stretch = (start, common + period)
                    periods[stretch] = min(period, periods.get(stretch, period))
        if len(some) * 8 > len(others):
            return sorted(others + some)
        for place in some:
            insort(others, place)
        return others

    waiting: list[tuple[int, list[int]]] = []
    for place, common in zip(places.tolist(), shared.tolist()):
        interval = [place]
        while waiting and waiting[-1][0] >= common:
            deeper, before = waiting.pop()
            interval = meet(before, interval, deeper)
        if common:
            waiting.append((common, interval))
    return sorted(((start, length, period) for (start, length), period in periods.items()), key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that any run repeats after its first period."""
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(docs: DataFrame, min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """The runs of every text and the text without their repetitions.

    A run is a stretch of at least ``min_length`` words and ``min_periods``
    times its smallest period (3 at least) that no neighbouring word continues.
    Returns doc_id, n_words, runs (start, length and period in words, by start
    and period) and collapsed (the words that are left, joined by spaces).
    Null and empty texts have no words.  Every row is judged by itself, so
    repeated rows and rows without an id come back as they are; other columns
    are ignored.
    """
    if min_periods < 3:
        raise ValueError("runs of fewer than three periods are not found by this method")
    ship_package(docs.sparkSession)
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, left_over = [], [], []
            for text in batch.column(1):
                words = text.as_py().encode("utf-8", "replace").split()
                numbers = dict(zip(dict.fromkeys(words), count()))
                runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), min_length, min_periods)
                sizes.append(len(words))
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                left_over.append(b" ".join(collapse(words, runs) if runs else words).decode())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, run_type), pa.array(left_over, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(find, schema)
