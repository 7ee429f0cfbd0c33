"""Runs of repeated words against a version that tries every start and period."""

import random

import numpy as np
import pytest

from sightline.llm import periodic_runs


def brute_runs(words, min_length=6, min_periods=4):
    found = {}
    n = len(words)
    for period in range(1, n):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_length, min_periods * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("min_length, min_periods", [(6, 4), (3, 3), (20, 5)])
def test_runs_of_random_words(min_length, min_periods):
    rng = random.Random(8)
    for trial in range(600):
        words = []
        while len(words) < rng.randint(0, 90):
            unit = [rng.randrange(rng.choice([2, 3, 30])) for _ in range(rng.randint(1, 7))]
            words += (unit * rng.randint(1, 9))[: rng.randint(1, 60)]
        got = periodic_runs.find_runs(np.array(words, dtype=np.int64), min_length, min_periods)
        assert got == brute_runs(words, min_length, min_periods), words


def test_one_word_for_ever():
    assert periodic_runs.find_runs(np.zeros(200_000, dtype=np.int64)) == [(0, 200_000, 1)]
    # Many short runs, each after a word of its own.
    words = [w for i in range(20_000) for w in (i + 1, *[0] * 6)]
    assert len(periodic_runs.find_runs(np.array(words))) == 20_000


def test_texts(spark):
    rows = [(1, "no no no  no\nno no! no"), (2, None), (3, ""), (4, "a b " * 9 + "c"), (4, "a b " * 9 + "c"), (None, "x\u00a0 " * 8), (5, " \t")]
    docs = spark.createDataFrame([(*row, "9", None) for row in rows], "doc_id long, text string, words string, runs string").repartition(3)
    got = sorted((tuple(r) for r in periodic_runs.periodic_runs(docs).collect()), key=str)
    assert got == sorted([
        (1, 7, [], "no no no no no no! no"), (2, 0, [], ""), (3, 0, [], ""), (5, 0, [], ""),
        (4, 19, [(0, 18, 2)], "a b c"), (4, 19, [(0, 18, 2)], "a b c"), (None, 8, [(0, 8, 1)], "x\u00a0"),
    ], key=str)
    assert periodic_runs.periodic_runs(docs.where("false")).collect() == []
    with pytest.raises(ValueError, match="three periods"):
        periodic_runs.periodic_runs(docs, min_periods=2)
