"""Exact percentiles against numpy."""

import random

import numpy as np

from sightline.functions.quantiles import lower_medians, percentiles


def test_percentiles_equal_numpy(spark):
    rng = random.Random(2)
    kinds = {"few": lambda: rng.choice([0.0, 1.0, 1.0, 7.5]), "wide": lambda: rng.gauss(0, 1) * 10 ** rng.randint(-3, 6), "one": lambda: 4.25}
    rows = [(name, make(), None if rng.random() < 0.3 else -make()) for name, make in kinds.items() for _ in range(701)]
    rows += [("single", 3.0, None), ("none", None, None)]
    fractions = (0.0, 0.5, 0.95, 1.0)
    got = {r[0]: r[1:] for r in percentiles(spark.createDataFrame(rows, "k string, a double, b double"), ["k"], ["a", "b"], fractions).collect()}
    assert set(got) == {*kinds, "single"} and got["single"] == (3.0,) * 4 + (None,) * 4
    for name in kinds:
        for column, found in ((1, got[name][:4]), (2, got[name][4:])):
            values = [row[column] for row in rows if row[0] == name and row[column] is not None]
            assert np.allclose(found, np.quantile(values, fractions), rtol=1e-12, atol=1e-12)


def test_lower_medians(spark):
    rows = [("a", v) for v in (0.1, 0.2, 0.3, 0.4)] + [("b", 5.0), (None, 1.0), (None, 1.0), ("c", None)]
    table = spark.createDataFrame(rows, "k string, v double")
    assert {tuple(r) for r in lower_medians(table, ["k"], "v").collect()} == {("a", 0.2, 4), ("b", 5.0, 1), (None, 1.0, 2)}
    assert [tuple(r) for r in lower_medians(table, [], "v").collect()] == [(0.4, 7)]
