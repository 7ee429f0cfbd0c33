"""The as-of join against a search through all facts, on made-up rows."""

import datetime as dt
import random

from sightline.operators.as_of import latest_as_of

T0 = dt.datetime(2026, 12, 1, 20, 0, 0)


def test_equals_search_through_all_facts(spark):
    draw = random.Random(8)

    def moment():
        return None if draw.random() < 0.05 else T0 + dt.timedelta(minutes=10 * draw.randrange(200))

    def key():
        return draw.choice(["a", "a", "a", "b", None])

    marks = [(key(), moment(), n) for n in range(300)] + [("no facts", T0, 300)]
    facts = [(key(), moment(), draw.choice([None, 0.1, 0.5]), draw.choice("xyz")) for _ in range(60)]
    got = latest_as_of(
        spark.createDataFrame(marks, "k string, ts timestamp, latest_n int"),
        spark.createDataFrame(facts, "k string, ts timestamp, score double, word string"),
        ["k"],
        "ts",
    )

    def order(fact):
        return fact[1] or dt.datetime.min, -1 if fact[2] is None else fact[2], fact[3]

    expected = {}
    for k, t, n in marks:
        known = [f for f in facts if f[0] == k and (f[1] or dt.datetime.min) <= (t or dt.datetime.min)]
        expected[n] = max(known, key=order)[1:] if known else None
    assert got.columns == ["k", "ts", "latest_n", "latest"]
    assert {r["latest_n"]: r["latest"] and tuple(r["latest"]) for r in got.collect()} == expected


def test_without_rows(spark):
    none = spark.createDataFrame([], "k string, ts timestamp")
    one = spark.createDataFrame([("a", T0)], "k string, ts timestamp")
    assert latest_as_of(none, one, ["k"], "ts").collect() == []
    assert [r["latest"] for r in latest_as_of(one, none, ["k"], "ts").collect()] == [None]
