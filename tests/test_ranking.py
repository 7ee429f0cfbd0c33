"""Global places against plain sorting, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from sightline.functions.ranking import numbered
from sightline.operators import review

T0 = dt.datetime(2026, 12, 1, 20, 0, 0)


def test_places_over_many_partitions(spark):
    rows = spark.range(5000).select("id", (F.col("id") * 7919 % 13).alias("score")).repartition(11)
    got = numbered(rows, [F.desc("score"), F.asc("id")]).collect()
    expected = sorted(((i, i * 7919 % 13) for i in range(5000)), key=lambda r: (-r[1], r[0]))
    assert [(r["id"], r["score"]) for r in sorted(got, key=lambda r: r["position"])] == expected
    assert {r["position"] for r in got} == set(range(1, 5001))
    assert numbered(rows.where("false"), [F.asc("id")]).collect() == []


def test_only_a_later_verdict_takes_a_session_off_the_list(spark):
    def at(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    dec = spark.createDataFrame(
        [
            ("waits", at(5), "c1", 0.9, ["b", "a"], "block"), ("waits", at(5), "c1", 0.9, ["b", "a"], "block"),
            ("waits", at(9), "c2", 0.8, ["c", None], "block"), ("waits", at(1), "c3", 1.0, ["d"], "challenge"),
            ("judged", at(5), "c1", 1.0, [], "block"), ("judged before", at(5), "c1", 0.9, [], "block"), ("unclear", at(4), "c1", 0.9, [], "block"),
        ],
        "session_id string, ts timestamp, channel_id string, score double, reasons array<string>, action string",
    )
    # Made-up verdicts.
    reviews = spark.createDataFrame(
        [("judged", at(5), "\tBOT\n"), ("judged before", at(4), "bot"), ("unclear", at(9), "unclear"), ("unclear", at(1), None)],
        "session_id string, review_date timestamp, manual_review_result string",
    )
    got = [tuple(r) for r in review.manual_review_queue(dec, reviews).orderBy("position").collect()]
    assert got == [
        (1, "unclear", at(4), 1, 0.9, [], ["c1"], 2),
        (2, "judged before", at(5), 1, 0.9, [], ["c1"], 1),
        (3, "waits", at(5), 2, 0.9, ["a", "b", "c"], ["c1", "c2"], 0),
    ]
