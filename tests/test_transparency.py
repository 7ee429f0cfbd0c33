"""The monthly report on made-up sessions, with values worked out by hand."""

import datetime as dt

from sightline.operators import review


def at(month, day, hour=0):
    return dt.datetime(2026, month, day, hour)


def test_monthly_report(spark):
    requests = [("a", at(10, 1)), ("a", at(10, 1)), ("a", at(11, 2)), ("b", at(10, 5)), ("c", at(10, 6)), ("late", at(12, 9))]
    cdn = spark.createDataFrame([("ch", s, t) for s, t in requests], "channel_id string, session_id string, ts timestamp")
    actions = spark.createDataFrame(
        [
            ("a", "suppress", at(10, 1, 1)), ("a", "block", at(10, 1, 2)), ("a", "block", at(10, 1, 2)), ("a", "block", at(11, 3)),
            ("b", "challenge", at(10, 5, 3)), ("c", "block", at(10, 6, 5)), ("c", "count", at(9, 1)),
            ("late", "block", at(12, 8)), ("unseen", "block", at(8, 1)),
        ],
        "session_id string, action string, timestamp timestamp",
    )
    # Made-up verdicts.
    reviews = spark.createDataFrame(
        [("1", "a", at(10, 9), "bot"), ("2", "b", at(10, 9), "legitimate"), ("3", "c", at(10, 9), "legitimate"), ("4", "c", at(10, 10), "Bot "),
         ("5", "late", at(12, 10), "bot")],
        "review_id string, session_id string, review_date timestamp, manual_review_result string",
    )
    got = [tuple(r) for r in review.transparency_report(cdn, actions, reviews).orderBy("month").collect()]
    assert got == [
        (dt.date(2026, 8, 1), 0, 0, 0, 1, 1, 0, 0, None, None),
        # Bots a and c were stopped after one and five hours.
        (dt.date(2026, 10, 1), 3, 1, 1, 2, 3, 3, 1, 1 / 3, 3 * 3600.0),
        (dt.date(2026, 11, 1), 1, 0, 0, 1, 1, 1, 0, 0.0, None),
        # The action came before the first request.
        (dt.date(2026, 12, 1), 1, 0, 0, 1, 1, 1, 0, 0.0, None),
    ]
