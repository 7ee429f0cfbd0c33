"""Rollups on small invented tables with hand-worked results."""

import datetime as dt

from sightline.operators import rollups

T0 = dt.datetime(2026, 12, 30, tzinfo=dt.timezone.utc)


def test_designed_viewer_rollup(spark):
    rows = [
        ("r1", T0, "c", "s", "/a.ts", 200, 10, "ref1", "x", {"bl": "100"}),
        ("r2", T0 + dt.timedelta(seconds=9), "c", "s", "/b.ts", 404, 20, None, "y", {"bl": "-5"}),
        ("r3", T0 + dt.timedelta(seconds=9), "c", "s", "/a.ts", None, 30, "ref1", "z", None),
        ("r4", T0 + dt.timedelta(seconds=300), "c", "s", None, 200, None, "ref2", None, {}),
    ]
    cdn = spark.createDataFrame(
        rows,
        "request_id string, ts timestamp, channel_id string, session_id string, path string, status int, ttfb_ms int, "
        "referrer string, ja4 string, cmcd map<string,string>",
    )
    first, second = rollups.viewer_5m_extended(cdn).orderBy("window_start").collect()
    assert (first.reqs, first.avg_ttfb_ms, first.uniq_referrers, first.non200s) == (3, 20, 1, 1)
    assert (first.uniq_paths, first.ttfb_std_ms, round(first.avg_bl, 3), first.ja4_last) == (2, 10, 33.333, "z")
    assert (second.reqs, second.avg_ttfb_ms, second.uniq_paths, second.avg_bl, second.ja4_last) == (1, None, 0, 0, None)


def test_score_quantiles_per_channel(spark):
    scores = spark.createDataFrame([("a", i / 100) for i in range(1, 101)] + [("b", 0.5), ("b", None)], "channel_id string, score double")
    found = {r.channel_id: tuple(r)[1:] for r in rollups.approx_score_quantiles(scores).collect()}
    assert found == {"a": (100, 0.25, 0.5, 0.75, 0.95, 0.99), "b": (2, 0.5, 0.5, 0.5, 0.5, 0.5)}
