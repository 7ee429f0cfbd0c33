"""Decisions adapted to countries, on a small table worked out by hand."""

import datetime as dt

from sightline.operators import adaptive

T = dt.datetime(2026, 12, 31, 12, 1, tzinfo=dt.timezone.utc)
END = dt.datetime(2026, 12, 31, 12, 5, tzinfo=dt.timezone.utc)


def test_countries_carriers_and_milder_actions(spark):
    # session: score, action, country of the first request, network, whether it sent player events
    sessions = {
        "a1": (0.5, "challenge", " de", 1, True), "a2": (0.6, "challenge", "DE", 1, True), "a3": (0.9, "block", "de ", 2, False),
        "b1": (0.1, "count", "FR", 1, True), "b2": (0.2, "count", "FR", 1, True), "b3": (0.8, "block", "FR", 2, False),
        "c1": (0.85, "block", "ZZ", 1, True), "c2": (0.8, "challenge", None, 1, False),
    }
    decisions = spark.createDataFrame([(END, "ch", s, v[0], v[1]) for s, v in sessions.items()], "ts timestamp, channel_id string, session_id string, score double, action string")
    requests = [(f"r{s}{i}", T + dt.timedelta(seconds=i), "ch", s, v[2] if i == 0 else "US", v[3] if i == 0 else 9) for s, v in sessions.items() for i in range(2)]
    cdn = spark.createDataFrame(requests, "request_id string, ts timestamp, channel_id string, session_id string, country string, asn long")
    beacons = spark.createDataFrame([("ch", s) for s, v in sessions.items() if v[4]] * 2 + [("other", "a3")], "channel_id string, session_id string")
    ranges = spark.createDataFrame([(2, "T-MOBILE Net"), (2, "Mobile"), (1, "Cable")], "asn long, as_org string")
    found = adaptive.adaptive_decisions(decisions, cdn, beacons, adaptive.mobile_carriers(ranges), min_windows=2).collect()
    # Real players score 0.1, 0.2, 0.5, 0.6 and 0.85: 0.5 overall, 0.5 in DE, 0.1 in FR, and too few elsewhere.
    assert {r.session_id: (r.country, r.mobile, r.baseline, r.adapted_score, r.adapted_action) for r in found} == {
        "a1": ("DE", False, 0.5, 0.5, "challenge"), "a2": ("DE", False, 0.5, 0.6, "challenge"), "a3": ("DE", True, 0.5, 0.9, "block"),
        "b1": ("FR", False, 0.1, 0.1, "count"), "b2": ("FR", False, 0.1, 0.2, "count"), "b3": ("FR", True, 0.1, 0.8, "challenge"),
        "c1": ("unknown", False, 0.5, 0.85, "block"), "c2": ("unknown", False, 0.5, 0.8, "challenge"),
    }
    # Without the windows of low scores, DE's players lie above the others and its scores are lowered.
    fewer = decisions.where("session_id not in ('c1', 'a1')")
    found = adaptive.adaptive_decisions(fewer, cdn, beacons, adaptive.mobile_carriers(ranges), min_windows=1).collect()
    assert {r.session_id: (r.baseline, r.adapted_score, r.adapted_action) for r in found if r.country == "DE"} == {"a2": (0.6, 0.2, "count"), "a3": (0.6, 0.5, "suppress")}
