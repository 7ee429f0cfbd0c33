"""Streaming jobs against the batch jobs over the same messages."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from sightline.streaming import live_actions

T0 = dt.datetime(2026, 12, 30, 0, 0, 0, tzinfo=dt.timezone.utc)
COLS = ["ts", "session_id", "channel_id", "score", "confidence", "reasons", "action", "model_version"]


def _msg(i, session, seconds, **extra):
    # Made-up CDN log messages for the test.
    body = {
        "ts": (T0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        "request_id": f"req_{session}_{i:04d}",
        "channel_id": "ch_1",
        "session_id": session,
        "path": f"/live/seg{i}.ts",
        "status": 200,
        "ttfb_ms": 90,
        "asn": 16509 if session == "farm" else 7922,
        "ja4": "ja4h_chrome_browser_long_1",
        "referrer": "https://a.example/",
        "cmcd": {"br": "1500", "bl": "9000"},
    }
    body.update(extra)
    return body


def make_feed(spark, folder, n_files=4):
    rows = []
    offset = 0
    for session in ("farm", "viewer"):
        for i in range(120):
            seconds = 6 * i if session == "farm" else 5 * i + (i % 4)
            arrival = T0 + dt.timedelta(seconds=seconds + 2)
            rows.append((offset, "cdn-logs", 0, arrival, json.dumps(_msg(i, session, seconds))))
            offset += 1
    # a redelivery, bad JSON, an unparsable ts, a future ts, a late message, a numeric-string status
    rows.append((offset, "cdn-logs", 0, T0 + dt.timedelta(seconds=400), rows[5][4]))
    rows.append((offset + 1, "cdn-logs", 0, T0 + dt.timedelta(seconds=400), '{"ts": "2026-12-30T00'))
    rows.append((offset + 2, "cdn-logs", 0, T0 + dt.timedelta(seconds=400), json.dumps(_msg(900, "viewer", 1, ts="not-a-time"))))
    rows.append((offset + 3, "cdn-logs", 0, T0, json.dumps(_msg(901, "viewer", 9000))))
    rows.append((offset + 4, "cdn-logs", 0, T0 + dt.timedelta(seconds=1500), json.dumps(_msg(902, "farm", 30))))
    rows.append((offset + 5, "cdn-logs", 0, T0 + dt.timedelta(seconds=700), json.dumps(_msg(903, "viewer", 600, status="404"))))
    df = spark.createDataFrame(rows, "feed_offset long, topic string, feed_partition int, arrival_ts timestamp, value string")
    step = (len(rows) + n_files - 1) // n_files
    for k in range(n_files):
        part = df.where((F.col("feed_offset") >= k * step) & (F.col("feed_offset") < (k + 1) * step))
        part.coalesce(1).write.mode("append").parquet(folder)
    return df


def test_actions_are_replaced_withdrawn_and_forgotten(spark, tmp_path):
    out = str(tmp_path / "out")

    def decide(batch_id, *rows):
        schema = "session_id string, channel_id string, ts timestamp, action string, score double, confidence double, reasons array<string>, model_version string, features map<string,string>"
        made = [(s, c, T0 + dt.timedelta(minutes=m), action, 0.9, None, [], None, None) for s, c, m, action in rows]
        live_actions.plans_of(spark.createDataFrame(made, schema), batch_id).write.mode("append").parquet(f"{out}/plans")
        query = live_actions.start_enforcement_stream(spark, out)
        query.awaitTermination()
        states = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
        found = {(r.session_id, r.channel_id, (r.timestamp - T0.replace(tzinfo=None)).seconds // 60): (r.action, (r.ended_at - r.timestamp).seconds // 60, r.replaced) for r in live_actions.read_actions(spark, out).collect()}
        return found, states[-1]

    assert decide(0, ("s", "a", 5, "block"), ("s", "b", 5, "count"), ("t", "a", 5, "suppress"))[0] == {("s", "a", 5): ("block", 60, False), ("t", "a", 5): ("suppress", 15, False)}
    # A shorter action of another channel takes over; an earlier decision turns out harmless.
    assert decide(1, ("s", "b", 10, "challenge"), ("t", "a", 5, "count"))[0] == {("s", "a", 5): ("block", 5, True), ("s", "b", 10): ("challenge", 5, False)}
    # Hours later another session moves time on, and nothing of the first is kept in state.
    found, kept = decide(2, ("u", "a", 600, "block"))
    assert found == {("s", "a", 5): ("block", 5, True), ("s", "b", 10): ("challenge", 5, False), ("u", "a", 600): ("block", 60, False)}
    assert kept < 6
