"""Player telemetry jobs against straightforward per-session loops on made-up beacons."""

import datetime as dt
import math
import random

from sightline.operators import player

T0 = dt.datetime(2026, 12, 1, 20, 0, 0)
SCHEMA = "session_id string, viewer_id string, channel_id string, event_type string, timestamp timestamp, data map<string,string>"


def beacons():
    rows = []
    for s, n in (("p1", 40), ("p2", 25)):
        for i in range(n):
            t = T0 + dt.timedelta(seconds=6 * i + (1 if s == "p2" else 0))
            rows.append((s, "v_" + s, "ch", "segment_loaded", t,
                         {"segment_sn": str(i), "bytes": str(200000 + 7919 * (i % 11)), "load_time_ms": str(100 + 13 * (i % 7))}))
        rows.append((s, "v_" + s, "ch", "heartbeat", T0 + dt.timedelta(seconds=61), {"current_time": "55.5", "buffer_length": "7.2"}))
    rows.append(rows[3])  # a repeated beacon counts once
    rows.append(("p1", "v_p1", "ch", "segment_loaded", T0 + dt.timedelta(seconds=7), {"segment_sn": "99", "bytes": "5", "load_time_ms": "0"}))
    rows.append(("p1", "v_p1", "ch", "segment_loaded", T0 + dt.timedelta(seconds=8), {"segment_sn": "98", "bytes": "x", "load_time_ms": "4"}))
    rows.append(("p1", "v_p1", "ch", "level_switched", T0 + dt.timedelta(seconds=100), {"level": "2", "bitrate": "3000000"}))
    # stalls: end with none open, start, start while open, end, start left open at the end
    for sec, kind, pos in ((10, "stall_end", None), (20, "stall_start", "12.0"), (25, "buffer_empty", "13.0"),
                           (31.5, "stall_end", None), (200, "stall_start", "190.0")):
        data = {"current_time": pos} if pos else {}
        rows.append(("p2", "v_p2", "ch", kind, T0 + dt.timedelta(seconds=sec), data))
    return rows


def smoothed(values):
    avg, out = 0, []
    for k in values:
        avg = k if avg == 0 else math.floor(0.7 * avg + 0.3 * k + 0.5)
        out.append(avg)
    return out


def test_moving_average_of_beacons(spark):
    got = player.throughput_ewma(spark.createDataFrame(beacons(), SCHEMA)).toPandas()
    expected = []
    for s, n in (("p1", 40), ("p2", 25)):
        kbps = [math.floor((200000 + 7919 * (i % 11)) * 8 / (100 + 13 * (i % 7)) + 0.5) for i in range(n)]
        expected += [(s, i, k, avg) for i, (k, avg) in enumerate(zip(kbps, smoothed(kbps)))]
    got = got.sort_values(["session_id", "segment_sn"])
    assert list(zip(got.session_id, got.segment_sn, got.kbps, got.ewma_kbps)) == expected


def test_moving_average_across_slices(spark):
    """Long sessions in many slices equal the plain loop, whatever they hold."""
    draw = random.Random(5)
    sessions = {
        "steady": [3000] * 700,
        "one kbps apart": [3000 + i % 2 for i in range(700)],
        "wild": [draw.randrange(1, 90000) for _ in range(900)],
        "silent, then low": [0] * 300 + [draw.randrange(0, 4) for _ in range(500)],
        "below zero": [draw.randrange(-3, 4) for _ in range(600)],
        "beyond any network": [2**42] + [draw.randrange(0, 9000) for _ in range(400)],
        "single": [7],
        None: [draw.randrange(1, 5000) for _ in range(200)],
    }
    rows = [
        # Made-up beacons: one byte in 8 ms is 1 kbps.
        (s, "v", "ch", "segment_loaded", T0 + dt.timedelta(seconds=6 * i), {"segment_sn": str(i), "bytes": str(k), "load_time_ms": "8"})
        for s, values in sessions.items()
        for i, k in enumerate(values)
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    for slice_rows in (256, 90):
        got = {}
        for r in player.throughput_ewma(table, slice_rows).collect():
            got.setdefault(r["session_id"], []).append((r["segment_sn"], r["kbps"], r["ewma_kbps"]))
        assert {s: sorted(found) for s, found in got.items()} == {
            s: list(zip(range(len(values)), values, smoothed(values))) for s, values in sessions.items()
        }


def test_moving_average_without_beacons(spark):
    assert player.throughput_ewma(spark.createDataFrame([], SCHEMA)).collect() == []


def test_stall_intervals(spark):
    got = player.stall_intervals(spark.createDataFrame(beacons(), SCHEMA)).collect()
    assert len(got) == 1
    r = got[0]
    assert r["session_id"] == "p2"
    assert r["stall_start"] == T0 + dt.timedelta(seconds=20)
    assert r["stall_end"] == T0 + dt.timedelta(seconds=31.5)
    assert r["stall_ms"] == 11500 and r["start_position"] == 12.0


def test_session_minutes(spark):
    got = player.player_session_analytics(spark.createDataFrame(beacons(), SCHEMA))
    rows = {(r["session_id"], r["minute"]): r for r in got.collect()}
    # p1 spans 0..234 s: minutes 1, 2, 3
    assert sorted(m for s, m in rows if s == "p1") == [1, 2, 3]
    m1 = rows[("p1", 1)]
    assert m1["session_duration_ms"] == 60000
    assert m1["events_so_far"] == 10 + 2  # ten segments and two bad loads before 60 s
    assert m1["current_time"] is None and m1["bitrate"] == 1500
    m2 = rows[("p1", 2)]
    assert m2["current_time"] == 55.5 and m2["buffer_length"] == 7.2
    assert m2["bitrate"] == 3000000


def test_stalls_match_state_machine_on_odd_tables(spark):
    import os

    import pytest

    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    b = spark.read.parquet(os.path.join(base, "odd", "player_beacons.parquet"))
    got = sorted((r.session_id, r.stall_start, r.stall_end, r.stall_ms) for r in player.stall_intervals(b).collect())
    rows = player.distinct_beacons(b).select("session_id", "timestamp", "event_type").toPandas()
    rows["is_end"] = (rows.event_type == "stall_end").astype(int)
    expected = []
    for sid, g in rows.sort_values(["session_id", "timestamp", "is_end"]).groupby("session_id"):
        opened = None
        for t, e in zip(g.timestamp, g.event_type):
            if e in ("stall_start", "buffer_empty") and opened is None:
                opened = t
            elif e == "stall_end" and opened is not None:
                expected.append((sid, opened.to_pydatetime(), t.to_pydatetime(), int((t - opened).value // 1_000_000)))
                opened = None
    assert got == sorted(expected)
