"""Request preparation and message decoding on small made-up rows."""

import datetime as dt
import hashlib

from sightline.functions import columns as C
from sightline.sources import ingest

CDN = "request_id string, session_id string, query string, cmcd map<string,string>, client_ip string, user_agent string, ja4 string"


def test_player_event_flattening(spark):
    t = dt.datetime(2026, 12, 1, 0, 0, 1, 900000)
    rows = [
        ("s1", "v1", "c1", "heartbeat", t, {"channel_id": "c9", "buffer_length": "7.9", "bitrate": "1500"}),
        ("s1", "v1", "c1", "error", t, {"error_code": "fragLoadError", "bitrate": "1500.0"}),
    ]
    df = spark.createDataFrame(
        rows, "session_id string, viewer_id string, channel_id string, event_type string, timestamp timestamp, data map<string,string>"
    )
    got = ingest.player_event_ingest(df).collect()
    assert got[0]["channel_id"] == "c9" and got[0]["buffer_len_ms"] == 7 and got[0]["bitrate"] == 1500
    assert got[0]["event_id"] == f"s1_{int(t.replace(tzinfo=dt.timezone.utc).timestamp())}"
    assert got[1]["error_code"] == "fragLoadError" and got[1]["bitrate"] is None


def test_epoch_text(spark):
    ts = [dt.datetime(2024, 12, 13, 11, 50, 14, 301284), dt.datetime(2024, 12, 13, 11, 50, 14, 300000),
          dt.datetime(2024, 12, 13, 11, 50, 14)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    got = [r[0] for r in df.select(C.epoch_text("ts")).collect()]
    assert got == ["1734090614.301284", "1734090614.3", "1734090614.0"]
