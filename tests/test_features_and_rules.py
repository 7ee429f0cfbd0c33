"""Window features and rule scores on small inputs built here, worked by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sightline.operators import api, features, scoring
from sightline.plans import decisions

T0 = dt.datetime(2026, 12, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
SCHEMA = (
    "request_id string, ts timestamp, channel_id string, session_id string, client_ip string, user_agent string, "
    "referrer string, host string, path string, query string, status int, ttfb_ms bigint, resp_bytes bigint, "
    "country string, asn bigint, ja3 string, ja4 string, cmcd map<string,string>"
)


def req(i, seconds, session="s1", channel="c1", path=None, status=200, ttfb=100, asn=7922, ja4="ja4h_chrome_browser_x1",
        referrer="https://a.example/", cmcd=None, country="US"):
    return (
        f"req_{session}_{i:05d}", T0 + dt.timedelta(seconds=seconds), channel, session, "10.0.0.1", "ua", referrer,
        "edge", path or f"/live/seg{i}.ts", "", status, ttfb, 100, country, asn, "ja3", ja4, cmcd,
    )


def one(spark, rows):
    out = features.session_features(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 1
    return out[0].asDict()


def test_viewer_scenario(spark):
    # 30 requests at 6i + i%3 seconds, one 404, buffer 5000 + 1000 (i % 3).
    rows = [
        req(i, 6 * i + i % 3, status=404 if i == 19 else 200, ttfb=120 + 10 * (i % 5),
            ja4="ja4h_chrome_browser", cmcd={"bl": str(5000 + 1000 * (i % 3)), "br": "1500"})
        for i in range(30)
    ]
    f = one(spark, rows)
    assert f["n_events"] == 30 and f["reqs_per_min"] == 6.0 and f["unique_segments"] == 30
    assert f["avg_ttfb_ms"] == pytest.approx(140.0)
    assert f["cadence_std_ms"] == pytest.approx(1412.471, abs=1e-3)
    assert f["non200_rate"] == pytest.approx(1 / 30)
    assert f["cmcd_bl_avg"] == pytest.approx(6000.0)
    assert f["ja4_rarity_score"] == 0.9  # 19 characters
    assert f["referrer_entropy"] == 0.0
    d = decisions.batch_decisions(spark.createDataFrame(rows, SCHEMA)).first()
    assert d["reasons"] == ["uncommon_ja4", "low_referrer_entropy", "impossible_segment_ratio"]
    assert d["score"] == 0.65 and d["action"] == "challenge"


def test_farm_scenario(spark):
    rows = [req(i, 6 * i, asn=16509, ja4="ja4h_bot_unusual", ttfb=85, cmcd={"bl": "8000"}) for i in range(30)]
    d = decisions.batch_decisions(spark.createDataFrame(rows, SCHEMA)).first()
    assert d["reasons"] == [
        "datacenter_asn", "lockstep_cadence", "uncommon_ja4", "low_referrer_entropy", "impossible_segment_ratio"
    ]
    assert d["score"] == 1.0 and d["action"] == "block"
    assert d["ts"] == T0.replace(tzinfo=None) + dt.timedelta(minutes=5)


def test_duplicates_ties_and_dirty_cmcd(spark):
    rows = [
        req(0, 0, cmcd={"br": "1500"}),
        req(0, 0, cmcd={"br": "1500"}),  # a repeated delivery counts once
        req(1, 1, cmcd={"br": "auto"}),  # unparsable values are dropped before pairing
        req(2, 1, cmcd={"br": "1500", "bl": "NaN"}, ttfb=0),
        req(3, 2, cmcd={"br": "3000", "bl": "1500.0"}, ttfb=None, status=None),
    ]
    f = one(spark, rows)
    assert f["n_events"] == 4
    assert f["cmcd_br_changes"] == 1
    assert f["cmcd_bl_avg"] == 1500.0
    assert f["avg_ttfb_ms"] == 100.0  # zeros and nulls left out
    assert f["non200_rate"] == 0.0  # missing status reads as 200
    # gaps 1000, 0, 1000 ms: sample deviation of [1000, 0, 1000]
    assert f["cadence_std_ms"] == pytest.approx(577.3502691896257)


def test_first_event_and_invalid_rows(spark):
    rows = [
        req(0, 10, ja4="", asn=None, session="s2"),
        req(1, 20, ja4="ja4h_chrome_browser_long", asn=16509, session="s2"),
        req(2, 5, session=""),  # empty session id: not a viewer window
        req(3, 5, channel=None),
    ]
    rows.append(req(4, 5, session="s2")[:1] + (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc),) + req(4, 5)[2:])
    f = one(spark, rows)
    assert f["n_events"] == 2
    assert f["ja4_rarity_score"] == 0.0 and f["asn_type"] == "unknown"
    assert f["cadence_std_ms"] == 0.0  # fewer than three requests


def test_ja4_length_boundary_and_entropy(spark):
    rows = [req(0, 0, ja4="ja4h_" + "a" * 15, referrer="x"), req(1, 6, referrer="y"), req(2, 12, referrer="")]
    f = one(spark, rows)
    assert f["ja4_rarity_score"] == 0.3  # 20 characters, browser prefix
    assert f["referrer_entropy"] == pytest.approx(1.0)


def test_window_edges(spark):
    rows = [req(0, 299.999999), req(1, 300)]
    out = features.session_features(spark.createDataFrame(rows, SCHEMA)).orderBy("window_start").collect()
    assert [r["n_events"] for r in out] == [1, 1]
    assert out[1]["window_start"] == T0.replace(tzinfo=None) + dt.timedelta(minutes=5)


def test_rule_sum_stays_below_block(spark):
    # hosting + lockstep + low entropy add to 0.7999999999999999 in rule order.
    df = spark.createDataFrame(
        [("s", "c", 10.0, 3, 0.0, 5.0, 0.0, None, 0, 0.3, "hosting", 0.0)],
        "session_id string, channel_id string, reqs_per_min double, unique_segments long, avg_ttfb_ms double, "
        "cadence_std_ms double, non200_rate double, cmcd_bl_avg double, cmcd_br_changes long, "
        "ja4_rarity_score double, asn_type string, referrer_entropy double",
    )
    r = scoring.score_rules(df, scoring.api_rules()).first()
    assert r["raw_score"] == 0.7999999999999999
    assert r["action"] == "challenge"
    assert r["reasons"] == ["datacenter_asn", "lockstep_cadence", "low_referrer_entropy"]


# Posted bodies made up for the test; values follow the scoring API's examples.
API_CASES = [
    ({"reqs_per_min": 60, "unique_segments": 30, "cadence_std_ms": 50, "non200_rate": 0.01, "asn_type": "hosting"},
     0.95, "block"),
    ({"reqs_per_min": 60, "unique_segments": 30, "cadence_std_ms": 0, "non200_rate": 0.01, "asn_type": "residential"},
     1.0, "block"),
    ({"reqs_per_min": 10, "unique_segments": 10, "cadence_std_ms": 200, "non200_rate": 0.02,
      "asn_type": "residential", "ja4_rarity_score": 0.2, "referrer_entropy": 2.5}, 0.3, "suppress"),
    ({"reqs_per_min": 15, "unique_segments": 15, "cadence_std_ms": 100, "non200_rate": 0.02,
      "asn_type": "residential"}, 0.4, "suppress"),
    ({"reqs_per_min": 10, "unique_segments": 3, "cadence_std_ms": 200, "non200_rate": 0,
      "asn_type": "residential", "ja4_rarity_score": 0.3, "referrer_entropy": 2.0}, 0.0, "count"),
    ({"reqs_per_min": 10, "unique_segments": 3, "cadence_std_ms": 5, "non200_rate": 0, "asn_type": "hosting",
      "ja4_rarity_score": 0.3, "referrer_entropy": 0}, 0.8, "challenge"),
]


def _body(fields):
    import json

    base = {"session_id": "s", "channel_id": "c", "avg_ttfb_ms": 100}
    return json.dumps({**base, **fields})


def test_api_vectors(spark):
    rows = [(i, T0, "10.0.0.9", _body(f)) for i, (f, _, _) in enumerate(API_CASES)]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, client_ip string, body string")
    got = {r["request_id"]: r for r in api.api_scoring(df).collect()}
    for i, (_, score, action) in enumerate(API_CASES):
        assert got[i]["valid"], got[i]
        assert got[i]["score"] == score and got[i]["action"] == action, (i, got[i])


def test_api_rejects(spark):
    bodies = [
        '{"session_id": "s", "channel_id": "c", "reqs_per_min": "12.5", "unique_segments": "x", '
        '"avg_ttfb_ms": 1, "cadence_std_ms": 1, "non200_rate": -0.5}',
        '{"session_id": 5, "reqs_per_min": null, "unique_segments": 3, "avg_ttfb_ms": 1, '
        '"cadence_std_ms": 1, "non200_rate": 0, "extra": 1}',
        '{"session_id": "s", "channel_id": "c", "reqs_per_min"',
    ]
    df = spark.createDataFrame(
        [(i, T0, "ip", b) for i, b in enumerate(bodies)], "request_id long, received_at timestamp, client_ip string, body string"
    )
    got = {r["request_id"]: r for r in api.api_scoring(df).collect()}
    assert got[0]["errors"] == ["unique_segments"] and got[0]["score"] is None
    assert got[1]["errors"] == ["channel_id", "reqs_per_min", "session_id"]
    assert got[2]["errors"] == ["body"] and not got[2]["valid"]


def test_partitioning_does_not_change_features(spark):
    rows = [req(i, 2 * i + (i % 7), session=f"s{i % 3}", referrer=f"r{i % 4}") for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA)
    a = features.session_features(df.repartition(1)).orderBy("session_id", "window_start").collect()
    b = features.session_features(df.repartition(13).orderBy(F.rand(3))).orderBy("session_id", "window_start").collect()
    assert a == b


def test_mobile_allow_list(spark):
    rows = [req(i, 6 * i, asn=21928) for i in range(3)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert features.session_features(df).first()["asn_type"] == "residential"
    assert features.session_features(df, mobile_asns=(21928,)).first()["asn_type"] == "mobile"


def test_frequency_rarity(spark):
    import datetime as dt2

    as_of = dt2.datetime(2026, 12, 1, 13, 0, 0)
    rows = []
    # common fingerprint: 8 requests in 2 sessions; rare one: 1 request; one session without JA4.
    for i in range(4):
        rows.append(req(i, 6 * i, session="s1", ja4="ja4h_common_fingerprint"))
        rows.append(req(i, 6 * i + 1, session="s2", ja4="ja4h_common_fingerprint"))
    rows.append(req(0, 3, session="s3", ja4="ja4h_rare_fingerprint_x"))
    rows.append(req(0, 4, session="s4", ja4=""))
    got = {r["session_id"]: r["ja4_rarity_score"] for r in features.frequency_rarity_features(
        spark.createDataFrame(rows, SCHEMA), as_of=as_of).collect()}
    import math

    assert got["s1"] == got["s2"] == 0.0
    assert abs(got["s3"] - (1 - math.log(2) / math.log(9))) < 1e-12
    assert got["s4"] == 0.0


def test_slices_of_a_flooding_session_add_up_to_its_windows(spark):
    import random

    from helpers import assert_same_rows
    from pyspark.sql import functions as F

    from sightline.operators import features

    # Made up: one session sends nine in ten requests, with ties, gaps and missing values.
    rng = random.Random(9)
    rows = []
    for i in range(3000):
        flood = i % 10 > 0
        rows.append((
            f"r{i}", 1_790_000_000_000_000 + rng.randrange(900) * 1_000_000 + rng.choice([0, 0, 123]), "ch", "flood" if flood else f"s{i % 4}",
            rng.choice([None, "/a.ts", f"/{i}.m4s", "/x.m3u8"]), rng.choice([None, 200, 404]), rng.choice([None, 0, 70]), rng.choice([None, 0, 16509]),
            rng.choice([None, "", "bot"]), rng.choice([None, "", "a", "b", f"r{i % 50}"]), {"br": rng.choice(["1", "2", "x"]), "bl": rng.choice(["5", "NaN"])},
        ))
    cdn = spark.createDataFrame(rows, "request_id string, us long, channel_id string, session_id string, path string, status int, ttfb_ms long, asn long, ja4 string, referrer string, cmcd map<string,string>").withColumn("ts", F.timestamp_micros("us"))
    for profile in ("stream", "design"):
        whole = features.features_from_events(features.window_events(features.valid_requests(cdn)), 5.0, profile)
        assert_same_rows(features.session_features(cdn, profile=profile).toPandas(), whole.toPandas())
