"""Properties: row order and partitioning change nothing; counts add up."""

from hypothesis import given, settings
from hypothesis import strategies as st

from sightline.operators import reports, scoring

SCHEMA = "ts timestamp, session_id string, channel_id string, score double, action string"


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 3), st.floats(0, 1, allow_nan=False), st.integers(0, 86399)),
        min_size=1,
        max_size=40,
    ),
    st.integers(1, 7),
)
def test_score_bands_add_up_and_ignore_partitioning(spark, rows, parts):
    import datetime as dt

    as_of = dt.datetime(2027, 1, 1)
    data = [
        (as_of - dt.timedelta(seconds=sec + 1), f"s{s}", f"c{c}", score, "count") for s, c, score, sec in rows
    ]
    df = spark.createDataFrame(data, SCHEMA)
    a = {r["channel_id"]: r.asDict() for r in reports.channel_metrics_by_score(df).collect()}
    b = {r["channel_id"]: r.asDict() for r in reports.channel_metrics_by_score(df.repartition(parts)).collect()}
    assert a == b
    for r in a.values():
        assert r["count_band"] + r["suppress_band"] + r["challenge_band"] + r["block_band"] == sum(
            1 for _, c, _, _ in rows if f"c{c}" == r["channel_id"]
        )


FEATURES = (
    "reqs_per_min double, unique_segments long, cadence_std_ms double, non200_rate double, cmcd_bl_avg double, "
    "cmcd_br_changes long, ja4_rarity_score double, asn_type string, referrer_entropy double"
)


def api_rules_in_python(f):
    """The API rules written out directly, as (reason, weight, fired)."""
    rpm = f["reqs_per_min"]
    bl = f["cmcd_bl_avg"]
    return [
        ("datacenter_asn", 0.4, f["asn_type"] == "hosting"),
        ("lockstep_cadence", 0.3, f["cadence_std_ms"] < 20),
        ("high_error_rate", 0.2, f["non200_rate"] > 0.1),
        ("unusual_request_rate", 0.15, rpm > 25 or rpm < 3),
        ("uncommon_ja4", 0.25, f["ja4_rarity_score"] > 0.7),
        ("cmcd_inconsistent", 0.2, bl is not None and bl > 10000 and f["cmcd_br_changes"] > 10),
        ("low_referrer_entropy", 0.1, f["referrer_entropy"] < 0.5),
        ("impossible_segment_ratio", 0.3, f["unique_segments"] > 3 * max(1, int(rpm / 10))),
        ("perfect_timing_pattern", 0.4, f["cadence_std_ms"] == 0 and rpm > 10),
    ]


@settings(max_examples=30, deadline=None)
@given(
    st.fixed_dictionaries(
        {
            "reqs_per_min": st.sampled_from([-1.0, 2.9, 3.0, 10.0, 10.5, 25.0, 25.1, 60.0]),
            "unique_segments": st.sampled_from([0, 3, 4, 6, 30]),
            "cadence_std_ms": st.sampled_from([0.0, 19.999, 20.0, 500.0]),
            "non200_rate": st.sampled_from([0.0, 0.1, 0.1000001]),
            "cmcd_bl_avg": st.sampled_from([None, 0.0, 10000.0, 10000.5]),
            "cmcd_br_changes": st.sampled_from([0, 10, 11]),
            "ja4_rarity_score": st.sampled_from([0.0, 0.7, 0.9]),
            "asn_type": st.sampled_from(["hosting", "residential", "unknown"]),
            "referrer_entropy": st.sampled_from([0.0, 0.5, 2.0]),
        }
    )
)
def test_rule_score_is_the_ordered_double_sum(spark, f):
    names = [c.split()[0] for c in FEATURES.split(", ")]
    df = spark.createDataFrame([tuple(f[n] for n in names)], FEATURES)
    r = scoring.score_rules(df, scoring.api_rules()).first()
    total, expected = 0.0, []
    for reason, weight, on in api_rules_in_python(f):
        if on:
            total += weight
            expected.append(reason)
    total = min(1.0, total)
    assert r["reasons"] == expected
    assert r["raw_score"] == total
    ladder = "block" if total >= 0.8 else "challenge" if total >= 0.5 else "suppress" if total >= 0.3 else "count"
    assert r["action"] == ladder
