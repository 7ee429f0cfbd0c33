"""Farm clustering on small made-up request logs."""

import datetime as dt

from sightline.operators import graph

T0 = dt.datetime(2026, 12, 2, 3, 0, 0)
SCHEMA = (
    "request_id string, ts timestamp, channel_id string, session_id string, client_ip string, asn bigint, ja4 string"
)
DEC = "ts timestamp, session_id string, score double"


def test_components_through_addresses_and_start_tuples(spark):
    rows = []
    # farm A: six sessions on two addresses, chained s0-s1-s2 on one, s3-s4-s5 on another,
    # and s2 also on the second address: one component of six.
    for i in range(6):
        ip = "198.51.100.1" if i < 3 else "198.51.100.2"
        rows.append((f"r{i}", T0 + dt.timedelta(minutes=i * 7), "ch", f"a{i}", ip, 7922 + i, f"fp{i}"))
    rows.append(("r_link", T0 + dt.timedelta(hours=1), "ch", "a2", "198.51.100.2", 7922, "fp2"))
    # farm B: five sessions, different addresses, same channel/asn/ja4/start minute
    for i in range(5):
        rows.append((f"b{i}", T0 + dt.timedelta(seconds=i), "ch", f"b{i}", f"203.0.113.{i}", 16509, "ja4h_bot"))
    # placeholder addresses never link; a huge shared address links nobody with max_degree 3
    for i in range(4):
        rows.append((f"p{i}", T0 + dt.timedelta(hours=2, minutes=i * 3), "ch", f"p{i}", "-" if i % 2 else "", i, f"q{i}"))
    cdn = spark.createDataFrame(rows, SCHEMA)
    dec = spark.createDataFrame([(T0, "a0", 0.9), (T0, "a5", 0.5), (T0, "b1", 1.0)], DEC)
    got = {r["cluster_id"]: r for r in graph.bot_farm_clusters(cdn, dec, min_size=5, max_degree=10).collect()}
    assert set(got) == {"a0", "b0"}
    assert got["a0"]["sessions"] == 6 and got["a0"]["addresses"] == 2
    assert abs(got["a0"]["mean_score"] - 0.7) < 1e-12
    assert got["b0"]["sessions"] == 5 and got["b0"]["addresses"] == 5 and got["b0"]["mean_score"] == 1.0
    capped = graph.bot_farm_clusters(cdn, dec, min_size=5, max_degree=3).collect()
    assert [r["cluster_id"] for r in capped] == []


def test_long_chain_is_one_component(spark):
    edges = spark.range(150).selectExpr("cast(id as string) as session_id", "explode(array(id, id + 1)) as attr").selectExpr(
        "session_id", "cast(attr as string) as attr"
    )
    assert {r["label"] for r in graph.session_components(edges).collect()} == {"0"}
    pairs = spark.createDataFrame([(5, 3), (3, 9), (7, 8), (4, 4)], "a long, b long")
    assert sorted(map(tuple, graph.connected_components(pairs).collect())) == [(3, 3), (5, 3), (7, 7), (8, 7), (9, 3)]
