"""Cross-checks between reports that must agree, on the shipped tables."""

import pytest

from helpers import data_dir
from sightline.plans import catalog


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_channel_metrics_maps_match_breakdowns(spark, sf):
    folder = data_dir(sf)
    metrics = {r["channel_id"]: r for r in catalog.channel_metrics(spark, folder).collect()}
    asns, geo = {}, {}
    for r in catalog.top_asns(spark, folder).collect():
        asns.setdefault(r["channel_id"], {})[str(r["asn"])] = r["pairs"]
    for r in catalog.geo_distribution(spark, folder).collect():
        if r["country"] is not None:
            geo.setdefault(r["channel_id"], {})[r["country"]] = r["pairs"]
    assert metrics
    for ch, m in metrics.items():
        assert dict(m["top_asns"]) == asns.get(ch, {})
        assert dict(m["geo"]) == geo.get(ch, {})
        assert m["adjusted_viewers"] == m["counted"] + int(m["challenged"] * 0.7)
        assert m["counted"] + m["suppressed"] + m["challenged"] + m["blocked"] >= m["unique_viewers"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_state_rollup_equals_direct_daily_grouping(spark, sf):
    from pyspark.sql import functions as F

    folder = data_dir(sf)
    dec = spark.read.parquet(f"{folder}/decision_log.parquet")
    direct = {
        (r[0], r[1]): (r[2], r[3], r[4])
        for r in dec.groupBy("channel_id", F.date_trunc("day", "ts"))
        .agg(F.count_distinct("session_id"), F.count_if(F.col("action") == "block"), F.count(F.lit(1)))
        .collect()
    }
    merged = {
        (r["channel_id"], r["period_start"]): (r["unique_sessions"], r["blocks"], r["decisions"])
        for r in catalog.channel_state_rollup(spark, folder).collect()
    }
    assert merged == direct


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_sketch_counts_within_bounds(spark, sf):
    from pyspark.sql import functions as F

    folder = data_dir(sf)
    cdn = spark.read.parquet(f"{folder}/cdn_requests.parquet")
    approx = {(r["channel_id"], r["day"]): r["approx_sessions"] for r in catalog.approx_channel_uniques(spark, folder).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in cdn.where("length(session_id) > 0 AND length(channel_id) > 0 AND ts >= '2000-01-01'")
        .groupBy("channel_id", F.to_date("ts"))
        .agg(F.count_distinct("session_id"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (1 if n <= 100 else 0.05 * n)
