"""Learned scorers: invariants and held-out quality on the shipped tables."""

from pyspark.sql import functions as F

from helpers import data_dir
from sightline.operators import features, ml


def test_isolation_forest_invariants_and_farm_separation(spark):
    folder = data_dir("sf0.01")
    feats = features.session_features(spark.read.parquet(f"{folder}/cdn_requests.parquet")).persist()
    risk = ml.anomaly_scores(feats)
    j = risk.join(feats, ["channel_id", "session_id", "window_start"]).persist()
    bounds = j.agg(F.min("risk"), F.max("risk"), F.count(F.lit(1))).first()
    assert 0.25 <= bounds[0] and bounds[1] <= 0.75 and bounds[2] == feats.count()
    spread = j.groupBy(*ml.ANOMALY_INPUTS).agg(F.countDistinct("risk").alias("n")).agg(F.max("n")).first()[0]
    assert spread == 1  # identical inputs, identical risk
    farm = (F.col("asn_type") == "hosting") & (F.col("cadence_std_ms") == 0)
    means = {r[0]: r[1] for r in j.groupBy(farm).agg(F.avg("risk")).collect()}
    assert means[True] > means[False]
    again = ml.anomaly_scores(feats)
    assert again.exceptAll(risk).count() == 0  # a refit on the same data gives the same model


def test_supervised_model_held_out_auc(spark):
    folder = data_dir("sf0.1")
    feats = features.session_features(spark.read.parquet(f"{folder}/cdn_requests.parquet"))
    reviews = spark.read.parquet(f"{folder}/session_reviews.parquet")
    scores, metrics, _ = ml.train_bot_model(feats, reviews)
    assert metrics["test_auc"] is not None and metrics["test_auc"] > 0.8
    split = {r["session_id"]: r["split"] for r in scores.select("session_id", "split").collect()}
    again = {r["session_id"]: r["split"] for r in ml.train_bot_model(feats, reviews)[0].select("session_id", "split").collect()}
    assert split == again
    p = scores.agg(F.min("bot_probability"), F.max("bot_probability")).first()
    assert 0.0 <= p[0] and p[1] <= 1.0


def test_baseline_alert_episodes_match_a_loop(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    base = dt.datetime(2026, 12, 1)
    # Made-up deviation rows: channel c1 has flagged windows 0,1,2 and 5; c2 only window 7.
    rows = []
    for ch, idx, sess, z in [("c1", 0, "a", 4.0), ("c1", 1, "b", 5.0), ("c1", 1, "a", 3.6), ("c1", 2, "c", 9.0),
                             ("c1", 3, "d", 1.0), ("c1", 5, "a", 4.0), ("c1", 6, "e", None), ("c2", 7, "x", 8.0),
                             ("c2", 8, "y", 3.5)]:
        rows.append((ch, sess, base + dt.timedelta(minutes=5 * idx), z))
    dev = spark.createDataFrame(rows, "channel_id string, session_id string, window_start timestamp, max_abs_z double")
    got = [r.asDict() for r in ml.channel_baseline_alerts(dev, threshold=3.5, min_windows=1).orderBy("channel_id", "episode_start").collect()]
    assert [(g["channel_id"], g["windows"], g["sessions"], g["peak_abs_z"]) for g in got] == [
        ("c1", 3, 3, 9.0), ("c1", 1, 1, 4.0), ("c2", 1, 1, 8.0)
    ]
    assert got[0]["episode_end"] == base + dt.timedelta(minutes=15)
    assert ml.channel_baseline_alerts(dev, threshold=3.5).where(F.col("windows") < 2).count() == 0
