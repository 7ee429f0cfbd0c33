"""Ensembles and comparison of scorers, on made-up windows and against reference SQL."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir
from sightline.operators import features, scorers
from sightline.sources.tables import Tables

WINDOWS = "channel_id string, session_id string, window_start timestamp, a double, b double"
REVIEWS = "review_id string, session_id string, review_date timestamp, manual_review_result string"


def column_scorer(name, confidence=0.5):
    return lambda windows: windows.select(
        *scorers.WINDOW, F.col(name).alias("score"), F.lit(confidence).alias("confidence"), F.array(F.lit(f"by_{name}")).alias("reasons")
    )


def test_ensemble_leaves_out_scorers_without_a_score(spark):
    windows = spark.createDataFrame([("c", "s1", None, 1.0, 0.4), ("c", "s2", None, None, 0.9), ("c", "s3", None, None, None)], WINDOWS)
    scores = scorers.window_scores(windows, {"a": column_scorer("a", 0.7), "b": column_scorer("b", 0.6)})
    got = {r["session_id"]: r for r in scorers.combine_scores(scores, {"a": 3}).collect()}
    assert set(got) == {"s1", "s2"}
    assert got["s1"]["score"] == pytest.approx((3 * 1.0 + 0.4) / 4) and got["s1"]["action"] == "block"
    assert got["s1"]["confidence"] == 0.6 and got["s1"]["reasons"] == ["by_a", "by_b"] and got["s1"]["model_version"] == "ensemble_2"
    assert got["s2"]["score"] == 0.9 and got["s2"]["reasons"] == ["by_b"]
    alone = {r["session_id"]: r["score"] for r in scorers.combine_scores(scores, {"a": 0}).collect()}
    assert alone == {"s1": 0.4, "s2": 0.9}
    with pytest.raises(ValueError):
        scorers.combine_scores(scores, {"a": -1})


def by_hand(cases, max_fpr):
    bots, good = [s for s, label in cases if label], [s for s, label in cases if not label]
    auc = sum((b > g) + 0.5 * (b == g) for b in bots for g in good) / len(bots) / len(good)
    recalls = [sum(b >= t for b in bots) / len(bots) for t, _ in cases if sum(g >= t for g in good) / len(good) <= max_fpr]
    return auc, max(recalls, default=0.0)


def test_separation_equals_counting_all_pairs(spark):
    draw = random.Random(3)
    cases = {
        "ties": [(draw.randrange(5) / 4, draw.randrange(2)) for _ in range(80)],
        "fine": [(draw.random() / 500, draw.randrange(2)) for _ in range(300)],
        "best is good": [(1.0, 0), (0.5, 1), (0.2, 0)],
    }
    table = spark.createDataFrame([(n, s, l) for n, rows in cases.items() for s, l in rows], "scorer string, score double, label int")
    for max_fpr in (0.0, 0.1, 1.0):
        for r in scorers.separation(table, max_fpr).collect():
            assert (r["auc"], r["recall_at_max_fpr"]) == pytest.approx(by_hand(cases[r["scorer"]], max_fpr))
    one_class = scorers.separation(table.where("label = 1")).collect()
    assert all(r["auc"] is None and r["recall_at_max_fpr"] is None and r["bots"] > 0 for r in one_class)


def test_comparison_takes_own_scorers(spark):
    windows = spark.createDataFrame(
        [("c", "s1", None, 0.1, 0.2), ("d", "s1", None, 0.9, None), ("c", "s2", None, 0.3, None), ("c", "s3", None, 1.0, 1.0)], WINDOWS
    )
    # Made-up verdicts; s3 was judged unclear and s9 has no window.
    reviews = spark.createDataFrame(
        [("r1", "s1", None, " Bot "), ("r2", "s2", None, "legitimate"), ("r3", "s3", None, "unclear"), ("r4", "s9", None, "bot")], REVIEWS
    )
    chosen = {"a": column_scorer("a"), "b": column_scorer("b")}
    got = {r["scorer"]: tuple(r)[1:] for r in scorers.compare_scorers(windows, reviews, chosen).collect()}
    assert got == {name: (1, 1, 1.0, 1.0) for name in ("a", "b", "ensemble")}
    nobody = {r["scorer"]: tuple(r)[1:] for r in scorers.compare_scorers(windows, reviews.limit(0), chosen).collect()}
    assert nobody == {name: (0, 0, None, None) for name in ("a", "b", "ensemble")}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rule_sets_match_reference_sql(spark, sf):
    tables = Tables(spark, data_dir(sf))
    got = scorers.compare_scorers(features.session_features(tables.cdn_requests), tables.session_reviews, scorers.RULE_SCORERS)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("cdn_requests", "session_reviews"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir(sf)}/{name}.parquet')")
    assert_same_rows(got.toPandas(), con.execute(scorers.SCORER_COMPARISON_SQL).df())
