"""Weekly retraining on made-up sessions, and the AUC against counting pairs."""

import datetime as dt
import random

from sightline.operators import retraining
from sightline.operators.features import FEATURE_COLUMNS

MONDAY = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def test_area_under_roc_counts_ties_half(spark):
    rng = random.Random(4)
    rows = [(f"w{i % 3}", rng.randint(0, 1) if i % 3 else 1, rng.randint(0, 5) / 5) for i in range(200)]
    got = {r[0]: r[1] for r in retraining.area_under_roc(spark.createDataFrame(rows, "week string, label int, score double"), "week", "score").collect()}
    for week in ("w0", "w1", "w2"):
        bots, people = ([s for w, label, s in rows if w == week and label == k] for k in (1, 0))
        pairs = [(b > p) + (b == p) / 2 for b in bots for p in people]
        assert got[week] is None if not pairs else abs(got[week] - sum(pairs) / len(pairs)) < 1e-9


def test_models_learn_only_from_earlier_weeks(spark, tmp_path):
    # Made up: bots send ten times as many requests.  In the second week, the reviews of the first are known.
    windows, reviews = [], []
    for week in range(2):
        for i in range(40):
            bot, session = i % 2, f"s{week}_{i}"
            start = MONDAY + dt.timedelta(days=7 * week, minutes=5 * i)
            values = {name: 0.5 for name in FEATURE_COLUMNS} | {"reqs_per_min": 100.0 + i if bot else 10.0 + i / 10}
            values |= {"asn_type": "residential", "unique_segments": 3, "cmcd_br_changes": 0}
            windows.append(("ch", session, start, *[values[c] for c in FEATURE_COLUMNS]))
            # The last review of the first week comes too late for the second week's model.
            reviewed = start + dt.timedelta(days=14 if (week, i) == (0, 39) else 1)
            reviews.append((len(reviews), session, reviewed, " Bot" if bot else "legitimate"))
    kinds = {"asn_type": "string", "unique_segments": "long", "cmcd_br_changes": "long"}
    schema = "channel_id string, session_id string, window_start timestamp, " + ", ".join(f"{c} {kinds.get(c, 'double')}" for c in FEATURE_COLUMNS)
    features = spark.createDataFrame(windows, schema)
    table = spark.createDataFrame(reviews, "review_id long, session_id string, review_date timestamp, manual_review_result string")
    first, second = retraining.weekly_model_retraining(features, table, str(tmp_path)).orderBy("week_start").collect()
    assert (first.train_sessions, first.test_sessions, first.model_auc, first.promoted) == (0, 40, None, False)
    assert (second.train_sessions, second.test_sessions, second.model_auc) == (39, 40, 1.0)
    assert second.promoted == (second.rules_auc < 1)
    assert (tmp_path / "models" / "2026-11-09").exists() and not (tmp_path / "models" / "2026-11-02").exists()
    none = retraining.weekly_model_retraining(features, table.where("false"), str(tmp_path / "none"))
    assert none.collect() == []
