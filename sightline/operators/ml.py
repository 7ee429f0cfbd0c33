"""Learned scorers over window features: isolation forest, supervised model, robust baselines.

Isolation forest (Liu, Ting and Zhou, 2008): 100 trees, each grown on 256
rows.  Rows are drawn by a deterministic hash so a refit on the same data
gives the same model; each tree is grown by ``applyInPandas`` on its own
sample (one task per tree), and the fitted trees, whose size is fixed by the
tree count and sample size rather than by the data, are broadcast to score
every window with a vectorised ``mapInPandas``.
"""

from __future__ import annotations

import json
import math
import warnings

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import columns as C
from sightline.functions.quantiles import percentiles
from sightline.operators.features import FEATURE_COLUMNS
from sightline.session import ship_package, staged

ANOMALY_INPUTS = ("reqs_per_min", "cadence_std_ms", "non200_rate", "ja4_rarity_score", "cmcd_bl_avg", "referrer_entropy")
REASON_INPUTS = ("cadence_std_ms", "ja4_rarity_score", "non200_rate")
KEY = ("channel_id", "session_id", "window_start")


def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict:
    feat, thr, left, right, size = [], [], [], [], []

    def node(rows: np.ndarray, depth: int) -> int:
        idx = len(feat)
        feat.append(-1)
        thr.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(len(rows))
        if depth >= max_depth or len(rows) <= 1:
            return idx
        lo, hi = rows.min(axis=0), rows.max(axis=0)
        cand = np.flatnonzero(hi > lo)
        if len(cand) == 0:
            return idx
        f = int(rng.choice(cand))
        t = float(rng.uniform(lo[f], hi[f]))
        mask = rows[:, f] < t
        feat[idx], thr[idx] = f, t
        left[idx] = node(rows[mask], depth + 1)
        right[idx] = node(rows[~mask], depth + 1)
        return idx

    node(x, 0)
    return {"feat": feat, "thr": thr, "left": left, "right": right, "size": size}


def _fit_tree_group(pdf: pd.DataFrame, inputs, sample_size: int, max_depth: int) -> pd.DataFrame:
    tree_id = int(pdf["tree"].iloc[0])
    pdf = pdf.sort_values("h").head(sample_size)
    x = pdf[list(inputs)].to_numpy(dtype=float)
    tree = _grow(x, np.random.default_rng(tree_id), max_depth)
    return pd.DataFrame({"tree": [tree_id], "model": [json.dumps(tree)], "n": [len(x)]})


def _features_filled(features: DataFrame, inputs, as_they_are=()) -> DataFrame:
    """Model inputs, missing as 0, on a signed log scale; columns ``as_they_are`` come along as ``raw_<name>``.

    Rates, cadences and buffer lengths are heavy-tailed; ``sign(x) log(1 + |x|)``
    is monotone (equal inputs stay equal) and keeps split thresholds, drawn
    uniformly between a node's minimum and maximum, from landing almost
    always in the tail.
    """
    def signed_log(c):
        x = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        return (F.signum(x) * F.log1p(F.abs(x))).alias(c)

    return features.select(*KEY, *[signed_log(c) for c in inputs], *[F.col(c).alias(f"raw_{c}") for c in as_they_are])


def fit_isolation_forest(
    features: DataFrame, inputs=ANOMALY_INPUTS, n_trees: int = 100, sample_size: int = 256, seed: int = 7
) -> list[dict]:
    """Fit the forest; returns the trees (bounded by ``n_trees`` x ``sample_size``)."""
    ship_package(features.sparkSession)
    filled = _features_filled(features, inputs)
    total = filled.count()
    if total == 0:
        return []
    # Each tree needs about ``sample_size`` rows.  A hash-based Bernoulli
    # sample keeps about 1.5 x trees x sample_size rows in all; each kept row
    # is then dealt to ``draws`` trees by further hashes, so small tables still
    # fill every tree while the dealt sample never exceeds that bound.
    budget = 1.5 * n_trees * sample_size
    fraction = min(1.0, budget / total)
    draws = max(1, min(n_trees, math.ceil(budget / (fraction * total))))
    h = F.xxhash64(*[F.col(k) for k in KEY], F.lit(seed))
    sampled = (
        filled.withColumn("h", h)
        .where((F.abs(F.col("h") % F.lit(1_000_000)) / F.lit(1_000_000.0)) < F.lit(fraction))
        .withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))))
        .withColumn("h", F.xxhash64(F.col("h"), F.col("draw"), F.lit(seed + 1)))
        .withColumn("tree", F.pmod(F.col("h"), F.lit(n_trees)).cast("int"))
    )
    max_depth = int(math.ceil(math.log2(max(sample_size, 2))))
    fit = sampled.groupBy("tree").applyInPandas(
        lambda pdf: _fit_tree_group(pdf, inputs, sample_size, max_depth), "tree int, model string, n long"
    )
    rows = fit.orderBy("tree").collect()
    return [dict(json.loads(r["model"]), n=r["n"]) for r in rows]


def _path_lengths(x: np.ndarray, tree: dict) -> np.ndarray:
    feat = np.asarray(tree["feat"], dtype=np.int64)
    thr = np.asarray(tree["thr"], dtype=float)
    left = np.asarray(tree["left"], dtype=np.int64)
    right = np.asarray(tree["right"], dtype=np.int64)
    size = np.asarray(tree["size"], dtype=float)
    node = np.zeros(len(x), dtype=np.int64)
    depth = np.zeros(len(x), dtype=float)
    active = feat[node] >= 0
    while active.any():
        f = feat[node[active]]
        go_left = x[active, f] < thr[node[active]]
        node[active] = np.where(go_left, left[node[active]], right[node[active]])
        depth[active] += 1
        active = feat[node] >= 0
    leaf_c = np.array([_c(s) for s in size])
    return depth + leaf_c[node]


def anomaly_scores(features: DataFrame, trees: list[dict] | None = None, inputs=ANOMALY_INPUTS) -> DataFrame:
    """Risk per window from an isolation forest (fitted on ``features`` unless given).

    ``s = 2 ** (-E[h(x)] / c(256))``, ``decision = 0.5 - s``, risk
    ``max(0, (1 - decision) / 2)``; reasons are fixed thresholds on the inputs.
    """
    # Fitting and scoring both read the features; they are computed once.
    features = staged(features.select(*dict.fromkeys([*KEY, *inputs, *REASON_INPUTS])), "anomaly-features")
    if trees is None:
        trees = fit_isolation_forest(features, inputs)
    spark = features.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(trees)
    filled = _features_filled(features, inputs, REASON_INPUTS)

    def score(batches):
        forest = model.value
        for pdf in batches:
            x = pdf[list(inputs)].to_numpy(dtype=float)
            if forest:
                paths = np.mean([_path_lengths(x, t) for t in forest], axis=0)
                norm = _c(max(t["n"] for t in forest))
                s = np.power(2.0, -paths / norm) if norm > 0 else np.full(len(x), 0.5)
            else:
                s = np.full(len(x), 0.5)
            yield pdf[[*KEY, *raw]].assign(s=s)

    raw = [f"raw_{c}" for c in REASON_INPUTS]
    scored = filled.mapInPandas(
        score,
        "channel_id string, session_id string, window_start timestamp, " + ", ".join(f"{c} double" for c in raw) + ", s double",
    )
    decision = F.lit(0.5) - F.col("s")
    risk = F.greatest(F.lit(0.0), (F.lit(1.0) - decision) / F.lit(2.0))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("raw_cadence_std_ms") < 20, F.lit("low_cadence_variance")),
            F.when(F.col("raw_ja4_rarity_score") > 0.8, F.lit("uncommon_ja4")),
            F.when(F.col("raw_non200_rate") > 0.05, F.lit("elevated_error_rate")),
        )
    )
    return scored.select(
        *KEY,
        risk.alias("risk"),
        F.lit(0.8).alias("confidence"),
        reasons.alias("reasons"),
        F.lit("isolation_forest_v2.1").alias("model_version"),
    )


def session_labels(reviews: DataFrame) -> DataFrame:
    """Label per session from its latest review: bot 1, legitimate 0, else none."""
    latest = reviews.groupBy("session_id").agg(
        F.lower(C.trimmed(F.max_by("manual_review_result", F.struct("review_date", "review_id")))).alias("result")
    )
    return latest.select(
        "session_id",
        F.when(F.col("result") == "bot", F.lit(1)).when(F.col("result") == "legitimate", F.lit(0)).alias("label"),
    ).where(F.col("label").isNotNull())


NUMERIC_FEATURES = tuple(c for c in FEATURE_COLUMNS if c != "asn_type")
ASN_TYPES = ("hosting", "residential", "unknown", "mobile")


def session_inputs(features: DataFrame) -> DataFrame:
    """Per session: mean of each window feature, ASN type as indicator means."""
    aggs = [F.avg(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in NUMERIC_FEATURES]
    aggs += [F.avg((F.col("asn_type") == t).cast("double")).alias(f"asn_{t}") for t in ASN_TYPES]
    return features.groupBy("session_id").agg(*aggs)


def bot_classifier(inputs: list[str]):
    """An unfitted logistic regression on the standardised ``inputs``, for a ``label`` column of 0 and 1."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    return Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="x"),
            LogisticRegression(featuresCol="x", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )


def train_bot_model(features: DataFrame, reviews: DataFrame, test_share: float = 0.2, model_path: str | None = None):
    """Logistic regression on labelled sessions; returns (scores, metrics, model).

    The train/test split is a hash of ``session_id``, so a session always
    lands on the same side.  Metrics are the test AUC, precision and recall.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    inputs = session_inputs(features)
    cols = [c for c in inputs.columns if c != "session_id"]
    bucket = F.pmod(F.xxhash64("session_id"), F.lit(100))
    data = inputs.join(session_labels(reviews), "session_id", "left").withColumn(
        "split", F.when(bucket < F.lit(int(round(test_share * 100))), F.lit("test")).otherwise(F.lit("train"))
    )
    # Training makes many passes over the sessions' inputs; they are computed once.
    data = staged(data.withColumn("label", F.col("label").cast("double")), "bot-sessions")
    train = data.where((F.col("split") == "train") & F.col("label").isNotNull())
    stats = train.agg(F.count_distinct("label").alias("classes"), F.avg("label").alias("prior")).first()
    if stats["classes"] < 2:
        # One class (or none) among the training labels: no decision boundary
        # exists, so every session gets the training prior.
        warnings.warn("the training sessions hold fewer than two classes: no model was fitted", stacklevel=2)
        prior = stats["prior"] if stats["prior"] is not None else 0.5
        out = data.select(
            "session_id", F.col("label").cast("int").alias("label"), "split", F.lit(float(prior)).alias("bot_probability")
        )
        return out, {"test_auc": None, "precision": None, "recall": None}, None
    model = bot_classifier(cols).fit(train)
    if model_path:
        model.write().save(model_path)
    scored = model.transform(data).withColumn("bot_probability", vector_to_array("probability")[1])
    test = scored.where((F.col("split") == "test") & F.col("label").isNotNull())
    test_classes = test.select("label").distinct().count()
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    auc = evaluator.evaluate(test) if test_classes == 2 else None
    conf = test.agg(
        F.count_if((F.col("prediction") == 1) & (F.col("label") == 1)).alias("tp"),
        F.count_if((F.col("prediction") == 1) & (F.col("label") == 0)).alias("fp"),
        F.count_if((F.col("prediction") == 0) & (F.col("label") == 1)).alias("fn"),
    ).first()
    tp, fp, fn = conf["tp"], conf["fp"], conf["fn"]
    metrics = {
        "test_auc": auc,
        "precision": tp / (tp + fp) if tp + fp else None,
        "recall": tp / (tp + fn) if tp + fn else None,
    }
    out = scored.select(
        "session_id", F.col("label").cast("int").alias("label"), "split", F.col("bot_probability").cast("double")
    )
    return out, metrics, model


def baseline_deviation(features: DataFrame, cols=("reqs_per_min", "cadence_std_ms", "non200_rate", "referrer_entropy")) -> DataFrame:
    """Robust z-scores of each window against its channel's median and MAD, both exact."""
    features = staged(features.select("channel_id", "session_id", "window_start", *cols), "baseline-features")
    med = percentiles(features, ["channel_id"], list(cols), (0.5,)).withColumnsRenamed({f"{c}_0": f"m_{c}" for c in cols})
    with_med = features.join(staged(med, "medians"), "channel_id", "left")
    apart = with_med.select("channel_id", *[F.abs(F.col(c) - F.col(f"m_{c}")).alias(c) for c in cols])
    mad = percentiles(apart, ["channel_id"], list(cols), (0.5,)).withColumnsRenamed({f"{c}_0": f"d_{c}" for c in cols})
    j = with_med.join(mad, "channel_id", "left")
    zs = []
    for c in cols:
        scale = F.lit(1.4826) * F.col(f"d_{c}")
        zs.append(F.when(F.col(f"d_{c}") != 0, (F.col(c) - F.col(f"m_{c}")) / scale).alias(f"z_{c}"))
    out = j.select("channel_id", "session_id", "window_start", *zs)
    abs_z = F.array_compact(F.array(*[F.abs(F.col(f"z_{c}")) for c in cols]))
    return out.withColumn("max_abs_z", F.array_max(abs_z))


__all__ = [
    "fit_isolation_forest",
    "anomaly_scores",
    "train_bot_model",
    "session_labels",
    "session_inputs",
    "baseline_deviation",
]


# Reference SQL (DuckDB) for the robust z-scores, on the features query.
def _baseline_sql() -> str:
    from sightline.operators.features import SESSION_FEATURES_SQL

    cols = ("reqs_per_min", "cadence_std_ms", "non200_rate", "referrer_entropy")
    med = ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in cols)
    mad = ", ".join(f"quantile_cont(abs(f.{c} - m.m_{c}), 0.5) AS d_{c}" for c in cols)
    zs = ", ".join(f"CASE WHEN d_{c} != 0 THEN ({c} - m_{c}) / (1.4826 * d_{c}) END AS z_{c}" for c in cols)
    return f"""
WITH f AS ({SESSION_FEATURES_SQL}),
m AS (SELECT channel_id, {med} FROM f GROUP BY channel_id),
d AS (SELECT f.channel_id, {mad} FROM f JOIN m USING (channel_id) GROUP BY f.channel_id),
z AS (SELECT f.channel_id, f.session_id, f.window_start, {zs} FROM f JOIN m USING (channel_id) JOIN d USING (channel_id))
SELECT *, greatest({", ".join(f"abs(z_{c})" for c in cols)}) AS max_abs_z FROM z
"""


BASELINE_DEVIATION_SQL = _baseline_sql()


def channel_baseline_alerts(deviation: DataFrame, threshold: float = 3.5, min_windows: int = 2) -> DataFrame:
    """Alert episodes per channel: runs of consecutive 5-minute windows with an outlying session.

    A window of a channel is flagged when any of its session windows has
    ``max_abs_z`` above ``threshold``; consecutive flagged windows (gaps and
    islands over the window index) form an episode, kept when it spans at
    least ``min_windows`` windows.  Each episode reports its span, length,
    distinct flagged sessions and the largest deviation seen.
    """
    rows = deviation.where(F.col("max_abs_z") > threshold).select("channel_id", "window_start", "session_id", "max_abs_z")
    windows = rows.select("channel_id", "window_start").distinct()
    idx = (F.unix_micros("window_start") / F.lit(300_000_000)).cast("long")
    w = Window.partitionBy("channel_id").orderBy("window_start")
    islands = windows.withColumn("grp", idx - F.row_number().over(w))
    eps = rows.join(islands, ["channel_id", "window_start"]).groupBy("channel_id", "grp").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_start").alias("last_window"),
        F.count_distinct("window_start").alias("windows"),
        F.count_distinct("session_id").alias("sessions"),
        F.max("max_abs_z").alias("peak_abs_z"),
    )
    return eps.where(F.col("windows") >= min_windows).select(
        "channel_id",
        "episode_start",
        (F.col("last_window") + F.expr("INTERVAL 5 MINUTES")).alias("episode_end"),
        "windows",
        "sessions",
        "peak_abs_z",
    )
