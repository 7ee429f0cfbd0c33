"""Any number of window scorers: side by side, combined, and compared on moderators' verdicts.

A scorer is a function from window features to rows of ``channel_id,
session_id, window_start, score, confidence, reasons``.  It may leave windows
out or give them a null score.  Scores of all scorers are stacked, not joined,
so a further scorer adds rows but no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import columns as C
from sightline.operators import ml, scoring
from sightline.operators.features import SESSION_FEATURES_SQL
from sightline.session import staged

Scorer = Callable[[DataFrame], DataFrame]
WINDOW = ("channel_id", "session_id", "window_start")
SCORE_BANDS = 1000


def _by_rules(rules: Callable[[], list[scoring.Rule]], confidence: float, score: Callable[[Column], Column]) -> Scorer:
    return lambda features: features.select(
        *WINDOW, score(scoring.rule_score(rules())).alias("score"), F.lit(confidence).alias("confidence"),
        scoring.rule_reasons(rules()).alias("reasons"),
    )


RULE_SCORERS: dict[str, Scorer] = {
    # Stored decisions hold the score of the first set rounded.
    "rules": _by_rules(scoring.stream_rules, 0.8, lambda score: F.round(score, 3)),
    "rules_v1": _by_rules(scoring.v1_rules, 0.9, lambda score: score),
}
SCORERS: dict[str, Scorer] = {
    **RULE_SCORERS,
    "isolation_forest": lambda features: ml.anomaly_scores(features).withColumnRenamed("risk", "score"),
}


def window_scores(features: DataFrame, scorers: Mapping[str, Scorer] = SCORERS) -> DataFrame:
    """One row per window and scorer, without windows that the scorer gives no score."""
    scored = [
        scorer(features).select(*WINDOW, F.lit(name).alias("scorer"), F.col("score").cast("double"), "confidence", "reasons")
        for name, scorer in scorers.items()
    ]
    return reduce(DataFrame.union, scored).where(F.col("score").isNotNull())


def combine_scores(scores: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """One decision per window from its :func:`window_scores`.

    The score is the mean weighted by ``weights`` (a scorer not named weighs 1;
    one of weight 0 has no say), the confidence that of the least certain
    scorer, and the reasons are those of all.
    """
    weight = F.lit(1.0)
    for name, value in (weights or {}).items():
        if value < 0:
            raise ValueError(f"negative weight of {name}")
        weight = F.when(F.col("scorer") == name, F.lit(float(value))).otherwise(weight)
    # Sums of doubles depend on the order of rows; a window's few scores are sorted first.
    one = F.struct("scorer", (weight * F.col("score")).alias("part"), weight.alias("weight"))

    def total(field: str) -> Column:
        return F.aggregate("all", F.lit(0.0), lambda done, s: done + s[field])

    return (
        scores.where(weight > 0).groupBy(*WINDOW)
        .agg(
            F.sort_array(F.collect_list(one)).alias("all"),
            F.min("confidence").alias("confidence"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons"),
        )
        .withColumn("score", total("part") / total("weight"))
        .select(
            *WINDOW, "score", "confidence", "reasons", C.action_from_score(F.col("score")).alias("action"),
            F.concat(F.lit("ensemble_"), F.size("all").cast("string")).alias("model_version"),
        )
    )


def separation(scored: DataFrame, max_fpr: float = 0.01) -> DataFrame:
    """How well each ``scorer`` separates ``label`` 1 from 0, given one ``score`` per case.

    ``auc`` is the area under the ROC curve, ties counting half, and
    ``recall_at_max_fpr`` the greatest recall of any threshold that flags at most
    that share of label 0.  Both are null if a label is missing.  Cases are counted
    per score, then per band of scores, so no task passes over all of a scorer's.
    """
    band = F.floor(F.col("score") * SCORE_BANDS)
    per_score = scored.groupBy("scorer", band.alias("band"), "score").agg(
        F.count_if(F.col("label") == 1).alias("bots"), F.count_if(F.col("label") == 0).alias("legitimates")
    )
    higher_bands = Window.partitionBy("scorer").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy("scorer")
    bands = per_score.groupBy("scorer", "band").agg(
        F.sum("bots").alias("bots_sum"), F.sum("legitimates").alias("legitimates_sum")
    ).select(
        "scorer",
        "band",
        *[F.coalesce(F.sum(f"{c}_sum").over(higher_bands), F.lit(0)).alias(f"{c}_above") for c in ("bots", "legitimates")],
        *[F.sum(f"{c}_sum").over(everything).alias(f"all_{c}") for c in ("bots", "legitimates")],
    )
    from_top = Window.partitionBy("scorer", "band").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    curve = per_score.select(
        "*", F.sum("bots").over(from_top).alias("tp_band"), F.sum("legitimates").over(from_top).alias("fp_band")
    ).join(bands, ["scorer", "band"])
    tp, fp = F.col("bots_above") + F.col("tp_band"), F.col("legitimates_above") + F.col("fp_band")
    # Twice the pairs in which the bot scores higher, and once those that tie: whole numbers add up exactly.
    won = F.col("bots") * (2 * (F.col("all_legitimates") - fp) + F.col("legitimates"))
    both = (F.col("bots") > 0) & (F.col("legitimates") > 0)
    return (
        curve.groupBy("scorer")
        .agg(
            F.max("all_bots").alias("bots"),
            F.max("all_legitimates").alias("legitimates"),
            F.sum(won.cast("decimal(38,0)")).cast("double").alias("won"),
            F.coalesce(F.max(F.when(F.try_divide(fp, F.col("all_legitimates")) <= max_fpr, tp)), F.lit(0)).alias("caught"),
        )
        .select(
            "scorer",
            "bots",
            "legitimates",
            F.when(both, F.col("won") / 2 / F.col("bots") / F.col("legitimates")).alias("auc"),
            F.when(both, F.col("caught") / F.col("bots")).alias("recall_at_max_fpr"),
        )
    )


def compare_scorers(
    features: DataFrame,
    reviews: DataFrame,
    scorers: Mapping[str, Scorer] = SCORERS,
    weights: Mapping[str, float] | None = None,
    max_fpr: float = 0.01,
) -> DataFrame:
    """Each scorer and their ensemble, measured on the sessions that moderators have judged.

    A session scores as its most suspicious window.  One that a scorer gives no
    score counts as 0 there: nothing speaks against it.  Only the judged
    sessions' scores are compared, but scorers that learn see all windows.
    """
    features = staged(features, "scored-windows")
    scores = staged(
        window_scores(features, scorers).join(ml.session_labels(reviews).select("session_id"), "session_id", "left_semi"),
        "window-scores",
    )
    ensemble = combine_scores(scores, weights).select("session_id", F.lit("ensemble").alias("scorer"), "score")
    greatest = (
        scores.select("session_id", "scorer", "score").union(ensemble)
        .groupBy("session_id").pivot("scorer", [*scorers, "ensemble"]).agg(F.max("score"))
    )
    judged = features.select("session_id").distinct().join(ml.session_labels(reviews), "session_id").join(greatest, "session_id", "left")
    each = F.array(*[
        F.struct(F.lit(name).alias("scorer"), F.coalesce(F.col(f"`{name}`"), F.lit(0.0)).alias("score")) for name in [*scorers, "ensemble"]
    ])
    measured = separation(judged.select("label", F.inline(each)), max_fpr)
    # Without judged sessions, each scorer still has its row.
    names = features.sparkSession.createDataFrame([(name,) for name in [*scorers, "ensemble"]], "scorer string")
    return names.join(measured, "scorer", "left").fillna(0, ["bots", "legitimates"])


def rule_ablation(features: DataFrame, reviews: DataFrame) -> DataFrame:
    """What each rule of the detection job is worth: the same windows judged with one rule left out at a time.

    All runs are columns of one pass.  Each session becomes one row before it
    meets its verdict, and a handful of sums gives the nine rows of the result.
    """
    rules = scoring.stream_rules()
    runs = {"none": rules} | {rule.reason: [r for r in rules if r is not rule] for rule in rules}
    actions = features.select("session_id", *[C.action_from_score(scoring.rule_score(kept)).alias(run) for run, kept in runs.items()])
    sessions = actions.groupBy("session_id").agg(
        *[F.count_if(F.col(run) != F.col("none")).alias(f"{run}_changed") for run in runs],
        *[F.bool_or(F.col(run).isin("challenge", "block")).alias(run) for run in runs],
    )
    judged = sessions.join(ml.session_labels(reviews), "session_id", "left")
    bot, good = F.col("label") == 1, F.col("label") == 0
    sums = judged.agg(*[
        F.struct(
            F.lit(run).alias("left_out"),
            F.coalesce(F.sum(f"{run}_changed"), F.lit(0)).alias("windows_changed"),
            F.count_if(F.col(run)).alias("flagged_sessions"),
            F.count_if(F.col(run) & bot).alias("tp"),
            F.count_if(F.col(run) & good).alias("fp"),
            F.count_if(~F.col(run) & bot).alias("fn"),
            F.count_if(~F.col(run) & good).alias("tn"),
        ).alias(run)
        for run in runs
    ])

    def recall(run: Column) -> Column:
        return F.try_divide(run["tp"], run["tp"] + run["fn"])

    def fpr(run: Column) -> Column:
        return F.try_divide(run["fp"], run["fp"] + run["tn"])

    one, everything = F.col("run"), F.col("none")
    return sums.select("none", F.explode(F.array(*runs)).alias("run")).select(
        "run.*",
        recall(one).alias("recall"),
        fpr(one).alias("fpr"),
        (recall(everything) - recall(one)).alias("recall_lost"),
        (fpr(everything) - fpr(one)).alias("fpr_saved"),
    )


def _scorer_comparison_sql() -> str:
    rules = scoring.stream_decisions_sql(SESSION_FEATURES_SQL)
    return f"""
WITH r AS ({rules}), v AS ({scoring.V1_RULE_SCORES_SQL}),
w AS (
  SELECT r.session_id, r.score AS rules, v.score AS rules_v1, (r.score + v.score) / 2 AS ensemble
  FROM r JOIN v ON r.channel_id = v.channel_id AND r.session_id = v.session_id AND r.ts = v.window_end
), l AS (
  SELECT session_id, lower(trim(arg_max_null(manual_review_result, (review_date, review_id)))) AS result
  FROM session_reviews GROUP BY session_id
), s AS (
  SELECT session_id, result = 'bot' AS bot, unnest(['rules', 'rules_v1', 'ensemble']) AS scorer,
         unnest([max(rules), max(rules_v1), max(ensemble)]) AS score
  FROM w JOIN l USING (session_id) WHERE result IN ('bot', 'legitimate') GROUP BY session_id, result
), n AS (
  SELECT scorer, count(*) FILTER (WHERE bot) AS bots, count(*) FILTER (WHERE NOT bot) AS legitimates FROM s GROUP BY scorer
), a AS (
  SELECT b.scorer, avg(CASE WHEN b.score > g.score THEN 1.0 WHEN b.score = g.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM s b JOIN s g ON b.scorer = g.scorer AND b.bot AND NOT g.bot GROUP BY b.scorer
), t AS (
  SELECT c.scorer, c.score, count(*) FILTER (WHERE s.bot) AS tp, count(*) FILTER (WHERE NOT s.bot) AS fp
  FROM (SELECT DISTINCT scorer, score FROM s) c JOIN s ON s.scorer = c.scorer AND s.score >= c.score GROUP BY c.scorer, c.score
), m AS (
  SELECT scorer, max(tp) AS caught FROM t JOIN n USING (scorer) WHERE fp <= 0.01 * legitimates GROUP BY scorer
)
SELECT k.scorer, coalesce(bots, 0) AS bots, coalesce(legitimates, 0) AS legitimates, auc,
       CASE WHEN bots > 0 AND legitimates > 0 THEN coalesce(caught, 0) / bots END AS recall_at_max_fpr
FROM (SELECT unnest(['rules', 'rules_v1', 'ensemble']) AS scorer) k
LEFT JOIN n USING (scorer) LEFT JOIN a USING (scorer) LEFT JOIN m USING (scorer)
"""


# Reference SQL (DuckDB) for the comparison of the two rule sets.
SCORER_COMPARISON_SQL = _scorer_comparison_sql()


def _rule_ablation_sql() -> str:
    names = [rule for rule, _, _ in scoring.STREAM_RULES_SQL]
    runs = {"none": scoring.STREAM_RULES_SQL} | {
        name: [rule for rule in scoring.STREAM_RULES_SQL if rule[0] != name] for name in names
    }
    windows = " UNION ALL ".join(
        f"SELECT '{run}' AS left_out, f.*, {scoring.LADDER_SQL.format(s=scoring.rule_sql(rules)[0])} AS action FROM f"
        for run, rules in runs.items()
    )
    return f"""
WITH f AS ({SESSION_FEATURES_SQL}), w AS ({windows}), c AS (
  SELECT w.left_out, count(*) FILTER (WHERE w.action != b.action) AS windows_changed
  FROM w JOIN w b ON b.left_out = 'none' AND b.channel_id = w.channel_id AND b.session_id = w.session_id
   AND b.window_start = w.window_start GROUP BY w.left_out
), l AS (
  SELECT session_id, lower(trim(arg_max_null(manual_review_result, (review_date, review_id)))) AS result
  FROM session_reviews GROUP BY session_id
), s AS (
  SELECT left_out, session_id, bool_or(action IN ('challenge', 'block')) AS flagged FROM w GROUP BY left_out, session_id
), n AS (
  SELECT left_out, count(*) FILTER (WHERE flagged) AS flagged_sessions,
         count(*) FILTER (WHERE flagged AND result = 'bot') AS tp, count(*) FILTER (WHERE flagged AND result = 'legitimate') AS fp,
         count(*) FILTER (WHERE NOT flagged AND result = 'bot') AS fn,
         count(*) FILTER (WHERE NOT flagged AND result = 'legitimate') AS tn
  FROM s LEFT JOIN l USING (session_id) GROUP BY left_out
), r AS (
  SELECT *, tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS fpr FROM n
)
SELECT r.left_out, windows_changed, r.flagged_sessions, r.tp, r.fp, r.fn, r.tn, r.recall, r.fpr,
       b.recall - r.recall AS recall_lost, b.fpr - r.fpr AS fpr_saved
FROM r JOIN c USING (left_out) JOIN r b ON b.left_out = 'none'
"""


RULE_ABLATION_SQL = _rule_ablation_sql()
