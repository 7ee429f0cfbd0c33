"""Explainable rule scoring, actions and decision records.

A rule set is an ordered list of ``Rule(reason, weight, condition)``.  Scoring
is a left fold of ``when(condition, weight)`` over the rules, so weights are
added as doubles in rule order (three rule combinations sum to
0.7999999999999999 and so stay a ``challenge``).  A null
condition never fires.  Everything is a projection: no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline import config
from sightline.functions import columns as C


@dataclass(frozen=True)
class Rule:
    reason: str
    weight: float
    condition: Callable[[], Column]


def stream_rules() -> list[Rule]:
    """The eight rules of the streaming detection job."""
    rpm = F.col("reqs_per_min")
    return [
        Rule("datacenter_asn", 0.4, lambda: F.col("asn_type") == "hosting"),
        Rule("lockstep_cadence", 0.3, lambda: F.col("cadence_std_ms") < 20),
        Rule("high_error_rate", 0.2, lambda: F.col("non200_rate") > 0.1),
        Rule("unusual_request_rate", 0.15, lambda: (rpm > 20) | (rpm < 5)),
        Rule("uncommon_ja4", 0.25, lambda: F.col("ja4_rarity_score") > 0.7),
        Rule(
            "cmcd_inconsistent",
            0.2,
            lambda: (F.col("cmcd_bl_avg") > 10000) & (F.col("cmcd_br_changes") > 10),
        ),
        Rule("low_referrer_entropy", 0.1, lambda: F.col("referrer_entropy") < 0.5),
        Rule("impossible_segment_ratio", 0.3, lambda: F.col("unique_segments") > F.lit(2) * rpm),
    ]


def api_rules() -> list[Rule]:
    """The nine rules of the scoring API (rules 4, 6 and 8 differ, rule 9 is new)."""
    rpm = F.col("reqs_per_min")
    expected = F.greatest(F.lit(1), (rpm / F.lit(10)).try_cast("long"))
    return [
        Rule("datacenter_asn", 0.4, lambda: F.col("asn_type") == "hosting"),
        Rule("lockstep_cadence", 0.3, lambda: F.col("cadence_std_ms") < 20),
        Rule("high_error_rate", 0.2, lambda: F.col("non200_rate") > 0.1),
        Rule("unusual_request_rate", 0.15, lambda: (rpm > 25) | (rpm < 3)),
        Rule("uncommon_ja4", 0.25, lambda: F.col("ja4_rarity_score") > 0.7),
        Rule(
            "cmcd_inconsistent",
            0.2,
            lambda: (F.col("cmcd_bl_avg") > 10000) & (F.col("cmcd_br_changes") > 10),
        ),
        Rule("low_referrer_entropy", 0.1, lambda: F.col("referrer_entropy") < 0.5),
        Rule("impossible_segment_ratio", 0.3, lambda: F.col("unique_segments") > F.lit(3) * expected),
        Rule("perfect_timing_pattern", 0.4, lambda: (F.col("cadence_std_ms") == 0) & (rpm > 10)),
    ]


def v1_rules() -> list[Rule]:
    """The four-rule v1 set."""
    return [
        Rule("datacenter_asn", 0.4, lambda: F.col("asn_type") == "hosting"),
        Rule("lockstep_cadence", 0.3, lambda: F.col("cadence_std_ms") < 10),
        Rule("high_error_rate", 0.2, lambda: F.col("non200_rate") > 0.1),
        Rule(
            "cmcd_inconsistent",
            0.25,
            lambda: (F.col("cmcd_bl_avg") > 10000) & (F.col("non200_rate") > 0.05),
        ),
    ]


def rule_score(rules: Sequence[Rule]) -> Column:
    """Weights of the fired rules added in rule order, capped at 1.0."""
    total = F.lit(0.0)
    for r in rules:
        total = total + F.when(F.coalesce(r.condition(), F.lit(False)), F.lit(r.weight)).otherwise(F.lit(0.0))
    return F.least(F.lit(1.0), total)


def rule_reasons(rules: Sequence[Rule]) -> Column:
    """Names of the fired rules, in rule order (empty array when none)."""
    fired = [F.when(F.coalesce(r.condition(), F.lit(False)), F.lit(r.reason)) for r in rules]
    return F.array_compact(F.array(*fired)).cast("array<string>")


def score_rules(features: DataFrame, rules: Sequence[Rule], thresholds=config.DEFAULT_THRESHOLDS) -> DataFrame:
    """Adds ``raw_score`` (unrounded), ``reasons`` and ``action`` (from the raw score)."""
    return (
        features.withColumn("raw_score", rule_score(rules))
        .withColumn("reasons", rule_reasons(rules))
        .withColumn("action", C.action_from_score(F.col("raw_score"), thresholds))
    )


def assign_action(df: DataFrame, score_col: str = "score", thresholds=config.DEFAULT_THRESHOLDS, out: str = "action") -> DataFrame:
    """Action of each row's score under a threshold ladder (highest first)."""
    return df.withColumn(out, C.action_from_score(F.col(score_col), thresholds))


DECISION_FEATURES = ("reqs_per_min", "unique_segments", "cadence_std_ms", "non200_rate", "ja4_rarity_score", "asn_type")


def to_decisions(scored: DataFrame, confidence: float = 0.8, model_version: str = "v2.0_advanced") -> DataFrame:
    """The stored decision record of each scored window (``ts = window_end``)."""
    feats = []
    for name in DECISION_FEATURES:
        feats += [F.lit(name), F.col(name).cast("string")]
    return scored.select(
        F.col("window_end").alias("ts"),
        "session_id",
        "channel_id",
        F.round("raw_score", 3).alias("score"),
        F.lit(confidence).alias("confidence"),
        "reasons",
        "action",
        F.lit(model_version).alias("model_version"),
        F.create_map(*feats).alias("features"),
    )


def stream_rule_decisions(features: DataFrame) -> DataFrame:
    """Window features to stream-rule decisions."""
    return to_decisions(score_rules(features, stream_rules()))


def v1_rule_scores(features: DataFrame) -> DataFrame:
    """Windows scored by the v1 rule set; the score is not rounded."""
    scored = score_rules(features, v1_rules())
    return scored.select(
        "channel_id",
        "session_id",
        "window_end",
        F.col("raw_score").alias("score"),
        F.lit(0.9).alias("confidence"),
        "reasons",
        "action",
        F.lit("rules_v1.0").alias("model_version"),
    )


def ensemble_scores(features: DataFrame, weights: tuple[float, float] = (0.5, 0.5)) -> DataFrame:
    """Weighted mean of the stream-rule and v1-rule scores per window.

    Confidence is the smaller one, reasons the sorted distinct union; when the
    second scorer gives no score the stream-rule result is used alone.
    """
    w1, w2 = weights
    s1 = rule_score(stream_rules())
    s2 = rule_score(v1_rules())
    df = features.select(
        "channel_id",
        "session_id",
        "window_end",
        s1.alias("s1"),
        s2.alias("s2"),
        rule_reasons(stream_rules()).alias("r1"),
        rule_reasons(v1_rules()).alias("r2"),
    )
    combined = F.when(F.col("s2").isNull(), F.col("s1")).otherwise(
        (F.lit(w1) * F.col("s1") + F.lit(w2) * F.col("s2")) / F.lit(w1 + w2)
    )
    reasons = F.when(F.col("s2").isNull(), F.array_sort(F.array_distinct("r1"))).otherwise(
        F.array_sort(F.array_distinct(F.concat("r1", "r2")))
    )
    return df.select(
        "channel_id",
        "session_id",
        "window_end",
        combined.alias("score"),
        F.when(F.col("s2").isNull(), F.lit(0.8)).otherwise(F.least(F.lit(0.8), F.lit(0.9))).alias("confidence"),
        reasons.alias("reasons"),
        C.action_from_score(combined).alias("action"),
        F.lit("ensemble_2").alias("model_version"),
    )


def runbook_actions(decisions: DataFrame) -> DataFrame:
    """Each stored decision's action under the default and the runbook ladders."""
    d = C.action_from_score(F.col("score"), config.DEFAULT_THRESHOLDS)
    r = C.action_from_score(F.col("score"), config.RUNBOOK_THRESHOLDS)
    return decisions.select(
        "ts",
        "session_id",
        "score",
        F.col("action").alias("stored_action"),
        d.alias("action_default"),
        r.alias("action_runbook"),
        (d != r).alias("changed"),
    )


# Reference SQL (DuckDB) for the action ladders over stored scores.
RUNBOOK_ACTIONS_SQL = """
SELECT ts, session_id, score, action AS stored_action,
  CASE WHEN score >= 0.8 THEN 'block' WHEN score >= 0.5 THEN 'challenge' WHEN score >= 0.3 THEN 'suppress'
       ELSE 'count' END AS action_default,
  CASE WHEN score >= 0.9 THEN 'block' WHEN score >= 0.7 THEN 'challenge' WHEN score >= 0.3 THEN 'suppress'
       ELSE 'count' END AS action_runbook,
  action_default != action_runbook AS changed
FROM decision_log
"""


def rule_sql(rules: list[tuple[str, float, str]]) -> tuple[str, str]:
    """(score, reasons) SQL for ordered (reason, weight, condition) rules."""
    # Weights are doubles (not exact decimals), added in rule order.
    total = "CAST(0.0 AS DOUBLE)"
    for _, w, cond in rules:
        total = f"({total} + CASE WHEN coalesce({cond}, false) THEN CAST({w} AS DOUBLE) ELSE CAST(0.0 AS DOUBLE) END)"
    reasons = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{r}' END" for r, _, cond in rules)
    return f"least(CAST(1.0 AS DOUBLE), {total})", f"list_filter([{reasons}], lambda x: x IS NOT NULL)"


V1_RULES_SQL = [
    ("datacenter_asn", 0.4, "asn_type = 'hosting'"),
    ("lockstep_cadence", 0.3, "cadence_std_ms < 10"),
    ("high_error_rate", 0.2, "non200_rate > 0.1"),
    ("cmcd_inconsistent", 0.25, "cmcd_bl_avg > 10000 AND non200_rate > 0.05"),
]
STREAM_RULES_SQL = [
    ("datacenter_asn", 0.4, "asn_type = 'hosting'"),
    ("lockstep_cadence", 0.3, "cadence_std_ms < 20"),
    ("high_error_rate", 0.2, "non200_rate > 0.1"),
    ("unusual_request_rate", 0.15, "(reqs_per_min > 20 OR reqs_per_min < 5)"),
    ("uncommon_ja4", 0.25, "ja4_rarity_score > 0.7"),
    ("cmcd_inconsistent", 0.2, "cmcd_bl_avg > 0 AND cmcd_bl_avg > 10000 AND cmcd_br_changes > 10"),
    ("low_referrer_entropy", 0.1, "referrer_entropy < 0.5"),
    ("impossible_segment_ratio", 0.3, "unique_segments > 2 * reqs_per_min"),
]
LADDER_SQL = (
    "CASE WHEN {s} >= 0.8 THEN 'block' WHEN {s} >= 0.5 THEN 'challenge' WHEN {s} >= 0.3 THEN 'suppress' "
    "ELSE 'count' END"
)


def v1_rule_scores_sql(features_sql: str) -> str:
    score, reasons = rule_sql(V1_RULES_SQL)
    return f"""
WITH f AS ({features_sql}), s AS (SELECT *, {score} AS score, {reasons} AS reasons FROM f)
SELECT channel_id, session_id, window_end, score, 0.9 AS confidence, reasons,
       {LADDER_SQL.format(s='score')} AS action, 'rules_v1.0' AS model_version
FROM s
"""


def stream_decisions_sql(features_sql: str) -> str:
    """Stream-rule decisions (without the free-form feature map) over a features query."""
    score, reasons = rule_sql(STREAM_RULES_SQL)
    return f"""
WITH f AS ({features_sql}), s AS (SELECT *, {score} AS raw, {reasons} AS reasons FROM f)
SELECT window_end AS ts, session_id, channel_id, round(raw, 3) AS score, 0.8 AS confidence, reasons,
       {LADDER_SQL.format(s='raw')} AS action, 'v2.0_advanced' AS model_version
FROM s
"""


def _features_sql() -> str:
    from sightline.operators.features import SESSION_FEATURES_SQL

    return SESSION_FEATURES_SQL


V1_RULE_SCORES_SQL = v1_rule_scores_sql(_features_sql())


def _ensemble_sql() -> str:
    s1, r1 = rule_sql(STREAM_RULES_SQL)
    s2, r2 = rule_sql(V1_RULES_SQL)
    return f"""
WITH f AS ({_features_sql()}),
s AS (SELECT *, {s1} AS s1, {s2} AS s2, {r1} AS r1, {r2} AS r2 FROM f),
e AS (SELECT *, (CAST(0.5 AS DOUBLE) * s1 + CAST(0.5 AS DOUBLE) * s2) / CAST(1.0 AS DOUBLE) AS score FROM s)
SELECT channel_id, session_id, window_end, score, 0.8 AS confidence,
       list_sort(list_distinct(list_concat(r1, r2))) AS reasons, {LADDER_SQL.format(s='score')} AS action,
       'ensemble_2' AS model_version
FROM e
"""


ENSEMBLE_SCORES_SQL = _ensemble_sql()
