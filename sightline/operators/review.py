"""Checks of detection against moderator reviews: alerts, bias between cohorts, thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import columns as C
from sightline.functions.quantiles import percentiles
from sightline.functions.ranking import numbered
from sightline.operators.features import valid_requests
from sightline.operators.reports import distinct_decisions, latest_review
from sightline.session import staged

FLAGGED = ("challenge", "block")

# Alert rules: (name, severity, rate, threshold, minutes the condition must hold).
# False-positive rates alert above their threshold, recall below it.
QUALITY_RULES = (
    ("high_false_positive_rate", "warning", "fp_rate", 0.02, 5),
    ("high_false_positive_rate", "critical", "fp_rate", 0.05, 5),
    ("detection_accuracy_drop", "warning", "recall", 0.85, 10),
)


def _labelled(dec: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct decisions of sessions whose latest review says bot or legitimate."""
    labels = latest_review(reviews).where(F.col("result").isin("bot", "legitimate"))
    return distinct_decisions(dec).join(labels, "session_id")


def _outcomes(flagged: Column) -> list[Column]:
    bot = F.col("result") == "bot"
    return [
        F.count_if(flagged & bot).alias("tp"),
        F.count_if(flagged & ~bot).alias("fp"),
        F.count_if(~flagged & bot).alias("fn"),
        F.count_if(~flagged & ~bot).alias("tn"),
    ]


def _rate(part: str, rest: str) -> Column:
    return F.try_divide(F.col(part), F.col(part) + F.col(rest)).cast("double")


def quality_by_minute(dec: DataFrame, reviews: DataFrame, minutes: int = 60) -> DataFrame:
    """False-positive rate and recall over the ``minutes`` up to and including each minute.

    Decisions are counted per minute first; each minute's counts then go to
    the minutes whose span covers it.  A rate without decisions is null.
    """
    high = F.col("score") > 0.5
    bot = F.col("result") == "bot"
    per_minute = (
        distinct_decisions(dec).where("ts is not null").join(latest_review(reviews), "session_id", "left")
        .groupBy(F.date_trunc("minute", "ts").alias("at"))
        .agg(
            F.count_if(high).alias("high"),
            F.count_if(high & (F.col("result") == "legitimate")).alias("wrong"),
            F.count_if(bot).alias("bots"),
            F.count_if(bot & F.col("action").isin(*FLAGGED)).alias("caught"),
        )
    )
    covered = F.sequence("at", F.col("at") + F.make_dt_interval(mins=F.lit(minutes - 1)), F.expr("interval 1 minute"))
    return (
        per_minute.withColumn("minute", F.explode(covered)).groupBy("minute")
        .agg(*[F.sum(c).alias(c) for c in ("high", "wrong", "bots", "caught")])
        .select(
            "minute",
            F.try_divide("wrong", "high").cast("double").alias("fp_rate"),
            F.try_divide("caught", "bots").cast("double").alias("recall"),
        )
    )


def detection_quality_alerts(dec: DataFrame, reviews: DataFrame, rules=QUALITY_RULES) -> DataFrame:
    """Episodes in which the false-positive rate stayed too high, or recall too low, for a rule's minutes."""
    rates = quality_by_minute(dec, reviews)
    checks = [
        F.struct(
            F.lit(name).alias("rule"), F.lit(severity).alias("severity"), F.lit(needed).alias("needed"),
            F.col(rate).alias("value"),
            (F.col(rate) < limit if rate == "recall" else F.col(rate) > limit).alias("holds"),
        )
        for name, severity, rate, limit, needed in rules
    ]
    in_order = Window.partitionBy("rule", "severity").orderBy("minute")
    runs = (
        rates.select("minute", F.inline(F.array(*checks))).where("holds")
        .withColumn("run", F.unix_seconds("minute") / 60 - F.row_number().over(in_order))
        .groupBy("rule", "severity", "needed", "run")
        .agg(
            F.min("minute").alias("episode_start"), F.max("minute").alias("episode_end"), F.count(F.lit(1)).alias("minutes"),
            F.min("value").alias("least"), F.max("value").alias("greatest"),
        )
    )
    recall_rules = {name for name, _, rate, _, _ in rules if rate == "recall"}
    return runs.where("minutes >= needed").select(
        "rule",
        "severity",
        "episode_start",
        "episode_end",
        (F.col("episode_start") + F.make_dt_interval(mins=F.col("needed") - 1)).alias("fired_at"),
        "minutes",
        F.when(F.col("rule").isin(*recall_rules), F.col("least")).otherwise(F.col("greatest")).alias("worst_value"),
    )


def manual_review_queue(dec: DataFrame, reviews: DataFrame) -> DataFrame:
    """Blocked sessions that nobody has judged since, riskiest first, with the evidence against them.

    A session waits from its first block on.  Only a later verdict of bot or
    legitimate takes it off the list.
    """
    waiting = distinct_decisions(dec.where(F.col("action") == "block")).groupBy("session_id").agg(
        F.min("ts").alias("waiting_since"),
        F.count(F.lit(1)).alias("block_decisions"),
        F.max("score").alias("max_score"),
        F.array_sort(F.array_compact(F.array_distinct(F.flatten(F.collect_set("reasons"))))).alias("reasons"),
        F.array_sort(F.collect_set("channel_id")).alias("channels"),
    )
    verdict = F.lower(C.trimmed("manual_review_result")).isin("bot", "legitimate")
    reviewed = reviews.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.max(F.when(verdict, F.col("review_date"))).alias("judged_at")
    )
    open_cases = waiting.join(reviewed, "session_id", "left").where(
        F.col("judged_at").isNull() | (F.col("judged_at") < F.col("waiting_since"))
    )
    return numbered(open_cases, [F.desc("max_score"), F.asc("waiting_since"), F.asc("session_id")]).select(
        "position", "session_id", "waiting_since", "block_decisions", "max_score", "reasons", "channels",
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
    )


ENFORCED = {"suppress": "suppressed", "challenge": "challenged", "block": "blocked"}


def transparency_report(cdn: DataFrame, actions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per month: sessions acted upon, how often moderators found that wrong, and how soon bots were stopped.

    Repeated rows change nothing: every session becomes one row a month before
    it is counted.  The time to a bot's first action counts in that action's month.
    """
    labels = latest_review(reviews).where(F.col("result").isin("bot", "legitimate"))

    def month(at: str) -> Column:
        return F.date_trunc("month", at).cast("date").alias("month")

    requests = valid_requests(cdn)
    audience = requests.select(month("ts"), "session_id").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("sessions"))
    taken = actions.where(F.col("action").isin(*ENFORCED))
    enforced = (
        taken.groupBy(month("timestamp"), "session_id")
        .agg(*[F.bool_or(F.col("action") == action).alias(name) for action, name in ENFORCED.items()])
        .join(labels, "session_id", "left").groupBy("month")
        .agg(
            *[F.count_if(name).alias(name) for name in ENFORCED.values()],
            F.count(F.lit(1)).alias("enforced"),
            F.count("result").alias("reviewed"),
            F.count_if(F.col("result") == "legitimate").alias("overturned"),
        )
    )
    stopped = taken.groupBy("session_id").agg(F.min("timestamp").alias("acted")).join(labels.where("result = 'bot'"), "session_id", "left_semi")
    seen = requests.join(stopped, "session_id", "left_semi").groupBy("session_id").agg(F.min("ts").alias("seen"))
    delays = stopped.join(seen, "session_id").where(F.col("seen") <= F.col("acted")).select(
        month("acted"), ((F.unix_micros("acted") - F.unix_micros("seen")) / 1e6).alias("seconds")
    )
    medians = percentiles(staged(delays, "delays"), ["month"], ["seconds"], (0.5,))
    counts = ("sessions", *ENFORCED.values(), "enforced", "reviewed", "overturned")
    return audience.join(enforced, "month", "full").join(medians, "month", "left").select(
        "month",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in counts],
        F.try_divide("overturned", "reviewed").alias("overturn_rate"),
        F.col("seconds_0").alias("median_seconds_to_action"),
    )


def cohort_detection_quality(dec: DataFrame, reviews: DataFrame, cdn: DataFrame) -> DataFrame:
    """Detection quality per quarter for each country and network type, with the gap to all viewers of the quarter."""
    first = valid_requests(cdn).groupBy("session_id").agg(
        F.min_by(F.struct("country", "asn"), F.struct("ts", "request_id")).alias("first")
    )
    country = F.upper(F.trim("first.country"))
    cohorts = first.select(
        "session_id",
        F.when(country.isin("", "ZZ"), None).otherwise(country).alias("country"),
        C.asn_type(F.col("first.asn")).alias("asn_type"),
    )
    dimensions = [
        F.struct(F.lit(name).alias("dimension"), F.coalesce(name, F.lit("unknown")).alias("cohort")) for name in ("country", "asn_type")
    ]
    counts = ("tp", "fp", "fn", "tn")
    quarter = F.date_trunc("quarter", "ts").cast("date")
    counted = (
        # Per session first: cohorts are then looked up once for each, and a busy session is one row.
        _labelled(dec, reviews).groupBy("session_id", quarter.alias("quarter")).agg(*_outcomes(F.col("action").isin(*FLAGGED)))
        .join(cohorts, "session_id", "left")
        .select("quarter", *counts, F.inline(F.array(*dimensions)))
        .groupBy("quarter", "dimension", "cohort").agg(*[F.sum(c).alias(c) for c in counts])
    )
    # A few hundred cohorts at most share a quarter.
    everyone = Window.partitionBy("quarter", "dimension")
    rated = counted.select("*", *[F.sum(c).over(everyone).alias(f"all_{c}") for c in counts])
    recall, fpr = _rate("tp", "fn"), _rate("fp", "tn")
    return rated.select(
        "quarter", "dimension", "cohort", *counts,
        _rate("tp", "fp").alias("precision"),
        recall.alias("recall"),
        fpr.alias("fpr"),
        (recall - _rate("all_tp", "all_fn")).alias("recall_gap"),
        (fpr - _rate("all_fp", "all_tn")).alias("fpr_gap"),
    )


def tune_thresholds(dec: DataFrame, reviews: DataFrame, max_fpr: float = 0.01) -> DataFrame:
    """What each score threshold of a model version catches and costs, and the lowest with few false positives.

    Scores are counted by their value rounded to 3 decimals, so the running
    totals have about a thousand rows per version.
    """
    bot = F.col("result") == "bot"
    version = F.coalesce("model_version", F.lit("unknown")).alias("model_version")
    scores = _labelled(dec, reviews).groupBy(version, F.round("score", 3).alias("threshold")).agg(
        F.count_if(bot).alias("bots"), F.count_if(~bot).alias("people")
    )
    every = Window.partitionBy("model_version")
    at_least = every.orderBy(F.desc_nulls_last("threshold"))
    counted = scores.select(
        "model_version", "threshold",
        F.sum("bots").over(at_least).alias("tp"), F.sum("people").over(at_least).alias("fp"),
        F.sum("bots").over(every).alias("bots"), F.sum("people").over(every).alias("people"),
    ).where("threshold is not null")
    rated = counted.select(
        "model_version", "threshold", "tp", "fp", (F.col("bots") - F.col("tp")).alias("fn"), (F.col("people") - F.col("fp")).alias("tn")
    ).select("*", _rate("tp", "fn").alias("recall"), _rate("fp", "tn").alias("fpr"))
    lowest = F.min(F.when(F.col("fpr") <= max_fpr, F.col("threshold"))).over(every)
    return rated.withColumn("recommended", F.coalesce(F.col("threshold") == lowest, F.lit(False)))


_LABELS = """labels AS (
  SELECT session_id, lower(trim(arg_max_null(manual_review_result, (review_date, review_id)))) AS result
  FROM session_reviews GROUP BY 1
), d AS (
  SELECT DISTINCT ts, session_id, channel_id, score, confidence, reasons, action, model_version, CAST(features AS VARCHAR) AS f
  FROM decision_log
)"""

# Reference SQL (DuckDB): every minute looks back over the decisions themselves.
DETECTION_QUALITY_ALERTS_SQL = f"""
WITH {_LABELS}, m AS (
  SELECT DISTINCT unnest(range(date_trunc('minute', ts), date_trunc('minute', ts) + INTERVAL 60 MINUTE, INTERVAL 1 MINUTE)) AS minute FROM d
), rates AS (
  SELECT minute,
    count(*) FILTER (WHERE score > 0.5 AND result = 'legitimate') / nullif(count(*) FILTER (WHERE score > 0.5), 0) AS fp_rate,
    count(*) FILTER (WHERE result = 'bot' AND action IN ('challenge', 'block')) / nullif(count(*) FILTER (WHERE result = 'bot'), 0) AS recall
  FROM m JOIN (SELECT * FROM d LEFT JOIN labels USING (session_id)) ON ts >= minute - INTERVAL 59 MINUTE AND ts < minute + INTERVAL 1 MINUTE
  GROUP BY 1
), hits AS (
  SELECT 'high_false_positive_rate' AS rule, 'warning' AS severity, 5 AS needed, minute, fp_rate AS value, 1 AS way FROM rates WHERE fp_rate > 0.02
  UNION ALL SELECT 'high_false_positive_rate', 'critical', 5, minute, fp_rate, 1 FROM rates WHERE fp_rate > 0.05
  UNION ALL SELECT 'detection_accuracy_drop', 'warning', 10, minute, recall, -1 FROM rates WHERE recall < 0.85
), runs AS (
  SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY rule, severity ORDER BY minute)) AS run FROM hits
)
SELECT rule, severity, min(minute) AS episode_start, max(minute) AS episode_end, min(minute) + to_minutes(any_value(needed) - 1) AS fired_at,
  count(*) AS minutes, any_value(way) * max(way * value) AS worst_value
FROM runs GROUP BY rule, severity, run HAVING count(*) >= any_value(needed)
"""

COHORT_DETECTION_QUALITY_SQL = f"""
WITH {_LABELS}, first AS (
  SELECT * FROM cdn_requests WHERE ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND length(session_id) > 0 AND length(channel_id) > 0
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ts, request_id) = 1
), l AS (
  SELECT CAST(date_trunc('quarter', d.ts) AS DATE) AS quarter, action IN ('challenge', 'block') AS flagged, result = 'bot' AS bot,
    CASE WHEN upper(trim(country)) IN ('', 'ZZ') OR country IS NULL THEN 'unknown' ELSE upper(trim(country)) END AS country,
    CASE WHEN asn IN (16509, 13335, 15169, 8075, 14061) THEN 'hosting' WHEN coalesce(asn, 0) = 0 THEN 'unknown' ELSE 'residential' END AS asn_type
  FROM d JOIN labels USING (session_id) LEFT JOIN first ON first.session_id = d.session_id WHERE result IN ('bot', 'legitimate')
), c AS (
  SELECT quarter, 'country' AS dimension, country AS cohort, flagged, bot FROM l UNION ALL SELECT quarter, 'asn_type', asn_type, flagged, bot FROM l
), q AS (
  SELECT quarter, count(*) FILTER (WHERE flagged AND bot) / nullif(count(*) FILTER (WHERE bot), 0) AS recall,
    count(*) FILTER (WHERE flagged AND NOT bot) / nullif(count(*) FILTER (WHERE NOT bot), 0) AS fpr FROM l GROUP BY 1
), g AS (
  SELECT quarter, dimension, cohort, count(*) FILTER (WHERE flagged AND bot) AS tp, count(*) FILTER (WHERE flagged AND NOT bot) AS fp,
    count(*) FILTER (WHERE NOT flagged AND bot) AS fn, count(*) FILTER (WHERE NOT flagged AND NOT bot) AS tn FROM c GROUP BY 1, 2, 3
)
SELECT g.*, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS fpr,
  tp / nullif(tp + fn, 0) - q.recall AS recall_gap, fp / nullif(fp + tn, 0) - q.fpr AS fpr_gap
FROM g JOIN q ON g.quarter IS NOT DISTINCT FROM q.quarter
"""

TUNE_THRESHOLDS_SQL = f"""
WITH {_LABELS}, l AS (
  SELECT coalesce(model_version, 'unknown') AS model_version, round(score, 3) AS score, result = 'bot' AS bot
  FROM d JOIN labels USING (session_id) WHERE result IN ('bot', 'legitimate')
), t AS (SELECT DISTINCT model_version, score AS threshold FROM l WHERE score IS NOT NULL), c AS (
  SELECT t.model_version, threshold,
    count(*) FILTER (WHERE bot AND score >= threshold) AS tp, count(*) FILTER (WHERE NOT bot AND score >= threshold) AS fp,
    count(*) FILTER (WHERE bot) - tp AS fn, count(*) FILTER (WHERE NOT bot) - fp AS tn
  FROM t JOIN l USING (model_version) GROUP BY 1, 2
), r AS (SELECT *, tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS fpr FROM c)
SELECT *, coalesce(threshold = min(threshold) FILTER (WHERE fpr <= 0.01) OVER (PARTITION BY model_version), false) AS recommended FROM r
"""

MANUAL_REVIEW_QUEUE_SQL = r"""
WITH d AS (
  SELECT DISTINCT * REPLACE (CAST(features AS VARCHAR) AS features) FROM decision_log WHERE action = 'block'
), w AS (
  SELECT session_id, min(ts) AS waiting_since, count(*) AS block_decisions, max(score) AS max_score,
         list_sort(list_distinct(flatten(list(reasons)))) AS reasons, list_sort(list_distinct(list(channel_id))) AS channels
  FROM d GROUP BY session_id
)
SELECT row_number() OVER (ORDER BY max_score DESC, waiting_since, session_id) AS position, w.*,
       (SELECT count(*) FROM session_reviews r WHERE r.session_id = w.session_id) AS reviews
FROM w WHERE NOT EXISTS (
  FROM session_reviews r WHERE r.session_id = w.session_id AND r.review_date >= w.waiting_since
   AND regexp_full_match(lower(r.manual_review_result), '\s*(bot|legitimate)\s*'))
"""

TRANSPARENCY_REPORT_SQL = """
WITH q AS (
  SELECT DISTINCT session_id, ts FROM cdn_requests
  WHERE ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND length(session_id) > 0 AND length(channel_id) > 0
), e AS (
  SELECT DISTINCT session_id, action, timestamp AS ts FROM enforcement_log WHERE action IN ('suppress', 'challenge', 'block')
), l AS (
  SELECT session_id, lower(trim(arg_max_null(manual_review_result, (review_date, review_id)))) AS result
  FROM session_reviews GROUP BY session_id HAVING result IN ('bot', 'legitimate')
), s AS (
  SELECT CAST(date_trunc('month', ts) AS DATE) AS month, count(DISTINCT session_id) AS sessions FROM q GROUP BY 1
), a AS (
  SELECT CAST(date_trunc('month', ts) AS DATE) AS month,
    count(DISTINCT session_id) FILTER (WHERE action = 'suppress') AS suppressed,
    count(DISTINCT session_id) FILTER (WHERE action = 'challenge') AS challenged,
    count(DISTINCT session_id) FILTER (WHERE action = 'block') AS blocked,
    count(DISTINCT session_id) AS enforced,
    count(DISTINCT session_id) FILTER (WHERE result IS NOT NULL) AS reviewed,
    count(DISTINCT session_id) FILTER (WHERE result = 'legitimate') AS overturned
  FROM e LEFT JOIN l USING (session_id) GROUP BY 1
), f AS (
  SELECT session_id, min(e.ts) AS acted, (SELECT min(q.ts) FROM q WHERE q.session_id = e.session_id) AS seen
  FROM e WHERE session_id IN (SELECT session_id FROM l WHERE result = 'bot') GROUP BY session_id
), m AS (
  SELECT CAST(date_trunc('month', acted) AS DATE) AS month,
         quantile_cont((epoch_us(acted) - epoch_us(seen)) / 1e6, 0.5) AS median_seconds_to_action
  FROM f WHERE seen <= acted GROUP BY 1
)
SELECT month, coalesce(sessions, 0) AS sessions, coalesce(suppressed, 0) AS suppressed, coalesce(challenged, 0) AS challenged,
       coalesce(blocked, 0) AS blocked, coalesce(enforced, 0) AS enforced, coalesce(reviewed, 0) AS reviewed,
       coalesce(overturned, 0) AS overturned, overturned / nullif(reviewed, 0) AS overturn_rate, median_seconds_to_action
FROM s FULL JOIN a USING (month) LEFT JOIN m USING (month)
"""
