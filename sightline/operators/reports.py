"""Channel, network, geographic and operations reports over decisions.

Reports over a lookback filter on literal bounds, which push down to the
Parquet scan.  Joins of decisions with requests are pre-aggregated on both
sides before joining (decision x request pairs are counted as
``sum(n_dec * n_req)`` rather than materialised), so a session with many
requests does not fan the join out.  Top-k per key is ``row_number`` over a
window, which Spark plans as a per-partition group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import columns as C
from sightline.functions.ranking import numbered


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first k rows of a global order, with ``rank`` 1..k.

    The limit runs first (a distributed take-ordered), so only k rows reach
    the single-partition window that numbers them.
    """
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(w).cast("int"))


def lookback(df: DataFrame, as_of=None, hours: float = 24, ts: str = "ts", inclusive_end: bool = False) -> DataFrame:
    """Rows with ``as_of - hours <= ts < as_of`` (or ``<=`` when ``inclusive_end``)."""
    end = C.ts_literal(as_of)
    start = C.seconds_before(end, hours * 3600)
    upper = F.col(ts) <= end if inclusive_end else F.col(ts) < end
    return df.where((F.col(ts) >= start) & upper)


def distinct_decisions(dec: DataFrame) -> DataFrame:
    """Decision rows with exact repeats removed (the feature map compared as JSON)."""
    keyed = dec.withColumn("_features_json", F.to_json("features")) if "features" in dec.columns else dec
    cols = [c for c in keyed.columns if c != "features"]
    return keyed.dropDuplicates(cols).drop("_features_json")


def _check_hours(hours: float) -> None:
    if not 1 <= hours <= 168:
        raise ValueError("hours must be between 1 and 168")


def action_counts() -> list:
    return [
        F.count_if(F.col("action") == "count").alias("counted"),
        F.count_if(F.col("action") == "suppress").alias("suppressed"),
        F.count_if(F.col("action") == "challenge").alias("challenged"),
        F.count_if(F.col("action") == "block").alias("blocked"),
    ]


def channel_totals(dec: DataFrame) -> DataFrame:
    """Per channel: distinct sessions, action rows, adjusted viewers, mean score."""
    agg = dec.groupBy("channel_id").agg(
        F.count_distinct("session_id").alias("unique_viewers"),
        *action_counts(),
        F.avg("score").alias("_avg"),
    )
    return agg.select(
        "channel_id",
        "unique_viewers",
        "counted",
        "suppressed",
        "challenged",
        "blocked",
        C.trunc_adjusted(F.col("counted"), F.col("challenged")).alias("adjusted_viewers"),
        F.round("_avg", 3).alias("avg_score"),
    )


def _pairs(dec: DataFrame, cdn: DataFrame, attr: str, attr_expr, extra=()) -> DataFrame:
    """Decision x request pair counts per (channel, session, attribute).

    Both sides are aggregated to one row per session (and attribute) before the
    equi-join on ``session_id``, so the join carries counts, not pairs.
    Requests of sessions without a decision are dropped before that.
    """
    d = dec.where(F.col("session_id").isNotNull()).groupBy("channel_id", "session_id").agg(
        F.count(F.lit(1)).alias("n_dec"), F.sum("score").alias("score_sum")
    )
    r = (
        cdn.select("session_id", attr_expr.alias(attr), *extra)
        .join(d.select("session_id"), "session_id", "left_semi")
        .groupBy("session_id", attr, *extra)
        .agg(F.count(F.lit(1)).alias("n_req"))
    )
    return d.join(r, "session_id", "inner")


def pair_counts(dec: DataFrame, cdn: DataFrame) -> DataFrame:
    """Decision x request pair counts per (channel, session, ASN, country).

    Decisions are reduced to one row per (channel, session) and requests to
    one row per (session, ASN, country) before the equi-join on
    ``session_id``; both breakdowns of a channel report read this one join.
    """
    return _pairs(
        dec, cdn.withColumn("asn", F.coalesce(F.col("asn"), F.lit(0))), "asn", F.col("asn"), extra=("country",)
    )


def _top_asns(p: DataFrame, k: int) -> DataFrame:
    agg = p.groupBy("channel_id", "asn").agg(
        F.sum(F.col("n_dec") * F.col("n_req")).alias("pairs"),
        F.count_distinct("session_id").alias("distinct_sessions"),
        F.sum(F.col("score_sum") * F.col("n_req")).alias("_ss"),
    )
    w = Window.partitionBy("channel_id").orderBy(F.desc("pairs"), F.asc("asn"))
    return (
        agg.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "channel_id",
            "asn",
            F.col("pairs").cast("long").alias("pairs"),
            "distinct_sessions",
            F.round(F.col("_ss") / F.col("pairs"), 3).alias("avg_score"),
            F.col("rank").cast("int").alias("rank"),
        )
    )


def _geo(p: DataFrame, k: int) -> DataFrame:
    agg = p.groupBy("channel_id", "country").agg(
        F.sum(F.col("n_dec") * F.col("n_req")).cast("long").alias("pairs"),
        F.count_distinct("session_id").alias("distinct_sessions"),
    )
    w = Window.partitionBy("channel_id").orderBy(F.desc("pairs"), F.asc_nulls_last("country"))
    return (
        agg.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("channel_id", "country", "pairs", "distinct_sessions", "rank")
    )


def top_asns(dec: DataFrame, cdn: DataFrame, as_of=None, hours: float = 24, k: int = 10) -> DataFrame:
    """Per channel, the k ASNs with the most decision-request pairs."""
    _check_hours(hours)
    return _top_asns(_pairs(lookback(dec, as_of, hours), cdn, "asn", F.coalesce(F.col("asn"), F.lit(0))), k)


def geo_distribution(dec: DataFrame, cdn: DataFrame, as_of=None, hours: float = 24, k: int = 20) -> DataFrame:
    """Per channel, the k countries with the most decision-request pairs."""
    _check_hours(hours)
    return _geo(_pairs(lookback(dec, as_of, hours), cdn, "country", F.col("country")), k)


def suspicious_asns(
    dec: DataFrame, cdn: DataFrame, as_of=None, days: int = 30, min_pairs: int = 1000, min_score: float = 0.5, k: int = 10
) -> DataFrame:
    """ASNs across all channels with many decision-request pairs and a high mean score."""
    p = _pairs(lookback(dec, as_of, days * 24), cdn, "asn", F.coalesce(F.col("asn"), F.lit(0)))
    agg = p.groupBy("asn").agg(
        F.sum(F.col("n_dec") * F.col("n_req")).cast("long").alias("pairs"),
        F.count_distinct("session_id").alias("distinct_sessions"),
        (F.sum(F.col("score_sum") * F.col("n_req")) / F.sum(F.col("n_dec") * F.col("n_req"))).alias("avg_score"),
    )
    kept = agg.where((F.col("pairs") > min_pairs) & (F.col("avg_score") > min_score))
    return top_k(kept, [F.desc("pairs"), F.asc("asn")], k).select(
        "asn", "pairs", "distinct_sessions", "avg_score", "rank"
    )


def channel_metrics(dec: DataFrame, cdn: DataFrame, as_of=None, hours: float = 24) -> DataFrame:
    """Per-channel viewer metrics with the top ASNs and countries as maps."""
    _check_hours(hours)
    recent = lookback(dec, as_of, hours)
    totals = channel_totals(recent)
    pairs = pair_counts(recent, cdn)
    asns = (
        _top_asns(pairs, 10)
        .groupBy("channel_id")
        .agg(F.map_from_entries(F.collect_list(F.struct(F.col("asn").cast("string"), F.col("pairs")))).alias("top_asns"))
    )
    geo = (
        _geo(pairs, 20)
        .where(F.col("country").isNotNull())
        .groupBy("channel_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("country", "pairs"))).alias("geo"))
    )
    empty = F.create_map().cast("map<string,bigint>")
    return (
        totals.join(asns, "channel_id", "left")
        .join(geo, "channel_id", "left")
        .select(
            "channel_id",
            "unique_viewers",
            "counted",
            "suppressed",
            "challenged",
            "blocked",
            "adjusted_viewers",
            "avg_score",
            F.coalesce("top_asns", empty).alias("top_asns"),
            F.coalesce("geo", empty).alias("geo"),
        )
    )


def channel_metrics_by_score(dec: DataFrame, as_of=None, hours: float = 24) -> DataFrame:
    """As :func:`channel_metrics`, with viewers bucketed by score band."""
    _check_hours(hours)
    s = F.col("score")
    agg = lookback(dec, as_of, hours).groupBy("channel_id").agg(
        F.count_distinct("session_id").alias("unique_viewers"),
        F.count_if(s < 0.3).alias("count_band"),
        F.count_if((s >= 0.3) & (s < 0.5)).alias("suppress_band"),
        F.count_if((s >= 0.5) & (s < 0.8)).alias("challenge_band"),
        F.count_if(s >= 0.8).alias("block_band"),
        F.avg(s).alias("_avg"),
    )
    return agg.select(
        "channel_id",
        "unique_viewers",
        "count_band",
        "suppress_band",
        "challenge_band",
        "block_band",
        C.trunc_adjusted(F.col("count_band"), F.col("challenge_band")).alias("adjusted_viewers"),
        F.round("_avg", 3).alias("avg_score"),
    )


def analytics_summary(dec: DataFrame, as_of=None, hours: float = 24) -> DataFrame:
    """One-row summary of decisions over a lookback (exact interpolated p95)."""
    _check_hours(hours)
    return lookback(dec, as_of, hours).agg(
        F.count(F.lit(1)).alias("total_decisions"),
        F.count_distinct("session_id").alias("unique_sessions"),
        F.count_distinct("channel_id").alias("unique_channels"),
        *action_counts(),
        F.round(F.avg("score"), 3).alias("avg_score"),
        F.round(F.percentile("score", 0.95), 3).alias("p95_score"),
    )


def hourly_actions(dec: DataFrame, as_of=None) -> DataFrame:
    """The four action counts per hour over the last 24 hours."""
    return (
        lookback(dec, as_of, 24)
        .groupBy(F.date_trunc("hour", "ts").alias("hour"))
        .agg(*action_counts(), F.count(F.lit(1)).alias("total"))
        .orderBy("hour")
    )


def minute_throughput(dec: DataFrame, as_of=None) -> DataFrame:
    """Decisions per second and p95 score per minute over the last hour."""
    return (
        lookback(dec, as_of, 1)
        .groupBy(F.date_trunc("minute", "ts").alias("minute"))
        .agg(F.count(F.lit(1)).alias("decisions"), F.percentile("score", 0.95).alias("p95_score"))
        .select("minute", "decisions", (F.col("decisions") / F.lit(60.0)).alias("decisions_per_second"), "p95_score")
        .orderBy("minute")
    )


def weekly_review(dec: DataFrame, as_of=None) -> DataFrame:
    """One-row weekly model review."""
    agg = lookback(dec, as_of, 7 * 24).agg(
        F.count(F.lit(1)).alias("total_decisions"),
        F.avg("score").alias("avg_score"),
        F.count_if(F.col("action") == "block").alias("_b"),
        F.count_if(F.col("action") == "challenge").alias("_c"),
        F.percentile("score", 0.95).alias("p95_score"),
    )
    n = F.col("total_decisions")
    return agg.select(
        "total_decisions",
        "avg_score",
        F.try_divide(F.col("_b"), n).cast("double").alias("block_rate"),
        F.try_divide(F.col("_c"), n).cast("double").alias("challenge_rate"),
        (n / F.lit(604800.0)).alias("decisions_per_second"),
        "p95_score",
    )


def monthly_volume(dec: DataFrame, as_of=None, months: int = 3) -> DataFrame:
    """Decisions, distinct sessions and channels per calendar month."""
    end = C.ts_literal(as_of)
    start = end - F.make_ym_interval(F.lit(0), F.lit(months))
    rows = dec.where((F.col("ts") >= start) & (F.col("ts") < end))
    return (
        rows.groupBy((F.year("ts") * 100 + F.month("ts")).cast("int").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("decisions"),
            F.count_distinct("session_id").alias("unique_sessions"),
            F.count_distinct("channel_id").alias("unique_channels"),
        )
        .orderBy("month")
    )


def attack_patterns(dec: DataFrame, as_of=None, days: int = 30, min_score: float = 0.7, k: int = 10) -> DataFrame:
    """The k most frequent exact reason lists among high-scoring decisions."""
    rows = lookback(dec, as_of, days * 24).where(F.col("score") > min_score)
    agg = rows.groupBy("reasons").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("session_id").alias("unique_sessions")
    )
    return top_k(agg, [F.desc("occurrences"), F.asc(F.array_join("reasons", ","))], k).select(
        "reasons", "occurrences", "unique_sessions", "rank"
    )


def heavy_ips(cdn: DataFrame, as_of=None, hours: float = 1, min_ratio: float = 100) -> DataFrame:
    """Client addresses sending many requests per distinct session."""
    agg = lookback(cdn, as_of, hours).groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("request_count"), F.count_distinct("session_id").alias("unique_sessions")
    )
    ratio = F.try_divide(F.col("request_count").cast("double"), F.col("unique_sessions"))
    return (
        agg.withColumn("ratio", ratio)
        .where(F.col("ratio") > min_ratio)
        .orderBy(F.desc("request_count"), F.asc_nulls_first("client_ip"))
    )


def top_risk_sessions(dec: DataFrame, as_of=None, k: int = 100) -> DataFrame:
    """The riskiest decisions of the last hour, by score then time."""
    order = [F.desc("score"), F.desc("ts"), F.asc("session_id"), F.asc("channel_id"), F.asc("action")]
    return top_k(lookback(dec, as_of, 1), order, k).select(
        "rank", "session_id", "channel_id", "ts", "score", "action", "reasons"
    )


def recent_decisions(dec: DataFrame, k: int = 50) -> DataFrame:
    """The newest k decisions across all channels, ranked."""
    order = [F.desc("ts"), F.asc("session_id"), F.asc("channel_id"), F.desc("score"), F.asc("action")]
    return top_k(dec, order, k).select("rank", "ts", "session_id", "channel_id", "score", "action", "reasons")


def _latest_key(*extra):
    return F.struct(F.col("ts"), F.col("score"), F.col("action"), *extra)


def latest_decisions(dec: DataFrame) -> DataFrame:
    """Newest decision and decision count per session, without expiry."""
    agg = dec.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.max_by(F.struct("channel_id", "ts", "score", "reasons", "action"), _latest_key()).alias("d"),
    )
    return agg.select("session_id", "decisions", "d.channel_id", "d.ts", "d.score", "d.reasons", "d.action")


def requests_per_5m(viewer_5m: DataFrame) -> DataFrame:
    """Total requests per 5-minute window from the viewer rollup, in time order."""
    return viewer_5m.groupBy("window_start").agg(F.sum("reqs").cast("long").alias("requests")).orderBy("window_start")


def channel_1h(dec: DataFrame) -> DataFrame:
    """Hourly channel rollup of decisions (the true grouped result)."""
    return dec.groupBy("channel_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count_distinct("session_id").alias("unique_sessions"),
        F.count(F.lit(1)).alias("decisions"),
        F.avg("score").alias("avg_score"),
        *action_counts(),
    )


def false_positives_by_action(dec: DataFrame, reviews: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Per stored action, the share of decisions whose session has any review."""
    reviewed = lookback(reviews, as_of, days * 24, ts="review_date").select("session_id").distinct()
    d = lookback(dec, as_of, days * 24)
    joined = d.join(reviewed.withColumn("_rev", F.lit(True)), "session_id", "left")
    agg = joined.groupBy("action").agg(
        F.count_if(F.coalesce(F.col("_rev"), F.lit(False))).alias("false_positives"),
        F.count(F.lit(1)).alias("total_actions"),
    )
    return agg.withColumn("fp_rate", F.col("false_positives") / F.col("total_actions")).orderBy(
        F.desc("fp_rate"), F.asc("action")
    )


def latest_review(reviews: DataFrame) -> DataFrame:
    """Each session's latest review result, trimmed and lower-cased."""
    return reviews.groupBy("session_id").agg(
        F.lower(C.trimmed(F.max_by("manual_review_result", F.struct("review_date", "review_id")))).alias("result")
    )


def false_positive_rate(dec: DataFrame, reviews: DataFrame, as_of=None, hours: float = 1, min_score: float = 0.5) -> DataFrame:
    """Share of flagged decisions whose session's latest review says legitimate."""
    d = lookback(dec, as_of, hours).where(F.col("score") > min_score)
    j = d.join(latest_review(reviews), "session_id", "left")
    agg = j.agg(
        F.count(F.lit(1)).alias("flagged"),
        F.count_if(F.col("result") == "legitimate").alias("legitimate"),
    )
    return agg.select(
        "flagged", "legitimate", F.try_divide(F.col("legitimate"), F.col("flagged")).cast("double").alias("fp_rate")
    )


def detection_quality(dec: DataFrame, reviews: DataFrame) -> DataFrame:
    """Precision, recall and false-positive rate per model version and day."""
    labels = latest_review(reviews).where(F.col("result").isin("bot", "legitimate"))
    d = distinct_decisions(dec).join(labels, "session_id", "inner")
    pred = F.col("action").isin("challenge", "block")
    pos = F.col("result") == "bot"
    agg = d.groupBy(
        F.coalesce("model_version", F.lit("unknown")).alias("model_version"), F.to_date("ts").alias("day")
    ).agg(
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(~pred & ~pos).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return agg.select(
        "model_version",
        "day",
        "tp",
        "fp",
        "fn",
        "tn",
        F.try_divide(tp, tp + fp).cast("double").alias("precision"),
        F.try_divide(tp, tp + fn).cast("double").alias("recall"),
        F.try_divide(fp, fp + tn).cast("double").alias("fpr"),
    )


def rule_hit_rates(dec: DataFrame) -> DataFrame:
    """Per day, model version and rule: how often the rule fired."""
    d = distinct_decisions(dec).select(
        F.to_date("ts").alias("day"),
        F.coalesce("model_version", F.lit("unknown")).alias("model_version"),
        F.array_distinct("reasons").alias("reasons"),
    )
    totals = d.groupBy("day", "model_version").agg(F.count(F.lit(1)).alias("decisions"))
    hits = (
        d.select("day", "model_version", F.explode("reasons").alias("reason"))
        .groupBy("day", "model_version", "reason")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return hits.join(totals, ["day", "model_version"]).select(
        "day", "model_version", "reason", "hits", "decisions", (F.col("hits") / F.col("decisions")).alias("hit_rate")
    )


def score_drift(dec: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Population stability index of a recent week's scores against the week before."""
    end = C.ts_literal(as_of)
    mid = C.seconds_before(end, days * 86400)
    start = C.seconds_before(end, 2 * days * 86400)
    rows = dec.where((F.col("ts") >= start) & (F.col("ts") < end)).select(
        F.coalesce("model_version", F.lit("unknown")).alias("model_version"),
        (F.col("ts") >= mid).alias("current"),
        F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int").alias("bin"),
    )
    both = rows.unionByName(rows.withColumn("model_version", F.lit("all")))
    counts = both.groupBy("model_version").agg(
        F.count_if("current").alias("current_rows"),
        F.count_if(~F.col("current")).alias("baseline_rows"),
        *[F.count_if(F.col("current") & (F.col("bin") == b)).alias(f"c{b}") for b in range(10)],
        *[F.count_if(~F.col("current") & (F.col("bin") == b)).alias(f"b{b}") for b in range(10)],
    ).where((F.col("current_rows") > 0) & (F.col("baseline_rows") > 0))
    psi = F.lit(0.0)
    for b in range(10):
        p = F.greatest(F.col(f"c{b}") / F.col("current_rows"), F.lit(0.0))
        q = F.col(f"b{b}") / F.col("baseline_rows")
        p = F.when(p == 0, F.lit(0.0001)).otherwise(p)
        q = F.when(q == 0, F.lit(0.0001)).otherwise(q)
        psi = psi + (p - q) * F.log(p / q)
    return counts.select("model_version", psi.alias("psi"), "current_rows", "baseline_rows")


def access_log_callers(lines: DataFrame, k: int = 10, min_count: int = 1000, marker: str = "POST /api/v1/score") -> DataFrame:
    """Scoring calls per client address in raw access-log lines."""
    calls = (
        lines.where(F.col("line").contains(marker))
        .select(F.substring_index("line", " ", 1).alias("caller"))
        .groupBy("caller")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    # Every caller ranked above an over-limit caller is over the limit too, and
    # every caller above a top-k caller is in the top k, so the ranks among
    # these candidates are the ranks among all.
    order = [F.desc("calls"), F.asc("caller")]
    head = calls.orderBy(*order).limit(k)
    candidates = head.unionByName(calls.where(F.col("calls") > min_count)).distinct()
    return numbered(candidates, order, "rank").select(
        "caller", "calls", F.col("rank").cast("int").alias("rank"), (F.col("calls") > min_count).alias("over_limit")
    )


def session_timeline(cdn: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each session's requests numbered in time order, with the gap to the previous one.

    A session is cut into time buckets; rows are numbered inside each
    (session, bucket) group and shifted by the row count of the session's
    earlier buckets, and the first row of a bucket takes its gap from the
    previous bucket's last request.  No group is larger than one session's
    requests in one bucket, so a flooding session spreads over many tasks.
    """
    rows = cdn.where(F.col("session_id").isNotNull() & F.col("ts").isNotNull()).dropDuplicates(["request_id"])
    rows = rows.select(
        "session_id",
        "request_id",
        "ts",
        "path",
        "status",
        F.floor(F.unix_micros("ts") / F.lit(bucket_seconds * 1_000_000)).alias("bucket"),
    )
    buckets = rows.groupBy("session_id", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.max_by("ts", F.struct("ts", "request_id")).alias("last_ts")
    )
    bw = Window.partitionBy("session_id").orderBy("bucket")
    offsets = buckets.select(
        "session_id",
        "bucket",
        F.coalesce(F.sum("n").over(bw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.lag("last_ts").over(bw).alias("prev_bucket_last"),
    )
    w = Window.partitionBy("session_id", "bucket").orderBy("ts", "request_id")
    local = rows.withColumn("local_seq", F.row_number().over(w)).withColumn("prev_ts", F.lag("ts").over(w))
    j = local.join(offsets, ["session_id", "bucket"])
    prev = F.coalesce(F.col("prev_ts"), F.col("prev_bucket_last"))
    return j.select(
        "session_id",
        (F.col("offset") + F.col("local_seq")).cast("long").alias("seq"),
        "request_id",
        "ts",
        "path",
        "status",
        ((F.unix_micros("ts") - F.unix_micros(prev)) / F.lit(1000.0)).alias("gap_ms"),
    )


# Reference SQL (DuckDB) for the decision reports at the default as_of.
_AS_OF = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"
_ACTIONS = (
    "count(*) FILTER (WHERE action = 'count') AS counted, "
    "count(*) FILTER (WHERE action = 'suppress') AS suppressed, "
    "count(*) FILTER (WHERE action = 'challenge') AS challenged, "
    "count(*) FILTER (WHERE action = 'block') AS blocked"
)

ANALYTICS_SUMMARY_SQL = f"""
SELECT count(*) AS total_decisions, count(DISTINCT session_id) AS unique_sessions,
       count(DISTINCT channel_id) AS unique_channels, {_ACTIONS},
       round(avg(score), 3) AS avg_score, round(quantile_cont(score, 0.95), 3) AS p95_score
FROM decision_log WHERE ts >= {_AS_OF} - INTERVAL 24 HOUR AND ts < {_AS_OF}
"""

HOURLY_ACTIONS_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, {_ACTIONS}, count(*) AS total
FROM decision_log WHERE ts >= {_AS_OF} - INTERVAL 24 HOUR AND ts < {_AS_OF}
GROUP BY 1 ORDER BY 1
"""

MINUTE_THROUGHPUT_SQL = f"""
SELECT date_trunc('minute', ts) AS minute, count(*) AS decisions, count(*) / 60.0 AS decisions_per_second,
       quantile_cont(score, 0.95) AS p95_score
FROM decision_log WHERE ts >= {_AS_OF} - INTERVAL 1 HOUR AND ts < {_AS_OF}
GROUP BY 1 ORDER BY 1
"""

WEEKLY_REVIEW_SQL = f"""
SELECT count(*) AS total_decisions, avg(score) AS avg_score,
       count(*) FILTER (WHERE action = 'block') / nullif(count(*), 0) AS block_rate,
       count(*) FILTER (WHERE action = 'challenge') / nullif(count(*), 0) AS challenge_rate,
       count(*) / 604800.0 AS decisions_per_second, quantile_cont(score, 0.95) AS p95_score
FROM decision_log WHERE ts >= {_AS_OF} - INTERVAL 7 DAY AND ts < {_AS_OF}
"""

MONTHLY_VOLUME_SQL = f"""
SELECT CAST(year(ts) * 100 + month(ts) AS INTEGER) AS month, count(*) AS decisions,
       count(DISTINCT session_id) AS unique_sessions, count(DISTINCT channel_id) AS unique_channels
FROM decision_log WHERE ts >= {_AS_OF} - INTERVAL 3 MONTH AND ts < {_AS_OF}
GROUP BY 1 ORDER BY 1
"""

CHANNEL_1H_SQL = f"""
SELECT channel_id, date_trunc('hour', ts) AS hour, count(DISTINCT session_id) AS unique_sessions,
       count(*) AS decisions, avg(score) AS avg_score, {_ACTIONS}
FROM decision_log GROUP BY 1, 2
"""

CHANNEL_METRICS_BY_SCORE_SQL = f"""
SELECT channel_id, count(DISTINCT session_id) AS unique_viewers,
       count(*) FILTER (WHERE score < 0.3) AS count_band,
       count(*) FILTER (WHERE score >= 0.3 AND score < 0.5) AS suppress_band,
       count(*) FILTER (WHERE score >= 0.5 AND score < 0.8) AS challenge_band,
       count(*) FILTER (WHERE score >= 0.8) AS block_band,
       CAST(count(*) FILTER (WHERE score < 0.3)
            + floor(CAST(count(*) FILTER (WHERE score >= 0.5 AND score < 0.8) AS DOUBLE) * 0.7) AS BIGINT)
         AS adjusted_viewers,
       round(avg(score), 3) AS avg_score
FROM decision_log WHERE ts >= {_AS_OF} - INTERVAL 24 HOUR AND ts < {_AS_OF}
GROUP BY 1
"""

LATEST_DECISIONS_SQL = """
SELECT session_id, count(*) OVER (PARTITION BY session_id) AS decisions, channel_id, ts, score, reasons, action
FROM decision_log
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ts DESC, score DESC, action DESC) = 1
"""

HEAVY_IPS_SQL = f"""
SELECT client_ip, count(*) AS request_count, count(DISTINCT session_id) AS unique_sessions,
       count(*) / nullif(count(DISTINCT session_id), 0) AS ratio
FROM cdn_requests WHERE ts >= {_AS_OF} - INTERVAL 1 HOUR AND ts < {_AS_OF}
GROUP BY 1 HAVING count(*) / nullif(count(DISTINCT session_id), 0) > 100
ORDER BY request_count DESC, client_ip NULLS FIRST
"""

TOP_RISK_SESSIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, ts DESC, session_id, channel_id, action) AS INTEGER) AS rank,
       session_id, channel_id, ts, score, action, reasons
FROM decision_log WHERE ts >= {_AS_OF} - INTERVAL 1 HOUR AND ts < {_AS_OF}
QUALIFY rank <= 100
"""

ATTACK_PATTERNS_SQL = f"""
SELECT reasons, count(*) AS occurrences, count(DISTINCT session_id) AS unique_sessions,
       CAST(row_number() OVER (ORDER BY count(*) DESC, array_to_string(reasons, ',')) AS INTEGER) AS rank
FROM decision_log WHERE ts >= {_AS_OF} - INTERVAL 30 DAY AND ts < {_AS_OF} AND score > 0.7
GROUP BY reasons QUALIFY rank <= 10
"""

FALSE_POSITIVES_BY_ACTION_SQL = f"""
WITH reviewed AS (
  SELECT DISTINCT session_id FROM session_reviews
  WHERE review_date >= {_AS_OF} - INTERVAL 7 DAY AND review_date < {_AS_OF}
)
SELECT d.action, count(r.session_id) AS false_positives, count(*) AS total_actions,
       count(r.session_id) / count(*) AS fp_rate
FROM decision_log d LEFT JOIN reviewed r USING (session_id)
WHERE d.ts >= {_AS_OF} - INTERVAL 7 DAY AND d.ts < {_AS_OF}
GROUP BY 1 ORDER BY fp_rate DESC, action
"""

FALSE_POSITIVE_RATE_SQL = f"""
WITH latest AS (
  SELECT session_id, lower(trim(arg_max_null(manual_review_result, (review_date, review_id)))) AS result
  FROM session_reviews GROUP BY 1
)
SELECT count(*) AS flagged, count(*) FILTER (WHERE l.result = 'legitimate') AS legitimate,
       count(*) FILTER (WHERE l.result = 'legitimate') / nullif(count(*), 0) AS fp_rate
FROM decision_log d LEFT JOIN latest l USING (session_id)
WHERE d.ts >= {_AS_OF} - INTERVAL 1 HOUR AND d.ts < {_AS_OF} AND d.score > 0.5
"""

TOP_ASNS_SQL = f"""
WITH d AS (
  SELECT * FROM decision_log WHERE ts >= {_AS_OF} - INTERVAL 24 HOUR AND ts < {_AS_OF}
), p AS (
  SELECT d.channel_id, coalesce(r.asn, 0) AS asn, d.session_id, d.score
  FROM d JOIN cdn_requests r ON r.session_id = d.session_id
)
SELECT channel_id, asn, count(*) AS pairs, count(DISTINCT session_id) AS distinct_sessions,
       round(avg(score), 3) AS avg_score,
       CAST(row_number() OVER (PARTITION BY channel_id ORDER BY count(*) DESC, asn) AS INTEGER) AS rank
FROM p GROUP BY channel_id, asn QUALIFY rank <= 10
"""

GEO_DISTRIBUTION_SQL = f"""
WITH d AS (
  SELECT * FROM decision_log WHERE ts >= {_AS_OF} - INTERVAL 24 HOUR AND ts < {_AS_OF}
), p AS (
  SELECT d.channel_id, r.country, d.session_id FROM d JOIN cdn_requests r ON r.session_id = d.session_id
)
SELECT channel_id, country, count(*) AS pairs, count(DISTINCT session_id) AS distinct_sessions,
       CAST(row_number() OVER (PARTITION BY channel_id ORDER BY count(*) DESC, country NULLS LAST) AS INTEGER) AS rank
FROM p GROUP BY channel_id, country QUALIFY rank <= 20
"""

REQUESTS_PER_5M_SQL = """
SELECT to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start, count(*) AS requests
FROM cdn_requests WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""

SESSION_TIMELINE_SQL = """
WITH v AS (
  SELECT * FROM cdn_requests WHERE session_id IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts) = 1
)
SELECT session_id, row_number() OVER w AS seq, request_id, ts, path, status,
       (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1000.0 AS gap_ms
FROM v WINDOW w AS (PARTITION BY session_id ORDER BY ts, request_id)
"""

DETECTION_QUALITY_SQL = """
WITH labels AS (
  SELECT session_id, lower(trim(arg_max_null(manual_review_result, (review_date, review_id)))) AS result
  FROM session_reviews GROUP BY 1
), d AS (
  SELECT DISTINCT ts, session_id, channel_id, score, confidence, reasons, action, model_version,
         CAST(features AS VARCHAR) AS f
  FROM decision_log
)
SELECT coalesce(model_version, 'unknown') AS model_version, CAST(ts AS DATE) AS day,
  count(*) FILTER (WHERE action IN ('challenge', 'block') AND result = 'bot') AS tp,
  count(*) FILTER (WHERE action IN ('challenge', 'block') AND result = 'legitimate') AS fp,
  count(*) FILTER (WHERE action NOT IN ('challenge', 'block') AND result = 'bot') AS fn,
  count(*) FILTER (WHERE action NOT IN ('challenge', 'block') AND result = 'legitimate') AS tn,
  tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS fpr
FROM d JOIN labels USING (session_id) WHERE result IN ('bot', 'legitimate')
GROUP BY 1, 2
"""

SUSPICIOUS_ASNS_SQL = f"""
WITH p AS (
  SELECT coalesce(r.asn, 0) AS asn, d.session_id, d.score
  FROM decision_log d JOIN cdn_requests r ON r.session_id = d.session_id
  WHERE d.ts >= {_AS_OF} - INTERVAL 30 DAY AND d.ts < {_AS_OF}
)
SELECT asn, count(*) AS pairs, count(DISTINCT session_id) AS distinct_sessions, avg(score) AS avg_score,
       CAST(row_number() OVER (ORDER BY count(*) DESC, asn) AS INTEGER) AS rank
FROM p GROUP BY asn HAVING count(*) > 1000 AND avg(score) > 0.5 QUALIFY rank <= 10
"""

RULE_HIT_RATES_SQL = """
WITH d AS (
  SELECT DISTINCT ts, session_id, channel_id, score, confidence, reasons, action, model_version,
         CAST(features AS VARCHAR) AS f
  FROM decision_log
), t AS (
  SELECT CAST(ts AS DATE) AS day, coalesce(model_version, 'unknown') AS model_version, list_distinct(reasons) AS r
  FROM d
), n AS (SELECT day, model_version, count(*) AS decisions FROM t GROUP BY 1, 2)
SELECT day, model_version, reason, count(*) AS hits, n.decisions, count(*) / n.decisions AS hit_rate
FROM (SELECT day, model_version, unnest(r) AS reason FROM t) JOIN n USING (day, model_version)
GROUP BY day, model_version, reason, n.decisions
"""

SCORE_DRIFT_SQL = f"""
WITH rows AS (
  SELECT coalesce(model_version, 'unknown') AS model_version, ts >= {_AS_OF} - INTERVAL 7 DAY AS cur,
         least(floor(score * 10), 9) AS bin
  FROM decision_log WHERE ts >= {_AS_OF} - INTERVAL 14 DAY AND ts < {_AS_OF}
), tagged AS (SELECT * FROM rows UNION ALL SELECT 'all', cur, bin FROM rows),
tot AS (
  SELECT model_version, count(*) FILTER (WHERE cur) AS current_rows, count(*) FILTER (WHERE NOT cur) AS baseline_rows
  FROM tagged GROUP BY 1 HAVING current_rows > 0 AND baseline_rows > 0
), bins AS (SELECT model_version, b AS bin FROM tot, range(10) t(b)),
shares AS (
  SELECT bins.model_version, bins.bin,
    greatest(count(*) FILTER (WHERE tagged.cur) / any_value(tot.current_rows), 0) AS p0,
    count(*) FILTER (WHERE NOT tagged.cur) / any_value(tot.baseline_rows) AS q0
  FROM bins JOIN tot USING (model_version)
  LEFT JOIN tagged ON tagged.model_version = bins.model_version AND tagged.bin = bins.bin
  GROUP BY 1, 2
)
SELECT s.model_version, sum((p - q) * ln(p / q)) AS psi, any_value(t.current_rows) AS current_rows,
       any_value(t.baseline_rows) AS baseline_rows
FROM (SELECT model_version, CASE WHEN p0 = 0 THEN 0.0001 ELSE p0 END AS p,
             CASE WHEN q0 = 0 THEN 0.0001 ELSE q0 END AS q FROM shares) s
JOIN tot t USING (model_version) GROUP BY 1
"""

ACCESS_LOG_CALLERS_SQL = """
WITH c AS (
  SELECT split_part(line, ' ', 1) AS caller, count(*) AS calls FROM api_access_lines
  WHERE contains(line, 'POST /api/v1/score') GROUP BY 1
), r AS (
  SELECT caller, calls, CAST(row_number() OVER (ORDER BY calls DESC, caller) AS INTEGER) AS rank,
         calls > 1000 AS over_limit
  FROM c
)
SELECT * FROM r WHERE rank <= 10 OR over_limit
"""

RECENT_DECISIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, session_id, channel_id, score DESC, action) AS INTEGER) AS rank,
       ts, session_id, channel_id, score, action, reasons
FROM decision_log QUALIFY rank <= 50
"""

CHANNEL_METRICS_SQL = f"""
WITH d AS (SELECT * FROM decision_log WHERE ts >= {_AS_OF} - INTERVAL 24 HOUR AND ts < {_AS_OF}),
t AS (
  SELECT channel_id, count(DISTINCT session_id) AS unique_viewers, {_ACTIONS},
         round(avg(score), 3) AS avg_score
  FROM d GROUP BY 1
), asn AS (
  SELECT channel_id, map_from_entries(list((CAST(asn AS VARCHAR), pairs))) AS top_asns
  FROM ({TOP_ASNS_SQL}) GROUP BY 1
), geo AS (
  SELECT channel_id, map_from_entries(list((country, pairs))) AS geo
  FROM ({GEO_DISTRIBUTION_SQL}) WHERE country IS NOT NULL GROUP BY 1
)
SELECT t.channel_id, t.unique_viewers, t.counted, t.suppressed, t.challenged, t.blocked,
       CAST(t.counted + floor(CAST(t.challenged AS DOUBLE) * 0.7) AS BIGINT) AS adjusted_viewers, t.avg_score,
       coalesce(asn.top_asns, MAP {{}}) AS top_asns, coalesce(geo.geo, MAP {{}}) AS geo
FROM t LEFT JOIN asn USING (channel_id) LEFT JOIN geo USING (channel_id)
"""
