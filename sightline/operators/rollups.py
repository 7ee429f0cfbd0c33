"""Time rollups of requests and decisions, exact and sketch-based.

All rollups are true ``GROUP BY`` results (independent of how rows were
loaded).  Mergeable states keep distinct sets as rows of (key, period,
member) rather than as in-memory arrays, so merging to a coarser grain is a
distributed distinct count and never collects one channel's sessions into one
task.  Approximate variants use Spark's HyperLogLog sketches and
``percentile_approx``, both partial aggregates that combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import columns as C

# Whole non-negative integer text (buffer length as the rollup reads it).
UNSIGNED_TEXT = r"^[0-9]+$"


def viewer_5m(cdn: DataFrame) -> DataFrame:
    """The 5-minute viewer rollup per (channel, session, window), rows as stored."""
    rows = cdn.where(F.col("ts").isNotNull())
    return rows.groupBy("channel_id", "session_id", F.window("ts", "5 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("reqs"),
        F.avg("ttfb_ms").alias("avg_ttfb_ms"),
        F.count_distinct("referrer").alias("uniq_referrers"),
        F.any_value("ja4").alias("ja4_sample"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 200)).alias("non200s"),
    )


def viewer_5m_extended(cdn: DataFrame) -> DataFrame:
    """The designed rollup: viewer_5m plus paths, TTFB deviation, mean buffer, last JA4."""
    rows = cdn.where(F.col("ts").isNotNull())
    bl_text = F.col("cmcd")["bl"]
    bl = F.coalesce(F.when(bl_text.rlike(UNSIGNED_TEXT), bl_text.try_cast("long")), F.lit(0))
    return rows.groupBy("channel_id", "session_id", F.window("ts", "5 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("reqs"),
        F.avg("ttfb_ms").alias("avg_ttfb_ms"),
        F.size(F.collect_set("referrer")).cast("long").alias("uniq_referrers"),
        F.any_value("ja4").alias("ja4_sample"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 200)).alias("non200s"),
        F.size(F.collect_set("path")).cast("long").alias("uniq_paths"),
        F.stddev_samp("ttfb_ms").alias("ttfb_std_ms"),
        F.avg(bl.cast("double")).alias("avg_bl"),
        F.max_by("ja4", F.struct("ts", "request_id")).alias("ja4_last"),
    )


def _period(grain: str, hour_col: str = "hour"):
    if grain == "hour":
        return F.col(hour_col)
    if grain == "day":
        return F.date_trunc("day", hour_col)
    if grain == "week":
        return F.date_trunc("week", hour_col)
    raise ValueError(f"unknown grain {grain!r}")


def hourly_channel_states(dec: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mergeable hourly states: (numeric state, session membership).

    The numeric state holds score sum and count, blocks and decisions per
    (channel, hour); the membership table holds each distinct
    (channel, hour, session) once.  Both are small relative to the log and
    can be stored and merged later without rereading decisions.
    """
    hour = F.date_trunc("hour", "ts").alias("hour")
    numeric = dec.groupBy("channel_id", hour).agg(
        F.sum("score").alias("score_sum"),
        F.count("score").alias("score_count"),
        F.count_if(F.col("action") == "block").alias("blocks"),
        F.count(F.lit(1)).alias("decisions"),
    )
    members = dec.select("channel_id", hour, "session_id").distinct()
    return numeric, members


def merge_channel_states(numeric: DataFrame, members: DataFrame, grain: str = "day") -> DataFrame:
    """Merge hourly states to a coarser grain (day, week starting Monday, or hour)."""
    n = numeric.groupBy("channel_id", _period(grain).alias("period_start")).agg(
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_count").alias("score_count"),
        F.sum("blocks").cast("long").alias("blocks"),
        F.sum("decisions").cast("long").alias("decisions"),
    )
    m = members.groupBy("channel_id", _period(grain).alias("period_start")).agg(
        F.count_distinct("session_id").alias("unique_sessions")
    )
    return n.join(m, ["channel_id", "period_start"], "left").select(
        "channel_id",
        "period_start",
        F.coalesce("unique_sessions", F.lit(0)).alias("unique_sessions"),
        F.try_divide(F.col("score_sum"), F.col("score_count")).alias("avg_score"),
        "blocks",
        "decisions",
    )


def channel_state_rollup(dec: DataFrame, grain: str = "day") -> DataFrame:
    """Hourly mergeable channel states merged to ``grain``."""
    numeric, members = hourly_channel_states(dec)
    return merge_channel_states(numeric, members, grain)


def daily_session_sketches(cdn: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per (channel, day): exact request count and a HyperLogLog sketch of sessions.

    ``lg_config_k = 14`` gives a relative standard error near 0.8%; small sets
    are held exactly by the sketch's list mode.
    """
    rows = cdn.where(C.valid_request()).withColumn("day", F.to_date("ts"))
    sketches = rows.groupBy("channel_id", "day").agg(F.hll_sketch_agg("session_id", lg_config_k).alias("sessions_sketch"))
    # Repeated deliveries of one request count once.  Counted apart from the
    # sketches, which would otherwise be built per request id.
    requests = rows.groupBy(F.col("channel_id").alias("of_channel"), F.col("day").alias("of_day")).agg(
        F.count_distinct("request_id").alias("requests")
    )
    same = (F.col("channel_id") == F.col("of_channel")) & F.col("day").eqNullSafe(F.col("of_day"))
    return sketches.join(requests, same).drop("of_channel", "of_day")


def approx_channel_uniques(cdn: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct sessions per channel and day from mergeable sketches."""
    return daily_session_sketches(cdn, lg_config_k).select(
        "channel_id",
        "day",
        F.hll_sketch_estimate("sessions_sketch").alias("approx_sessions"),
        "requests",
    )


def weekly_uniques_from_sketches(daily: DataFrame) -> DataFrame:
    """Week totals (weeks start Monday) merged from daily sketches."""
    return daily.groupBy("channel_id", F.date_trunc("week", "day").cast("date").alias("week")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sessions_sketch")).alias("approx_sessions"),
        F.sum("requests").cast("long").alias("requests"),
    )


def approx_score_quantiles(dec: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate score quartiles, p95 and p99 per channel (rank error 1/accuracy)."""
    qs = F.percentile_approx("score", [0.25, 0.5, 0.75, 0.95, 0.99], accuracy)
    agg = dec.groupBy("channel_id").agg(F.count(F.lit(1)).alias("decisions"), qs.alias("q"))
    return agg.select(
        "channel_id",
        "decisions",
        *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95", "p99"])],
    )


__all__ = [
    "viewer_5m",
    "viewer_5m_extended",
    "hourly_channel_states",
    "merge_channel_states",
    "channel_state_rollup",
    "daily_session_sketches",
    "approx_channel_uniques",
    "weekly_uniques_from_sketches",
    "approx_score_quantiles",
]


# Reference SQL (DuckDB): the daily grain computed directly from the rows.
CHANNEL_STATE_ROLLUP_SQL = """
SELECT channel_id, date_trunc('day', ts) AS period_start, count(DISTINCT session_id) AS unique_sessions,
       sum(score) / count(score) AS avg_score, count(*) FILTER (WHERE action = 'block') AS blocks,
       count(*) AS decisions
FROM decision_log GROUP BY 1, 2
"""
