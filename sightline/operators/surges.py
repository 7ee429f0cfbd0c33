"""Sudden jumps in a channel's audience, with the evidence that tells a bought crowd from a real one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.operators import features, scoring

WINDOW_SECONDS = 300
BASELINE_WINDOWS = 12


def surging_windows(viewers: DataFrame, min_viewers: int, factor: float) -> DataFrame:
    """Windows with far more viewers than the channel's hour before, with the run of adjacent ones they belong to."""
    at = F.unix_seconds("window_start")
    before = Window.partitionBy("channel_id").orderBy(at).rangeBetween(-BASELINE_WINDOWS * WINDOW_SECONDS, -WINDOW_SECONDS)
    surging = viewers.withColumn("baseline", F.coalesce(F.sum("viewers").over(before), F.lit(0)) / BASELINE_WINDOWS).where(
        (F.col("viewers") >= min_viewers) & (F.col("viewers") > factor * F.col("baseline"))
    )
    in_order = Window.partitionBy("channel_id").orderBy("window_start")
    run = F.expr(f"unix_seconds(window_start) div {WINDOW_SECONDS}") - F.row_number().over(in_order)
    whole_run = Window.partitionBy("channel_id", "run")
    last_start = F.max("window_start").over(whole_run)
    return surging.withColumn("run", run).select(
        "channel_id", "window_start", "viewers", "baseline",
        F.min("window_start").over(whole_run).alias("surge_start"),
        (last_start + F.make_dt_interval(secs=F.lit(WINDOW_SECONDS))).alias("surge_end"),
    )


def viewer_surge_evidence(cdn: DataFrame, beacons: DataFrame, min_viewers: int = 5, factor: float = 3.0) -> DataFrame:
    """Per surge: viewers against the hour before, and shares of flagged, silent and look-alike sessions.

    Only requests of surging windows are scored.
    """
    start = F.window("ts", f"{WINDOW_SECONDS} seconds")["start"]
    requests = features.valid_requests(cdn).withColumn("window_start", start)
    sessions = requests.groupBy("channel_id", "session_id", "window_start").agg(
        F.min(F.struct("ts", "request_id", F.coalesce("asn", F.lit(0)).alias("asn"), F.coalesce("ja4", F.lit("")).alias("ja4"))).alias("first")
    )
    viewers = sessions.groupBy("channel_id", "window_start").agg(F.count(F.lit(1)).alias("viewers"))
    windows = surging_windows(viewers, min_viewers, factor)
    surge = ["channel_id", "surge_start"]
    spans = windows.groupBy(*surge, "surge_end").agg(
        F.max("viewers").alias("peak_viewers"), F.min_by("baseline", "window_start").alias("baseline")
    )

    where = windows.select("channel_id", "window_start", *surge[1:], "surge_end")
    crowd = sessions.join(where, ["channel_id", "window_start"]).groupBy(*surge, "surge_end", "session_id").agg(F.min("first").alias("first"))
    scored = scoring.stream_rule_decisions(
        features.session_features(requests.join(where, ["channel_id", "window_start"], "left_semi").select(*cdn.columns))
    )
    window_end = F.col("window_start") + F.make_dt_interval(secs=F.lit(WINDOW_SECONDS))
    flagged = (
        scored.where(F.col("action").isin("challenge", "block")).select("channel_id", "session_id", "ts")
        .join(where.withColumn("ts", window_end), ["channel_id", "ts"])
        .select(*surge, "session_id").distinct().withColumn("flagged", F.lit(1))
    )
    heard = (
        beacons.select("channel_id", "session_id", "timestamp").join(crowd, ["channel_id", "session_id"])
        .where((F.col("timestamp") >= F.col("surge_start")) & (F.col("timestamp") < F.col("surge_end")))
        .select(*surge, "session_id").distinct().withColumn("heard", F.lit(1))
    )
    judged = crowd.join(flagged, [*surge, "session_id"], "left").join(heard, [*surge, "session_id"], "left")
    totals = judged.groupBy(*surge).agg(
        F.count(F.lit(1)).alias("sessions"), F.count("flagged").alias("flagged"), F.count("heard").alias("heard")
    )

    def commonest(field: str) -> DataFrame:
        return crowd.groupBy(*surge, f"first.{field}").agg(F.count(F.lit(1)).alias("n")).groupBy(*surge).agg(F.max("n").alias(field))

    return (
        spans.join(totals, surge).join(commonest("asn"), surge).join(commonest("ja4"), surge)
        .select(
            *surge, "surge_end", "peak_viewers", "baseline", "sessions",
            (F.col("flagged") / F.col("sessions")).alias("flagged_share"),
            (1 - F.col("heard") / F.col("sessions")).alias("silent_share"),
            (F.col("asn") / F.col("sessions")).alias("top_asn_share"),
            (F.col("ja4") / F.col("sessions")).alias("top_ja4_share"),
        )
    )


# Reference SQL (DuckDB): the baseline joins the windows of the hour before.
VIEWER_SURGE_EVIDENCE_SQL = f"""
WITH r AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMPTZ '2000-01-01 00:00:00+00') AS w FROM cdn_requests
  WHERE ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND length(session_id) > 0 AND length(channel_id) > 0
), v AS (SELECT channel_id, w, count(DISTINCT session_id) AS viewers FROM r GROUP BY 1, 2),
b AS (
  SELECT v.channel_id, v.w, any_value(v.viewers) AS viewers, coalesce(sum(p.viewers), 0) / 12 AS baseline
  FROM v LEFT JOIN v p ON p.channel_id = v.channel_id AND p.w < v.w AND p.w >= v.w - INTERVAL 1 HOUR GROUP BY 1, 2
), s AS (
  SELECT *, w - to_minutes(5 * row_number() OVER (PARTITION BY channel_id ORDER BY w)) AS run FROM b WHERE viewers >= 5 AND viewers > 3 * baseline
), g AS (
  SELECT channel_id, min(w) AS surge_start, max(w) + INTERVAL 5 MINUTE AS surge_end, max(viewers) AS peak_viewers, arg_min(baseline, w) AS baseline
  FROM s GROUP BY channel_id, run
), d AS ({scoring.stream_decisions_sql(features.SESSION_FEATURES_SQL)}), c AS (
  SELECT g.channel_id, surge_start, session_id, arg_min(coalesce(asn, 0), (ts, request_id)) AS asn, arg_min(coalesce(ja4, ''), (ts, request_id)) AS ja4,
    EXISTS (SELECT 1 FROM d WHERE d.channel_id = g.channel_id AND d.session_id = r.session_id AND d.ts > surge_start AND d.ts <= surge_end
            AND action IN ('challenge', 'block')) AS flagged,
    NOT EXISTS (SELECT 1 FROM player_beacons p WHERE p.channel_id = g.channel_id AND p.session_id = r.session_id
            AND p.timestamp >= surge_start AND p.timestamp < surge_end) AS silent
  FROM g JOIN r ON r.channel_id = g.channel_id AND r.ts >= surge_start AND r.ts < surge_end GROUP BY g.channel_id, surge_start, surge_end, session_id
), n AS (
  SELECT *, count(*) OVER (PARTITION BY channel_id, surge_start, asn) AS same_asn, count(*) OVER (PARTITION BY channel_id, surge_start, ja4) AS same_ja4 FROM c
)
SELECT channel_id, surge_start, any_value(surge_end) AS surge_end, any_value(peak_viewers) AS peak_viewers, any_value(baseline) AS baseline,
  count(*) AS sessions, count(*) FILTER (WHERE flagged) / count(*) AS flagged_share, count(*) FILTER (WHERE silent) / count(*) AS silent_share,
  max(same_asn) / count(*) AS top_asn_share, max(same_ja4) / count(*) AS top_ja4_share
FROM n JOIN g USING (channel_id, surge_start) GROUP BY 1, 2
"""
