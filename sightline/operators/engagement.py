"""Cross-stream window features: chat engagement, channel features, stream correlation.

Each side (requests, player beacons, chat, challenges) is aggregated to the
window grain first and the results are equi-joined on the window key, so no
join ever pairs individual events.  Entropies and concentrations come from
count-per-value aggregates (``H = log2 N - sum(c log2 c) / N``) rather than
collected arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import columns as C
from sightline.operators import features
from sightline.operators.as_of import latest_as_of

WINDOW = "5 minutes"


def _windows(cdn: DataFrame) -> DataFrame:
    """Session windows of the feature job with their event and segment counts."""
    # Repeated deliveries of a request first become one row.
    once = (
        features.valid_requests(cdn)
        .groupBy("channel_id", "session_id", F.window("ts", WINDOW).alias("w"), "request_id")
        .agg(F.bool_or(C.is_segment("path")).alias("segment"))
    )
    return (
        once.groupBy("channel_id", "session_id", "w")
        .agg(F.count(F.lit(1)).alias("n_events"), F.count_if("segment").alias("segment_requests"))
        .select("channel_id", "session_id", F.col("w.start").alias("window_start"), "n_events", "segment_requests")
    )


def session_viewers(beacons: DataFrame) -> DataFrame:
    """Each session's viewer id: its most frequent non-empty viewer id, ties by smallest id."""
    counts = beacons.where(C.present("viewer_id")).groupBy("session_id", "viewer_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("session_id").agg(
        F.min_by("viewer_id", F.struct((-F.col("n")).alias("neg_n"), F.col("viewer_id"))).alias("viewer_id")
    )


def chat_engagement(cdn: DataFrame, beacons: DataFrame, chat: DataFrame) -> DataFrame:
    """Per session window: the viewer's chat messages over the window's requests."""
    win = _windows(cdn)
    viewers = session_viewers(beacons)
    msgs = (
        chat.where(F.col("event_type") == "message")
        .groupBy("channel_id", F.col("user_id").alias("viewer_id"), F.window("ts", WINDOW).start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    j = win.join(viewers, "session_id", "left").join(msgs, ["channel_id", "viewer_id", "window_start"], "left")
    messages = F.when(F.col("viewer_id").isNull(), F.lit(0)).otherwise(F.coalesce("messages", F.lit(0))).cast("long")
    return j.select(
        "channel_id",
        "session_id",
        "window_start",
        "viewer_id",
        messages.alias("messages"),
        (messages / F.col("n_events")).alias("chat_engagement_ratio"),
    )


def correlate_streams(cdn: DataFrame, beacons: DataFrame, chat: DataFrame, challenges: DataFrame) -> DataFrame:
    """Per session window: requests, segment requests, player events, chat rows and challenges."""
    win = _windows(cdn)
    player = beacons.groupBy(
        "session_id", "channel_id", F.window("timestamp", WINDOW).start.alias("window_start")
    ).agg(F.count(F.lit(1)).alias("player_events"))
    pairs = beacons.where(C.present("viewer_id")).select("session_id", F.col("viewer_id").alias("user_id")).distinct()
    chat_w = chat.groupBy("channel_id", "user_id", F.window("ts", WINDOW).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # A session's windows ask for their viewers' messages, not every message for all sessions of its sender.
    asked = win.select("session_id", "channel_id", "window_start").join(pairs, "session_id")
    chat_s = (
        asked.join(chat_w, ["channel_id", "user_id", "window_start"])
        .groupBy("session_id", "channel_id", "window_start")
        .agg(F.sum("n").cast("long").alias("chat_messages"))
    )
    chal = challenges.groupBy("session_id", F.window("ts", WINDOW).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("challenges")
    )
    key = ["session_id", "channel_id", "window_start"]
    j = win.join(player, key, "left").join(chat_s, key, "left").join(chal, ["session_id", "window_start"], "left")
    pe = F.coalesce("player_events", F.lit(0)).cast("long")
    return j.select(
        "channel_id",
        "session_id",
        "window_start",
        F.col("n_events").alias("requests"),
        "segment_requests",
        pe.alias("player_events"),
        F.coalesce("chat_messages", F.lit(0)).cast("long").alias("chat_messages"),
        F.coalesce("challenges", F.lit(0)).cast("long").alias("challenges"),
        ((F.col("segment_requests") > 0) & (pe == 0)).alias("silent_player"),
    )


def _entropy_from_counts(df: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Shannon entropy (bits) and the top value's share, from per-value counts."""
    n = F.sum(count)
    s = F.sum(F.col(count) * F.log2(F.col(count)))
    return df.groupBy(*keys).agg(
        (F.log2(n) - s / n).alias("entropy"), (F.max(count) / n).alias("top_share"), n.alias("total")
    )


def channel_features(cdn: DataFrame, dec: DataFrame, chat: DataFrame) -> DataFrame:
    """Per channel and 5-minute window: live and adjusted viewers, chat rate, geo entropy, ASN concentration."""
    valid = features.valid_requests(cdn)
    per_session = valid.groupBy(
        "channel_id", "session_id", F.window("ts", WINDOW).alias("w")
    ).agg(F.min_by(F.struct("country", "asn"), F.struct("ts", "request_id")).alias("f"))
    per_session = per_session.select(
        "channel_id",
        "session_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.when(C.present("f.country"), F.col("f.country")).otherwise(F.lit("")).alias("country"),
        F.coalesce(F.col("f.asn"), F.lit(0)).alias("asn"),
    )
    geo = _entropy_from_counts(
        per_session.groupBy("channel_id", "window_start", "country").agg(F.count(F.lit(1)).alias("c")),
        ["channel_id", "window_start"],
        "c",
    ).select("channel_id", "window_start", F.col("entropy").alias("geo_entropy"), F.col("total").alias("ccv_raw"))
    asn = _entropy_from_counts(
        per_session.groupBy("channel_id", "window_start", "asn").agg(F.count(F.lit(1)).alias("c")),
        ["channel_id", "window_start"],
        "c",
    ).select("channel_id", "window_start", F.col("top_share").alias("asn_concentration"))

    # As-of join: each (session, window end) takes the session's latest decision
    # on the same channel at or before the window end.
    marks = per_session.select("channel_id", "session_id", "window_start", F.col("window_end").alias("ts"))
    decisions = dec.where(F.col("action").isNotNull()).select("channel_id", "session_id", "ts", "score", "action")
    adjusted = latest_as_of(marks, decisions, ["channel_id", "session_id"], "ts").groupBy("channel_id", "window_start").agg(
        F.count_if(F.coalesce("latest.action", F.lit("count")) == "count").alias("ccv_adjusted")
    )
    msgs = chat.where(F.col("event_type") == "message").groupBy(
        "channel_id", F.window("ts", WINDOW).start.alias("window_start")
    ).agg(F.count(F.lit(1)).alias("m"), F.count_distinct("user_id").alias("unique_chatters"))
    key = ["channel_id", "window_start"]
    j = geo.join(asn, key).join(adjusted, key).join(msgs, key, "left")
    return j.select(
        "channel_id",
        "window_start",
        F.col("ccv_raw").cast("long").alias("ccv_raw"),
        "ccv_adjusted",
        (F.coalesce("m", F.lit(0)) / F.lit(5.0)).alias("chat_msg_rate"),
        F.coalesce("unique_chatters", F.lit(0)).alias("unique_chatters"),
        F.greatest(F.lit(0.0), "geo_entropy").alias("geo_entropy"),
        "asn_concentration",
    )


# Reference SQL (DuckDB) built on the window-function features query.
def _windows_sql() -> str:
    from sightline.operators.features import SESSION_FEATURES_SQL

    return SESSION_FEATURES_SQL


CHAT_ENGAGEMENT_SQL = f"""
WITH f AS ({_windows_sql()}), vc AS (
  SELECT session_id, viewer_id, count(*) AS n FROM player_beacons WHERE length(viewer_id) > 0 GROUP BY 1, 2
), viewer AS (
  SELECT session_id, arg_min(viewer_id, (-n, viewer_id)) AS viewer_id FROM vc GROUP BY 1
), msgs AS (
  SELECT channel_id, user_id, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start, count(*) AS m
  FROM chat_log WHERE event_type = 'message' GROUP BY 1, 2, 3
)
SELECT f.channel_id, f.session_id, f.window_start, v.viewer_id,
       CASE WHEN v.viewer_id IS NULL THEN 0 ELSE coalesce(m.m, 0) END AS messages,
       CASE WHEN v.viewer_id IS NULL THEN 0 ELSE coalesce(m.m, 0) END / f.n_events AS chat_engagement_ratio
FROM f LEFT JOIN viewer v USING (session_id)
LEFT JOIN msgs m ON m.channel_id = f.channel_id AND m.user_id = v.viewer_id AND m.window_start = f.window_start
"""

CORRELATE_STREAMS_SQL = f"""
WITH f AS ({_windows_sql()}), seg AS (
  SELECT channel_id, session_id, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start,
         count(*) AS segment_requests
  FROM (SELECT * FROM cdn_requests
        WHERE ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND length(session_id) > 0 AND length(channel_id) > 0
        QUALIFY row_number() OVER (PARTITION BY request_id, channel_id, session_id ORDER BY ts) = 1)
  WHERE path LIKE '%.ts' OR path LIKE '%.m4s' GROUP BY 1, 2, 3
), pe AS (
  SELECT session_id, channel_id, to_timestamp(floor(epoch_us(timestamp) / 300000000) * 300) AS window_start,
         count(*) AS player_events
  FROM player_beacons GROUP BY 1, 2, 3
), pairs AS (
  SELECT DISTINCT session_id, viewer_id AS user_id FROM player_beacons WHERE length(viewer_id) > 0
), cm AS (
  SELECT p.session_id, c.channel_id, to_timestamp(floor(epoch_us(c.ts) / 300000000) * 300) AS window_start,
         count(*) AS chat_messages
  FROM chat_log c JOIN pairs p USING (user_id) GROUP BY 1, 2, 3
), ch AS (
  SELECT session_id, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start, count(*) AS challenges
  FROM challenge_results GROUP BY 1, 2
)
SELECT f.channel_id, f.session_id, f.window_start, f.n_events AS requests,
       coalesce(seg.segment_requests, 0) AS segment_requests, coalesce(pe.player_events, 0) AS player_events,
       coalesce(cm.chat_messages, 0) AS chat_messages, coalesce(ch.challenges, 0) AS challenges,
       coalesce(seg.segment_requests, 0) > 0 AND coalesce(pe.player_events, 0) = 0 AS silent_player
FROM f
LEFT JOIN seg USING (channel_id, session_id, window_start)
LEFT JOIN pe USING (session_id, channel_id, window_start)
LEFT JOIN cm USING (session_id, channel_id, window_start)
LEFT JOIN ch USING (session_id, window_start)
"""

CHANNEL_FEATURES_SQL = """
WITH v AS (
  SELECT * FROM cdn_requests
  WHERE ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND length(session_id) > 0 AND length(channel_id) > 0
), ps AS (
  SELECT channel_id, session_id, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start,
         arg_min_null(country, (ts, request_id)) AS c, arg_min_null(asn, (ts, request_id)) AS a
  FROM v GROUP BY 1, 2, 3
), p AS (
  SELECT channel_id, session_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
         CASE WHEN length(c) > 0 THEN c ELSE '' END AS country, coalesce(a, 0) AS asn
  FROM ps
), geo AS (
  SELECT channel_id, window_start, sum(n) AS ccv_raw, log2(sum(n)) - sum(n * log2(n)) / sum(n) AS geo_entropy
  FROM (SELECT channel_id, window_start, country, count(*) AS n FROM p GROUP BY 1, 2, 3) GROUP BY 1, 2
), asn AS (
  SELECT channel_id, window_start, max(n) / sum(n) AS asn_concentration
  FROM (SELECT channel_id, window_start, asn, count(*) AS n FROM p GROUP BY 1, 2, 3) GROUP BY 1, 2
), latest AS (
  SELECT p.channel_id, p.session_id, p.window_start, arg_max(d.action, (d.ts, d.score)) AS action
  FROM p LEFT JOIN decision_log d
    ON d.channel_id = p.channel_id AND d.session_id = p.session_id AND d.ts <= p.window_end
  GROUP BY 1, 2, 3
), adj AS (
  SELECT channel_id, window_start, count(*) FILTER (WHERE coalesce(action, 'count') = 'count') AS ccv_adjusted
  FROM latest GROUP BY 1, 2
), chat AS (
  SELECT channel_id, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start,
         count(*) AS m, count(DISTINCT user_id) AS unique_chatters
  FROM chat_log WHERE event_type = 'message' GROUP BY 1, 2
)
SELECT g.channel_id, g.window_start, CAST(g.ccv_raw AS BIGINT) AS ccv_raw, a2.ccv_adjusted,
       coalesce(c.m, 0) / 5.0 AS chat_msg_rate, coalesce(c.unique_chatters, 0) AS unique_chatters,
       greatest(0.0, g.geo_entropy) AS geo_entropy, a.asn_concentration
FROM geo g JOIN asn a USING (channel_id, window_start) JOIN adj a2 USING (channel_id, window_start)
LEFT JOIN chat c USING (channel_id, window_start)
"""
