"""Requests, player events and chat messages of the feed, joined per session window while they stream in.

All three topics are decoded in one pass and counted in one aggregation with a
narrow key, so a window's parts may arrive in any order.  Each micro-batch then
joins the counts of the windows it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions import columns as C
from sightline.sources import feed as feed_codec
from sightline.streaming import jobs

WINDOW = "5 minutes"
MESSAGE_COLUMNS = ("topic", "message_key", "ts", "channel_id", "session_id", "user_id", "segment")
COUNTS_KEY = ["channel_id", "window_start", "topic", "session_id", "user_id"]
COUNTS_SCHEMA = (
    "channel_id string, window_start timestamp, topic string, session_id string, user_id string, "
    "messages bigint, segments bigint, batch_id int"
)
_TEXT_FIELDS = ("request_id", "ts", "timestamp", "channel_id", "session_id", "path", "viewer_id", "user_id", "event_type")


def decode_topics(feed: DataFrame, max_future_seconds: int = 3600) -> DataFrame:
    """Messages of all topics in one shape, with ``reject_reason`` (null when good).

    ``message_key`` tells redeliveries: the request id, or a digest of the
    whole value.  ``counts`` is false for chat events that are not messages.
    """
    parsed = F.from_json("value", ", ".join(f"`{name}` string" for name in _TEXT_FIELDS))
    df = feed.where(F.col("topic").isin("cdn-logs", "player-events", "chat-events")).withColumn("m", parsed)
    request, player = F.col("topic") == "cdn-logs", F.col("topic") == "player-events"
    time_text = F.when(player, F.col("m.timestamp")).otherwise(F.col("m.ts"))
    ts = feed_codec.parse_event_time(time_text)
    reason = (
        F.when(~feed_codec.is_json_object(F.col("value")), F.lit("not_json_object"))
        .when(time_text.isNull(), F.lit("missing_ts"))
        .when(ts.isNull(), F.lit("unparsable_ts"))
        .when(ts > C.add_seconds(F.col("arrival_ts"), F.lit(max_future_seconds)), F.lit("ts_after_arrival"))
    )
    return df.select(
        "feed_offset",
        "topic",
        "arrival_ts",
        "value",
        reason.alias("reject_reason"),
        F.when(request, F.col("m.request_id")).otherwise(F.sha2("value", 256)).alias("message_key"),
        ts.alias("ts"),
        F.col("m.channel_id").alias("channel_id"),
        F.when(request | player, F.col("m.session_id")).alias("session_id"),
        F.when(player, F.col("m.viewer_id")).when(~request, F.col("m.user_id")).alias("user_id"),
        (request & C.is_segment("m.path")).alias("segment"),
        (request | player | (F.col("m.event_type") == "message")).alias("counts"),
    )


def correlate(counts: DataFrame) -> DataFrame:
    """One row per session window with requests, from the counts of all topics."""
    window, session = ["channel_id", "window_start"], ["channel_id", "session_id", "window_start"]
    of = {topic: counts.where(F.col("topic") == topic) for topic in ("cdn-logs", "player-events", "chat-events")}
    requests = of["cdn-logs"].select(*session, F.col("messages").alias("requests"), F.col("segments").alias("segment_requests"))
    players = of["player-events"].groupBy(*session).agg(F.sum("messages").alias("player_events"))
    chat = of["chat-events"].select(*window, "user_id", F.col("messages").alias("said"))
    viewers = of["player-events"].where(C.present("user_id")).select(*session, "user_id")
    by_viewer = viewers.join(chat, [*window, "user_id"]).groupBy(*session).agg(F.sum("said").alias("viewer_messages"))
    by_channel = chat.groupBy(*window).agg(F.sum("said").alias("channel_messages"))
    joined = requests.join(players, session, "left").join(by_viewer, session, "left").join(by_channel, window, "left")
    joined = joined.fillna(0, ["player_events", "viewer_messages", "channel_messages"])
    return joined.select(
        *session,
        "requests",
        "segment_requests",
        "player_events",
        "viewer_messages",
        "channel_messages",
        ((F.col("segment_requests") > 0) & (F.col("player_events") == 0)).alias("silent_player"),
    )


def _windows_log(out_dir: str) -> jobs.UpsertLog:
    return jobs.UpsertLog(f"{out_dir.rstrip('/')}/windows", ["channel_id", "session_id", "window_start"])


def start_correlation_stream(feed_stream: DataFrame, out_dir: str, trigger: dict | None = None):
    """Start the job; returns its running queries (correlation and intake).

    Correlated windows go to ``out_dir/windows``, bad messages to
    ``out_dir/quarantine``.
    """
    trigger = trigger or {"availableNow": True}
    base = out_dir.rstrip("/")
    messages = decode_topics(feed_stream)
    good = F.col("counts") & ((F.col("topic") != "cdn-logs") | C.valid_request())
    intake = jobs.start_intake(messages, good, base, trigger, MESSAGE_COLUMNS)
    first = jobs.first_in_stream(jobs.accepted_stream(messages, base, MESSAGE_COLUMNS), key=("topic", "message_key"))
    counts = (
        first.groupBy("channel_id", F.window("ts", WINDOW).alias("w"), "topic", "session_id", "user_id")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if("segment").alias("segments"))
        .select("channel_id", F.col("w.start").alias("window_start"), "topic", "session_id", "user_id", "messages", "segments")
    )
    log, windows = jobs.UpsertLog(f"{base}/counts", COUNTS_KEY, day_from="window_start"), _windows_log(base)

    def join_touched(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        log.write(batch, batch_id)
        current = log.current(batch.where("channel_id is not null").select("channel_id", "window_start").distinct(), COUNTS_SCHEMA)
        if current is not None:
            current = current.persist()
            windows.write(correlate(current), batch_id)
            current.unpersist()
        batch.unpersist()

    running = jobs.start_query(counts.writeStream.outputMode("update").foreachBatch(join_touched), trigger, f"{base}/_checkpoints/correlation")
    return [running, intake]


def read_correlated(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest state of every session window."""
    return _windows_log(out_dir).read(spark)


LIVE_STREAM_CORRELATION_SQL = f"""
WITH raw AS (
  SELECT topic, value, arrival_ts, v, CASE WHEN topic = 'player-events' THEN v->>'timestamp' ELSE v->>'ts' END AS raw_ts
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS v FROM event_feed WHERE topic != 'cdn-logs')
  WHERE json_type(v) = 'OBJECT'
), other AS (
  SELECT DISTINCT topic, value, v->>'channel_id' AS channel_id, v->>'session_id' AS session_id, v->>'viewer_id' AS viewer_id,
         v->>'user_id' AS user_id, v->>'event_type' AS event_type, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start
  FROM (SELECT *, {feed_codec._TS_SQL} AS ts FROM raw) WHERE ts <= arrival_ts + INTERVAL 1 HOUR
), r AS (
  SELECT channel_id, session_id, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start, count(*) AS requests,
         count(*) FILTER (WHERE path LIKE '%.ts' OR path LIKE '%.m4s') AS segment_requests
  FROM ({feed_codec.ACCEPTED_CDN_SQL}) GROUP BY 1, 2, 3
), p AS (SELECT * FROM other WHERE topic = 'player-events'),
c AS (SELECT * FROM other WHERE topic = 'chat-events' AND event_type = 'message')
SELECT *, segment_requests > 0 AND player_events = 0 AS silent_player FROM (SELECT r.*,
  (SELECT count(*) FROM p WHERE (p.channel_id, p.session_id, p.window_start) = (r.channel_id, r.session_id, r.window_start)) AS player_events,
  (SELECT count(*) FROM c WHERE (c.channel_id, c.window_start) = (r.channel_id, r.window_start) AND c.user_id IN (
     SELECT viewer_id FROM p WHERE (p.channel_id, p.session_id, p.window_start) = (r.channel_id, r.session_id, r.window_start)
       AND length(viewer_id) > 0)) AS viewer_messages,
  (SELECT count(*) FROM c WHERE (c.channel_id, c.window_start) = (r.channel_id, r.window_start)) AS channel_messages
FROM r)
"""
