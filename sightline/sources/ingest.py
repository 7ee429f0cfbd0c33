"""Ingestion jobs: raw CDN lines, broker messages and player beacons to typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline import config
from sightline.functions import columns as C
from sightline.sources import feed as feed_codec
from sightline.sources.sinks import write_table

CDN_INGEST_COLUMNS = (
    "request_id",
    "ts",
    "day",
    "channel_id",
    "session_id",
    "client_ip",
    "ip_num",
    "user_agent",
    "referrer",
    "host",
    "path",
    "query",
    "status",
    "ttfb_ms",
    "resp_bytes",
    "country",
    "asn",
    "ja3",
    "ja4",
    "cmcd",
    "valid",
)


def _good_ts() -> "F.Column":
    return F.col("ts").isNotNull() & (F.col("ts") >= C.ts_literal(config.MIN_VALID_TS))


def cdn_log_ingest(cdn: DataFrame) -> DataFrame:
    """Clean typed request table: one row per request id, with day, ip_num and valid flag.

    Copies of a request are identical rows, so one is kept per ``request_id``
    (a single shuffle on the id, with map-side pre-deduplication).
    """
    rows = cdn.where(_good_ts()).dropDuplicates(["request_id"])
    return rows.select(
        "request_id",
        "ts",
        F.to_date("ts").alias("day"),
        "channel_id",
        "session_id",
        "client_ip",
        C.ipv4_to_long("client_ip").alias("ip_num"),
        "user_agent",
        "referrer",
        "host",
        "path",
        "query",
        "status",
        "ttfb_ms",
        "resp_bytes",
        "country",
        "asn",
        "ja3",
        "ja4",
        "cmcd",
        (C.present("session_id") & C.present("channel_id")).alias("valid"),
    )


def cdn_log_quarantine(cdn: DataFrame) -> DataFrame:
    """Request rows with a null or pre-2000 timestamp."""
    return cdn.where(~F.coalesce(_good_ts(), F.lit(False)))


def run_cdn_log_ingest(cdn: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the clean table partitioned by day, sorted by channel, session and time."""
    write_table(cdn_log_ingest(cdn), table_path, sort_by=("channel_id", "session_id", "ts"), day_from="ts")
    cdn_log_quarantine(cdn).write.mode("errorifexists").parquet(quarantine_path)


def feed_ingest(feed: DataFrame) -> DataFrame:
    """Typed CDN rows of the feed's 'cdn-logs' messages (redeliveries kept)."""
    decoded = feed_codec.decode_cdn(feed.where(F.col("topic") == "cdn-logs"), max_future_seconds=None)
    return feed_codec.good_cdn(decoded).select("feed_offset", "arrival_ts", *feed_codec.CDN_COLUMNS)


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Messages of any topic that do not parse into their topic's schema."""
    cdn = feed_codec.decode_cdn(feed.where(F.col("topic") == "cdn-logs"), max_future_seconds=None)
    player = feed_codec.decode_player(feed.where(F.col("topic") == "player-events"))
    chat = feed_codec.decode_chat(feed.where(F.col("topic") == "chat-events"))
    known = feed.where(~F.col("topic").isin("cdn-logs", "player-events", "chat-events")).select(
        "feed_offset", "topic", "arrival_ts", "value", F.lit("unknown_topic").alias("reject_reason")
    )
    parts = [feed_codec.quarantine(d) for d in (cdn, player, chat)] + [known]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_player_rows(feed: DataFrame) -> DataFrame:
    d = feed_codec.decode_player(feed.where(F.col("topic") == "player-events"))
    return d.where(F.col("reject_reason").isNull()).select(*[n for n, _ in feed_codec.PLAYER_FIELDS])


def feed_chat_rows(feed: DataFrame) -> DataFrame:
    d = feed_codec.decode_chat(feed.where(F.col("topic") == "chat-events"))
    return d.where(F.col("reject_reason").isNull()).select(*[n for n, _ in feed_codec.CHAT_FIELDS])


def run_feed_ingest(feed: DataFrame, out_dir: str) -> None:
    """Write typed CDN, player and chat rows and the quarantine under ``out_dir``."""
    base = out_dir.rstrip("/")
    write_table(feed_ingest(feed), f"{base}/cdn_requests", day_from="ts")
    write_table(feed_player_rows(feed), f"{base}/player_beacons", sort_by=("session_id", "timestamp"), day_from="timestamp")
    write_table(feed_chat_rows(feed), f"{base}/chat_log", sort_by=("channel_id", "ts"), day_from="ts")
    feed_quarantine(feed).write.mode("errorifexists").parquet(f"{base}/quarantine")


def player_event_ingest(beacons: DataFrame) -> DataFrame:
    """Flatten player beacons: payload keys override the envelope, units kept."""
    data = F.col("data")

    def field(name: str):
        return F.when(F.map_contains_key(data, name), data[name]).otherwise(F.col(name))

    session = field("session_id")
    return beacons.select(
        F.concat(session, F.lit("_"), F.floor(F.unix_micros("timestamp") / F.lit(1_000_000)).cast("string")).alias(
            "event_id"
        ),
        F.col("timestamp").alias("ts"),
        session.alias("session_id"),
        field("viewer_id").alias("viewer_id"),
        field("channel_id").alias("channel_id"),
        field("event_type").alias("event_type"),
        C.whole_number(data["bitrate"]).alias("bitrate"),
        C.whole_number(data["stall_ms"]).alias("stall_ms"),
        F.coalesce(C.whole_number(data["buffer_length"]), C.finite_decimal(data["buffer_length"]).try_cast("long")).alias(
            "buffer_len_ms"
        ),
        data["error_code"].alias("error_code"),
    )


def run_player_event_ingest(beacons: DataFrame, table_path: str) -> None:
    write_table(player_event_ingest(beacons), table_path, sort_by=("channel_id", "session_id", "ts"), day_from="ts")


# Reference SQL (DuckDB) for the clean request table.
CDN_LOG_INGEST_SQL = r"""
SELECT request_id, ts, CAST(ts AS DATE) AS day, channel_id, session_id, client_ip,
  CASE WHEN regexp_full_match(client_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
        AND CAST(split_part(client_ip, '.', 1) AS INT) <= 255 AND CAST(split_part(client_ip, '.', 2) AS INT) <= 255
        AND CAST(split_part(client_ip, '.', 3) AS INT) <= 255 AND CAST(split_part(client_ip, '.', 4) AS INT) <= 255
    THEN CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536
       + CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(client_ip, '.', 4) AS BIGINT) END AS ip_num,
  user_agent, referrer, host, path, query, status, ttfb_ms, resp_bytes, country, asn, ja3, ja4, cmcd,
  coalesce(length(session_id) > 0 AND length(channel_id) > 0, false) AS valid
FROM cdn_requests WHERE ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts) = 1
"""


def _feed_ingest_sql() -> str:
    cols = ", ".join(feed_codec.CDN_COLUMNS)
    return f"""
SELECT feed_offset, arrival_ts, {cols} FROM ({feed_codec.FEED_CDN_SQL}) WHERE obj AND ts IS NOT NULL
"""


FEED_INGEST_SQL = _feed_ingest_sql()

PLAYER_EVENT_INGEST_SQL = r"""
WITH b AS (
  SELECT *,
    CASE WHEN map_contains(data, 'session_id') THEN data['session_id'] ELSE session_id END AS sid
  FROM player_beacons
)
SELECT sid || '_' || CAST(CAST(floor(epoch_us(timestamp) / 1000000) AS BIGINT) AS VARCHAR) AS event_id,
  timestamp AS ts, sid AS session_id,
  CASE WHEN map_contains(data, 'viewer_id') THEN data['viewer_id'] ELSE viewer_id END AS viewer_id,
  CASE WHEN map_contains(data, 'channel_id') THEN data['channel_id'] ELSE channel_id END AS channel_id,
  CASE WHEN map_contains(data, 'event_type') THEN data['event_type'] ELSE event_type END AS event_type,
  CASE WHEN regexp_matches(data['bitrate'], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(data['bitrate']) AS BIGINT) END
    AS bitrate,
  CASE WHEN regexp_matches(data['stall_ms'], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(data['stall_ms']) AS BIGINT) END
    AS stall_ms,
  CASE WHEN regexp_matches(data['buffer_length'], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
       THEN CAST(trunc(TRY_CAST(trim(data['buffer_length']) AS DOUBLE)) AS BIGINT) END AS buffer_len_ms,
  data['error_code'] AS error_code
FROM b
"""
