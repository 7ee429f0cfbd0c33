"""Data quality, pipeline metrics and alert episodes.

Metrics are grouped aggregates per (source or topic, hour or minute); alert
episodes are gaps-and-islands over a per-rule series of minutes, whose length
is bounded by the covered time span, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import columns as C
from sightline.functions.quantiles import null_safe, percentiles
from sightline.session import staged
from sightline.sources import feed as feed_codec


def data_quality(feed: DataFrame, cdn: DataFrame, as_of=None) -> DataFrame:
    """Per source and hour: malformed, missing-field, duplicate and future rates, freshness."""
    end = C.ts_literal(as_of)
    decoded = feed_codec.decode_cdn(feed.where(F.col("topic") == "cdn-logs"), max_future_seconds=None)
    f = decoded.select(
        F.lit("feed").alias("source"),
        F.date_trunc("hour", "arrival_ts").alias("hour"),
        (F.col("is_object") & F.col("ts").isNotNull()).alias("parsed"),
        "request_id",
        "ts",
        "session_id",
        "channel_id",
    )
    c = cdn.select(
        F.lit("cdn").alias("source"),
        F.date_trunc("hour", "ts").alias("hour"),
        F.lit(True).alias("parsed"),
        "request_id",
        "ts",
        "session_id",
        "channel_id",
    )
    rows = f.unionByName(c)
    parsed = F.col("parsed")
    agg = rows.groupBy("source", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~parsed).alias("_malformed"),
        F.count_if(parsed & ~(C.present("session_id") & C.present("channel_id"))).alias("_missing"),
        F.count_if(parsed).alias("_parsed"),
        F.count_distinct(F.when(parsed, F.col("request_id"))).alias("_distinct"),
        F.count_if(parsed & (F.col("ts") > end)).alias("_future"),
        F.max(F.when(parsed, F.col("ts"))).alias("_newest"),
    )
    n = F.col("rows")
    return agg.select(
        "source",
        "hour",
        "rows",
        (F.col("_malformed") / n).alias("malformed_rate"),
        (F.col("_missing") / n).alias("missing_field_rate"),
        ((F.col("_parsed") - F.col("_distinct")) / n).alias("duplicate_rate"),
        (F.col("_future") / n).alias("future_rate"),
        ((F.unix_micros(end) - F.unix_micros("_newest")) / F.lit(1e6)).alias("freshness_s"),
    )


def feed_event_times(feed: DataFrame) -> DataFrame:
    """Each feed message with its parsed event time and session id (null when unparsable)."""
    value = F.col("value")
    raw_ts = F.when(F.col("topic") == "player-events", C.json_get(value, "timestamp")).otherwise(
        C.json_get(value, "ts")
    )
    ok = feed_codec.is_json_object(value)
    return feed.select(
        "feed_offset",
        "topic",
        "arrival_ts",
        F.when(ok, feed_codec.parse_event_time(raw_ts)).alias("event_ts"),
        F.when(ok, C.json_get(value, "session_id")).alias("session_id"),
    )


def processing_metrics(feed: DataFrame) -> DataFrame:
    """Per minute of arrival and topic: message rate, delay percentiles, active sessions."""
    ev = _delays(feed)
    per_minute = ["minute", "topic"]
    agg = ev.groupBy(*per_minute).agg(
        F.count(F.lit(1)).alias("messages"),
        F.size(F.collect_set(F.when(F.col("event_ts").isNotNull() & C.present("session_id"), F.col("session_id"))))
        .cast("long")
        .alias("active_sessions"),
    )
    return null_safe(agg, percentiles(ev, per_minute, ["delay"], (0.5, 0.95, 0.99)), per_minute).select(
        "minute",
        "topic",
        "messages",
        (F.col("messages") / F.lit(60.0)).alias("events_per_second"),
        F.col("delay_0").alias("delay_p50"),
        F.col("delay_1").alias("delay_p95"),
        F.col("delay_2").alias("delay_p99"),
        "active_sessions",
    )


def _delays(feed: DataFrame) -> DataFrame:
    """Each message's minute of arrival and seconds of delay, stored: both are read more than once."""
    delay = (F.unix_micros("arrival_ts") - F.unix_micros("event_ts")) / F.lit(1e6)
    times = feed_event_times(feed)
    return staged(times.select(F.date_trunc("minute", "arrival_ts").alias("minute"), "topic", "event_ts", "session_id", delay.alias("delay")), "delays")


# Alert rules: (name, metric column, threshold, minutes the condition must hold).
DEFAULT_ALERT_RULES = (
    ("high_ingest", "events_per_second", 15000.0, 1),
    ("latency_warning", "delay_p95", 10.0, 2),
    ("latency_critical", "delay_p95", 15.0, 2),
    ("high_error_rate", "error_rate", 0.1, 3),
)


def minute_series(feed: DataFrame, cdn: DataFrame) -> DataFrame:
    """Per minute: events per second and p95 delay of the feed, error rate of requests."""
    ev = _delays(feed)
    rate = ev.groupBy("minute").agg((F.count(F.lit(1)) / F.lit(60.0)).alias("events_per_second"))
    f = rate.join(percentiles(ev, ["minute"], ["delay"], (0.95,)), "minute", "left").withColumnRenamed("delay_0", "delay_p95")
    c = (
        cdn.where(F.col("ts").isNotNull())
        .groupBy(F.date_trunc("minute", "ts").alias("minute"))
        .agg((F.count_if(F.col("status").isNotNull() & (F.col("status") != 200)) / F.count(F.lit(1))).alias("error_rate"))
    )
    return f.join(c, "minute", "full_outer")


def evaluate_alerts(series: DataFrame, rules=DEFAULT_ALERT_RULES) -> DataFrame:
    """Episodes where a rule's condition held on consecutive minutes for its duration.

    A run is broken by a minute where the condition fails or that has no
    data.  Runs are numbered by ``minute_index - row_number`` (gaps and
    islands) within each rule.
    """
    rule_rows = series.sparkSession.createDataFrame(
        [(r, m, float(t), int(d)) for r, m, t, d in rules], "rule string, metric string, threshold double, duration int"
    )
    metrics = sorted({m for _, m, _, _ in rules})
    long = series.select(
        "minute",
        F.explode(F.map_from_arrays(F.array(*[F.lit(m) for m in metrics]), F.array(*[F.col(m) for m in metrics]))).alias(
            "metric", "value"
        ),
    )
    hits = long.join(F.broadcast(rule_rows), "metric").where(F.col("value") > F.col("threshold"))
    idx = (F.unix_micros("minute") / F.lit(60_000_000)).cast("long")
    w = Window.partitionBy("rule").orderBy("minute")
    islands = hits.withColumn("grp", idx - F.row_number().over(w))
    eps = islands.groupBy("rule", "grp", "duration").agg(
        F.min("minute").alias("episode_start"), F.max("minute").alias("episode_end"), F.count(F.lit(1)).alias("minutes")
    )
    return eps.where(F.col("minutes") >= F.col("duration")).select(
        "rule",
        "episode_start",
        "episode_end",
        (F.col("episode_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("duration") - 1)).alias("fired_at"),
        "minutes",
    )


# Reference SQL (DuckDB) for the feed and log quality reports.
_AS_OF = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"
_PARSE_TS = (
    "CASE WHEN regexp_full_match(trim({t}), '[+-]?[0-9]+(\\.[0-9]+)?') "
    "THEN to_timestamp(CAST(trim({t}) AS DOUBLE)) ELSE TRY_CAST(trim({t}) AS TIMESTAMPTZ) END"
)

DATA_QUALITY_SQL = f"""
WITH f AS (
  SELECT 'feed' AS source, date_trunc('hour', arrival_ts) AS hour, obj,
         {_PARSE_TS.format(t="j->>'ts'")} AS ts,
         j->>'request_id' AS request_id, j->>'session_id' AS session_id, j->>'channel_id' AS channel_id
  FROM (SELECT *, CASE WHEN obj THEN value END AS j FROM (
          SELECT *, coalesce(json_valid(value), false) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
                 AS obj
          FROM event_feed WHERE topic = 'cdn-logs'))
), rows AS (
  SELECT source, hour, obj AND ts IS NOT NULL AS parsed, request_id, ts, session_id, channel_id FROM f
  UNION ALL
  SELECT 'cdn', date_trunc('hour', ts), true, request_id, ts, session_id, channel_id FROM cdn_requests
)
SELECT source, hour, count(*) AS rows,
  count(*) FILTER (WHERE NOT parsed) / count(*) AS malformed_rate,
  count(*) FILTER (WHERE parsed AND NOT (coalesce(length(session_id), 0) > 0 AND coalesce(length(channel_id), 0) > 0))
    / count(*) AS missing_field_rate,
  (count(*) FILTER (WHERE parsed) - count(DISTINCT CASE WHEN parsed THEN request_id END)) / count(*) AS duplicate_rate,
  count(*) FILTER (WHERE parsed AND ts > {_AS_OF}) / count(*) AS future_rate,
  (epoch_us({_AS_OF}) - epoch_us(max(CASE WHEN parsed THEN ts END))) / 1e6 AS freshness_s
FROM rows GROUP BY source, hour
"""

PROCESSING_METRICS_SQL = f"""
WITH m AS (
  SELECT *, CASE WHEN obj THEN value END AS j FROM (
    SELECT *, coalesce(json_valid(value), false) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
           AS obj
    FROM event_feed)
), p AS (
  SELECT date_trunc('minute', arrival_ts) AS minute, topic,
    {_PARSE_TS.format(t="CASE WHEN topic = 'player-events' THEN j->>'timestamp' ELSE j->>'ts' END")} AS event_ts,
    j->>'session_id' AS session_id, arrival_ts
  FROM m
)
SELECT minute, topic, count(*) AS messages, count(*) / 60.0 AS events_per_second,
  quantile_cont((epoch_us(arrival_ts) - epoch_us(event_ts)) / 1e6, 0.5) AS delay_p50,
  quantile_cont((epoch_us(arrival_ts) - epoch_us(event_ts)) / 1e6, 0.95) AS delay_p95,
  quantile_cont((epoch_us(arrival_ts) - epoch_us(event_ts)) / 1e6, 0.99) AS delay_p99,
  count(DISTINCT CASE WHEN event_ts IS NOT NULL AND length(session_id) > 0 THEN session_id END) AS active_sessions
FROM p GROUP BY minute, topic
"""

EVALUATE_ALERTS_SQL = f"""
WITH m AS (
  SELECT *, CASE WHEN obj THEN value END AS j FROM (
    SELECT *, coalesce(json_valid(value), false) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
           AS obj
    FROM event_feed)
), p AS (
  SELECT date_trunc('minute', arrival_ts) AS minute, arrival_ts,
    {_PARSE_TS.format(t="CASE WHEN topic = 'player-events' THEN j->>'timestamp' ELSE j->>'ts' END")} AS event_ts
  FROM m
), f AS (
  SELECT minute, count(*) / 60.0 AS events_per_second,
         quantile_cont((epoch_us(arrival_ts) - epoch_us(event_ts)) / 1e6, 0.95) AS delay_p95
  FROM p GROUP BY 1
), c AS (
  SELECT date_trunc('minute', ts) AS minute,
         count(*) FILTER (WHERE status IS NOT NULL AND status != 200) / count(*) AS error_rate
  FROM cdn_requests WHERE ts IS NOT NULL GROUP BY 1
), s AS (SELECT * FROM f FULL OUTER JOIN c USING (minute)),
rules(rule, metric, threshold, duration) AS (VALUES
  ('high_ingest', 'events_per_second', 15000.0, 1), ('latency_warning', 'delay_p95', 10.0, 2),
  ('latency_critical', 'delay_p95', 15.0, 2), ('high_error_rate', 'error_rate', 0.1, 3)),
hits AS (
  SELECT r.rule, r.duration, s.minute FROM s JOIN rules r ON
    (r.metric = 'events_per_second' AND s.events_per_second > r.threshold) OR
    (r.metric = 'delay_p95' AND s.delay_p95 > r.threshold) OR
    (r.metric = 'error_rate' AND s.error_rate > r.threshold)
), g AS (
  SELECT *, epoch(minute) / 60 - row_number() OVER (PARTITION BY rule ORDER BY minute) AS grp FROM hits
)
SELECT rule, min(minute) AS episode_start, max(minute) AS episode_end,
       min(minute) + to_minutes(any_value(duration) - 1) AS fired_at, count(*) AS minutes
FROM g GROUP BY rule, grp HAVING count(*) >= any_value(duration)
"""
