"""How sessions watch: playback patterns, and how many are present at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import columns as C
from sightline.operators.features import valid_requests

HOUR_US = 3_600_000_000


def hls_playback_patterns(cdn: DataFrame) -> DataFrame:
    """Per channel and session: repeated, skipped and backward segments, rendition switches, playlist polling.

    Repeated deliveries of a request count once.  Requests are ordered within
    one hour of a session at a time; each hour hands its last segment to the
    next, so a session that floods the log spreads over many tasks.
    """
    who = ["channel_id", "session_id"]
    copies = valid_requests(cdn).groupBy("request_id", *who).agg(F.min(F.struct("ts", "path")).alias("r"))
    digits = F.regexp_extract("path", r"([0-9]+)\.(ts|m4s)$", 1)
    plain = F.regexp_replace(digits, "^0+", "")
    number = F.when((digits != "") & (F.length(plain) <= 18), F.when(plain == "", F.lit(0)).otherwise(plain.try_cast("long")))
    segment = C.is_segment("path")
    requests = (
        copies.select("request_id", *who, "r.*")
        .withColumn("hour", F.date_trunc("hour", "ts"))
        .withColumn("number", F.when(segment, number))
        .withColumn("rendition", F.when(segment, F.expr("left(path, length(path) - length(substring_index(path, '/', -1)))")))
    )
    before = Window.partitionBy(*who, "hour").orderBy("ts", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    order = F.struct("ts", "request_id")

    def end(pick, column: str):
        return pick(F.when(F.col(column).isNotNull(), F.struct(order.alias("at"), F.col(column).alias("is"))))["is"]

    hours = (
        requests.withColumn("number_before", F.last("number", True).over(before))
        .withColumn("rendition_before", F.last("rendition", True).over(before))
        .groupBy(*who, "hour")
        .agg(
            F.count_if(F.col("path").endswith(".m3u8")).alias("playlists"),
            F.count("rendition").alias("segments"),
            F.count("number").alias("numbered"),
            F.count_if(F.col("number") < F.col("number_before")).alias("backward"),
            F.count_if(F.col("rendition") != F.col("rendition_before")).alias("switches"),
            end(F.min, "number").alias("first_number"), end(F.max, "number").alias("last_number"),
            end(F.min, "rendition").alias("first_rendition"), end(F.max, "rendition").alias("last_rendition"),
        )
    )
    earlier = Window.partitionBy(*who).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        hours.withColumn("back", F.col("first_number") < F.last("last_number", True).over(earlier))
        .withColumn("switch", F.col("first_rendition") != F.last("last_rendition", True).over(earlier))
        .groupBy(*who)
        .agg(
            F.sum("playlists").alias("playlist_requests"),
            F.sum("segments").alias("segment_requests"),
            F.sum("numbered").alias("numbered"),
            (F.sum("backward") + F.count_if("back")).alias("backward_steps"),
            (F.sum("switches") + F.count_if("switch")).alias("rendition_switches"),
        )
    )
    numbers = (
        requests.where("number is not null").select(*who, "number").distinct().groupBy(*who)
        .agg(F.count(F.lit(1)).alias("distinct"), (F.max("number") - F.min("number") + 1).alias("range"))
    )
    distinct, span = F.coalesce("distinct", F.lit(0)), F.coalesce("range", F.lit(0))
    return totals.join(numbers, who, "left").select(
        *who,
        "playlist_requests",
        "segment_requests",
        distinct.alias("distinct_segments"),
        (F.col("numbered") - distinct).alias("repeated_segments"),
        (span - distinct).alias("skipped_segments"),
        "backward_steps",
        "rendition_switches",
        ((F.col("playlist_requests") > 0) & (F.col("segment_requests") == 0)).alias("playlist_only"),
    )


def fake_sessions(dec: DataFrame) -> DataFrame:
    """channel_id and session_id of sessions with a latest decision there other than 'count'."""
    latest = F.max(F.struct("ts", F.coalesce(F.col("action") != "count", F.lit(False)).alias("fake")))
    return dec.groupBy("channel_id", "session_id").agg(latest["fake"].alias("fake")).where("fake").select("channel_id", "session_id")


def peak_concurrent_viewers(cdn: DataFrame, dec: DataFrame, hold_seconds: int = 300) -> DataFrame:
    """Per channel and day: most viewers present at one moment and hours watched, raw and without fake sessions.

    A request keeps its session present for ``hold_seconds`` or until the
    session's next request.  Presence is cut at full hours, and each channel
    and hour is counted on its own.
    """
    start = F.unix_micros("ts")
    stop = start + hold_seconds * 1_000_000
    cut = (
        valid_requests(cdn).select("channel_id", "session_id", start.alias("start"), stop.alias("stop"))
        .withColumn("hour", F.explode(F.sequence(F.expr(f"start div {HOUR_US}"), F.expr(f"(stop - 1) div {HOUR_US}"))))
        .withColumn("start", F.greatest("start", F.col("hour") * HOUR_US))
        .withColumn("stop", F.least("stop", (F.col("hour") + 1) * HOUR_US))
    )
    following = Window.partitionBy("channel_id", "session_id", "hour").orderBy("start", "stop")
    present = (
        cut.withColumn("stop", F.least("stop", F.lead("start").over(following)))
        .join(fake_sessions(dec).withColumn("fake", F.lit(1)), ["channel_id", "session_id"], "left")
        .withColumn("genuine", 1 - F.coalesce("fake", F.lit(0)))
    )
    steps = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("step")))
    so_far = Window.partitionBy("channel_id", "hour").orderBy("at")
    day = F.to_date(F.timestamp_micros(F.col("hour") * HOUR_US)).alias("day")
    hours = (
        present.select("channel_id", "hour", "genuine", F.inline(steps))
        .groupBy("channel_id", "hour", "at")
        # Times of arrival count negative and times of leaving positive, which leaves the time present.
        .agg(F.sum("step").alias("change"), F.sum(F.col("step") * F.col("genuine")).alias("real_change"))
        .select(
            "channel_id", "hour", "at",
            F.sum("change").over(so_far).alias("viewers"), F.sum("real_change").over(so_far).alias("real_viewers"),
            (-F.col("change") * (F.col("at") - F.col("hour") * HOUR_US)).alias("watched"),
            (-F.col("real_change") * (F.col("at") - F.col("hour") * HOUR_US)).alias("real_watched"),
        )
    )
    return hours.groupBy("channel_id", day).agg(
        F.max("viewers").alias("peak_raw"),
        F.timestamp_micros(-F.max(F.struct("viewers", (-F.col("at")).alias("before")))["before"]).alias("peak_at"),
        (F.sum("watched") / float(HOUR_US)).alias("viewer_hours"),
        F.max("real_viewers").alias("peak_adjusted"),
        (F.sum("real_watched") / float(HOUR_US)).alias("adjusted_viewer_hours"),
    )


# Reference SQL (DuckDB): plain windows over whole sessions.
HLS_PLAYBACK_PATTERNS_SQL = r"""
WITH r AS (
  SELECT *, coalesce(path LIKE '%.ts' OR path LIKE '%.m4s', false) AS seg, regexp_extract(path, '([0-9]+)\.(ts|m4s)$', 1) AS digits
  FROM cdn_requests WHERE ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND length(session_id) > 0 AND length(channel_id) > 0
  QUALIFY row_number() OVER (PARTITION BY request_id, channel_id, session_id ORDER BY ts) = 1
), n AS (
  SELECT *, CASE WHEN seg AND digits != '' AND length(ltrim(digits, '0')) <= 18 THEN CAST(digits AS HUGEINT) END AS number,
    regexp_replace(path, '[^/]*$', '') AS rendition FROM r
), back AS (
  SELECT channel_id, session_id, count(*) FILTER (WHERE number < prev) AS b FROM (
    SELECT *, lag(number) OVER (PARTITION BY channel_id, session_id ORDER BY ts, request_id) AS prev FROM n WHERE number IS NOT NULL) GROUP BY 1, 2
), sw AS (
  SELECT channel_id, session_id, count(*) FILTER (WHERE rendition != prev) AS s FROM (
    SELECT *, lag(rendition) OVER (PARTITION BY channel_id, session_id ORDER BY ts, request_id) AS prev FROM n WHERE seg) GROUP BY 1, 2
)
SELECT channel_id, session_id, count(*) FILTER (WHERE path LIKE '%.m3u8') AS playlist_requests, count(*) FILTER (WHERE seg) AS segment_requests,
  count(DISTINCT number) AS distinct_segments, count(number) - count(DISTINCT number) AS repeated_segments,
  CAST(coalesce(max(number) - min(number) + 1 - count(DISTINCT number), 0) AS BIGINT) AS skipped_segments,
  coalesce(any_value(b), 0) AS backward_steps, coalesce(any_value(s), 0) AS rendition_switches,
  count(*) FILTER (WHERE path LIKE '%.m3u8') > 0 AND count(*) FILTER (WHERE seg) = 0 AS playlist_only
FROM n LEFT JOIN back USING (channel_id, session_id) LEFT JOIN sw USING (channel_id, session_id) GROUP BY 1, 2
"""

# Here every request time and midnight looks back 300 seconds.
PEAK_CONCURRENT_VIEWERS_SQL = """
WITH r AS (
  SELECT DISTINCT channel_id, session_id, ts FROM cdn_requests
  WHERE ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND length(session_id) > 0 AND length(channel_id) > 0
), fake AS (
  SELECT DISTINCT channel_id, session_id FROM (
    SELECT *, rank() OVER (PARTITION BY channel_id, session_id ORDER BY ts DESC NULLS LAST) AS nth FROM decision_log) WHERE nth = 1 AND action != 'count'
), p AS (
  SELECT r.*, fake.session_id IS NULL AS genuine,
    least(ts + INTERVAL 300 SECOND, coalesce(lead(ts) OVER (PARTITION BY r.channel_id, r.session_id ORDER BY ts), ts + INTERVAL 300 SECOND)) AS stop
  FROM r LEFT JOIN fake ON fake.channel_id = r.channel_id AND fake.session_id = r.session_id
), moments AS (
  SELECT channel_id, ts AS moment FROM r UNION SELECT channel_id, date_trunc('day', ts + INTERVAL 300 SECOND) FROM r
), n AS (
  SELECT m.channel_id, moment, count(DISTINCT session_id) AS viewers, count(DISTINCT session_id) FILTER (WHERE genuine) AS real_viewers
  FROM moments m JOIN p ON p.channel_id = m.channel_id AND p.ts <= moment AND moment < p.stop GROUP BY 1, 2
), halves AS (
  SELECT channel_id, genuine, ts AS a, least(stop, date_trunc('day', ts) + INTERVAL 1 DAY) AS b FROM p
  UNION ALL SELECT channel_id, genuine, date_trunc('day', stop), stop FROM p WHERE date_trunc('day', stop) > ts AND stop > date_trunc('day', stop)
), h AS (
  SELECT channel_id, CAST(a AS DATE) AS day, sum(epoch_us(b) - epoch_us(a)) / 3.6e9 AS hours,
    coalesce(sum(epoch_us(b) - epoch_us(a)) FILTER (WHERE genuine), 0) / 3.6e9 AS real_hours FROM halves GROUP BY 1, 2
), k AS (
  SELECT channel_id, CAST(moment AS DATE) AS day, max(viewers) AS peak_raw, arg_max(moment, (viewers, -epoch_us(moment))) AS peak_at, max(real_viewers) AS peak_adjusted
  FROM n GROUP BY 1, 2
)
SELECT channel_id, day, peak_raw, peak_at, hours AS viewer_hours, peak_adjusted, real_hours AS adjusted_viewer_hours FROM k JOIN h USING (channel_id, day)
"""
