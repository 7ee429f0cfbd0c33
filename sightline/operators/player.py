"""Player telemetry: throughput smoothing, per-minute session analytics, stalls.

A session may be long, or a broken player may flood it, so no step passes over
a whole session: each works on bounded stretches and then carries a few values
from one stretch to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import columns as C
from sightline.functions import smoothing
from sightline.session import staged

BUCKET_US = 3600 * 1_000_000

STALL_OPENERS = ("stall_start", "buffer_empty")


def distinct_beacons(beacons: DataFrame) -> DataFrame:
    """Beacons with exact repeats removed (the payload map compared as JSON)."""
    keyed = beacons.withColumn("_data_json", F.to_json("data"))
    return keyed.dropDuplicates(["session_id", "viewer_id", "channel_id", "event_type", "timestamp", "_data_json"]).drop(
        "_data_json"
    )


def segment_loads(beacons: DataFrame) -> DataFrame:
    """Kept segment loads with ``kbps = round(bytes * 8 / load_time_ms)`` (JS rounding)."""
    seg = distinct_beacons(beacons.where(F.col("event_type") == "segment_loaded"))
    b = C.finite_decimal(F.col("data")["bytes"])
    lt = C.finite_decimal(F.col("data")["load_time_ms"])
    return seg.select(
        "session_id",
        "timestamp",
        C.finite_decimal(F.col("data")["segment_sn"]).alias("sn"),
        C.js_round(F.try_divide(b * F.lit(8.0), lt)).cast("long").alias("kbps"),
        lt.alias("lt"),
    ).where(F.col("kbps").isNotNull() & (F.col("lt") > 0))


def _load_slices(loads: DataFrame, slice_rows: int) -> DataFrame:
    """Segment loads in order, in arrays of at most ``slice_rows`` from one hour of one session."""
    hour = F.floor(F.unix_micros("timestamp") / F.lit(BUCKET_US))
    in_order = Window.partitionBy("session_id", "hour").orderBy("timestamp", F.asc_nulls_last("sn"), "kbps")
    numbered = loads.withColumn("hour", hour).withColumn("n", F.row_number().over(in_order))
    return (
        # The window's partitioning serves this grouping too.
        numbered.groupBy("session_id", "hour", F.floor((F.col("n") - 1) / F.lit(slice_rows)).alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("n", "timestamp", "sn", "kbps"))).alias("loads"))
        # A struct key also joins rows whose time or session is missing.
        .select(F.struct("session_id", "hour", "part").alias("slice"), "loads")
    )


def _slice_starts(slices: DataFrame) -> DataFrame:
    """The moving average with which each slice begins.

    Slices are summed up where they are; only the summaries of a session come
    together.  Slices too short for a summary keep their values, at most one an
    hour, and so do all slices of a session with impossible measurements.
    """
    values = F.transform("loads", lambda load: load["kbps"])
    session = F.struct("slice.session_id").alias("session")
    odd = slices.where(~smoothing.is_usual(values)).select(session).distinct().withColumn("odd", F.lit(True))
    known = slices.select("slice", session, values.alias("values"), smoothing.summary(values).alias("summary")).join(odd, "session", "left")
    kept = F.when(F.col("odd").isNotNull() | F.col("summary.steps").isNull(), F.col("values"))
    chained = known.groupBy("session").agg(
        F.sort_array(F.collect_list(F.struct("slice", kept.alias("values"), "summary"))).alias("slices")
    )
    starts = F.aggregate(
        "slices",
        F.array(F.lit(0).cast("long")),
        lambda found, one: F.array_append(found, smoothing.average_after_slice(F.element_at(found, -1), one)),
    )
    return chained.select(F.explode(F.arrays_zip(F.col("slices.slice").alias("slice"), F.slice(starts, 1, F.size("slices")).alias("start"))).alias("s")).select("s.*")


def throughput_ewma(beacons: DataFrame, slice_rows: int = 256) -> DataFrame:
    """Per player session, each segment's throughput and the rounded moving average after it.

    Loads are cut into slices of at most ``slice_rows``, which are stored.  The
    average at each slice's start comes from short summaries of the slices
    before it; then every slice is worked out by itself.
    """
    loads = segment_loads(beacons).select("session_id", "timestamp", "sn", "kbps")
    slices = staged(_load_slices(loads, slice_rows), "segment-loads")
    averages = smoothing.running_averages(F.transform("loads", lambda load: load["kbps"]), F.col("start"))
    return (
        slices.join(_slice_starts(slices), "slice")
        .select("slice.session_id", F.explode(F.arrays_zip("loads", averages.alias("average"))).alias("row"))
        .select(
            "session_id",
            "row.loads.timestamp",
            F.round("row.loads.sn").cast("long").alias("segment_sn"),
            "row.loads.kbps",
            F.col("row.average").alias("ewma_kbps"),
        )
    )


def player_session_analytics(beacons: DataFrame, ewma: DataFrame | None = None) -> DataFrame:
    """Per session and elapsed minute: duration, events so far, playhead, buffer, throughput, bitrate.

    Minute marks, events and smoothed-throughput rows are unioned and cut into
    hour buckets per session.  Inside a bucket one ordered pass gives running
    counts and last non-null values (a mark sorts before an event at the same
    instant, so only earlier events count); each bucket then adds the totals
    and last values of the session's earlier buckets, a small ordered pass over
    bucket summaries.  No ordered pass spans more than one session-hour.
    """
    rows = distinct_beacons(beacons)
    if ewma is None:
        ewma = throughput_ewma(beacons)
    bounds = rows.groupBy("session_id").agg(F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    n_min = F.floor((F.unix_micros("t1") - F.unix_micros("t0")) / F.lit(60_000_000)).cast("int")
    marks = bounds.where(n_min >= 1).select(
        "session_id", F.explode(F.sequence(F.lit(1), n_min)).alias("minute"), "t0"
    ).select(
        "session_id",
        "minute",
        F.timestamp_micros(F.unix_micros("t0") + F.col("minute").cast("long") * F.lit(60_000_000)).alias("t"),
        F.lit(0).alias("order"),
    )
    events = rows.select(
        "session_id",
        F.col("timestamp").alias("t"),
        F.lit(1).alias("order"),
        F.lit(1).alias("is_event"),
        C.finite_decimal(F.col("data")["current_time"]).alias("current_time"),
        C.finite_decimal(F.col("data")["buffer_length"]).alias("buffer_length"),
        F.when(F.col("event_type") == "level_switched", C.whole_number(F.col("data")["bitrate"])).alias("bitrate"),
    )
    smooth = ewma.select("session_id", F.col("timestamp").alias("t"), F.lit(2).alias("order"), F.col("ewma_kbps").alias("ewma"))
    values = ("current_time", "buffer_length", "ewma", "bitrate")
    both = (
        marks.unionByName(events, allowMissingColumns=True)
        .unionByName(smooth, allowMissingColumns=True)
        .withColumn("bucket", F.floor(F.unix_micros("t") / F.lit(BUCKET_US)))
        .withColumn("is_event", F.coalesce("is_event", F.lit(0)))
    )
    summary = both.groupBy("session_id", "bucket").agg(
        F.sum("is_event").alias("n"),
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.struct("t", "order"))).alias(f"b_{v}") for v in values],
    )
    bw = Window.partitionBy("session_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = summary.select(
        "session_id",
        "bucket",
        F.coalesce(F.sum("n").over(bw), F.lit(0)).alias("events_before"),
        *[F.last(f"b_{v}", ignorenulls=True).over(bw).alias(f"p_{v}") for v in values],
    )
    w = (
        Window.partitionBy("session_id", "bucket")
        .orderBy("t", "order")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tagged = both.select(
        "session_id",
        "bucket",
        "minute",
        "order",
        F.sum("is_event").over(w).alias("local_events"),
        *[F.last(v, ignorenulls=True).over(w).alias(f"l_{v}") for v in values],
    ).where(F.col("order") == 0)
    j = tagged.join(before, ["session_id", "bucket"])
    latest = {v: F.coalesce(F.col(f"l_{v}"), F.col(f"p_{v}")) for v in values}
    return j.select(
        "session_id",
        F.col("minute").cast("int").alias("minute"),
        (F.col("minute").cast("long") * F.lit(60_000)).alias("session_duration_ms"),
        (F.col("events_before") + F.col("local_events")).cast("long").alias("events_so_far"),
        latest["current_time"].alias("current_time"),
        latest["buffer_length"].alias("buffer_length"),
        F.coalesce(latest["ewma"], F.lit(0)).cast("long").alias("throughput_kbps"),
        F.coalesce(latest["bitrate"], F.lit(1500)).cast("long").alias("bitrate"),
    )


def stall_intervals(beacons: DataFrame) -> DataFrame:
    """Closed playback stalls: first opener after the previous stall end, to the next stall end.

    Rows are split into segments by the number of stall ends before them; a
    segment closed by a stall end and containing an opener is one stall.  Ends
    with no opener since the previous end, and a stall still open at the
    session's last row, give nothing.  The count of earlier ends is a two-level
    prefix sum (hour buckets, then rows inside a bucket), so no ordered pass
    spans more than one session-hour.
    """
    rows = distinct_beacons(beacons).select(
        "session_id",
        "timestamp",
        "event_type",
        C.finite_decimal(F.col("data")["current_time"]).alias("pos"),
        F.floor(F.unix_micros("timestamp") / F.lit(BUCKET_US)).alias("bucket"),
        (F.col("event_type") == "stall_end").cast("int").alias("is_end"),
    )
    per_bucket = rows.groupBy("session_id", "bucket").agg(F.sum("is_end").alias("ends"))
    bw = Window.partitionBy("session_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("session_id", "bucket", F.coalesce(F.sum("ends").over(bw), F.lit(0)).alias("offset"))
    # Within a timestamp, a stall end sorts after openers.
    w = Window.partitionBy("session_id", "bucket").orderBy("timestamp", "is_end").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = rows.withColumn("local", F.coalesce(F.sum("is_end").over(w), F.lit(0)))
    seg = local.join(offsets, ["session_id", "bucket"]).withColumn("seg", F.col("offset") + F.col("local"))
    opener = F.col("event_type").isin(*STALL_OPENERS)
    per = seg.groupBy("session_id", "seg").agg(
        F.min_by(F.struct("timestamp", "pos"), F.when(opener, F.col("timestamp"))).alias("o"),
        F.min(F.when(F.col("is_end") == 1, F.col("timestamp"))).alias("stall_end"),
    )
    closed = per.where(F.col("o").isNotNull() & F.col("stall_end").isNotNull())
    return closed.select(
        "session_id",
        F.col("o.timestamp").alias("stall_start"),
        "stall_end",
        F.floor((F.unix_micros("stall_end") - F.unix_micros("o.timestamp")) / F.lit(1000)).cast("long").alias("stall_ms"),
        F.col("o.pos").alias("start_position"),
    )


# Reference SQL (DuckDB).  Stalls: each stall end closes the first opener after
# the previous end; the moving average as a recursive query over segments.
_DISTINCT_BEACONS_SQL = """
SELECT DISTINCT session_id, viewer_id, channel_id, event_type, timestamp, CAST(data AS VARCHAR) AS d,
       data['current_time'] AS ct, data['segment_sn'] AS sn_t, data['bytes'] AS bytes_t,
       data['load_time_ms'] AS lt_t
FROM player_beacons
"""
_DEC = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"

STALL_INTERVALS_SQL = f"""
WITH b AS ({_DISTINCT_BEACONS_SQL}), e AS (
  SELECT session_id, timestamp AS end_ts, lag(timestamp) OVER (PARTITION BY session_id ORDER BY timestamp) AS prev_end
  FROM b WHERE event_type = 'stall_end'
), o AS (
  SELECT e.session_id, e.end_ts, arg_min_null(b.ct, b.timestamp) AS ct, min(b.timestamp) AS start_ts
  FROM e JOIN b ON b.session_id = e.session_id AND b.event_type IN ('stall_start', 'buffer_empty')
   AND b.timestamp <= e.end_ts AND (e.prev_end IS NULL OR b.timestamp > e.prev_end)
  GROUP BY e.session_id, e.end_ts
)
SELECT session_id, start_ts AS stall_start, end_ts AS stall_end,
       CAST(floor((epoch_us(end_ts) - epoch_us(start_ts)) / 1000) AS BIGINT) AS stall_ms,
       CASE WHEN regexp_matches(ct, {_DEC}) THEN CAST(trim(ct) AS DOUBLE) END AS start_position
FROM o
"""

THROUGHPUT_EWMA_SQL = f"""
WITH RECURSIVE s AS (
  SELECT session_id, timestamp, sn, kbps,
         row_number() OVER (PARTITION BY session_id ORDER BY timestamp, sn NULLS LAST) AS rn
  FROM (
    SELECT session_id, timestamp,
      CASE WHEN regexp_matches(sn_t, {_DEC}) THEN CAST(trim(sn_t) AS DOUBLE) END AS sn,
      CAST(floor(CAST(trim(bytes_t) AS DOUBLE) * 8 / CAST(trim(lt_t) AS DOUBLE) + 0.5) AS BIGINT) AS kbps
    FROM ({_DISTINCT_BEACONS_SQL})
    WHERE event_type = 'segment_loaded' AND regexp_matches(bytes_t, {_DEC}) AND regexp_matches(lt_t, {_DEC})
      AND CAST(trim(lt_t) AS DOUBLE) > 0)
), r AS (
  SELECT session_id, rn, timestamp, sn, kbps, kbps AS ewma FROM s WHERE rn = 1
  UNION ALL
  SELECT s.session_id, s.rn, s.timestamp, s.sn, s.kbps,
         CASE WHEN r.ewma = 0 THEN s.kbps
              ELSE CAST(floor(CAST(0.7 AS DOUBLE) * r.ewma + CAST(0.3 AS DOUBLE) * s.kbps + 0.5) AS BIGINT) END
  FROM r JOIN s ON s.session_id = r.session_id AND s.rn = r.rn + 1
)
SELECT session_id, timestamp, CAST(round(sn) AS BIGINT) AS segment_sn, kbps, ewma AS ewma_kbps FROM r
"""

PLAYER_SESSION_ANALYTICS_SQL = f"""
WITH b AS ({_DISTINCT_BEACONS_SQL}), ev AS (
  SELECT session_id, timestamp,
    CASE WHEN regexp_matches(ct, {_DEC}) THEN CAST(trim(ct) AS DOUBLE) END AS ct,
    CASE WHEN regexp_matches(CAST(d AS MAP(VARCHAR, VARCHAR))['buffer_length'], {_DEC})
         THEN CAST(trim(CAST(d AS MAP(VARCHAR, VARCHAR))['buffer_length']) AS DOUBLE) END AS bl,
    CASE WHEN event_type = 'level_switched'
          AND regexp_matches(CAST(d AS MAP(VARCHAR, VARCHAR))['bitrate'], '^\\s*[+-]?[0-9]+\\s*$')
         THEN CAST(trim(CAST(d AS MAP(VARCHAR, VARCHAR))['bitrate']) AS BIGINT) END AS br
  FROM b
), bounds AS (
  SELECT session_id, min(timestamp) AS t0, max(timestamp) AS t1 FROM ev GROUP BY 1
), marks AS (
  SELECT session_id, CAST(m AS INTEGER) AS minute, t0 + to_minutes(m) AS e
  FROM bounds, generate_series(1, CAST(floor((epoch_us(t1) - epoch_us(t0)) / 60000000) AS BIGINT)) g(m)
), w AS ({THROUGHPUT_EWMA_SQL})
SELECT k.session_id, k.minute, CAST(k.minute AS BIGINT) * 60000 AS session_duration_ms,
  (SELECT count(*) FROM ev WHERE ev.session_id = k.session_id AND ev.timestamp < k.e) AS events_so_far,
  (SELECT arg_max(ct, timestamp) FROM ev WHERE ev.session_id = k.session_id AND ev.timestamp < k.e
     AND ct IS NOT NULL) AS current_time,
  (SELECT arg_max(bl, timestamp) FROM ev WHERE ev.session_id = k.session_id AND ev.timestamp < k.e
     AND bl IS NOT NULL) AS buffer_length,
  coalesce((SELECT arg_max(ewma_kbps, timestamp) FROM w WHERE w.session_id = k.session_id AND w.timestamp < k.e), 0)
    AS throughput_kbps,
  coalesce((SELECT arg_max(br, timestamp) FROM ev WHERE ev.session_id = k.session_id AND ev.timestamp < k.e
     AND br IS NOT NULL), 1500) AS bitrate
FROM marks k
"""
