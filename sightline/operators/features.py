"""Per-session window features of the CDN request log.

One ``groupBy(channel_id, session_id, window(ts))`` collects a narrow struct
per request; that array, in time order ``(ts, request_id)``, is summed up with
built-in higher-order functions, and the features follow from the summary.
Summaries of adjacent time slices can be combined.  Batch jobs cut windows into
slices first, so a session that floods a channel spreads over many tasks and no
array holds its whole window.  Streams, which cannot group twice before a window
closes, take each window as one slice.

``collect_set`` removes repeated deliveries of the same request (copies are
identical rows) already in the map-side partial aggregate, before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import columns as C

FEATURE_COLUMNS = (
    "reqs_per_min",
    "unique_segments",
    "avg_ttfb_ms",
    "cadence_std_ms",
    "non200_rate",
    "cmcd_bl_avg",
    "cmcd_br_changes",
    "ja4_rarity_score",
    "asn_type",
    "referrer_entropy",
)

_SEG = "(endswith({p}, '.ts') OR endswith({p}, '.m4s'))"


def valid_requests(cdn: DataFrame) -> DataFrame:
    """Requests the window features use: sane ``ts`` and both ids present."""
    return cdn.where(C.valid_request())


# Fields each window record can carry; jobs collect only the ones they use, so
# the scan reads only those columns and the shuffled arrays stay narrow.
_FIELDS = {
    "ts_us": lambda: F.unix_micros("ts"),
    "request_id": lambda: F.col("request_id"),
    "path": lambda: F.col("path"),
    "ttfb_ms": lambda: F.col("ttfb_ms"),
    "status": lambda: F.col("status"),
    "bl": lambda: C.finite_decimal(F.col("cmcd")["bl"]),
    "br": lambda: C.whole_number(F.col("cmcd")["br"]),
    "mtp": lambda: C.finite_decimal(F.col("cmcd")["mtp"]),
    "ja4": lambda: F.col("ja4"),
    "asn": lambda: F.col("asn"),
    "referrer": lambda: F.col("referrer"),
    "country": lambda: F.col("country"),
}
FEATURE_FIELDS = ("ts_us", "request_id", "path", "ttfb_ms", "status", "bl", "br", "ja4", "asn", "referrer")


def request_struct(cdn: DataFrame, fields=FEATURE_FIELDS) -> DataFrame:
    """The narrow per-request record the window arrays are built from.

    ``ts_us`` and ``request_id`` always lead, so sorting the array orders it
    by time, then request id.
    """
    names = ["ts_us", "request_id"] + [f for f in fields if f not in ("ts_us", "request_id")]
    return cdn.select(
        "channel_id",
        "session_id",
        "ts",
        F.struct(*[_FIELDS[n]().alias(n) for n in names]).alias("e"),
    )


def window_events(cdn: DataFrame, window: str = "5 minutes", slide: str | None = None, fields=FEATURE_FIELDS) -> DataFrame:
    """One row per non-empty (channel, session, window) with its requests.

    ``ev`` holds the distinct requests sorted by ``(ts, request_id)``.  Input
    must already be restricted to valid requests.
    """
    win = F.window("ts", window, slide) if slide else F.window("ts", window)
    return (
        request_struct(cdn, fields)
        .groupBy("channel_id", "session_id", win.alias("w"))
        .agg(F.collect_set("e").alias("ev"))
        .select(
            "channel_id",
            "session_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.array_sort("ev").alias("ev"),
        )
    )


def with_run_lengths(df: DataFrame, arr: str, out: str) -> DataFrame:
    """Adds ``out``: lengths of the runs of equal values of the sorted array ``arr``.

    Run starts are materialised in their own column first so that the lengths
    are one linear pass (no per-element re-evaluation).
    """
    starts = f"{out}__starts"
    df = df.withColumn(
        starts, F.expr(f"filter(sequence(0, size({arr}) - 1), i -> i = 0 OR get({arr}, i) != get({arr}, i - 1))")
    )
    df = df.withColumn(
        out,
        F.expr(
            f"IF(size({arr}) = 0, array(), "
            f"transform({starts}, (s, j) -> coalesce(get({starts}, j + 1), size({arr})) - s))"
        ),
    )
    return df.drop(starts)


def _gap_deviation(times: str) -> str:
    """Sum of squared deviations of a sorted micros array's gaps (ms) from their mean."""
    gaps = f"transform(sequence(1, size({times}) - 1), i -> (get({times}, i) - get({times}, i - 1)) / 1000D)"
    mean = f"((element_at({times}, -1) - {times}[0]) / 1000D / (size({times}) - 1))"
    return f"IF(size({times}) < 2, 0D, aggregate({gaps}, 0D, (acc, g) -> acc + (g - {mean}) * (g - {mean})))"


def summarise_events(win: DataFrame, profile: str = "stream") -> DataFrame:
    """What the features need of each :func:`window_events` row, as one struct ``s``.

    ``profile`` is that of :func:`session_features`.
    """
    seg = _SEG.format(p="e.path")
    stream = profile == "stream"
    df = win.withColumns(
        {
            "refs": F.expr("array_sort(filter(transform(ev, e -> e.referrer), r -> length(r) > 0))"),
            "brs": F.expr("filter(transform(ev, e -> e.br), b -> b IS NOT NULL)"),
            "bls": F.expr("filter(transform(ev, e -> e.bl), b -> b IS NOT NULL)"),
            "times": F.expr("transform(ev, e -> e.ts_us)" if stream else f"transform(filter(ev, e -> {seg}), e -> e.ts_us)"),
            "ttfbs": F.expr(
                "filter(transform(ev, e -> e.ttfb_ms), x -> x != 0)" if stream else "transform(ev, e -> coalesce(e.ttfb_ms, 0L))"
            ),
        }
    )
    df = with_run_lengths(df, "refs", "ref_counts")
    paths = f"transform(filter(ev, e -> {seg}), e -> e.path)" if stream else "filter(transform(ev, e -> e.path), p -> p IS NOT NULL)"
    summary = {
        "start": "ev[0].ts_us",
        "first_ja4": "ev[0].ja4",
        "first_asn": "ev[0].asn",
        "n": "size(ev)",
        "errors": f"size(filter(ev, e -> coalesce(e.status, {200 if stream else 0}) != 200))",
        "paths": f"array_distinct({paths})",
        "ttfb_n": "size(ttfbs)",
        "ttfb_sum": "aggregate(ttfbs, 0L, (a, x) -> a + x)",
        "bl_n": "size(bls)",
        "bl_sum": "aggregate(bls, 0D, (a, x) -> a + x)",
        "times_n": "size(times)",
        "first_time": "get(times, 0)",
        "last_time": "get(times, size(times) - 1)",
        "gap_deviation": _gap_deviation("times"),
        "first_br": "get(brs, 0)",
        "last_br": "get(brs, size(brs) - 1)",
        "br_changes": "IF(size(brs) < 2, 0, size(filter(sequence(1, size(brs) - 1), i -> get(brs, i) != get(brs, i - 1))))",
        "refs": "zip_with(array_distinct(refs), ref_counts, (r, c) -> named_struct('ref', r, 'n', c))",
    }
    return df.select(
        "channel_id", "session_id", "window_start", "window_end", F.struct(*[F.expr(e).alias(n) for n, e in summary.items()]).alias("s")
    )


def features_from_summaries(
    parts: DataFrame, window_minutes: float, profile: str = "stream", mobile_asns=(), keep_first_ja4: bool = False
) -> DataFrame:
    """Feature columns from ``parts``: each window's summaries in time order, as an array.

    ``profile='stream'`` gives the definitions of the running detection job;
    ``profile='design'`` the designed variant (all paths count as segments,
    missing TTFB is 0, population deviation of segment gaps, missing status is
    an error, no buffer length gives null).
    """
    stream = profile == "stream"

    def total(field: str, zero: str = "0L") -> str:
        return f"aggregate(parts, {zero}, (a, p) -> a + p.{field})"

    df = parts.withColumns(
        {
            "n_events": F.expr(total("n")),
            "timed": F.expr("filter(parts, p -> p.times_n > 0)"),
            "rated": F.expr("filter(parts, p -> p.first_br IS NOT NULL)"),
            "refs": F.expr("array_sort(flatten(transform(parts, p -> p.refs)))"),
        }
    ).withColumns(
        {
            "times_n": F.expr(total("times_n")),
            "refs_n": F.expr("aggregate(refs, 0L, (a, r) -> a + r.n)"),
            "mean_gap": F.expr(
                f"try_divide((get(timed, size(timed) - 1).last_time - get(timed, 0).first_time) / 1000D, {total('times_n')} - 1)"
            ),
        }
    )
    # Squared deviations from the window's mean gap: within slices, of the slices' own means, and of the gaps between slices.
    own_mean = "((p.last_time - p.first_time) / 1000D / (p.times_n - 1))"
    within = (
        "aggregate(timed, 0D, (a, p) -> a + IF(p.times_n < 2, 0D, "
        f"p.gap_deviation + (p.times_n - 1) * ({own_mean} - mean_gap) * ({own_mean} - mean_gap)))"
    )
    gap = "((timed[i].first_time - timed[i - 1].last_time) / 1000D - mean_gap)"
    between = f"IF(size(timed) < 2, 0D, aggregate(sequence(1, size(timed) - 1), 0D, (a, i) -> a + {gap} * {gap}))"
    gaps = "(times_n - 2)" if stream else "(times_n - 1)"
    switched = "IF(size(rated) < 2, 0, size(filter(sequence(1, size(rated) - 1), i -> rated[i].first_br != rated[i - 1].last_br)))"
    # Equal referrers stand side by side: the entropy of their counts, in one pass.
    term = "IF(a.c = 0, 0D, a.c / refs_n * log2(a.c / refs_n))"
    entropy = (
        "aggregate(refs, named_struct('ref', '', 'c', 0L, 'h', 0D), (a, r) -> named_struct('ref', r.ref, "
        f"'c', IF(r.ref = a.ref, a.c, 0L) + r.n, 'h', a.h - IF(r.ref = a.ref, 0D, {term})), a -> a.h - {term})"
    )
    first = F.col("parts")[0]
    no_buffer = "0D" if stream else "CAST(NULL AS DOUBLE)"
    return df.select(
        "channel_id",
        "session_id",
        "window_start",
        "window_end",
        "n_events",
        (F.col("n_events") / F.lit(float(window_minutes))).alias("reqs_per_min"),
        F.expr("size(array_distinct(flatten(transform(parts, p -> p.paths))))").cast("long").alias("unique_segments"),
        F.expr(f"coalesce(try_divide({total('ttfb_sum')}, {total('ttfb_n')}), 0D)").cast("double").alias("avg_ttfb_ms"),
        F.expr(f"IF(times_n < 3, 0D, sqrt(({within} + {between}) / {gaps}))").alias("cadence_std_ms"),
        F.expr(f"{total('errors')} / n_events").cast("double").alias("non200_rate"),
        F.expr(f"coalesce(try_divide({total('bl_sum', '0D')}, {total('bl_n')}), {no_buffer})").alias("cmcd_bl_avg"),
        F.expr(f"{total('br_changes')} + {switched}").cast("long").alias("cmcd_br_changes"),
        C.ja4_rarity(first["first_ja4"]).alias("ja4_rarity_score"),
        C.asn_type(first["first_asn"], mobile_asns=mobile_asns).alias("asn_type"),
        F.expr(entropy).alias("referrer_entropy"),
        *([first["first_ja4"].alias("first_ja4")] if keep_first_ja4 else []),
    )


def features_from_events(win: DataFrame, window_minutes: float, profile: str = "stream", **options) -> DataFrame:
    """Feature columns of whole windows from :func:`window_events` rows, batch or stream."""
    parts = summarise_events(win, profile).withColumn("parts", F.array("s"))
    return features_from_summaries(parts, window_minutes, profile, **options)


#: Slices of a window: a session's requests of one slice are handled together.
SLICES = 5


def features_by_slices(cdn: DataFrame, window: str = "5 minutes", profile: str = "stream", **options) -> DataFrame:
    """The same from valid requests of a batch table, for tumbling windows, each cut into ``SLICES``."""
    minutes = window_minutes_of(window)
    slices = summarise_events(window_events(cdn, f"{round(minutes * 60_000 / SLICES)} milliseconds"), profile)
    parts = (
        slices.groupBy("channel_id", "session_id", F.window("window_start", window).alias("w"))
        .agg(F.array_sort(F.collect_list("s")).alias("parts"))
        .select("channel_id", "session_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "parts")
    )
    return features_from_summaries(parts, minutes, profile, **options)


def window_minutes_of(duration: str) -> float:
    """Length of a Spark interval string such as '5 minutes' in minutes."""
    amount, unit = duration.split()
    unit = unit.rstrip("s").lower()
    factor = {"second": 1 / 60, "minute": 1.0, "hour": 60.0, "day": 1440.0}[unit]
    return float(amount) * factor


def session_features(
    cdn: DataFrame, window: str = "5 minutes", slide: str | None = None, profile: str = "stream", mobile_asns=()
) -> DataFrame:
    """Transport features per (channel, session, window) of valid requests.

    ``reqs_per_min`` divides the request count by the full window length even
    for a partly covered window; cadence is the sample deviation of gaps (0
    below three requests); JA4 rarity and ASN type come from the first request
    (``mobile_asns`` optionally marks carrier networks as ``mobile``).
    """
    if profile not in ("stream", "design"):
        raise ValueError(f"unknown feature profile {profile!r}")
    valid = valid_requests(cdn)
    if slide is None:
        return features_by_slices(valid, window, profile, mobile_asns=mobile_asns)
    return features_from_events(window_events(valid, window, slide), window_minutes_of(window), profile, mobile_asns=mobile_asns)


def session_features_design(cdn: DataFrame, window: str = "5 minutes") -> DataFrame:
    """The designed variant of :func:`session_features` for side-by-side checks."""
    return session_features(cdn, window, profile="design")


def multi_horizon_features(cdn: DataFrame, horizons=(("30s", "30 seconds"), ("5m", "5 minutes"), ("1h", "1 hour"))) -> DataFrame:
    """Session features at several tumbling horizons, tagged by ``horizon``.

    The valid requests are read once; each horizon is its own aggregation
    (their keys differ, so one shuffle each), then the results are unioned.
    """
    valid = valid_requests(cdn)
    parts = []
    for tag, duration in horizons:
        feats = features_by_slices(valid, duration)
        parts.append(feats.select(F.lit(tag).alias("horizon"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def consistency_features(cdn: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Throughput steadiness and country concentration per session window.

    ``cmcd_mtp_consistency = max(0, 1 - stddev_pop / mean)`` of the finite
    CMCD ``mtp`` values (0 when none or mean 0); ``geo_consistency`` is the
    share of the window's requests from its most common country (1 if none).
    """
    key = ("channel_id", "session_id", "window_start")
    requests = valid_requests(cdn).select(
        "channel_id", "session_id", F.window("ts", window).start.alias("window_start"), "request_id",
        _FIELDS["country"]().alias("country"), _FIELDS["mtp"]().alias("mtp"),
    )
    # Repeated deliveries of a request are identical and become one row.
    per_country = requests.groupBy(*key, "request_id", "country", "mtp").agg(F.lit(1)).groupBy(*key, "country").agg(
        F.count(F.lit(1)).alias("n"), F.count("mtp").alias("measured"), F.avg("mtp").alias("mean"), F.var_pop("mtp").alias("variance")
    )
    # A window has as many parts as countries; spreads around their means add up to that around the common mean.
    part = F.when(F.col("measured") > 0, F.struct("measured", "mean", "variance"))
    windows = per_country.groupBy(*key).agg(
        F.sum("n").alias("n"),
        F.max(F.when(F.length("country") > 0, F.col("n"))).alias("top"),
        F.sum("measured").alias("measured"),
        F.try_divide(F.sum(F.col("measured") * F.col("mean")), F.sum("measured")).alias("mean"),
        F.collect_list(part).alias("parts"),
    )
    spread = F.aggregate(
        "parts", F.lit(0.0), lambda done, p: done + p["measured"] * (p["variance"] + F.pow(p["mean"] - F.col("mean"), F.lit(2.0)))
    )
    steadiness = F.lit(1.0) - F.sqrt(spread / F.col("measured")) / F.col("mean")
    return windows.select(
        *key,
        F.when((F.col("measured") == 0) | (F.col("mean") == 0), 0.0).otherwise(F.greatest(F.lit(0.0), steadiness)).alias("cmcd_mtp_consistency"),
        F.coalesce(F.col("top") / F.col("n"), F.lit(1.0)).alias("geo_consistency"),
    )


def ja4_frequency(cdn: DataFrame, as_of=None, hours: float = 24) -> DataFrame:
    """Per JA4 fingerprint over a lookback: requests, sessions, first/last seen, rarity.

    ``rarity = 1 - ln(1 + requests) / ln(1 + max requests)``.  The maximum is a
    one-row global aggregate joined back (broadcast of a single row).
    """
    end = C.ts_literal(as_of)
    start = C.seconds_before(end, hours * 3600)
    rows = valid_requests(cdn).where((F.col("ts") >= start) & (F.col("ts") < end) & C.present("ja4"))
    per = rows.groupBy("ja4").agg(
        # Repeated deliveries of one request count once.
        F.count_distinct("request_id").alias("requests"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    # The maximum is a one-row aggregate; it is joined back on a constant key
    # as a broadcast, so the per-fingerprint rows never move.
    top = per.agg(F.max("requests").alias("max_requests")).withColumn("_one", F.lit(1))
    return per.withColumn("_one", F.lit(1)).join(F.broadcast(top), "_one").select(
        "ja4",
        "requests",
        "sessions",
        "first_seen",
        "last_seen",
        (F.lit(1.0) - F.log(F.lit(1.0) + F.col("requests")) / F.log(F.lit(1.0) + F.col("max_requests"))).alias(
            "rarity"
        ),
    )


# Reference SQL (DuckDB) for session_features, written with window functions
# instead of arrays so that it checks the array code independently.
_FEATURES_SQL_TEMPLATE = r"""
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, channel_id, session_id ORDER BY ts) AS copy_no
    FROM cdn_requests
    WHERE ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND length(session_id) > 0 AND length(channel_id) > 0
  ) WHERE copy_no = 1
), w AS (
  SELECT *,
    to_timestamp(floor(epoch_us(ts) / {us}) * {sec}) AS window_start,
    CASE WHEN regexp_matches(cmcd['bl'], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
         THEN TRY_CAST(trim(cmcd['bl']) AS DOUBLE) END AS bl,
    CASE WHEN regexp_matches(cmcd['br'], '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(cmcd['br']) AS BIGINT) END AS br
  FROM v
), g AS (
  SELECT *, (epoch_us(ts) - lag(epoch_us(ts)) OVER k) / 1000.0 AS gap_ms,
         row_number() OVER k AS pos
  FROM w WINDOW k AS (PARTITION BY channel_id, session_id, window_start ORDER BY ts, request_id)
), brc AS (
  SELECT channel_id, session_id, window_start,
         count(*) FILTER (WHERE prev_br IS NOT NULL AND br != prev_br) AS changes
  FROM (SELECT *, lag(br) OVER (PARTITION BY channel_id, session_id, window_start ORDER BY ts, request_id) AS prev_br
        FROM w WHERE br IS NOT NULL) GROUP BY channel_id, session_id, window_start
), ent AS (
  SELECT channel_id, session_id, window_start, -sum(p * log2(p)) AS entropy FROM (
    SELECT channel_id, session_id, window_start, referrer,
           count(*) / sum(count(*)) OVER (PARTITION BY channel_id, session_id, window_start) AS p
    FROM w WHERE referrer IS NOT NULL AND length(referrer) > 0
    GROUP BY channel_id, session_id, window_start, referrer) GROUP BY channel_id, session_id, window_start
), base AS (
  SELECT channel_id, session_id, window_start,
    count(*) AS n_events,
    count(DISTINCT path) FILTER (WHERE path LIKE '%.ts' OR path LIKE '%.m4s') AS unique_segments,
    coalesce(avg(ttfb_ms) FILTER (WHERE ttfb_ms IS NOT NULL AND ttfb_ms != 0), 0) AS avg_ttfb_ms,
    CASE WHEN count(*) < 3 THEN 0 ELSE stddev_samp(gap_ms) END AS cadence_std_ms,
    count(*) FILTER (WHERE coalesce(status, 200) != 200) / count(*) AS non200_rate,
    coalesce(avg(bl), 0) AS cmcd_bl_avg,
    max(CASE WHEN pos = 1 THEN ja4 END) AS first_ja4,
    max(CASE WHEN pos = 1 THEN asn END) AS first_asn,
    bool_or(pos = 1 AND asn IS NULL) AS first_asn_null
  FROM g GROUP BY channel_id, session_id, window_start
)
SELECT b.channel_id, b.session_id, b.window_start, b.window_start + INTERVAL {sec} SECOND AS window_end,
  b.n_events, b.n_events / {minutes} AS reqs_per_min, b.unique_segments, b.avg_ttfb_ms, b.cadence_std_ms,
  b.non200_rate, b.cmcd_bl_avg, coalesce(c.changes, 0) AS cmcd_br_changes,
  CASE WHEN b.first_ja4 IS NULL OR length(b.first_ja4) = 0 THEN 0.0
       WHEN contains(lower(b.first_ja4), 'bot') OR length(b.first_ja4) < 20 THEN 0.9
       WHEN starts_with(b.first_ja4, 'ja4h_') THEN 0.3 ELSE 0.6 END AS ja4_rarity_score,
  CASE WHEN b.first_asn IN (16509, 13335, 15169, 8075, 14061) THEN 'hosting'
       WHEN b.first_asn_null OR b.first_asn = 0 THEN 'unknown' ELSE 'residential' END AS asn_type,
  coalesce(e.entropy, 0) AS referrer_entropy
FROM base b
LEFT JOIN brc c USING (channel_id, session_id, window_start)
LEFT JOIN ent e USING (channel_id, session_id, window_start)
"""


def session_features_sql(seconds: int = 300) -> str:
    """The reference features query for tumbling windows of ``seconds``."""
    return _FEATURES_SQL_TEMPLATE.format(us=seconds * 1_000_000, sec=seconds, minutes=repr(seconds / 60))


SESSION_FEATURES_SQL = session_features_sql(300)

# The designed variant: all paths, missing TTFB as 0, population deviation of
# gaps between segment requests, missing status as an error, no buffer = null.
SESSION_FEATURES_DESIGN_SQL = (
    session_features_sql(300)
    .replace(
        "  SELECT *, (epoch_us(ts) - lag(epoch_us(ts)) OVER k) / 1000.0 AS gap_ms,",
        "  SELECT *, CASE WHEN path LIKE '%.ts' OR path LIKE '%.m4s' THEN (epoch_us(ts) - lag(epoch_us(ts)) OVER "
        "(PARTITION BY channel_id, session_id, window_start, (path LIKE '%.ts' OR path LIKE '%.m4s') "
        "ORDER BY ts, request_id)) / 1000.0 END AS gap_ms,",
    )
    .replace(
        "    count(DISTINCT path) FILTER (WHERE path LIKE '%.ts' OR path LIKE '%.m4s') AS unique_segments,",
        "    count(DISTINCT path) AS unique_segments,",
    )
    .replace(
        "    coalesce(avg(ttfb_ms) FILTER (WHERE ttfb_ms IS NOT NULL AND ttfb_ms != 0), 0) AS avg_ttfb_ms,",
        "    avg(coalesce(ttfb_ms, 0)) AS avg_ttfb_ms,",
    )
    .replace(
        "    CASE WHEN count(*) < 3 THEN 0 ELSE stddev_samp(gap_ms) END AS cadence_std_ms,",
        "    CASE WHEN count(gap_ms) < 2 THEN 0 ELSE stddev_pop(gap_ms) END AS cadence_std_ms,",
    )
    .replace(
        "    count(*) FILTER (WHERE coalesce(status, 200) != 200) / count(*) AS non200_rate,",
        "    count(*) FILTER (WHERE status IS NULL OR status != 200) / count(*) AS non200_rate,",
    )
    .replace("    coalesce(avg(bl), 0) AS cmcd_bl_avg,", "    avg(bl) AS cmcd_bl_avg,")
)

MULTI_HORIZON_FEATURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{tag}' AS horizon, * FROM ({session_features_sql(sec)})" for tag, sec in (("30s", 30), ("5m", 300), ("1h", 3600))
)


JA4_FREQUENCY_SQL = """
WITH f AS (
  SELECT ja4, count(DISTINCT request_id) AS requests, count(DISTINCT session_id) AS sessions,
         min(ts) AS first_seen, max(ts) AS last_seen
  FROM cdn_requests
  WHERE ts >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 24 HOUR AND ts < TIMESTAMPTZ '2027-01-01 00:00:00+00'
    AND ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND length(session_id) > 0 AND length(channel_id) > 0
    AND length(ja4) > 0
  GROUP BY ja4
)
SELECT *, 1 - ln(1 + requests) / ln(1 + max(requests) OVER ()) AS rarity FROM f
"""

CONSISTENCY_FEATURES_SQL = r"""
WITH v AS (
  SELECT *, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS window_start,
    CASE WHEN regexp_matches(cmcd['mtp'], '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
         THEN TRY_CAST(trim(cmcd['mtp']) AS DOUBLE) END AS mtp
  FROM cdn_requests
  WHERE ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND length(session_id) > 0 AND length(channel_id) > 0
  QUALIFY row_number() OVER (PARTITION BY request_id, channel_id, session_id ORDER BY ts) = 1
), w AS (
  SELECT channel_id, session_id, window_start, count(*) AS n, avg(mtp) AS mean, stddev_pop(mtp) AS sd
  FROM v GROUP BY 1, 2, 3
), c AS (
  SELECT channel_id, session_id, window_start, max(k) AS top FROM (
    SELECT channel_id, session_id, window_start, country, count(*) AS k FROM v
    WHERE country IS NOT NULL AND length(country) > 0 GROUP BY 1, 2, 3, 4) GROUP BY 1, 2, 3
)
SELECT w.channel_id, w.session_id, w.window_start,
  CASE WHEN w.mean IS NULL OR w.mean = 0 THEN 0.0 ELSE greatest(0.0, 1 - w.sd / w.mean) END AS cmcd_mtp_consistency,
  CASE WHEN c.top IS NULL THEN 1.0 ELSE c.top / w.n END AS geo_consistency
FROM w LEFT JOIN c USING (channel_id, session_id, window_start)
"""


def frequency_rarity_features(cdn: DataFrame, as_of=None, hours: float = 24) -> DataFrame:
    """Session features whose JA4 rarity comes from fingerprint frequency, not the text heuristic.

    The first request's fingerprint takes ``1 - ln(1 + requests) / ln(1 + max)``
    over the lookback before ``as_of`` (:func:`ja4_frequency`); a fingerprint
    not seen in the lookback is rarest (1.0) and a missing one scores 0.0.
    Windows are those of the lookback.
    """
    end = C.ts_literal(as_of)
    start = C.seconds_before(end, hours * 3600)
    recent = cdn.where((F.col("ts") >= start) & (F.col("ts") < end))
    feats = features_by_slices(valid_requests(recent), keep_first_ja4=True)
    freq = ja4_frequency(cdn, as_of, hours).select(F.col("ja4").alias("first_ja4"), F.col("rarity").alias("_r"))
    joined = feats.join(freq, "first_ja4", "left")
    rarity = F.when(~C.present("first_ja4"), F.lit(0.0)).otherwise(F.coalesce(F.col("_r"), F.lit(1.0)))
    return joined.withColumn("ja4_rarity_score", rarity).select(
        "channel_id", "session_id", "window_start", "window_end", "n_events", *FEATURE_COLUMNS
    )
