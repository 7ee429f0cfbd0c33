"""Decisions judged against what is normal for real players of the same country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline import config
from sightline.functions import columns as C
from sightline.functions.quantiles import lower_medians
from sightline.operators.features import valid_requests

# Carriers hand one address to many phones, so more is needed to act on them.
MOBILE_THRESHOLDS = (("block", 0.9), ("challenge", 0.7), ("suppress", 0.3))
MILDEST_FIRST = ("count", "suppress", "challenge", "block")


def mobile_carriers(ranges: DataFrame) -> DataFrame:
    """asn of every network whose name says that it is a mobile carrier."""
    return ranges.where(F.lower("as_org").contains("mobile")).select("asn").distinct()


def window_origins(cdn: DataFrame) -> DataFrame:
    """Country and network of each session window's first request; missing countries are 'unknown'."""
    first = F.min_by(F.struct("country", "asn"), F.struct("ts", "request_id"))
    country = F.upper(C.trimmed("first.country"))
    return (
        valid_requests(cdn)
        .groupBy("channel_id", "session_id", F.window("ts", "5 minutes").end.alias("ts"))
        .agg(first.alias("first"))
        .select("channel_id", "session_id", "ts", F.when(country.isin("", "ZZ") | country.isNull(), "unknown").otherwise(country).alias("country"), "first.asn")
    )


def _severity(action: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, MILDEST_FIRST)), action)


def adaptive_decisions(
    decisions: DataFrame,
    cdn: DataFrame,
    beacons: DataFrame,
    carriers: DataFrame,
    min_windows: int = 30,
    thresholds=config.DEFAULT_THRESHOLDS,
    mobile_thresholds=MOBILE_THRESHOLDS,
) -> DataFrame:
    """Each decision with its score lowered by how much its country's real players score above all others.

    Real players are sessions that sent player events on the channel.  A
    country's baseline is their median score, or that of all countries where
    it has fewer than ``min_windows`` such windows.  Networks in ``carriers``
    (asn) get the milder ``mobile_thresholds``.  The adapted action is never
    harsher than the original one.
    """
    keys = ["channel_id", "session_id"]
    allowed = carriers.select(F.col("asn").alias("carrier")).distinct()
    players = beacons.select(*keys).distinct().withColumn("real", F.lit(True))
    judged = (
        decisions.select("ts", *keys, "score", "action")
        .join(window_origins(cdn), [*keys, "ts"])
        .join(allowed, F.col("asn") == F.col("carrier"), "left")
        .join(players, keys, "left")
        .withColumn("mobile", F.col("carrier").isNotNull())
    )
    real = judged.where("real")
    by_country = lower_medians(real, ["country"], "score").where(F.col("n") >= min_windows).select("country", F.col("median").alias("own"))
    overall = lower_medians(real, [], "score").agg(F.coalesce(F.max("median"), F.lit(0.0)).alias("overall"))
    baseline = F.coalesce("own", "overall")
    adapted = F.round(F.greatest(F.col("score") - F.greatest(baseline - F.col("overall"), F.lit(0.0)), F.lit(0.0)), 3)
    # One row with the median of all countries.
    scored = judged.join(by_country, "country", "left").join(F.broadcast(overall)).withColumn("baseline", baseline).withColumn("adapted_score", adapted)
    milder = F.when(F.col("mobile"), C.action_from_score(F.col("adapted_score"), mobile_thresholds)).otherwise(
        C.action_from_score(F.col("adapted_score"), thresholds)
    )
    return scored.select(
        "ts", *keys, "country", "mobile", "score", "action", "baseline", "adapted_score",
        F.when(_severity(milder) < _severity(F.col("action")), milder).otherwise(F.col("action")).alias("adapted_action"),
    )


def _adaptive_decisions_sql() -> str:
    from sightline.operators.features import SESSION_FEATURES_SQL
    from sightline.operators.scoring import stream_decisions_sql

    rank = "CASE {} WHEN 'count' THEN 0 WHEN 'suppress' THEN 1 WHEN 'challenge' THEN 2 ELSE 3 END"
    return f"""
WITH d AS ({stream_decisions_sql(SESSION_FEATURES_SQL)}),
r AS (
  SELECT channel_id, session_id, country, asn,
         to_timestamp((floor(epoch_us(ts) / 300000000) + 1) * 300) AS window_end,
         row_number() OVER (PARTITION BY channel_id, session_id, floor(epoch_us(ts) / 300000000) ORDER BY ts, request_id) AS place
  FROM cdn_requests
), o AS (
  SELECT *, CASE WHEN coalesce(upper(trim(country)), '') IN ('', 'ZZ') THEN 'unknown' ELSE upper(trim(country)) END AS land FROM r WHERE place = 1
), j AS (
  SELECT d.ts, d.channel_id, d.session_id, o.land AS country, d.score, d.action,
         coalesce(o.asn IN (SELECT asn FROM ip_ranges WHERE lower(as_org) LIKE '%mobile%'), false) AS mobile,
         EXISTS (SELECT 1 FROM player_beacons b WHERE b.channel_id = d.channel_id AND b.session_id = d.session_id) AS real
  FROM d JOIN o ON o.channel_id = d.channel_id AND o.session_id = d.session_id AND o.window_end = d.ts
), a AS (SELECT coalesce(quantile_disc(score, 0.5), 0) AS overall FROM j WHERE real),
c AS (SELECT country, quantile_disc(score, 0.5) AS own FROM j WHERE real GROUP BY country HAVING count(*) >= 30),
s AS (
  SELECT j.*, coalesce(own, overall) AS baseline,
         round(greatest(score - greatest(coalesce(own, overall) - overall, 0), 0), 3) AS adapted_score
  FROM j CROSS JOIN a LEFT JOIN c USING (country)
), m AS (
  SELECT *, CASE WHEN adapted_score >= CASE WHEN mobile THEN 0.9 ELSE 0.8 END THEN 'block'
                 WHEN adapted_score >= CASE WHEN mobile THEN 0.7 ELSE 0.5 END THEN 'challenge'
                 WHEN adapted_score >= 0.3 THEN 'suppress' ELSE 'count' END AS other FROM s
)
SELECT ts, channel_id, session_id, country, mobile, score, action, baseline, adapted_score,
       CASE WHEN {rank.format('other')} < {rank.format('action')} THEN other ELSE action END AS adapted_action
FROM m
"""


ADAPTIVE_DECISIONS_SQL = _adaptive_decisions_sql()
