"""Alerts on what did not happen: sources that sent nothing for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import columns as C

# Everything that is expected to send something every minute: the feed's topics and the scoring API.
SOURCES = ("cdn-logs", "player-events", "chat-events", "scoring-api")
DEFAULT_START = "2026-12-30 00:00:00"


def signs_of_life(feed: DataFrame, score_requests: DataFrame) -> DataFrame:
    """source and time of every message and scoring call; malformed and repeated ones show life too."""
    calls = score_requests.select(F.lit("scoring-api").alias("source"), F.col("received_at").alias("at"))
    return feed.select(F.col("topic").alias("source"), F.col("arrival_ts").alias("at")).unionByName(calls)


def source_outages(signs: DataFrame, start=DEFAULT_START, end=None, for_minutes: int = 1, sources: tuple[str, ...] = SOURCES) -> DataFrame:
    """Runs of at least ``for_minutes`` adjacent minutes without any sign of a source.

    ``signs`` has source and at.  Every source is expected in each minute from
    ``start`` to ``end``, which is excluded; both are whole minutes.  A source
    without any row is silent throughout.  Returns source, silent_from,
    silent_until (the minute after the last silent one), minutes, fired_at (the
    minute that completes ``for_minutes``) and ongoing (silent up to the end).
    """
    first, last = C.ts_literal(start), C.ts_literal(end)
    minute = F.date_trunc("minute", "at")
    # One row per source and minute, however busy the source is.
    heard = signs.where(F.col("source").isin(*sources) & (F.col("at") >= first) & (F.col("at") < last)).select("source", minute.alias("minute")).distinct()
    expected = signs.sparkSession.createDataFrame([(source,) for source in sources], "source string")
    before = expected.select("source", C.add_seconds(first, F.lit(-60)).alias("minute"))
    in_order = Window.partitionBy("source").orderBy("minute")
    gaps = heard.unionByName(before).select(
        "source",
        C.add_seconds(F.col("minute"), F.lit(60)).alias("silent_from"),
        F.coalesce(F.lead("minute").over(in_order), last).alias("silent_until"),
    )
    minutes = F.floor((F.unix_micros("silent_until") - F.unix_micros("silent_from")) / 60_000_000).cast("long")
    return gaps.withColumn("minutes", minutes).where(F.col("minutes") >= max(for_minutes, 1)).select(
        "source",
        "silent_from",
        "silent_until",
        "minutes",
        C.add_seconds(F.col("silent_from"), F.lit(60 * (max(for_minutes, 1) - 1))).alias("fired_at"),
        (F.col("silent_until") == last).alias("ongoing"),
    )


# Reference SQL (DuckDB) over the default two days: every expected minute is listed.
SOURCE_OUTAGE_ALERTS_SQL = """
WITH signs AS (
  SELECT topic AS source, CAST(arrival_ts AS TIMESTAMP) AS at FROM event_feed
  UNION ALL SELECT 'scoring-api', CAST(received_at AS TIMESTAMP) FROM score_requests
), expected AS (
  SELECT source, i, TIMESTAMP '2026-12-30 00:00:00' + to_minutes(CAST(i AS INTEGER)) AS minute
  FROM (VALUES ('cdn-logs'), ('player-events'), ('chat-events'), ('scoring-api')) s(source), range(0, 2880) r(i)
), silent AS (
  SELECT source, i, minute, i - row_number() OVER (PARTITION BY source ORDER BY i) AS island FROM expected e
  WHERE NOT EXISTS (SELECT 1 FROM signs WHERE signs.source = e.source AND date_trunc('minute', signs.at) = e.minute)
)
SELECT source, min(minute) AS silent_from, max(minute) + INTERVAL 1 MINUTE AS silent_until, count(*) AS minutes,
       min(minute) AS fired_at, max(i) = 2879 AS ongoing
FROM silent GROUP BY source, island
"""
