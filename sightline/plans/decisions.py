"""Batch detection: CDN log to stored decisions and adjusted viewer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import columns as C
from sightline.operators import features, reports, scoring
from sightline.session import staged
from sightline.sources.sinks import write_table


def batch_decisions(cdn: DataFrame) -> DataFrame:
    """One stream-rule decision per (channel, session, 5-minute window)."""
    return scoring.stream_rule_decisions(features.session_features(cdn))


def run_batch_decisions(cdn: DataFrame, path: str) -> None:
    """Store the decisions partitioned by day of ``ts``, sorted by channel, session and time."""
    write_table(batch_decisions(cdn), path, sort_by=("channel_id", "session_id", "ts"), day_from="ts")


def missing_decisions(cdn: DataFrame, stored: DataFrame) -> DataFrame:
    """Decisions of the session windows for which none is stored, such as after an outage.

    A window's decision is stored within the five minutes after its end.
    Requests of windows that have one are dropped before features are built.
    """
    end = F.window("ts", "5 minutes")
    judged = stored.select("channel_id", "session_id", end.start.alias("window_end")).distinct()
    open_requests = features.valid_requests(cdn).withColumn("window_end", end.end).join(
        judged, ["channel_id", "session_id", "window_end"], "left_anti"
    )
    return batch_decisions(open_requests.select(*cdn.columns))


def run_backfill(cdn: DataFrame, stored: DataFrame, decisions_path: str, audit_path: str) -> DataFrame:
    """Add the missing decisions to the table at ``decisions_path``, with their audit records, and return them.

    ``stored`` holds all decisions known so far.  Audit records come first: a run
    that is cut short and repeated writes some of them twice, but loses none.
    """
    added = staged(missing_decisions(cdn, stored), "missing-decisions")
    added.select(F.to_json(F.struct(*added.columns)).alias("value")).write.mode("append").text(audit_path)
    write_table(added, decisions_path, sort_by=("channel_id", "session_id", "ts"), day_from="ts", mode="append")
    return added


def adjusted_viewers(decisions: DataFrame, as_of=None, hours: float = 24) -> DataFrame:
    """Per channel: raw viewers, action rows and adjusted viewers over a lookback."""
    dec = reports.lookback(decisions, as_of, hours)
    agg = dec.groupBy("channel_id").agg(
        F.count_distinct("session_id").alias("raw_viewers"),
        *reports.action_counts(),
        F.avg("score").alias("_avg"),
    )
    return agg.select(
        "channel_id",
        "raw_viewers",
        "counted",
        "suppressed",
        "challenged",
        "blocked",
        C.trunc_adjusted(F.col("counted"), F.col("challenged")).alias("adjusted_viewers"),
        F.round("_avg", 3).alias("avg_score"),
    )


def adjusted_viewers_from_logs(cdn: DataFrame, as_of=None, hours: float = 24) -> DataFrame:
    """End to end: raw CDN log to per-channel real-viewer counts.

    Only windows that can fall inside the lookback are built: a decision's
    ``ts`` is its window end, so requests older than the lookback start minus
    one window are pruned at the scan.
    """
    end = C.ts_literal(as_of)
    start = C.seconds_before(end, hours * 3600 + 300)
    recent = cdn.where((F.col("ts") >= start) & (F.col("ts") < end))
    return adjusted_viewers(batch_decisions(recent), as_of, hours)


def _adjusted_viewers_sql() -> str:
    from sightline.operators.features import SESSION_FEATURES_SQL
    from sightline.operators.scoring import stream_decisions_sql

    return f"""
WITH d AS ({stream_decisions_sql(SESSION_FEATURES_SQL)})
SELECT channel_id, count(DISTINCT session_id) AS raw_viewers,
       count(*) FILTER (WHERE action = 'count') AS counted,
       count(*) FILTER (WHERE action = 'suppress') AS suppressed,
       count(*) FILTER (WHERE action = 'challenge') AS challenged,
       count(*) FILTER (WHERE action = 'block') AS blocked,
       CAST(count(*) FILTER (WHERE action = 'count')
            + floor(CAST(count(*) FILTER (WHERE action = 'challenge') AS DOUBLE) * 0.7) AS BIGINT) AS adjusted_viewers,
       round(avg(score), 3) AS avg_score
FROM d
WHERE ts >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 24 HOUR AND ts < TIMESTAMPTZ '2027-01-01 00:00:00+00'
GROUP BY channel_id
"""


# Reference SQL (DuckDB) for the end-to-end viewer counts, built on the
# window-function features query and the stream rules written in SQL.
ADJUSTED_VIEWERS_FROM_LOGS_SQL = _adjusted_viewers_sql()


def _missing_decisions_sql() -> str:
    from sightline.operators.features import SESSION_FEATURES_SQL
    from sightline.operators.scoring import stream_decisions_sql

    return f"""
SELECT * FROM ({stream_decisions_sql(SESSION_FEATURES_SQL)}) w WHERE NOT EXISTS (
  FROM decision_log d WHERE d.channel_id = w.channel_id AND d.session_id = w.session_id
   AND d.ts >= w.ts AND d.ts < w.ts + INTERVAL 5 MINUTE)
"""


# Reference SQL (DuckDB) for the missing decisions, without their feature map.
MISSING_DECISIONS_SQL = _missing_decisions_sql()
