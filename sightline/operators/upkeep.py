"""Upkeep of stored tables: rows past their lifetime, and rows of people who asked for deletion.

Removing rows rewrites only the files that hold some of them.  What is left of
those files goes to a new folder, beside a list of all the table's files that
says which ones it replaces; all others stay as they are.  Replaced files are
never deleted here: the list names them for whoever owns the storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions import columns as C
from sightline.session import staged

# Lifetimes by table: the time column, when rows become cold (if ever) and when they expire.
# Months and years are those of the calendar.
RETENTION = {
    "cdn_requests": ("ts", None, "90 days"),
    "viewer_5m": ("window_start", None, "2 years"),
    "decision_log": ("ts", "6 months", "7 years"),
}


def with_files(table: DataFrame) -> DataFrame:
    """A table read from files, with the name of the file that holds each row in ``stored_in``."""
    return table.withColumn("stored_in", F.col("_metadata.file_path"))


def rewrite_files(marked: DataFrame, folder: str) -> DataFrame:
    """Store the rows not ``removed`` of every file that holds removed ones; returns the list of files.

    ``marked`` is a table from :func:`with_files` with a boolean ``removed``.
    Below ``folder``, ``rows`` gets the remaining rows, by day where the table
    has a column ``day``, and ``files`` the list: stored_in, rows, removed.
    """
    by_day = ["day"] if "day" in marked.columns else []
    counts = marked.groupBy("stored_in", *by_day).agg(F.count(F.lit(1)).alias("rows"), F.count_if("removed").alias("removed"))
    counts.write.parquet(f"{folder}/files")
    files = marked.sparkSession.read.schema(counts.schema).parquet(f"{folder}/files")
    affected = files.where("removed > 0")
    left = marked.where(~F.col("removed"))
    if by_day:
        # A few days at most, whatever the table's size; folders of other days are not opened.
        left = left.where(F.col("day").isin([row.day for row in affected.select("day").distinct().collect()]))
    left = left.join(affected.select("stored_in"), "stored_in", "left_semi").drop("stored_in", "removed")
    writer = left.write.partitionBy(*by_day) if by_day else left.write
    writer.parquet(f"{folder}/rows")
    return files


def current_rows(table: DataFrame, folder: str) -> DataFrame:
    """The table after :func:`rewrite_files`: files that were not replaced, and the rewritten rows."""
    spark = table.sparkSession
    replaced = spark.read.parquet(f"{folder}/files").where("removed > 0").select("stored_in")
    kept = with_files(table).join(replaced, "stored_in", "left_anti").drop("stored_in")
    return kept.unionByName(spark.read.schema(table.schema).parquet(f"{folder}/rows"))


def _outlived(ts: str, lifetime: str, end: Column) -> Column:
    """Whether ``ts`` plus a lifetime such as '7 years' is at or before ``end``."""
    number, unit = lifetime.split()
    interval = F.expr(f"INTERVAL '{int(number)}' {unit.rstrip('s').upper()}")
    return (F.col(ts) + interval) <= end


def retention_tiers(table: DataFrame, name: str, as_of=None, policy: dict | None = None) -> DataFrame:
    """Adds ``tier``: hot, cold or expired by age at ``as_of``; rows without a time are expired."""
    ts, cold, expired = (policy or RETENTION)[name]
    end = C.ts_literal(as_of)
    tier = F.when(F.col(ts).isNull() | _outlived(ts, expired, end), "expired")
    if cold is not None:
        tier = tier.when(_outlived(ts, cold, end), "cold")
    return table.withColumn("tier", tier.otherwise("hot"))


def run_retention(tables: dict[str, DataFrame], out_dir: str, as_of=None, policy: dict | None = None) -> DataFrame:
    """Take expired and cold rows out of stored tables; returns table_name, tier and rows.

    Each table's remaining rows are found by :func:`current_rows` in
    ``out_dir/hot/<table>``; cold rows are moved to ``out_dir/cold/<table>``.
    """
    base, sweep = out_dir.rstrip("/"), None
    for name, table in tables.items():
        tiered = retention_tiers(with_files(table), name, as_of, policy)
        counts = staged(tiered.groupBy("tier").agg(F.count(F.lit(1)).alias("rows")), "tiers").select(F.lit(name).alias("table_name"), "tier", "rows")
        rewrite_files(tiered.withColumn("removed", F.col("tier") != "hot").drop("tier"), f"{base}/hot/{name}")
        tiered.where("tier = 'cold'").drop("tier", "stored_in").write.parquet(f"{base}/cold/{name}")
        sweep = counts if sweep is None else sweep.unionByName(counts)
    return sweep


def erasure_subjects(requests: DataFrame, beacons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sessions to erase, viewers to erase), each distinct.

    A viewer's sessions are every session that viewer had in player beacons.
    """
    subjects = requests.select("subject_type", C.trimmed("subject_id").alias("subject")).distinct()
    viewers = subjects.where("subject_type = 'viewer'").select(F.col("subject").alias("erased_viewer"))
    direct = subjects.where("subject_type = 'session'").select(F.col("subject").alias("erased_session"))
    theirs = beacons.join(viewers, beacons.viewer_id == viewers.erased_viewer, "left_semi").select(C.trimmed("session_id").alias("erased_session"))
    return direct.unionByName(theirs).distinct(), viewers


def mark_subjects(table: DataFrame, name: str, sessions: DataFrame, viewers: DataFrame) -> DataFrame:
    """Adds ``removed``: whether a row belongs to an erased session or viewer."""
    marked, removed = table, F.lit(False)
    if "session_id" in table.columns:
        marked = marked.join(sessions, C.trimmed("session_id") == F.col("erased_session"), "left")
        removed = removed | F.col("erased_session").isNotNull()
    person = {"player_beacons": "viewer_id", "chat_log": "user_id"}.get(name)
    if person:
        marked = marked.join(viewers, F.col(person) == F.col("erased_viewer"), "left")
        removed = removed | F.col("erased_viewer").isNotNull()
    return marked.withColumn("removed", removed).drop("erased_session", "erased_viewer")


def run_subject_erasure(tables: dict[str, DataFrame], requests: DataFrame, out_dir: str) -> DataFrame:
    """Take the subjects' rows out of stored tables and record the requests as done.

    Returns rows before, removed and after per table.  Each table's remaining
    rows are found by :func:`current_rows` in ``out_dir/<table>``; the replaced
    files listed there still hold the subjects' rows and are to be deleted.
    """
    base = out_dir.rstrip("/")
    sessions, viewers = (staged(part, "erased") for part in erasure_subjects(requests, tables["player_beacons"]))
    counts = None
    for name, table in tables.items():
        files = rewrite_files(mark_subjects(with_files(table), name, sessions, viewers), f"{base}/{name}")
        part = files.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_before"), F.coalesce(F.sum("removed"), F.lit(0)).alias("rows_removed"))
        part = part.select(F.lit(name).alias("table_name"), "rows_before", "rows_removed", (F.col("rows_before") - F.col("rows_removed")).alias("rows_after"))
        counts = part if counts is None else counts.unionByName(part)
    requests.withColumn("done_at", F.current_timestamp()).write.mode("errorifexists").parquet(f"{base}/erasure_done")
    return counts


# Reference SQL (DuckDB) at the default as_of.
_AS_OF = "TIMESTAMP '2027-01-01 00:00:00'"
SPACES = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

RETENTION_SWEEP_SQL = f"""
SELECT table_name, tier, count(*) AS rows FROM (
  SELECT 'cdn_requests' AS table_name, CASE WHEN CAST(ts AS TIMESTAMP) + INTERVAL 90 DAY <= {_AS_OF} THEN 'expired' ELSE 'hot' END AS tier
  FROM cdn_requests
  UNION ALL
  SELECT 'viewer_5m', CASE WHEN w + INTERVAL 2 YEAR <= {_AS_OF} THEN 'expired' ELSE 'hot' END
  FROM (SELECT DISTINCT channel_id, session_id, time_bucket(INTERVAL 5 MINUTE, CAST(ts AS TIMESTAMP)) AS w FROM cdn_requests)
  UNION ALL
  SELECT 'decision_log', CASE WHEN CAST(ts AS TIMESTAMP) + INTERVAL 7 YEAR <= {_AS_OF} THEN 'expired'
                              WHEN CAST(ts AS TIMESTAMP) + INTERVAL 6 MONTH <= {_AS_OF} THEN 'cold' ELSE 'hot' END
  FROM decision_log
) GROUP BY 1, 2
"""

SUBJECT_ERASURE_SQL = f"""
WITH subj AS (SELECT DISTINCT subject_type, trim(subject_id, {SPACES}) AS sid FROM erasure_requests),
viewers AS (SELECT sid FROM subj WHERE subject_type = 'viewer'),
sessions AS (
  SELECT sid FROM subj WHERE subject_type = 'session'
  UNION SELECT DISTINCT trim(session_id, {SPACES}) FROM player_beacons WHERE viewer_id IN (SELECT sid FROM viewers)
), counts AS (
  SELECT 'cdn_requests' AS table_name, count(*) AS rows_before,
         count(*) FILTER (WHERE trim(session_id, {SPACES}) IN (SELECT sid FROM sessions)) AS rows_removed FROM cdn_requests
  UNION ALL SELECT 'player_beacons', count(*), count(*) FILTER (WHERE trim(session_id, {SPACES}) IN (SELECT sid FROM sessions)
         OR viewer_id IN (SELECT sid FROM viewers)) FROM player_beacons
  UNION ALL SELECT 'chat_log', count(*), count(*) FILTER (WHERE user_id IN (SELECT sid FROM viewers)) FROM chat_log
  UNION ALL SELECT 'decision_log', count(*), count(*) FILTER (WHERE trim(session_id, {SPACES}) IN (SELECT sid FROM sessions))
         FROM decision_log
  UNION ALL SELECT 'challenge_results', count(*),
         count(*) FILTER (WHERE trim(session_id, {SPACES}) IN (SELECT sid FROM sessions)) FROM challenge_results
  UNION ALL SELECT 'enforcement_log', count(*),
         count(*) FILTER (WHERE trim(session_id, {SPACES}) IN (SELECT sid FROM sessions)) FROM enforcement_log
  UNION ALL SELECT 'session_reviews', count(*),
         count(*) FILTER (WHERE trim(session_id, {SPACES}) IN (SELECT sid FROM sessions)) FROM session_reviews
)
SELECT table_name, rows_before, rows_removed, rows_before - rows_removed AS rows_after FROM counts
"""
