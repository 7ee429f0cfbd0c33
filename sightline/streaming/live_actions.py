"""Actions against suspicious sessions, taken and ended while the stream runs.

The decision job stores what each micro-batch calls for.  This job reads those
plans as a stream and keeps every session's actions in keyed state: a newer
version of a decision replaces or withdraws its action, and a session's next
action ends the one before.  Each micro-batch writes the actions it changed and
their audit records.  Timers drop a session's state once its actions have
expired and no late decision can change them, whether or not the session is
ever heard of again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from sightline import config
from sightline.functions import columns as C
from sightline.operators import enforcement
from sightline.session import SESSION_CONF, ship_package
from sightline.sources.sinks import make_dir
from sightline.streaming import jobs

PLAN_SCHEMA = (
    "session_id string, channel_id string, action string, duration_seconds bigint, reason string, "
    "timestamp timestamp, at bigint, expires bigint, version bigint"
)
ACTION_SCHEMA = (
    "session_id string, channel_id string, action string, duration_seconds bigint, reason string, "
    "timestamp timestamp, expires_at timestamp, ended_at timestamp, replaced boolean"
)
KEY = ["session_id", "channel_id", "timestamp"]
# Decisions can change for three hours after their events, and end up to one window later.
LATENESS = "4 hours"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def plans_of(decisions: DataFrame, version: int) -> DataFrame:
    """What a micro-batch of decisions calls for; harmless decisions withdraw the action of their older version."""
    actions = enforcement.enforcement_planning(decisions).select(
        "session_id", "channel_id", "action", "duration_seconds", "reason", "timestamp", F.unix_micros("expires_at").alias("expires")
    )
    harmless = decisions.where(~F.col("action").isin(*config.DEFAULT_DURATIONS)).select("session_id", "channel_id", F.col("ts").alias("timestamp"))
    both = actions.unionByName(harmless, allowMissingColumns=True)
    return both.withColumn("at", F.unix_micros("timestamp")).withColumn("version", F.lit(version).cast("long")).select(*_names(PLAN_SCHEMA))


def _names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(", ")]


class SessionActions(StatefulProcessor):
    """The actions of one session that may still change; times are microseconds."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.actions = handle.getMapState("actions", "at bigint, channel_id string", "action string, duration bigint, reason string, expires bigint, version bigint")

    def _known(self) -> list[tuple]:
        return sorted((*key, *value) for key, value in self.actions.iterator())

    def _wait_for_oldest(self, known: list[tuple]) -> None:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if known:
            self.handle.registerTimer(known[0][5] // 1000 + 1)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        withdrawn = []
        for row in sorted(rows, key=lambda row: row.version):
            place = (row.at, row.channel_id)
            known = self.actions.containsKey(place)
            if known and self.actions.getValue(place)[4] > row.version:
                continue
            if row.action is not None:
                self.actions.updateValue(place, (row.action, row.duration_seconds, row.reason, row.expires, row.version))
            elif known:
                self.actions.removeKey(place)
                withdrawn.append(place)
        known = self._known()
        for at, channel in set(withdrawn) - {action[:2] for action in known}:
            yield Row(session_id=key[0], channel_id=channel, action=None, duration=None, reason=None, at=at, expires=None, ended=None, replaced=None)
        for action, following in zip(known, [*known[1:], None]):
            at, channel, kind, duration, reason, expires, _version = action
            replaced = following is not None and following[0] < expires
            yield Row(session_id=key[0], channel_id=channel, action=kind, duration=duration, reason=reason, at=at, expires=expires,
                      ended=following[0] if replaced else expires, replaced=replaced)
        self._wait_for_oldest(known)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        known, now = self._known(), timerValues.getCurrentWatermarkInMs() * 1000
        # An expired action stays while an older one is kept, whose end it may have set.
        while known and known[0][5] <= now:
            self.actions.removeKey(known.pop(0)[:2])
        self._wait_for_oldest(known)
        return iter(())

    def close(self) -> None:
        pass


CHANGES = "session_id string, channel_id string, action string, duration bigint, reason string, at bigint, expires bigint, ended bigint, replaced boolean"


def _logs(out_dir: str) -> tuple[jobs.UpsertLog, jobs.UpsertLog]:
    base = out_dir.rstrip("/")
    return jobs.UpsertLog(f"{base}/actions", KEY), jobs.UpsertLog(f"{base}/action_audit", KEY, fmt="json")


def start_enforcement_stream(spark: SparkSession, out_dir: str, trigger: dict | None = None):
    """Start taking the actions that a decision job with ``plan_actions`` stores in ``out_dir``.

    Writes ``actions`` and ``action_audit`` there after every micro-batch.
    """
    ship_package(spark)
    base = out_dir.rstrip("/")
    make_dir(spark, f"{base}/plans")
    plans = spark.readStream.schema(PLAN_SCHEMA).parquet(f"{base}/plans").withWatermark("timestamp", LATENESS)
    changes = plans.groupBy("session_id").transformWithState(SessionActions(), CHANGES, "Update", "EventTime")
    action_log, audit_log = _logs(base)

    def write(batch: DataFrame, batch_id: int) -> None:
        def time(column: str):
            return F.timestamp_micros(column)

        actions = batch.select(
            "session_id", "channel_id", "action", F.col("duration").alias("duration_seconds"), "reason", time("at").alias("timestamp"),
            time("expires").alias("expires_at"), time("ended").alias("ended_at"), "replaced",
        ).persist()
        action_log.write(actions, batch_id)
        record = F.struct(F.lit("enforcement_action").alias("event_type"), *_names(ACTION_SCHEMA)[:7])
        audit_log.write(actions.select(*KEY, F.when(F.col("action").isNotNull(), F.to_json(record)).alias("record")), batch_id)
        actions.unpersist()

    sink = changes.writeStream.outputMode("update").foreachBatch(write)
    # Map state and timers exist in this store only; a query keeps the store it was started with.
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, SESSION_CONF[STATE_STORE])
    try:
        return jobs.start_query(sink, trigger or {"availableNow": True}, f"{base}/_checkpoints/actions")
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def read_actions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every action taken so far and when it ended or will end."""
    return _logs(out_dir)[0].read(spark, f"{ACTION_SCHEMA}, batch_id int").where("action is not null").select(*_names(ACTION_SCHEMA))


def read_action_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """One audit record per action."""
    schema = "session_id string, channel_id string, timestamp timestamp, record string, batch_id int"
    return _logs(out_dir)[1].read(spark, schema).where("record is not null")


def actions_in_force(spark: SparkSession, out_dir: str, as_of: dt.datetime) -> DataFrame:
    """Each session's action in force at ``as_of``, by what is known so far."""
    now = C.ts_literal(as_of)
    return read_actions(spark, out_dir).where((F.col("timestamp") <= now) & (F.col("ended_at") > now))


def run_live_enforcement(spark: SparkSession, feed_path: str, out_dir: str, **options) -> None:
    """Score everything available in ``feed_path`` and take the actions that follow."""
    feed = jobs.read_feed_stream(spark, feed_path, options.pop("max_files_per_trigger", None))
    jobs.await_all(jobs.start_decision_stream(spark, feed, out_dir, plan_actions=True, **options))
    start_enforcement_stream(spark, out_dir).awaitTermination()
