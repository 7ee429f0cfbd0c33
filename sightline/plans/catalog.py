"""Named jobs over a folder of stored tables.

Each function takes a Spark session and the folder holding the tables and
returns the job's result as a DataFrame, reading only the tables it needs.
Jobs that write outputs (streams, exports, rewrites) stage them under the
cluster's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import (
    adaptive,
    api,
    audience,
    engagement,
    enforcement,
    enrich,
    features,
    graph,
    ml,
    outages,
    player,
    prepare,
    quality,
    reports,
    retraining,
    review,
    rollups,
    scorers,
    scoring,
    surges,
    telemetry,
    upkeep,
)
from sightline.plans import decisions as decision_jobs
from sightline.session import scratch_path, staged
from sightline.sources import ingest
from sightline.sources.sinks import export_table, write_table
from sightline.sources.tables import Tables, table_path
from sightline.streaming import correlation, live_actions
from sightline.streaming import jobs as streams


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def _stored(path: str, result: DataFrame) -> DataFrame:
    """The table written at ``path``, with the columns of ``result``, which it was written from."""
    return result.sparkSession.read.schema(result.schema).parquet(path).select(*result.columns)


# --- sources, ingestion, table upkeep -------------------------------------------------


def cdn_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stores clean requests by day and the rest in quarantine."""
    cdn, out = _t(spark, folder).cdn_requests, scratch_path(spark, "cdn_log_ingest")
    ingest.run_cdn_log_ingest(cdn, f"{out}/cdn_requests", f"{out}/quarantine")
    return _stored(f"{out}/cdn_requests", ingest.cdn_log_ingest(cdn))


def feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the feed's typed request, player and chat rows and its quarantine."""
    feed, out = _t(spark, folder).event_feed, scratch_path(spark, "feed_ingest")
    ingest.run_feed_ingest(feed, out)
    return _stored(f"{out}/cdn_requests", ingest.feed_ingest(feed))


def player_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    beacons, out = _t(spark, folder).player_beacons, scratch_path(spark, "player_event_ingest")
    ingest.run_player_event_ingest(beacons, out)
    return _stored(out, ingest.player_event_ingest(beacons))


def retention_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Takes expired rows out of the tables, moves cold ones apart and counts the rows of each tier."""
    t, out = _t(spark, folder), scratch_path(spark, "retention_sweep")
    write_table(rollups.viewer_5m(t.cdn_requests), f"{out}/viewer_5m", sort_by=("channel_id", "session_id"), day_from="window_start")
    tables = {"cdn_requests": t.cdn_requests, "viewer_5m": spark.read.parquet(f"{out}/viewer_5m"), "decision_log": t.decision_log}
    return upkeep.run_retention(tables, out)


ERASURE_TABLES = (
    "cdn_requests",
    "player_beacons",
    "chat_log",
    "decision_log",
    "challenge_results",
    "enforcement_log",
    "session_reviews",
)


def subject_erasure(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    tables = {name: getattr(t, name) for name in ERASURE_TABLES}
    return upkeep.run_subject_erasure(tables, t.erasure_requests, scratch_path(spark, "subject_erasure"))


def snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    dec, out = _t(spark, folder).decision_log, scratch_path(spark, "snapshot_as_of")
    prepare.run_snapshot(dec, out)
    return _stored(out, prepare.snapshot_as_of(dec))


def decision_export(spark: SparkSession, folder: str) -> DataFrame:
    """Exports decisions as JSON, CSV and Parquet and reads the Parquet copy back."""
    dec = _t(spark, folder).decision_log
    base = scratch_path(spark, "decision_export")
    for fmt in ("json", "csv", "parquet"):
        export_table(dec, f"{base}/{fmt}", fmt)
    return spark.read.parquet(f"{base}/parquet")


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.dedup_events(_t(spark, folder).cdn_requests)


def decode_cmcd(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.decode_cmcd(_t(spark, folder).cdn_requests)


def cmcd_playback_validation(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.cmcd_playback_validation(_t(spark, folder).cdn_requests)


def resolve_session_key(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.resolve_session_key(_t(spark, folder).cdn_requests)


def mask_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.mask_decisions(_t(spark, folder).decision_log)


def data_quality(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.data_quality(t.event_feed, t.cdn_requests)


# --- features -----------------------------------------------------------------------


def session_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.session_features(_t(spark, folder).cdn_requests)


def session_features_design(spark: SparkSession, folder: str) -> DataFrame:
    return features.session_features_design(_t(spark, folder).cdn_requests)


def consistency_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.consistency_features(_t(spark, folder).cdn_requests)


def multi_horizon_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.multi_horizon_features(_t(spark, folder).cdn_requests)


def frequency_rarity_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.frequency_rarity_features(_t(spark, folder).cdn_requests)


def ja4_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return features.ja4_frequency(_t(spark, folder).cdn_requests)


def chat_engagement(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return engagement.chat_engagement(t.cdn_requests, t.player_beacons, t.chat_log)


def channel_features(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return engagement.channel_features(t.cdn_requests, t.decision_log, t.chat_log)


def correlate_streams(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return engagement.correlate_streams(t.cdn_requests, t.player_beacons, t.chat_log, t.challenge_results)


# --- scoring ------------------------------------------------------------------------


def batch_decisions(spark: SparkSession, folder: str) -> DataFrame:
    cdn, out = _t(spark, folder).cdn_requests, scratch_path(spark, "batch_decisions")
    decision_jobs.run_batch_decisions(cdn, out)
    return _stored(out, decision_jobs.batch_decisions(cdn))


def backfill_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Stores a decision, with its audit record, for every session window that has none."""
    t, out = _t(spark, folder), scratch_path(spark, "backfill_decisions")
    return decision_jobs.run_backfill(t.cdn_requests, t.decision_log, f"{out}/decisions", f"{out}/audit")


def adjusted_viewers_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return decision_jobs.adjusted_viewers_from_logs(_t(spark, folder).cdn_requests)


def v1_rule_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.v1_rule_scores(features.session_features(_t(spark, folder).cdn_requests))


def ensemble_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.ensemble_scores(features.session_features(_t(spark, folder).cdn_requests))


def scorer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Both rule sets, the isolation forest and their ensemble, measured on moderators' verdicts."""
    t = _t(spark, folder)
    return scorers.compare_scorers(features.session_features(t.cdn_requests), t.session_reviews)


def rule_ablation(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return scorers.rule_ablation(features.session_features(t.cdn_requests), t.session_reviews)


def transparency_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return review.transparency_report(t.cdn_requests, t.enforcement_log, t.session_reviews)


def manual_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return review.manual_review_queue(t.decision_log, t.session_reviews)


def runbook_actions(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.runbook_actions(_t(spark, folder).decision_log)


def api_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Stores decisions and rejected bodies, and returns one verdict per request."""
    requests, out = _t(spark, folder).score_requests, scratch_path(spark, "api_scoring")
    api.run_api_scoring(requests, f"{out}/decisions", f"{out}/rejects")
    return api.api_scoring(requests)


def anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return ml.anomaly_scores(features.session_features(_t(spark, folder).cdn_requests))


def supervised_bot_model(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    base = scratch_path(spark, "bot_model")
    scores, metrics, _model = ml.train_bot_model(
        features.session_features(t.cdn_requests), t.session_reviews, model_path=f"{base}/model"
    )
    # The held-out metrics are a side output next to the saved model.
    spark.createDataFrame(
        [(metrics["test_auc"], metrics["precision"], metrics["recall"])],
        "test_auc double, precision double, recall double",
    ).write.mode("errorifexists").json(f"{base}/metrics")
    return scores


def weekly_model_retraining(spark: SparkSession, folder: str) -> DataFrame:
    """Saves each week's model and which of model and rules did better."""
    t = _t(spark, folder)
    out = scratch_path(spark, "weekly_models")
    return retraining.weekly_model_retraining(features.session_features(t.cdn_requests), t.session_reviews, out)


def baseline_deviation(spark: SparkSession, folder: str) -> DataFrame:
    return ml.baseline_deviation(features.session_features(_t(spark, folder).cdn_requests))


def channel_baseline_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return ml.channel_baseline_alerts(ml.baseline_deviation(features.session_features(_t(spark, folder).cdn_requests)))


def bot_farm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Stores clusters and the sessions in them."""
    t, out = _t(spark, folder), scratch_path(spark, "bot_farm_clusters")
    graph.run_bot_farm_clusters(t.cdn_requests, t.decision_log, out)
    return spark.read.parquet(f"{out}/clusters")


# --- enforcement and session state --------------------------------------------------


def enforcement_audit(spark: SparkSession, folder: str) -> DataFrame:
    actions = _t(spark, folder).enforcement_log
    enforcement.run_enforcement_audit(actions, scratch_path(spark, "enforcement_audit"))
    return enforcement.enforcement_audit(actions)


def active_enforcements(spark: SparkSession, folder: str) -> DataFrame:
    return enforcement.active_enforcements(_t(spark, folder).enforcement_log)


def current_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return enforcement.current_decisions(_t(spark, folder).decision_log)


def session_state(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return enforcement.session_state(t.cdn_requests, t.decision_log)


def live_viewer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return enforcement.live_viewer_counts(_t(spark, folder).decision_log)


def apply_overrides(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return enforcement.apply_overrides(t.decision_log, t.session_reviews)


def challenge_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return enforcement.challenge_outcomes(t.challenge_results, t.decision_log)


def enforcement_planning(spark: SparkSession, folder: str) -> DataFrame:
    """Stores planned actions and their audit records."""
    dec, out = _t(spark, folder).decision_log, scratch_path(spark, "enforcement_planning")
    enforcement.run_enforcement_planning(dec, f"{out}/actions", f"{out}/audit")
    return _stored(f"{out}/actions", enforcement.enforcement_planning(dec))


def session_details(spark: SparkSession, folder: str) -> DataFrame:
    return enforcement.session_details(_t(spark, folder).decision_log)


# --- joins and reports --------------------------------------------------------------


def top_asns(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.top_asns(t.decision_log, t.cdn_requests)


def geo_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.geo_distribution(t.decision_log, t.cdn_requests)


def suspicious_asns(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.suspicious_asns(t.decision_log, t.cdn_requests)


def channel_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.channel_metrics(t.decision_log, t.cdn_requests)


def channel_metrics_by_score(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_metrics_by_score(_t(spark, folder).decision_log)


def false_positives_by_action(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.false_positives_by_action(t.decision_log, t.session_reviews)


def false_positive_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.false_positive_rate(t.decision_log, t.session_reviews)


def detection_quality(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return reports.detection_quality(t.decision_log, t.session_reviews)


def enrich_ip(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return enrich.enrich_ip(t.cdn_requests, t.ip_ranges)


def hosting_share_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return enrich.hosting_share_by_channel(t.cdn_requests, t.ip_ranges)


def heavy_ips(spark: SparkSession, folder: str) -> DataFrame:
    return reports.heavy_ips(_t(spark, folder).cdn_requests)


def attack_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return reports.attack_patterns(_t(spark, folder).decision_log)


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_volume(_t(spark, folder).decision_log)


def analytics_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.analytics_summary(_t(spark, folder).decision_log)


def hourly_actions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_actions(_t(spark, folder).decision_log)


def minute_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return reports.minute_throughput(_t(spark, folder).decision_log)


def weekly_review(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_review(_t(spark, folder).decision_log)


def top_risk_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_risk_sessions(_t(spark, folder).decision_log)


def recent_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recent_decisions(_t(spark, folder).decision_log)


def latest_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_decisions(_t(spark, folder).decision_log)


def session_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return reports.session_timeline(_t(spark, folder).cdn_requests)


def access_log_callers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.access_log_callers(_t(spark, folder).api_access_lines)


def rule_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rule_hit_rates(_t(spark, folder).decision_log)


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    return reports.score_drift(_t(spark, folder).decision_log)


def processing_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return quality.processing_metrics(_t(spark, folder).event_feed)


def evaluate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.evaluate_alerts(quality.minute_series(t.event_feed, t.cdn_requests))


def adaptive_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions judged by what is normal for real players in each viewer's country."""
    t = _t(spark, folder)
    made = staged(decision_jobs.batch_decisions(t.cdn_requests), "decisions")
    return adaptive.adaptive_decisions(made, t.cdn_requests, t.player_beacons, adaptive.mobile_carriers(t.ip_ranges))


def source_outage_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed topics and the scoring API when they sent nothing, over the last two days."""
    t = _t(spark, folder)
    return outages.source_outages(outages.signs_of_life(t.event_feed, t.score_requests))


def detection_quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return review.detection_quality_alerts(t.decision_log, t.session_reviews)


def cohort_detection_quality(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return review.cohort_detection_quality(t.decision_log, t.session_reviews, t.cdn_requests)


def tune_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return review.tune_thresholds(t.decision_log, t.session_reviews)


def hls_playback_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return audience.hls_playback_patterns(_t(spark, folder).cdn_requests)


def peak_concurrent_viewers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audience.peak_concurrent_viewers(t.cdn_requests, t.decision_log)


def viewer_surge_evidence(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return surges.viewer_surge_evidence(t.cdn_requests, t.player_beacons)


# --- rollups ------------------------------------------------------------------------


def viewer_5m(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.viewer_5m(_t(spark, folder).cdn_requests)


def viewer_5m_extended(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.viewer_5m_extended(_t(spark, folder).cdn_requests)


def requests_per_5m(spark: SparkSession, folder: str) -> DataFrame:
    return reports.requests_per_5m(rollups.viewer_5m(_t(spark, folder).cdn_requests))


def channel_1h(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_1h(_t(spark, folder).decision_log)


def channel_state_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the hourly states, then merges them to days from the stored copy."""
    numeric, members = rollups.hourly_channel_states(_t(spark, folder).decision_log)
    base = scratch_path(spark, "channel_states")
    numeric.write.mode("errorifexists").parquet(f"{base}/numeric")
    members.write.mode("errorifexists").parquet(f"{base}/members")
    return rollups.merge_channel_states(spark.read.parquet(f"{base}/numeric"), spark.read.parquet(f"{base}/members"))


def approx_channel_uniques(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.approx_channel_uniques(_t(spark, folder).cdn_requests)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.approx_score_quantiles(_t(spark, folder).decision_log)


# --- player telemetry ---------------------------------------------------------------


def throughput_ewma(spark: SparkSession, folder: str) -> DataFrame:
    return player.throughput_ewma(_t(spark, folder).player_beacons)


def player_session_analytics(spark: SparkSession, folder: str) -> DataFrame:
    return player.player_session_analytics(_t(spark, folder).player_beacons)


def stall_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return player.stall_intervals(_t(spark, folder).player_beacons)


# --- streaming ----------------------------------------------------------------------


def _feed(folder: str) -> str:
    return table_path(folder, "event_feed")


def stream_decisions(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "stream_decisions")
    streams.run_decision_stream(spark, _feed(folder), out)
    return streams.publish_decisions(spark, out)


def sliding_decisions(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "sliding_decisions")
    streams.run_decision_stream(spark, _feed(folder), out, slide="30 seconds")
    return streams.publish_decisions(spark, out)


def stream_viewer_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "stream_viewer_counts")
    streams.run_decision_stream(spark, _feed(folder), out)
    return streams.read_viewer_counts(spark, out)


def stream_viewer_5m(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "stream_viewer_5m")
    streams.await_all(streams.start_viewer_5m_stream(spark, streams.read_feed_stream(spark, _feed(folder)), out))
    return streams.read_viewer_5m(spark, out)


def stream_session_state(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "stream_session_state")
    streams.await_all(streams.start_session_state_stream(spark, streams.read_feed_stream(spark, _feed(folder)), out))
    return streams.read_session_state(spark, out)


def live_enforcement(spark: SparkSession, folder: str) -> DataFrame:
    """Scores viewers from the feed and acts on them as it runs; each action comes with the time it ended."""
    out = scratch_path(spark, "live_enforcement")
    live_actions.run_live_enforcement(spark, _feed(folder), out)
    return live_actions.read_actions(spark, out)


def live_stream_correlation(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "live_stream_correlation")
    streams.await_all(correlation.start_correlation_stream(streams.read_feed_stream(spark, _feed(folder)), out))
    return correlation.read_correlated(spark, out)


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Late messages from the side table that a stream over the feed writes."""
    out = scratch_path(spark, "late_events")
    streams.await_all([streams.start_late_stream(spark, streams.read_feed_stream(spark, _feed(folder)), out)])
    return streams.read_late_events(spark, out, _t(spark, folder).event_feed)


