"""Runnable jobs: one function per published query, each taking ``(spark, folder)``.

``folder`` holds the inputs as ``users_clean.parquet``, ``orders_clean.parquet``,
``events_clean.parquet`` and ``query_log.parquet``. Every job reads the whole
tables and returns a lazy DataFrame (jobs that write data say where).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.config import DEFAULT_CONFIG
from churnkit.operators import audits, concurrency, history, keys, paths, querylog, reports, risk, scoring, summaries, survival
from churnkit.operators import features as feat
from churnkit.operators.forecast import Forecasts
from churnkit.operators.history import OUTCOME_DAYS
from churnkit.plans import publish, refresh, sinks
from churnkit.plans.warehouse import INPUT_TABLES, REPORT_NAMES, RetentionWarehouse
from churnkit.sources import csv_io
from churnkit.sources import inputs
from churnkit.sources.inputs import input_path


def _wh(spark: SparkSession, folder: str) -> RetentionWarehouse:
    return RetentionWarehouse.open(spark, folder)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as a new version of table ``name`` in the warehouse folder; return its rows."""
    return sinks.write_table(df, f"{sinks.warehouse_location(df.sparkSession)}/{name}")


def _published(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as the view ``name`` (replacing an earlier one) and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


# Inputs ------------------------------------------------------------------------


def load_users(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.load_users(spark, input_path(folder, "users_clean"))


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.load_orders(spark, input_path(folder, "orders_clean"))


def load_events(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.load_events(spark, input_path(folder, "events_clean"))


# Features ----------------------------------------------------------------------


def snapshot_anchor(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).snapshot


def order_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return feat.order_rfm(_wh(spark, folder).order_aggregates)


def order_cadence(spark: SparkSession, folder: str) -> DataFrame:
    return feat.order_cadence(_wh(spark, folder).order_aggregates)


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return feat.order_status_counts(_wh(spark, folder).order_aggregates)


def event_engagement(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return feat.event_engagement(wh.events, wh.snapshot, wh.cfg)


def user_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return feat.user_cohorts(_wh(spark, folder).profiles)


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stored as the user_features table."""
    wh = RetentionWarehouse.open(spark, folder, pin_layers=False)
    return _stored(wh.features, "user_features")


# Scores and risk ---------------------------------------------------------------


def percentile_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.percentile_bounds(_wh(spark, folder).features)


def normalized_scores(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return wh.scored.select("user_id", *scoring.SUB_SCORES)


def churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stored as the churn_scores table."""
    return _stored(_wh(spark, folder).scores, "churn_scores")


def churn_segments(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.churn_segments(_wh(spark, folder).scores)


def revenue_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return risk.revenue_exposure(_wh(spark, folder).scores)


def priority_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return risk.priority_ranks(_wh(spark, folder).scores)


def revenue_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return risk.revenue_tiers(_wh(spark, folder).scores)


def recommended_actions(spark: SparkSession, folder: str) -> DataFrame:
    return risk.recommended_actions(_wh(spark, folder).scores)


def revenue_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Stored as the revenue_at_risk table."""
    return _stored(_wh(spark, folder).risk, "revenue_at_risk")


# Reports -----------------------------------------------------------------------


def churn_risk_users(spark: SparkSession, folder: str) -> DataFrame:
    """Published as the view churn_risk_users."""
    return _published(_wh(spark, folder).report("churn_risk_users"), "churn_risk_users")


def vip_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Published as the view vip_customers."""
    return _published(_wh(spark, folder).report("vip_customers"), "vip_customers")


def reengagement_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Published as the view reengagement_targets."""
    return _published(_wh(spark, folder).report("reengagement_targets"), "reengagement_targets")


def revenue_loss_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Published as the view revenue_loss_summary."""
    return _published(_wh(spark, folder).report("revenue_loss_summary"), "revenue_loss_summary")


def cohort_revenue_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Published as the view cohort_revenue_analysis."""
    return _published(_wh(spark, folder).report("cohort_revenue_analysis"), "cohort_revenue_analysis")


def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_performance(_wh(spark, folder).scored)


def score_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.score_drivers(_wh(spark, folder).scored)


def segment_migration(spark: SparkSession, folder: str, days_back: int = 30) -> DataFrame:
    """Users per (segment 30 days before the snapshot, segment now)."""
    wh = _wh(spark, folder)
    return reports.segment_migration(wh.scores, wh.as_of(days_back).scores)


def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    orders = keys.enforced_orders(wh.raw["orders_clean"], ["order_id", "user_id", "category", "status", "net_amount"])
    return reports.return_rate_by_category(orders, wh.users_with(["user_id"]), wh.cfg)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.cohort_retention(wh.users_with(["user_id", "created_at"]), wh.orders, wh.cfg)


def ltv_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    revenue = wh.order_aggregates.select("user_id", "total_revenue")
    return reports.ltv_gap_audit(wh.users_with(["user_id", "lifetime_value"]), revenue)


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.purchase_funnel(_wh(spark, folder).raw["events_clean"])


def paths_to_purchase(spark: SparkSession, folder: str) -> DataFrame:
    columns = ["session_id", "event_ts", "event_type"]
    return paths.paths_to_purchase(keys.enforced_events(_wh(spark, folder).raw["events_clean"], columns))


def segment_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Summaries of each month's active users are stored first; the answer reads only them."""
    wh = _wh(spark, folder)
    store = summaries.SummaryStore(spark, sinks.run_folder(spark, "active-users"))
    keyed = wh.raw["events_clean"].where("event_id IS NOT NULL")  # repeats don't change who was active
    store.add(summaries.monthly_users(keyed, wh.users_with(["user_id", "plan", "channel"])))
    return summaries.segment_overlap(store.read())


def _dated_events(wh: RetentionWarehouse) -> DataFrame:
    """Enforced events with what the history reads of them, so that the rest isn't shuffled."""
    return keys.enforced_events(wh.raw["events_clean"], ["event_id", "user_id", "event_ts"])


def risk_history(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return history.risk_history(wh.users_with(["user_id"]), wh.orders, _dated_events(wh), wh.snapshot, wh.cfg)


def _forecasts(spark: SparkSession, folder: str) -> Forecasts:
    wh = _wh(spark, folder)
    return Forecasts.prepare(wh.users_with(["user_id"]), wh.orders, _dated_events(wh), wh.snapshot, wh.cfg)


def lapse_probability(spark: SparkSession, folder: str) -> DataFrame:
    """For the snapshot date and for 90 days earlier, where the outcome is known by now."""
    forecasts = _forecasts(spark, folder)
    return forecasts.lapse_probability(0).union(forecasts.lapse_probability(OUTCOME_DAYS))


def expected_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """For the snapshot date and for 90 days earlier, where the revenue is known by now."""
    forecasts = _forecasts(spark, folder)
    return forecasts.expected_revenue(0).union(forecasts.expected_revenue(OUTCOME_DAYS))


def lapse_survival(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return survival.lapse_survival(wh.users_with(["user_id", "plan"]), survival.buyer_cases(wh.orders, wh.snapshot, wh.cfg))


def vip_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vip_threshold(_wh(spark, folder).features)


def segment_top_targets(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.segment_top_targets(wh.risk, wh.contacts, wh.cfg)


def action_queue(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.action_queue(wh.risk, wh.contacts)


def unscored_users(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.unscored_users(wh.features, wh.snapshot, wh.cfg)


def future_activity_audit(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return reports.future_activity_audit(wh.features, wh.snapshot)


def score_range_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.score_range_audit(_wh(spark, folder).scores)


def feature_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.feature_quantiles_approx(_wh(spark, folder).features, DEFAULT_CONFIG)


# Audits ------------------------------------------------------------------------


def pk_violations(spark: SparkSession, folder: str) -> DataFrame:
    return audits.pk_violations(_wh(spark, folder).raw)


def fk_orphans(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    orders = keys.enforced_orders(wh.raw["orders_clean"], ["order_id", "user_id"])
    events = keys.enforced_events(wh.raw["events_clean"], ["event_id", "user_id"])
    return audits.fk_orphans(wh.users_with(["user_id"]), orders, events)


def column_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.column_null_audit(_wh(spark, folder).raw)


def value_domain_audit(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return audits.value_domain_audit(wh.raw["orders_clean"], wh.raw["events_clean"])


def fill_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    return audits.fill_placeholders(_wh(spark, folder).users)


# Query log ---------------------------------------------------------------------


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.load_query_log(spark, input_path(folder, "query_log"))


def load_query_log(spark: SparkSession, folder: str) -> DataFrame:
    return _log(spark, folder)


def query_log_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return querylog.query_log_metrics(_log(spark, folder))


def slow_queries(spark: SparkSession, folder: str) -> DataFrame:
    return querylog.slow_queries(_log(spark, folder))


def query_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    return querylog.query_bottlenecks(_log(spark, folder))


def query_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return querylog.query_anomalies(_log(spark, folder))


def query_pattern_stats(spark: SparkSession, folder: str) -> DataFrame:
    return querylog.query_pattern_stats(_log(spark, folder))


def query_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    return concurrency.query_concurrency(_log(spark, folder))


def latency_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return querylog.latency_quantiles_approx(_log(spark, folder))


def latency_history(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summaries of the log are stored first; the answer reads only them."""
    store = summaries.SummaryStore(spark, sinks.run_folder(spark, "latencies"))
    store.add(summaries.daily_latencies(_log(spark, folder)))
    return summaries.latency_history(store.read())


# Storage, publication and exports ----------------------------------------------


def clean_layer_build(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean layer and its quarantine; rows per table and outcome."""
    target = f"{sinks.warehouse_location(spark)}/clean"
    stored = sinks.build_clean_layer(_wh(spark, folder).raw, target)
    return sinks.clean_layer_outcomes(stored)


def materialize_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Store the three derived tables anew; rows of each stored table."""
    wh = RetentionWarehouse.open(spark, folder, pin_layers=False)
    stored = refresh.store_derived_tables(wh, sinks.warehouse_location(spark))
    return refresh.row_counts(stored, "table_name")


def publish_derived_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the three derived tables for lookups, give them their SQL names, and look each column's greatest value up."""
    publish.publish_derived_tables(_wh(spark, folder), f"{sinks.warehouse_location(spark)}/published")
    return publish.lookup_report(spark)


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job into the stored warehouse; rows per stored table and report."""
    wh = RetentionWarehouse.open(spark, folder, pin_layers=False)
    return refresh.refresh_warehouse(spark, wh.raw, sinks.warehouse_location(spark))


def clustered_write(spark: SparkSession, folder: str) -> DataFrame:
    """revenue_at_risk stored for lookups by segment, action, rank and user; read back."""
    return sinks.clustered_write(_wh(spark, folder).risk, f"{sinks.warehouse_location(spark)}/revenue_at_risk_lookup")


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the five reports as views; rows each view returns."""
    wh = _wh(spark, folder)
    return sinks.register_views(spark, {name: wh.report(name) for name in REPORT_NAMES})


def export_risk_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Top-risk users in the wide export layout, written as one CSV file and read back."""
    wh = _wh(spark, folder)
    wide = reports.risk_export_rows(wh.report("churn_risk_users"), wh.risk, wh.scored)
    path = sinks.run_folder(spark, "export-risk")
    sinks.export_csv(wide, path, order=["global_priority_rank"])
    return sinks.read_csv_export(spark, path, wide.schema)


def export_summary_csv(spark: SparkSession, folder: str) -> DataFrame:
    """revenue_loss_summary written as one CSV file sorted by segment and read back."""
    summary = _wh(spark, folder).report("revenue_loss_summary")
    path = sinks.run_folder(spark, "export-summary")
    sinks.export_csv(summary, path, order=["segment"])
    return sinks.read_csv_export(spark, path, summary.schema)


def load_inputs_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the three inputs through header CSV files; written, read and unmatched rows."""
    raw = {name: _wh(spark, folder).raw[name] for name in INPUT_TABLES}
    paths = csv_io.write_inputs_csv(raw, sinks.run_folder(spark, "csv"))
    return csv_io.round_trip_report(raw, csv_io.read_inputs_csv(spark, paths))
