"""Every job with reference SQL returns the same rows as the SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from churnkit.operators import audits_sql, querylog_sql, warehouse_sql
from churnkit.plans import jobs, refresh_sql
from oracle import assert_same, duck

CASES = {
    "snapshot_anchor": (jobs.snapshot_anchor, warehouse_sql.SNAPSHOT_ANCHOR_SQL),
    "order_rfm": (jobs.order_rfm, warehouse_sql.ORDER_RFM_SQL),
    "order_cadence": (jobs.order_cadence, warehouse_sql.ORDER_CADENCE_SQL),
    "order_status_counts": (jobs.order_status_counts, warehouse_sql.ORDER_STATUS_COUNTS_SQL),
    "event_engagement": (jobs.event_engagement, warehouse_sql.EVENT_ENGAGEMENT_SQL),
    "user_cohorts": (jobs.user_cohorts, warehouse_sql.USER_COHORTS_SQL),
    "user_features": (jobs.user_features, warehouse_sql.USER_FEATURES_SQL),
    "percentile_bounds": (jobs.percentile_bounds, warehouse_sql.PERCENTILE_BOUNDS_SQL),
    "normalized_scores": (jobs.normalized_scores, warehouse_sql.NORMALIZED_SCORES_SQL),
    "churn_scores": (jobs.churn_scores, warehouse_sql.CHURN_SCORES_SQL),
    "churn_segments": (jobs.churn_segments, warehouse_sql.CHURN_SEGMENTS_SQL),
    "revenue_exposure": (jobs.revenue_exposure, warehouse_sql.REVENUE_EXPOSURE_SQL),
    "priority_ranks": (jobs.priority_ranks, warehouse_sql.PRIORITY_RANKS_SQL),
    "revenue_tiers": (jobs.revenue_tiers, warehouse_sql.REVENUE_TIERS_SQL),
    "recommended_actions": (jobs.recommended_actions, warehouse_sql.RECOMMENDED_ACTIONS_SQL),
    "revenue_at_risk": (jobs.revenue_at_risk, warehouse_sql.REVENUE_AT_RISK_SQL),
    "churn_risk_users": (jobs.churn_risk_users, warehouse_sql.CHURN_RISK_USERS_SQL),
    "vip_customers": (jobs.vip_customers, warehouse_sql.VIP_CUSTOMERS_SQL),
    "reengagement_targets": (jobs.reengagement_targets, warehouse_sql.REENGAGEMENT_TARGETS_SQL),
    "revenue_loss_summary": (jobs.revenue_loss_summary, warehouse_sql.REVENUE_LOSS_SUMMARY_SQL),
    "cohort_revenue_analysis": (jobs.cohort_revenue_analysis, warehouse_sql.COHORT_REVENUE_ANALYSIS_SQL),
    "vip_threshold": (jobs.vip_threshold, warehouse_sql.VIP_THRESHOLD_SQL),
    "segment_top_targets": (jobs.segment_top_targets, warehouse_sql.SEGMENT_TOP_TARGETS_SQL),
    "action_queue": (jobs.action_queue, warehouse_sql.ACTION_QUEUE_SQL),
    "unscored_users": (jobs.unscored_users, warehouse_sql.UNSCORED_USERS_SQL),
    "future_activity_audit": (jobs.future_activity_audit, warehouse_sql.FUTURE_ACTIVITY_AUDIT_SQL),
    "score_range_audit": (jobs.score_range_audit, warehouse_sql.SCORE_RANGE_AUDIT_SQL),
    "channel_performance": (jobs.channel_performance, warehouse_sql.CHANNEL_PERFORMANCE_SQL),
    "cohort_retention": (jobs.cohort_retention, warehouse_sql.COHORT_RETENTION_SQL),
    "score_drivers": (jobs.score_drivers, warehouse_sql.SCORE_DRIVERS_SQL),
    "return_rate_by_category": (jobs.return_rate_by_category, warehouse_sql.RETURN_RATE_BY_CATEGORY_SQL),
    "load_users": (jobs.load_users, audits_sql.LOAD_USERS_SQL),
    "load_orders": (jobs.load_orders, audits_sql.LOAD_ORDERS_SQL),
    "load_events": (jobs.load_events, audits_sql.LOAD_EVENTS_SQL),
    "load_query_log": (jobs.load_query_log, audits_sql.LOAD_QUERY_LOG_SQL),
    "pk_violations": (jobs.pk_violations, audits_sql.PK_VIOLATIONS_SQL),
    "fk_orphans": (jobs.fk_orphans, audits_sql.FK_ORPHANS_SQL),
    "column_null_audit": (jobs.column_null_audit, audits_sql.COLUMN_NULL_AUDIT_SQL),
    "value_domain_audit": (jobs.value_domain_audit, audits_sql.VALUE_DOMAIN_AUDIT_SQL),
    "fill_placeholders": (jobs.fill_placeholders, audits_sql.FILL_PLACEHOLDERS_SQL),
    "clean_layer_build": (jobs.clean_layer_build, audits_sql.CLEAN_LAYER_BUILD_SQL),
    "query_log_metrics": (jobs.query_log_metrics, querylog_sql.QUERY_LOG_METRICS_SQL),
    "slow_queries": (jobs.slow_queries, querylog_sql.SLOW_QUERIES_SQL),
    "query_bottlenecks": (jobs.query_bottlenecks, querylog_sql.QUERY_BOTTLENECKS_SQL),
    "query_anomalies": (jobs.query_anomalies, querylog_sql.QUERY_ANOMALIES_SQL),
    "query_pattern_stats": (jobs.query_pattern_stats, querylog_sql.QUERY_PATTERN_STATS_SQL),
    "query_concurrency": (jobs.query_concurrency, querylog_sql.QUERY_CONCURRENCY_SQL),
    "lapse_survival": (jobs.lapse_survival, warehouse_sql.LAPSE_SURVIVAL_SQL),
    "paths_to_purchase": (jobs.paths_to_purchase, warehouse_sql.PATHS_TO_PURCHASE_SQL),
    "segment_overlap": (jobs.segment_overlap, warehouse_sql.SEGMENT_OVERLAP_SQL),
    "clustered_write": (jobs.clustered_write, refresh_sql.CLUSTERED_WRITE_SQL),
    "register_views": (jobs.register_views, refresh_sql.REGISTER_VIEWS_SQL),
    "materialize_layer": (jobs.materialize_layer, refresh_sql.MATERIALIZE_LAYER_SQL),
    "publish_derived_tables": (jobs.publish_derived_tables, refresh_sql.PUBLISH_DERIVED_TABLES_SQL),
    "warehouse_refresh": (jobs.warehouse_refresh, refresh_sql.WAREHOUSE_REFRESH_SQL),
    "export_summary_csv": (jobs.export_summary_csv, refresh_sql.EXPORT_SUMMARY_CSV_SQL),
    "export_risk_csv": (jobs.export_risk_csv, refresh_sql.EXPORT_RISK_CSV_SQL),
    "load_inputs_from_csv": (jobs.load_inputs_from_csv, refresh_sql.LOAD_INPUTS_FROM_CSV_SQL),
}

# The odd tables (NULLs, repeated rows and keys) run the queries most sensitive to dirt.
ODD = [
    "channel_performance", "cohort_retention", "score_drivers", "return_rate_by_category", "user_features", "churn_scores", "revenue_at_risk", "vip_customers", "cohort_revenue_analysis",
    "pk_violations", "fk_orphans", "column_null_audit", "value_domain_audit", "fill_placeholders",
    "clean_layer_build", "query_log_metrics", "slow_queries", "query_anomalies", "load_inputs_from_csv",
    "query_concurrency", "lapse_survival", "publish_derived_tables",
    "paths_to_purchase", "segment_overlap",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, sf_small, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_small), duck(sf_small), sql)


@pytest.mark.parametrize("name", ODD)
def test_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_reports_ordered(spark, sf_small):
    con = duck(sf_small)
    for name in ("churn_risk_users", "reengagement_targets", "revenue_loss_summary", "cohort_revenue_analysis"):
        job, sql = CASES[name]
        assert_same(job(spark, sf_small), con, sql, ordered=True)
    assert os.path.isdir(sf_small)
