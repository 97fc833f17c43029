"""Reference SQL (DuckDB dialect) for the storage, publication and export jobs.

What these jobs return is fixed by the queries they store or publish, so the
statements are compositions of the warehouse reference SQL.
"""

from __future__ import annotations

from churnkit.operators import warehouse_sql as w

_REPORTS = {
    "churn_risk_users": w.CHURN_RISK_USERS_SQL,
    "vip_customers": w.VIP_CUSTOMERS_SQL,
    "reengagement_targets": w.REENGAGEMENT_TARGETS_SQL,
    "revenue_loss_summary": w.REVENUE_LOSS_SUMMARY_SQL,
    "cohort_revenue_analysis": w.COHORT_REVENUE_ANALYSIS_SQL,
}
_TABLES = {
    "user_features": w.USER_FEATURES_SQL,
    "churn_scores": w.CHURN_SCORES_SQL,
    "revenue_at_risk": w.REVENUE_AT_RISK_SQL,
}


def _counts(queries: dict[str, str], label: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {label}, count(*) AS row_count FROM ({sql})" for name, sql in queries.items()
    )


CLUSTERED_WRITE_SQL = w.REVENUE_AT_RISK_SQL

REGISTER_VIEWS_SQL = _counts(_REPORTS, "view_name")

MATERIALIZE_LAYER_SQL = _counts(_TABLES, "table_name")

WAREHOUSE_REFRESH_SQL = _counts({**_TABLES, **_REPORTS}, "relation")

_LOOKUPS = {
    "user_features": ("user_id", "total_revenue"),
    "churn_scores": ("churn_score", "segment"),
    "revenue_at_risk": ("global_priority_rank", "recommended_action"),
}
PUBLISH_DERIVED_TABLES_SQL = " UNION ALL ".join(
    f"""(WITH t AS ({_TABLES[name]})
    SELECT '{name}' AS table_name, '{column}' AS lookup_column, count(*) AS row_count, CAST(max({column}) AS VARCHAR) AS top_value,
           (SELECT count(*) FROM t WHERE {column} = (SELECT max({column}) FROM t)) AS match_count FROM t)"""
    for name, columns in _LOOKUPS.items()
    for column in columns
)

EXPORT_SUMMARY_CSV_SQL = f"SELECT * FROM ({w.REVENUE_LOSS_SUMMARY_SQL}) ORDER BY segment"

EXPORT_RISK_CSV_SQL = w._with(*w._ALL) + """,
top AS (
  SELECT r.user_id FROM revenue_at_risk r JOIN users_e u USING (user_id)
  WHERE r.segment IN ('High Risk', 'At Risk', 'Churned') AND r.recommended_action != 'Ignore'
  ORDER BY r.global_priority_rank LIMIT 100)
SELECT r.user_id, r.plan, r.country, r.total_revenue, r.recency_days, r.frequency, r.avg_order_value,
       r.total_events, s.days_since_event, s.recency_score, s.frequency_score, s.monetary_score,
       s.activity_score, r.churn_score, r.segment, r.revenue_at_risk, r.potential_recovery_value,
       r.global_priority_rank, r.revenue_tier, r.recommended_action, u.name, u.email
FROM top JOIN revenue_at_risk r USING (user_id) JOIN scored_seg s USING (user_id) JOIN users_e u USING (user_id)
ORDER BY r.global_priority_rank"""

LOAD_INPUTS_FROM_CSV_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written, count(*) AS rows_read, 0 AS rows_unmatched FROM {t}"
    for t in ("users_clean", "orders_clean", "events_clean")
)

ENSURE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, true AS existed, count(*) AS row_count FROM {t}"
    for t in ("users_clean", "orders_clean", "events_clean")
)
