"""Reference SQL (DuckDB dialect) for the input audits and typed loads."""

from __future__ import annotations

from churnkit.operators.warehouse_sql import ENFORCED_CTES

LOAD_USERS_SQL = "SELECT * FROM users_clean"
LOAD_ORDERS_SQL = "SELECT * FROM orders_clean"
LOAD_EVENTS_SQL = "SELECT * FROM events_clean"
LOAD_QUERY_LOG_SQL = "SELECT * FROM query_log"


def _key_violations(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, count(*) AS row_count,
       count(DISTINCT t) AS distinct_rows
FROM (SELECT {key}, t FROM {table} t) x
GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""


PK_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        _key_violations("users_clean", "user_id"),
        _key_violations("orders_clean", "order_id"),
        _key_violations("events_clean", "event_id"),
    ]
)

FK_ORPHANS_SQL = "WITH " + ENFORCED_CTES + """
SELECT 'orders_clean' AS table_name, order_id AS row_key, user_id FROM orders_e
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users_e)
UNION ALL
SELECT 'events_clean', event_id, user_id FROM events_e
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users_e)"""

_COLUMNS = {
    "users_clean": [
        ("user_id", True), ("email", True), ("name", True), ("country", True), ("plan", True),
        ("channel", True), ("age", False), ("created_at", False), ("last_login_at", False),
        ("is_active", False), ("lifetime_value", False),
    ],
    "orders_clean": [
        ("order_id", True), ("user_id", True), ("category", True), ("status", True), ("amount", False),
        ("net_amount", False), ("quantity", False), ("discount_pct", False), ("created_at", False),
        ("delivered_at", False), ("payment_method", True),
    ],
    "events_clean": [
        ("event_id", True), ("user_id", True), ("event_type", True), ("session_id", True),
        ("platform", True), ("page", True), ("event_ts", False), ("duration_sec", False),
    ],
}


def _completeness(table: str) -> str:
    parts = []
    for col, is_text in _COLUMNS[table]:
        empty = (
            f"count(*) FILTER (WHERE regexp_full_match({col}, '[ \\t\\n\\r\\f\\x0B]*'))" if is_text else "0"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {col} IS NULL) AS null_count, CAST({empty} AS BIGINT) AS empty_count "
            f"FROM {table}"
        )
    return " UNION ALL ".join(parts)


COLUMN_NULL_AUDIT_SQL = " UNION ALL ".join(_completeness(t) for t in _COLUMNS)

VALUE_DOMAIN_AUDIT_SQL = """
SELECT 'orders_clean' AS table_name, 'status' AS column_name, status AS value, count(*) AS row_count,
       coalesce(status IN ('completed', 'returned', 'cancelled'), false) AS recognized
FROM orders_clean GROUP BY status
UNION ALL
SELECT 'events_clean', 'event_type', event_type, count(*),
       coalesce(event_type IN ('purchase', 'add_to_cart', 'page_view'), false)
FROM events_clean GROUP BY event_type"""

FILL_PLACEHOLDERS_SQL = "WITH " + ENFORCED_CTES + """
SELECT user_id, coalesce(email, 'unknown@placeholder.com') AS email, name,
       coalesce(country, 'Unknown') AS country, plan, channel, age, created_at, last_login_at, is_active,
       lifetime_value
FROM users_e"""


def _outcomes(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, outcome, row_count FROM (
  SELECT 'kept' AS outcome, count(DISTINCT {key}) AS row_count FROM {table}
  UNION ALL SELECT 'null_key', count(*) FILTER (WHERE {key} IS NULL) FROM {table}
  UNION ALL SELECT 'duplicate_key', count({key}) - count(DISTINCT {key}) FROM {table}) WHERE row_count > 0"""


CLEAN_LAYER_BUILD_SQL = " UNION ALL ".join(
    [_outcomes("users_clean", "user_id"), _outcomes("orders_clean", "order_id"), _outcomes("events_clean", "event_id")]
)
