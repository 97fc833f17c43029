"""Declared schemas of the warehouse inputs and the money/score types.

Inputs are always read against these declarations, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SCORE = T.DecimalType(9, 2)

USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("last_login_at", T.TimestampNTZType()),
        T.StructField("is_active", T.LongType()),
        T.StructField("lifetime_value", MONEY),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("net_amount", MONEY),
        T.StructField("quantity", T.LongType()),
        T.StructField("discount_pct", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("payment_method", T.StringType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("duration_sec", T.DoubleType()),
    ]
)

QUERY_LOG = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("is_error", T.BooleanType()),
    ]
)

# Input table name -> (schema, primary key column).
INPUTS: dict[str, tuple[T.StructType, str]] = {
    "users_clean": (USERS, "user_id"),
    "orders_clean": (ORDERS, "order_id"),
    "events_clean": (EVENTS, "event_id"),
}

ALL_TABLES: dict[str, T.StructType] = {
    "users_clean": USERS,
    "orders_clean": ORDERS,
    "events_clean": EVENTS,
    "query_log": QUERY_LOG,
}
