"""Per-user recency, frequency, monetary and engagement features.

Orders and events are reduced to one row per user *before* any join, so a user
with millions of events never fans out, and every aggregate is decomposable
(counts, sums, min/max), which lets Spark combine map-side: a hot account costs
one partial row per task, not one task holding all its rows. The snapshot date
is a one-row global aggregate joined by broadcast.

All inputs here are key-enforced tables (see ``operators.keys``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.config import DEFAULT_CONFIG, RetentionConfig
from churnkit.functions.numeric import exact_sum_double

ORDER_COLUMNS = ["order_id", "user_id", "status", "net_amount", "created_at"]
EVENT_COLUMNS = ["event_id", "user_id", "event_type", "session_id", "event_ts", "duration_sec"]
PROFILE_COLUMNS = ["user_id", "created_at", "plan", "country", "channel", "is_active", "lifetime_value"]
COHORT_COLUMNS = ["user_id", "cohort_month", "plan", "country", "channel", "is_active", "reported_ltv"]


def snapshot_anchor(orders: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: the calendar date of the latest order whose status is exactly the snapshot status.

    Orders of unknown or NULL users count. NULL when there is no such order.
    """
    return orders.where(F.col("status") == cfg.snapshot_status).agg(
        F.max("created_at").cast("date").alias("snapshot_date")
    )


def _with_snapshot(df: DataFrame, snapshot: DataFrame) -> DataFrame:
    # The snapshot is a global aggregate: exactly one row, safe to broadcast.
    return df.crossJoin(F.broadcast(snapshot))


def order_aggregates(
    orders: DataFrame, users: DataFrame, snapshot: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One pass over qualifying orders: RFM, cadence and status counts per user.

    Enforced orders have unique ids, so the distinct order count is a row count.
    Whether a user is known is a per-user test, so orders are reduced to one
    row per user first and only those rows meet the users table: the join
    never sees a hot buyer's orders, only one row for them.
    """
    day = F.col("created_at").cast("date")
    per_user = (
        orders.where(F.col("status").isin(*cfg.qualifying_statuses))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("frequency"),
            F.sum("net_amount").cast(schemas.MONEY).alias("total_revenue"),
            # Money sums are exact decimals; the mean divides that exact sum once.
            F.try_divide(F.sum("net_amount").cast("double"), F.count("net_amount").cast("double")).alias(
                "avg_order_value"
            ),
            F.min(day).alias("first_order_date"),
            F.max(day).alias("last_order_date"),
            F.count_if(F.col("status") == cfg.returned_status).alias("return_count"),
            F.count_if(F.col("status") == cfg.cancelled_status).alias("cancel_count"),
        )
        .join(users.select("user_id"), "user_id", "left_semi")
    )
    return (
        _with_snapshot(per_user, snapshot)
        .withColumn(
            "recency_days", F.datediff("snapshot_date", "last_order_date").cast("long")
        )
        .withColumn(
            "avg_order_gap_days",
            F.when(
                F.col("frequency") > 1,
                F.datediff("last_order_date", "first_order_date").cast("double")
                / (F.col("frequency") - 1).cast("double"),
            ),
        )
        .drop("snapshot_date")
    )


def order_rfm(agg: DataFrame) -> DataFrame:
    return agg.select(
        "user_id",
        "frequency",
        "total_revenue",
        "avg_order_value",
        "first_order_date",
        "last_order_date",
        "recency_days",
    )


def order_cadence(agg: DataFrame) -> DataFrame:
    return agg.select("user_id", "frequency", "avg_order_gap_days")


def order_status_counts(agg: DataFrame) -> DataFrame:
    return agg.select("user_id", "return_count", "cancel_count")


def event_engagement(events: DataFrame, snapshot: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per distinct ``user_id`` of all events (unknown and NULL users included).

    Event types match exactly; other types count only in ``total_events``.
    """
    per_user = events.groupBy("user_id").agg(
        F.count("*").alias("total_events"),
        F.count_distinct("session_id").alias("total_sessions"),
        exact_sum_double("duration_sec").alias("total_time_sec"),
        F.count_if(F.col("event_type") == cfg.purchase_event).alias("purchase_events"),
        F.count_if(F.col("event_type") == cfg.cart_event).alias("cart_events"),
        F.count_if(F.col("event_type") == cfg.pageview_event).alias("pageview_events"),
        F.max(F.col("event_ts").cast("date")).alias("last_event_date"),
    )
    return (
        _with_snapshot(per_user, snapshot)
        .withColumn("days_since_event", F.datediff("snapshot_date", "last_event_date").cast("long"))
        .drop("snapshot_date")
    )


def month_label(ts: Column) -> Column:
    """``yyyy-MM`` of a zoneless timestamp, built from its fields (no time zone involved)."""
    return F.concat(F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(ts).cast("string"), 2, "0"))


def user_cohorts(users: DataFrame) -> DataFrame:
    """Signup month (``yyyy-MM``) and the profile columns the scores carry, as stored."""
    return users.select(
        "user_id",
        month_label(F.col("created_at")).alias("cohort_month"),
        "plan",
        "country",
        "channel",
        "is_active",
        F.col("lifetime_value").alias("reported_ltv"),
    )


def user_features(
    users: DataFrame,
    orders: DataFrame,
    events: DataFrame,
    cfg: RetentionConfig = DEFAULT_CONFIG,
    snapshot: DataFrame | None = None,
) -> DataFrame:
    """One feature row per enforced user, with the warehouse's defaults.

    A default replaces both a missing aggregate row and a NULL value.
    """
    snap = snapshot if snapshot is not None else snapshot_anchor(orders, cfg)
    orders_agg = order_aggregates(orders, users, snap, cfg)
    events_agg = event_engagement(events, snap, cfg)
    missing = cfg.missing_days
    joined = user_cohorts(users).join(orders_agg, "user_id", "left").join(events_agg, "user_id", "left")
    return joined.select(
        *COHORT_COLUMNS,
        F.coalesce("recency_days", F.lit(missing).cast("long")).alias("recency_days"),
        F.coalesce("frequency", F.lit(0).cast("long")).alias("frequency"),
        F.coalesce("total_revenue", F.lit(0).cast(schemas.MONEY)).alias("total_revenue"),
        F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
        "last_order_date",
        "first_order_date",
        F.coalesce("avg_order_gap_days", F.lit(float(missing))).alias("avg_order_gap_days"),
        F.coalesce("return_count", F.lit(0).cast("long")).alias("return_count"),
        F.coalesce("cancel_count", F.lit(0).cast("long")).alias("cancel_count"),
        F.coalesce("total_events", F.lit(0).cast("long")).alias("total_events"),
        F.coalesce("total_sessions", F.lit(0).cast("long")).alias("total_sessions"),
        F.coalesce("total_time_sec", F.lit(0.0)).alias("total_time_sec"),
        F.coalesce("purchase_events", F.lit(0).cast("long")).alias("purchase_events"),
        F.coalesce("cart_events", F.lit(0).cast("long")).alias("cart_events"),
        F.coalesce("pageview_events", F.lit(0).cast("long")).alias("pageview_events"),
        "last_event_date",
        F.coalesce("days_since_event", F.lit(missing).cast("long")).alias("days_since_event"),
    )
