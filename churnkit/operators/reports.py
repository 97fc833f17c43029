"""Business reports over features, scores and revenue at risk.

Top-k lists cut first and join contact details afterwards, so the lookup join
touches at most k rows. Means and rates are
rounded with exact integer arithmetic. Grouped reports aggregate partially on
the map side, so a segment holding half of all users is still one small row
per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.config import (
    ACTIVE,
    AT_RISK,
    CHURNED,
    DEFAULT_CONFIG,
    HIGH_RISK,
    IGNORE,
    RETAIN_URGENT,
    WIN_BACK,
    RetentionConfig,
)
from churnkit.functions.numeric import INTEGRAL, dec, hundredths_to_score, ratio_round_half_away
from churnkit.functions.quantiles import Quantile, approx_percentiles, exact_percentiles
from churnkit.functions.ranking import dense_ranks, row_numbers
from churnkit.operators.features import month_label
from churnkit.operators.scoring import FEATURE_BOUNDS, scored_users


def mean_round2(total: Column, count: Column, to) -> Column:
    """Exact mean of two-place decimals, rounded to two places half away from zero."""
    return hundredths_to_score(ratio_round_half_away((total * dec(100)).cast(INTEGRAL), count), to)


def with_contacts(listed: DataFrame, users: DataFrame) -> DataFrame:
    """``listed`` with the name and email of its users."""
    return listed.join(users.select("user_id", "name", "email"), "user_id")


CHURN_RISK_USER_COLUMNS = [
    "rank",
    "user_id",
    "name",
    "email",
    "plan",
    "country",
    "segment",
    "churn_score",
    "total_revenue",
    "revenue_at_risk",
    "potential_recovery_value",
    "recommended_action",
    "recency_days",
    "frequency",
    "avg_order_value",
    "revenue_tier",
]


def churn_risk_users(risk: DataFrame, users: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """The highest-priority actionable at-risk users with contact details, by global rank.

    ``rank`` is the global priority rank assigned before filtering, so it has gaps.
    """
    actionable = risk.where(
        F.col("segment").isin(HIGH_RISK, AT_RISK, CHURNED) & (F.col("recommended_action") != IGNORE)
    )
    top = actionable.orderBy("global_priority_rank").limit(cfg.top_risk_limit)
    joined = with_contacts(top, users)
    return joined.withColumn("rank", F.col("global_priority_rank")).select(*CHURN_RISK_USER_COLUMNS).orderBy("rank")


def vip_threshold(features: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: paying users (revenue > 0) and the exact percentile of their revenue."""
    paying = features.where(F.col("total_revenue") > 0)
    pct = exact_percentiles(paying, [Quantile("vip_threshold", F.col("total_revenue"), cfg.vip_percentile)])
    count = paying.agg(F.count("*").alias("paying_users"))
    return count.crossJoin(pct).select("paying_users", F.col("vip_threshold").cast("double").alias("vip_threshold"))


VIP_COLUMNS = [
    "user_id",
    "name",
    "email",
    "plan",
    "country",
    "total_revenue",
    "frequency",
    "avg_order_value",
    "recency_days",
    "total_events",
    "churn_score",
    "segment",
    "revenue_rank",
]


def vip_customers(
    features: DataFrame, scores: DataFrame, users: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Active users at or above the revenue percentile of paying users, densely ranked by revenue."""
    paying = features.where(F.col("total_revenue") > 0)
    threshold = exact_percentiles(paying, [Quantile("_threshold", F.col("total_revenue"), cfg.vip_percentile)])
    vips = (
        scores.where(F.col("segment") == ACTIVE)
        .crossJoin(F.broadcast(threshold))
        .where(F.col("total_revenue") >= F.col("_threshold"))
        .drop("_threshold")
    )
    ranked = dense_ranks(vips, "total_revenue", "revenue_rank")
    profile = users.select("user_id", "name", "email", F.col("plan").alias("_u_plan"), F.col("country").alias("_u_country"))
    return (
        ranked.join(profile, "user_id")
        .withColumn("plan", F.col("_u_plan"))
        .withColumn("country", F.col("_u_country"))
        .select(*VIP_COLUMNS)
        .orderBy(F.col("total_revenue").desc(), "user_id")
    )


REENGAGEMENT_COLUMNS = [
    "user_id",
    "name",
    "email",
    "plan",
    "country",
    "total_revenue",
    "recency_days",
    "churn_score",
    "revenue_at_risk",
    "potential_recovery_value",
    "recommended_action",
]


def reengagement_targets(risk: DataFrame, users: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Churned users worth winning back, by recoverable value (ties: smaller user_id)."""
    order = [F.col("potential_recovery_value").desc_nulls_last(), F.col("user_id").asc()]
    targets = risk.where((F.col("segment") == CHURNED) & (F.col("recommended_action") == WIN_BACK))
    top = targets.orderBy(*order).limit(cfg.reengagement_limit)
    return with_contacts(top, users).select(*REENGAGEMENT_COLUMNS).orderBy(*order)


def revenue_loss_summary(risk: DataFrame) -> DataFrame:
    """Executive KPIs per segment, by revenue at risk descending."""
    agg = risk.groupBy("segment").agg(
        F.count("*").alias("customer_count"),
        F.sum("total_revenue").alias("_revenue"),
        F.sum("revenue_at_risk").alias("_at_risk"),
        F.sum("churn_score").alias("_score_sum"),
        F.count("churn_score").alias("_score_n"),
        F.sum("potential_recovery_value").alias("_recovery"),
    )
    return agg.select(
        "segment",
        "customer_count",
        F.round("_revenue", 2).cast(schemas.MONEY).alias("total_revenue"),
        F.round("_at_risk", 2).cast(schemas.MONEY).alias("total_revenue_at_risk"),
        mean_round2(F.col("_score_sum"), F.col("_score_n"), schemas.SCORE).alias("avg_churn_score"),
        F.round("_recovery", 2).cast(schemas.MONEY).alias("total_potential_recovery"),
        mean_round2(F.col("_revenue"), F.col("customer_count"), schemas.MONEY).alias("avg_customer_revenue"),
    ).orderBy(F.col("total_revenue_at_risk").desc_nulls_last(), "segment")


def cohort_revenue_analysis(scored: DataFrame) -> DataFrame:
    """Per (signup month, plan) of scored users: size, revenue, mean score, churn rate.

    ``scored`` holds one row per scored user with ``cohort_month``, ``plan``,
    ``total_revenue``, ``churn_score`` and ``segment``.
    """
    agg = (
        scored.where(F.col("cohort_month").isNotNull())
        .groupBy("cohort_month", "plan")
        .agg(
            F.count("*").alias("cohort_size"),
            F.sum("total_revenue").alias("_revenue"),
            F.sum("churn_score").alias("_score_sum"),
            F.count("churn_score").alias("_score_n"),
            F.count_if(F.col("segment") == CHURNED).alias("churned_users"),
            F.count_if(F.col("segment") == ACTIVE).alias("active_users"),
        )
    )
    rate = hundredths_to_score(
        ratio_round_half_away(F.col("churned_users").cast(INTEGRAL) * dec(10000), F.col("cohort_size")),
        schemas.SCORE,
    )
    return agg.select(
        "cohort_month",
        "plan",
        "cohort_size",
        mean_round2(F.col("_revenue"), F.col("cohort_size"), schemas.MONEY).alias("avg_revenue"),
        F.round("_revenue", 2).cast(schemas.MONEY).alias("total_revenue"),
        mean_round2(F.col("_score_sum"), F.col("_score_n"), schemas.SCORE).alias("avg_churn_score"),
        "churned_users",
        "active_users",
        rate.alias("churn_rate_pct"),
    ).orderBy(F.col("cohort_month").asc_nulls_first(), F.col("plan").asc_nulls_first())


def segment_top_targets(risk: DataFrame, users: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG, n: int | None = None) -> DataFrame:
    """The ``n`` highest-exposure users of every segment, with contact details."""
    size = cfg.segment_call_list_size if n is None else n
    top = risk.where(F.col("priority_rank_in_segment") <= size)
    return (
        with_contacts(top, users)
        .select(
            "segment",
            "priority_rank_in_segment",
            "user_id",
            "name",
            "email",
            "churn_score",
            "revenue_at_risk",
            "potential_recovery_value",
            "recommended_action",
        )
        .orderBy("segment", "priority_rank_in_segment")
    )


def action_queue(risk: DataFrame, users: DataFrame, action: str = RETAIN_URGENT) -> DataFrame:
    """Work queue for one recommended action, in global priority order, with contacts."""
    queue = risk.where(F.col("recommended_action") == action).select(
        "user_id",
        "global_priority_rank",
        "segment",
        "revenue_at_risk",
        "potential_recovery_value",
        "revenue_tier",
    )
    numbered = row_numbers(queue, [F.col("global_priority_rank").asc()], "queue_position")
    return (
        with_contacts(numbered, users)
        .select(
            "queue_position",
            "user_id",
            "global_priority_rank",
            "segment",
            "revenue_at_risk",
            "potential_recovery_value",
            "revenue_tier",
            "name",
            "email",
        )
        .orderBy("queue_position")
    )


def unscored_users(features: DataFrame, snapshot: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Users with a feature row but no score, and why."""
    missing = features.where(F.col("recency_days") == cfg.missing_days).crossJoin(F.broadcast(snapshot))
    reason = (
        F.when(F.col("snapshot_date").isNull(), "no_snapshot")
        .when(F.col("frequency") == 0, "no_orders")
        .otherwise("no_dated_order")
    )
    return missing.select(
        "user_id", reason.alias("reason"), "frequency", "total_events", "cohort_month", "plan"
    )


def future_activity_audit(features: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Users whose last order or event falls after the snapshot (negative day counts)."""
    return (
        features.where((F.col("recency_days") < 0) | (F.col("days_since_event") < 0))
        .crossJoin(F.broadcast(snapshot))
        .select(
            "user_id", "recency_days", "days_since_event", "last_order_date", "last_event_date", "snapshot_date"
        )
    )


def score_range_audit(scores: DataFrame) -> DataFrame:
    """Scored users with a churn score or sub-score outside 0..100, with the cause."""
    cols = ["recency_score", "frequency_score", "monetary_score", "activity_score", "churn_score"]
    out_of_range = None
    for c in cols:
        cond = (F.col(c) < 0) | (F.col(c) > 100)
        out_of_range = cond if out_of_range is None else (out_of_range | cond)
    cause = (
        F.when(F.col("recency_days") < 0, "negative_recency")
        .when(F.col("total_revenue") < 0, "negative_revenue")
        .otherwise("other")
    )
    return scores.where(F.coalesce(out_of_range, F.lit(False))).select(
        "user_id", "recency_days", "total_revenue", "recency_score", "monetary_score", "churn_score", cause.alias("cause")
    )


def feature_quantiles_approx(features: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG, accuracy: int = 10000) -> DataFrame:
    """Approximate score bounds and VIP threshold from mergeable sketches (rank error n/accuracy)."""
    scored = scored_users(features, cfg)
    names = {
        "recency_days": "approx_p95_recency",
        "frequency": "approx_p95_frequency",
        "total_revenue": "approx_p95_revenue",
        "total_events": "approx_p95_events",
    }
    assert set(names) == set(FEATURE_BOUNDS)
    bounds = approx_percentiles(
        scored, [Quantile(out, F.col(c), cfg.bound_percentile) for c, out in names.items()], accuracy=accuracy
    )
    paying = features.where(F.col("total_revenue") > 0)
    vip = approx_percentiles(
        paying, [Quantile("approx_p85_paying_revenue", F.col("total_revenue"), cfg.vip_percentile)], accuracy=accuracy
    )
    return bounds.crossJoin(vip)


RISK_EXPORT_COLUMNS = [
    "user_id",
    "plan",
    "country",
    "total_revenue",
    "recency_days",
    "frequency",
    "avg_order_value",
    "total_events",
    "days_since_event",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "activity_score",
    "churn_score",
    "segment",
    "revenue_at_risk",
    "potential_recovery_value",
    "global_priority_rank",
    "revenue_tier",
    "recommended_action",
    "name",
    "email",
]


def risk_export_rows(top_users: DataFrame, risk: DataFrame, scored: DataFrame) -> DataFrame:
    """The top-risk users in the wide export layout.

    ``top_users`` is the churn_risk_users report (a bounded top-k list), so both
    lookups join at most that many rows. Day counts and sub-scores come from the
    scored features, the rest from revenue_at_risk, contacts from the report.
    """
    top = F.broadcast(top_users.select("user_id", "name", "email"))
    detail = scored.select(
        "user_id", "days_since_event", "recency_score", "frequency_score", "monetary_score", "activity_score"
    )
    return (
        top.join(risk, "user_id")
        .join(detail, "user_id")
        .select(*RISK_EXPORT_COLUMNS)
    )


def channel_performance(scored: DataFrame) -> DataFrame:
    """Per acquisition channel: scored users, revenue, revenue at risk, mean score and churn rate.

    Computed from the scored feature rows (which carry the channel), so no join
    is needed; a NULL channel is its own group. Ordered by revenue at risk.
    """
    at_risk = F.round(F.col("total_revenue") * F.col("churn_score") * dec("0.01"), 2).cast(schemas.MONEY)
    agg = scored.groupBy("channel").agg(
        F.count("*").alias("scored_users"),
        F.sum("total_revenue").alias("_revenue"),
        F.sum(at_risk).alias("_at_risk"),
        F.sum("churn_score").alias("_score_sum"),
        F.count("churn_score").alias("_score_n"),
        F.count_if(F.col("segment") == CHURNED).alias("churned_users"),
    )
    rate = hundredths_to_score(
        ratio_round_half_away(F.col("churned_users").cast(INTEGRAL) * dec(10000), F.col("scored_users")),
        schemas.SCORE,
    )
    return agg.select(
        "channel",
        "scored_users",
        F.col("_revenue").cast(schemas.MONEY).alias("total_revenue"),
        F.col("_at_risk").cast(schemas.MONEY).alias("total_revenue_at_risk"),
        mean_round2(F.col("_score_sum"), F.col("_score_n"), schemas.SCORE).alias("avg_churn_score"),
        "churned_users",
        rate.alias("churn_rate_pct"),
    ).orderBy(F.col("total_revenue_at_risk").desc_nulls_last(), F.col("channel").asc_nulls_first())


def cohort_retention(users: DataFrame, orders: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of each signup cohort with a qualifying order N months after the signup month.

    Orders are first reduced to distinct (user, order month) pairs, combined
    map-side, so the join with users sees at most one row per user and month.
    ``months_since_signup`` is negative for orders dated before the recorded signup.
    """
    def month_index(c: Column) -> Column:
        return F.year(c) * 12 + F.month(c)

    active = (
        orders.where(F.col("status").isin(*cfg.qualifying_statuses) & F.col("created_at").isNotNull())
        .select("user_id", month_index(F.col("created_at")).alias("_order_month"))
        .distinct()
    )
    cohorts = users.where(F.col("created_at").isNotNull()).select(
        "user_id",
        month_label(F.col("created_at")).alias("cohort_month"),
        month_index(F.col("created_at")).alias("_signup_month"),
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    by_offset = (
        active.join(cohorts, "user_id")
        .groupBy("cohort_month", (F.col("_order_month") - F.col("_signup_month")).alias("months_since_signup"))
        .agg(F.count("*").alias("active_users"))
    )
    pct = hundredths_to_score(
        ratio_round_half_away(F.col("active_users").cast(INTEGRAL) * dec(10000), F.col("cohort_size")), schemas.SCORE
    )
    return (
        by_offset.join(sizes, "cohort_month")
        .select(
            "cohort_month",
            F.col("months_since_signup").cast("long"),
            "cohort_size",
            "active_users",
            pct.alias("retention_pct"),
        )
        .orderBy("cohort_month", "months_since_signup")
    )


def score_drivers(scored: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per segment: scored users, mean churn score and the mean weighted part of each sub-score.

    The four parts of a user add up to the unrounded churn score, so the means
    show which factor drives risk in each segment. Means are exact and rounded
    to two places, halves away from zero; NULL scores are skipped.
    """
    parts = {
        "recency_part": F.col("recency_score") * dec(cfg.weight_recency),
        "frequency_part": F.col("frequency_score") * dec(cfg.weight_frequency),
        "monetary_part": F.col("monetary_score") * dec(cfg.weight_monetary),
        "activity_part": F.col("activity_score") * dec(cfg.weight_activity),
    }
    aggs = [F.count("*").alias("scored_users"), F.sum("churn_score").alias("_score_sum"), F.count("churn_score").alias("_score_n")]
    for name, expr in parts.items():
        aggs += [F.sum(expr).alias(f"_{name}_sum"), F.count(expr).alias(f"_{name}_n")]
    agg = scored.groupBy("segment").agg(*aggs)

    def mean4(total: str, count: str) -> Column:
        # Weighted parts carry four decimals: hundredths = round(total * 10^4 / (100 * count)).
        h = ratio_round_half_away((F.col(total) * dec(10000)).cast(INTEGRAL), F.col(count) * 100)
        return hundredths_to_score(h, schemas.SCORE)

    return agg.select(
        "segment",
        "scored_users",
        mean_round2(F.col("_score_sum"), F.col("_score_n"), schemas.SCORE).alias("avg_churn_score"),
        *[mean4(f"_{name}_sum", f"_{name}_n").alias(f"avg_{name}") for name in parts],
    ).orderBy("segment")


def segment_migration(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Users per (previous segment, current segment) between two scorings.

    ``current`` and ``previous`` hold ``user_id`` and ``segment`` of scored users.
    A NULL segment on one side means the user was not scored at that time. The
    full outer join is on a unique user key, so it is an even user-level shuffle.
    """
    now = current.select("user_id", F.col("segment").alias("current_segment"))
    before = previous.select("user_id", F.col("segment").alias("previous_segment"))
    return (
        before.join(now, "user_id", "full_outer")
        .groupBy("previous_segment", "current_segment")
        .agg(F.count("*").alias("users"))
        .orderBy(F.col("previous_segment").asc_nulls_first(), F.col("current_segment").asc_nulls_first())
    )


def return_rate_by_category(orders: DataFrame, users: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per product category: qualifying orders of known users, revenue, return and cancel rates.

    Categories compare exactly as stored (a NULL category is its own group).
    Orders are first reduced to one row per (user, category), combined
    map-side, so the known-user join sees one row per buyer and category, never
    a hot buyer's individual orders.
    """
    per_buyer = (
        orders.where(F.col("status").isin(*cfg.qualifying_statuses))
        .groupBy("user_id", "category")
        .agg(
            F.count("*").alias("_orders"),
            F.sum("net_amount").alias("_revenue"),
            F.count_if(F.col("status") == cfg.returned_status).alias("_returned"),
            F.count_if(F.col("status") == cfg.cancelled_status).alias("_cancelled"),
        )
        .join(users.select("user_id"), "user_id", "left_semi")
    )
    agg = per_buyer.groupBy("category").agg(
        F.sum("_orders").alias("orders"),
        F.sum("_revenue").cast(schemas.MONEY).alias("revenue"),
        F.sum("_returned").alias("returned_orders"),
        F.sum("_cancelled").alias("cancelled_orders"),
    )

    def pct(count: str) -> Column:
        return hundredths_to_score(
            ratio_round_half_away(F.col(count).cast(INTEGRAL) * dec(10000), F.col("orders")), schemas.SCORE
        )

    return agg.select(
        "category",
        "orders",
        "revenue",
        "returned_orders",
        "cancelled_orders",
        pct("returned_orders").alias("return_rate_pct"),
        pct("cancelled_orders").alias("cancel_rate_pct"),
    ).orderBy(F.col("orders").desc(), F.col("category").asc_nulls_first())


def ltv_gap_audit(users: DataFrame, revenue: DataFrame, allowed_gap: str = "0.00") -> DataFrame:
    """Per user, the reported lifetime value against the revenue of their orders.

    ``revenue`` holds ``user_id`` and ``total_revenue`` of users with qualifying
    orders; others count as 0. Gaps of up to ``allowed_gap`` agree.
    """
    total = F.coalesce("total_revenue", F.lit(0).cast(schemas.MONEY))
    gap, allowed = F.col("ltv_gap"), dec(allowed_gap)
    finding = (
        F.when(gap.isNull(), "missing")
        .when(gap > allowed, "reported_higher")
        .when(gap < -allowed, "reported_lower")
        .otherwise("agrees")
    )
    return (
        users.join(revenue, "user_id", "left")
        .select("user_id", F.col("lifetime_value").alias("reported_ltv"), total.alias("total_revenue"))
        .withColumn("ltv_gap", F.col("reported_ltv") - F.col("total_revenue"))
        .withColumn("finding", finding)
    )


def purchase_funnel(events: DataFrame, days: int = 30) -> DataFrame:
    """Per month of a user's first page view: how many went on to the cart and to a purchase.

    Steps count within ``days`` times 24 hours of the first view, a purchase only
    from the first cart step on. Re-delivered events change no earliest or latest
    time, so they need not be removed. Events without user or time are left out.
    """
    of_type = lambda name: F.when(F.col("event_type") == name, F.col("event_ts"))
    steps = events.where(
        F.col("event_id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("event_ts").isNotNull()
        & F.col("event_type").isin("page_view", "add_to_cart", "purchase")
    ).select("user_id", "event_type", "event_ts")
    first_views = steps.groupBy("user_id").agg(F.min(of_type("page_view")).alias("first_view")).where("first_view is not null")
    until = F.col("first_view") + F.make_dt_interval(F.lit(days))
    later = (
        steps.where("event_type <> 'page_view'")
        .join(first_views, "user_id")
        .where((F.col("event_ts") >= F.col("first_view")) & (F.col("event_ts") < until))
        .groupBy("user_id")
        .agg(F.min(of_type("add_to_cart")).alias("carted"), F.max(of_type("purchase")).alias("purchased"))
    )

    def pct(part: str, whole: str) -> Column:
        rate = ratio_round_half_away(F.col(part).cast(INTEGRAL) * dec(10000), F.col(whole))
        return F.when(F.col(whole) > 0, hundredths_to_score(rate, schemas.SCORE))

    return (
        first_views.join(later, "user_id", "left")
        .groupBy(month_label(F.col("first_view")).alias("view_month"))
        .agg(
            F.count("*").alias("viewers"),
            F.count("carted").alias("carted_users"),
            F.count_if(F.col("purchased") >= F.col("carted")).alias("purchased_users"),
        )
        .withColumn("cart_rate_pct", pct("carted_users", "viewers"))
        .withColumn("purchase_rate_pct", pct("purchased_users", "carted_users"))
        .orderBy("view_month")
    )
