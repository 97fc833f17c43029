"""Revenue at risk, priority ranks, revenue tiers and recommended actions.

Exposure is ``total_revenue * churn_score / 100`` computed exactly in decimals;
the stored money values round it to cents, and both ranks order by the
unrounded exposure. Ranks are assigned by the distributed row-number helper so
no single task ever holds all scored users or a whole segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.config import (
    ACTIVE,
    AT_RISK,
    BRONZE,
    CHURNED,
    DEFAULT_CONFIG,
    GOLD,
    HIGH_RISK,
    IGNORE,
    MONITOR,
    PLATINUM,
    RETAIN,
    RETAIN_URGENT,
    SILVER,
    UPSELL,
    WIN_BACK,
    RetentionConfig,
)
from churnkit.functions.numeric import dec
from churnkit.functions.ranking import global_and_group_row_numbers


def exposure_column() -> Column:
    """Unrounded revenue exposure (exact decimal); NULL when the score is NULL."""
    return F.col("total_revenue") * F.col("churn_score") * dec("0.01")


def revenue_exposure(scores: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue at risk and recoverable value per scored user, rounded half away from zero."""
    exposure = exposure_column()
    return scores.select(
        "user_id",
        "total_revenue",
        "churn_score",
        F.round(exposure, 2).cast(schemas.MONEY).alias("revenue_at_risk"),
        F.round(exposure * dec(cfg.recovery_rate), 2).cast(schemas.MONEY).alias("potential_recovery_value"),
    )


def priority_order() -> list[Column]:
    """Exposure descending (NULL last), then user_id ascending."""
    return [F.col("_exposure").desc_nulls_last(), F.col("user_id").asc()]


def priority_ranks(scores: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Global and within-segment ranks by exposure; ties go to the smaller user_id."""
    base = scores.select("user_id", "segment", exposure_column().alias("_exposure"))
    ranked = global_and_group_row_numbers(
        base, priority_order(), "global_priority_rank", "segment", "priority_rank_in_segment", num_partitions
    )
    return ranked.select("user_id", "segment", "global_priority_rank", "priority_rank_in_segment")


def revenue_tier_column(cfg: RetentionConfig = DEFAULT_CONFIG) -> Column:
    rev = F.col("total_revenue")
    return (
        F.when(rev >= dec(cfg.platinum_from), PLATINUM)
        .when(rev >= dec(cfg.gold_from), GOLD)
        .when(rev >= dec(cfg.silver_from), SILVER)
        .otherwise(BRONZE)
    )


def revenue_tiers(scores: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    return scores.select("user_id", "total_revenue", revenue_tier_column(cfg).alias("revenue_tier"))


def action_column(cfg: RetentionConfig = DEFAULT_CONFIG) -> Column:
    seg = F.col("segment")
    return (
        F.when(seg == ACTIVE, UPSELL)
        .when(seg == AT_RISK, RETAIN)
        .when(seg == HIGH_RISK, RETAIN_URGENT)
        .when((seg == CHURNED) & (F.col("total_revenue") >= dec(cfg.win_back_min_revenue)), WIN_BACK)
        .when(seg == CHURNED, IGNORE)
        .otherwise(MONITOR)
    )


def recommended_actions(scores: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    return scores.select("user_id", "segment", "total_revenue", action_column(cfg).alias("recommended_action"))


REVENUE_AT_RISK_COLUMNS = [
    "user_id",
    "plan",
    "country",
    "segment",
    "churn_score",
    "total_revenue",
    "recency_days",
    "frequency",
    "avg_order_value",
    "total_events",
    "revenue_at_risk",
    "potential_recovery_value",
    "priority_rank_in_segment",
    "global_priority_rank",
    "revenue_tier",
    "recommended_action",
]


def exposed_users(scores: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """revenue_at_risk without its ranks, for reports that need no global sort."""
    exposure = exposure_column()
    return scores.select(
        "user_id",
        "plan",
        "country",
        "segment",
        "churn_score",
        "total_revenue",
        "recency_days",
        "frequency",
        "avg_order_value",
        "total_events",
        F.round(exposure, 2).cast(schemas.MONEY).alias("revenue_at_risk"),
        F.round(exposure * dec(cfg.recovery_rate), 2).cast(schemas.MONEY).alias("potential_recovery_value"),
        revenue_tier_column(cfg).alias("revenue_tier"),
        action_column(cfg).alias("recommended_action"),
        exposure.alias("_exposure"),
    )


def revenue_at_risk(
    scores: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG, num_partitions: int | None = None
) -> DataFrame:
    """The stored revenue_at_risk table: one row per scored user."""
    ranked = global_and_group_row_numbers(
        exposed_users(scores, cfg), priority_order(), "global_priority_rank", "segment", "priority_rank_in_segment", num_partitions
    )
    return ranked.select(*REVENUE_AT_RISK_COLUMNS)
