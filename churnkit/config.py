"""Business parameters of the retention model.

Every weight, cut-off and limit the scoring uses lives in one frozen object so a
team can change a threshold in one place and every job picks it up. The defaults
are the warehouse's published rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class RetentionConfig:
    """Parameters of features, scores, risk and reports.

    Statuses and event types are matched exactly (case and spaces count).
    Money thresholds and weights are ``Decimal`` so arithmetic stays exact.
    """

    # Order statuses that count toward recency, frequency and revenue.
    qualifying_statuses: tuple[str, ...] = ("completed", "returned", "cancelled")
    # The status whose latest order date anchors the analysis.
    snapshot_status: str = "completed"
    returned_status: str = "returned"
    cancelled_status: str = "cancelled"

    # Event types counted as funnel steps.
    purchase_event: str = "purchase"
    cart_event: str = "add_to_cart"
    pageview_event: str = "page_view"

    # Defaults for users without orders or events.
    missing_days: int = 9999

    # Percentile used to normalise the four sub-scores.
    bound_percentile: Decimal = Decimal("0.95")

    # Sub-score weights: recency, frequency, monetary, activity.
    weight_recency: Decimal = Decimal("0.40")
    weight_frequency: Decimal = Decimal("0.25")
    weight_monetary: Decimal = Decimal("0.20")
    weight_activity: Decimal = Decimal("0.15")

    # Segment cut-offs on the rounded churn score (lower bounds, inclusive).
    churned_from: Decimal = Decimal("80")
    high_risk_from: Decimal = Decimal("60")
    at_risk_from: Decimal = Decimal("35")

    # Revenue tiers (lower bounds, inclusive).
    platinum_from: Decimal = Decimal("50000")
    gold_from: Decimal = Decimal("20000")
    silver_from: Decimal = Decimal("5000")

    # Churned users with at least this revenue are worth winning back.
    win_back_min_revenue: Decimal = Decimal("10000")
    # Share of the exposure a retention action is expected to recover.
    recovery_rate: Decimal = Decimal("0.25")

    # VIP cut-off: percentile of revenue over paying users.
    vip_percentile: Decimal = Decimal("0.85")

    # Report sizes.
    top_risk_limit: int = 100
    reengagement_limit: int = 500
    segment_call_list_size: int = 20

    # Labels.
    segment_labels: tuple[str, str, str, str] = field(
        default=("Churned", "High Risk", "At Risk", "Active")
    )


DEFAULT_CONFIG = RetentionConfig()

# Segment and action labels, as the reports spell them.
CHURNED = "Churned"
HIGH_RISK = "High Risk"
AT_RISK = "At Risk"
ACTIVE = "Active"

UPSELL = "Upsell"
RETAIN = "Retain"
RETAIN_URGENT = "Retain_Urgent"
WIN_BACK = "Win_Back"
IGNORE = "Ignore"
MONITOR = "Monitor"

PLATINUM = "Platinum"
GOLD = "Gold"
SILVER = "Silver"
BRONZE = "Bronze"

# Placeholders the exports show for missing contact fields.
EMAIL_PLACEHOLDER = "unknown@placeholder.com"
COUNTRY_PLACEHOLDER = "Unknown"
