"""Explainable weighted churn score.

Each feature is normalised by its 95th percentile over scored users, capped at
100 and (for frequency, revenue and events) inverted so that higher always
means riskier. Sub-scores are rounded to cents of a point, halves away from
zero, with integer arithmetic on exact decimals; the weighted sum of the
rounded sub-scores is rounded again. The bounds are a one-row table joined by
broadcast; scoring itself is a narrow projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.config import ACTIVE, AT_RISK, CHURNED, DEFAULT_CONFIG, HIGH_RISK, RetentionConfig
from churnkit.functions.numeric import INTEGRAL, dec, hundredths_to_score
from churnkit.functions.quantiles import Quantile, exact_percentiles

# Bounds are exact decimals of this scale (see functions.quantiles).
BOUND_SCALE = 13
_BOUND_UNIT = 10**BOUND_SCALE

FEATURE_BOUNDS = {
    "recency_days": "p95_recency",
    "frequency": "p95_frequency",
    "total_revenue": "p95_revenue",
    "total_events": "p95_events",
}


def scored_users(features: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Feature rows with a dated qualifying order (recency below the missing-days default)."""
    return features.where(F.col("recency_days") < cfg.missing_days)


def exact_bounds(features: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG, by: Sequence[str] = ()) -> DataFrame:
    """One row: exact interpolated percentiles of the four features over scored users (decimals).

    With ``by``, such as a cut-off date, one row per group of these columns; groups must be few.
    """
    scored = scored_users(features, cfg)
    qs = [Quantile(name, F.col(col), cfg.bound_percentile) for col, name in FEATURE_BOUNDS.items()]
    return exact_percentiles(scored, qs, by, few_groups=True)


def percentile_bounds(features: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row with ``p95_recency``, ``p95_frequency``, ``p95_revenue``, ``p95_events`` as doubles."""
    b = exact_bounds(features, cfg)
    return b.select(*[F.col(name).cast("double").alias(name) for name in FEATURE_BOUNDS.values()])


def _with_terms(bounds: DataFrame) -> DataFrame:
    """``bounds`` with what scoring needs of each bound ``b``; the same for all users, so worked out once.

    For a feature value ``x``, ``100 * (100 x / b)`` is the fraction ``2 n / 2 d`` of integral decimals with
    ``2 n = x * _by_`` and ``2 d = _width_``, a positive number (NULL if the bound is 0). As a double it is
    about ``x * _rate_``.
    """
    cols = []
    for name in FEATURE_BOUNDS.values():
        den = (F.col(name) * _BOUND_UNIT).cast(INTEGRAL)
        size = F.nullif(F.abs(den), F.lit(0).cast(INTEGRAL))
        factor = dec(2 * 10 ** (4 + BOUND_SCALE))
        cols += [
            F.try_divide(F.lit(10000.0), F.col(name).cast("double")).alias(f"_rate_{name}"),
            F.when(den < 0, -factor).otherwise(factor).alias(f"_by_{name}"),
            size.alias(f"_half_{name}"),
            (size * 2).cast(INTEGRAL).alias(f"_width_{name}"),
            (size * 20000).cast(INTEGRAL).alias(f"_cap_{name}"),
            (size * 20001).cast(INTEGRAL).alias(f"_top_{name}"),
        ]
    return bounds.select("*", *cols)


def _clear_score(b: str) -> str:
    """Hundredths of ``min(100, q)``, rounded, wherever a double leaves no doubt about them; else NULL.

    In this range the double is off by less than 1e-10, so only values next to a half are
    in doubt. Dividing long decimals takes far more time than all the rest of the scoring.
    """
    return (
        f"CASE WHEN _near_{b} >= 10001 THEN 10000 "
        f"WHEN _near_{b} > -20000 AND abs(_near_{b} - floor(_near_{b}) - 0.5D) > 1e-6D THEN least(10000, floor(_near_{b} + 0.5D)) END"
    )


def _capped_score(b: str) -> Column:
    """Hundredths of ``R(min(100, q))`` where ``100 q`` is the fraction of bound ``b``."""
    return F.expr(
        f"coalesce({_clear_score(b)}, CASE WHEN _n_{b} >= _cap_{b} THEN 10000 "
        f"WHEN _n_{b} >= 0 THEN (_n_{b} + _half_{b}) div _width_{b} "
        f"ELSE -((_half_{b} - _n_{b}) div _width_{b}) END)"
    )


def _inverted_score(b: str) -> Column:
    """Hundredths of ``R(max(0, 100 - min(100, q)))`` where ``100 q`` is the fraction of bound ``b``.

    Below the cap ``100 - q`` is positive, so rounding half away from zero is
    ``floor(10000 - n/d + 1/2) = (20001 d - 2 n) div (2 d)``.
    """
    return F.expr(
        f"coalesce(10000 - {_clear_score(b)}, CASE WHEN _n_{b} >= _cap_{b} THEN 0 ELSE (_top_{b} - _n_{b}) div _width_{b} END)"
    )


def normalized_scores(
    features: DataFrame, bounds: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG, by: Sequence[str] = ()
) -> DataFrame:
    """Scored users with their features and the four sub-scores (``decimal(9,2)``).

    ``bounds`` is the exact bounds table from ``exact_bounds`` with the same ``by``. The
    fractions are projected once as columns and the rounding step refers to them by
    name, which keeps the generated code small.
    """
    scored, terms = scored_users(features, cfg), F.broadcast(_with_terms(bounds))
    scored = scored.join(terms, list(by)) if by else scored.crossJoin(terms)
    fractions = []
    for x, b in FEATURE_BOUNDS.items():
        fractions.append((F.col(x).cast("double") * F.col(f"_rate_{b}")).alias(f"_near_{b}"))
        fractions.append((F.col(x) * F.col(f"_by_{b}")).cast(INTEGRAL).alias(f"_n_{b}"))
    scores = {
        "recency_score": _capped_score("p95_recency"),
        "frequency_score": _inverted_score("p95_frequency"),
        "monetary_score": _inverted_score("p95_revenue"),
        "activity_score": _inverted_score("p95_events"),
    }
    cols = [hundredths_to_score(score, schemas.SCORE).alias(name) for name, score in scores.items()]
    return scored.select("*", *fractions).select(*features.columns, *cols)


def churn_score_column(cfg: RetentionConfig = DEFAULT_CONFIG) -> Column:
    """Weighted sum of the rounded sub-scores, rounded to two places (NULL if any is NULL)."""
    weighted = (
        F.col("recency_score") * dec(cfg.weight_recency)
        + F.col("frequency_score") * dec(cfg.weight_frequency)
        + F.col("monetary_score") * dec(cfg.weight_monetary)
        + F.col("activity_score") * dec(cfg.weight_activity)
    )
    return F.round(weighted, 2).cast(schemas.SCORE)


def segment_column(score: Column, cfg: RetentionConfig = DEFAULT_CONFIG) -> Column:
    """Four-way label; lower bounds inclusive; a NULL score is Active."""
    return (
        F.when(score >= dec(cfg.churned_from), CHURNED)
        .when(score >= dec(cfg.high_risk_from), HIGH_RISK)
        .when(score >= dec(cfg.at_risk_from), AT_RISK)
        .otherwise(ACTIVE)
    )


CHURN_SCORE_COLUMNS = [
    "user_id",
    "plan",
    "country",
    "total_revenue",
    "recency_days",
    "frequency",
    "avg_order_value",
    "total_events",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "activity_score",
    "churn_score",
    "segment",
]


def score_features(
    features: DataFrame, bounds: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG, by: Sequence[str] = ()
) -> DataFrame:
    """Scored users with every feature column, the sub-scores, churn score and segment."""
    scored = normalized_scores(features, bounds, cfg, by).withColumn("churn_score", churn_score_column(cfg))
    return scored.withColumn("segment", segment_column(F.col("churn_score"), cfg))


def churn_scores(
    features: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG, bounds: DataFrame | None = None
) -> DataFrame:
    """The stored churn_scores table: one row per scored user."""
    b = bounds if bounds is not None else exact_bounds(features, cfg)
    return score_features(features, b, cfg).select(*CHURN_SCORE_COLUMNS)


def churn_segments(scores: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """user_id, churn_score and its segment label."""
    return scores.select("user_id", "churn_score", segment_column(F.col("churn_score"), cfg).alias("segment"))


SUB_SCORES = ["recency_score", "frequency_score", "monetary_score", "activity_score"]
