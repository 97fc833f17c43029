"""Scores: worked out once for all reports, and exact where a double can't tell how to round."""

from decimal import ROUND_HALF_UP, Decimal as D

from churnkit.operators import scoring
from churnkit.plans.warehouse import REPORT_NAMES, RetentionWarehouse

FEATURES = "user_id string, recency_days long, frequency long, total_revenue decimal(18,2), total_events long"


def test_reports_read_stored_scores(spark, sf_small):
    wh = RetentionWarehouse.open(spark, sf_small)
    for name in REPORT_NAMES:
        plan = spark._jvm.PythonSQLUtils.explainString(wh.report(name)._jdf.queryExecution(), "extended")
        assert "p95_" not in plan, name  # the bounds are needed only where scores are worked out


def test_halves_round_away_from_zero(spark):
    """Bounds of 80000 put every fourth value next to a half, others at and beyond the cap or below zero."""
    values = [-160001, -20, -12, -4, -3, 0, 1, 3, 4, 5, 12, 20, 79995, 79996, 79997, 80000, 80001, 10**9]
    users = spark.createDataFrame([(str(v), v, v, D(v), v) for v in values if v < 9999] + [(str(v), 0, v, D(v), v) for v in values if v >= 9999], FEATURES)
    for bound in (D(80000), D(-80000), D("80000.0000000000001"), D("79999.9999999999999"), D(0)):
        names = list(scoring.FEATURE_BOUNDS.values())
        bounds = spark.createDataFrame([(bound,) * 4], ", ".join(f"{n} decimal(38,13)" for n in names))
        rows = scoring.normalized_scores(users, bounds).collect()
        assert len(rows) == len(values)
        for r in rows:
            share = lambda x: min(D(100), 100 * D(x) / bound)
            cents = lambda x: x.quantize(D("0.01"), ROUND_HALF_UP)
            wanted = (None, None) if bound == 0 else (cents(share(r["recency_days"])), cents(max(D(0), 100 - share(r["frequency"]))))
            assert (r["recency_score"], r["frequency_score"]) == wanted, (bound, r)
            assert r["monetary_score"] == r["activity_score"] == r["frequency_score"]
