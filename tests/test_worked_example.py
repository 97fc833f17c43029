"""A six-user example worked out by hand from the scoring rules.

The rows are made up for the test. A few odd rows are mixed in that the rules
must ignore: a later re-export of a user with another plan, a user row without
id, a re-delivered event, and orders whose status is only almost a qualifying
one.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.operators import reports
from churnkit.plans.warehouse import RetentionWarehouse


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


USERS = [
    ("U1", "u1@x.test", "One", "UK", "Pro", "organic", 30, ts("2022-01-15 10:00"), None, 1, D("10.00")),
    ("U2", "u2@x.test", "Two", "USA", "Free", "paid", 31, ts("2022-01-20 10:00"), None, 1, D("10.00")),
    ("U3", None, "Three", None, "Free", "paid", 32, ts("2022-01-31 10:00"), None, 0, D("10.00")),
    ("U4", "u4@x.test", "Four", "India", "Starter", "organic", 33, ts("2022-02-10 10:00"), None, 1, D("10.00")),
    ("U5", "u5@x.test", "Five", "UAE", "Free", "referral", 34, None, None, 1, D("10.00")),
    ("U6", "u6@x.test", "Six", "UK", "Free", "organic", 35, ts("2022-01-05 10:00"), None, 1, D("10.00")),
    # Later re-export of U2 with another plan: the first stored row wins.
    ("U2", "U2@X.TEST", "Two", "USA", "Pro", "paid", 31, ts("2022-01-20 10:00"), None, 1, D("10.00")),
    (None, "ghost@x.test", "Ghost", "UK", "Pro", "paid", 1, None, None, 1, None),
]

ORDERS = [
    ("O1", "U1", "completed", D("30000.00"), ts("2024-06-30 18:00")),
    ("O2", "U1", "completed", D("15000.00"), ts("2024-06-10 00:00")),
    ("O3", "U1", "completed", D("4000.00"), ts("2024-05-31 00:00")),
    ("O4", "U1", "returned", D("1000.00"), ts("2024-07-02 00:00")),
    ("O5", "U2", "completed", D("10000.00"), ts("2023-05-27 00:00")),
    ("O6", "U3", "cancelled", D("100.00"), ts("2023-05-27 00:00")),
    ("O7", "U4", "completed", D("15000.00"), ts("2023-12-13 00:00")),
    ("O8", "U4", "completed", D("5000.00"), ts("2023-11-13 00:00")),
    ("O9", "U5", "completed", D("5000.00"), ts("2023-09-04 00:00")),
    ("O10", "U6", "pending", D("999.00"), ts("2024-07-10 00:00")),
    ("O11", "U9", "completed", D("50.00"), ts("2024-01-01 00:00")),
    # Near-miss statuses: neither the snapshot nor the features may count them.
    ("O12", "U4", "Completed", D("777.00"), ts("2024-07-05 00:00")),
    ("O13", "U4", "completed ", D("777.00"), ts("2024-07-06 00:00")),
    # Exact re-delivery of O5.
    ("O5", "U2", "completed", D("10000.00"), ts("2023-05-27 00:00")),
]

EVENTS = [
    ("E1", "U1", "page_view", "a", ts("2024-06-29 08:00"), 10.0),
    ("E2", "U1", "add_to_cart", "a", ts("2024-06-29 08:05"), 20.0),
    ("E3", "U1", "purchase", "b", ts("2024-06-30 09:00"), 30.0),
    ("E4", "U1", "login", None, ts("2024-07-01 09:00"), None),
    ("E5", "U4", "page_view", "c", ts("2024-06-20 09:00"), 5.0),
    ("E5", "U4", "page_view", "c", ts("2024-06-20 09:00"), 5.0),
    ("E6", "U5", "page_view", "d", ts("2024-06-20 09:00"), 5.0),
    ("E7", "U6", "page_view", "e", ts("2024-06-20 09:00"), 5.0),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    users = spark.createDataFrame(USERS, schemas.USERS)
    order_rows = [(o, u, "cat", s, amt, amt, 1, 0.0, t, None, "card") for o, u, s, amt, t in ORDERS]
    orders = spark.createDataFrame(order_rows, schemas.ORDERS)
    event_rows = [(e, u, ty, se, "web", "/p", t, d) for e, u, ty, se, t, d in EVENTS]
    events = spark.createDataFrame(event_rows, schemas.EVENTS)
    for name, df in (("users_clean", users), ("orders_clean", orders), ("events_clean", events)):
        df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return RetentionWarehouse.open(spark, str(folder))


def by_user(df):
    return {r["user_id"]: r for r in df.collect()}


def test_snapshot_and_bounds(warehouse):
    assert warehouse.snapshot.collect()[0]["snapshot_date"] == dt.date(2024, 6, 30)
    from churnkit.operators.scoring import percentile_bounds

    b = percentile_bounds(warehouse.features).collect()[0]
    assert (b["p95_recency"], b["p95_frequency"], b["p95_revenue"], b["p95_events"]) == (400.0, 3.6, 44000.0, 3.4)


def test_features(warehouse):
    f = by_user(warehouse.features)
    assert set(f) == {"U1", "U2", "U3", "U4", "U5", "U6"}
    u1 = f["U1"]
    assert (u1["recency_days"], u1["frequency"], u1["total_revenue"], u1["total_events"]) == (-2, 4, D("50000.00"), 4)
    assert (u1["total_sessions"], u1["total_time_sec"], u1["days_since_event"], u1["return_count"]) == (2, 60.0, -1, 1)
    assert u1["avg_order_gap_days"] == pytest.approx(32 / 3)
    assert f["U4"]["avg_order_gap_days"] == 30.0
    assert f["U4"]["total_events"] == 1
    assert f["U2"]["plan"] == "Free"
    assert f["U6"]["recency_days"] == 9999 and f["U6"]["frequency"] == 0


EXPECTED = {
    # user: sub-scores, score, segment, at risk, recovery, global rank, tier, action
    "U1": (("-0.50", "0.00", "0.00", "0.00"), "-0.20", "Active", "-100.00", "-25.00", 5, "Platinum", "Upsell"),
    "U2": (("100.00", "72.22", "77.27", "100.00"), "88.51", "Churned", "8851.00", "2212.75", 2, "Silver", "Win_Back"),
    "U3": (("100.00", "72.22", "99.77", "100.00"), "93.01", "Churned", "93.01", "23.25", 4, "Bronze", "Ignore"),
    "U4": (("50.00", "44.44", "54.55", "70.59"), "52.61", "At Risk", "10522.00", "2630.50", 1, "Gold", "Retain"),
    "U5": (("75.00", "72.22", "88.64", "70.59"), "76.37", "High Risk", "3818.50", "954.63", 3, "Silver", "Retain_Urgent"),
}


def test_scores_and_risk(warehouse):
    scores = by_user(warehouse.scores)
    risk = by_user(warehouse.risk)
    assert set(scores) == set(EXPECTED)
    for user, (subs, score, seg, at_risk, recovery, rank, tier, action) in EXPECTED.items():
        s = scores[user]
        got = tuple(str(s[c]) for c in ("recency_score", "frequency_score", "monetary_score", "activity_score"))
        assert got == subs, user
        assert (str(s["churn_score"]), s["segment"]) == (score, seg), user
        r = risk[user]
        assert (str(r["revenue_at_risk"]), str(r["potential_recovery_value"])) == (at_risk, recovery), user
        assert (r["global_priority_rank"], r["revenue_tier"], r["recommended_action"]) == (rank, tier, action), user
    in_segment = {u: r["priority_rank_in_segment"] for u, r in risk.items()}
    assert in_segment["U2"] == 1 and in_segment["U3"] == 2


def test_reports(warehouse):
    top = [r["user_id"] for r in warehouse.report("churn_risk_users").collect()]
    assert top == ["U4", "U2", "U5"]
    assert [r["user_id"] for r in warehouse.report("reengagement_targets").collect()] == ["U2"]
    vip = warehouse.report("vip_customers").collect()
    assert [(r["user_id"], r["revenue_rank"]) for r in vip] == [("U1", 1)]
    threshold = reports.vip_threshold(warehouse.features).collect()[0]
    assert threshold["vip_threshold"] == 32000.0 and threshold["paying_users"] == 5
    summary = warehouse.report("revenue_loss_summary").collect()
    assert [r["segment"] for r in summary] == ["At Risk", "Churned", "High Risk", "Active"]
    churned = summary[1]
    assert (churned["customer_count"], str(churned["total_revenue"]), str(churned["total_revenue_at_risk"])) == (
        2,
        "10100.00",
        "8944.01",
    )
    assert (str(churned["avg_churn_score"]), str(churned["total_potential_recovery"])) == ("90.76", "2236.00")
    assert str(churned["avg_customer_revenue"]) == "5050.00"
    cohorts = [
        (r["cohort_month"], r["plan"], r["cohort_size"], str(r["churn_rate_pct"]))
        for r in warehouse.report("cohort_revenue_analysis").collect()
    ]
    assert cohorts == [("2022-01", "Free", 2, "100.00"), ("2022-01", "Pro", 1, "0.00"), ("2022-02", "Starter", 1, "0.00")]


def test_unscored_and_future(warehouse):
    un = reports.unscored_users(warehouse.features, warehouse.snapshot).collect()
    assert [(r["user_id"], r["reason"]) for r in un] == [("U6", "no_orders")]
    fut = {r["user_id"] for r in reports.future_activity_audit(warehouse.features, warehouse.snapshot).collect()}
    assert fut == {"U1"}
    out_of_range = {r["user_id"]: r["cause"] for r in reports.score_range_audit(warehouse.scores).collect()}
    assert out_of_range == {"U1": "negative_recency"}


def test_segment_cuts(spark):
    from churnkit.operators.scoring import churn_segments

    rows = [(f"S{i}", D(v)) for i, v in enumerate(["34.99", "35", "59.99", "60", "79.99", "80", "-3"])] + [("SN", None)]
    df = spark.createDataFrame(rows, "user_id string, churn_score decimal(9,2)")
    got = {r["user_id"]: r["segment"] for r in churn_segments(df).collect()}
    assert [got[f"S{i}"] for i in range(7)] == ["Active", "At Risk", "At Risk", "High Risk", "High Risk", "Churned", "Active"]
    assert got["SN"] == "Active"


def test_equal_exposure_ties_go_to_smaller_user(spark):
    from churnkit.operators.risk import priority_ranks

    rows = [("B", "Active", D("100.00"), D("10.00")), ("A", "Active", D("100.00"), D("10.00")), ("C", "Active", None, None)]
    df = spark.createDataFrame(rows, "user_id string, segment string, total_revenue decimal(18,2), churn_score decimal(9,2)")
    got = {r["user_id"]: r["global_priority_rank"] for r in priority_ranks(df).collect()}
    assert got == {"A": 1, "B": 2, "C": 3}


def test_no_events_makes_every_score_null(spark, tmp_path):
    users = spark.createDataFrame(USERS[:6], schemas.USERS)
    order_rows = [(o, u, "cat", s, amt, amt, 1, 0.0, t, None, "card") for o, u, s, amt, t in ORDERS]
    folder = tmp_path / "noevents"
    users.write.parquet(str(folder / "users_clean.parquet"))
    spark.createDataFrame(order_rows, schemas.ORDERS).write.parquet(str(folder / "orders_clean.parquet"))
    spark.createDataFrame([], schemas.EVENTS).write.parquet(str(folder / "events_clean.parquet"))
    wh = RetentionWarehouse.open(spark, str(folder))
    rows = wh.risk.select("churn_score", "segment", "recommended_action").collect()
    assert len(rows) == 5
    assert all(r["churn_score"] is None and r["segment"] == "Active" and r["recommended_action"] == "Upsell" for r in rows)
    assert wh.scores.where(F.col("activity_score").isNotNull()).count() == 0
