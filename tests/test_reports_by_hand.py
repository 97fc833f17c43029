"""Reports over a few rows, with results worked out by hand. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from churnkit.operators import querylog, reports


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_purchase_funnel(spark):
    rows = [
        ("e1", "all steps", "page_view", at("2024-01-31 12:00")),
        ("e2", "all steps", "add_to_cart", at("2024-02-01 12:00")),
        ("e3", "all steps", "purchase", at("2024-02-01 12:00")),  # at the same instant counts
        ("e3", "all steps", "purchase", at("2024-02-01 12:00")),  # delivered again
        ("e4", "too late", "page_view", at("2024-01-01 00:00")),
        ("e5", "too late", "add_to_cart", at("2024-01-31 00:00")),  # 30 days later to the instant
        ("e6", "bought first", "purchase", at("2024-01-02 00:00")),
        ("e7", "bought first", "page_view", at("2024-01-02 00:00")),
        ("e8", "bought first", "add_to_cart", at("2024-01-03 00:00")),
        ("e9", "no view", "add_to_cart", at("2024-01-03 00:00")),
        ("e10", "other spelling", "Page_View", at("2024-01-03 00:00")),
        ("e11", None, "page_view", at("2024-01-03 00:00")),
        ("e12", "undated", "page_view", None),
        ("e13", "only looks", "page_view", at("2024-03-05 00:00")),
    ]
    events = spark.createDataFrame(rows, "event_id string, user_id string, event_type string, event_ts timestamp_ntz")
    assert [tuple(r) for r in reports.purchase_funnel(events).collect()] == [
        ("2024-01", 3, 2, 1, D("66.67"), D("50.00")),
        ("2024-03", 1, 0, 0, D("0.00"), None),
    ]
    assert reports.purchase_funnel(events.limit(0)).count() == 0


def test_ltv_gap_audit(spark):
    users = [("a", D("10.00")), ("b", D("10.01")), ("c", None), ("d", D("-5.00")), ("e", D("0.00"))]
    users = spark.createDataFrame(users, "user_id string, lifetime_value decimal(18,2)")
    revenue = spark.createDataFrame([("a", D("10.00")), ("b", D("10.00")), ("c", D("7.00"))], "user_id string, total_revenue decimal(18,2)")
    audit = reports.ltv_gap_audit(users, revenue)
    assert {r["user_id"]: (r["total_revenue"], r["ltv_gap"], r["finding"]) for r in audit.collect()} == {
        "a": (D("10.00"), D("0.00"), "agrees"),
        "b": (D("10.00"), D("0.01"), "reported_higher"),
        "c": (D("7.00"), None, "missing"),
        "d": (D("0.00"), D("-5.00"), "reported_lower"),
        "e": (D("0.00"), D("0.00"), "agrees"),
    }
    assert dict(audit.dtypes)["ltv_gap"] == "decimal(19,2)"
    tolerant = reports.ltv_gap_audit(users, revenue, allowed_gap="5.00")
    assert {r["finding"] for r in tolerant.collect()} == {"agrees", "missing"}


def test_anomalies_of_billions_of_queries_a_day(spark):
    volumes = [10**9 + 10**6 * (i % 2) for i in range(7)] + [5 * 10**9]
    days = [("p", dt.date(2024, 1, 1 + i), v) for i, v in enumerate(volumes)]
    found = querylog.volume_anomalies(spark.createDataFrame(days, "pattern string, day date, volume long")).orderBy("day").collect()
    assert [r["is_anomaly"] for r in found] == [False] * 7 + [True]
    assert round(found[-1]["history_stddev"]) == 534522  # 10**6 * sqrt(2 / 7)
