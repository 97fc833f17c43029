"""Running queries and buyers' cases, worked out by hand or against brute force. All rows are made up for the tests."""

import datetime as dt
import random

import pytest

from churnkit.functions.ranking import running_totals
from churnkit.operators.concurrency import query_concurrency
from churnkit.operators.survival import buyer_cases, lapse_survival

LOG = "query_id long, ts timestamp_ntz, pattern string, latency_ms double, is_error boolean"


def at(text):
    return dt.datetime.fromisoformat(f"2024-01-{text}")


def test_running_totals_cross_partitions(spark):
    values = {random.Random(1).randrange(10**9) * 7 + i % 7: i % 5 - 2 for i in range(500)}
    rows = spark.createDataFrame(list(values.items()), "at long, change int").repartition(6)
    got = {r["at"]: (r["total"], r["next"]) for r in running_totals(rows, "at", "change", "total", "next", 9).collect()}
    order, total = sorted(values), 0
    for here, following in zip(order, [*order[1:], None]):
        total += values[here]
        assert got[here] == (total, following)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_queries_past_midnight_and_end_to_end(spark, zone):
    rows = [
        (1, at("01 23:59:59"), "a", 2_000.0),  # until one second past midnight
        (2, at("01 23:59:59.5"), "b", 1_000.0),  # half a second past it
        (3, at("02 12:00:00"), "a", 1_000.0),
        (4, at("02 12:00:01"), None, 1_000.0),  # starts as the one before it ends
        (4, at("02 12:00:01"), None, 1_000.0),  # delivered twice
        (5, at("04 00:00:00"), "a", 0.0005),  # rounds up to one microsecond
        (6, at("05 00:00:00"), "a", 0.0004),  # rounds down to nothing
        (7, at("05 00:00:00"), "a", None), (8, at("05 00:00:00"), "a", float("inf")), (9, at("05 00:00:00"), "a", float("nan")),
        (10, at("07 12:00:00"), "a", 86_400_000.0 * 2),  # two whole days
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = query_concurrency(spark.createDataFrame([(*r, False) for r in rows], LOG)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(map(tuple, found)) == [
        (dt.date(2024, 1, 1), 2, at("01 23:59:59.5"), 1.0),
        (dt.date(2024, 1, 2), 2, at("02 00:00:00"), 3.0),
        (dt.date(2024, 1, 4), 1, at("04 00:00:00"), 0.000001),
        (dt.date(2024, 1, 7), 1, at("07 12:00:00"), 43_200.0),
        (dt.date(2024, 1, 8), 1, at("08 00:00:00"), 86_400.0),
        (dt.date(2024, 1, 9), 1, at("09 00:00:00"), 43_200.0),
    ]


def test_open_and_tied_cases(spark):
    """Ten-day lapses up to 31 January: two lapse together, one is open on that day, and one comes back too late."""
    days = {"A": [1, 5], "B": [1, 11, 12, 25], "C": [1, 5, 31], "D": [28], "E": [17]}
    rows = [(f"{u}{d}", u, "completed", None, at(f"{d:02} 09:00")) for u, ds in days.items() for d in ds]
    rows += [("late", "D", "completed", None, dt.datetime(2024, 2, 5)), ("pending", "A", "pending", None, at("10 09:00")), ("undated", "A", "completed", None, None)]
    orders = spark.createDataFrame(rows, "order_id string, user_id string, status string, net_amount decimal(18,2), created_at timestamp_ntz")
    snapshot = spark.createDataFrame([(dt.date(2024, 1, 31),)], "snapshot_date date")
    cases = buyer_cases(orders, snapshot, lapse_days=10)
    assert sorted(map(tuple, cases.collect())) == [("A", 14, True), ("B", 21, True), ("C", 14, True), ("D", 3, False), ("E", 10, True)]
    users = spark.createDataFrame([(u, None) for u in "ABCDE"], "user_id string, plan string")
    found = [tuple(r) for r in lapse_survival(users, cases).orderBy("case_days").collect()]
    assert [r[:5] for r in found] == [(None, 3, 5, 0, 1), (None, 10, 4, 1, 0), (None, 14, 3, 2, 0), (None, 21, 1, 1, 0)]
    assert [r[5] for r in found] == pytest.approx([1, 3 / 4, 1 / 4, 0])
