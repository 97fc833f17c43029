"""Many past dates from one pass against a separate run for each, and forecasts that must not look ahead."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from churnkit.operators.forecast import Forecasts
from churnkit.operators.history import OUTCOME_DAYS, risk_history
from churnkit.operators.reports import revenue_loss_summary
from churnkit.plans import jobs
from churnkit.plans.warehouse import RetentionWarehouse
from churnkit.sources.inputs import load_raw_inputs

DATED = (("orders_clean", "created_at"), ("events_clean", "event_ts"))


def until(spark, folder, day):
    """The warehouse with nothing dated after ``day``."""
    raw = dict(load_raw_inputs(spark, folder))
    for name, ts in DATED:
        raw[name] = raw[name].where(F.coalesce(F.col(ts).cast("date") <= F.lit(day), F.lit(True)))
    return RetentionWarehouse(spark, raw)


@pytest.mark.parametrize("day", [dt.date(2022, 1, 31), dt.date(2023, 11, 30), dt.date(2024, 6, 30)])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_each_month_equals_a_run_of_its_own(spark, request, folder, day):
    folder = request.getfixturevalue(folder)
    found = {r["segment"]: tuple(r)[2:6] for r in jobs.risk_history(spark, folder).where(F.col("cutoff_date") == day).collect()}
    alone = revenue_loss_summary(until(spark, folder, day).exposed).collect()
    assert found == {r["segment"]: (r["customer_count"], r["total_revenue"], r["total_revenue_at_risk"], r["avg_churn_score"]) for r in alone}


def made_up(spark):
    """Two buyers, worked out by hand: A comes back on the last day that counts, B a day too late."""
    day = lambda text: dt.datetime.fromisoformat(text)
    orders = [
        ("1", "A", "completed", D(100), day("2024-01-10 08:00")), ("2", "B", "completed", D(50), day("2024-01-31 23:59")),
        ("3", "A", "returned", D(-20), day("2024-04-30 23:00")), ("4", "A", "completed", None, day("2024-04-30 23:30")),
        ("5", "B", "completed", D(70), day("2024-05-01 00:00")), ("6", "?", "completed", D(9), day("2024-02-01 00:00")),
    ]
    return (
        spark.createDataFrame([("A",), ("B",), ("C",)], "user_id string"),
        spark.createDataFrame(orders, "order_id string, user_id string, status string, net_amount decimal(18,2), created_at timestamp_ntz"),
        spark.createDataFrame([], "event_id string, user_id string, event_type string, session_id string, event_ts timestamp_ntz, duration_sec double"),
        spark.createDataFrame([(dt.date(2024, 5, 1),)], "snapshot_date date"),
    )


def test_what_followed(spark):
    rows = risk_history(*made_up(spark)).collect()
    by_month = {}
    for r in rows:
        counts = by_month.setdefault(r["cutoff_date"], [0, 0, D(0)])
        counts[0] += r["customer_count"]
        for i, name in ((1, "lapsed_users"), (2, "later_revenue")):
            counts[i] = None if r[name] is None else counts[i] + r[name]
    assert by_month == {
        dt.date(2024, 1, 31): [2, 1, D(-20)],
        dt.date(2024, 2, 29): [2, None, None],
        dt.date(2024, 3, 31): [2, None, None],
        dt.date(2024, 4, 30): [2, None, None],
    }


def test_forecasts_with_few_lessons(spark):
    """Today's forecast knows only buyers who came back, the earlier one has nothing to learn from."""
    forecasts = Forecasts.prepare(*made_up(spark))
    found = lambda days: {(r["user_id"], r["lapsed"], r["lapse_probability"]) for r in forecasts.lapse_probability(days).collect()}
    assert found(0) == {("A", None, 0.0), ("B", None, 0.0)}
    assert found(OUTCOME_DAYS) == {("A", False, 0.5), ("B", False, 0.5)}
    assert all(r["expected_revenue"] == 0 for r in forecasts.expected_revenue(OUTCOME_DAYS).collect())


def test_orders_are_read_once(spark):
    """However many steps need them, since reading means finding repeated keys among all orders."""
    users, orders, events, snapshot = made_up(spark)
    read = spark.sparkContext.accumulator(0)

    def counted(status):
        read.add(1)
        return status

    watched = orders.withColumn("status", F.udf(counted, "string").asNondeterministic()("status"))
    Forecasts.prepare(users, watched, events, snapshot)
    assert read.value == 6


def ranked_right(rows, score, lapsed):
    """Area under the ROC curve: how often a lapsed user has the higher score, ties counting half."""
    order, seen, right, i = sorted((r[score], r[lapsed]) for r in rows), 0, 0.0, 0
    while i < len(order):
        same = [gone for value, gone in order[i:] if value == order[i][0]]
        right += same.count(True) * (seen + same.count(False) / 2)
        seen, i = seen + same.count(False), i + len(same)
    return right / (seen * (len(order) - seen))


def test_forecasts_beat_the_rules_and_never_look_ahead(spark, sf_test):
    wh = RetentionWarehouse.open(spark, sf_test)
    last = wh.snapshot.first()[0] - dt.timedelta(OUTCOME_DAYS)
    forecasts = Forecasts.prepare(wh.users_with(["user_id"]), wh.orders, wh.events, wh.snapshot)
    rows = forecasts.lapse_probability(OUTCOME_DAYS).collect()
    assert len(rows) > 1000 and {r["as_of_date"] for r in rows} == {last}
    assert ranked_right(rows, "lapse_probability", "lapsed") > ranked_right(rows, "churn_score", "lapsed")
    before = forecasts.examples.where(F.col("days_back") == 2 * OUTCOME_DAYS).select(F.avg(F.col("later_revenue").isNull().cast("int"))).first()[0]
    error = lambda value: sum((value(r) - r["lapsed"]) ** 2 for r in rows) / len(rows)
    assert error(lambda r: r["lapse_probability"]) < error(lambda r: before)

    money = forecasts.expected_revenue(OUTCOME_DAYS).collect()
    top = lambda name: sum(r["later_revenue"] for r in sorted(money, key=lambda r: (-r[name], r["user_id"]))[: len(money) // 2])
    assert top("expected_revenue") > top("total_revenue")

    # With everything after that day taken away, the forecasts for it stay the same.
    past = until(spark, sf_test, last)
    snapshot = wh.snapshot
    alone = Forecasts.prepare(past.users_with(["user_id"]), past.orders, past.events, snapshot)
    same = {r["user_id"]: r["lapse_probability"] for r in alone.lapse_probability(OUTCOME_DAYS).collect()}
    assert same == pytest.approx({r["user_id"]: r["lapse_probability"] for r in rows}, abs=0.02)
