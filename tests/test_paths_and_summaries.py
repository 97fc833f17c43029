"""Paths to a purchase by hand, and answers from stored summaries against the rows themselves."""

from __future__ import annotations

import datetime
import random

from churnkit.operators import summaries
from churnkit.operators.paths import paths_to_purchase

EVENT = "event_id string, session_id string, event_ts timestamp_ntz, event_type string"
QUERY = "query_id long, ts timestamp_ntz, pattern string, latency_ms double, is_error boolean"
START = datetime.datetime(2024, 4, 29, 12)


def visits(spark, *sessions):
    """Made-up sessions, each a list of event types a minute apart."""
    rows = [
        (f"e{s}-{i:05}", f"s{s}", START + datetime.timedelta(minutes=i), kind)
        for s, kinds in enumerate(sessions)
        for i, kind in enumerate(kinds)
    ]
    return spark.createDataFrame(rows, EVENT)


def found_paths(df):
    return {tuple(s for s in r[:5] if s is not None): tuple(r[5:]) for r in df.collect()}


def test_paths_by_hand(spark):
    events = visits(spark, ["view", "cart", "purchase", "view"], ["cart", "view"], ["purchase"], ["view", None])
    assert found_paths(paths_to_purchase(events)) == {
        ("view",): (3, 1, 1 / 3),
        ("cart",): (2, 1, 0.5),
        ("view", "cart"): (1, 1, 1.0),
        ("cart", "view"): (2, 0, 0.0),
        ("view", "view"): (1, 0, 0.0),
        ("view", "cart", "view"): (1, 0, 0.0),
    }
    assert set(found_paths(paths_to_purchase(events, one_in=2))) == {("view",), ("cart",), ("cart", "view")}
    assert found_paths(paths_to_purchase(events.limit(0))) == {}


def test_long_runs_keep_their_paths(spark):
    events = visits(spark, ["view"] * 3000 + ["cart"] + ["purchase"] * 9 + ["view"] * 7)
    found = found_paths(paths_to_purchase(events))
    assert found[("view",) * 5] == (1, 1, 1.0)
    assert found[("view",) * 4 + ("cart",)] == (1, 1, 1.0)
    assert found[("cart",) + ("view",) * 4] == (1, 0, 0.0)
    assert len(found) == 20  # five of views alone, fifteen with the cart among up to four views


def log_rows(first_id, day, n, rng):
    kinds = ["a", "a", "b", None]
    latency = lambda: rng.choice([None, float("nan"), 30000.0] + [rng.lognormvariate(3, 2) for _ in range(30)])
    ts = lambda: START + datetime.timedelta(days=day, seconds=rng.randrange(36000))
    return [(first_id + i, ts(), rng.choice(kinds), latency(), False) for i in range(n)]


def assert_close(row, rows):
    """Every percentile is a value whose rank is off by at most 1 % of the rows and one."""
    assert row.query_count == len(rows)
    values = sorted(r[3] for r in rows if r[3] is not None and r[3] == r[3])
    for name, p in summaries.PERCENTILES.items():
        if not values:
            assert row[name] is None
            continue
        ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
        assert ranks and min(abs(r - p * len(values)) for r in ranks) <= 0.01 * len(values) + 1


def test_latencies_of_any_period(spark, tmp_path):
    rng = random.Random(5)
    store = summaries.SummaryStore(spark, str(tmp_path / "latencies"))
    days = [log_rows(10_000 * day, day, 6000 if day < 3 else 5, rng) for day in range(5)]
    days.append([(99, START + datetime.timedelta(days=5), "silent", None, None)])  # no latency at all
    store.add(summaries.daily_latencies(spark.createDataFrame(days[0][:100], QUERY)))  # replaced by the whole day below
    for part in (days[:2], days[2:]):
        log = spark.createDataFrame([r for day in part for r in day], QUERY)
        store.add(summaries.daily_latencies(log.union(log)))  # repeated rows count once
    every = [r for day in days for r in day]
    result = {(r.period, r.period_start, r.pattern): r for r in summaries.latency_history(store.read()).collect()}
    wanted = {}
    for r in every:
        day = r[1].date()
        for period in (("month", day.replace(day=1)), ("week", datetime.date(2024, 4, 29)), ("all", START.date())):
            for pattern in {r[2], None}:
                wanted.setdefault((*period, pattern), []).append(r)
    assert set(result) == set(wanted)
    for key, rows in wanted.items():
        assert_close(result[key], rows)
    first = START.date() + datetime.timedelta(days=1)
    between = summaries.latency_between(store.read(), first, first + datetime.timedelta(days=1))
    assert_close(between.where("pattern IS NULL").first(), days[1] + days[2])


def test_shared_users_stay_within_the_bound(spark, tmp_path):
    """More users than a sketch holds, delivered in two parts that overlap."""
    users = spark.range(60_000).selectExpr("concat('u', id) AS user_id", "'Pro' AS plan", "CAST(NULL AS string) AS channel")
    active = lambda low, high, month: spark.range(low, high).selectExpr(
        "concat('u', id) AS user_id", f"timestamp_ntz '2024-{month}-05 00:00:00' AS event_ts"
    )
    store = summaries.SummaryStore(spark, str(tmp_path / "users"))
    store.add(summaries.monthly_users(active(0, 30_000, "01"), users))
    store.add(summaries.monthly_users(active(20_000, 40_000, "01").union(active(30_000, 70_000, "02")), users))
    rows = summaries.segment_overlap(store.read()).collect()
    assert {(r.dimension, r.value) for r in rows} == {("all", None), ("plan", "Pro"), ("channel", None)}
    for r in rows:
        assert (r.month, r.later_month) == ("2024-01", "2024-02")
        assert abs(r.shared_users - 10_000) <= 3000 and abs(r.either_users - 60_000) <= 3000
