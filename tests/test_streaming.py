"""Incremental upkeep: late and re-delivered rows, a stop and a resume, equal the batch result."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from churnkit import schemas
from churnkit.operators import features as feat
from churnkit.streaming import incremental


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


# Made-up events for the test, in arrival order. E2 is re-delivered one file
# later; E5 arrives three days after it happened; E6 has no user.
ARRIVALS = [
    [
        ("E1", "U1", "page_view", "s1", ts("2024-06-01 10:00"), 1.5),
        ("E2", "U1", "purchase", "s1", ts("2024-06-01 10:05"), 2.25),
        ("E3", "U2", "add_to_cart", None, ts("2024-06-02 09:00"), None),
    ],
    [
        ("E2", "U1", "purchase", "s1", ts("2024-06-01 10:05"), 2.25),
        ("E4", "U2", "page_view", "s9", ts("2024-06-04 09:00"), -1.0),
    ],
    [
        ("E5", "U1", "PURCHASE", "s2", ts("2024-06-01 23:00"), 4.0),
        ("E6", None, "login", None, ts("2024-06-05 08:00"), 0.5),
    ],
]


def _land(spark, landing, i, rows):
    full = [(e, u, t, s, "web", "/p", when, d) for e, u, t, s, when, d in rows]
    spark.createDataFrame(full, schemas.EVENTS).coalesce(1).write.parquet(os.path.join(landing, f"arrival-{i:03d}"))


def test_engagement_stream_equals_batch_after_resume(spark, tmp_path):
    landing, output, ckpt = (str(tmp_path / n) for n in ("landing", "partials", "checkpoint"))
    _land(spark, landing, 0, ARRIVALS[0])
    _land(spark, landing, 1, ARRIVALS[1])
    incremental.update_engagement(spark, landing + "/*", output, ckpt)
    incremental.compact_partials(spark, output, "engagement")
    _land(spark, landing, 2, ARRIVALS[2])
    incremental.update_engagement(spark, landing + "/*", output, ckpt)
    got = {r["user_id"]: tuple(r) for r in incremental.current_engagement(spark, output).collect()}

    everything = spark.createDataFrame(
        [(e, u, t, s, "web", "/p", w, d) for batch in ARRIVALS for e, u, t, s, w, d in batch], schemas.EVENTS
    ).distinct()
    snapshot = spark.createDataFrame([(dt.date(2024, 6, 30),)], "snapshot_date date")
    want = {
        r["user_id"]: tuple(r)
        for r in feat.event_engagement(everything, snapshot).drop("days_since_event").collect()
    }
    assert got == want
    assert got["U1"][1:3] == (3, 2)  # E2 counted once; sessions s1 and s2


def _orders(spark, rows):
    """Made-up orders for the test: (order_id, user_id, net_amount, day)."""
    full = [{"order_id": o, "user_id": u, "status": "completed", "net_amount": a, "created_at": ts(d)} for o, u, a, d in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in schemas.ORDERS.fieldNames()) for r in full], schemas.ORDERS)


def test_stopped_writes_and_late_repeats_do_not_count(spark, tmp_path):
    landing, output, ckpt = (str(tmp_path / n) for n in ("landing", "partials", "checkpoint"))
    first = [("O1", "U1", Decimal(5), "2024-01-01"), ("O2", "U2", Decimal(7), "2024-01-02")]
    _orders(spark, first).write.parquet(landing + "/a")
    incremental.update_order_rfm(spark, landing + "/*", output, ckpt)
    # A batch and a base whose write stopped half-way: files without a record.
    stray = spark.read.parquet(*incremental._current(spark, output)[0])
    stray.write.parquet(output + "/batch-stopped")
    stray.limit(1).write.parquet(output + "/base-stopped")
    for name, rows in (("b", [("O3", "U1", Decimal(1), "2024-01-03")]), ("c", [first[0], ("O4", "U3", Decimal(2), "2024-01-04")])):
        _orders(spark, rows).write.parquet(f"{landing}/{name}")
        incremental.update_order_rfm(spark, landing + "/*", output, ckpt)
        incremental.compact_partials(spark, output, "orders")
    current = lambda *users: {
        r["user_id"]: (r["frequency"], r["total_revenue"])
        for r in incremental.current_order_rfm(spark, output, spark.createDataFrame([(u,) for u in users], "user_id string")).collect()
    }
    assert current("U1", "U2") == {"U1": (2, Decimal(6)), "U2": (1, Decimal(7))}
    assert current("U3") == {"U3": (1, Decimal(2))}  # registered after the first order
