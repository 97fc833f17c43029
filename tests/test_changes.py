"""A refresh of changed users ends with the same tables as a full one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnkit import storage
from churnkit.plans import sinks
from churnkit.plans.changes import refresh_changed
from churnkit.plans.warehouse import DERIVED_TABLES, RetentionWarehouse


def assert_current(spark, target, raw):
    full = RetentionWarehouse(spark, raw)
    for name, wanted in zip(DERIVED_TABLES, (full.features, full.scores, full.risk)):
        stored = sinks.read_table(spark, f"{target}/{name}")
        assert stored.columns == wanted.columns
        assert stored.exceptAll(wanted).isEmpty() and wanted.exceptAll(stored).isEmpty(), name


def test_late_corrected_moved_and_withdrawn_rows(spark, sf_small, tmp_path, monkeypatch):
    target = str(tmp_path)
    now = RetentionWarehouse.open(spark, sf_small).raw
    number = F.substring("order_id", -2, 2)
    orders = now["orders_clean"]
    # A made-up earlier state: orders and events missing, one account's orders under another, an extra order, fewer users.
    earlier = now | {
        "orders_clean": orders.where((number != "07") & (F.col("created_at") < "2024-06-20"))
        .withColumn("user_id", F.when(number == "11", F.lit("USR_0000007")).otherwise(F.col("user_id")))
        .union(orders.where(number == "12").limit(1).withColumn("order_id", F.lit("ORD-withdrawn"))),
        "events_clean": now["events_clean"].where(~F.col("event_id").endswith("3")),
        "users_clean": now["users_clean"].where(~F.col("user_id").endswith("5")),
    }
    refresh = lambda raw: refresh_changed(RetentionWarehouse(spark, raw, pin_layers=False), target)
    first = refresh(earlier)
    assert first.where("total_revenue_before IS NOT NULL OR segment_before IS NOT NULL").isEmpty()
    assert_current(spark, target, earlier)

    with monkeypatch.context() as stopped:
        stopped.setattr(storage, "record", lambda *_: pytest.fail("stopped"))
        with pytest.raises(pytest.fail.Exception):
            refresh(now)
    refresh(earlier)  # what the stopped run stored must not count
    assert_current(spark, target, earlier)

    changes = refresh(now)
    assert_current(spark, target, now)
    assert changes.agg(F.min(F.col("changed_orders") + F.col("changed_events"))).first()[0] == 1
    assert refresh(now).isEmpty()
    assert_current(spark, target, now)
