"""Stored tables: a second refresh replaces the first completely and deletes nothing."""

from __future__ import annotations

import os

from churnkit.plans import refresh
from churnkit.plans.sinks import read_table
from churnkit.plans.warehouse import RetentionWarehouse


def test_second_refresh_gives_identical_tables(spark, sf_small, tmp_path):
    target = str(tmp_path / "warehouse")
    first = refresh.store_derived_tables(RetentionWarehouse.open(spark, sf_small, pin_layers=False), target)
    first_rows = {name: sorted(map(tuple, df.collect())) for name, df in first.items()}
    refresh.store_derived_tables(RetentionWarehouse.open(spark, sf_small, pin_layers=False), target)
    for name in ("user_features", "churn_scores", "revenue_at_risk"):
        current = sorted(map(tuple, read_table(spark, os.path.join(target, name)).collect()))
        assert current == first_rows[name], name
        versions = [d for d in os.listdir(os.path.join(target, name)) if d.startswith("version-")]
        assert len(versions) == 2


def test_outcome_counts_without_writing_match_sql(spark, sf_small):
    from churnkit.operators import audits_sql, keys
    from oracle import assert_same, duck

    raw = RetentionWarehouse.open(spark, sf_small).raw
    assert_same(keys.clean_layer_counts(raw), duck(sf_small), audits_sql.CLEAN_LAYER_BUILD_SQL)


def test_jobs_publish_views_and_store_tables(spark, sf_small):
    from churnkit.plans import jobs
    from churnkit.plans.sinks import warehouse_location

    summary = jobs.revenue_loss_summary(spark, sf_small)
    assert spark.table("revenue_loss_summary").count() == summary.count() > 0
    scores = jobs.churn_scores(spark, sf_small)
    stored = read_table(spark, os.path.join(warehouse_location(spark), "churn_scores"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, scores.collect()))


def test_segment_migration_margins(spark, sf_test):
    from churnkit.operators.reports import segment_migration

    wh = RetentionWarehouse.open(spark, sf_test)
    past = wh.as_of(30)
    moves = segment_migration(wh.scores, past.scores).collect()
    now = {r["segment"]: r["count"] for r in wh.scores.groupBy("segment").count().collect()}
    then = {r["segment"]: r["count"] for r in past.scores.groupBy("segment").count().collect()}
    by_now, by_then = {}, {}
    for r in moves:
        if r["current_segment"] is not None:
            by_now[r["current_segment"]] = by_now.get(r["current_segment"], 0) + r["users"]
        if r["previous_segment"] is not None:
            by_then[r["previous_segment"]] = by_then.get(r["previous_segment"], 0) + r["users"]
    assert by_now == now and by_then == then
    current = {r["user_id"]: r["segment"] for r in wh.scores.select("user_id", "segment").collect()}
    previous = {r["user_id"]: r["segment"] for r in past.scores.select("user_id", "segment").collect()}
    pairs = {}
    for user in set(current) | set(previous):
        key = (previous.get(user), current.get(user))
        pairs[key] = pairs.get(key, 0) + 1
    assert {(r["previous_segment"], r["current_segment"]): r["users"] for r in moves} == pairs
    cutoff = past.snapshot.collect()[0]["snapshot_date"]
    assert cutoff <= wh.snapshot.collect()[0]["snapshot_date"]
    assert past.features.where("last_order_date > '%s'" % cutoff).count() == 0


def test_unfinished_versions_are_not_read(spark, tmp_path):
    from churnkit.plans.sinks import write_table

    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    spark.range(1).write.parquet(path + "/version-zzzz")  # a write that stopped before it was recorded
    assert read_table(spark, path).count() == 3
    write_table(spark.range(5), path)
    assert read_table(spark, path).count() == 5


def test_a_cut_off_after_all_rows_changes_no_score(spark, sf_small):
    wh = RetentionWarehouse.open(spark, sf_small)
    same = wh.as_of(-3650)
    assert sorted(map(tuple, same.scores.collect())) == sorted(map(tuple, wh.scores.collect()))
