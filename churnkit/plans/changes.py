"""Refresh the derived tables by recomputing only users whose orders or events changed.

With each version of the tables lies a digest of every order and event that went
into it. Comparing digests finds new, late, corrected and withdrawn rows. Totals are
recomputed for the users these rows belong, or belonged, to; everyone else keeps
the stored totals. Scores depend on the snapshot date and on percentiles over all
users, so they are computed anew for everyone.

A version counts once its tables and digests are recorded together. A refresh that
was stopped leaves no trace in the next one, which starts from the last record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit import schemas, storage
from churnkit.operators import features as feat
from churnkit.plans import refresh, sinks
from churnkit.plans.warehouse import RetentionWarehouse
from churnkit.session import checkpointed

ACTIVITY = ("orders_clean", "events_clean")
ROW = ["table_name", "key", "user_id", "digest"]


def row_digests(raw: dict[str, DataFrame]) -> DataFrame:
    """Table, key, user and digest of every order and event that has a key; exact copies give one row."""
    parts = []
    for name in ACTIVITY:
        schema, key = schemas.INPUTS[name]
        columns = schema.fieldNames()
        # Hashes skip nulls, so where they stand is hashed too.
        digest = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
        rows = raw[name].where(F.col(key).isNotNull())
        parts.append(rows.select(F.lit(name).alias("table_name"), F.col(key).alias("key"), "user_id", digest.alias("digest")))
    return parts[0].union(parts[1]).distinct()


def changed_rows(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows that only one side holds; ``is_current`` tells which."""
    both = current.select(*ROW, F.lit(True).alias("is_current")).union(stored.select(*ROW, F.lit(False)))
    sides = both.groupBy(*ROW).agg(F.max("is_current").alias("is_current"), F.min("is_current").alias("only_current"))
    return sides.where("is_current = only_current").drop("only_current")


def updated_features(wh: RetentionWarehouse, stored: DataFrame, changed: DataFrame) -> DataFrame:
    """``user_features`` of the current inputs, from the ``stored`` ones and the rows changed since."""
    # Orders and events of a user who was unknown so far were in no stored total.
    unknown = wh.profiles.select("user_id").join(stored, "user_id", "left_anti")
    touched = checkpointed(changed.select("user_id").union(unknown).distinct())
    raw = wh.raw | {name: wh.raw[name].join(touched, "user_id", "left_semi") for name in ACTIVITY}
    part = RetentionWarehouse(wh.spark, raw, wh.cfg, wh.pin_layers, wh.enforced)
    profiles = wh.profiles.join(touched, "user_id", "left_semi")
    fresh = feat.user_features(profiles, part.orders, part.events, wh.cfg, wh.snapshot)

    totals = stored.drop(*feat.COHORT_COLUMNS[1:]).join(touched, "user_id", "left_anti")
    days_since = lambda day: F.coalesce(F.datediff("snapshot_date", day), F.lit(wh.cfg.missing_days)).cast("long")
    kept = totals.join(feat.user_cohorts(wh.profiles), "user_id").crossJoin(F.broadcast(wh.snapshot))
    kept = kept.withColumns({"recency_days": days_since("last_order_date"), "days_since_event": days_since("last_event_date")})
    return fresh.unionByName(kept.select(fresh.columns))


def refresh_changed(wh: RetentionWarehouse, target: str) -> DataFrame:
    """Bring the derived tables in ``target`` up to date; users with changed rows, before and after.

    Where nothing was stored yet, all rows are new and nothing is known of before.
    """
    spark, state = wh.spark, f"{target}/refresh-state"
    done = storage.records(spark, state)
    number = max((r.number for r in done), default=0)
    digests = f"{state}/rows-{uuid.uuid4().hex}"
    row_digests(wh.raw).write.parquet(digests)
    current = spark.read.parquet(digests)
    if done:
        last = {r.kind: spark.read.parquet(r.path) for r in done if r.number == number}
        changed = checkpointed(changed_rows(current, last["rows"]))
        wh.features = updated_features(wh, last["user_features"], changed)
    else:
        last = {}
        changed = current.withColumn("is_current", F.lit(True))
    tables = refresh.store_derived_tables(wh, target)
    paths = {name: sinks.newest_version(spark, f"{target}/{name}") for name in ("user_features", "churn_scores")}
    storage.record(spark, state, [(kind, number + 1, path) for kind, path in (paths | {"rows": digests}).items()])

    count = lambda table: F.count_if(F.col("table_name") == table)
    users = changed.where("is_current").groupBy("user_id").agg(
        count("orders_clean").alias("changed_orders"), count("events_clean").alias("changed_events")
    )
    before = {name: last.get(name, tables[name].limit(0)) for name in paths}
    revenue = lambda rows, name: rows["user_features"].select("user_id", F.col("total_revenue").alias(name))
    segment = lambda rows, name: rows["churn_scores"].select("user_id", F.col("segment").alias(name))
    return (
        users.join(revenue(tables, "total_revenue"), "user_id")
        .join(revenue(before, "total_revenue_before"), "user_id", "left")
        .join(segment(before, "segment_before"), "user_id", "left")
        .join(segment(tables, "segment"), "user_id", "left")
        .select(
            "user_id", "changed_orders", "changed_events", "total_revenue_before", "total_revenue", "segment_before", "segment"
        )
    )
