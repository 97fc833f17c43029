"""The whole batch refresh: clean layer, derived tables, published reports.

Each layer is written and read back before the next one is derived, so the
refresh computes every layer exactly once. Every write is a new version of its
table (see ``sinks``), so a rerun after a failure at any point publishes a
complete new version and ends in the same state, without deleting anything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.config import DEFAULT_CONFIG, RetentionConfig
from churnkit.plans import sinks
from churnkit.plans.warehouse import DERIVED_TABLES, REPORT_NAMES, RetentionWarehouse


def store_derived_tables(wh: RetentionWarehouse, target: str) -> dict[str, DataFrame]:
    """Write user_features, churn_scores and revenue_at_risk layer by layer; return the stored tables."""
    features = sinks.write_table(wh.features, os.path.join(target, "user_features"))
    wh.features = features
    scores = sinks.write_table(wh.scores, os.path.join(target, "churn_scores"))
    wh.scores = scores
    risk = sinks.write_table(wh.risk, os.path.join(target, "revenue_at_risk"))
    wh.risk = risk
    return {"user_features": features, "churn_scores": scores, "revenue_at_risk": risk}


def row_counts(tables: dict[str, DataFrame], label: str) -> DataFrame:
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias(label), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_warehouse(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    target: str,
    cfg: RetentionConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Run the full refresh into ``target``; one row per stored table and published report."""
    clean = sinks.build_clean_layer(raw, os.path.join(target, "clean"))
    wh = RetentionWarehouse(spark, clean, cfg, pin_layers=False, enforced=True)
    stored = store_derived_tables(wh, target)
    reports = {name: wh.report(name) for name in REPORT_NAMES}
    for name, df in reports.items():
        df.createOrReplaceTempView(name)
    published = {name: spark.table(name) for name in REPORT_NAMES}
    assert set(stored) == set(DERIVED_TABLES)
    return row_counts({**stored, **published}, "relation")
