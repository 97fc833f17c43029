"""Approximate quantiles keep their rank bound; exports are single CRLF files."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from churnkit.operators import querylog, reports
from churnkit.plans import jobs, sinks
from churnkit.plans.warehouse import RetentionWarehouse
from churnkit.sources.inputs import input_path, load_query_log


def _within_rank_bound(values, got, q, slack):
    if not values:
        return got is None
    n = len(values)
    s = sorted(values)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return bool(ranks) and any(abs(r - q * n) <= slack * n + 1 for r in ranks)


def test_latency_quantiles_approx_bound(spark, sf_test):
    log = load_query_log(spark, input_path(sf_test, "query_log")).distinct()
    approx = {r["bucket_start"]: r for r in querylog.latency_quantiles_approx(log).collect()}
    per_day = {}
    for r in log.select(querylog.bucket_start(F.col("ts")).alias("d"), "latency_ms").collect():
        per_day.setdefault(r["d"], []).append(r["latency_ms"])
    assert set(approx) == set(per_day)
    for day, values in per_day.items():
        vals = [v for v in values if v is not None]
        assert approx[day]["query_count"] == len(values)
        for col, q in (("approx_p50_ms", 0.5), ("approx_p95_ms", 0.95), ("approx_p99_ms", 0.99)):
            assert _within_rank_bound(vals, approx[day][col], q, 0.01), (day, col)


def test_feature_quantiles_approx_bound(spark, sf_test):
    wh = RetentionWarehouse.open(spark, sf_test)
    row = reports.feature_quantiles_approx(wh.features).collect()[0]
    feats = wh.features.collect()
    scored = [r for r in feats if r["recency_days"] < 9999]
    for col, name in (
        ("recency_days", "approx_p95_recency"),
        ("frequency", "approx_p95_frequency"),
        ("total_revenue", "approx_p95_revenue"),
        ("total_events", "approx_p95_events"),
    ):
        assert _within_rank_bound([float(r[col]) for r in scored], row[name], 0.95, 0.005), name
    paying = [float(r["total_revenue"]) for r in feats if r["total_revenue"] > 0]
    assert _within_rank_bound(paying, row["approx_p85_paying_revenue"], 0.85, 0.005)


def test_summary_export_is_one_crlf_file_sorted_by_segment(spark, sf_small, tmp_path):
    summary = jobs.revenue_loss_summary(spark, sf_small)
    path = str(tmp_path / "summary")
    sinks.export_csv(summary, path, order=["segment"])
    files = [f for f in glob.glob(os.path.join(path, "part-*")) if os.path.getsize(f) > 0]
    assert len(files) == 1
    data = open(files[0], "rb").read()
    lines = data.split(b"\r\n")
    assert lines[0] == b"segment,customer_count,total_revenue,total_revenue_at_risk,avg_churn_score,total_potential_recovery,avg_customer_revenue"
    assert b"\n" not in data.replace(b"\r\n", b"")
    segments = [line.split(b",")[0] for line in lines[1:] if line]
    assert segments == sorted(segments)


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    from churnkit import schemas
    from churnkit.sources import csv_io

    # Made-up user rows with awkward text for the test.
    rows = [
        ("USR_1", ' a,b "c" ', "Zoë Ünal", "", None, "x\ny", 1, None, None, 0, None),
        ("USR_2", "p" * 3000, "  lead", "trail  ", "Pro", "c", None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schemas.USERS)
    paths = csv_io.write_inputs_csv({"users_clean": df}, str(tmp_path / "csv"))
    back = csv_io.read_inputs_csv(spark, paths)
    report = csv_io.round_trip_report({"users_clean": df}, back).collect()[0]
    assert (report["rows_written"], report["rows_read"], report["rows_unmatched"]) == (2, 2, 0)


def test_day_buckets_ignore_the_session_time_zone(spark):
    import datetime as dt

    from churnkit import schemas

    # Made-up log rows around a date whose midnight a DST switch skips in Sao Paulo.
    rows = [(1, dt.datetime(2018, 11, 4, 0, 30), "q", 5.0, False), (2, dt.datetime(2018, 11, 4, 23, 0), "q", 7.0, True)]
    log = spark.createDataFrame(rows, schemas.QUERY_LOG)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = [(r["bucket_start"], r["query_count"]) for r in querylog.query_log_metrics(log).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [(dt.datetime(2018, 11, 4, 0, 0), 2)]
