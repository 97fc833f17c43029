"""Database query-log analytics: volume, errors, latency, slow statements, anomalies.

The log promises that rows repeating a ``query_id`` are exact copies, so a
hash ``distinct`` removes re-deliveries with map-side combining. Latency sums
are exact decimals and percentiles come from the distributed exact-percentile
helper, so a pattern holding a quarter of the log is never gathered into one
task. Pattern-level tables have one row per normalised statement text; ranking
them in a single window is bounded by the number of distinct statements, not
by log volume.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions.numeric import EXACT_DOUBLE
from churnkit.functions.quantiles import Quantile, approx_percentiles, exact_percentiles

DAY = "1 day"


def unique_queries(log: DataFrame) -> DataFrame:
    """One row per query_id (re-delivered rows are exact copies)."""
    return log.distinct()


def bucket_start(ts: Column, bucket: str = DAY) -> Column:
    """First instant of the fixed-length bucket holding ``ts`` (midnight for days)."""
    if bucket == DAY:
        # Through a date, so the session time zone never moves the bucket.
        return ts.cast("date").cast("timestamp_ntz")
    return F.window(ts, bucket).start


def _latency_exact(col: str = "latency_ms") -> Column:
    return F.col(col).cast(EXACT_DOUBLE)


def _exact_mean(col: str = "latency_ms") -> Column:
    return F.try_divide(F.sum(_latency_exact(col)).cast("double"), F.count(col).cast("double"))


def query_log_metrics(log: DataFrame, bucket: str = DAY) -> DataFrame:
    """Per bucket: volume, errors, error rate, mean, median and p95 latency."""
    rows = unique_queries(log).select(bucket_start(F.col("ts"), bucket).alias("bucket_start"), "latency_ms", "is_error")
    counts = rows.groupBy("bucket_start").agg(
        F.count("*").alias("query_count"),
        F.count_if(F.col("is_error")).alias("error_count"),
        _exact_mean().alias("avg_latency_ms"),
    )
    pct = exact_percentiles(
        rows,
        [
            Quantile("p50_latency_ms", F.col("latency_ms"), Decimal("0.5")),
            Quantile("p95_latency_ms", F.col("latency_ms"), Decimal("0.95")),
        ],
        group_cols=["bucket_start"],
    )
    return counts.join(pct, "bucket_start", "left").select(
        "bucket_start",
        "query_count",
        "error_count",
        (F.col("error_count").cast("double") / F.col("query_count").cast("double")).alias("error_rate"),
        "avg_latency_ms",
        F.col("p50_latency_ms").cast("double").alias("p50_latency_ms"),
        F.col("p95_latency_ms").cast("double").alias("p95_latency_ms"),
    )


def slow_queries(log: DataFrame, p: Decimal = Decimal("0.95"), n: int = 100) -> DataFrame:
    """The ``n`` slowest queries among those strictly slower than their pattern's percentile."""
    rows = unique_queries(log).where(F.col("pattern").isNotNull() & F.col("latency_ms").isNotNull())
    bounds = exact_percentiles(rows, [Quantile("_p", F.col("latency_ms"), p)], group_cols=["pattern"])
    candidates = rows.join(bounds, "pattern").where(_latency_exact() > F.col("_p"))
    return (
        candidates.orderBy(F.col("latency_ms").desc(), F.col("query_id").asc())
        .limit(n)
        .select(
            "query_id",
            "ts",
            "pattern",
            "latency_ms",
            F.col("_p").cast("double").alias("pattern_p95_ms"),
            "is_error",
        )
    )


def query_bottlenecks(log: DataFrame) -> DataFrame:
    """Patterns ranked by total latency, with their share and cumulative share."""
    per_pattern = (
        unique_queries(log)
        .where(F.col("pattern").isNotNull())
        .groupBy("pattern")
        .agg(
            F.count("*").alias("query_count"),
            F.coalesce(F.sum(_latency_exact()), F.lit(0).cast(EXACT_DOUBLE)).alias("_total"),
            _exact_mean().alias("avg_latency_ms"),
        )
    )
    order = Window.orderBy(F.col("_total").desc(), F.col("pattern").asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    grand = F.sum("_total").over(everything).cast("double")
    return per_pattern.select(
        "pattern",
        "query_count",
        F.col("_total").cast("double").alias("total_latency_ms"),
        "avg_latency_ms",
        F.try_divide(F.col("_total").cast("double"), grand).alias("share"),
        F.row_number().over(order).cast("long").alias("rank"),
        F.try_divide(F.sum("_total").over(running).cast("double"), grand).alias("cumulative_share"),
    )


def query_anomalies(log: DataFrame, history_days: int = 7, z_threshold: float = 3.0) -> DataFrame:
    """Pattern-days whose volume departs from the previous days by ``z_threshold`` deviations.

    Every pattern gets a dense calendar from its first day to the log's last
    day, zero-filled, so the window over the previous rows is the previous days.
    """
    rows = unique_queries(log).select("pattern", F.col("ts").cast("date").alias("day"))
    last_day = rows.agg(F.max("day").alias("_last_day"))
    named = rows.where(F.col("pattern").isNotNull())
    daily = named.groupBy("pattern", "day").agg(F.count("*").alias("volume"))
    calendar = (
        named.groupBy("pattern")
        .agg(F.min("day").alias("_first_day"))
        .crossJoin(F.broadcast(last_day))
        .select("pattern", F.explode(F.sequence("_first_day", "_last_day")).alias("day"))
    )
    dense = calendar.join(daily, ["pattern", "day"], "left").withColumn(
        "volume", F.coalesce("volume", F.lit(0).cast("long"))
    )
    return volume_anomalies(dense, history_days, z_threshold)


def volume_anomalies(dense: DataFrame, history_days: int = 7, z_threshold: float = 3.0) -> DataFrame:
    """The same for counted days: ``pattern``, ``day`` without gaps, and ``volume``."""
    hist = Window.partitionBy("pattern").orderBy("day").rowsBetween(-history_days, -1)
    exact = F.col("volume").cast("decimal(18,0)")  # squares of large volumes don't fit a long
    n = F.count("volume").over(hist)
    s = F.sum(exact).over(hist)
    ss = F.sum(exact * exact).over(hist)
    with_hist = dense.select("pattern", "day", "volume", n.alias("_n"), s.alias("_s"), ss.alias("_ss"))
    mean = F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n").cast("double"))
    var = F.when(
        F.col("_n") > 1,
        (F.col("_n") * F.col("_ss") - F.col("_s") * F.col("_s")).cast("double")
        / (F.col("_n") * (F.col("_n") - 1)).cast("double"),
    )
    out = with_hist.select("pattern", "day", "volume", "_n", mean.alias("history_mean"), F.sqrt(var).alias("history_stddev"))
    z = F.when(
        (F.col("_n") == history_days) & (F.col("history_stddev") > 0),
        (F.col("volume").cast("double") - F.col("history_mean")) / F.col("history_stddev"),
    )
    return out.select(
        "pattern",
        "day",
        "volume",
        "history_mean",
        "history_stddev",
        z.alias("z_score"),
    ).withColumn("is_anomaly", F.coalesce(F.abs("z_score") >= z_threshold, F.lit(False)))


def query_pattern_stats(log: DataFrame) -> DataFrame:
    """Per pattern: volume, error rate and the latency distribution."""
    rows = unique_queries(log).where(F.col("pattern").isNotNull())
    counts = rows.groupBy("pattern").agg(
        F.count("*").alias("query_count"),
        F.count_if(F.col("is_error")).alias("error_count"),
        _exact_mean().alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    pct = exact_percentiles(
        rows,
        [
            Quantile("p50", F.col("latency_ms"), Decimal("0.5")),
            Quantile("p95", F.col("latency_ms"), Decimal("0.95")),
            Quantile("p99", F.col("latency_ms"), Decimal("0.99")),
        ],
        group_cols=["pattern"],
    )
    return counts.join(pct, "pattern", "left").select(
        "pattern",
        "query_count",
        "error_count",
        (F.col("error_count").cast("double") / F.col("query_count").cast("double")).alias("error_rate"),
        "avg_latency_ms",
        F.col("p50").cast("double").alias("p50_latency_ms"),
        F.col("p95").cast("double").alias("p95_latency_ms"),
        F.col("p99").cast("double").alias("p99_latency_ms"),
        "max_latency_ms",
        "first_seen",
        "last_seen",
    )


def latency_quantiles_approx(log: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per day: exact volume and sketch-based latency quantiles (rank error n/accuracy)."""
    rows = unique_queries(log).select(bucket_start(F.col("ts")).alias("bucket_start"), "latency_ms")
    counts = rows.groupBy("bucket_start").agg(F.count("*").alias("query_count"))
    qs = approx_percentiles(
        rows.where(F.col("latency_ms").isNotNull()),
        [
            Quantile("approx_p50_ms", F.col("latency_ms"), Decimal("0.5")),
            Quantile("approx_p95_ms", F.col("latency_ms"), Decimal("0.95")),
            Quantile("approx_p99_ms", F.col("latency_ms"), Decimal("0.99")),
        ],
        group_cols=["bucket_start"],
        accuracy=accuracy,
    )
    return counts.join(qs, "bucket_start", "left").select(
        "bucket_start", "query_count", "approx_p50_ms", "approx_p95_ms", "approx_p99_ms"
    )
