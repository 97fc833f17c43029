"""Incremental upkeep of engagement, order RFM and query-log metrics over feeds.

Each feed is a Structured Streaming source. Re-deliveries repeat a key, possibly
much later. The keys of every micro-batch are stored with their day, and later
batches drop rows whose key is there, so a key counts once however long the
feed was down, and nothing is kept in memory.

A micro-batch's keys and partial aggregates count once they are recorded. With
the checkpointed offsets this holds across stops, and nothing is ever deleted. The current
result is a roll-up of the partials; all partial measures are decomposable
(counts, exact decimal sums, min/max, per-session rows for distinct sessions,
per-value counts for exact percentiles).
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit import schemas
from churnkit.config import DEFAULT_CONFIG, RetentionConfig
from churnkit.functions.numeric import EXACT_DOUBLE
from churnkit.functions.quantiles import Quantile, exact_percentiles
from churnkit.storage import ANY_AGE, record, records, write_part

FILES_PER_BATCH = 1000
UNDATED = datetime.date(1900, 1, 1)


def read_feed(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    """A streaming scan of Parquet files dropped into ``landing``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", ANY_AGE)
        .parquet(landing)
    )


def new_rows(batch: DataFrame, key: str, time: str, output: str, number: int) -> DataFrame:
    """The batch's rows whose key no earlier batch had, each once, with their ``_day``.

    Repeats are exact copies and so share their day: only keys stored for the
    batch's own days are read. Undated rows share a day of their own.
    """
    spark = batch.sparkSession
    dated = batch.where(F.col(key).isNotNull()).withColumn("_day", F.coalesce(F.col(time).cast("date"), F.lit(UNDATED)))
    rows = dated.dropDuplicates([key])
    earlier = [r["path"] for r in records(spark, output) if r["kind"] == "keys" and r["number"] < number]
    if not earlier:
        return rows
    days = [r["_day"] for r in dated.select("_day").distinct().collect()]  # as many as the calendar has
    return rows.join(spark.read.parquet(*earlier).where(F.col("_day").isin(days)), ["_day", key], "left_anti")


def run_partials(
    feed: DataFrame, key: str, time: str, partial: Callable[[DataFrame], DataFrame], output: str, checkpoint: str
) -> None:
    """Process everything available now, storing the keys and ``partial(rows)`` of each micro-batch.

    Both count from the moment they are recorded together. A batch that is
    repeated after a stop stores the same rows again under its number.
    """

    def write(batch: DataFrame, number: int) -> None:
        rows = new_rows(batch, key, time, output, number)
        entries = []
        for kind, part in (("batch", partial(rows)), ("keys", rows.select("_day", key).sortWithinPartitions("_day"))):
            path = f"{output}/{kind}-{uuid.uuid4().hex}"
            part.write.parquet(path)
            entries.append((kind, number, path))
        record(batch.sparkSession, output, entries)

    query = (
        feed.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Compaction ----------------------------------------------------------------------

# Partial layouts: the keys they are grouped by and how two partials combine.
ROLLUPS: dict[str, tuple[list[str], list[tuple[str, str]]]] = {
    "engagement": (
        ["user_id", "session_id"],
        [("events", "sum"), ("time_sec", "sum"), ("purchases", "sum"), ("carts", "sum"), ("pageviews", "sum"),
         ("last_event_date", "max")],
    ),
    "orders": (
        ["user_id"],
        [("orders", "sum"), ("revenue", "sum"), ("priced", "sum"), ("first_order_date", "min"),
         ("last_order_date", "max")],
    ),
    "log": (["bucket_start", "latency_ms", "is_error"], [("queries", "sum")]),
}


def _rollup(df: DataFrame, kind: str) -> DataFrame:
    keys, measures = ROLLUPS[kind]
    fns = {"sum": F.sum, "min": F.min, "max": F.max}
    return df.groupBy(*keys).agg(*[fns[fn](col).alias(col) for col, fn in measures])


def _current(spark: SparkSession, output: str) -> tuple[list[str], int]:
    """Paths of the newest compacted base and of one copy of each later batch, and the last batch's number."""
    known = records(spark, output)
    bases = {r["number"]: r["path"] for r in known if r["kind"] == "base"}
    upto = max(bases, default=-1)
    batches = {r["number"]: r["path"] for r in known if r["kind"] == "batch" and r["number"] > upto}
    return ([bases[upto]] if bases else []) + list(batches.values()), max([upto, *batches])


def read_partials(spark: SparkSession, output: str) -> DataFrame:
    """All partials so far."""
    return spark.read.parquet(*_current(spark, output)[0])


def compact_partials(spark: SparkSession, output: str, kind: str) -> int:
    """Roll every finished batch into one base; returns the last batch it covers.

    Readers switch to the base once it is recorded; later batches keep landing
    beside it. Earlier parts are left in place and simply skipped.
    """
    paths, upto = _current(spark, output)
    if len(paths) > 1:
        write_part(_rollup(spark.read.parquet(*paths), kind), output, "base", upto)
    return upto


# Event engagement ----------------------------------------------------------------


def engagement_partials(batch: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (user, session) counts of a batch; sessions stay separate for distinct counting."""
    return batch.groupBy("user_id", "session_id").agg(
        F.count("*").alias("events"),
        F.sum(F.col("duration_sec").cast(EXACT_DOUBLE)).alias("time_sec"),
        F.count_if(F.col("event_type") == cfg.purchase_event).alias("purchases"),
        F.count_if(F.col("event_type") == cfg.cart_event).alias("carts"),
        F.count_if(F.col("event_type") == cfg.pageview_event).alias("pageviews"),
        F.max(F.col("event_ts").cast("date")).alias("last_event_date"),
    )


def update_engagement(
    spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    """Fold newly landed events into the engagement partials."""
    feed = read_feed(spark, landing, schemas.EVENTS, files_per_batch)
    run_partials(feed, "event_id", "event_ts", engagement_partials, output, checkpoint)


def current_engagement(spark: SparkSession, output: str) -> DataFrame:
    """Per-user engagement totals from all partials written so far."""
    p = read_partials(spark, output)
    return p.groupBy("user_id").agg(
        F.sum("events").alias("total_events"),
        F.count_distinct("session_id").alias("total_sessions"),
        F.sum("time_sec").cast("double").alias("total_time_sec"),
        F.sum("purchases").alias("purchase_events"),
        F.sum("carts").alias("cart_events"),
        F.sum("pageviews").alias("pageview_events"),
        F.max("last_event_date").alias("last_event_date"),
    )


# Order RFM -----------------------------------------------------------------------


def order_partials(batch: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-user partial RFM of a batch's qualifying orders, whether the user is known yet or not."""
    day = F.col("created_at").cast("date")
    return batch.where(F.col("status").isin(*cfg.qualifying_statuses)).groupBy("user_id").agg(
        F.count("*").alias("orders"),
        F.sum("net_amount").alias("revenue"),
        F.count("net_amount").alias("priced"),
        F.min(day).alias("first_order_date"),
        F.max(day).alias("last_order_date"),
    )


def update_order_rfm(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
    cfg: RetentionConfig = DEFAULT_CONFIG,
) -> None:
    """Fold newly landed orders into the RFM partials."""
    feed = read_feed(spark, landing, schemas.ORDERS, files_per_batch)
    run_partials(feed, "order_id", "created_at", lambda rows: order_partials(rows, cfg), output, checkpoint)


def current_order_rfm(spark: SparkSession, output: str, users: DataFrame) -> DataFrame:
    """RFM of the users in ``users``, orders from before their registration included."""
    p = read_partials(spark, output).join(users.select("user_id").distinct(), "user_id", "left_semi")
    return p.groupBy("user_id").agg(
        F.sum("orders").alias("frequency"),
        F.sum("revenue").cast(schemas.MONEY).alias("total_revenue"),
        F.try_divide(F.sum("revenue").cast("double"), F.sum("priced").cast("double")).alias("avg_order_value"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


# Query-log metrics ---------------------------------------------------------------


def log_partials(batch: DataFrame) -> DataFrame:
    """Per (day, latency, error flag) query counts of a batch: a compact latency histogram."""
    return batch.groupBy(
        F.col("ts").cast("date").cast("timestamp_ntz").alias("bucket_start"), "latency_ms", "is_error"
    ).agg(F.count("*").alias("queries"))


def update_log_metrics(
    spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> None:
    feed = read_feed(spark, landing, schemas.QUERY_LOG, files_per_batch)
    run_partials(feed, "query_id", "ts", log_partials, output, checkpoint)


def current_log_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Daily metrics from the histogram partials, equal to the batch computation."""
    p = read_partials(spark, output)
    # Latency (9 decimals) times a count stays exact in decimal(36, 9).
    lat = F.col("latency_ms").cast(T.DecimalType(25, 9)) * F.col("queries").cast(T.DecimalType(10, 0))
    counts = p.groupBy("bucket_start").agg(
        F.sum("queries").alias("query_count"),
        F.coalesce(F.sum(F.when(F.col("is_error"), F.col("queries"))), F.lit(0)).alias("error_count"),
        F.try_divide(
            F.sum(lat).cast("double"),
            F.sum(F.when(F.col("latency_ms").isNotNull(), F.col("queries"))).cast("double"),
        ).alias("avg_latency_ms"),
    )
    pct = exact_percentiles(
        p,
        [
            Quantile("p50_latency_ms", F.col("latency_ms"), Decimal("0.5")),
            Quantile("p95_latency_ms", F.col("latency_ms"), Decimal("0.95")),
        ],
        group_cols=["bucket_start"],
        weight=F.col("queries"),
    )
    return counts.join(pct, "bucket_start", "left").select(
        "bucket_start",
        F.col("query_count").cast("long"),
        F.col("error_count").cast("long"),
        (F.col("error_count").cast("double") / F.col("query_count").cast("double")).alias("error_rate"),
        "avg_latency_ms",
        F.col("p50_latency_ms").cast("double"),
        F.col("p95_latency_ms").cast("double"),
    )
