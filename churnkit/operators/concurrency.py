"""How many database queries run at the same time.

A query raises the number of running ones when it starts and lowers it when it ends.
These changes are added up per instant, and their running total, carried from one
stretch of time to the next, is the number of queries at any moment. No query ever
meets another one, so the work grows with the log, however busy the database was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions.numeric import EXACT_DOUBLE, dec
from churnkit.functions.ranking import running_totals
from churnkit.operators.querylog import unique_queries

DAY = 86_400_000_000  # microseconds


def instant(ts: Column) -> Column:
    """Microseconds from 1970 to a zoneless timestamp, whatever the session's time zone."""
    minutes = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def day_of(at: Column) -> Column:
    """The calendar day, counted from 1970, that holds an instant."""
    return F.floor(at / dec(DAY)).cast("int")


def timestamp(at: Column) -> Column:
    """The zoneless timestamp of an instant."""
    day = day_of(at)
    seconds = ((at - day.cast("long") * DAY) / dec(1_000_000)).cast("decimal(18,6)")
    midnight = F.date_add(F.lit("1970-01-01").cast("date"), day).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def running_queries(log: DataFrame) -> DataFrame:
    """One row per query that takes time, with its ``start`` and ``end`` in microseconds.

    The end is no longer part of it. Latencies are rounded to whole microseconds,
    halves up; queries without a finite latency above that are left out.
    """
    latency = F.when(F.abs("latency_ms") < float("inf"), F.col("latency_ms"))
    lasting = F.round(latency.try_cast(EXACT_DOUBLE) * 1000, 0).cast("long")
    start = instant(F.col("ts"))
    rows = unique_queries(log.select("query_id", "ts", "pattern", "latency_ms"))
    return rows.withColumn("_lasting", lasting).where("_lasting > 0").select(
        "query_id", "pattern", "latency_ms", start.alias("start"), (start + F.col("_lasting")).alias("end")
    )


def query_concurrency(log: DataFrame) -> DataFrame:
    """Per day on which a query runs: the peak number at one instant, when it was first reached, and the busy seconds.

    A query that runs past midnight counts on every day it touches, so a day can
    peak at its first instant. Overlapping queries are busy time only once.
    """
    change = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    changes = running_queries(log).select(change.alias("c")).groupBy("c.at").agg(F.sum("c.change").alias("change"))
    spans = running_totals(changes.where("change <> 0"), "at", "change", "running", "until").where("running > 0")
    # A span in which nothing changes is cut at every midnight inside it.
    days = F.sequence(day_of(F.col("at")), day_of(F.col("until") - 1))
    cut = spans.select("running", "at", "until", F.explode(days).alias("day")).select(
        "day",
        "running",
        F.greatest("at", F.col("day").cast("long") * DAY).alias("at"),
        F.least("until", (F.col("day").cast("long") + 1) * DAY).alias("until"),
    )
    peak = F.max(F.struct("running", (-F.col("at")).alias("first")))
    return (
        cut.groupBy("day")
        .agg(peak.alias("peak"), F.sum(F.col("until") - F.col("at")).alias("busy"))
        .select(
            F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("day"),
            F.col("peak.running").alias("peak_concurrency"),
            timestamp(-F.col("peak.first")).alias("peak_at"),
            (F.col("busy").cast("double") / 1_000_000.0).alias("busy_seconds"),
        )
    )
