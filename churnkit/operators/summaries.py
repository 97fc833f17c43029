"""Answers about any period from small stored summaries instead of the rows.

A summary is a sketch of bounded size: of the latencies of a day and statement
pattern, or of the users active in a month. Sketches merge, so each delivery is
summarised once, stored beside the earlier ones and never read again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit import storage
from churnkit.operators.querylog import unique_queries

#: Size of a latency sketch. Ranks are then off by about 0.3 % of the values.
LATENCY_K = 1000
#: A user sketch holds up to 2 ** 14 users exactly; beyond, counts are off by about 0.8 %.
USERS_LG = 14
PERCENTILES = {"approx_p50_ms": 0.5, "approx_p95_ms": 0.95, "approx_p99_ms": 0.99}


class SummaryStore:
    """Summaries below ``folder``, one part per delivery; a part counts once it is complete."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def add(self, summaries: DataFrame) -> None:
        number = 1 + max((r.number for r in storage.records(self.spark, self.folder)), default=0)
        storage.write_part(summaries.withColumn("delivery", F.lit(number).cast("long")), self.folder, "summaries", number)

    def read(self) -> DataFrame:
        """All summaries with the number of their ``delivery``."""
        paths = [r.path for r in storage.records(self.spark, self.folder)]
        if not paths:
            raise ValueError(f"no summaries are stored in {self.folder}")
        return self.spark.read.parquet(*paths)


# Latencies -----------------------------------------------------------------------


def daily_latencies(log: DataFrame) -> DataFrame:
    """Per day and pattern, null included: the number of queries and a sketch of their latencies."""
    latency = F.when(~F.isnan("latency_ms"), F.col("latency_ms"))
    rows = unique_queries(log).select(F.col("ts").cast("date").alias("day"), "pattern", latency.alias("latency_ms"))
    return rows.groupBy("day", "pattern").agg(
        F.count("*").alias("query_count"),
        F.count("latency_ms").alias("measured"),
        F.kll_sketch_agg_double("latency_ms", LATENCY_K).alias("latencies"),
    )


def newest_days(summaries: DataFrame) -> DataFrame:
    """Each day as last delivered, so a day that is delivered again replaces its earlier summaries."""
    newest = summaries.groupBy("day").agg(F.max("delivery").alias("delivery"))
    return summaries.join(newest, ["day", "delivery"], "left_semi")


def _latencies_by(summaries: DataFrame, period: list[str]) -> DataFrame:
    """Counts and percentiles per ``period`` and pattern, and with a null pattern per ``period`` for all queries."""
    # Every summary counts for all queries (null), and for its pattern if it has one.
    scopes = F.array_distinct(F.array(F.col("pattern"), F.lit(None)))
    scoped = summaries.withColumn("pattern", F.explode(scopes))
    # Days without a measured latency have nothing to merge.
    sketch = F.when(F.col("measured") > 0, F.col("latencies"))
    merged = scoped.groupBy(*period, "pattern").agg(
        F.sum("query_count").alias("query_count"),
        F.sum("measured").alias("measured"),
        F.kll_merge_agg_double(sketch, LATENCY_K).alias("latencies"),
    )
    at = lambda p: F.when(F.col("measured") > 0, F.kll_sketch_get_quantile_double("latencies", F.lit(p)))
    return merged.select(*period, "pattern", "query_count", *[at(p).alias(name) for name, p in PERCENTILES.items()])


def latency_between(summaries: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """Query counts and latency percentiles from ``first`` to ``last``, per pattern and (pattern null) for all queries."""
    return _latencies_by(newest_days(summaries).where(F.col("day").between(first, last)), [])


def latency_history(summaries: DataFrame) -> DataFrame:
    """The same for every month, every week from Monday, and the whole log."""
    days = newest_days(summaries)
    period = lambda name, first: F.struct(F.lit(name).alias("period"), first.cast("date").alias("period_start"))
    first_day = days.agg(F.min("day").alias("first_day"))
    periods = F.array(
        period("month", F.trunc("day", "month")), period("week", F.trunc("day", "week")), period("all", F.col("first_day"))
    )
    placed = days.crossJoin(F.broadcast(first_day)).select("*", F.inline(periods))
    return _latencies_by(placed, ["period", "period_start"])


# Active users --------------------------------------------------------------------


def monthly_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per month and group of users, a sketch of those with an event in it.

    Groups are all users (``dimension`` 'all'), those of each plan and of each channel.
    """
    active = events.where("event_ts IS NOT NULL").select("user_id", F.date_format("event_ts", "yyyy-MM").alias("month"))
    group = lambda name, value: F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("value"))
    groups = F.array(group("all", F.lit(None)), group("plan", F.col("plan")), group("channel", F.col("channel")))
    rows = active.distinct().join(users, "user_id").select("month", "user_id", F.inline(groups))
    return rows.groupBy("month", "dimension", "value").agg(F.theta_sketch_agg("user_id", USERS_LG).alias("users"))


def segment_overlap(summaries: DataFrame) -> DataFrame:
    """Users of each group active in both, and in either, of any two months in which it has active users."""
    # A month may come in several deliveries; users in more than one of them count once.
    months = summaries.groupBy("month", "dimension", "value").agg(F.theta_union_agg("users", USERS_LG).alias("users"))
    a, b = months.alias("a"), months.alias("b")
    same: Column = (F.col("a.dimension") == F.col("b.dimension")) & F.col("a.value").eqNullSafe(F.col("b.value"))
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return a.join(b, same & (F.col("a.month") < F.col("b.month"))).select(
        "a.dimension",
        "a.value",
        "a.month",
        F.col("b.month").alias("later_month"),
        count(F.theta_intersection("a.users", "b.users")).alias("shared_users"),
        count(F.theta_union("a.users", "b.users", USERS_LG)).alias("either_users"),
    )
