"""How long buyers stay active, by the Kaplan-Meier estimate.

A buyer lapses on the day that completes a given stretch without an order. Those who
have not lapsed by the snapshot date are still open: they count among the buyers at
risk for as long as they were watched, and never as lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnkit.config import DEFAULT_CONFIG, RetentionConfig

LAPSE_DAYS = 90


def buyer_cases(orders: DataFrame, snapshot: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Per user with a dated qualifying order up to the snapshot: ``case_days``, and whether they ``lapsed``.

    Orders are reduced to days first, so the window over a user holds at most a row a day.
    """
    day = F.col("created_at").cast("date")
    days = (
        orders.where(F.col("status").isin(*cfg.qualifying_statuses) & F.col("user_id").isNotNull())
        .select("user_id", day.alias("day"))
        .distinct()
        .crossJoin(F.broadcast(snapshot))
        .where("day <= snapshot_date")
    )
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    end = F.date_add("day", lapse_days)
    lapse = F.when((F.coalesce(following, F.date_add(end, 1)) > end) & (end <= F.col("snapshot_date")), end)
    cases = days.withColumn("lapse", lapse).groupBy("user_id").agg(
        F.min("day").alias("start"), F.min("lapse").alias("lapse"), F.first("snapshot_date").alias("snapshot_date")
    )
    return cases.select(
        "user_id",
        F.datediff(F.coalesce("lapse", "snapshot_date"), "start").cast("long").alias("case_days"),
        F.col("lapse").isNotNull().alias("lapsed"),
    )


def lapse_survival(users: DataFrame, cases: DataFrame, group: str = "plan") -> DataFrame:
    """Per value of ``group`` (null included) and length of a case: buyers at risk, lapsed and open, and the share still active."""
    counts = (
        cases.join(users.select("user_id", group), "user_id")
        .groupBy(group, "case_days")
        .agg(F.count_if("lapsed").alias("lapsed_users"), F.count_if(~F.col("lapsed")).alias("open_users"))
    )
    # At most a row per day that was watched.
    by_days = Window.partitionBy(group).orderBy("case_days")
    left = F.sum(F.col("lapsed_users") + F.col("open_users")).over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    at_risk = counts.withColumn("at_risk", left)
    stay = 1.0 - F.col("lapsed_users").cast("double") / F.col("at_risk").cast("double")
    return at_risk.select(
        group,
        "case_days",
        "at_risk",
        "lapsed_users",
        "open_users",
        F.product(stay).over(by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("active_share"),
    )
