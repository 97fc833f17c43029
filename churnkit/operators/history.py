"""What was known about every user at many past dates, from one pass over orders and events.

Scoring a past date anew would read all orders and events once per date. Here every
row is counted once, in the first date that knows it. Running totals per user then
give the state at each date, so the scans cost the same for one date or a hundred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.config import DEFAULT_CONFIG, RetentionConfig
from churnkit.functions.numeric import INTEGRAL, dec, hundredths_to_score, ratio_round_half_away
from churnkit.operators import scoring
from churnkit.operators.reports import mean_round2
from churnkit.operators.risk import exposure_column
from churnkit.session import checkpointed

OUTCOME_DAYS = 90
CUTOFF = "cutoff_date"


def stored_orders(orders: DataFrame) -> DataFrame:
    """The columns of key-enforced ``orders`` that the functions below read, stored, since each of them reads all rows."""
    return checkpointed(orders.select("user_id", "status", "net_amount", "created_at"))


def month_ends(orders: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One row: ``cutoffs``, every month end from the first order's month up to the snapshot date."""
    first = orders.agg(F.min("created_at").cast("date").alias("first")).crossJoin(snapshot)
    months = F.when(F.col("first") <= F.col("snapshot_date"), F.sequence(F.trunc("first", "month"), "snapshot_date", F.expr("interval 1 month")))
    ends = F.filter(F.transform(months, lambda m: F.last_day(m)), lambda d: d <= F.col("snapshot_date"))
    return first.select(F.coalesce(ends, F.array().cast("array<date>")).alias("cutoffs"))


def days_back(snapshot: DataFrame, days: list[int]) -> DataFrame:
    """One row: ``cutoffs``, the dates so many ``days`` before the snapshot, in order."""
    dates = F.array(*[F.date_sub("snapshot_date", d) for d in sorted(days, reverse=True)])
    return snapshot.select(F.when(F.col("snapshot_date").isNotNull(), dates).otherwise(F.array().cast("array<date>")).alias("cutoffs"))


def _slotted(rows: DataFrame, ts: str, cutoffs: DataFrame) -> DataFrame:
    """Rows with their ``day`` and the number of the first cut-off that knows them; undated rows always count."""
    slot = F.when(F.col("day").isNull(), 0).otherwise(F.size(F.filter("cutoffs", lambda c: c < F.col("day"))))
    dated = rows.withColumn("day", F.col(ts).cast("date")).crossJoin(F.broadcast(cutoffs))
    return dated.withColumn("slot", slot).where(F.col("slot") < F.size("cutoffs")).drop("cutoffs")


def calendar(orders: DataFrame, cutoffs: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per cut-off: its number ``slot``, its date and the ``snapshot_date`` known then."""
    completed = _slotted(orders.where(F.col("status") == cfg.snapshot_status), "created_at", cutoffs)
    latest = completed.groupBy("slot").agg(F.max("day").alias("day")).agg(F.collect_list(F.struct("slot", "day")).alias("latest"))
    known = F.filter("latest", lambda s: s["slot"] <= F.col("slot"))
    rows = cutoffs.select(F.posexplode("cutoffs").alias("slot", CUTOFF)).crossJoin(F.broadcast(latest))
    return rows.select("slot", CUTOFF, F.array_max(F.transform(known, lambda s: s["day"])).alias("snapshot_date"))


def states(
    users: DataFrame, orders: DataFrame, events: DataFrame, cutoffs: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per cut-off and known user with any order or event by then, the features that scoring reads and a few more.

    ``orders`` and ``events`` are key-enforced. A user has at most one row per cut-off
    before and after the running totals, however active the account.
    """
    qualifying = orders.where(F.col("status").isin(*cfg.qualifying_statuses) & F.col("user_id").isNotNull())
    bought = _slotted(qualifying, "created_at", cutoffs).groupBy("user_id", "slot").agg(
        F.count("*").alias("frequency"),
        F.sum("net_amount").alias("revenue"),
        F.count_if(F.col("status") != cfg.snapshot_status).alias("undone"),
        F.min("day").alias("first_order_date"),
        F.max("day").alias("last_order_date"),
    )
    seen = _slotted(events.where(F.col("user_id").isNotNull()), "event_ts", cutoffs).groupBy("user_id", "slot").agg(
        F.count("*").alias("events"), F.min("day").alias("first_event_date"), F.max("day").alias("last_event_date")
    )
    both = bought.join(seen, ["user_id", "slot"], "full").join(users.select("user_id"), "user_id", "left_semi")
    by_slot = Window.partitionBy("user_id").orderBy("slot")
    so_far = by_slot.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    running = both.crossJoin(F.broadcast(cutoffs)).select(
        "user_id",
        F.sequence("slot", F.coalesce(F.lead("slot").over(by_slot), F.size("cutoffs")) - 1).alias("slots"),
        total("frequency").cast("long").alias("frequency"),
        total("revenue").cast(schemas.MONEY).alias("total_revenue"),
        total("undone").cast("long").alias("undone_orders"),
        total("events").cast("long").alias("total_events"),
        F.min("first_order_date").over(so_far).alias("first_order_date"),
        F.max("last_order_date").over(so_far).alias("last_order_date"),
        F.min("first_event_date").over(so_far).alias("first_event_date"),
        F.max("last_event_date").over(so_far).alias("last_event_date"),
    )
    # Each state holds until the user's next change.
    running = running.withColumn("slot", F.explode("slots")).drop("slots")
    known = running.join(F.broadcast(calendar(orders, cutoffs, cfg)), "slot").drop("slot")
    recency = F.coalesce(F.datediff("snapshot_date", "last_order_date"), F.lit(cfg.missing_days)).cast("long")
    return known.withColumn("recency_days", recency)


def past_scores(states: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored ``states`` of users scored at each cut-off, with the churn score and segment they had then."""
    return scoring.score_features(states, scoring.exact_bounds(states, cfg, [CUTOFF]), cfg, [CUTOFF])


def outcomes(orders: DataFrame, cutoffs: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG, days: int = OUTCOME_DAYS) -> DataFrame:
    """Per cut-off and user who bought in the ``days`` after it: ``later_revenue``. Others have lapsed."""
    day = F.col("created_at").cast("date")
    before = F.filter("cutoffs", lambda c: (c < day) & (F.date_add(c, days) >= day))
    bought = orders.where(F.col("status").isin(*cfg.qualifying_statuses)).crossJoin(F.broadcast(cutoffs))
    return (
        bought.select("user_id", F.explode(before).alias(CUTOFF), "net_amount")
        .groupBy(CUTOFF, "user_id")
        .agg(F.coalesce(F.sum("net_amount"), F.lit(0)).cast(schemas.MONEY).alias("later_revenue"))
    )


def _rate(part: Column, whole: Column) -> Column:
    return hundredths_to_score(ratio_round_half_away(part.cast(INTEGRAL) * dec(10000), whole), schemas.SCORE)


def risk_history(
    users: DataFrame, orders: DataFrame, events: DataFrame, snapshot: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per month end and segment: the risk seen then, and who really stopped buying afterwards.

    Outcomes are null while the days after a month end are not over.
    """
    orders = stored_orders(orders)
    cutoffs = checkpointed(month_ends(orders, snapshot))
    scored = past_scores(checkpointed(states(users, orders, events, cutoffs, cfg)), cfg)
    scored = scored.select(
        CUTOFF, "user_id", "segment", "total_revenue", "churn_score", F.round(exposure_column(), 2).alias("at_risk")
    )
    later = outcomes(orders, cutoffs, cfg)
    known = scored.join(later, [CUTOFF, "user_id"], "left").groupBy(CUTOFF, "segment").agg(
        F.count("*").alias("customer_count"),
        F.sum("total_revenue").alias("revenue"),
        F.sum("at_risk").alias("at_risk"),
        F.sum("churn_score").alias("scores"),
        F.count("churn_score").alias("with_score"),
        F.count_if(F.col("later_revenue").isNull()).alias("lapsed"),
        F.coalesce(F.sum("later_revenue"), F.lit(0)).alias("later"),
    )
    over = F.date_add(CUTOFF, OUTCOME_DAYS) <= F.col("snapshot_date")
    return known.crossJoin(F.broadcast(snapshot)).select(
        CUTOFF,
        "segment",
        "customer_count",
        F.col("revenue").cast(schemas.MONEY).alias("total_revenue"),
        F.col("at_risk").cast(schemas.MONEY).alias("total_revenue_at_risk"),
        mean_round2(F.col("scores"), F.col("with_score"), schemas.SCORE).alias("avg_churn_score"),
        F.when(over, F.col("lapsed")).alias("lapsed_users"),
        F.when(over, _rate(F.col("lapsed"), F.col("customer_count"))).alias("lapse_rate_pct"),
        F.when(over, F.col("later").cast(schemas.MONEY)).alias("later_revenue"),
    )
