"""Learnt forecasts for the days ahead, each held against the rule it may replace.

Every as-of date gets a model of its own, trained on earlier dates whose outcomes were
complete by then. So a forecast for a past date shows what it would have been worth on
that day, and no later row can have a part in it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.config import DEFAULT_CONFIG, RetentionConfig
from churnkit.operators.history import CUTOFF, OUTCOME_DAYS, days_back, outcomes, past_scores, states, stored_orders
from churnkit.session import checkpointed

LESSONS = 3  # earlier dates that a model learns from
TREES = {"numTrees": 40, "maxDepth": 7, "minInstancesPerNode": 20, "subsamplingRate": 0.8, "seed": 1}

#: What a model sees of a user, as SQL; profile columns are left out, since they show the user's latest state.
SIGNALS = {
    "idle": "datediff(cutoff_date, last_order_date)",
    "known": "datediff(cutoff_date, first_order_date)",
    "orders": "frequency",
    "gap": "datediff(last_order_date, first_order_date) / greatest(frequency - 1, 1)",
    "pace": "frequency / (datediff(cutoff_date, first_order_date) + 30)",
    "revenue": "total_revenue",
    "spending": "total_revenue / (datediff(cutoff_date, first_order_date) + 30)",
    "undone": "undone_orders / frequency",
    # Capped, so that it means the same at every date from which events reach back this far.
    "silent": f"least(coalesce(datediff(cutoff_date, last_event_date), {OUTCOME_DAYS}), {OUTCOME_DAYS})",
}


@dataclass
class Forecasts:
    """Scored users at the snapshot date and at earlier dates, with signals and known outcomes."""

    examples: DataFrame
    days: int = OUTCOME_DAYS

    @classmethod
    def prepare(
        cls, users: DataFrame, orders: DataFrame, events: DataFrame, snapshot: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG
    ) -> "Forecasts":
        """All dates come from one pass over orders and events."""
        orders = stored_orders(orders)
        cutoffs = checkpointed(days_back(snapshot, [OUTCOME_DAYS * i for i in range(LESSONS + 2)]))
        scored = past_scores(checkpointed(states(users, orders, events, cutoffs, cfg)), cfg)
        back = F.datediff(F.element_at("cutoffs", -1), CUTOFF).alias("days_back")
        rows = scored.join(outcomes(orders, cutoffs, cfg), [CUTOFF, "user_id"], "left").crossJoin(F.broadcast(cutoffs))
        signals = [F.coalesce(F.expr(signal).cast("double"), F.lit(0.0)).alias(name) for name, signal in SIGNALS.items()]
        usual = (F.greatest(F.expr(SIGNALS["spending"]).cast("double"), F.lit(0.0)) * OUTCOME_DAYS + 1).alias("usual")
        return cls(checkpointed(rows.select(CUTOFF, back, "user_id", "churn_score", "total_revenue", "later_revenue", "first_event_date", usual, *signals)))

    def _known(self, days_back: int) -> tuple[DataFrame, list[str]]:
        """Examples from dates whose outcome was complete ``days_back`` days before the snapshot, and the signals to go by.

        Where events were recorded for too short a time, their absence says nothing. Such dates are
        left out, or, if there are no others, the signal is.
        """
        last = days_back + self.days
        known = self.examples.where(F.col("days_back").between(last, last + self.days * (LESSONS - 1)))
        recorded = known.agg(F.min("first_event_date").alias("since"))
        watched = known.crossJoin(F.broadcast(recorded)).where(F.datediff(CUTOFF, "since") >= self.days)
        if watched.isEmpty():
            return known, [name for name in SIGNALS if name != "silent"]
        return watched, list(SIGNALS)

    def _forecast(self, days_back: int, model: type, label: Column, value: Column, usual: float, **options: str) -> DataFrame:
        """Rows of one as-of date with the learnt ``forecast``; ``usual`` stands in where there is nothing to learn from."""
        wanted = self.examples.where(F.col("days_back") == days_back)
        known, signals = self._known(days_back)
        known = known.withColumn("label", label.cast("double"))
        spread = known.agg(F.min("label"), F.max("label")).first()
        if spread[0] == spread[1]:  # no examples, or all of them ended alike
            return wanted.withColumn("forecast", F.lit(usual if spread[0] is None else spread[0]))
        gather = VectorAssembler(inputCols=signals, outputCol="features")
        fitted = model(labelCol="label", **TREES, **options).fit(gather.transform(known))
        return fitted.transform(gather.transform(wanted)).withColumn("forecast", value)

    def lapse_probability(self, days_back: int) -> DataFrame:
        share = vector_to_array("probability")[1]
        found = self._forecast(days_back, RandomForestClassifier, F.col("later_revenue").isNull(), share, 0.5)
        lapsed = F.when(F.lit(days_back >= self.days), F.col("later_revenue").isNull())
        return found.select(F.col(CUTOFF).alias("as_of_date"), "user_id", "churn_score", lapsed.alias("lapsed"), F.col("forecast").alias("lapse_probability"))

    def expected_revenue(self, days_back: int) -> DataFrame:
        """Learnt as a multiple of what the user would spend at the pace so far, weighted by that amount.

        So an account that buys a thousand times as much as others shifts their forecasts no further than
        its own multiple differs from theirs, and the forecasts of a group still add up to its revenue.
        """
        multiple = F.coalesce("later_revenue", F.lit(0)).cast("double") / F.col("usual")
        found = self._forecast(days_back, RandomForestRegressor, multiple, F.col("prediction"), 0.0, weightCol="usual")
        later = F.when(F.lit(days_back >= self.days), F.coalesce("later_revenue", F.lit(0).cast("decimal(18,2)")))
        return found.select(F.col(CUTOFF).alias("as_of_date"), "user_id", "total_revenue", later.alias("later_revenue"), (F.col("forecast") * F.col("usual")).alias("expected_revenue"))
