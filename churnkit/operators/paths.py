"""Paths to a purchase: which sequences of event types sessions contain, and how often buying follows.

Sessions with the same sequence of types are counted first and then handled as
one, so popular behaviour costs one row however many sessions show it. Paths grow
step by step, and only those that enough sessions contain are grown further: a
longer path is never in more sessions than its beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.session import checkpointed

PURCHASE = "purchase"
MAX_STEPS = 5


def session_sequences(events: DataFrame, max_steps: int = MAX_STEPS) -> DataFrame:
    """Distinct sequences: ``steps`` (types but for purchases), how many lie ``before`` the last purchase, ``sessions``.

    A path cannot tell more than ``max_steps`` equal events in a row from
    ``max_steps`` of them, so longer runs are shortened.
    """
    event = F.struct("event_ts", "event_id", "event_type")
    known = events.where("session_id IS NOT NULL AND event_ts IS NOT NULL AND event_type IS NOT NULL")
    visits = known.groupBy("session_id").agg(F.array_sort(F.collect_list(event))["event_type"].alias("types"))

    def new_to_its_run(step, i):
        earlier = F.slice("types", F.greatest(i - max_steps + 1, F.lit(1)), max_steps)
        return (i < max_steps) | F.exists(earlier, lambda other: other != step)

    visits = visits.select(F.filter("types", new_to_its_run).alias("types"))
    from_end = F.array_position(F.reverse("types"), PURCHASE)
    until_last = F.when(from_end > 0, F.size("types") - from_end + 1).otherwise(0).cast("int")
    others = lambda types: F.filter(types, lambda step: step != PURCHASE)
    visits = visits.select(others("types").alias("steps"), F.size(others(F.slice("types", 1, until_last))).alias("before"))
    return visits.groupBy("steps", "before").agg(F.count("*").alias("sessions"))


def _one_step_longer(found: DataFrame) -> DataFrame:
    """Each path with every type that follows it, placed where the longer path is first complete."""
    rest = F.slice("steps", F.col("end") + 1, F.size("steps"))
    longer = found.withColumn("step", F.explode(F.array_distinct(rest)))
    end = F.col("end") + F.array_position(rest, F.col("step")).cast("int")
    return longer.select("steps", "before", "sessions", F.array_append("path", F.col("step")).alias("path"), end.alias("end"))


def paths_to_purchase(events: DataFrame, one_in: int = 10_000, max_steps: int = MAX_STEPS) -> DataFrame:
    """Paths of up to ``max_steps`` types that at least one of ``one_in`` sessions contains, with their purchase rates.

    A session contains a path if its types occur in that order, with or without
    others between them. A purchase counts if it comes after the whole path.
    """
    sequences = checkpointed(session_sequences(events, max_steps))
    total = sequences.agg(F.sum("sessions")).first()[0] or 0
    found = sequences.withColumns({"path": F.array().cast("array<string>"), "end": F.lit(0)})
    frequent = []
    for _ in range(max_steps):
        found = _one_step_longer(found)
        bought = F.when(F.col("end") <= F.col("before"), F.col("sessions")).otherwise(0)
        counts = found.groupBy("path").agg(F.sum("sessions").alias("sessions"), F.sum(bought).alias("purchase_sessions"))
        frequent.append(checkpointed(counts.where(F.col("sessions") * one_in >= total)))
        found = found.join(frequent[-1].select("path"), "path", "left_semi")
    rows = frequent[0]
    for longer in frequent[1:]:
        rows = rows.union(longer)
    return rows.select(
        *[F.get("path", F.lit(i)).alias(f"step_{i + 1}") for i in range(max_steps)],
        "sessions",
        "purchase_sessions",
        (F.col("purchase_sessions") / F.col("sessions")).alias("purchase_rate"),
    )
