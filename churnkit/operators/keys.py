"""Primary-key enforcement: the clean layer every feature reads.

Inputs arrive with repeated and missing keys. The clean layer behaves like an
insert-once load: a row with a NULL key is rejected (``null_key``); of the rows
sharing a key, the first in stored order is kept and every later one is
rejected (``duplicate_key``), even when its other values differ. Keys compare
exactly. Foreign keys are not enforced.

The kept row per key is found with an aggregate (minimum of the stored
position packed with the needed columns), so map-side combining absorbs even a
key repeated millions of times; no window has to hold a whole key group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit import schemas
from churnkit.sources.inputs import POSITION

KEPT = "kept"
NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"


def first_copies(
    df: DataFrame, key: str, columns: Sequence[str] | None = None, identical_copies: bool = False
) -> DataFrame:
    """The first stored row of every non-NULL ``key``, restricted to ``columns``.

    ``df`` must carry the stored-position column added by the loaders. When the
    table guarantees that rows sharing a key are exact copies, every copy is the
    first one, so a hash ``distinct`` (no sort, combined map-side) gives the
    same rows.
    """
    wanted = [c for c in (columns or [c for c in df.columns if c != POSITION]) if c != key]
    if identical_copies:
        return df.where(F.col(key).isNotNull()).select(key, *wanted).distinct()
    packed = F.struct(F.col(POSITION).alias("_p"), *[F.col(c) for c in wanted])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(packed).alias("_first"))
        .select(key, *[F.col(f"_first.{c}").alias(c) for c in wanted])
    )


# Orders and events are delivered so that rows repeating a key are exact copies
# (re-deliveries); users may repeat a key with different values (re-exports).
IDENTICAL_COPIES = {"users_clean": False, "orders_clean": True, "events_clean": True}


def enforced_users(raw_users: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return first_copies(raw_users, "user_id", columns or schemas.USERS.fieldNames())


def enforced_orders(raw_orders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return first_copies(raw_orders, "order_id", columns or schemas.ORDERS.fieldNames(), identical_copies=True)


def enforced_events(raw_events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    return first_copies(raw_events, "event_id", columns or schemas.EVENTS.fieldNames(), identical_copies=True)


def rejected_rows(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Every rejected row of ``df``: its table, the reason and the row itself."""
    data_cols = [c for c in df.columns if c != POSITION]
    firsts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(POSITION).alias("_first_pos"), F.count("*").alias("_copies"))
        .where(F.col("_copies") > 1)
        .drop("_copies")
    )
    # Only keys that repeat take part in the join; the rest of the table is skipped.
    dups = (
        df.join(firsts, key)
        .where(F.col(POSITION) != F.col("_first_pos"))
        .select(F.lit(DUPLICATE_KEY).alias("reason"), *data_cols)
    )
    nulls = df.where(F.col(key).isNull()).select(F.lit(NULL_KEY).alias("reason"), *data_cols)
    return nulls.unionByName(dups).select(F.lit(table_name).alias("table_name"), "reason", *data_cols)


def key_outcome_counts(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Rows kept, rejected for a NULL key and rejected as later copies of a key.

    Counts come from one aggregate per key: every non-NULL key keeps one row
    and rejects the rest. Outcomes without rows are omitted.
    """
    per_key = df.groupBy(key).agg(F.count("*").alias("_rows"))
    totals = per_key.agg(
        F.sum(F.when(F.col(key).isNull(), F.col("_rows"))).alias(NULL_KEY),
        F.count(key).alias(KEPT),
        F.sum(F.when(F.col(key).isNotNull(), F.col("_rows") - 1)).alias(DUPLICATE_KEY),
    )
    outcomes = F.array(
        *[
            F.struct(F.lit(o).alias("outcome"), F.coalesce(F.col(o), F.lit(0)).cast("long").alias("row_count"))
            for o in (KEPT, NULL_KEY, DUPLICATE_KEY)
        ]
    )
    return (
        totals.select(F.inline(outcomes))
        .where(F.col("row_count") > 0)
        .select(F.lit(table_name).alias("table_name"), "outcome", "row_count")
    )


def clean_layer_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Per input table and outcome, the number of rows; counts add up to the stored rows."""
    parts = [key_outcome_counts(raw[name], key, name) for name, (_s, key) in schemas.INPUTS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
