"""Data-quality audits of the raw inputs and contact placeholders.

The warehouse declares keys it never enforces, so these audits make the dirt
visible: repeated or missing primary keys, orphan foreign keys, column
completeness and coded values the scoring would silently ignore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit import schemas
from churnkit.config import COUNTRY_PLACEHOLDER, DEFAULT_CONFIG, EMAIL_PLACEHOLDER, RetentionConfig
from churnkit.sources.inputs import POSITION

# Characters counted as white space when deciding that a string is blank.
BLANK_PATTERN = r"^[ \t\n\r\f\x0B]*$"


def _data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != POSITION]


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values of ``df`` that are NULL or repeat, with row and distinct-row counts.

    Repeating keys are found with a cheap count first; only their rows are then
    compared in full, so the full-row comparison never touches unique keys.
    """
    cols = _data_columns(df)
    full_row = F.struct(*[F.col(c) for c in cols])
    counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
    repeated = counts.where(F.col(key).isNotNull() & (F.col("row_count") > 1))
    distinct_of_repeated = (
        df.join(repeated.select(key), key, "left_semi")
        .groupBy(key)
        .agg(F.count_distinct(full_row).alias("distinct_rows"))
    )
    keyed = repeated.join(distinct_of_repeated, key)
    nulls = df.where(F.col(key).isNull()).agg(
        F.count("*").alias("row_count"), F.count_distinct(full_row).alias("distinct_rows")
    ).where(F.col("row_count") > 0).select(F.lit(None).cast("string").alias(key), "row_count", "distinct_rows")
    return keyed.unionByName(nulls).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        F.col("row_count").cast("long"),
        F.col("distinct_rows").cast("long"),
    )


def pk_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Key violations of the three inputs over their stored rows."""
    return _union_all([key_violations(raw[name], key, name) for name, (_s, key) in schemas.INPUTS.items()])


def fk_orphans(users: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """Enforced order and event rows whose non-NULL user_id matches no enforced user.

    Orphan *ids* are found first at user level (distinct ids, combined
    map-side, anti-joined with users); rows are then matched against that id
    set, which adaptive execution broadcasts when small. A hot known account
    never takes part in a row-level shuffle.
    """
    known = users.select("user_id")
    parts = []
    for name, df, key in (("orders_clean", orders, "order_id"), ("events_clean", events, "event_id")):
        keyed = df.where(F.col("user_id").isNotNull())
        orphan_ids = keyed.select("user_id").distinct().join(known, "user_id", "left_anti")
        parts.append(
            keyed.join(orphan_ids, "user_id", "left_semi").select(
                F.lit(name).alias("table_name"), F.col(key).alias("row_key"), "user_id"
            )
        )
    return _union_all(parts)


def column_completeness(df: DataFrame, table_name: str, schema: T.StructType) -> DataFrame:
    """Rows, NULLs and blank strings per declared column, in one aggregate pass."""
    aggs = [F.count("*").alias("_rows")]
    for f in schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.col(f.name).rlike(BLANK_PATTERN)).alias(f"e__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"e__{f.name}"))
    totals = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n__{f.name}").alias("null_count"),
                F.col(f"e__{f.name}").alias("empty_count"),
            )
            for f in schema.fields
        ]
    )
    return totals.select(F.col("_rows").alias("row_count"), F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "column_name", "row_count", "null_count", "empty_count"
    )


def column_null_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Completeness of every declared column of the three inputs, repeats included."""
    return _union_all(
        [column_completeness(raw[name], name, schema) for name, (schema, _k) in schemas.INPUTS.items()]
    )


def value_domain_audit(orders: DataFrame, events: DataFrame, cfg: RetentionConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored values of the coded columns the scoring matches exactly, and whether it recognises them."""
    recognised_events = (cfg.purchase_event, cfg.cart_event, cfg.pageview_event)
    parts = []
    for name, df, col, known in (
        ("orders_clean", orders, "status", cfg.qualifying_statuses),
        ("events_clean", events, "event_type", recognised_events),
    ):
        parts.append(
            df.groupBy(F.col(col).alias("value"))
            .agg(F.count("*").alias("row_count"))
            .select(
                F.lit(name).alias("table_name"),
                F.lit(col).alias("column_name"),
                "value",
                "row_count",
                F.coalesce(F.col("value").isin(*known), F.lit(False)).alias("recognized"),
            )
        )
    return _union_all(parts)


def fill_placeholders(users: DataFrame) -> DataFrame:
    """Missing email and country become the placeholders the exports show; idempotent."""
    return users.select(
        *[
            F.coalesce(F.col(c), F.lit(EMAIL_PLACEHOLDER)).alias(c)
            if c == "email"
            else F.coalesce(F.col(c), F.lit(COUNTRY_PLACEHOLDER)).alias(c)
            if c == "country"
            else F.col(c)
            for c in schemas.USERS.fieldNames()
        ]
    )
