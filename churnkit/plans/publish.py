"""The derived tables under names of their own in SQL, laid out for the lookups made on them.

Each table serves two lookup columns at once. Sorting by one would scatter the other, so
rows follow a space-filling curve through both: the values of each column are cut into
cells of about equal size, and the bits of the two cell numbers take turns in the sort
key. Rows near each other in either column then lie in few row groups, whose stored
minimum and maximum let a lookup skip the rest.

A name is a catalogue entry that points to one finished version of a table. It moves to
the next version in a single step once all tables are written, so readers see the old
rows or the new ones, and a stopped run changes no name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.plans import sinks
from churnkit.plans.warehouse import RetentionWarehouse
from churnkit.session import checkpointed

LOOKUPS = {
    "user_features": ("user_id", "total_revenue"),
    "churn_scores": ("churn_score", "segment"),
    "revenue_at_risk": ("global_priority_rank", "recommended_action"),
}
CELL_BITS = 6
SAMPLE = 10_000  # values that place the borders of the cells; they affect speed only
ROW_GROUP = 16 * 1024 * 1024


def curve_position(df: DataFrame, columns: Sequence[str], bits: int = CELL_BITS, sample: int = SAMPLE) -> Column:
    """Where a row of the stored table ``df`` lies on a space-filling curve through ``columns``."""
    share = min(1.0, sample / max(1, df.count()))
    drawn = df.select(*columns).sample(share, seed=1).limit(2 * sample).collect()
    position = F.lit(0)
    for place, column in enumerate(columns):
        values = sorted(r[column] for r in drawn if r[column] is not None)
        borders = sorted({values[len(values) * i // (1 << bits)] for i in range(1, 1 << bits)}) if values else []
        # Few distinct values, such as labels, spread over the whole range of cell numbers.
        scale = (1 << bits) // (len(borders) + 1)
        passed = F.filter(F.array(*[F.lit(b) for b in borders]), lambda b: b <= F.col(column)) if borders else F.array()
        cell = F.when(F.col(column).isNull(), 0).otherwise(F.size(passed) * scale)
        for bit in range(bits):
            taken = F.shiftright(cell, bit).bitwiseAND(F.lit(1))
            position = position + F.shiftleft(taken, bit * len(columns) + place)
    return position


def write_for_lookups(
    df: DataFrame, path: str, columns: Sequence[str], num_partitions: int | None = None, row_group: int = ROW_GROUP, bits: int = CELL_BITS
) -> DataFrame:
    """Store ``df`` as the current version of the table at ``path``, laid out for lookups by each of ``columns``."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    order = [F.col("_position"), *[F.col(c) for c in columns]]
    placed = df.withColumn("_position", curve_position(df, columns, bits))
    laid_out = placed.repartitionByRange(n, *order).sortWithinPartitions(*order).drop("_position")
    options = {"parquet.block.size": str(row_group), "parquet.bloom.filter.enabled#user_id": "true"}
    return sinks.write_table(laid_out, path, options=options)


def point_name(spark: SparkSession, name: str, path: str) -> None:
    """Let the SQL name ``name`` stand for the newest complete version of the table at ``path`` from now on."""
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{sinks.newest_version(spark, path)}`")


def publish_derived_tables(wh: RetentionWarehouse, target: str, num_partitions: int | None = None) -> None:
    """Store user_features, churn_scores and revenue_at_risk below ``target`` and give them their names.

    Each table is computed from the stored one before it. Temporary views of the same names would hide the published tables.
    """
    for name, attribute in (("user_features", "features"), ("churn_scores", "scores"), ("revenue_at_risk", "risk")):
        rows = getattr(wh, attribute)
        if name == "revenue_at_risk":
            rows = checkpointed(rows)  # the layout reads each table twice; the other two are stored already
        setattr(wh, attribute, write_for_lookups(rows, f"{target}/{name}", LOOKUPS[name], num_partitions))
    for name in LOOKUPS:
        point_name(wh.spark, name, f"{target}/{name}")


def lookup_report(spark: SparkSession) -> DataFrame:
    """For each published table and lookup column the table's rows, the greatest value, and the rows that hold it."""
    parts = []
    for name, columns in LOOKUPS.items():
        table = spark.table(name)
        totals = table.agg(F.count("*").alias("row_count"), *[F.max(c).alias(c) for c in columns]).first()
        for column in columns:
            matching = table.where(F.col(column) == F.lit(totals[column])).agg(F.count("*").alias("match_count"))
            found = [F.lit(name).alias("table_name"), F.lit(column).alias("lookup_column"), F.lit(totals["row_count"]).cast("long").alias("row_count")]
            value = F.lit(None if totals[column] is None else str(totals[column])).cast("string").alias("top_value")
            parts.append(matching.select(*found, value, "match_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
