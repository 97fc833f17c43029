"""Row numbers and dense ranks over a total order, without a one-task window.

A window with ``ORDER BY`` and no ``PARTITION BY`` runs in a single task, and a
window partitioned by a handful of segments runs in a handful. Instead the rows
are range-partitioned on the full sort key (Spark samples the key, so even a
value shared by a third of the rows is split across tasks by the tie-breaker),
sorted within partitions, and pinned with a reliable checkpoint so the layout
cannot change between the passes below. Each partition's row count then gives
the offset of its first row; the offsets table has one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.session import checkpointed

_ID_BITS = 33


def _partitions(spark: SparkSession, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _pinned_layout(df: DataFrame, sort_key: Sequence[Column], num_partitions: int | None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``sort_key``, stored, with partition and row index."""
    spark = df.sparkSession
    laid_out = (
        df.repartitionByRange(_partitions(spark, num_partitions), *sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    return (
        checkpointed(laid_out)
        .withColumn("_pid", F.shiftrightunsigned("_rid", _ID_BITS))
        .withColumn("_idx", F.col("_rid").bitwiseAND(F.lit((1 << _ID_BITS) - 1)))
    )


def _join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """An inner join in which null keys match each other; the columns of ``on`` come once."""
    renamed = right.withColumnsRenamed({c: f"_on_{c}" for c in on})
    same = [F.col(c).eqNullSafe(F.col(f"_on_{c}")) for c in on]
    return left.join(renamed, same).drop(*[f"_on_{c}" for c in on])


def row_numbers(
    df: DataFrame,
    order: Sequence[Column],
    out: str,
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: 1..n in ``order`` (1..k within each ``partition_by`` group).

    ``order`` must be a total order (end it with a unique column) for the
    numbers to be reproducible.
    """
    keys = list(partition_by)
    sort_key = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    tagged = _pinned_layout(df, sort_key, num_partitions)
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_pid", *keys)
        .agg(F.count("*").alias("_n"), F.min("_idx").alias("_first"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    # One row per (partition, group present in it): bounded by partitions plus groups.
    if not keys:
        offsets = F.broadcast(offsets)
    joined = _join_null_safe(tagged, offsets, ["_pid", *keys])
    return joined.withColumn(
        out, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("long")
    ).drop("_rid", "_pid", "_idx", "_offset", "_first")


def global_and_group_row_numbers(
    df: DataFrame,
    order: Sequence[Column],
    global_out: str,
    group: str,
    group_out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Row numbers over all rows and within each value of ``group``, from one sorted layout.

    Within a group the order is the global order restricted to the group, so a
    row's group number is the count of earlier rows of its group plus one. One
    small table of counts per (partition, group) gives both offsets; inside a
    partition the running count per group is a window over that partition only.
    ``group`` must have few distinct values (segments, tiers, actions).
    """
    tagged = _pinned_layout(df, list(order), num_partitions)
    counts = tagged.groupBy("_pid", group).agg(F.count("*").alias("_n"))
    earlier_parts = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    earlier_same_group = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per_part = counts.groupBy("_pid").agg(F.sum("_n").alias("_part_n"))
    part_offsets = per_part.select("_pid", F.coalesce(F.sum("_part_n").over(earlier_parts), F.lit(0)).alias("_goff"))
    group_offsets = counts.select(
        "_pid", group, F.coalesce(F.sum("_n").over(earlier_same_group), F.lit(0)).alias("_soff")
    )
    # Both tables have at most (partitions x groups) rows.
    offsets = F.broadcast(group_offsets.join(part_offsets, "_pid"))
    in_part = Window.partitionBy("_pid", group).orderBy("_idx")
    return (
        _join_null_safe(tagged, offsets, ["_pid", group])
        .withColumn(global_out, (F.col("_goff") + F.col("_idx") + 1).cast("long"))
        .withColumn(group_out, (F.col("_soff") + F.row_number().over(in_part)).cast("long"))
        .drop("_rid", "_pid", "_idx", "_goff", "_soff")
    )


def dense_ranks(
    df: DataFrame,
    value: str,
    out: str,
    descending: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the dense rank of ``value`` (equal values share a rank, no gaps)."""
    distinct = df.select(value).where(F.col(value).isNotNull()).distinct()
    key = F.col(value).desc() if descending else F.col(value).asc()
    ranked = row_numbers(distinct, [key], out, num_partitions=num_partitions)
    return df.join(ranked, value, "left")


def running_totals(
    df: DataFrame, order: str, amount: str, total: str, following: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``total``, the sum of ``amount`` up to and with each row, and ``following``, the next row's ``order``.

    ``order`` must be unique. Each stored partition starts from the sum of those
    before it, so a running sum over billions of rows still runs in parallel.
    """
    tagged = _pinned_layout(df, [F.col(order).asc()], num_partitions)
    along = Window.orderBy("_pid")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    parts = tagged.groupBy("_pid").agg(F.sum(amount).alias("_sum"), F.min(order).alias("_start"))
    parts = parts.select(
        "_pid", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"), F.lead("_start").over(along).alias("_next")
    )
    inside = Window.partitionBy("_pid").orderBy("_idx")
    return (
        tagged.join(F.broadcast(parts), "_pid")
        .withColumn(total, F.col("_offset") + F.sum(amount).over(inside))
        .withColumn(following, F.coalesce(F.lead(order).over(inside), "_next"))
        .drop("_rid", "_pid", "_idx", "_offset", "_next")
    )
