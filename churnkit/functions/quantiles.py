"""Exact and approximate percentiles that scale out.

``exact_percentiles`` returns the linearly interpolated p-quantile (position
``p * (n - 1)`` of the sorted values) exactly, in decimal arithmetic, without
collecting a column into one task:

1. Values are counted per log-scale bucket (a few thousand at most), which
   shows the buckets that hold the wanted ranks.
2. Each of those buckets is cut into equal slices, counted in the same way.
3. Only the values of the slices found are counted one by one, and the two
   neighbouring order statistics are interpolated.

Every step counts in the tasks first, so only counts are shuffled. The method is
the same for every size, with or without groups and weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values are compared and interpolated as decimals of this type.
VALUE = T.DecimalType(30, 9)
# Interpolation weights carry up to four decimals (p itself has at most four).
FRACTION_SCALE = 4
#: Equal slices of a log-scale bucket.
SLICES = 4096


@dataclass(frozen=True)
class Quantile:
    """One requested quantile: output column name, value expression, probability."""

    name: str
    value: Column
    p: Decimal


def _p_units(p: Decimal) -> int:
    units = Decimal(p) * 10**FRACTION_SCALE
    if units != units.to_integral_value() or not (0 <= units <= 10**FRACTION_SCALE):
        raise ValueError(f"percentile must lie in [0, 1] with at most {FRACTION_SCALE} decimals: {p}")
    return int(units)


def exact_percentiles(
    df: DataFrame,
    quantiles: Sequence[Quantile],
    group_cols: Sequence[str] = (),
    weight: Column | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Exact interpolated quantiles per group, one column per requested quantile.

    Returns one row per group that has at least one non-NULL value in some
    measure; values are ``decimal(38, 13)`` (NULL where a measure has no
    values). Without ``group_cols`` the result always has exactly one row.
    ``weight`` gives each row a multiplicity, for histograms of value counts.
    With ``few_groups``, say at most some thousand, no row is shuffled to meet its group.
    """
    groups = list(group_cols)
    spread = few_groups or not groups
    weight = F.lit(1) if weight is None else weight
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("q_id"), q.value.cast(VALUE).alias("v"), weight.cast("long").alias("w"))
            for i, q in enumerate(quantiles)
        ]
    )
    # Rows that can't matter are dropped before anything else; equal values are counted in each task.
    key = [*groups, "q_id"]
    rows = df.select(*groups, F.inline(entries)).where(F.col("v").isNotNull() & (F.col("w") > 0))
    rows = rows.withColumn("part", _log_bucket(F.col("v")))
    p_units = F.element_at(F.array(*[F.lit(_p_units(q.p)) for q in quantiles]), F.col("q_id") + 1)
    parts = _counted(rows, key)
    totals = parts.groupBy(*key).agg(F.sum("c").alias("n")).select(*key, *_positions(F.col("n"), p_units))
    chosen = _holding(_matched(parts, totals, key, spread).withColumn("start", F.lit(0).cast("long")), key)

    inside = _matched(rows, chosen.drop("c"), [*key, "part"], spread)
    width = F.nullif(F.col("high") - F.col("low"), F.lit(0).cast(VALUE)).cast("double")
    piece = F.coalesce(F.floor((F.col("v") - F.col("low")).cast("double") / width * SLICES), F.lit(0))
    at = ["lo", "hi", "frac", "start"]
    sliced = inside.select(*key, "v", "w", *at, F.struct("part", piece.alias("slice")).alias("part"))
    chosen = _holding(_counted(sliced, [*key, *at]), [*key], by=["part.part"])

    values = _matched(sliced.drop(*at), chosen.drop("c", "low", "high"), [*key, "part"], spread)
    values = values.groupBy(*key, "part", *at, "v").agg(F.sum("w").alias("c"))
    within = Window.partitionBy(*key, "part").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.withColumn("start", F.col("start") + F.coalesce(F.sum("c").over(within), F.lit(0)))
    return _interpolated(ranked, quantiles, groups, _holds("lo"), _holds("hi"), "v")


def _counted(rows: DataFrame, key: list[str]) -> DataFrame:
    """Weight, smallest and largest value of each part."""
    return rows.groupBy(*key, "part").agg(F.sum("w").alias("c"), F.min("v").alias("low"), F.max("v").alias("high"))


def _holds(rank: str) -> Column:
    """Whether the rank lies among the ``c`` values from position ``start`` on."""
    return (F.col("start") <= F.col(rank)) & (F.col(rank) < F.col("start") + F.col("c"))


def _holding(parts: DataFrame, key: list[str], by: Sequence[str] = ()) -> DataFrame:
    """The parts that hold a wanted rank, with the position at which each starts."""
    before = Window.partitionBy(*key, *by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("start", F.col("start") + F.coalesce(F.sum("c").over(before), F.lit(0)))
    return placed.where(_holds("lo") | _holds("hi"))


def _matched(rows: DataFrame, small: DataFrame, key: list[str], spread: bool) -> DataFrame:
    """Rows joined with a table of a few rows per group, sent to every task if ``spread``."""
    return rows.join(F.broadcast(small) if spread else small, key)


def _interpolated(
    located: DataFrame,
    quantiles: Sequence[Quantile],
    groups: list[str],
    at_lo: Column,
    at_hi: Column,
    value_col: str,
) -> DataFrame:
    """One aggregate picking both neighbours of every quantile and interpolating.

    Without groups it is a global aggregate, which yields exactly one row
    (NULLs when there were no values).
    """
    aggs = []
    for i, q in enumerate(quantiles):
        mine = F.col("q_id") == i
        v_lo = F.max(F.when(mine & at_lo, F.col(value_col)))
        v_hi = F.max(F.when(mine & at_hi, F.col(value_col)))
        frac = F.max(F.when(mine, F.col("frac")))
        value = v_lo + frac * (v_hi - v_lo)
        aggs.append(value.cast(T.DecimalType(38, 13)).alias(q.name))
    return located.groupBy(*groups).agg(*aggs) if groups else located.agg(*aggs)


def _log_bucket(v: Column) -> Column:
    """A monotone bucket of ``v``: sixteen buckets per doubling of the magnitude, zero in between."""
    mag = F.floor(F.log2(F.abs(v).cast("double")) * 16).cast("long")
    return F.when(v > 0, F.lit(1_000_000) + mag).when(v < 0, F.lit(-1_000_000) - mag).otherwise(F.lit(0))


def _positions(n: Column, p_units: Column) -> list[Column]:
    pos = p_units.cast("long") * (n - 1)
    rem = pos % F.lit(10**FRACTION_SCALE)
    # ``pos - rem`` is a multiple of the unit, so the division is exact.
    lo = ((pos - rem) / F.lit(10**FRACTION_SCALE)).cast("long")
    hi = lo + F.when(rem > 0, 1).otherwise(0)
    frac = (rem.cast(T.DecimalType(10, 0)) / 10**FRACTION_SCALE).cast(T.DecimalType(5, FRACTION_SCALE))
    return [lo.alias("lo"), hi.alias("hi"), frac.alias("frac")]


def approx_percentiles(
    df: DataFrame,
    quantiles: Sequence[Quantile],
    group_cols: Sequence[str] = (),
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate quantiles (rank error about ``n / accuracy``), one sketch pass.

    Each returned value is one of the input values. One row per group; without
    ``group_cols`` exactly one row (NULLs on empty input).
    """
    aggs = [
        F.percentile_approx(q.value.cast("double"), float(q.p), accuracy).alias(q.name) for q in quantiles
    ]
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)
