"""Exact arithmetic helpers.

Scores and money must come out the same whatever the row order or partition
count, so sums run on decimals and ratios are rounded with integer arithmetic
instead of binary floating point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Doubles are summed as decimals of this scale so totals do not depend on order.
EXACT_SCALE = 9
EXACT_DOUBLE = T.DecimalType(38, EXACT_SCALE)
INTEGRAL = T.DecimalType(38, 0)


def dec(value: Decimal | int | str) -> Column:
    """A decimal literal (``F.lit`` of a float would be a double)."""
    return F.lit(Decimal(str(value)))


def exact_sum_double(col: Column | str) -> Column:
    """Order-independent sum of a double column, returned as double (NULL if no values)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(EXACT_DOUBLE)).cast("double")


def integral_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for integral decimals with ``a >= 0`` and ``b > 0``.

    ``a - a % b`` is an exact multiple of ``b``, so the decimal division that
    follows is exact whatever scale Spark picks for it.
    """
    return ((a - a % b) / b).cast(INTEGRAL)


def ratio_round_half_away(num: Column, den: Column) -> Column:
    """``num / den`` rounded to an integer, halves away from zero, exactly.

    Inputs are integral decimals; NULL when ``den`` is 0 or either side is NULL.
    """
    n = num.cast(INTEGRAL)
    d = den.cast(INTEGRAL)
    an, ad = F.abs(n), F.abs(d)
    negative = (n < 0) != (d < 0)
    magnitude = integral_div(an * 2 + ad, ad * 2)
    return F.when(ad == 0, F.lit(None).cast(INTEGRAL)).when(
        negative & (an != 0), -magnitude
    ).otherwise(magnitude)


def hundredths_to_score(hundredths: Column, to: T.DecimalType) -> Column:
    """An integral count of hundredths as a two-place decimal."""
    return (hundredths.cast(INTEGRAL) * dec("0.01")).cast(to)
