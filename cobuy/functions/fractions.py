"""Exact comparisons of count ratios with decimal thresholds.

A rule is kept when ``correct / total`` is strictly above a threshold such as
0.4.  Comparing doubles would keep 2/5 on some inputs, so the ratio is
compared by cross-multiplication in integer decimals instead.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_fraction(threshold) -> tuple[int, int]:
    numerator, denominator = Decimal(str(threshold)).as_integer_ratio()
    return numerator, denominator


def ratio_above(numerator: Column, denominator: Column, threshold) -> Column:
    """``numerator / denominator > threshold`` exactly; false when the denominator is 0.

    Doubles rule out the ratios that are clearly below first, which spares most rows the decimals.
    """
    p, q = _as_fraction(threshold)
    likely = numerator.cast("double") >= denominator.cast("double") * F.lit(p / q * (1 - 1e-9))
    left = numerator.cast("decimal(20,0)") * F.lit(q).cast("decimal(18,0)")
    right = denominator.cast("decimal(20,0)") * F.lit(p).cast("decimal(18,0)")
    return (denominator > 0) & likely & (left > right)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def fraction_digits(numerator: Column, denominator: Column) -> tuple[Column, Column]:
    """The first 18 and the next 18 decimals of a fraction from 0 to 1, as longs (10**18 for 1).

    Two different fractions differ within 36 decimals if their denominators are below 10**18,
    so sorting by both columns orders them exactly where doubles would tie.
    """
    shift = F.lit(10 ** 18).cast("decimal(19,0)")
    scaled = numerator.cast("decimal(19,0)") * shift
    rest = (scaled % denominator.cast("decimal(19,0)")).cast("decimal(19,0)") * shift
    return F.call_function("div", scaled, denominator), F.call_function("div", rest, denominator)
