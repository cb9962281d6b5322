"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round the binary value to ``digits`` decimals, ties to even.

    ``F.round`` rounds ties away from zero and ``F.bround`` works on the
    decimal text of the double; scaling and ``rint`` matches NumPy, so
    2.125 becomes 2.12 and 1.015 (stored as 1.01499...) becomes 1.01.
    """
    scale = float(10**digits)
    return F.rint(_col(col) * F.lit(scale)) / F.lit(scale)


def nan_to_null(col: Column | str) -> Column:
    c = _col(col)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def is_positive(col: Column | str) -> Column:
    """``x > 0`` that is false for NaN (Spark orders NaN above every number)."""
    c = _col(col)
    return F.coalesce((c > 0) & ~F.isnan(c.cast("double")), F.lit(False))


def minmax(col: Column | str, lo: Column, hi: Column, constant: Column | float = 0.0) -> Column:
    """(x - lo) / (hi - lo), or ``constant`` when the range is empty."""
    c = _col(col)
    const = constant if isinstance(constant, Column) else F.lit(constant)
    return F.when(hi == lo, const).otherwise((c - lo) / (hi - lo))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def millionths(col: Column | str) -> Column:
    """An amount as a whole number of millionths, whose sums do not depend on the order of the rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * 1e6).cast("long")


def exact_sum(col: Column | str) -> Column:
    """Aggregate: the sum of amounts, added up in millionths."""
    return F.sum(millionths(col)) / 1e6
