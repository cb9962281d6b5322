"""Quantiles with linear interpolation, exact or approximate.

``percentile`` is exact: its aggregation buffer is a map from each distinct
value to its count, merged map-side before the shuffle, so memory grows with
the number of distinct values rather than rows.  That suits quantities,
prices, day counts and order counts.  For high-cardinality columns on very
large inputs, ``approx_quartiles`` uses the bounded-memory sketch of
``percentile_approx`` whose rank error is 1 / accuracy of the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_quantiles(col: Column | str, probs: Sequence[float]) -> Column:
    """Aggregate: array of linearly interpolated quantiles at ``probs``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c.cast("double"), F.array(*[F.lit(float(p)) for p in probs]))


def exact_quantile(col: Column | str, prob: float) -> Column:
    """Aggregate: one linearly interpolated quantile."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c.cast("double"), F.lit(float(prob)))


def approx_quantiles(col: Column | str, probs: Sequence[float], accuracy: int = 10000) -> Column:
    """Aggregate: values whose rank is within n / accuracy of each target rank."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(
        c.cast("double"), F.array(*[F.lit(float(p)) for p in probs]), accuracy
    )
