"""Ranking, bucketing and share operators.

The global ordinal rank is the one that matters at scale: a window without
``partitionBy`` sorts every row in a single task.  ``ordinal_rank`` instead
range-partitions on the (unique) sort key, numbers rows inside each range
partition, and adds the row counts of the earlier partitions, which form a
table with one row per partition.  The numbered table is stored once: range
boundaries come from a sample, so a second evaluation could draw others and
its counts would not fit the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.quantiles import exact_quantiles
from tillroll.session import materialize, one_row, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def ordinal_rank(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n in ``order``, which must be a total order (unique key).

    Ties in the leading columns must be broken by a key column such as
    ``customer_id``; the rank then does not depend on partitioning.
    """
    parts = partitions or shuffle_partitions(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = materialize(
        df.repartitionByRange(parts, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id()
            - F.shiftleft(F.col("_part").cast("long"), _LOCAL_BITS),
        )
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # One row per partition: a proven bound, so the broadcast is safe.
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_part", "_local", "_offset")
    )


def quantile_bucket(
    df: DataFrame, col: str, q: int = 4, name: str | None = None, reverse: bool = False
) -> DataFrame:
    """Bucket by value on interpolated quantile edges, right-closed.

    bucket = 1 + number of inner edges strictly below x, so equal values share
    a bucket and the minimum lands in bucket 1.  ``reverse`` gives q + 1 - bucket.
    """
    out = name or f"{col}_bucket"
    probs = [i / q for i in range(1, q)]
    edges = one_row(df.select(exact_quantiles(col, probs).alias("e")))["e"] or []
    x = F.col(col).cast("double")
    below = sum((F.when(F.lit(float(e)) < x, 1).otherwise(0) for e in edges), F.lit(0))
    bucket = F.lit(1) + below
    if reverse:
        bucket = F.lit(q + 1) - bucket
    return df.withColumn(out, bucket.cast("long"))


def rank_bucket(
    df: DataFrame, col: str, tie: str, q: int = 4, name: str | None = None
) -> DataFrame:
    """Bucket by rank: max(1, ceil(q * (rank - 1) / (n - 1))), 1 when n = 1.

    Equal values can land in different buckets, as with ranking by
    first occurrence; ``ntile`` splits remainders differently.
    """
    out = name or f"{col}_bucket"
    rank_col = f"_{out}_rank"
    n = one_row(df.select(F.count(F.lit(1)).alias("n")))["n"]
    ranked = ordinal_rank(df, [col, tie], rank_col)
    if n <= 1:
        bucket = F.lit(1)
    else:
        bucket = F.greatest(F.lit(1), F.ceil(F.lit(q) * (F.col(rank_col) - 1) / F.lit(float(n - 1))))
    return ranked.withColumn(out, bucket.cast("long")).drop(rank_col)


def average_rank(df: DataFrame, col: str, name: str = "rank", descending: bool = True) -> DataFrame:
    """Mean rank of tied rows, truncated to an integer.  For small tables (groups)."""
    key = F.col(col).desc() if descending else F.col(col).asc()
    w = Window.orderBy(key)
    ties = Window.partitionBy(col)
    return df.withColumn(
        name,
        F.floor(F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2).cast("long"),
    )


def running_total(df: DataFrame, order: str, col: str, name: str = "cumulative") -> DataFrame:
    """Running sum of ``col`` in ``order``.  For small tables (components)."""
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.sum(col).over(w))


def share_of_total(
    df: DataFrame, col: str, name: str = "share", by: Sequence[str] = ()
) -> DataFrame:
    """Percent of the total of ``col``, overall or within ``by``, on aggregated rows."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return df.withColumn(name, F.try_divide(F.col(col) * 100.0, F.sum(col).over(w)))


def flag_best(
    df: DataFrame, metric: str, tie_order: Sequence[Column], name: str = "is_peak", highest: bool = True
) -> DataFrame:
    """Flag the one row with the best non-null ``metric``; ``tie_order`` breaks ties.

    Meant for aggregated tables (months, hours, segments), where a window
    over all rows is a window over a handful of rows.
    """
    metric_col = F.col(metric)
    key = metric_col.desc_nulls_last() if highest else metric_col.asc_nulls_last()
    pos = F.row_number().over(Window.orderBy(key, *tie_order))
    return df.withColumn(name, metric_col.isNotNull() & (pos == 1))
