"""Small relational building blocks used across the stages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import one_row


def slice_by(
    df: DataFrame,
    col: str,
    value,
    negate: bool = False,
    columns: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rows equal to ``value`` (null-safe), or all others when ``negate``, which keeps nulls."""
    same = F.col(col).eqNullSafe(F.lit(value))
    out = df.filter(~same if negate else same)
    if columns:
        out = out.select(*columns)
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    return out


def map_lookup(df: DataFrame, key: str, mapping: Mapping, name: str) -> Column | DataFrame:
    """Add ``name`` = mapping[key]; keys without an entry give null.  The map travels as a literal."""
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return df.withColumn(name, F.try_element_at(F.create_map(*pairs), F.col(key)))


def complete_domain(df: DataFrame, domain: DataFrame, key: str | Sequence[str], fill: Mapping | None = None) -> DataFrame:
    """Every key of ``domain`` in its order, with the rows of ``df``; missing keys get ``fill`` or null."""
    keys = [key] if isinstance(key, str) else list(key)
    out = domain.join(df, keys, "left")
    return out.fillna(dict(fill)) if fill else out


def keep_members(df: DataFrame, col: str, keys: DataFrame, key_col: str | None = None) -> DataFrame:
    """Rows whose ``col`` is in ``keys`` (a left semi join, no duplication)."""
    k = keys.select(F.col(key_col or col).alias(col)).distinct()
    return df.join(k, col, "left_semi")


def with_global_stats(df: DataFrame, **aggs: Column) -> DataFrame:
    """Add whole-table aggregates as literal columns, computed once."""
    row = one_row(df.select(*[a.alias(n) for n, a in aggs.items()]))
    for n in aggs:
        df = df.withColumn(n, F.lit(row[n]))
    return df


def order_by_list(df: DataFrame, col: str, order: Sequence[str], key: str | None = None, n: int | None = None) -> DataFrame:
    """Sort by a business order (values outside it last), then by ``key``; ``n`` gives a preview."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(col))
    sort = [F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1))] + ([F.col(key)] if key else [])
    out = df.orderBy(*sort)
    return out.limit(n) if n is not None else out


def sample_rows(df: DataFrame, key: str, n: int = 200, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly ``n`` rows (fewer if the table is smaller), without replacement.

    Rows are ranked by a hash of (seed, key), so the sample does not depend
    on partitioning; the top-n is a bounded ``TakeOrderedAndProject``.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(n)


def minmax_scale(df: DataFrame, cols: Sequence[str], constant: float = 0.0) -> DataFrame:
    """(x - min) / (max - min) per column over the table; a constant column gives ``constant``."""
    row = one_row(df.select(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]))
    for c in cols:
        lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
        if lo is None or hi == lo:
            df = df.withColumn(c, F.lit(constant))
        else:
            df = df.withColumn(c, (F.col(c) - F.lit(lo)) / F.lit(hi - lo))
    return df
