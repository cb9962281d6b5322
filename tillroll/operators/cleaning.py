"""Validity filters, interquartile fences and the cleaning funnel.

Cleaning keeps an invoice line when it has a customer, is not a
cancellation, has a positive quantity and a positive (non-NaN) price, and
then lies inside the 1.5 x IQR fence on quantity and afterwards on price.
The fences are sequential: price quartiles are taken only over the lines
that passed the quantity fence.  Each fence is one aggregate job whose two
bounds become literals of the next filter, so they reach the Parquet scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.numeric import is_positive
from tillroll.functions.quantiles import approx_quantiles, exact_quantiles
from tillroll.session import one_row

FENCE_COLUMNS = ("quantity", "unit_price")

# Names of the cleaning steps in the data-quality funnel, in order.
FUNNEL_STEPS = (
    "raw",
    "customer_present",
    "not_cancelled",
    "quantity_positive",
    "price_positive",
    "quantity_fence",
    "price_fence",
)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows that are null in any of ``cols`` (as pushable IS NOT NULL filters)."""
    for c in cols:
        df = df.filter(F.col(c).isNotNull())
    return df


def not_cancelled(col: str = "invoice_no", prefix: str = "C") -> Column:
    """True unless the invoice number starts with ``prefix`` (case-sensitive)."""
    return ~F.coalesce(F.col(col).startswith(prefix), F.lit(False))


def drop_cancellations(df: DataFrame, col: str = "invoice_no", prefix: str = "C") -> DataFrame:
    return df.filter(not_cancelled(col, prefix))


def keep_positive(df: DataFrame, cols: Sequence[str] = FENCE_COLUMNS) -> DataFrame:
    """Keep rows where every column is > 0; NaN fails.

    The plain ``> 0`` comparison reaches the Parquet scan; the NaN test on
    floating columns is applied after it.
    """
    for c in cols:
        floating = isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))
        cond = F.col(c) > 0
        df = df.filter(cond & ~F.isnan(F.col(c)) if floating else cond)
    return df


def valid_line() -> Column:
    """The four validity filters as one predicate (no fences)."""
    return (
        F.col("customer_id").isNotNull()
        & not_cancelled()
        & is_positive("quantity")
        & is_positive("unit_price")
    )


def with_line_total(df: DataFrame) -> DataFrame:
    return df.withColumn("line_total", F.col("quantity") * F.col("unit_price"))


def fence_values(
    df: DataFrame, col: str, k: float = 1.5, approximate: bool = False, accuracy: int = 10000
) -> dict:
    """q1, q3, iqr, lower and upper fence of ``col``, from one aggregate.

    Quartiles are linearly interpolated (exact) unless ``approximate``, which
    uses the bounded sketch of ``percentile_approx``.
    """
    quart = (
        approx_quantiles(col, [0.25, 0.75], accuracy)
        if approximate
        else exact_quantiles(col, [0.25, 0.75])
    )
    q = one_row(df.select(quart.alias("q")))["q"]
    if q is None:
        return {"q1": None, "q3": None, "iqr": None, "lower": None, "upper": None}
    q1, q3 = float(q[0]), float(q[1])
    iqr = q3 - q1
    return {"q1": q1, "q3": q3, "iqr": iqr, "lower": q1 - k * iqr, "upper": q3 + k * iqr}


def inside(col: str, bounds: dict, integral: bool = False) -> Column:
    """Inclusive fence test; nothing passes an empty fence.

    For an integer column the bounds become ceil(lower) and floor(upper),
    the same test without a cast, so it can be pushed into the scan.
    """
    if bounds["lower"] is None:
        return F.lit(False)
    if integral:
        lo, hi = math.ceil(bounds["lower"]), math.floor(bounds["upper"])
        return F.col(col).between(F.lit(lo).cast("long"), F.lit(hi).cast("long"))
    return F.col(col).between(F.lit(bounds["lower"]), F.lit(bounds["upper"]))


def iqr_filter(
    df: DataFrame,
    cols: Sequence[str] = FENCE_COLUMNS,
    k: float = 1.5,
    approximate: bool = False,
    counts: bool = True,
) -> tuple[DataFrame, list[dict]]:
    """Sequential fences over ``cols``: the kept rows and one fence dict per column.

    Each fence's quartiles are taken over the rows that passed the earlier
    fences.  With ``counts`` the dicts also carry rows_in and rows_removed,
    counted exactly (one more aggregate per fence).
    """
    reports = []
    for c in cols:
        b = fence_values(df, c, k, approximate)
        integral = isinstance(df.schema[c].dataType, T.IntegralType)
        report = {"column_name": c, **b, "rows_in": None, "rows_removed": None}
        if counts:
            n = one_row(
                df.select(
                    F.count(F.lit(1)).alias("rows_in"),
                    F.count_if(~inside(c, b, integral)).alias("rows_removed"),
                )
            )
            report.update(rows_in=n["rows_in"], rows_removed=n["rows_removed"])
        reports.append(report)
        df = df.filter(inside(c, b, integral))
    return df, reports


FENCE_REPORT_SCHEMA = (
    "column_name string, q1 double, q3 double, iqr double, lower double, upper double, "
    "rows_in long, rows_removed long"
)


def fence_report(spark, reports: list[dict]) -> DataFrame:
    cols = ["column_name", "q1", "q3", "iqr", "lower", "upper", "rows_in", "rows_removed"]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in reports], FENCE_REPORT_SCHEMA)


def valid_lines(raw: DataFrame) -> DataFrame:
    """The four validity filters, in order."""
    df = drop_missing(raw, ["customer_id"])
    df = drop_cancellations(df)
    return keep_positive(df, FENCE_COLUMNS)


def clean_transactions(raw: DataFrame, k: float = 1.5, approximate: bool = False) -> DataFrame:
    """Validity filters, then the quantity and price fences, plus line_total.

    Repeated lines are kept and count in the quartiles; text is untouched.
    """
    kept, _ = iqr_filter(valid_lines(raw), FENCE_COLUMNS, k, approximate, counts=False)
    return with_line_total(kept)


def clean_with_fences(raw: DataFrame, k: float = 1.5, approximate: bool = False) -> tuple[DataFrame, DataFrame]:
    """The clean lines and the two-row fence report, from one set of fence jobs."""
    kept, reports = iqr_filter(valid_lines(raw), FENCE_COLUMNS, k, approximate)
    return with_line_total(kept), fence_report(raw.sparkSession, reports)


def outlier_fences(raw: DataFrame, k: float = 1.5, approximate: bool = False) -> DataFrame:
    """The two fence rows (quantity, then unit_price) as used by ``clean_transactions``."""
    _, reports = iqr_filter(valid_lines(raw), FENCE_COLUMNS, k, approximate)
    return fence_report(raw.sparkSession, reports)


def cleaning_funnel(raw: DataFrame, k: float = 1.5) -> DataFrame:
    """Rows left and removed after each cleaning step.

    The four validity steps are cumulative predicates counted in one pass
    with ``count_if``; the fence steps take the fences' exact removed counts.
    """
    _, reports = iqr_filter(valid_lines(raw), FENCE_COLUMNS, k)
    s1 = F.col("customer_id").isNotNull()
    s2 = s1 & not_cancelled()
    s3 = s2 & is_positive("quantity")
    s4 = s3 & is_positive("unit_price")
    c = one_row(
        raw.select(
            F.count(F.lit(1)).alias("c0"),
            F.count_if(s1).alias("c1"),
            F.count_if(s2).alias("c2"),
            F.count_if(s3).alias("c3"),
            F.count_if(s4).alias("c4"),
        )
    )
    left = [c["c0"], c["c1"], c["c2"], c["c3"], c["c4"]]
    for r in reports:
        left.append(left[-1] - r["rows_removed"])
    rows = []
    for i, name in enumerate(FUNNEL_STEPS):
        removed = 0 if i == 0 else left[i - 1] - left[i]
        share = removed * 100.0 / left[0] if left[0] else None
        rows.append((i, name, left[i], removed, share))
    return raw.sparkSession.createDataFrame(
        rows, "step long, step_name string, rows_left long, rows_removed long, share_removed double"
    )
