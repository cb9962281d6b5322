"""Recency / frequency / monetary metrics, scores and segments.

Per customer: recency is the number of whole days from the last purchase to
the snapshot (latest timestamp + 1 day), frequency the distinct invoices and
monetary the exactly summed line totals, so that equal spends tie.  The recency score bins by interpolated
quartile edges (reversed, so recent buyers score 4); frequency and monetary
scores bin by rank, ties broken by customer id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numeric import exact_sum
from tillroll.operators.ranking import quantile_bucket, rank_bucket
from tillroll.schemas import SEGMENT_CUTS, SEGMENTS
from tillroll.session import materialize, one_row

RFM_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "frequency_log",
    "monetary_log",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "rfm_code",
    "segment",
)


def rfm_metrics(clean: DataFrame) -> DataFrame:
    """One row per customer: recency (days, >= 1), frequency, monetary.

    The aggregate runs partially on the map side, so a customer holding a
    large share of all lines reaches the shuffle as one row per task.
    The per-customer table is checkpointed once: the snapshot, the quartile
    edges and both rank passes then read it instead of re-running the line
    scan and the fences.  The latest purchase over all customers is the
    latest clean timestamp, so the snapshot needs no second line pass.
    """
    per_customer = materialize(
        clean.groupBy("customer_id").agg(
            F.max("invoice_ts").alias("last_ts"),
            F.count_distinct("invoice_no").alias("frequency"),
            exact_sum("line_total").alias("monetary"),
        )
    )
    latest = one_row(per_customer.select(F.max("last_ts").cast("string").alias("t")))["t"]
    snapshot = F.lit(latest).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    return per_customer.select(
        "customer_id",
        F.timestamp_diff("DAY", F.col("last_ts"), snapshot).cast("long").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
    )


def with_log1p(df: DataFrame, cols: Sequence[str] = ("frequency", "monetary")) -> DataFrame:
    for c in cols:
        df = df.withColumn(f"{c}_log", F.log1p(F.col(c).cast("double")))
    return df


def rfm_scores(rfm: DataFrame) -> DataFrame:
    """r_score (reversed quartile bins), f_score and m_score (rank quartiles), their sum and code."""
    scored = quantile_bucket(rfm, "recency", 4, "r_score", reverse=True)
    scored = rank_bucket(scored, "frequency", "customer_id", 4, "f_score")
    scored = rank_bucket(scored, "monetary", "customer_id", 4, "m_score")
    return scored.withColumn(
        "rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("long")
    ).withColumn(
        "rfm_code",
        F.concat(
            F.col("r_score").cast("string"),
            F.col("f_score").cast("string"),
            F.col("m_score").cast("string"),
        ),
    )


def segment_of(score_col: str = "rfm_score", cuts: Sequence[int] = SEGMENT_CUTS):
    c = F.col(score_col)
    expr = F.when(c >= cuts[0], F.lit(SEGMENTS[0]))
    for cut, name in zip(cuts[1:], SEGMENTS[1:]):
        expr = expr.when(c >= cut, F.lit(name))
    return expr.otherwise(F.lit(SEGMENTS[-1]))


def rfm_segments(scored: DataFrame, cuts: Sequence[int] = SEGMENT_CUTS) -> DataFrame:
    return scored.withColumn("segment", segment_of("rfm_score", cuts))


def rfm_customers(clean: DataFrame) -> DataFrame:
    """The customer table: metrics, logs, scores, code and segment."""
    rfm = with_log1p(rfm_metrics(clean))
    return rfm_segments(rfm_scores(rfm)).select(*RFM_COLUMNS)


def segment_order_col(col: str = "segment"):
    """Business order 1..4 of a segment name (null for other values)."""
    pos = F.array_position(F.array(*[F.lit(s) for s in SEGMENTS]), F.col(col))
    return F.when(pos > 0, pos).cast("long")
