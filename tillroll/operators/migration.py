"""Moves of customers between RFM segments from month to month.

All months are scored together.  Purchases are summed per customer and month;
running sums over a customer's months give their state at each month's end, and
a state holds until the month before the next purchase.  Ranks within a month
come from one global rank over (month, value, customer), less the rank at which
the month starts, so no task sorts all customers of a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import millionths
from tillroll.functions.quantiles import exact_quantiles
from tillroll.operators.ranking import ordinal_rank
from tillroll.operators.rfm import segment_of
from tillroll.session import materialize

NEW = "New"


def monthly_states(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers at every month's end (customer_id, m, last_ts, frequency, monetary), and the months (m, month, snapshot)."""
    by_invoice = clean.groupBy("customer_id", "invoice_no", F.date_format("invoice_ts", "yyyy-MM").alias("month")).agg(
        F.max("invoice_ts").alias("last_ts"), F.sum(millionths("line_total")).alias("spent")
    )
    # An invoice that runs into another month counts in its first one.
    nth = F.row_number().over(Window.partitionBy("customer_id", "invoice_no").orderBy("month"))
    by_month = materialize(
        by_invoice.withColumn("new", (nth == 1).cast("long")).groupBy("customer_id", "month").agg(
            F.max("last_ts").alias("last_ts"), F.sum("new").alias("invoices"), F.sum("spent").alias("spent")
        )
    )
    # One row per calendar month, so one task and a broadcast are enough.
    months = materialize(
        by_month.groupBy("month").agg((F.max("last_ts") + F.expr("INTERVAL 1 DAY")).alias("snapshot"))
        .withColumn("m", F.row_number().over(Window.orderBy("month"))).withColumn("last_m", F.count(F.lit(1)).over(Window.partitionBy()))
    )
    of_customer = Window.partitionBy("customer_id").orderBy("m")
    so_far = of_customer.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("m").over(of_customer) - 1, "last_m")
    states = by_month.join(F.broadcast(months), "month").select(
        "customer_id", "m", until.alias("until"), F.max("last_ts").over(so_far).alias("last_ts"), F.sum("invoices").over(so_far).alias("frequency"),
        (F.sum("spent").over(so_far) / 1e6).alias("monetary"),
    )
    return states.withColumn("m", F.explode(F.sequence("m", "until"))).drop("until"), months.drop("last_m")


def _rank_score(rank: str) -> Column:
    """Quartile of a rank among the month's customers, as for a single customer table."""
    within = F.col(rank) - F.col("before")
    return F.when(F.col("n") == 1, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(4 * (within - 1) / (F.col("n") - 1).cast("double"))))


def monthly_segments(clean: DataFrame) -> DataFrame:
    """(month, m, customer_id, segment): everyone's segment at every month's end, quiet months included."""
    states, months = monthly_states(clean)
    recency = F.timestamp_diff("DAY", F.col("last_ts"), F.col("snapshot"))
    states = states.join(F.broadcast(months), "m").withColumn("recency", recency).drop("last_ts", "snapshot")
    ranked = ordinal_rank(states, ["m", "frequency", "customer_id"], "f_rank")
    ranked = ordinal_rank(ranked, ["m", "monetary", "customer_id"], "m_rank")
    sizes = ranked.groupBy("m").agg(F.count(F.lit(1)).alias("n"), exact_quantiles("recency", [0.25, 0.5, 0.75]).alias("edges"))
    earlier = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    r_score = 4 - F.size(F.filter("edges", lambda e: e < F.col("recency")))
    scored = ranked.join(F.broadcast(sizes), "m").withColumn("rfm_score", r_score + _rank_score("f_rank") + _rank_score("m_rank"))
    return scored.select("month", "m", "customer_id", segment_of("rfm_score").alias("segment"))


def segment_migration(clean: DataFrame) -> DataFrame:
    """(month, from_segment, to_segment, customers, share): where each month's customers were the month before."""
    before = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("m"))
    moves = monthly_segments(clean).select("month", F.coalesce(before, F.lit(NEW)).alias("from_segment"), F.col("segment").alias("to_segment"))
    counted = moves.groupBy("month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    share = F.col("customers") * 100.0 / F.sum("customers").over(Window.partitionBy("month", "from_segment"))
    return counted.withColumn("share", share)
