"""Segment-level reports over the customer table.

A "label" column names the group: the RFM ``segment`` or a named cluster
label.  Every report aggregates customers into at most a handful of rows,
so the final per-label steps (min-max over groups, ranks, shares) run on a
tiny table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import minmax, round_half_even
from tillroll.operators.ranking import average_rank, flag_best
from tillroll.operators.stats import unpivot, value_counts
from tillroll.schemas import SEGMENTS
from tillroll.session import one_row

RFM_METRICS = ("recency", "frequency", "monetary")


def segment_domain(spark: SparkSession, names: Sequence[str] = SEGMENTS) -> DataFrame:
    """The fixed list of segment names with their business order 1..k."""
    return spark.createDataFrame(
        [(n, i + 1) for i, n in enumerate(names)], "segment string, segment_order long"
    )


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Per segment in business order: count, rounded means and revenue, shares, top flag."""
    spark = rfm.sparkSession
    per = rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"),
        F.sum("monetary").alias("revenue"),
    )
    full = segment_domain(spark).join(per, "segment", "left")
    w = Window.partitionBy()
    out = full.select(
        "segment",
        "segment_order",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        round_half_even("avg_recency", 2).alias("avg_recency"),
        round_half_even("avg_frequency", 2).alias("avg_frequency"),
        round_half_even("avg_monetary", 2).alias("avg_monetary"),
        F.col("revenue").alias("_revenue"),
        round_half_even(
            F.try_divide(F.coalesce("customers", F.lit(0)) * 100.0, F.sum("customers").over(w)), 1
        ).alias("customer_share"),
        round_half_even(F.try_divide(F.col("revenue") * 100.0, F.sum("revenue").over(w)), 1).alias(
            "revenue_share"
        ),
    )
    out = flag_best(out, "_revenue", [F.col("segment_order")], "top_revenue")
    return out.select(
        "segment",
        "segment_order",
        "customers",
        "avg_recency",
        "avg_frequency",
        "avg_monetary",
        round_half_even("_revenue", 2).alias("revenue"),
        "customer_share",
        "revenue_share",
        "top_revenue",
    ).orderBy("segment_order")


def segment_counts(rfm: DataFrame) -> DataFrame:
    """Customers and share per segment and per RFM score."""
    seg = value_counts(rfm, "segment", "value", "customers").withColumn("kind", F.lit("segment"))
    score = value_counts(rfm, F.col("rfm_score").cast("string"), "value", "customers").withColumn(
        "kind", F.lit("score")
    )
    return seg.unionByName(score).select(
        "kind", "value", F.col("customers").cast("long").alias("customers"), "share"
    )


def segment_score_means(rfm: DataFrame) -> DataFrame:
    """Mean R, F and M scores per segment in business order, 2 decimals."""
    per = rfm.groupBy("segment").agg(
        F.avg("r_score").alias("avg_r"), F.avg("f_score").alias("avg_f"), F.avg("m_score").alias("avg_m")
    )
    return (
        segment_domain(rfm.sparkSession)
        .join(per, "segment", "left")
        .orderBy("segment_order")
        .select(
            "segment",
            *[round_half_even(c, 2).alias(c) for c in ("avg_r", "avg_f", "avg_m")],
        )
    )


def cluster_profile(df: DataFrame, label: str = "segment", digits: int | None = 2) -> DataFrame:
    """Per label: customers and mean recency, frequency, monetary (rounded unless digits is None)."""
    per = df.groupBy(label).agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        *[F.avg(m).alias(f"avg_{m}") for m in RFM_METRICS],
    )
    if digits is None:
        return per
    return per.select(
        label, "customers", *[round_half_even(f"avg_{m}", digits).alias(f"avg_{m}") for m in RFM_METRICS]
    )


def engagement_scores(profile: DataFrame, label: str = "segment", names: Sequence[str] = SEGMENTS) -> DataFrame:
    """Min-max the rounded means over groups; engagement = (1 - R) + F + M; rank and name.

    ``rank`` keeps tied groups on their mean rank, truncated; ``name_rank``
    breaks ties by label so every group gets its own name.
    """
    w = Window.partitionBy()
    scaled = {
        m: minmax(f"avg_{m}", F.min(f"avg_{m}").over(w), F.max(f"avg_{m}").over(w), 0.0) for m in RFM_METRICS
    }
    eng = profile.withColumn(
        "engagement", (F.lit(1.0) - scaled["recency"]) + scaled["frequency"] + scaled["monetary"]
    )
    eng = average_rank(eng, "engagement", "rank", descending=True)
    eng = eng.withColumn(
        "name_rank",
        F.row_number().over(Window.orderBy(F.desc("engagement"), F.asc(label))).cast("long"),
    )
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("name_rank").cast("int"))
    return eng.select(
        label,
        "engagement",
        "rank",
        "name_rank",
        F.when(F.col("name_rank") <= len(names), name).alias("label"),
    )


def _group_means_long(df: DataFrame, label: str) -> DataFrame:
    means = cluster_profile(df, label, digits=None)
    return unpivot(means, [label], [f"avg_{m}" for m in RFM_METRICS], "metric", "mean").withColumn(
        "metric", F.regexp_replace("metric", "^avg_", "")
    )


def radar_profile(df: DataFrame, label: str = "segment") -> DataFrame:
    """Unrounded means scaled 0-1 over groups (0 when constant); recency inverted."""
    long = _group_means_long(df, label)
    w = Window.partitionBy("metric")
    scaled = minmax("mean", F.min("mean").over(w), F.max("mean").over(w), 0.0)
    value = F.when(F.col("metric") == "recency", F.lit(1.0) - scaled).otherwise(scaled)
    return long.select(label, "metric", value.alias("value"))


def indexed_profile(df: DataFrame, label: str = "segment") -> DataFrame:
    """Means indexed 0-100 over groups; a constant metric keeps its raw mean."""
    long = _group_means_long(df, label)
    w = Window.partitionBy("metric")
    lo, hi = F.min("mean").over(w), F.max("mean").over(w)
    value = F.when(hi == lo, F.col("mean")).otherwise((F.col("mean") - lo) / (hi - lo) * 100.0)
    return long.select(label, "metric", value.alias("value"))


def heatmap_profile(df: DataFrame, label: str = "segment") -> DataFrame:
    """Means rounded to 1 decimal, scaled 0-1 over groups (null when constant); recency inverted."""
    long = _group_means_long(df, label).withColumn("raw_mean", round_half_even("mean", 1))
    w = Window.partitionBy("metric")
    lo, hi = F.min("raw_mean").over(w), F.max("raw_mean").over(w)
    scaled = F.try_divide(F.col("raw_mean") - lo, hi - lo)
    scaled = F.when(hi == lo, F.lit(None).cast("double")).otherwise(scaled)
    value = F.when(F.col("metric") == "recency", F.lit(1.0) - scaled).otherwise(scaled)
    return long.select(label, "metric", "raw_mean", value.alias("scaled"))


def revenue_contribution(df: DataFrame, label: str = "segment") -> DataFrame:
    per = df.groupBy(label).agg(F.sum("monetary").alias("revenue"))
    return per.withColumn(
        "share", F.try_divide(F.col("revenue") * 100.0, F.sum("revenue").over(Window.partitionBy()))
    )


def segment_playbook(df: DataFrame, actions: DataFrame, label: str = "segment") -> DataFrame:
    """One row per segment of ``actions``: size, share, means, revenue and action text."""
    per = df.groupBy(label).agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(m).alias(f"avg_{m}") for m in RFM_METRICS],
        F.sum("monetary").alias("revenue"),
    ).withColumnRenamed(label, "segment")
    full = actions.select("segment", "action").join(per, "segment", "left")
    customers = F.coalesce("customers", F.lit(0)).cast("long")
    # ``full`` has one row per segment of ``actions``; the segments of the
    # customer table that are not in ``actions`` still count in the total.
    total = F.lit(one_row(df.select(F.count(F.lit(1)).alias("n")))["n"]).cast("double")
    return full.select(
        "segment",
        customers.alias("customers"),
        F.coalesce(F.try_divide(customers * 100.0, total), F.lit(0.0)).alias("share"),
        *[f"avg_{m}" for m in RFM_METRICS],
        "revenue",
        "action",
    )


def label_crosstab(df: DataFrame, a: str, b: str, domain: Sequence[str] = SEGMENTS) -> DataFrame:
    """Zero-filled counts of ``a`` against ``b`` over the label domain, with row percentages."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(x, y) for x in domain for y in domain], f"{a} string, {b} string")
    counts = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("customers"))
    full = grid.join(counts, [a, b], "left").withColumn(
        "customers", F.coalesce("customers", F.lit(0)).cast("long")
    )
    row_total = F.sum("customers").over(Window.partitionBy(a))
    return full.withColumn("row_share", F.coalesce(F.try_divide(F.col("customers") * 100.0, row_total), F.lit(0.0)))


def label_agreement(df: DataFrame, a: str, b: str, domain: Sequence[str] = SEGMENTS) -> DataFrame:
    """Share of rows with a == b: overall ('All') and per value of ``a`` (0 for an empty row)."""
    spark = df.sparkSession
    same = F.coalesce(F.col(a) == F.col(b), F.lit(False))
    per = df.groupBy(a).agg(F.count(F.lit(1)).alias("customers"), F.count_if(same).alias("agree"))
    names = spark.createDataFrame([(n, i + 1) for i, n in enumerate(domain)], f"{a} string, _order long")
    per_label = names.join(per, a, "left").select(
        F.col(a).alias("scope"),
        "_order",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce("agree", F.lit(0)).cast("long").alias("agree"),
    )
    overall = df.select(
        F.lit("All").alias("scope"),
        F.lit(0).cast("long").alias("_order"),
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(same).cast("long").alias("agree"),
    )
    both = overall.unionByName(per_label)
    return both.select(
        "scope",
        "customers",
        "agree",
        F.coalesce(F.try_divide(F.col("agree") * 100.0, F.col("customers").cast("double")), F.lit(0.0)).alias(
            "agreement"
        ),
    ).orderBy("_order")
