"""Score stage jobs: the RFM customer table and its segment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import migration, segments, stats
from tillroll.plans.inputs import clean_lines, customers
from tillroll.plans.sql_common import CLEAN_LINES_CTE, RFM_CTE, round_even, with_ctes
from tillroll.session import warehouse_dir
from tillroll.sources.tables import write_table

DESCRIBED = ("recency", "frequency", "monetary", "frequency_log", "monetary_log")


def rfm_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the customer table (replacing an earlier run) and return it."""
    root = out_dir or warehouse_dir(spark)
    return write_table(customers(spark, tables_dir), f"{root}/rfm_customers")


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_summary(customers(spark, tables_dir))


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how many customers moved from one segment to another."""
    return migration.segment_migration(clean_lines(spark, tables_dir))


def segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_counts(customers(spark, tables_dir))


def segment_score_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_score_means(customers(spark, tables_dir))


def describe_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.describe(customers(spark, tables_dir), DESCRIBED, ddof=1)


def rfm_distributions(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    long = stats.unpivot(customers(spark, tables_dir), [], DESCRIBED)
    return stats.histogram_long(long, bins, count_name="customers").select(
        "metric", "bin", "lo", "hi", "customers"
    )


def rfm_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.box_stats(customers(spark, tables_dir), "segment", ("recency", "frequency", "monetary"))


RFM_CUSTOMERS_SQL = with_ctes(
    RFM_CTE,
    """
SELECT customer_id, recency, frequency, monetary, frequency_log, monetary_log, r_score, f_score,
       m_score, rfm_score, rfm_code, segment
FROM rfm
""",
)

SEGMENT_SUMMARY_SQL = with_ctes(
    RFM_CTE,
    f"""
, per AS (
    SELECT segment, count(*) AS customers, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
           avg(monetary) AS avg_monetary, sum(monetary) AS revenue
    FROM rfm GROUP BY segment
),
full_ AS (
    SELECT d.segment, CAST(d.segment_order AS BIGINT) AS segment_order, coalesce(p.customers, 0) AS customers,
           p.avg_recency, p.avg_frequency, p.avg_monetary, p.revenue
    FROM seg_domain d LEFT JOIN per p USING (segment)
),
best AS (SELECT segment_order FROM full_ WHERE revenue IS NOT NULL ORDER BY revenue DESC, segment_order LIMIT 1)
SELECT segment, segment_order, CAST(customers AS BIGINT) AS customers,
       {round_even("avg_recency", 2)} AS avg_recency,
       {round_even("avg_frequency", 2)} AS avg_frequency,
       {round_even("avg_monetary", 2)} AS avg_monetary,
       {round_even("revenue", 2)} AS revenue,
       {round_even("customers * 100.0 / sum(customers) OVER ()", 1)} AS customer_share,
       {round_even("revenue * 100.0 / sum(revenue) OVER ()", 1)} AS revenue_share,
       segment_order = (SELECT segment_order FROM best) AS top_revenue
FROM full_ ORDER BY segment_order
""",
)

SEGMENT_COUNTS_SQL = with_ctes(
    RFM_CTE,
    """
SELECT 'segment' AS kind, segment AS value, count(*) AS customers,
       count(*) * 100.0 / (SELECT count(*) FROM rfm) AS share
FROM rfm GROUP BY segment
UNION ALL
SELECT 'score', CAST(rfm_score AS VARCHAR), count(*), count(*) * 100.0 / (SELECT count(*) FROM rfm)
FROM rfm GROUP BY rfm_score
""",
)

SEGMENT_SCORE_MEANS_SQL = with_ctes(
    RFM_CTE,
    f"""
SELECT d.segment, {round_even("avg(r_score)", 2)} AS avg_r, {round_even("avg(f_score)", 2)} AS avg_f,
       {round_even("avg(m_score)", 2)} AS avg_m
FROM seg_domain d LEFT JOIN rfm USING (segment)
GROUP BY d.segment, d.segment_order ORDER BY d.segment_order
""",
)

DESCRIBE_RFM_SQL = with_ctes(
    RFM_CTE,
    """
, long AS (
    UNPIVOT (SELECT CAST(recency AS DOUBLE) AS recency, CAST(frequency AS DOUBLE) AS frequency,
                    monetary, frequency_log, monetary_log FROM rfm)
    ON recency, frequency, monetary, frequency_log, monetary_log INTO NAME metric VALUE value
)
SELECT metric, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM long GROUP BY metric
""",
)

RFM_DISTRIBUTIONS_SQL = with_ctes(
    RFM_CTE,
    """
, long AS (
    UNPIVOT (SELECT CAST(recency AS DOUBLE) AS recency, CAST(frequency AS DOUBLE) AS frequency,
                    monetary, frequency_log, monetary_log FROM rfm)
    ON recency, frequency, monetary, frequency_log, monetary_log INTO NAME metric VALUE value
),
ranges AS (
    SELECT metric,
           CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo0,
           CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi0
    FROM long GROUP BY metric
),
counts AS (
    SELECT l.metric, CAST(least(floor((value - lo0) * 50.0 / (hi0 - lo0)), 49) AS BIGINT) AS bin, count(*) AS n
    FROM long l JOIN ranges r USING (metric) GROUP BY ALL
)
SELECT r.metric, CAST(b.bin AS BIGINT) AS bin, lo0 + b.bin * ((hi0 - lo0) / 50.0) AS lo,
       lo0 + (b.bin + 1) * ((hi0 - lo0) / 50.0) AS hi, CAST(coalesce(c.n, 0) AS BIGINT) AS customers
FROM ranges r CROSS JOIN range(50) b(bin) LEFT JOIN counts c ON c.metric = r.metric AND c.bin = b.bin
""",
)

RFM_BOX_STATS_SQL = with_ctes(
    RFM_CTE,
    """
, long AS (
    UNPIVOT (SELECT segment, CAST(recency AS DOUBLE) AS recency, CAST(frequency AS DOUBLE) AS frequency, monetary FROM rfm)
    ON recency, frequency, monetary INTO NAME metric VALUE value
),
q AS (
    SELECT segment, metric, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM long GROUP BY segment, metric
)
SELECT q.segment, q.metric, q1, median, q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM long l JOIN q USING (segment, metric)
GROUP BY q.segment, q.metric, q1, median, q3
""",
)

SEGMENT_MIGRATION_SQL = with_ctes(
    CLEAN_LINES_CTE,
    """
, months AS (SELECT date_trunc('month', invoice_ts) AS m, max(invoice_ts) + INTERVAL 1 DAY AS snap FROM clean GROUP BY 1),
metrics AS (
    SELECT m, customer_id, floor((epoch_us(any_value(snap)) - epoch_us(max(invoice_ts))) / 86400000000.0) AS recency,
           count(DISTINCT invoice_no) AS frequency, sum(CAST(round(line_total * 1e6) AS BIGINT)) AS spent
    FROM months JOIN clean ON invoice_ts < m + INTERVAL 1 MONTH GROUP BY m, customer_id
),
edges AS (SELECT m, quantile_cont(recency, [0.25, 0.5, 0.75]) AS e, count(*) AS n FROM metrics GROUP BY m),
ranked AS (
    SELECT metrics.*, n, 4 - CAST(e[1] < recency AS INT) - CAST(e[2] < recency AS INT) - CAST(e[3] < recency AS INT) AS r,
           row_number() OVER (PARTITION BY m ORDER BY frequency, customer_id) AS f_rank,
           row_number() OVER (PARTITION BY m ORDER BY spent, customer_id) AS m_rank
    FROM metrics JOIN edges USING (m)
),
scored AS (
    SELECT m, customer_id, r + CASE WHEN n = 1 THEN 2 ELSE greatest(1, ceil(4 * (f_rank - 1) / CAST(n - 1 AS DOUBLE)))
                                                + greatest(1, ceil(4 * (m_rank - 1) / CAST(n - 1 AS DOUBLE))) END AS score
    FROM ranked
),
named AS (
    SELECT m, customer_id, CASE WHEN score >= 10 THEN 'Champions' WHEN score >= 7 THEN 'Loyal Customers'
                                WHEN score >= 5 THEN 'At Risk' ELSE 'Lost Customers' END AS segment
    FROM scored
),
moves AS (
    SELECT strftime(m, '%Y-%m') AS month, segment AS to_segment,
           coalesce(lag(segment) OVER (PARTITION BY customer_id ORDER BY m), 'New') AS from_segment
    FROM named
)
SELECT month, from_segment, to_segment, count(*) AS customers,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY month, from_segment) AS share
FROM moves GROUP BY month, from_segment, to_segment
""",
)
