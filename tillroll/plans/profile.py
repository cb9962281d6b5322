"""Profile jobs over labelled customers: group means, engagement naming, shares, playbook.

With the RFM ``segment`` as the label these describe the rule-based
segments; the same operators name and describe k-means clusters in
``plans.cluster``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import segments
from tillroll.plans.inputs import customers, segment_actions
from tillroll.plans.sql_common import RFM_CTE, round_even, with_ctes


def segment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.cluster_profile(customers(spark, tables_dir), "segment", digits=2)


def engagement_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    profile = segments.cluster_profile(customers(spark, tables_dir), "segment", digits=2)
    return segments.engagement_scores(profile, "segment")


def radar_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.radar_profile(customers(spark, tables_dir), "segment")


def indexed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.indexed_profile(customers(spark, tables_dir), "segment")


def heatmap_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.heatmap_profile(customers(spark, tables_dir), "segment")


def revenue_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.revenue_contribution(customers(spark, tables_dir), "segment")


def segment_playbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_playbook(customers(spark, tables_dir), segment_actions(spark, tables_dir), "segment")


_MEANS = """
, means AS (
    SELECT segment, count(*) AS customers, avg(recency) AS recency, avg(frequency) AS frequency,
           avg(monetary) AS monetary
    FROM rfm GROUP BY segment
),
long AS (UNPIVOT means ON recency, frequency, monetary INTO NAME metric VALUE mean)
"""

SEGMENT_PROFILE_SQL = with_ctes(
    RFM_CTE,
    f"""
SELECT segment, CAST(count(*) AS BIGINT) AS customers, {round_even("avg(recency)", 2)} AS avg_recency,
       {round_even("avg(frequency)", 2)} AS avg_frequency, {round_even("avg(monetary)", 2)} AS avg_monetary
FROM rfm GROUP BY segment
""",
)

ENGAGEMENT_SCORES_SQL = with_ctes(
    RFM_CTE,
    f"""
, p AS (
    SELECT segment, {round_even("avg(recency)", 2)} AS r, {round_even("avg(frequency)", 2)} AS f,
           {round_even("avg(monetary)", 2)} AS m
    FROM rfm GROUP BY segment
),
s AS (
    SELECT segment,
           (1 - CASE WHEN max(r) OVER () = min(r) OVER () THEN 0 ELSE (r - min(r) OVER ()) / (max(r) OVER () - min(r) OVER ()) END)
         + CASE WHEN max(f) OVER () = min(f) OVER () THEN 0 ELSE (f - min(f) OVER ()) / (max(f) OVER () - min(f) OVER ()) END
         + CASE WHEN max(m) OVER () = min(m) OVER () THEN 0 ELSE (m - min(m) OVER ()) / (max(m) OVER () - min(m) OVER ()) END
           AS engagement
    FROM p
),
r AS (
    SELECT segment, engagement,
           CAST(floor(rank() OVER (ORDER BY engagement DESC) + (count(*) OVER (PARTITION BY engagement) - 1) / 2.0) AS BIGINT) AS rank,
           CAST(row_number() OVER (ORDER BY engagement DESC, segment) AS BIGINT) AS name_rank
    FROM s
)
SELECT segment, engagement, rank, name_rank,
       CASE name_rank WHEN 1 THEN 'Champions' WHEN 2 THEN 'Loyal Customers' WHEN 3 THEN 'At Risk'
                      WHEN 4 THEN 'Lost Customers' END AS label
FROM r
""",
)

RADAR_PROFILE_SQL = with_ctes(
    RFM_CTE,
    _MEANS
    + """
, sc AS (
    SELECT segment, metric,
           CASE WHEN max(mean) OVER (PARTITION BY metric) = min(mean) OVER (PARTITION BY metric) THEN 0
                ELSE (mean - min(mean) OVER (PARTITION BY metric))
                     / (max(mean) OVER (PARTITION BY metric) - min(mean) OVER (PARTITION BY metric)) END AS s
    FROM long
)
SELECT segment, metric, CASE WHEN metric = 'recency' THEN 1 - s ELSE s END AS value FROM sc
""",
)

INDEXED_PROFILE_SQL = with_ctes(
    RFM_CTE,
    _MEANS
    + """
SELECT segment, metric,
       CASE WHEN max(mean) OVER (PARTITION BY metric) = min(mean) OVER (PARTITION BY metric) THEN mean
            ELSE (mean - min(mean) OVER (PARTITION BY metric))
                 / (max(mean) OVER (PARTITION BY metric) - min(mean) OVER (PARTITION BY metric)) * 100.0 END AS value
FROM long
""",
)

HEATMAP_PROFILE_SQL = with_ctes(
    RFM_CTE,
    _MEANS
    + f"""
, rounded AS (SELECT segment, metric, {round_even("mean", 1)} AS raw_mean FROM long),
sc AS (
    SELECT segment, metric, raw_mean,
           CASE WHEN max(raw_mean) OVER (PARTITION BY metric) = min(raw_mean) OVER (PARTITION BY metric) THEN NULL
                ELSE (raw_mean - min(raw_mean) OVER (PARTITION BY metric))
                     / (max(raw_mean) OVER (PARTITION BY metric) - min(raw_mean) OVER (PARTITION BY metric)) END AS s
    FROM rounded
)
SELECT segment, metric, raw_mean, CASE WHEN metric = 'recency' THEN 1 - s ELSE s END AS scaled FROM sc
""",
)

REVENUE_CONTRIBUTION_SQL = with_ctes(
    RFM_CTE,
    """
SELECT segment, sum(monetary) AS revenue, sum(monetary) * 100.0 / sum(sum(monetary)) OVER () AS share
FROM rfm GROUP BY segment
""",
)

SEGMENT_PLAYBOOK_SQL = with_ctes(
    RFM_CTE,
    """
, per AS (
    SELECT segment, count(*) AS customers, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
           avg(monetary) AS avg_monetary, sum(monetary) AS revenue
    FROM rfm GROUP BY segment
)
SELECT a.segment, CAST(coalesce(p.customers, 0) AS BIGINT) AS customers,
       coalesce(p.customers, 0) * 100.0 / (SELECT count(*) FROM rfm) AS share,
       p.avg_recency, p.avg_frequency, p.avg_monetary, p.revenue, a.action
FROM segment_actions a LEFT JOIN per p USING (segment)
""",
)
