"""Reduce stage jobs: standardised features, PCA and Fisher discriminants of customers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import reduction as rd
from tillroll.operators import validation as vl
from tillroll.plans.inputs import customers
from tillroll.plans.sql_common import RFM_CTE, with_ctes
from tillroll.session import materialize, warehouse_dir
from tillroll.sources.tables import write_table

FEATURES = ("recency", "frequency_log", "monetary_log")
Z_FEATURES = tuple(f"z_{c}" for c in FEATURES)
REDUCED_COLUMNS = (
    "customer_id", "recency", "frequency", "monetary", "rfm_score", "rfm_code", "segment",
    "pc1", "pc2", "pc3", "ld1", "ld2",
)


@dataclass
class Reduction:
    """The stored customer table with z-features, and the fitted models."""

    scaled: DataFrame
    standardizer: rd.Standardizer
    pca: rd.PCAModel
    lda: rd.LDAModel


def fit_reduction(spark: SparkSession, tables_dir: str) -> Reduction:
    """Customer table stored once; z-features; PCA and LDA fitted on them."""
    return reduction_of(materialize(customers(spark, tables_dir)))


def reduction_of(rfm: DataFrame) -> Reduction:
    """Fit the standardiser, PCA and LDA on a stored customer table."""
    std = rd.fit_standardizer(rfm, FEATURES)
    scaled = std.transform(rfm, Z_FEATURES)
    pca = rd.fit_pca(scaled, Z_FEATURES)
    lda = rd.fit_lda(scaled, Z_FEATURES, "segment", 3)
    return Reduction(scaled, std, pca, lda)


def reduced_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reduced customer table (PC1-3, LD1-2), stored once for the jobs that reuse it."""
    return reduced_of(fit_reduction(spark, tables_dir))


def reduced_of(red: Reduction) -> DataFrame:
    out = red.lda.transform(red.pca.transform(red.scaled, 3), 2)
    return materialize(out.select(*REDUCED_COLUMNS))


def rfm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    red = fit_reduction(spark, tables_dir)
    return red.scaled.select("customer_id", *Z_FEATURES)


def reduce_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or warehouse_dir(spark)
    return write_table(reduced_table(spark, tables_dir), f"{root}/reduced_customers")


def pca_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    red = fit_reduction(spark, tables_dir)
    return rd.variance_table(spark, red.pca.eigenvalues, "component")


def _loadings(red: Reduction) -> list[tuple[str, int, float]]:
    comps = red.pca.components
    return [(FEATURES[i], j + 1, float(comps[i, j])) for j in range(comps.shape[1]) for i in range(len(FEATURES))]


def pca_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    red = fit_reduction(spark, tables_dir)
    rows = [(f, c, float(np.round(v, 4))) for f, c, v in _loadings(red)]
    return spark.createDataFrame(rows, "feature string, component long, loading double")


def pca_dominant_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    red = fit_reduction(spark, tables_dir)
    comps = red.pca.components
    rows = []
    for j in range(comps.shape[1]):
        i = int(np.argmax(np.abs(comps[:, j])))
        rows.append((j + 1, FEATURES[i], float(comps[i, j])))
    return spark.createDataFrame(rows, "component long, feature string, loading double")


def pca_biplot_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    red = fit_reduction(spark, tables_dir)
    comps, vals = red.pca.components, red.pca.eigenvalues
    rows = [
        (FEATURES[i], float(comps[i, 0] * np.sqrt(max(vals[0], 0.0))), float(comps[i, 1] * np.sqrt(max(vals[1], 0.0))))
        for i in range(len(FEATURES))
    ]
    return spark.createDataFrame(rows, "feature string, x double, y double")


def lda_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    red = fit_reduction(spark, tables_dir)
    return rd.variance_table(spark, red.lda.eigenvalues, "discriminant")


def class_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance of each segment's customers to its centroid over all discriminants."""
    red = fit_reduction(spark, tables_dir)
    k = red.lda.scalings.shape[1]
    cols = [f"ld{j + 1}" for j in range(k)]
    scored = red.lda.transform(red.scaled, k)
    counts = scored.groupBy("segment").agg(F.count(F.lit(1)).cast("long").alias("customers"))
    spread = vl.intra_distance(scored, cols, "segment").withColumnRenamed("intra_distance", "spread")
    return counts.join(spread, "segment").select("segment", "customers", "spread")


def class_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    reduced = reduced_table(spark, tables_dir)
    overall = reduced.select(F.avg("ld1").alias("m1"), F.avg("ld2").alias("m2")).first()
    cent = vl.centroids(reduced, ["ld1", "ld2"], "segment")
    # A missing axis (two segments have one discriminant) adds nothing to the distance.
    gaps = [F.coalesce((F.col(c) - F.lit(m).cast("double")) ** 2, F.lit(0.0)) for c, m in zip(("ld1", "ld2"), overall)]
    dist = F.sqrt(gaps[0] + gaps[1])
    return cent.select("segment", "ld1", "ld2", dist.alias("distance"))


def compare_reductions(spark: SparkSession, tables_dir: str) -> DataFrame:
    red = fit_reduction(spark, tables_dir)
    pv, lv = red.pca.eigenvalues, red.lda.eigenvalues
    pca_held = float(np.sum(pv[:2]) / np.sum(pv)) if np.sum(pv) else 0.0
    lda_held = float(np.sum(lv[:2]) / np.sum(lv)) if len(lv) and np.sum(lv) else 0.0
    lda_best = lda_held > pca_held
    return spark.createDataFrame(
        [("PCA", pca_held, not lda_best), ("LDA", lda_held, lda_best)], "method string, held double, best boolean"
    )


def rfm_scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    red = fit_reduction(spark, tables_dir)
    out = red.lda.transform(red.pca.transform(red.scaled, 2), 2)
    return out.select("customer_id", "segment", "frequency_log", "monetary_log", "pc1", "pc2", "ld1", "ld2")


PLANE = ("pc1", "pc2")


def segment_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vl.centroids(reduced_table(spark, tables_dir), PLANE, "segment")


def segment_centroid_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    cent = vl.centroids(reduced_table(spark, tables_dir), PLANE, "segment")
    return vl.centroid_distances(cent, PLANE, "segment")


def segment_intra_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vl.intra_distance(reduced_table(spark, tables_dir), PLANE, "segment")


def segment_silhouette_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vl.silhouette_samples(reduced_table(spark, tables_dir), PLANE, "segment")


def segment_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = vl.silhouette_samples(reduced_table(spark, tables_dir), PLANE, "segment")
    return vl.silhouette_summary(samples, "segment")


def segment_davies_bouldin(spark: SparkSession, tables_dir: str) -> DataFrame:
    value = vl.davies_bouldin(reduced_table(spark, tables_dir), PLANE, "segment")
    return spark.createDataFrame([(value,)], "davies_bouldin double")


def segment_calinski_harabasz(spark: SparkSession, tables_dir: str) -> DataFrame:
    value = vl.calinski_harabasz(reduced_table(spark, tables_dir), PLANE, "segment")
    return spark.createDataFrame([(value,)], "calinski_harabasz double")


RFM_FEATURES_SQL = with_ctes(
    RFM_CTE,
    """
, m AS (SELECT avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency_log) AS mf,
               stddev_pop(frequency_log) AS sf, avg(monetary_log) AS mm, stddev_pop(monetary_log) AS sm FROM rfm)
SELECT customer_id,
       CASE WHEN sr = 0 THEN 0.0 ELSE (recency - mr) / sr END AS z_recency,
       CASE WHEN sf = 0 THEN 0.0 ELSE (frequency_log - mf) / sf END AS z_frequency_log,
       CASE WHEN sm = 0 THEN 0.0 ELSE (monetary_log - mm) / sm END AS z_monetary_log
FROM rfm, m
""",
)
