"""Cluster stage jobs: k-means, k-medoids, DBSCAN and Ward on the reduced customers,
their comparison, and the naming of k-means clusters (profile stage).

k-means, k-medoids and DBSCAN work in the plane of the first two principal
components; Ward is fitted on the three standardised features and scored in
that plane like the others.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import clustering as cl
from tillroll.operators import density as dn
from tillroll.operators import hierarchy as hy
from tillroll.operators import segments as sg
from tillroll.operators import validation as vl
from tillroll.plans.reduce import FEATURES, PLANE, fit_reduction, reduced_of, reduced_table
from tillroll.session import materialize, side_by_side, warehouse_dir
from tillroll.sources.tables import write_table

FINAL_K = 4
CUT_HEIGHT = 8.0  # for a tree of CUT_HEIGHT_CUSTOMERS
CUT_HEIGHT_CUSTOMERS = 200
LAST_GROUPS = 40
SWEEP_KS = range(2, 11)
N_INIT = 10
MIN_SAMPLES = 5
METRICS = (("euclidean", 2.0), ("manhattan", 1.0), ("minkowski_p3", 3.0))


def _kmeans_labels(reduced: DataFrame) -> tuple[DataFrame, float]:
    return cl.kmeans(reduced, PLANE, FINAL_K, N_INIT, 42)


def kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled, _ = _kmeans_labels(reduced_table(spark, tables_dir))
    return labelled.select("customer_id", "pc1", "pc2", "cluster")


def sweep_table(spark: SparkSession, reduced: DataFrame) -> DataFrame:
    fits = cl.kmeans_fits(reduced, PLANE, list(SWEEP_KS), N_INIT, 42)

    def scored(k: int) -> tuple:
        labelled = materialize(cl.kmeans_labels(reduced, PLANE, fits[k]).select("customer_id", *PLANE, "cluster"))
        return k, fits[k].inertia, vl.mean_silhouette(vl.silhouette_samples(labelled, PLANE, "cluster"))

    rows = side_by_side(spark, [partial(scored, k) for k in SWEEP_KS])
    return spark.createDataFrame(rows, "k long, inertia double, silhouette double")


def kmeans_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sweep_table(spark, reduced_table(spark, tables_dir))


def best_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k with the highest silhouette (the lower k wins a tie); the final k stays 4."""
    sweep = kmeans_sweep(spark, tables_dir).collect()
    top = min(sweep, key=lambda r: (-(r["silhouette"] if r["silhouette"] is not None else -2.0), r["k"]))
    return spark.createDataFrame(
        [(top["k"], top["silhouette"], FINAL_K)], "best_k long, best_silhouette double, final_k long"
    )


def kmedoids(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled, _ = cl.kmedoids(reduced_table(spark, tables_dir), PLANE, FINAL_K, 2.0, 300, 42)
    return labelled.select("customer_id", "pc1", "pc2", "cluster", "is_medoid")


def distance_table(spark: SparkSession, reduced: DataFrame) -> DataFrame:
    def scored(name: str, p: float) -> tuple:
        labelled, _ = cl.kmedoids(reduced, PLANE, FINAL_K, p, 300, 42)
        labelled = materialize(labelled.select("customer_id", *PLANE, "cluster"))
        idx = vl.cluster_indices(labelled, PLANE, "cluster", p=p)
        return name, p, idx["silhouette"], idx["davies_bouldin"], idx["calinski_harabasz"]

    rows = side_by_side(spark, [partial(scored, name, p) for name, p in METRICS])
    return spark.createDataFrame(
        rows, "metric string, p double, silhouette double, davies_bouldin double, calinski_harabasz double"
    )


def compare_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distance_table(spark, reduced_table(spark, tables_dir))


def distance_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vote per index (highest silhouette, lowest Davies-Bouldin, highest Calinski-Harabasz).

    The metric with most votes is best; on a tie the metric listed first wins.
    """
    scores = compare_distances(spark, tables_dir).collect()
    order = {name: i for i, (name, _p) in enumerate(METRICS)}

    def winner(col: str, high: bool) -> str:
        valid = [r for r in scores if r[col] is not None]
        if not valid:
            return ""
        return min(valid, key=lambda r: ((-r[col]) if high else r[col], order[r["metric"]]))["metric"]

    votes = {
        "silhouette": winner("silhouette", True),
        "davies_bouldin": winner("davies_bouldin", False),
        "calinski_harabasz": winner("calinski_harabasz", True),
    }
    counts = {r["metric"]: sum(1 for v in votes.values() if v == r["metric"]) for r in scores}
    top = max(counts.values()) if counts else 0
    chosen = min((m for m in counts if counts[m] == top), key=lambda m: order[m]) if counts else None
    rows = [
        (
            r["metric"],
            votes["silhouette"] == r["metric"],
            votes["davies_bouldin"] == r["metric"],
            votes["calinski_harabasz"] == r["metric"],
            counts[r["metric"]],
            counts[r["metric"]] == top,
            r["metric"] == chosen,
        )
        for r in sorted(scores, key=lambda r: order[r["metric"]])
    ]
    return spark.createDataFrame(
        rows,
        "metric string, silhouette_vote boolean, davies_bouldin_vote boolean, calinski_harabasz_vote boolean, "
        "votes long, tagged_best boolean, winner boolean",
    )


def _k_distance(reduced: DataFrame) -> DataFrame:
    return dn.k_distance(reduced, PLANE, MIN_SAMPLES)


def k_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _k_distance(reduced_table(spark, tables_dir))


def knee_eps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dn.knee_eps(materialize(_k_distance(reduced_table(spark, tables_dir))))


def _dbscan(reduced: DataFrame) -> DataFrame:
    eps = dn.knee_eps(materialize(_k_distance(reduced))).first()["eps"]
    return dn.dbscan(reduced, PLANE, eps, MIN_SAMPLES)


def dbscan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dbscan(reduced_table(spark, tables_dir))


def dbscan_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, core customers, noise and links per cell of the principal-component plane."""
    reduced = reduced_table(spark, tables_dir)
    eps = dn.knee_eps(materialize(_k_distance(reduced))).first()["eps"]
    cells = dn.density_cells(reduced, PLANE, eps, MIN_SAMPLES)
    return cells.withColumnsRenamed({f"cell_{PLANE[0]}": "cell_x", f"cell_{PLANE[1]}": "cell_y"})


def label_summary(labelled: DataFrame, label: str) -> dict:
    """Clusters (noise -1 excluded), noise, its share, and indices over non-noise points."""
    counts = labelled.groupBy(label).count().collect()
    total = sum(r["count"] for r in counts)
    noise = sum(r["count"] for r in counts if r[label] == -1)
    clusters = sum(1 for r in counts if r[label] != -1)
    clean = labelled.filter(F.col(label) != -1)
    idx = {"silhouette": None, "davies_bouldin": None, "calinski_harabasz": None}
    if clusters >= 2 and total - noise > clusters:
        idx = vl.cluster_indices(clean, PLANE, label)
    return {"clusters": clusters, "noise": noise, "noise_share": noise * 100.0 / total if total else None, **idx}


def dbscan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    reduced = reduced_table(spark, tables_dir)
    labelled = materialize(_dbscan(reduced).join(reduced.select("customer_id", *PLANE), "customer_id"))
    s = label_summary(labelled, "cluster")
    return spark.createDataFrame(
        [(s["clusters"], s["noise"], s["noise_share"], s["silhouette"], s["davies_bouldin"], s["calinski_harabasz"])],
        "clusters long, noise long, noise_share double, silhouette double, davies_bouldin double, calinski_harabasz double",
    )


def _ward(spark: SparkSession, tables_dir: str):
    return _ward_of(fit_reduction(spark, tables_dir))


def _ward_of(red):
    scaled = red.scaled.select("customer_id", *[f"z_{c}" for c in FEATURES])
    return scaled, hy.ward_tree(scaled, [f"z_{c}" for c in FEATURES])


def ward_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, tree = _ward(spark, tables_dir)
    return hy.tree_table(spark, tree).withColumn("exact", F.lit(tree.exact))


def ward_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaled, tree = _ward(spark, tables_dir)
    return hy.ward_labels(scaled, [f"z_{c}" for c in FEATURES], tree, FINAL_K).select("customer_id", "cluster")


def cut_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's leaf of the Ward tree and their group at a height and at the last groups.

    Ward heights grow with the square root of the number of customers, and so does the cut.
    """
    scaled, tree = _ward(spark, tables_dir)
    height = CUT_HEIGHT * math.sqrt(tree.sizes.sum() / CUT_HEIGHT_CUSTOMERS)
    cuts = {"height_group": hy.groups_at(tree, height), "last_group": LAST_GROUPS}
    return hy.cut_labels(scaled, [f"z_{c}" for c in FEATURES], tree, cuts).select("customer_id", "leaf", *cuts)


def clustered_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reduced customers with k-means, DBSCAN and Ward labels, stored once."""
    red = fit_reduction(spark, tables_dir)
    return clustered_of(reduced_of(red), red)


def clustered_of(reduced: DataFrame, red) -> DataFrame:
    steps = [partial(_kmeans_labels, reduced), partial(_dbscan, reduced), partial(_ward_of, red)]
    (km, _), db, (scaled, tree) = side_by_side(reduced.sparkSession, steps)
    wd = hy.ward_labels(scaled, [f"z_{c}" for c in FEATURES], tree, FINAL_K)
    out = (
        reduced.join(km.select("customer_id", F.col("cluster").alias("kmeans_cluster")), "customer_id")
        .join(db.select("customer_id", F.col("cluster").alias("dbscan_cluster")), "customer_id")
        .join(wd.select("customer_id", F.col("cluster").alias("ward_cluster")), "customer_id")
    )
    return materialize(out)


def cluster_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or warehouse_dir(spark)
    return write_table(clustered_table(spark, tables_dir), f"{root}/clustered_customers")


def compare_algorithms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters, noise and indices of each labelling on (pc1, pc2); the best silhouette wins (null as 0)."""
    clustered = clustered_table(spark, tables_dir)

    def scored(name: str) -> list:
        s = label_summary(clustered.select("customer_id", *PLANE, F.col(f"{name}_cluster").alias("label")), "label")
        return [name, s["clusters"], s["noise"], s["silhouette"], s["davies_bouldin"], s["calinski_harabasz"]]

    rows = side_by_side(spark, [partial(scored, name) for name in ("kmeans", "dbscan", "ward")])
    best = max(range(len(rows)), key=lambda i: (rows[i][3] if rows[i][3] is not None else 0.0, -i))
    return spark.createDataFrame(
        [(*r, i == best) for i, r in enumerate(rows)],
        "algorithm string, clusters long, noise long, silhouette double, davies_bouldin double, "
        "calinski_harabasz double, winner boolean",
    )


def final_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustered customers with ``cluster_label``: k-means clusters named by engagement rank."""
    return final_of(clustered_table(spark, tables_dir))


def final_of(clustered: DataFrame) -> DataFrame:
    profile = sg.cluster_profile(clustered, "kmeans_cluster", digits=2)
    names = sg.engagement_scores(profile, "kmeans_cluster").select("kmeans_cluster", F.col("label").alias("cluster_label"))
    # One row per cluster: bounded by k.
    return materialize(clustered.join(F.broadcast(names), "kmeans_cluster", "left"))


def profile_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    root = out_dir or warehouse_dir(spark)
    return write_table(final_table(spark, tables_dir), f"{root}/final_customers")


def label_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.label_crosstab(final_table(spark, tables_dir), "cluster_label", "segment")


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.label_agreement(final_table(spark, tables_dir), "cluster_label", "segment")


def cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster label: size, share, means, revenue share, silhouette; then the overall indices."""
    final = final_table(spark, tables_dir)
    per = sg.segment_playbook(
        final,
        spark.createDataFrame([(n, "") for n in sg.SEGMENTS], "segment string, action string"),
        "cluster_label",
    ).drop("action")
    revenue = sg.revenue_contribution(final, "cluster_label").select(
        F.col("cluster_label").alias("segment"), F.col("share").alias("revenue_share")
    )
    sil = vl.silhouette_samples(final.select("customer_id", *PLANE, "cluster_label"), PLANE, "cluster_label")
    sil_per = sil.groupBy(F.col("cluster_label").alias("segment")).agg(F.avg("silhouette").alias("silhouette"))
    rows = per.join(revenue, "segment", "left").join(sil_per, "segment", "left").select(
        F.col("segment").alias("scope"),
        "customers",
        "share",
        "avg_recency",
        "avg_frequency",
        "avg_monetary",
        "revenue_share",
        "silhouette",
        F.lit(None).cast("double").alias("davies_bouldin"),
        F.lit(None).cast("double").alias("calinski_harabasz"),
        F.lit(None).cast("double").alias("agreement"),
    )
    agreement = sg.label_agreement(final, "cluster_label", "segment").filter(F.col("scope") == "All").first()
    overall = spark.createDataFrame(
        [(
            "All",
            agreement["customers"],
            100.0,
            None,
            None,
            None,
            100.0,
            vl.mean_silhouette(sil),
            vl.davies_bouldin(final, PLANE, "cluster_label"),
            vl.calinski_harabasz(final, PLANE, "cluster_label"),
            agreement["agreement"],
        )],
        rows.schema,
    )
    return overall.unionByName(rows)
