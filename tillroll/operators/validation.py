"""Cluster validation: centroids, distances, silhouette, Davies-Bouldin, Calinski-Harabasz.

Centroid-based indices need one grouped aggregate.  The silhouette needs,
for every point, its summed distance to every cluster.  Coincident points of a
cluster are merged into one weighted point.  In a plane, far points are summed
cell by cell, so that the work grows with the number of points.  With more
coordinates or unusual distances, points are cut into blocks of bounded size
and all points stream past every block, without emitting pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.distance_sums import cell_distance_sums
from tillroll.session import materialize, one_row

BLOCK_POINTS = 4096
TILE = (16, 1024)  # points and others whose distances are held at once


def centroids(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Per label: count and mean of each coordinate."""
    return df.groupBy(label).agg(
        F.count(F.lit(1)).cast("long").alias("customers"), *[F.avg(c).alias(c) for c in cols]
    )


def centroid_distances(cent: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """All ordered pairs of centroids (k x k, diagonal included) with their Euclidean distance.

    ``cent`` has one row per cluster, so its k rows are fetched and paired.
    """
    rows = cent.collect()
    pairs = []
    for a in rows:
        for b in rows:
            d = math.sqrt(sum((a[c] - b[c]) ** 2 for c in cols))
            pairs.append((a[label], b[label], d))
    dtype = cent.schema[label].dataType.simpleString()
    return cent.sparkSession.createDataFrame(
        pairs, f"{label}_a {dtype}, {label}_b {dtype}, distance double"
    )


def intra_distance(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Per label: mean Euclidean distance of its points to its centroid."""
    cent = centroids(df, cols, label).select(label, *[F.col(c).alias(f"_c_{c}") for c in cols])
    # One row per label: a size bounded by the number of clusters.
    joined = df.join(F.broadcast(cent), label)
    dist = F.sqrt(sum(((F.col(c) - F.col(f"_c_{c}")) ** 2 for c in cols), F.lit(0.0)))
    return joined.groupBy(label).agg(F.avg(dist).alias("intra_distance"))


def davies_bouldin(df: DataFrame, cols: Sequence[str], label: str) -> float | None:
    """Mean over clusters of the worst (s_i + s_j) / d_ij; null below two clusters."""
    cent = {r[label]: np.array([r[c] for c in cols]) for r in centroids(df, cols, label).collect()}
    spread = {r[label]: r["intra_distance"] for r in intra_distance(df, cols, label).collect()}
    keys = sorted(cent, key=lambda v: (v is None, str(v)))
    if len(keys) < 2:
        return None
    worst = []
    for i in keys:
        best = -math.inf
        for j in keys:
            if i == j:
                continue
            d = float(np.sqrt(((cent[i] - cent[j]) ** 2).sum()))
            s = spread[i] + spread[j]
            r = (0.0 if s == 0 else math.inf) if d == 0 else s / d
            best = max(best, r)
        worst.append(best)
    return float(np.mean(worst))


def calinski_harabasz(df: DataFrame, cols: Sequence[str], label: str) -> float | None:
    """(B / (k - 1)) / (W / (n - k)); 1 when W = 0; null if k < 2 or n <= k."""
    per = df.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m_{c}") for c in cols],
        *[F.var_pop(c).alias(f"v_{c}") for c in cols],
    ).collect()
    k = len(per)
    n = sum(r["n"] for r in per)
    if k < 2 or n <= k:
        return None
    overall = np.array([sum(r["n"] * r[f"m_{c}"] for r in per) / n for c in cols])
    between = sum(r["n"] * float(((np.array([r[f"m_{c}"] for c in cols]) - overall) ** 2).sum()) for r in per)
    within = sum(r["n"] * sum((r[f"v_{c}"] or 0.0) for c in cols) for r in per)
    if within == 0:
        return 1.0
    return (between / (k - 1)) / (within / (n - k))


def _summed_distance(points: np.ndarray, others: np.ndarray, weights: np.ndarray, p: float) -> np.ndarray:
    """Weighted sum of the Minkowski-``p`` distances from every point to all others, tile by tile in the processor's cache."""
    out, held = np.zeros(points.shape[1]), np.empty((3, *TILE))
    for t in range(0, len(weights), TILE[1]):
        there, weight = others[:, None, t : t + TILE[1]], weights[t : t + TILE[1]]
        for s in range(0, len(out), TILE[0]):
            here = points[:, s : s + TILE[0], None]
            total, part, power = held[:, : here.shape[1], : len(weight)]
            for i, (x, y) in enumerate(zip(here, there)):
                d = np.subtract(x, y, out=part if i else total)
                if p == 2:
                    np.multiply(d, d, out=d)
                else:
                    np.abs(d, out=d)
                    if p == 3:
                        np.multiply(d, np.multiply(d, d, out=power), out=d)
                    elif p != 1:
                        np.power(d, p, out=d)
                if i:
                    np.add(total, part, out=total)
            if p == 2:
                np.sqrt(total, out=total)
            elif p == 3:
                np.cbrt(total, out=total)
            elif p != 1:
                np.power(total, 1 / p, out=total)
            out[s : s + TILE[0]] += total @ weight
    return out


def _block_sums(p: float):
    """Distance sums of every block: its query points come first (without a label), then all points label by label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, query, sums, weight = (None, None), [], None, 0.0

        def summed() -> pa.RecordBatch:
            ids = np.concatenate([q[0] for q in query])
            return pa.record_batch(
                {"_pt": ids, "_ref_label": pa.array([here[1]] * len(ids), pa.string()), "_sum": sums, "_w": np.full(len(ids), weight)}
            )

        for batch in batches:
            block, ids, weights, *coords = (batch.column(i).to_numpy() for i in range(batch.num_columns) if i != 1)
            coded = batch.column(1).dictionary_encode()
            names, codes = coded.dictionary.to_pylist(), coded.indices.fill_null(-1).to_numpy()
            coords = np.stack(coords)
            starts = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (codes[1:] != codes[:-1]))) if len(block) else []
            for a, b in zip(starts, [*starts[1:], len(block)]):
                now = (int(block[a]), None if codes[a] < 0 else names[codes[a]])
                if now != here:
                    if here[1] is not None and query:
                        yield summed()
                    query = query if now[0] == here[0] else []
                    here, weight = now, 0.0
                    if now[1] is not None and query:
                        points = np.concatenate([q[1] for q in query], axis=1)
                        sums = np.zeros(points.shape[1])
                if now[1] is None:
                    query.append((ids[a:b], coords[:, a:b]))
                elif query:
                    sums += _summed_distance(points, coords[:, a:b], weights[a:b], p)
                    weight += float(weights[a:b].sum())
        if here[1] is not None and query:
            yield summed()

    return run


def _sums_by_axis(distinct: DataFrame, coords: Sequence[str]) -> DataFrame:
    """Manhattan distance sums: those along every single coordinate, added up."""
    parts = []
    for c in coords:
        values = distinct.groupBy(F.xxhash64("_label", c).alias("_pt"), "_label", c).agg(F.sum("_w").alias("_w"))
        along = cell_distance_sums(materialize(values), [c], 2, _summed_distance).withColumnRenamed("_pt", "_at")
        parts.append(distinct.select("_pt", F.xxhash64("_label", c).alias("_at")).join(along, "_at").drop("_at"))
    return reduce(DataFrame.unionByName, parts).groupBy("_pt", "_ref_label").agg(F.sum("_sum").alias("_sum"), F.max("_w").alias("_w"))


def label_distance_sums(
    df: DataFrame, cols: Sequence[str], label: str, key: str = "customer_id", p: float = 2.0
) -> tuple[DataFrame, DataFrame]:
    """Summed Minkowski-``p`` distance from every point to every label's points.

    Returns (sums, points): ``sums`` has one row per (distinct point ``_pt``,
    reference label) with the summed distance ``_sum`` and the label's point
    count ``_w``; ``points`` maps each row's ``key`` to its ``_pt`` and label.
    """
    lab = F.col(label).cast("string")
    pts = df.select(key, lab.alias("_label"), *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)])
    coords = [f"_x{i}" for i in range(len(cols))]
    pts = pts.withColumn("_pt", F.xxhash64("_label", *coords))
    distinct = pts.groupBy("_pt", "_label", *coords).agg(F.count(F.lit(1)).cast("double").alias("_w"))
    distinct = materialize(distinct)
    if len(cols) <= 2 and p in (2, 3):
        return cell_distance_sums(distinct, coords, p, _summed_distance), pts.select(key, "_label", "_pt")
    if p == 1:
        return _sums_by_axis(distinct, coords), pts.select(key, "_label", "_pt")
    blocks = max(1, math.ceil(distinct.count() / BLOCK_POINTS))
    query = distinct.select(F.pmod("_pt", F.lit(blocks)).alias("_blk"), F.lit(None).cast("string").alias("_l"), "_pt", "_w", *coords)
    # Every block meets all points; they stream past it, so a task holds one block and one batch.
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    ref = distinct.select(every.alias("_blk"), F.col("_label").alias("_l"), "_pt", "_w", *coords)
    sums = (
        query.unionByName(ref)
        .repartition(blocks, "_blk")
        .sortWithinPartitions("_blk", F.asc_nulls_first("_l"))
        .mapInArrow(_block_sums(p), "_pt long, _ref_label string, _sum double, _w double")
    )
    return sums, pts.select(key, "_label", "_pt")


def silhouette_samples(
    df: DataFrame, cols: Sequence[str], label: str, key: str = "customer_id", p: float = 2.0
) -> DataFrame:
    """(key, label, silhouette) for every row; null when there is only one label.

    a = mean distance to the other members of the point's cluster, b = least
    mean distance to another cluster, s = (b - a) / max(a, b), 0 when both are
    0 or when the point is alone in its cluster.  Distance is Minkowski ``p``.
    Coincident rows are separate points at distance 0.
    """
    n_labels = one_row(df.select(F.count_distinct(label).alias("k")))["k"]
    sums, pts = label_distance_sums(df, cols, label, key, p)
    own = pts.select("_pt", "_label").distinct()
    per = sums.join(own, "_pt")
    is_own = F.col("_ref_label") == F.col("_label")
    scored = per.groupBy("_pt").agg(
        F.max(F.when(is_own, F.col("_sum"))).alias("_own_sum"),
        F.max(F.when(is_own, F.col("_w"))).alias("_own_w"),
        F.min(F.when(~is_own, F.col("_sum") / F.col("_w"))).alias("_b"),
    )
    a = F.col("_own_sum") / (F.col("_own_w") - 1)
    b = F.col("_b")
    s = F.when(F.col("_own_w") <= 1, F.lit(0.0)).when(F.greatest(a, b) == 0, F.lit(0.0)).otherwise(
        (b - a) / F.greatest(a, b)
    )
    if n_labels < 2:
        s = F.lit(None).cast("double")
    point_scores = scored.select("_pt", s.alias("silhouette"))
    label_type = df.schema[label].dataType
    return pts.join(point_scores, "_pt").select(key, F.col("_label").cast(label_type).alias(label), "silhouette")


def silhouette_summary(samples: DataFrame, label: str, overall: str = "All") -> DataFrame:
    """Mean silhouette overall, then per label."""
    every = samples.select(F.lit(overall).alias("scope"), "silhouette").groupBy("scope").agg(
        F.avg("silhouette").alias("silhouette")
    ).withColumn("_o", F.lit(0))
    per = samples.groupBy(F.col(label).cast("string").alias("scope")).agg(
        F.avg("silhouette").alias("silhouette")
    ).withColumn("_o", F.lit(1))
    return every.unionByName(per).orderBy("_o", "scope").select("scope", "silhouette")


def mean_silhouette(samples: DataFrame) -> float | None:
    return one_row(samples.select(F.avg("silhouette").alias("s")))["s"]


def cluster_indices(df: DataFrame, cols: Sequence[str], label: str, key: str = "customer_id", p: float = 2.0) -> dict:
    """Silhouette (Minkowski p) and the Euclidean Davies-Bouldin and Calinski-Harabasz indices."""
    return {
        "silhouette": mean_silhouette(silhouette_samples(df, cols, label, key, p)),
        "davies_bouldin": davies_bouldin(df, cols, label),
        "calinski_harabasz": calinski_harabasz(df, cols, label),
    }
