"""Reduction, validation and clustering on the seven-point plane and on brute force."""

import numpy as np
import pytest

from tillroll.operators import  reduction, validation
from tillroll.plans import reduce as reduce_jobs

POINTS = [(0, 0.0, 0.0, 0), (1, 0.0, 2.0, 0), (2, 1.0, 0.0, 0), (3, 6.0, 0.0, 1), (4, 6.0, 2.0, 1), (5, 8.0, 1.0, 1), (6, 3.0, 9.0, 2)]


@pytest.fixture(scope="module")
def pts(spark):
    return spark.createDataFrame(POINTS, "customer_id long, x double, y double, label long")


def test_indices(pts):
    idx = validation.cluster_indices(pts, ["x", "y"], "label")
    assert idx["silhouette"] == pytest.approx(0.596394, abs=1e-6)
    assert idx["davies_bouldin"] == pytest.approx(0.285435, abs=1e-6)
    assert idx["calinski_harabasz"] == pytest.approx(29.428571, abs=1e-6)
    samples = {r.customer_id: r.silhouette for r in validation.silhouette_samples(pts, ["x", "y"], "label").collect()}
    expected = [0.779269, 0.688323, 0.721927, 0.633231, 0.641208, 0.710798, 0.0]
    assert [round(samples[i], 6) for i in range(7)] == expected
    spread = {r.label: r.intra_distance for r in validation.intra_distance(pts, ["x", "y"], "label").collect()}
    assert [round(spread[i], 6) for i in range(3)] == [1.020845, 1.245678, 0.0]


def test_pca_and_lda(pts):
    pca = reduction.fit_pca(pts, ["x", "y"])
    assert list(np.round(pca.eigenvalues, 6)) == [10.695703, 10.256678]
    lda = reduction.fit_lda(pts, ["x", "y"], "label", 3)
    ratios = lda.eigenvalues / lda.eigenvalues.sum()
    assert list(np.round(ratios, 5)) == [0.62505, 0.37495]


def test_lda_scores_have_identity_pooled_covariance(pts):
    lda = reduction.fit_lda(pts, ["x", "y"], "label", 2)
    scored = lda.transform(pts).toPandas()
    within = np.zeros((2, 2))
    for _, g in scored.groupby("label"):
        z = g[["ld1", "ld2"]].to_numpy()
        within += (z - z.mean(axis=0)).T @ (z - z.mean(axis=0))
    assert np.allclose(within / (len(scored) - 3), np.eye(2), atol=1e-9)
    assert abs(scored["ld1"].mean()) < 1e-9


def _brute_kdist(xy, k):
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(axis=2))
    return np.sort(d, axis=1)[:, k - 1]


@pytest.fixture(scope="module")
def reduced_small(spark, small_tables):
    return reduce_jobs.reduced_table(spark, small_tables)


def _brute_dbscan(xy, eps, min_samples):
    n = len(xy)
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(axis=2))
    nb = d <= eps
    core = nb.sum(axis=1) >= min_samples
    comp = -np.ones(n, dtype=int)
    c = 0
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            while stack:
                j = stack.pop()
                for t in np.where(nb[j] & core)[0]:
                    if comp[t] < 0:
                        comp[t] = c
                        stack.append(t)
            c += 1
    return core, comp, nb


def test_silhouette_matches_brute_force(reduced_small):
    pdf = reduced_small.select("customer_id", "pc1", "pc2", "segment").toPandas().sort_values("customer_id")
    xy = pdf[["pc1", "pc2"]].to_numpy()
    lab = pdf["segment"].to_numpy()
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(axis=2))
    want = []
    for i in range(len(xy)):
        own = lab == lab[i]
        if own.sum() == 1:
            want.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == o].mean() for o in set(lab) if o != lab[i])
        want.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    got = validation.silhouette_samples(reduced_small, ["pc1", "pc2"], "segment").toPandas().set_index("customer_id")
    assert np.allclose(got.loc[pdf.customer_id, "silhouette"].to_numpy(), np.array(want), atol=1e-9)


def test_centroid_distance_table(pts):
    cent = validation.centroids(pts, ["x", "y"], "label")
    rows = validation.centroid_distances(cent, ["x", "y"], "label").collect()
    assert len(rows) == 9 and all(r.distance == 0 for r in rows if r.label_a == r.label_b)


@pytest.mark.parametrize("p", [1.0, 2.0, 2.5, 3.0])
def test_distance_sums_over_several_blocks_and_tiles(spark, monkeypatch, p):
    monkeypatch.setattr(validation, "BLOCK_POINTS", 40)
    draw = np.random.default_rng(3)
    xy, labels = draw.normal(size=(150, 2)).round(1), draw.choice(["a", "b", "c"], 150)
    rows = [(i, float(x), float(y), str(label)) for i, ((x, y), label) in enumerate(zip(xy, labels))]
    df = spark.createDataFrame(rows, "customer_id long, x double, y double, label string")
    sums, points = validation.label_distance_sums(df, ["x", "y"], "label", p=p)
    found = {(r.customer_id, r._ref_label): (r._sum, r._w) for r in points.join(sums, "_pt").collect()}
    apart = (np.abs(xy[:, None] - xy[None]) ** p).sum(axis=2) ** (1 / p)
    assert len(found) == 450
    for (i, label), (total, weight) in found.items():
        assert total == pytest.approx(apart[i, labels == label].sum(), rel=1e-9)
        assert weight == (labels == label).sum()
