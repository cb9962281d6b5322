"""Standardisation, PCA and Fisher discriminant analysis.

Spark computes the moments in one aggregate (means, covariances; for LDA
per class counts, means and covariances).  Only d x d matrices and the class
means reach the driver, where NumPy solves the small eigenproblems; the
projections are applied back as column arithmetic, so the scores stay in
the JVM and need no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import one_row


def _signed(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so that its largest absolute coefficient is positive."""
    out = vectors.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def _combine(cols: Sequence[str], weights: np.ndarray, center: np.ndarray) -> Column:
    expr = F.lit(0.0)
    for c, w, m in zip(cols, weights, center):
        expr = expr + (F.col(c) - F.lit(float(m))) * F.lit(float(w))
    return expr


@dataclass
class Standardizer:
    cols: tuple[str, ...]
    means: np.ndarray
    stds: np.ndarray

    def transform(self, df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
        names = names or self.cols
        for c, name, m, s in zip(self.cols, names, self.means, self.stds):
            z = F.lit(0.0) if s == 0 else (F.col(c) - F.lit(float(m))) / F.lit(float(s))
            df = df.withColumn(name, z)
        return df


def fit_standardizer(df: DataFrame, cols: Sequence[str]) -> Standardizer:
    """Means and population deviations; a constant column scales to 0."""
    row = one_row(
        df.select(
            *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)],
        )
    )
    means = np.array([row[f"m{i}"] for i in range(len(cols))], dtype=float)
    stds = np.array([row[f"s{i}"] or 0.0 for i in range(len(cols))], dtype=float)
    return Standardizer(tuple(cols), means, stds)


def _covariance(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    d = len(cols)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    row = one_row(
        df.select(
            F.count(F.lit(1)).alias("n"),
            *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs],
        )
    )
    cov = np.zeros((d, d))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    mean = np.array([row[f"m{i}"] for i in range(d)], dtype=float)
    return mean, cov, int(row["n"])


@dataclass
class PCAModel:
    cols: tuple[str, ...]
    mean: np.ndarray
    eigenvalues: np.ndarray  # all d, falling
    components: np.ndarray  # d x d, column j is component j + 1

    def transform(self, df: DataFrame, k: int, prefix: str = "pc") -> DataFrame:
        for j in range(k):
            df = df.withColumn(f"{prefix}{j + 1}", _combine(self.cols, self.components[:, j], self.mean))
        return df


def fit_pca(df: DataFrame, cols: Sequence[str]) -> PCAModel:
    """Eigen-decomposition of the sample covariance (n - 1) of ``cols``."""
    mean, cov, _ = _covariance(df, cols)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    return PCAModel(tuple(cols), mean, vals[order], _signed(vecs[:, order]))


@dataclass
class LDAModel:
    cols: tuple[str, ...]
    mean: np.ndarray
    eigenvalues: np.ndarray  # generalised eigenvalues of S_b v = lambda S_w v, falling, k of them
    scalings: np.ndarray  # d x k

    def transform(self, df: DataFrame, k: int | None = None, prefix: str = "ld") -> DataFrame:
        """Add ``k`` scores; an axis that does not exist (fewer classes than k + 1) is null."""
        fitted = self.scalings.shape[1]
        for j in range(fitted if k is None else k):
            score = _combine(self.cols, self.scalings[:, j], self.mean) if j < fitted else F.lit(None).cast("double")
            df = df.withColumn(f"{prefix}{j + 1}", score)
        return df


def fit_lda(df: DataFrame, cols: Sequence[str], label: str, k: int = 3) -> LDAModel:
    """Fisher discriminants: whiten by the pooled within-class covariance, then PCA of the class means.

    Scores have identity pooled within-class covariance (denominator
    n - classes) and are centred on the overall mean.
    """
    d = len(cols)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    stats = (
        df.groupBy(label)
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs],
        )
        .collect()
    )
    counts = np.array([r["n"] for r in stats], dtype=float)
    means = np.array([[r[f"m{i}"] for i in range(d)] for r in stats], dtype=float)
    n = counts.sum()
    classes = len(stats)
    overall = (counts[:, None] * means).sum(axis=0) / n
    s_w = np.zeros((d, d))
    for r, nc in zip(stats, counts):
        cov = np.zeros((d, d))
        for i, j in pairs:
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"] or 0.0
        s_w += nc * cov
    diff = means - overall
    s_b = (counts[:, None, None] * np.einsum("ci,cj->cij", diff, diff)).sum(axis=0)
    k = max(0, min(k, d, classes - 1))
    pooled = s_w / max(n - classes, 1.0)
    w_vals, w_vecs = np.linalg.eigh(pooled)
    keep = w_vals > w_vals.max() * 1e-12 if w_vals.max() > 0 else np.zeros_like(w_vals, dtype=bool)
    inv_sqrt = (w_vecs[:, keep] / np.sqrt(w_vals[keep])) @ w_vecs[:, keep].T
    m = inv_sqrt @ s_b @ inv_sqrt
    vals, vecs = np.linalg.eigh((m + m.T) / 2)
    order = np.argsort(vals)[::-1][:k]
    scalings = _signed(inv_sqrt @ vecs[:, order])
    # eigenvalues of pooled^-1 S_b are (n - classes) times those of S_w^-1 S_b
    general = vals[order] / max(n - classes, 1.0)
    return LDAModel(tuple(cols), overall, general, scalings)


def variance_table(spark, eigenvalues: np.ndarray, key: str, ratio_of: np.ndarray | None = None) -> DataFrame:
    """Rows (key 1..k, eigenvalue, ratio, cumulative), ratio over the sum of ``ratio_of``."""
    total = float(np.sum(eigenvalues if ratio_of is None else ratio_of))
    rows, cum = [], 0.0
    for i, v in enumerate(eigenvalues):
        ratio = float(v) / total if total else None
        cum = cum + (ratio or 0.0)
        rows.append((i + 1, float(v), ratio, cum if ratio is not None else None))
    return spark.createDataFrame(rows, f"{key} long, eigenvalue double, ratio double, cumulative double")
