"""Quality scores by the vote of the most similar labelled texts.

A text is described by the square roots of its byte-pair frequencies, hashed
to ``TERMS`` columns, plus the share of words that repeat the word before.
Latent semantic vectors of these terms are fitted on a bounded, balanced
sample of labelled texts (``MAX_PER_LABEL`` of each label, chosen by hashed
id).  That sample is all that is broadcast; every text is then compared
exactly with every sampled one, in blocks, and its ``NEIGHBOURS`` nearest vote
with their similarity as weight.  All that are as similar as the last of these
vote too.

Null and empty texts score 0.  Without labelled texts every other text scores
0.5.  Only the text enters a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERMS = 2048
LATENT = 64
NEIGHBOURS = 15
MAX_PER_LABEL = 2500
BLOCK = 512  # texts compared at a time
TIE = 1e-5  # similarities that differ by less are equal

_COLUMN_OF_PAIR = ((np.arange(65536, dtype=np.uint64) * np.uint64(0x9E3779B1) >> np.uint64(13)) % np.uint64(TERMS - 1)).astype(np.int64)


def terms(text: str) -> np.ndarray:
    """Term weights of one text; their squares sum to at most 2."""
    raw = text.encode()
    out = np.zeros(TERMS, np.float32)
    if len(raw) > 1:
        b = np.frombuffer(raw, np.uint8).astype(np.uint16)
        pairs = np.bincount(_COLUMN_OF_PAIR[b[:-1] << 8 | b[1:]], minlength=TERMS)
        out[:] = np.sqrt(pairs / (len(b) - 1))
        words = raw.split()
        out[-1] = np.sqrt(sum(map(bytes.__eq__, words, words[1:])) / max(len(words), 1))
    return out


@dataclass(frozen=True)
class Neighbours:
    """Term weights and axes of the latent space, and the labelled vectors in it."""

    center: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, weights: np.ndarray) -> np.ndarray:
        v = (weights - self.center) @ self.axes
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(weights), 0.5)
        cosine = self.project(weights) @ self.vectors.T
        k = min(NEIGHBOURS, cosine.shape[1])
        last = np.partition(cosine, -k, axis=1)[:, -k, None]
        votes = np.where(cosine >= last - TIE, np.maximum(cosine, 1e-6), 0.0)
        return np.clip(votes @ self.labels / votes.sum(1), 0.0, 1.0)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_per_label: int = MAX_PER_LABEL) -> Neighbours:
    """Fit on ``docs`` (doc_id, text) with a 0/1 ``label``; at most ``max_per_label`` texts of each."""
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("y"))
    chosen = known.filter("y = 0").orderBy(*order).limit(max_per_label).unionByName(
        known.filter("y = 1").orderBy(*order).limit(max_per_label)
    )

    @F.arrow_udf("binary")
    def weights(texts: pa.Array) -> pa.Array:
        return pa.array([terms(t.as_py()).astype("<f2").tobytes() for t in texts], pa.binary())

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = texts.select("doc_id", "y", weights("text").alias("w")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["y"], r["w"]))
    if not rows:
        return Neighbours(np.zeros(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32))
    x = np.frombuffer(b"".join(r["w"] for r in rows), "<f2").reshape(-1, TERMS).astype(np.float32)
    center = x.mean(0)
    _, axes = np.linalg.eigh((x - center).T @ (x - center))
    model = Neighbours(center, np.ascontiguousarray(axes[:, ::-1][:, :LATENT]), np.zeros((0, LATENT)), np.asarray([r["y"] for r in rows], np.float32))
    return Neighbours(model.center, model.axes, model.project(x), model.labels)


def score(text: Column, model: Neighbours) -> Column:
    """Score between 0 and 1; higher means label 1 is likelier."""

    @F.arrow_udf("double")
    def vote(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = np.zeros(len(texts))
            for at in range(0, len(texts), BLOCK):
                block = [t.as_py() for t in texts[at : at + BLOCK]]
                found = model.scores(np.stack([terms(t) for t in block]))
                out[at : at + BLOCK] = np.where([bool(t.strip()) for t in block], found, 0.0)
            yield pa.array(out)

    return vote(F.coalesce(text, F.lit("")))
