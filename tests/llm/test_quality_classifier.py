"""Scores of the neighbour vote against plain loops, and its defined results for odd input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import quality_classifier as qc


def _prose(i):
    return " ".join(("the", "river", "stone", "under", "bridge", "quiet", "morning")[(i * 3 + j * j) % 7] for j in range(40 + i))


def _noise(i):
    return " ".join("$$#%" + chr(65 + (i + j) % 26) * 3 for j in range(30 + i))


@pytest.fixture(scope="module")
def texts():
    good, bad = {i: _prose(i) for i in range(20)}, {100 + i: _noise(i) for i in range(20)}
    return good | bad | {200: None, 201: "", 202: " \n ", 203: "x", 204: _prose(3), 205: _noise(4), 206: _prose(31) * 400}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "odd") for i, t in texts.items()], "doc_id long, text string, score string")


def _labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def _by_loops(model, text):
    w = qc.terms(text)
    v = [float(sum((w - model.center) * axis)) for axis in model.axes.T]
    norm = sum(x * x for x in v) ** 0.5
    similar = sorted(((sum(a * b for a, b in zip(v, other)) / norm, y) for other, y in zip(model.vectors, model.labels)), reverse=True)
    last = similar[min(qc.NEIGHBOURS, len(similar)) - 1][0]
    voters = [(max(s, 1e-6), y) for s, y in similar if s >= last - qc.TIE]
    return sum(s * y for s, y in voters) / sum(s for s, _ in voters)


def test_scores_equal_plain_loops(spark, docs, texts):
    known = [(i, int(i < 100)) for i in texts if i < 200 and i % 5]
    model = qc.fit(docs, _labels(spark, known + [(1, None), (999, 1)]))
    assert len(model.labels) == len(known)
    found = {r.doc_id: r.s for r in docs.select("doc_id", qc.score(F.col("text"), model).alias("s")).collect()}
    assert found[200] == found[201] == found[202] == 0.0
    for i, text in texts.items():
        if text and text.strip():
            assert found[i] == pytest.approx(_by_loops(model, text), abs=1e-3), i
    held_out = [i for i in texts if i < 200 and i % 5 == 0]
    assert all((found[i] >= 0.5) == (i < 100) for i in held_out)
    assert found[204] == pytest.approx(found[3]) and found[205] == pytest.approx(found[104])


def test_equally_similar_texts_all_vote():
    vectors = np.array([[1.0, 0.0]] * 40 + [[0.0, 1.0]] * 5, np.float32)
    labels = np.array([1.0] * 10 + [0.0] * 30 + [1.0] * 5, np.float32)
    for order in (np.arange(45), np.arange(45)[::-1]):
        model = qc.Neighbours(np.zeros(2, np.float32), np.eye(2, dtype=np.float32), vectors[order], labels[order])
        assert model.scores(np.array([[2.0, 0.0]], np.float32))[0] == pytest.approx(0.25)


def test_sample_is_bounded_and_no_labels_score_half(spark, docs):
    both = _labels(spark, [(i, int(i < 100)) for i in (*range(20), *range(100, 120))])
    assert sorted(qc.fit(docs, both, max_per_label=4).labels) == [0.0] * 4 + [1.0] * 4
    blank = qc.fit(docs, _labels(spark, []))
    found = {r.doc_id: r.s for r in docs.select("doc_id", qc.score(F.col("text"), blank).alias("s")).collect()}
    assert found[0] == found[203] == 0.5 and found[200] == found[201] == 0.0
    assert docs.limit(0).select(qc.score(F.col("text"), blank)).count() == 0
