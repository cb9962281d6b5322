"""Repeated passages: windows against their definition, planted passages, and texts without any."""

import random

import numpy as np
import pytest

from tillroll.llm import repeated_passages as rp
from tillroll.llm.shingles import shingle_sequence


def test_windows_cover_every_stretch_once():
    rng = np.random.default_rng(2)
    for _ in range(30):
        values = rng.permutation(int(rng.integers(1, 60))).astype(np.uint64) << np.uint64(40)
        joined, ends = np.concatenate([values[::-1], values]), np.array([len(values), 2 * len(values)])
        windows = [w - len(values) for w in rp.compact_windows(joined, ends, 5).T if w[1] >= len(values)]
        for lo in range(len(values)):
            for hi in range(lo + 4, len(values)):
                center = lo + int(values[lo : hi + 1].argmin())
                assert sum(a <= lo and hi <= b and c == center for c, a, b in windows) == 1


def test_passages_side_by_side_that_lie_apart_in_the_other_text():
    rng = np.random.default_rng(6)
    fresh = lambda n: rng.integers(0, 2**63, n).astype(np.uint64)
    for gap in (0, 5, 14, 40):
        one, two = fresh(56), fresh(56)
        own = np.concatenate([fresh(30), one, fresh(gap), two, fresh(30)])
        other = np.concatenate([fresh(10), two, fresh(300), one, fresh(20)])
        found = sorted(rp.shared_passages(own, other, 46))
        assert found == [(30, 86, 366, 422, 1.0), (86 + gap, 142 + gap, 10, 66, 1.0)]


def test_planted_passages(spark):
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    exact, edited, short = text(60), text(120), text(30)
    rows, want = [], {}
    for i in range(60):
        before, after = text(rng.randrange(0, 80)), text(rng.randrange(5, 80))
        middle = []
        if i % 4 == 0:
            middle = exact
        elif i % 4 == 1 and i < 20:
            middle = list(edited)
            middle[i * 5] = "changed"
        elif i % 4 == 2:
            middle = short
        if middle and middle is not short:
            want[i] = (len(before), len(middle))
        rows.append((i, " ".join(before + middle + after), i))
    rows += [(100, None, 0), (101, "", 0), (102, "x " * 200, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value long").repartition(4)
    got = rp.repeated_passages(docs).collect()
    assert {r.doc_id for r in got} == set(want)
    for r in got:
        start, n = want[r.doc_id]
        assert r.match_doc_id != r.doc_id and r.similarity >= 0.8
        assert abs(r.start_word - start) <= 12 and abs(r.start_word + r.n_words - start - n) <= 12


@pytest.mark.parametrize("block", [1_000_000, 400])
def test_passage_made_of_frequent_phrases(spark, monkeypatch, block):
    monkeypatch.setattr(rp, "GROUP_SHINGLES", block)
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    rows = []
    for k in range(6):
        one, two = text(30), text(30)
        for i in range(12):
            # The smallest and the largest ids hold both phrases far apart, those between them the whole passage.
            middle = one + two if 4 <= i < 8 else one + text(50) + two
            rows.append((100 * i + k, " ".join(text(20) + middle + text(20))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = rp.repeated_passages(docs).collect()
    assert {r.doc_id for r in got} == {100 * i + k for i in range(4, 8) for k in range(6)}
    assert all(r.match_doc_id % 100 == r.doc_id % 100 and abs(r.start_word - 20) <= 2 and abs(r.n_words - 60) <= 4 for r in got)


def test_recall_near_the_limit(spark):
    rng = random.Random(9)
    text = lambda n: [f"w{rng.randrange(50_000)}" for _ in range(n)]
    rows, similar = [], set()
    for i in range(400):
        passage = text(60)
        edited = passage[:30] + ["changed"] + passage[31:]
        pair = [" ".join(text(40) + p + text(40)) for p in (passage, edited)]
        rows += [(2 * i, pair[0]), (2 * i + 1, pair[1])]
        if rp.shared_passages(*(shingle_sequence(t) for t in pair), 46):
            similar.add(2 * i)
    got = {r.doc_id for r in rp.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(similar) == 400 and similar <= got


def test_no_documents(spark):
    assert rp.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
