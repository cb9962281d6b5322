"""Near-duplicate components against all pairs compared in plain Python."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import near_duplicates as nd


def brute_force(texts):
    sets = {}
    for i, t in texts.items():
        w = [x for x in "".join(c.lower() if c.isascii() else c for c in t or "").split()]
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


def corpus(seed):
    """Groups of edited copies around the limit, a passage in many texts, copies, short and odd texts."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    passage, texts = [word() for _ in range(40)], []
    for size in (2, 3, 5, 60):
        base = [word() for _ in range(rng.randrange(60, 120))]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    for _ in range(40):
        texts.append(" ".join([word() for _ in range(rng.randrange(0, 30))] + passage))
    texts += [None, "", "one two", "One  two", "a b c d e f g h", "a b c d e f g h i", "same text here it is"] * 2
    rng.shuffle(texts)
    return dict(enumerate(texts, 10))


@pytest.mark.parametrize("chunk", [1_000_000, 1500])
def test_components_match_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(nd, "CHUNK_SHINGLES", chunk)
    texts = corpus(chunk)
    docs = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, node long").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(docs).collect()}
    assert got == brute_force(texts)


def test_large_groups_without_links_stay_bounded(spark, monkeypatch):
    monkeypatch.setattr(nd, "CHUNK_SHINGLES", 1000)
    search, largest = nd._search, []

    def counted(docs, targets):
        place = targets.select(F.explode("places").alias("p")).select("p.*")
        largest.append(place.groupBy(*[c for c in place.columns if c not in ("query", "target")]).count().agg(F.max("count")).first()[0])
        return search(docs, targets)

    monkeypatch.setattr(nd, "_search", counted)
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(3000)}"
    template = [word() for _ in range(60)]
    texts = {i: " ".join(template + [word() for _ in range(12)]) for i in range(150)}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == brute_force(texts)
    assert len(largest) == 2 and max(largest) <= 75


def components(n, pairs):
    root = list(range(n))
    for a, b in pairs:
        ra, rb = root[a], root[b]
        root = [min(ra, rb) if r in (ra, rb) else r for r in root]
    return root


def test_search_finds_every_link_of_random_sets():
    rng = np.random.default_rng(5)
    for _ in range(60):
        base = rng.choice(10_000, 60, replace=False)
        sets = []
        for _ in range(rng.integers(2, 25)):
            keep = base[rng.random(60) > rng.choice([0.02, 0.08, 0.5])]
            sets.append(np.unique(np.concatenate([keep, rng.integers(10_000, 20_000, rng.integers(1, 9))])).astype(np.uint64))
        linked = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
        every = [(i, j) for i in range(len(sets)) for j in range(i) if linked(sets[i], sets[j])]
        assert components(len(sets), nd.linked_sets(sets)) == components(len(sets), every)


def test_no_documents(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
