"""Benchmark phrases in documents against a plain search, over small made-up texts."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from tillroll.llm import phrase_index


def words_of(text):
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_search(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        phrase = words_of(item)
        size = min(window, len(phrase))
        wanted = {tuple(phrase[i : i + size]) for i in range(len(phrase) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in wanted:
                hit |= set(range(i, i + size))
                found |= {str(item_id)} - {"None"}
    return len(words), len(hit), sorted(found)


def made_up_tables(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choices(["the", "of", "Äpfel", "äpfel", "tree", "x1", "run", "und", "É", "é"], k=n))
    items = [(i, text(12)) for i in range(12)] + [(20, "Two words"), (21, None), (22, ""), (22, "same id, other text"), (None, "an item without any id"), (23, "--")]
    docs = [text(400) for _ in range(20)] + [None, "", "...", "two-WORDS", "words two", " ".join(t or "" for _, t in items) * 3, "x" * 100_000]
    docs += [f"{text(5)}; {items[k][1]}! {text(5)}" for k in range(12)] + ["an item WITHOUT any id", "same id other text"] * 2
    rows = [(i % 30 or None, t, 1, "x") for i, t in enumerate(docs)]  # ids repeat
    return (
        spark.createDataFrame(rows, "doc_id long, text string, at int, item string").repartition(5),
        spark.createDataFrame([(*r, 0) for r in items], "item_id long, text string, doc int"),
        [(r[0], r[1]) for r in rows], items,
    )


def test_phrases_match_a_plain_search(spark):
    docs, benchmark, rows, items = made_up_tables(spark)
    words = phrase_index.item_words(benchmark)
    index = phrase_index.build_index(docs, words)
    near = phrase_index.near_matches(index, words)
    for window in (3, 10):
        marked = phrase_index.mark_contaminated(index, phrase_index.phrase_matches(index, words, window), near).collect()
        expected = [(doc_id, *plain_search(text, items, window)) for doc_id, text in rows]
        assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r.items) for r in marked) == sorted((d or 0, *rest) for d, *rest in expected)


def test_near_matches_ignore_order(spark):
    items = spark.createDataFrame([(1, "alpha beta gamma the the the"), (2, "lone")], "item_id long, text string")
    filler = "the " * 10
    texts = [f"gamma {filler} alpha beta", f"gamma {filler * 2} alpha beta", "beta alpha", "so lone", "the the the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = phrase_index.item_words(items)
    index = phrase_index.build_index(docs, words)
    ids = {r.doc: r.doc_id for r in index.filter("at = 0").collect()}
    found = {(ids[r.doc], r.item_id) for r in phrase_index.near_matches(index, words).collect()}
    assert found == {(0, "1"), (3, "2")}


def test_empty_tables(spark):
    docs, benchmark, rows, _ = made_up_tables(spark)
    for d, b, n in ((docs.limit(0), benchmark, 0), (docs, benchmark.limit(0), len(rows))):
        words = phrase_index.item_words(b)
        index = phrase_index.build_index(d, words)
        marked = phrase_index.mark_contaminated(index, phrase_index.phrase_matches(index, words), phrase_index.near_matches(index, words)).collect()
        assert len(marked) == n and all(r.n_hit == r.n_near == 0 and r.items == [] for r in marked)
