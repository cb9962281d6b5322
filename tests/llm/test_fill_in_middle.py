"""Fill-in-the-middle examples against a plain cutter, and back to the exact texts."""

import re
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import fill_in_middle as fim

TEXTS = [None, "", "\n", "\n\n", "one line", "one line\n", "é ü\nzwei\n\nvier", "a\r\nb c\nd", "holds a <S> marker\nx", "almost < P> <P\n<S\nM>", "x" * 200_000 + "\n" + "y\n" * 5_000]


def plain_example(doc_id, text, seed, rate, suffix_first):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate,suffix_first", [(100, 50), (60, 0)])
def test_examples_and_round_trip(spark, rate, suffix_first):
    rows = [(i if i % 13 else None, t, "old", "<P>") for i, t in enumerate(TEXTS * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim string, form string").repartition(3)
    made = fim.add_fill_in_middle(docs, seed=3, rate=rate, suffix_first=suffix_first)
    got = made.withColumn("back", fim.restored(F.col("fim.output"), F.col("fim.form"))).collect()
    assert len(got) == len(rows) and {r.fim.form for r in got} == ({"plain", "psm", "spm"} if suffix_first else {"plain", "psm"})
    for r in got:
        text = r.text or ""
        assert tuple(r.fim) == plain_example(r.doc_id, text, 3, rate, suffix_first)
        assert r.back == text and r["form"] == "<P>"
    assert fim.add_fill_in_middle(docs.limit(0)).count() == 0


def test_large_texts_are_handled_one_by_one(monkeypatch):
    monkeypatch.setattr(fim, "SLICE_BYTES", 10)
    texts = pa.array(["aaaa", "bbbb", "cccc", "d" * 50, "", "e"], pa.large_string())
    assert list(fim._slices(texts)) == [(0, 2), (2, 3), (3, 4), (4, 6)]
