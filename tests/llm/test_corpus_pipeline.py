"""All stages over a small table with nulls, empty texts, copies and columns with odd names."""

import os

import corpus_pipeline


def test_stages(spark, tmp_path):
    prose = lambda i: " ".join(f"word{(i * 31 + j * 7) % 997}" for j in range(80))
    key = "q7Zp0Lx9VbT3mKc8RwY2"  # made up
    texts = [prose(i) for i in range(40)] + [None, "", "too short", "same words again here now " * 30]
    texts += [prose(3), prose(4).replace(" ", "  "), prose(5) + " more", prose(50) + f" {key} end", "### ".join(f"w{j}" for j in range(60))]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "web", None if t is None else len(t), "a", "b", i) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, counts string, kept string, secrets long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.names == [c.split()[0] for c in schema.split(", ")]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    good = set(range(40)) | {44, 45, 46, 47}
    assert set(kept["quality rules"]) == good
    assert set(kept["exact dedup"]) == good - {44, 4}  # of equal texts the longest stays
    assert set(kept["near duplicates"]) == set(kept["secret scans"]) == good - {44, 4, 46}
    masked = kept["secret scans"][47]
    assert masked.text == prose(50) + " [SECRET] end" and masked.n_chars == len(masked.text) and (masked.counts, masked.kept, masked.secrets) == ("a", "b", 47)
    assert kept["secret scans"][1].text == texts[1]

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept["secret scans"])
    assert os.environ["TOKENIZER_DIR"]
