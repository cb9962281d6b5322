"""Round trips of the id coder and its files, and the invariants of packed sequences."""

import os
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm import packing, rans, token_files, word_tokens


@pytest.fixture(scope="module")
def tokenizer_json():
    return word_tokens.read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(1)
    words = ["the", "thing", "of", "Ænd", "12", "x.", "stone"]
    texts = [" ".join(rng.choice(words, n)) for n in rng.integers(1, 900, 60)]
    texts += [None, "", "same", "same", "word " * 9000]
    rows = [(i * 7 % 65, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, part int").repartition(5)


def expected(docs, tokenizer_json, end_id):
    words = word_tokens.WordEncoder(tokenizer_json)
    return {r.doc_id: words.encode(r.text or "") + end_id.to_bytes(4, "little") for r in docs.collect()}


@settings(max_examples=30, deadline=None)
@given(st.integers(0, 3000), st.integers(1, 400), st.integers(0, 2**31))
def test_coder_round_trip(n, kinds, seed):
    rng = np.random.default_rng(seed)
    ids = (rng.pareto(1.0, n) * 3).astype(np.int64) % kinds
    table = rans.Table.of(rans.scaled_frequencies(np.bincount(ids, minlength=kinds)))
    assert (rans.decode(rans.encode(ids, table), table) == ids).all()


def test_decoding_from_checkpoints():
    ids = np.random.default_rng(3).integers(0, 50, 3 * rans.LANES * rans.CHECKPOINT + 77)
    table = rans.Table.of(rans.scaled_frequencies(np.bincount(ids)))
    block = rans.encode(ids, table)
    assert len(block.positions) == 4 and len(block.words) < len(ids)
    for a, b in [(0, 5), (65_536, 65_540), (100_000, 170_001), (len(ids) - 3, len(ids))]:
        assert (rans.decode(block, table, a, b) == ids[a:b]).all()
    with pytest.raises(ValueError):
        rans.decode(rans.Block(block.tokens, block.words, block.states, block.positions, 0), table)


def test_files_hold_the_stream_in_document_order(spark, docs, tokenizer_json):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_files.write_token_files(docs, path, tokenizer_json, 2)
    want, at = expected(docs, tokenizer_json, 2), 0
    got = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    assert sorted(got) == sorted(want)
    for doc_id in sorted(want):
        assert (got[doc_id].start, bytes(got[doc_id].ids)) == (at, want[doc_id])
        at += len(want[doc_id]) // 4


def test_no_documents(spark, docs, tokenizer_json):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_files.write_token_files(docs.limit(0), path, tokenizer_json, 2)
    assert token_files.read_token_files(spark, path).count() == 0
    assert packing.pack(docs.limit(0), tokenizer_json, 1).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 10_000))
def test_cuts_cover_the_document(n):
    cuts = packing.cut_lengths(n, 2048, 0.02)
    assert sum(cuts) == n and all(0 < c <= 2048 for c in cuts)


def test_packed_sequences(docs, tokenizer_json):
    rows = packing.pack(docs, tokenizer_json, 1, capacity=256, with_ids=True).collect()
    want = expected(docs, tokenizer_json, 1)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(np.asarray(r.ids, "<u4").tobytes()) == r.ids_crc32
    assert sorted(by_doc) == sorted(want)
    for doc_id, ps in by_doc.items():
        ids = np.concatenate([p.ids for p in sorted(ps, key=lambda p: p.start)]).astype("<u4").tobytes()
        assert ids == want[doc_id] and {p.doc_tokens for p in ps} == {len(ids) // 4}
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 256
    used = sum(len(i) // 4 for i in want.values())
    assert used > 0.95 * 256 * len(by_sequence)
