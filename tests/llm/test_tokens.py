"""Byte-level BPE and word tokens against the tokenizer libraries, over odd and random texts."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm import byte_bpe, word_tokens

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = ["", " ", "   ", "a  b", "a \n b\n\n  c ", "x   \t y", "\n foo", "foo \n", "it's Foo's  ", "é̀ ß İ ΑΣ ﬁ", "日本語 テスト", "a\x00b\x1cc\x85d",
       "1234 5,6", "<|endoftext|> x", "!" * 50, "Wörd," * 30, "a b 　 c", "x" * 3000, "foo\n bar\t baz  \n"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def codecs(ranks):
    import tiktoken

    own = byte_bpe.ByteBpe(byte_bpe.model_from_ranks(ranks))
    return own, tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def same_ids(codecs, text):
    own, other = codecs
    ids = own.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
    assert own.decode(ids) == text.encode()


def test_byte_bpe_on_odd_texts(codecs):
    for text in ODD:
        same_ids(codecs, text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(" \n\t ab'sT.,1é日"), max_size=40) | st.text(max_size=40))
def test_byte_bpe_on_random_texts(codecs, text):
    same_ids(codecs, text)


def test_every_vocabulary_entry_is_reachable(codecs, ranks):
    own, other = codecs
    words = [t.decode() for t in ranks if t.isascii() and t.isalnum()]
    assert all(np.frombuffer(own.encode(w), "<u4").tolist() == other.encode_ordinary(w) for w in words)


@pytest.fixture(scope="module")
def tokenizer_json():
    return word_tokens.read_tokenizer(f"{TOKENIZERS}/word_bpe_49k.json")


@pytest.fixture(scope="module")
def word_pair(tokenizer_json):
    from tokenizers import Tokenizer

    other = Tokenizer.from_str(tokenizer_json)
    other.encode_special_tokens = True
    return word_tokens.WordEncoder(tokenizer_json), other


def test_word_tokens_on_odd_texts(word_pair):
    own, other = word_pair
    for text in ODD:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == other.encode(text, add_special_tokens=False).ids, text


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(" \n\t aB'sT.,1é日Σ!|"), max_size=40) | st.text(max_size=40))
def test_word_tokens_on_random_texts(word_pair, text):
    own, other = word_pair
    assert np.frombuffer(own.encode(text), "<u4").tolist() == other.encode(text, add_special_tokens=False).ids


def test_full_caches_start_anew(codecs, word_pair, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHE_BYTES", 500)
    monkeypatch.setattr(word_tokens, "CACHE_BYTES", 500)
    own, other = word_pair
    for text in ["one two three four", "y" * 600, "one two", *ODD]:
        same_ids(codecs, text)
        assert np.frombuffer(own.encode(text), "<u4").tolist() == other.encode(text, add_special_tokens=False).ids


def test_columns(spark, ranks):
    model = byte_bpe.model_from_ranks(ranks)
    df = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "a b  c", "z")], "doc_id long, text string, ids string")
    out = df.select("doc_id", byte_bpe.encode(df.text, model).alias("t"))
    rows = out.select("doc_id", byte_bpe.decode(out.t, model).alias("b")).orderBy("doc_id").collect()
    assert [bytes(r.b) for r in rows] == [b"", b"", b"a b  c"]
