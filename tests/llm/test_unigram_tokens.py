"""Counts are compared with the tokens that the tokenizers library returns for the same vocabulary."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from probestats.llm.unigram_tokens import UnigramCounter, count_tokens, zipf_vocabulary
from tests.llm.test_sequence_packing import ODD

# Made-up vocabulary full of ties: "ab" + "c" scores the same as "a" + "bc".
TIES = [("<unk>", 0.0), ("a", -2.0), ("b", -2.0), ("c", -2.0), ("ab", -3.0), ("bc", -3.0), ("abc", -5.0), ("▁", -1.0),
        ("▁a", -3.0), ("cab", -5.0), ("aa", -4.0), ("▁ab", -4.0)]


def library_tokenizer(vocabulary, byte_fallback):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    return tokenizer


@settings(max_examples=300, deadline=None)
@given(st.text("abcxyé ▁\n", max_size=30))
def test_ties_and_unknown_characters(text):
    assert UnigramCounter(TIES).count(text) == len(library_tokenizer(TIES, False).encode(text).ids)


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_public_vocabulary(spark, model_file, sf_tiny):
    texts = [*ODD, "▁ ▁▁a", "<0x0A> <s>", "日本語 \U0001f600\U0001f600", "x" * 3000]
    texts += [r.text for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").select("text").collect()]
    library = library_tokenizer(zipf_vocabulary(model_file), True)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a b", 2)], "doc_id long, text string, n_tokens int")
    want = [(i, len(library.encode(t or "").ids)) for i, t in enumerate(texts)] + [(None, len(library.encode("a b").ids))]
    assert sorted(map(tuple, count_tokens(docs, model_file).collect()), key=str) == sorted(want, key=str)


def test_no_documents(spark, model_file):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), model_file).collect() == []
