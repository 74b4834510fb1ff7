"""Packing is compared with placing pieces one by one, and token ids with encoding whole texts."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from probestats.llm.best_fit import plan_best_fit
from probestats.llm.sequence_packing import FreeSpaceTree, pack_documents
from probestats.llm.tokens import BYTE_LEVEL, WORD_LEVEL, TextEncoder

ODD = ["", "  ", "a  b", "a \n b\n\nc  ", "\x1c a \x1cb\x1c", "x\u00a0\u00a0y z", "<|endoftext|> a<|endoftext|>", "a   <|endoftext|>  b\n\n<|startoftext|>c",
       "It's I'LL 'S don't  's,'s", "é e\u0301 \u0301a,\u0301", "ΑΣ Σ.", "\x85 q\x85\x85w", "a\u200bb \u180e c\u2003 d",
       "1234 5 ½", "\t\tif x:\n\t  return  1\n", "foo,bar ,. x!?y ###", None]


def one_by_one(sizes, capacity):
    """Place each item, largest first, into the bin with the least free space that takes it."""
    free = []
    for size in sorted(sizes, reverse=True):
        fits = [(f, i) for i, f in enumerate(free) if f >= size]
        if fits:
            free[min(fits)[1]] -= size
        else:
            free.append(capacity - size)
    return sorted(free)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_plan_equals_placing_items_one_by_one(sizes):
    order = sorted(set(sizes), reverse=True)
    runs, bins = plan_best_fit([(n, 1, sizes.count(n)) for n in order], 40, FreeSpaceTree(40))
    used = [[] for _ in range(bins)]
    for run in runs:
        for i in range(run.items):
            size = order[run.item_class]
            used[run.first_bin + i // run.per_bin].append((run.offset + i % run.per_bin * size, size))
    for held in used:  # side by side from 0, without gaps
        at = 0
        for offset, size in sorted(held):
            assert offset == at
            at += size
    assert sorted(40 - sum(size for _, size in held) for held in used) == one_by_one(sizes, 40)


@pytest.mark.parametrize("name,pieces", [("byte_bpe_50k.json", BYTE_LEVEL), ("word_bpe_49k.json", WORD_LEVEL)])
def test_ids_equal_whole_text_encoding(name, pieces):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    for cache in (0, 10_000):
        encoder = TextEncoder(path, pieces, cache)
        for text in ODD:
            want = plain.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want, text


def test_packing_odd_documents(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = [*ODD, "word " * 100, "word " * 100, "x" * 5000]
    rows = [(i if i != 3 else None, t, "extra", i) for i, t in enumerate(texts)] + [(1, "again", "extra", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string, length int")
    packed = pack_documents(docs, path, end_id=2, capacity=32, with_ids=True).toPandas()
    want = {}
    for doc, text, *_ in rows:
        want.setdefault(doc, []).append([*plain.encode(text or "", add_special_tokens=False).ids, 2])
    for doc, expected in want.items():
        own = packed[packed.doc_id.isna() if doc is None else packed.doc_id == doc].sort_values(["piece"])
        got = [i for ids in own.input_ids for i in ids]
        assert sorted(got) == sorted(i for ids in expected for i in ids)
        if len(expected) == 1:
            assert got == expected[0]
            assert (own.length.iloc[1:] == 32).all() and own.start.tolist() == [0, *own.length.cumsum().iloc[:-1]]
    for r in packed.itertuples():
        assert r.ids_crc32 == zlib.crc32(np.asarray(r.input_ids, "<u4").tobytes()) and r.length == len(r.input_ids)
    for _, held in packed.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == [0, *held.length.cumsum().iloc[:-1]] and held.length.sum() <= 32
    assert packed.sequence_id.nunique() == len(one_by_one(packed.length.tolist(), 32))


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, path, end_id=2).collect() == []
