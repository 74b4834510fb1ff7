"""Shards are compared with placing groups one by one."""

import itertools
import random
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from probestats.llm.sharding import BalancedTree, assign_shards, plan_even_shards, plan_shards
from tests.llm.test_sequence_packing import one_by_one


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 30))), st.integers(0, 31))
def test_tree_is_an_ordered_set(steps, size):
    tree, plain = BalancedTree(), set()
    for add, key in steps:
        (tree.add if add else tree.discard)(key)
        (plain.add if add else plain.discard)(key)
        assert tree.tightest(size) == min((k for k in plain if k >= size), default=None)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=50))
def test_fewest_shards_equal_placing_groups_one_by_one(sizes):
    classes = [(n, 1, sizes.count(n)) for n in sorted(set(sizes), reverse=True)]
    _, shards = plan_shards(classes, 40)
    large = [n for n in sizes if n > 40]
    assert shards == len(large) + len(one_by_one([n for n in sizes if n <= 40], 40))
    filled = [0] * 5
    for r in plan_even_shards(classes, 5):
        for i in range(r.items):
            filled[r.first_bin + i // r.per_bin] += classes[r.item_class][0]
    assert sum(filled) == sum(sizes) and max(filled) <= max(max(sizes), sum(sizes) / 5 + max(sizes))


def test_even_shards_are_close_to_the_smallest_capacity_that_fits():
    rng = random.Random(1)
    for _ in range(200):
        sizes = [rng.randrange(1, 200) for _ in range(rng.randrange(5, 60))]
        classes = [(n, 1, sizes.count(n)) for n in sorted(set(sizes), reverse=True)]
        filled = [0] * 5
        for r in plan_even_shards(classes, 5):
            for i in range(r.items):
                filled[r.first_bin + i // r.per_bin] += classes[r.item_class][0]
        fits = next(c for c in itertools.count(-(-sum(sizes) // 5)) if plan_shards(classes, c)[1] <= 5)
        assert max(filled) <= max(fits, *sizes)


def test_odd_documents(spark):
    texts = ["a" * n for n in range(60)] + ["copy"] * 40 + [None, None, "", "é" * 30]
    rows = [(None if i % 17 == 0 else i // 2, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = assign_shards(docs.repartition(5), shards=4).toPandas()
    want = sorted(((-1 if d is None else d, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t, _ in rows))
    assert sorted(zip(got.doc_id.fillna(-1).astype(int), got["size"], got.text_crc32)) == want
    assert got.groupby("text_crc32").shard.nunique().max() == 1
    for _, held in got.groupby("shard"):
        assert sorted(held.slot) == list(range(len(held)))
    filled = got.groupby("shard")["size"].sum()
    assert len(filled) == 4 and filled.max() - filled.min() <= 20


def test_no_documents(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), shards=3).collect() == []
