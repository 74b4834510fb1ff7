"""Near-duplicate groups are compared with comparing every two fingerprints."""

import random

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from probestats.llm import simhash
from probestats.llm.components import connected_components


def plain_fingerprint(text, n=4):
    """Bit by bit, as defined."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words, word = [], ""
    for c in lowered + " ":
        if c == " " or "\t" <= c <= "\r":
            words, word = words + [word] * bool(word), ""
        else:
            word += c
    grams = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(pairs, distance=4):
    """Smallest key reachable from each row; pairs of (key, unsigned fingerprint)."""
    group = list(range(len(pairs)))
    for i, (_, a) in enumerate(pairs):
        for j, (_, b) in enumerate(pairs[:i]):
            if (a ^ b).bit_count() <= distance:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    keys = {g: min((k for (k, _), h in zip(pairs, group) if h == g and k is not None), default=None) for g in set(group)}
    return [keys[g] for g in group]


ODD = [None, "", " \n\t", "One two", "ONE TWO", "a b c d", "a b c d a b c d", "É é x y z w v", "w " * 70_000, "x" * 100_000]


def test_fingerprints_of_odd_texts():
    rng = random.Random(3)
    texts = [*ODD[:8], ODD[9]] + [" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(40))) for _ in range(60)]
    for text in texts:
        assert simhash.fingerprint(text) == plain_fingerprint(text), text
    assert simhash.fingerprint(ODD[8]) == xxhash.xxh64(b"w w w w", seed=42).intdigest()


def test_every_near_pair_meets_at_an_anchor(spark):
    rng = random.Random(5)
    prints = []
    for _ in range(300):
        a = rng.getrandbits(64)
        prints += [a, a ^ sum(1 << b for b in rng.sample(range(64), rng.choice([4, 4, 4, 3, 2])))]
    held = {}
    frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fingerprint long")
    for r in simhash.anchored(frame).collect():
        held.setdefault(int(np.int64(r.fingerprint).view(np.uint64)), set()).add(r.anchor)
    assert all(held[a] & held[b] for a, b in zip(prints[::2], prints[1::2]))


def test_groups_equal_comparing_all(spark):
    rng = random.Random(7)
    pairs = [(i, rng.getrandbits(64)) for i in range(60)]
    for i in range(60, 260):  # chains of near copies, exact copies and missing keys
        pairs.append((rng.choice([i, i, None, 1000 - i]), rng.choice(pairs)[1] ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7)))))
    prints = spark.createDataFrame([(k, int(np.uint64(p).view(np.int64))) for k, p in pairs], "doc_id long, fingerprint long")
    want = sorted(zip([p for _, p in pairs], plain_groups(pairs)), key=str)
    for rows in (10_000, 8):  # with and without splitting crowded anchors
        simhash_rows = simhash.near_links(prints.select("fingerprint").distinct(), block_rows=rows)
        assert simhash_rows.count() > 0
        got = simhash.near_duplicate_groups(prints).collect()
        assert sorted(((int(np.int64(r.fingerprint).view(np.uint64)), r.component_id) for r in got), key=str) == want
    split = connected_components(simhash.near_links(prints.select("fingerprint").distinct(), block_rows=8)).collect()
    whole = connected_components(simhash.near_links(prints.select("fingerprint").distinct())).collect()
    assert sorted(split) == sorted(whole)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 255)), max_size=40))
def test_links_within_groups(rows):
    rows = sorted(rows)
    groups, prints = np.array([g for g, _ in rows], int), np.array([p for _, p in rows], np.uint64)
    got = simhash.linked_to(groups, prints, 1)
    apart = [(i, (g << 20) * 0b111 ^ p) for i, (g, p) in enumerate(rows)]  # other groups are three bits away
    assert got.tolist() == plain_groups(apart, 1)


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d e f g", "x"), (2, "A B C D E F G", "y"), (2, "A B C D E F G", "y"), (None, "a b c d e f g", "z"),
            (9, None, "x"), (8, "", "x"), (7, "other words stay here on their own", "x"), (7, "and so do these, with the same id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([rows[1], rows[5], rows[6], rows[7]], key=str)
    assert simhash.drop_near_duplicates(docs.limit(0)).collect() == []


def test_columns_with_clashing_names_stay(spark):
    docs = spark.createDataFrame([(1, "one two three", 5, 6, "x"), (2, "one two three", 5, 6, "x")],
                                 "doc_id long, text string, _row_id int, __row_id int, fingerprint string")
    assert simhash.drop_near_duplicates(docs).collect() == [docs.first()]
