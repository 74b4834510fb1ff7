"""Near words are compared with trying every single change of every word. All words are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from probestats.llm import spelling
from probestats.llm.spelling import WordIndex, spelling_variants


def near(word, known):
    letters = {c for w in known for c in w}
    halves = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    changed = {a + b[1:] for a, b in halves if b} | {a + c + b[1:] for a, b in halves if b for c in letters} | {a + c + b for a, b in halves for c in letters}
    return {w for w in changed if w in known and w != word}


def plain(texts, least_letters, least_count):
    counts = Counter(re.sub("[A-Z]", lambda m: m.group().lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    known = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    rows = {}
    for w, n in known.items():
        others = near(w, known)
        best = min(others, key=lambda o: (-known[o], o), default=None)
        form = best if best is not None and known[best] >= 2 * n else None
        rows[w] = (form, n, len(others), known[form] if form is not None else None)

    def root(w):
        return w if rows[w][0] is None else root(rows[w][0])

    return sorted((w, f or "", root(w), n, k, fn) for w, (f, n, k, fn) in rows.items())


@pytest.mark.parametrize("least_letters", [1, 5])
def test_equal_to_every_change(spark, monkeypatch, least_letters):
    rng = random.Random(least_letters)
    vocabulary = {"".join(rng.choices("abé", k=rng.randrange(1, 9))) for _ in range(400)} | {"aaaaa", "aaaaaa", "aaaaaaa", "a" * 3000, "a" * 3001}
    drawn = [rng.choice(sorted(vocabulary)) for _ in range(300)]
    texts = [" ".join(w.upper() if rng.random() < .1 and w.isascii() else w for w in vocabulary for _ in range(rng.choice([0, 1, 2, 3, 5, 9, 20]))),
             "1".join(drawn), None, "", "日本 ß÷× ābcdef", "same words", "same words"]
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    want = plain(texts, least_letters, 2)
    assert len(want) > 100
    for part, batch, ranks, held in ((20_000, 20_000, 50_000_000, 1_000_000), (40, 7, 400, 3)):
        for name, value in (("_PART_WORDS", part), ("_BATCH", batch), ("_RANKS", ranks), ("_HELD_WORDS", held)):
            monkeypatch.setattr(spelling, name, value)
        got = [(r.word, r.form or "", r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs, least_letters, 2).collect()]
        assert sorted(got) == want
    assert spelling_variants(docs.limit(0)).collect() == []


def test_index_finds_only_errors_before_the_exact_part():
    index = WordIndex(["house", "mouse", "hose", "houses"])
    query, word = index.one_apart(["house", "house", "xouse"], np.array([3, 3, 4]), np.array([True, False, True]))
    assert sorted(zip(query.tolist(), word.tolist())) == [(0, 1), (2, 0), (2, 1)]
