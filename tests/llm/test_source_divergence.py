"""Divergences are compared with plain sums over all terms. All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

from probestats.llm import source_divergence
from probestats.llm.source_divergence import source_divergences


def plain(rows, least_docs, top):
    groups, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in in_docs[lang].items() if n >= least_docs]
        of = {s: {t: c[t] for t in kept} for (g, s), c in groups.items() if g == lang}
        whole = {t: sum(c[t] for c in of.values()) for t in kept}

        def share(counts, t):
            return 1 + 1_000_000_000 * (counts[t] + 2) // (sum(counts.values()) + 2 * len(kept))

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        for s, counts in of.items():
            pairs = [(o, sum(apart(share(counts, t), share(of[o], t)) for t in kept)) for o in of if o != s]
            terms = [(t, apart(share(counts, t), share(whole, t))) for t in kept if counts[t] and share(counts, t) > share(whole, t)]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, *x, i) for i, x in enumerate(found, 1) if part == "pair" or i <= top]
    return sorted(out)


def test_equal_to_plain_sums(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["The", "été", "x", "日本", *[f"{a}{b}" for a in "abcdefgh" for b in "KLMNOPqr"]]
    rows = [(" 1-".join(rng.choices(vocabulary, range(len(vocabulary), 0, -1), k=rng.randrange(40))), rng.choice(["en", "fr", None]),
             rng.choice(["s1", "s1", "s2", "s3", "", None])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("", "xx", "alone"), (None, "yy", "one"), ("Rare", "yy", "two"), ("the " * 30_000, "en", "s1"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, source string, term string, n long")
    want = plain(rows, 3, 4)
    for held, block in ((1_000_000, 2048), (20, 7)):  # passing counts on early and many blocks change nothing
        monkeypatch.setattr(source_divergence, "_HELD_TERMS", held)
        monkeypatch.setattr(source_divergence, "_BLOCK_TERMS", block)
        assert sorted(map(tuple, source_divergences(docs, 3, 4).collect())) == want
    assert source_divergences(docs.limit(0)).collect() == []
