"""Overlaps are compared with laying every item against every place of every document."""

import random
from itertools import combinations

from probestats.llm.decontamination import MASKS, benchmark_overlaps, drop_contaminated


def test_masks_survive_three_replaced_words():
    for replaced in combinations(range(12), 3):
        assert any(not {start + m for m in mask} & set(replaced) for mask in MASKS for start in range(8))


def plain_overlaps(docs, items, window=12, least=9):
    found = set()
    for doc, text in docs:
        words = (text or "").lower().split()
        for item, passage in items:
            own = (passage or "").lower().split()
            if len(own) < 5:
                continue
            width = min(window, len(own))
            for start in range(-len(own), len(words)):
                equal = [0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(own)]
                if any(12 * sum(equal[i:i + width]) >= least * width for i in range(len(own) - width + 1)):
                    found.add((doc, item))
    return found


def test_overlaps(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(300)]
    passages = [(i, " ".join(rng.choices(words, k=rng.choice([12, 15, 40])))) for i in range(12)]
    items = [*passages, (20, None), (21, ""), (22, "too short"), (0, passages[0][1]), (None, " ".join(words[:20]))]
    docs = [(100, None), (101, ""), (102, " ".join(words[:20]).upper() + "\n"), (103, "too short")]
    for n in range(60):  # clean texts, whole passages, parts of them, and passages with replaced words
        text, own = rng.choices(words, k=rng.randrange(60)), rng.choice(passages)[1].split()
        if n % 4:
            own = own[rng.randrange(4):] if n % 4 == 1 else own
            for _ in range(rng.randrange(5) if n % 4 == 2 else 0):
                own[rng.randrange(len(own))] = "other"
            text[5:5] = own
        docs.append((n if n % 9 else None, " ".join(text)))
    docs.append(docs[-1])
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = plain_overlaps(docs, items)
    for block in (100_000, 60):  # in one piece and in several
        got = [(r.doc_id, r.item_id) for r in benchmark_overlaps(frame, bench, block_words=block).collect()]
        assert set(got) == want and len(want) > 30
    leaked = {t for d, t in docs if plain_overlaps([(d, t)], items)}
    kept = drop_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert sorted((tuple(r)[:2] for r in kept.collect()), key=str) == sorted(((d, t) for d, t in docs if t not in leaked), key=str)


def test_short_items_with_every_allowed_replacement(spark):
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in range(5, 12)]
    docs = [(0, "w5x1 w5x2 w5x3 w5x4"), (1, "w5x0 w5x1 w5x2 w5x3"), (2, "w5x0 w5x1 w5x2")]
    for n, passage in items:
        for replaced in combinations(range(n), n // 4):
            docs.append((len(docs), " ".join("other" if i in replaced else w for i, w in enumerate(passage.split()))))
    frame, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_overlaps(frame, bench).collect()}
    assert got == plain_overlaps(docs, items) and len(got) == len(docs) - 1


def test_long_document_full_of_hits(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, " ".join([passage] * 4000))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, passage)], "item_id long, text string")
    # Every place of the document meets the item; a copy of its words for each hit would take some 20 GB.
    assert [(r.doc_id, r.item_id, r.equal_words, r.item_words) for r in benchmark_overlaps(docs, bench).collect()] == [(1, 7, 12, 12)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert benchmark_overlaps(docs.limit(0), bench).collect() == [] == benchmark_overlaps(docs, bench.limit(0)).collect()
    assert benchmark_overlaps(docs, bench).count() == 1
