"""Counts and decoding are compared with plain versions; the fitted model is held against labels it has not seen."""

import itertools
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from probestats.llm import line_quality as q


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.none(), st.text("ab \n\r\x1c\x85é#|", max_size=80), st.lists(st.sampled_from("ab\n"), max_size=60).map(" ".join)))
def test_counts(text):
    assert tuple(q.text_facts(text)[:5]) == plain_counts(text)


@settings(max_examples=100, deadline=None)
@given(st.integers(0, 7), st.integers(0, 10_000))
def test_decoding_finds_the_best_labels(lines, seed):
    rng = np.random.default_rng(seed)
    model = q.LineModel(rng.normal(size=(len(q.FEATURES), 2)), rng.normal(size=(2, 2)))
    x = rng.normal(size=(lines, len(q.FEATURES)))

    def score(labels):
        return sum((x @ model.emission)[i, y] for i, y in enumerate(labels)) + sum(model.transition[a, b] for a, b in zip(labels, labels[1:]))

    assert np.isclose(score(q.decode(model, x).tolist()), max(map(score, itertools.product((0, 1), repeat=lines))))


def test_held_out_labels(spark, sf_small):
    docs, labels = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "labels"))
    model = q.fit_line_model(docs.where("doc_id % 2 = 0"), labels)
    found = q.assess_documents(docs.where("doc_id % 2 = 1"), model).join(labels, "doc_id").toPandas()
    long = found[found.n_words >= 10]
    assert long[long.quality == 1].kept.mean() > 0.98
    assert long[long.quality == 0].kept.mean() < 0.1


def test_odd_rows(spark):
    rows = [(1, None, "x"), (None, "", "x"), (2, "one two", "x"), (2, "a b c d e f g h i j k.\n", "x"), (3, "w " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    empty = docs.limit(0)
    model = q.fit_line_model(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert sorted((r.n_words, r.kept) for r in q.assess_documents(docs, model).collect()) == [
        (0, False), (0, False), (2, False), (11, True), (50_000, False)]
    assert q.keep_good_documents(docs, model).collect() == [spark.createDataFrame([rows[3]], docs.schema).first()]
    assert q.assess_documents(empty, model).collect() == [] == q.keep_good_documents(empty, model).collect()
