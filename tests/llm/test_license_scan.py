"""Phrases are compared with a plain search at every place, notices with changed copies of their wording."""

import random
import re

import pytest

from probestats.llm.license_scan import NOTICES, PHRASES, LicenseIndex, document_licenses, license_words, scan_licenses


def plain_places(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    text_words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(label, i) for p, label in PHRASES.items() for i in range(len(text_words)) if text_words[i:i + len(p.split())] == p.split()]
    return len(text_words), places


def test_phrases_equal_a_plain_search(spark, scratch):
    rng = random.Random(5)
    bits = ["CC", "by", "cc-BY", "General", "Public", "license", "ALL", "rights", "Reserved", "é", "4", "all rights reserved", "\n"]
    texts = [" ".join(rng.choices(bits, k=rng.randrange(60))) for _ in range(300)]
    texts += [None, "", "cc by " * 20_000, "x" * 100_000, "All Rights Reserved.", "all rights", texts[0]]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], "doc_id long, text string, found string, n_words int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for r in document_licenses(spark, scratch).collect():
        n_words, places = plain_places(texts[r.doc_id])
        starts = [i for _, i in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n_words, len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for label, _ in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and (r.score == 1 or not places)
    assert scan_licenses(docs.limit(0)).collect() == []


@pytest.mark.parametrize("notice", NOTICES, ids=lambda n: f"{n.label}-{n.text[:12]}")
def test_notices_with_small_changes(notice):
    index = LicenseIndex(NOTICES, PHRASES)
    around = license_words("Ein Satz davor über 3 Dinge and one line of text after it that says nothing".encode())

    def labels(text):
        return {f.label for f in index.scan([*around, *license_words(text.encode()), *around])}

    assert notice.label in labels(notice.text.upper())
    assert notice.label in labels(notice.text.replace("under the terms", "strictly under all the terms"))
    middle = license_words(notice.phrases[0].encode())[-1].decode()
    broken = re.sub(rf"\b{middle}\b", "thing", notice.text, flags=re.I)  # without a mandatory phrase it is another text
    assert notice.label not in labels(broken)
    assert notice.label not in labels(b" ".join(license_words(notice.text.encode())[::-1]).decode())
    assert not index.scan(around)
