"""Find licence notices and licence phrases in whole texts.

The words of known notices form a positional index of their rarest words. A
text is looked up word by word: every rare word says where in the text its
notice would start. Starts that several words agree on, give or take a few
inserted words, are candidates, and a candidate counts once the phrases
without which there is no such licence stand where the notice has them.
Exact phrases are found the same way, through their rarest word.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probestats.llm import words
from probestats.llm.words import BEYOND_ASCII, DIGITS, LETTERS, word_table

for _module in (words, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)


class Notice(NamedTuple):
    """A licence notice: its label, its wording, and the phrases that it can't do without."""

    label: str
    text: str
    phrases: tuple[str, ...]


#: The customary wording of public licence notices.
NOTICES = (
    Notice("agpl", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the "
           "Free Software Foundation", ("affero general public license",)),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license version 2 0",)),
    Notice("apache-2.0", "you may not use this file except in compliance with the License. Unless required by applicable law or agreed to in "
           "writing, software distributed under the License is distributed on an \"AS IS\" BASIS", ("in compliance with the license", "as is basis")),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met", ("source and binary forms", "conditions are met")),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial International License", ("attribution noncommercial",)),
    Notice("cc-by-nd", "Licensed under CC BY-ND 4.0", ("cc by nd",)),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike International License", ("attribution sharealike",)),
    Notice("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
           ("waived all copyright",)),
    Notice("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
           "Foundation, either version 3 of the License, or (at your option) any later version", ("gnu general public license",)),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
           ("with or without fee",)),
    Notice("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free "
           "Software Foundation", ("lesser general public license",)),
    Notice("mit", "Released under the MIT License", ("mit license",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
           "files (the \"Software\"), to deal in the Software without restriction", ("free of charge", "without restriction")),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)

#: Phrases that name a licence by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_TABLE = word_table(LETTERS + DIGITS + BEYOND_ASCII)


def license_words(text: bytes) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A to Z in lower case."""
    return text.translate(_TABLE).split()


class Found(NamedTuple):
    label: str
    exact: bool  # a phrase as it stands, not a notice
    start: int  # place of its first word; a notice may lack that word, so it can lie before the text
    share: float  # rare words of the notice in place


class LicenseIndex:
    """Postings ``word -> (entry, place)`` of the rarest words of notices and exact phrases.

    A word is the rarer the fewer entries have it; of equally rare words longer ones come first, as they are rarer in
    any text. A notice is known by up to ``rare_words`` of them and found if ``least_share`` of these are in place.
    """

    def __init__(self, notices: Sequence[Notice], phrases: Mapping[str, str], rare_words: int = 8, slack: int = 4, least_share: float = 0.6):
        self._slack, self._least_share = slack, least_share
        self._entries = [(n.label, False, license_words(n.text.encode()), [license_words(p.encode()) for p in n.phrases]) for n in notices]
        self._entries += [(label, True, license_words(p.encode()), []) for p, label in phrases.items()]
        known_by = Counter(w for _, _, words_of, _ in self._entries for w in set(words_of))
        self._postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self._rare = []
        for entry, (_, exact, words_of, _) in enumerate(self._entries):
            rare = sorted(set(words_of), key=lambda w: (known_by[w], -len(w), w))[:1 if exact else rare_words]
            places = [i for i, w in enumerate(words_of) if w in rare]
            if exact:
                places = places[:1]
            self._rare.append(len(places))
            for place in places:
                self._postings[words_of[place]].append((entry, place))

    def scan(self, text_words: list[bytes]) -> list[Found]:
        """All notices and phrases of a text, by label and place."""
        postings = self._postings
        if postings.keys().isdisjoint(text_words):
            return []
        starts: dict[int, list[tuple[int, int]]] = defaultdict(list)
        found = []
        for i, word in enumerate(text_words):
            if word in postings:
                for entry, place in postings[word]:
                    label, exact, words_of, _ = self._entries[entry]
                    if not exact:
                        starts[entry].append((i - place, place))
                    elif i >= place and text_words[i - place:i - place + len(words_of)] == words_of:
                        found.append(Found(label, True, i - place, 1.0))
        for entry, hits in starts.items():
            hits.sort()
            first = 0
            for i in range(1, len(hits) + 1):
                if i == len(hits) or hits[i][0] - hits[i - 1][0] > self._slack:
                    share = len({place for _, place in hits[first:i]}) / self._rare[entry]
                    if share >= self._least_share and self._holds(text_words, entry, hits[first][0], hits[i - 1][0]):
                        found.append(Found(self._entries[entry][0], False, hits[first][0], share))
                    first = i
        return sorted(found)

    def _holds(self, text_words: list[bytes], entry: int, first: int, last: int) -> bool:
        """Whether all mandatory phrases stand where a notice that starts between ``first`` and ``last`` has them."""
        _, _, words_of, phrases = self._entries[entry]
        for phrase in phrases:
            n = len(phrase)
            place = next(i for i in range(len(words_of)) if words_of[i:i + n] == phrase)
            if not any(text_words[i:i + n] == phrase
                       for i in range(max(0, first + place - self._slack), last + place + self._slack + 1)):
                return False
        return True


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """``doc_id, n_words, found`` for every row of ``docs`` (``doc_id, text``).

    ``found`` lists ``label, exact, start, share`` by label and place: notices
    with the share of their rare words that are in place, and exact phrases,
    each place of them. A null text is an empty one and has no words. Repeated
    rows are scanned each. An empty table stays empty.
    """
    kind = pa.list_(pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("start", pa.int64()), ("share", pa.float64())]))
    notices, phrases = tuple(notices), dict(phrases)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LicenseIndex(notices, phrases)
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1).cast(pa.binary()):
                text_words = license_words(text.as_py() or b"")
                counts.append(len(text_words))
                found.append([f._asdict() for f in index.scan(text_words)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, kind)],
                                             names=["doc_id", "n_words", "found"])

    ids = docs.select("doc_id", F.col("text").cast("string"))
    return ids.mapInArrow(scan, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, n_words long, "
                                "found array<struct<label:string,exact:boolean,start:long,share:double>>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document: phrase places, the labels they give, all labels, and the best share in place as score."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    exact = F.filter("found", lambda f: f["exact"])
    starts = F.transform(exact, lambda f: f["start"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda f: f["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(exact).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["share"])), F.lit(0.0)).alias("score"))
