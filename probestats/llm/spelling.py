"""Group the spelling variants of a corpus: words one letter apart, led by the most frequent form.

Two words that differ by one letter agree in the first or the second half of
the longer one. Each half is a search of its own: match it exactly, from the
word's boundary on, and go on into the other half with one error. An FM-index
over the delimited vocabulary, and one over its reverse, answer the two
directions; all words of a batch move through the suffix ranks together.

The vocabulary is dealt out by length and half, so that words which can meet
share a task, and each task indexes its own part.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probestats.llm import words
from probestats.llm.staging import staged
from probestats.llm.words import LETTERS, word_table

for _module in (words, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

_HELD_WORDS = 1_000_000  # distinct words that a task holds before it passes them on
_PART_WORDS = 20_000  # words that a part of the vocabulary has on average
_BATCH = 20_000  # words searched together
_RANKS = 50_000_000  # numbers in the rank table of one index

#: Letters of Western European languages, one byte each in Latin-1.
LATIN = LETTERS + bytes(range(0xC0, 0x100))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` of all runs of Latin letters in ``docs`` (``text``), with A to Z in lower case."""
    table = word_table(LATIN)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> Iterator[pa.RecordBatch]:
            found = list(held)
            for i in range(0, len(found), 50_000):
                part = found[i:i + 50_000]
                yield pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in part], pa.string()),
                                                  pa.array([held[w] for w in part], pa.int64())], names=["word", "n"])

        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update((text.as_py() or "").encode("latin-1", "replace").translate(table).split())
                if len(held) > _HELD_WORDS:
                    yield from passed_on()
                    held.clear()
        yield from passed_on()

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordIndex:
    """FM-index over words that end in a delimiter each, searched from the last letter back."""

    def __init__(self, vocabulary: list[str]):
        lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))
        self._alphabet, letters = np.unique(_code_points(vocabulary), return_inverse=True)
        text = np.insert(letters.astype(np.int64) + 1, np.cumsum(lengths), 0)  # 0 delimits
        delimiters = np.flatnonzero(text == 0)
        # Delimiters count as different, in the order of their words, so suffixes are sorted once the longest word is covered.
        rank = text + len(vocabulary) - 1
        rank[delimiters] = np.arange(len(vocabulary))
        span, distinct = 1, 0
        while distinct < len(text):
            after = np.zeros_like(rank)
            after[:-span] = rank[span:]
            values, rank = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)
            span, distinct = 2 * span, len(values)
        order = np.empty_like(rank)
        order[rank] = np.arange(len(text))
        before = text[order - 1]
        self._words = np.searchsorted(delimiters, order[before == 0])  # in rank order, the word that starts there
        self._size = len(vocabulary)
        # Column c counts the letters c before each rank; the last column stands for letters that no word has.
        seen = np.zeros((len(text) + 1, len(self._alphabet) + 2), np.int32)
        seen[np.arange(1, len(text) + 1), before] = 1
        self._seen = np.cumsum(seen, axis=0, dtype=np.int32, out=seen)
        self._first = np.concatenate([[0], np.cumsum(self._seen[-1])[:-1]])

    def _extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes that have ``letter`` before those from ``low`` to ``high``."""
        return self._first[letter] + self._seen[low, letter], self._first[letter] + self._seen[high, letter]

    def one_apart(self, queries: list[str], exact: np.ndarray, replace: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) that agree in the query's last ``exact`` letters and have one error before them.

        The error is a replaced letter where ``replace`` is true, else a letter that the word lacks.
        """
        points = _code_points(queries)
        place = np.minimum(np.searchsorted(self._alphabet, points), len(self._alphabet) - 1)
        letters = np.where(self._alphabet[place] == points, place + 1, len(self._alphabet) + 1)
        lengths = np.fromiter(map(len, queries), np.int64, len(queries))
        starts = np.cumsum(lengths) - lengths

        query, left = np.arange(len(queries)), lengths.copy()
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), self._size)
        wrong = [np.zeros(0, np.int64) for _ in range(4)]  # query, letters left, low, high of matches with their error behind them
        found = []
        while len(query) or len(wrong[0]):
            w_query, w_left, w_low, w_high = wrong
            done = w_left == 0
            starting = self._seen[w_low[done], 0]
            whole = self._seen[w_high[done], 0] > starting
            found.append((w_query[done][whole], self._words[starting[whole]]))
            w_query, w_left, w_low, w_high = (x[~done] for x in wrong)
            w_low, w_high = self._extend(w_low, w_high, letters[starts[w_query] + w_left - 1])
            moved = [(w_query, w_left - 1, w_low, w_high)]

            more = left > 0
            query, left, low, high = query[more], left[more], low[more], high[more]
            letter = letters[starts[query] + left - 1]
            may_err = lengths[query] - left >= exact[query]
            lacks = may_err & ~replace[query]
            moved.append((query[lacks], left[lacks] - 1, low[lacks], high[lacks]))
            other = np.flatnonzero(may_err & replace[query])
            below, above = self._seen[low[other]], self._seen[high[other]]
            row, new = np.nonzero(above > below)
            fits = (new > 0) & (new != letter[other[row]])
            row, new = row[fits], new[fits]
            moved.append((query[other[row]], left[other[row]] - 1, self._first[new] + below[row, new], self._first[new] + above[row, new]))

            low, high = self._extend(low, high, letter)
            alive = high > low
            query, left, low, high = query[alive], left[alive] - 1, low[alive], high[alive]
            wrong = [np.concatenate(x) for x in zip(*moved)]
            alive = wrong[3] > wrong[2]
            wrong = [x[alive] for x in wrong]
        # A letter may be missing at any place of a run of equal ones; the pair is the same.
        pairs = np.unique(np.concatenate([q * self._size + w for q, w in found]))
        return pairs // self._size, pairs % self._size


def _code_points(strings: list[str]) -> np.ndarray:
    return np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)


def _near_in_part(key: tuple, part: pa.Table) -> pa.Table:
    """Per word of one part: its near words there, and the most frequent of them. The key says whether left halves agree."""
    left_agrees = key[0].as_py()
    texts, replace = part["word"].to_pylist(), part["same_length"].to_numpy()
    known = dict(zip(texts, part["n"].to_pylist()))
    names = sorted(known)
    number = {w: i for i, w in enumerate(names)}
    n = np.array([known[w] for w in names], np.int64)
    vocabulary = [w for w, own in zip(texts, replace) if own]
    letters = sum(map(len, vocabulary)) + len(vocabulary)
    step = max(1, _RANKS * len(vocabulary) // max(1, letters * (len(set("".join(vocabulary))) + 2)))
    one, two = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(vocabulary), step):
        indexed = vocabulary[start:start + step]
        index = WordIndex([w[::-1] for w in indexed] if left_agrees else indexed)
        for first in range(0, len(texts), _BATCH):
            batch, same = texts[first:first + _BATCH], replace[first:first + _BATCH]
            exact = np.array([len(w) // 2 if left_agrees else len(w) - len(w) // 2 for w in batch])
            query, word = index.one_apart([w[::-1] for w in batch] if left_agrees else batch, exact, same)
            if not left_agrees:  # words that agree in both halves' places are found by the other search
                new = np.array([not indexed[w].startswith(batch[q][:len(batch[q]) // 2]) for q, w in zip(query.tolist(), word.tolist())], bool)
                query, word = query[new], word[new]
            a = np.array([number[batch[q]] for q in query.tolist()], np.int64)
            b = np.array([number[indexed[w]] for w in word.tolist()], np.int64)
            shorter = ~same[query]
            one += [a, b[shorter]]
            two += [b, a[shorter]]
    one, two = np.concatenate(one), np.concatenate(two)
    order = np.lexsort((two, -n[two], one))
    of, first, count = np.unique(one[order], return_index=True, return_counts=True)
    best = two[order][first]
    return pa.table({"word": pa.array([names[i] for i in of], pa.string()), "n_near": pa.array(count, pa.int64()),
                     "form": pa.array([names[i] for i in best], pa.string()), "form_n": pa.array(n[best], pa.int64())})


def near_words(vocabulary: DataFrame, parts: int) -> DataFrame:
    """``word, n_near, form, form_n`` of the words of ``vocabulary`` (``word, n``, each word once) that have near words.

    Near words differ by one inserted, deleted or replaced letter; ``form`` is the most frequent one, the smallest if several are.
    """
    def half(left: bool, length: str) -> Column:
        return F.struct(F.lit(left).alias("left"), F.expr(length).alias("length"),
                        F.expr(f"left(word, {length} div 2)" if left else f"right(word, {length} - {length} div 2)").alias("half"))

    # A word lies where words of its length are searched, and looks for shorter ones where those lie.
    places = [F.struct(half(left, length).alias("key"), F.lit(length == "length(word)").alias("same_length"))
              for left in (True, False) for length in ("length(word)", "(length(word) - 1)")]
    return (vocabulary.select("word", "n", F.inline(F.array(*places)))
            .select("word", "n", "same_length", F.col("key.left").alias("left"), F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int").alias("part"))
            .groupBy("left", "part").applyInArrow(_near_in_part, "word string, n_near long, form string, form_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("_best"))
            .select("word", "n_near", "_best.form", (-F.col("_best.n")).alias("form_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last form reached from each word of ``forms`` (``word, form``); the distance covered doubles each round."""
    reached = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = staged(reached.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"),
                                                                     F.col("_next").isNotNull().alias("_moved")), "spelling-roots")
        reached = further.drop("_moved")
        if not further.agg(F.bool_or("_moved")).first()[0]:
            return reached


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, dominance: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of the words of ``docs`` (``text``).

    Words are runs of Latin letters with at least ``least_letters`` letters
    that occur ``least_count`` times. ``form`` is the most frequent near word,
    if it occurs ``dominance`` times as often as the word, else null; ``root``
    is where following forms ends, the word itself without one. Null texts
    have no words, repeated rows count each, and an empty table stays empty.
    """
    vocabulary = staged(word_counts(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "spelling-words")
    near = near_words(vocabulary, parts=1 + vocabulary.count() // _PART_WORDS)
    leads = F.col("form_n") >= dominance * F.col("n")
    table = staged(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("form")).alias("form"),
        F.when(leads, F.col("form_n")).alias("form_n")), "spelling-forms")
    return (table.join(_roots(table.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
