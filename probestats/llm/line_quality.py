"""Document quality from line labels: a linear-chain CRF marks each line as content or boilerplate.

Viterbi decoding finds the most likely sequence of labels, so a doubtful line
follows its neighbours. A document stays if enough of its words lie in content
lines and it passes two plain rules on length and repetition. The model is
fitted here, on a bounded sample of documents whose quality is known.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probestats.operators.partitioning import spread_for_python

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MARKS, _LISTED = b"#*$%&|<>", b"{}[]=_~^\\"
_DIGITS, _CAPITALS = b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = ("constant", "marks", "brackets", "digits", "capitals", "repeated words", "neighbouring repeats", "short",
            "words", "ends a sentence", "repeated line")


class LineModel(NamedTuple):
    """Scores of the two labels (0 content, 1 boilerplate) for a line's features, and of one label after another."""

    emission: np.ndarray
    transition: np.ndarray


class TextFacts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    line_words: np.ndarray  # of each line that has words
    features: np.ndarray


def repeated_window_words(words: list[bytes], window: int = 5) -> int:
    """Words that lie in a window of ``window`` words which the text has more than once."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    codes = word = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    for width in range(1, window):  # number the distinct windows of each width, exactly
        _, codes, counts = np.unique(codes[:-1] * len(numbers) + word[width:], return_inverse=True, return_counts=True)
        if len(counts) == len(codes):
            return 0
    edge = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[codes] > 1)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edge)))


def text_facts(text: str | None) -> TextFacts:
    """Counts and line features of a whole text; words are split at ASCII white space."""
    data = (text or "").encode()
    words, seen, rows, line_words, repeats = data.split(), set(), [], [], 0
    for line in data.split(b"\n"):
        own = line.split()
        if not own:
            continue
        repeated = line in seen
        repeats += repeated
        seen.add(line)
        size, count = len(line), len(own)
        line_words.append(count)
        rows.append((1.0, (size - len(line.translate(None, _MARKS))) / size, (size - len(line.translate(None, _LISTED))) / size,
                     (size - len(line.translate(None, _DIGITS))) / size, (size - len(line.translate(None, _CAPITALS))) / size,
                     1 - len(set(own)) / count, sum(map(bytes.__eq__, own, own[1:])) / count, float(count < 4),
                     min(count, 50) / 50, float(own[-1][-1:] in b".!?"), float(repeated)))
    joined = b"".join(words)
    return TextFacts(len(words), len(joined.decode()), len(joined) - len(joined.translate(None, _MARKS)), repeats,
                     repeated_window_words(words), np.array(line_words, np.int64), np.array(rows).reshape(-1, len(FEATURES)))


def decode(model: LineModel, features: np.ndarray) -> np.ndarray:
    """The most likely labels of a text's lines, by Viterbi decoding; of equal scores content wins."""
    scores = (features @ model.emission).tolist()
    if not scores:
        return np.empty(0, np.int64)
    (stay0, to1), (to0, stay1) = model.transition.tolist()
    (content, other), came_from = scores[0], []
    for next_content, next_other in scores[1:]:
        from_other, from_content = other + to0 > content + stay0, content + to1 >= other + stay1
        came_from.append((int(from_other), int(not from_content)))
        content, other = (next_content + (other + to0 if from_other else content + stay0),
                          next_other + (content + to1 if from_content else other + stay1))
    labels = [int(other > content)]
    for step in reversed(came_from):
        labels.append(step[labels[-1]])
    return np.array(labels[::-1])


def _train(chains: np.ndarray, mask: np.ndarray, labels: np.ndarray, steps: int, start: LineModel) -> LineModel:
    """Maximise the labels' conditional likelihood by gradient ascent from ``start``; ``chains`` is (chain, line, feature)."""
    def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)

    count, length, width = chains.shape
    gold = np.eye(2)[labels] * mask[..., None]
    both = mask[:, 1:] & mask[:, :-1]
    gold_pairs = np.einsum("nta,ntb->ab", gold[:, :-1] * both[..., None], gold[:, 1:])
    weights, moments = np.concatenate([start.emission.ravel(), start.transition.ravel()]), np.zeros((2, 2 * width + 4))
    for step in range(1, steps + 1):
        emission, transition = weights[:2 * width].reshape(width, 2), weights[2 * width:].reshape(2, 2)
        scores = chains @ emission
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, length):
            forward[:, t] = scores[:, t] + log_sum(forward[:, t - 1, :, None] + transition, 1)
        for t in range(length - 2, -1, -1):
            after = log_sum(transition + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(mask[:, t + 1, None], after, 0)
        total = log_sum(forward + backward, 2)[..., None]
        single = np.exp(forward + backward - total) * mask[..., None]
        pairs = np.exp(forward[:, :-1, :, None] + transition + (scores + backward)[:, 1:, None, :] - total[:, :-1, :, None])
        slope = np.concatenate([np.einsum("ntf,nta->fa", chains, gold - single).ravel(),
                                (gold_pairs - (pairs * both[..., None, None]).sum((0, 1))).ravel()]) / mask.sum() - 1e-4 * weights
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope ** 2
        weights = weights + 0.2 * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(weights[:2 * width].reshape(width, 2), weights[2 * width:].reshape(2, 2))


def fit_lines(documents: list[tuple[bool, np.ndarray]], chain_lines: int = 16, rounds: int = 3, steps: int = 80) -> LineModel:
    """Fit the CRF to ``(is good, line features)`` documents.

    Only whole documents have labels. Lines of good ones are content. Lines of
    bad ones start as boilerplate and take the model's own labels after each
    round, so ordinary lines inside bad documents become content.
    """
    chains = [(good, x[i:i + chain_lines]) for good, x in documents for i in range(0, len(x), chain_lines)]
    model = LineModel(np.zeros((len(FEATURES), 2)), np.zeros((2, 2)))
    if not {good for good, _ in chains} == {True, False}:
        return model
    features = np.zeros((len(chains), chain_lines, len(FEATURES)))
    mask = np.zeros((len(chains), chain_lines), bool)
    labels = np.zeros((len(chains), chain_lines), np.int64)
    for i, (good, x) in enumerate(chains):
        features[i, :len(x)], mask[i, :len(x)], labels[i] = x, True, not good
    for left in reversed(range(rounds)):
        model = _train(features, mask, labels, steps, model)
        for i, (good, x) in enumerate(chains if left else []):
            if not good:
                labels[i, :len(x)] = decode(model, x)
    return model


def fit_line_model(docs: DataFrame, labels: DataFrame, max_documents: int = 2000) -> LineModel:
    """Fit the CRF to at most ``max_documents`` documents with a known ``quality``, half of them good.

    The documents are those whose ids have the smallest hashes. Without both good and bad ones every line is content.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    chosen = [known.where(F.col("_quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents // 2) for q in (0, 1)]

    def facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_facts(t.as_py()).features.astype("<f8").tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["quality", "features"])

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
              .select("_quality", "text").mapInArrow(facts, "quality int, features binary"))
    rows = sorted((r.quality, bytes(r.features)) for r in sample.collect())
    return fit_lines([(bool(q), np.frombuffer(x).reshape(-1, len(FEATURES))) for q, x in rows])


def passes_rules(facts: TextFacts) -> bool:
    """Ten words or more, and at most a fifth of them in repeated five-word windows."""
    return facts.n_words >= 10 and 100 * facts.n_repeat_words <= 20 * facts.n_words


def content_share(model: LineModel, facts: TextFacts) -> float:
    """Share of a text's words that lie in content lines; 0 without words."""
    return float(facts.line_words[decode(model, facts.features) == 0].sum() / facts.n_words) if facts.n_words else 0.0


def assess_documents(docs: DataFrame, model: LineModel, min_content: float = 0.5) -> DataFrame:
    """Counts, rules, content share and verdict for every row of ``docs`` (``doc_id, text``).

    ``boilerplate_lines`` numbers the boilerplate lines among those with words.
    A null text is an empty one and fails the rules.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def assess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: [] for name in [*names, "base_failed", "kept", "content_share", "boilerplate_lines"]}
            for text in batch.column(1):
                facts = text_facts(text.as_py())
                share, fair = content_share(model, facts), passes_rules(facts)
                for name in names:
                    columns[name].append(getattr(facts, name))
                columns["base_failed"].append(not fair)
                columns["kept"].append(fair and share >= min_content)
                columns["content_share"].append(share)
                columns["boilerplate_lines"].append(np.flatnonzero(decode(model, facts.features)).astype(np.int32))
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.bool_(), pa.float64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(v, t) for v, t in zip(columns.values(), kinds))],
                                             names=["doc_id", *columns])

    return spread_for_python(docs.select("doc_id", "text")).mapInArrow(
        assess, "doc_id long, " + ", ".join(f"{n} long" for n in names)
        + ", base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>")


def keep_good_documents(docs: DataFrame, model: LineModel, min_content: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (text_facts(t.as_py()) for t in batch.column(text))
            yield batch.filter(pa.array([passes_rules(f) and content_share(model, f) >= min_content for f in found], pa.bool_()))

    return spread_for_python(docs).mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document, with a model fitted to the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return assess_documents(docs, fit_line_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
