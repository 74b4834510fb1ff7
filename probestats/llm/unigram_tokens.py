"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word in one pass.
Dynamic programming then keeps, for each position, the best score of a
segmentation that ends there and its number of tokens. Ties, unknown characters
and byte fallback follow the ``tokenizers`` library's unigram model, so counts
equal the length of what it returns.
"""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from probestats.llm import worker
from probestats.llm.worker import kept
from probestats.operators.partitioning import spread_for_python

for _module in (worker, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

_SPACE = "▁"  # stands for a space, and begins every word
_UNKNOWN_PENALTY = 10.0  # an unknown character scores this much less than the least likely piece


def zipf_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece file with log-probabilities by Zipf's law of their rank; the unknown piece is first."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), -math.log(i + 1)) for i in range(model.get_piece_size())]


class UnigramCounter:
    """Counts tokens of texts; words are counted once and at most ``cache_size`` of them remembered, the first ones seen."""

    def __init__(self, vocabulary: list[tuple[str, float]], cache_size: int = 1_000_000):
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._unknown = min(score for _, score in vocabulary) - _UNKNOWN_PENALTY
        self._byte_fallback = {f"<0x{b:02X}>" for b in range(256)} <= {piece for piece, _ in vocabulary}
        self._known: dict[str, int] = {}
        self._cache_size = cache_size

    def _count_word(self, word: str) -> int:
        """Tokens of the best segmentation; of equal scores the one whose last piece starts first wins."""
        size = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size)]
        for end, match in self._pieces.iter(word):
            ending[end].append(match)
        best, count, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end, matches in enumerate(ending, start=1):
            top, start, is_unknown = -math.inf, -1, False
            for length, score in matches:  # longest first
                if (total := score + best[end - length]) > top:
                    top, start = total, end - length
            if not matches or matches[-1][0] != 1:
                if (total := self._unknown + best[end - 1]) > top:
                    top, start, is_unknown = total, end - 1, True
            if not is_unknown:
                tokens = 1
            elif self._byte_fallback:
                tokens = len(word[start:end].encode())
            else:
                tokens = 0 if unknown[start] else 1  # unknown characters in a row are one token
            best[end], count[end], unknown[end] = top, count[start] + tokens, is_unknown
        return count[size]

    def count(self, text: str | None) -> int:
        """Tokens of the whole text; a missing text has none."""
        if not text:
            return 0
        marked = text.replace(" ", _SPACE)
        words = marked[marked[0] == _SPACE:].split(_SPACE)
        known, total = self._known, 0
        for word in words:
            found = known.get(word)
            if found is None:
                found = self._count_word(_SPACE + word)
                if len(known) < self._cache_size:
                    known[word] = found
            total += found
        return total


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens`` for every row of ``docs`` (``doc_id, text``); null and empty texts have 0 tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept(("unigram", model_file), lambda: UnigramCounter(zipf_vocabulary(model_file)))
        for batch in batches:
            found = [counter.count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "n_tokens"])

    return spread_for_python(docs.select("doc_id", "text")).mapInArrow(count, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Unigram token count of every document."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
