"""Stupid-backoff language-model scores of every document against the rest of the corpus.

The model counts n-grams of subword tokens, so a gram is one exact 64-bit key
and frequent ones are summed before they travel. Documents are dealt into
chunks. Each chunk sends its distinct n-grams once to the count table, which is
partitioned by the gram's hash, gets the corpus counts back by a join, and
scores its documents with them. A document's own occurrences are taken off the
counts: it doesn't vouch for itself, and what nobody else writes backs off.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probestats.llm import tokens, worker
from probestats.llm.staging import staged
from probestats.llm.tokens import BYTE_LEVEL, worker_encoder
from probestats.operators.partitioning import spread_for_python

for _module in (worker, tokens, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

_SHIFT = 17  # bits for a token id plus one; three fit in a key


def gram_keys(ids: np.ndarray, order: int) -> np.ndarray:
    """Keys of the n-grams that end at each position from ``order - 1`` on; keys of different orders never meet."""
    keys = np.zeros(max(0, len(ids) - order + 1), np.int64)
    for back in range(order):
        keys |= (ids[order - 1 - back:len(ids) - back].astype(np.int64) + 1) << (_SHIFT * back)
    return keys


def document_score(ids: np.ndarray, order: int, backoff: float, corpus_tokens: int, grams: np.ndarray, counts: np.ndarray) -> float:
    """Sum of the log scores of a document's tokens; ``grams`` (sorted) and ``counts`` hold at least its own n-grams.

    A token takes the longest n-gram that other documents have too, times ``backoff`` for each order given up. The
    first tokens have shorter contexts. A token that nobody else uses counts as used once, with one more ``backoff``.
    """
    others = []
    for n in range(1, order + 1):
        keys = gram_keys(ids, n)
        _, place, own = np.unique(keys, return_inverse=True, return_counts=True)
        others.append(counts[np.searchsorted(grams, keys)] - own[place])
    rest = max(1, corpus_tokens - len(ids))
    given_up = np.minimum(np.arange(len(ids)), order - 1)
    score = np.where(others[0] > 0, np.log(np.maximum(others[0], 1) / rest), np.log(backoff / rest)) + given_up * np.log(backoff)
    for n in range(2, order + 1):
        seen = np.flatnonzero(others[n - 1] > 0)
        # The context is the n-gram without its last token and ends one position earlier.
        score[seen + n - 1] = (np.log(others[n - 1][seen] / others[n - 2][seen]) + (given_up[seen + n - 1] - n + 1) * np.log(backoff))
    return float(score.sum())


def backoff_scores(docs: DataFrame, tokenizer_file: str, order: int = 2, backoff: float = 0.4,
                   chunk_tokens: int = 16_000_000) -> DataFrame:
    """``doc_id, n_tokens, log_score, mean_log_score`` for every row of ``docs`` (``doc_id, text``).

    Counts cover all rows; ``order`` is 1 to 3. A text without tokens, or a
    null one, has log score 0 and a null mean. Repeated rows are scored each,
    with the other copies as part of the corpus. An empty table stays empty.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chunk, size, encoder = TaskContext.get().partitionId() << 20, 0, worker_encoder(tokenizer_file, BYTE_LEVEL, 300_000)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [np.frombuffer(encoder.encode(t.as_py()), "<u4").astype("<u2").tobytes() for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([pa.array([chunk] * len(ids), pa.int64()), part.column(0), pa.array(ids, pa.binary())],
                                                 names=["chunk", "doc_id", "ids"])
                size += sum(map(len, ids)) // 2
                if size >= chunk_tokens:
                    chunk, size = chunk + 1, 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distinct n-grams of each chunk and their number; about a million tokens are counted at a time."""
        chunk, waiting, size = None, [], 0
        sums = np.empty(0, np.int64), np.empty(0, np.int64)

        def summed() -> tuple[np.ndarray, np.ndarray]:
            keys, found = np.unique(np.concatenate([np.empty(0, np.int64), *waiting]), return_counts=True)
            keys, place = np.unique(np.concatenate([sums[0], keys]), return_inverse=True)
            return keys, np.bincount(place, np.concatenate([sums[1], found]), len(keys)).astype(np.int64)

        def rows() -> Iterator[pa.RecordBatch]:
            for start in range(0, len(sums[0]), 100_000):
                keys, found = (x[start:start + 100_000] for x in sums)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), chunk)), pa.array(keys), pa.array(found)],
                                                 names=["chunk", "gram", "n"])

        for batch in batches:
            for of_row, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                if of_row != chunk or size >= 1_000_000:
                    sums, waiting, size = summed(), [], 0
                    if of_row != chunk:
                        yield from rows()
                        chunk, sums = of_row, (np.empty(0, np.int64), np.empty(0, np.int64))
                tokens_of_row = np.frombuffer(ids.as_buffer(), "<u2")
                waiting += [gram_keys(tokens_of_row, n) for n in range(1, order + 1)]
                size += len(tokens_of_row)
        sums = summed()
        yield from rows()

    def score(own: pa.Table, known: pa.Table) -> pa.Table:
        grams, place = np.unique(known["gram"].to_numpy(), return_index=True)
        counts = known["total"].to_numpy()[place]
        ids = [np.frombuffer(x.as_buffer(), "<u2") for x in own["ids"]]
        sums = [document_score(x, order, backoff, corpus_tokens, grams, counts) if len(x) else 0.0 for x in ids]
        return pa.table({"doc_id": own["doc_id"], "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                         "log_score": pa.array(sums, pa.float64())})

    encoded = staged(spread_for_python(docs.select("doc_id", "text")).mapInArrow(encode, "chunk long, doc_id long, ids binary"), "lm-tokens")
    corpus_tokens = encoded.agg(F.sum(F.octet_length("ids") / 2)).first()[0] or 0
    grams = encoded.select("chunk", "ids").mapInArrow(count, "chunk long, gram long, n long")
    # A gram has one row for each chunk at most, so the most frequent ones are no larger than others.
    totals = grams.select("chunk", "gram", F.sum("n").over(Window.partitionBy("gram")).alias("total"))
    scored = (encoded.groupBy("chunk").cogroup(totals.groupBy("chunk"))
              .applyInArrow(score, "doc_id long, n_tokens long, log_score double"))
    return scored.withColumn("mean_log_score", F.when(F.col("n_tokens") > 0, F.col("log_score") / F.col("n_tokens")))


def document_fluency(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bigram stupid-backoff score of every document against all others."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return backoff_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
