"""Pack token sequences of fixed length by best-fit decreasing.

Documents become pieces of at most ``capacity`` tokens; only longer documents
are cut. Pieces are then placed, longest first, each into the open sequence
with the least free space that still takes it. A segment tree over the
possible free spaces (1 to ``capacity``) finds that sequence in logarithmic
time. The plan needs only how many pieces there are of each length, at most
``capacity`` numbers, so one exact packing covers the whole corpus while every
piece stays in its task.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from probestats.llm import best_fit, tokens, worker
from probestats.llm.best_fit import Run, plan_best_fit
from probestats.llm.staging import staged
from probestats.llm.tokens import BYTE_LEVEL, worker_encoder
from probestats.operators.partitioning import spread_for_python

# Ship this code to Python workers by value, so executors need no installed copy of this package.
for _module in (worker, tokens, best_fit, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)


class FreeSpaceTree:
    """Segment tree over free spaces 0 to ``capacity``: which of them some open sequence has."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = bytearray(2 * self._leaves)

    def add(self, free: int) -> None:
        node = free + self._leaves
        while node and not self._any[node]:
            self._any[node] = 1
            node //= 2

    def discard(self, free: int) -> None:
        node = free + self._leaves
        self._any[node] = 0
        while node > 1 and not self._any[node ^ 1]:
            node //= 2
            self._any[node] = 0

    def tightest(self, size: int) -> int | None:
        node = size + self._leaves
        while not self._any[node]:
            while node & 1:  # a right child: what is larger lies beyond the parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._any[2 * node])
        return node - self._leaves


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024,
                 with_ids: bool = False, boundaries: str = BYTE_LEVEL) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id, text``) and cut those over ``capacity`` tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32``, optionally
    ``input_ids``, and ``task, rank``: which of the task's pieces of this
    length it is. Each document ends with ``end_id``. All pieces of a document
    are full but the first, which takes the rest. A null text is an empty one
    and gives a piece with the end id alone; repeated and null ids are kept.
    """
    fields = [("doc_id", T.LongType()), ("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()),
              ("ids_crc32", T.LongType()), ("task", T.IntegerType()), ("rank", T.LongType())]
    if with_ids:
        fields.append(("input_ids", T.ArrayType(T.IntegerType())))
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        encoder = worker_encoder(tokenizer_file, boundaries)
        seen = [0] * (capacity + 1)

        def batch(rows: list[tuple], ids: list[bytes]) -> pa.RecordBatch:
            doc, piece, start, length, crc, rank = zip(*rows)
            columns = [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                       pa.array([task] * len(rows), pa.int32()), pa.array(rank, pa.int64())]
            if with_ids:
                ends = np.cumsum([0, *length], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4"))))
            return pa.RecordBatch.from_arrays(columns, names=[name for name, _ in fields])

        rows, kept, size = [], [], 0
        for read in batches:
            for doc, text in zip(read.column(0).to_pylist(), read.column(1)):
                ids = encoder.encode(text.as_py()) + end
                total = len(ids) // 4
                start, stop = 0, total % capacity or capacity
                for piece in range(-(-total // capacity)):
                    part = ids[4 * start:4 * stop]
                    length = stop - start
                    rows.append((doc, piece, start, length, zlib.crc32(part), seen[length]))
                    seen[length] += 1
                    if with_ids:
                        kept.append(part)
                        size += len(part)
                    start, stop = stop, stop + capacity
                    if len(rows) >= 20_000 or size >= 8_000_000:
                        yield batch(rows, kept)
                        rows, kept, size = [], [], 0
        if rows:
            yield batch(rows, kept)

    schema = T.StructType([T.StructField(name, kind) for name, kind in fields])
    return spread_for_python(docs.select("doc_id", "text")).mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of ``token_pieces``, which must not change when read again.

    Sequences hold whole pieces side by side from offset 0 on. An empty table stays empty.
    """
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    lengths = {r["length"]: r["pieces"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    order = sorted(lengths, reverse=True)
    runs, _ = plan_best_fit([(n, 1, lengths[n]) for n in order], capacity, FreeSpaceTree(capacity))
    by_length: dict[int, list[Run]] = {}
    for run in runs:
        by_length.setdefault(order[run.item_class], []).append(run)
    plan = {n: np.array(of_length, dtype=np.int64) for n, of_length in by_length.items()}

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first_ranks = counts.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("first_rank"))
    ranked = pieces.join(first_ranks, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("first_rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            sequence, offset = np.empty_like(rank), np.empty_like(rank)
            for n in np.unique(length):
                own = length == n
                run = plan[n][np.searchsorted(plan[n][:, 1], rank[own], side="right") - 1]
                nth, within = np.divmod(rank[own] - run[:, 1], run[:, 4])
                sequence[own] = run[:, 3] + nth
                offset[own] = run[:, 5] + within * n
            kept = [batch.column(name) for name in out_names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)],
                                             names=[*out_names, "sequence_id", "offset"])

    out_names = [name for name in pieces.columns if name not in ("task", "rank")]
    schema = T.StructType([*[pieces.schema[name] for name in out_names], T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return ranked.select(*out_names, "rank").mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024,
                   with_ids: bool = False) -> DataFrame:
    """Encode, cut and pack all ``docs``: one row per piece with its sequence, place and, if asked, its token ids."""
    pieces = staged(token_pieces(docs, tokenizer_file, end_id, capacity, with_ids), "token-pieces")
    return pack_pieces(pieces, capacity)


def packed_training_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 1024 byte-level BPE tokens, each document closed by id 2."""
    import os

    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), end_id=2)
