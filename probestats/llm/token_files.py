"""Token ids in Arrow files of equal-length sequences.

Every file is a standard Arrow IPC file. Its batches hold fixed-size lists:
``input_ids``, ``attention_mask`` (false for padding) and ``document_end``
(true at the last token of a document). A reader maps the file and takes any
sequence by its number without copying or parsing. ``ended_documents`` names
the documents that end in a sequence. Documents follow each other in ascending
``doc_id`` order over all files, and none runs over two files.

Spark writes the files, so they go to any store that Spark writes to, and a
task that is repeated after a lost executor commits its files once.
"""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probestats.llm import tokens, worker
from probestats.llm.staging import staged
from probestats.llm.tokens import WORD_LEVEL, worker_encoder
from probestats.session import unique_subdir

for _module in (worker, tokens, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

# The last byte of every Arrow IPC file. Spark's text writer ends each row with a separator: this byte.
_LAST = "1"


def arrow_file(documents: list[tuple[int | None, bytes]], length: int, id_type: str, place: dict[str, str]) -> bytes:
    """One file of ``(doc_id, 32-bit ids)`` documents in sequences of ``length``; the last one is padded."""
    ids = np.frombuffer(b"".join(d for _, d in documents), "<u4")
    rows = -(-len(ids) // length)
    values, mask, ends = np.zeros(rows * length, id_type), np.zeros(rows * length, bool), np.zeros(rows * length, bool)
    values[:len(ids)], mask[:len(ids)] = ids, True
    last = np.cumsum([len(d) // 4 for _, d in documents]) - 1
    ends[last] = True
    offsets = np.searchsorted(last, np.arange(rows + 1) * length).astype(np.int32)
    table = pa.table({
        "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(values), length),
        "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
        "document_end": pa.FixedSizeListArray.from_arrays(pa.array(ends), length),
        "ended_documents": pa.ListArray.from_arrays(pa.array(offsets), pa.array([i for i, _ in documents], pa.int64())),
    }).replace_schema_metadata(place)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as out:
        out.write_table(table, max_chunksize=1024)
    return sink.getvalue().to_pybytes()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, length: int = 1024,
                      boundaries: str = WORD_LEVEL, id_type: str = "uint16", file_tokens: int = 4_000_000) -> None:
    """Encode every whole text of ``docs`` (``doc_id, text``), close it with ``end_id`` and write ``folder``.

    A null text is an empty one. Null ids come first; rows that repeat an id
    follow each other. A file holds about ``file_tokens`` tokens, more only
    for a single longer document. ``id_type`` must hold the vocabulary.
    """
    end = end_id.to_bytes(4, "little")

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, encoder = TaskContext.get().partitionId(), worker_encoder(tokenizer_file, boundaries)
        held, size, number = [], 0, 0

        def row() -> pa.RecordBatch:
            made = arrow_file(held, length, id_type, {"task": str(task), "file": str(number)})
            return pa.RecordBatch.from_arrays([pa.array([made[:-1]], pa.binary())], names=["file"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((doc, encoder.encode(text.as_py()) + end))
                size += len(held[-1][1]) // 4
                if size >= file_tokens:
                    yield row()
                    held, size, number = [], 0, number + 1
        if held:
            yield row()

    order = ["doc_id", "_hash", "_row"]
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("_hash"), F.monotonically_increasing_id().alias("_row"))
    (keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(files, "file binary").select(F.col("file").cast("string"))
     .write.option("lineSep", _LAST).option("maxRecordsPerFile", 1).text(folder))


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """One row per document of ``folder``: ``task, file, place`` order them; ``n_tokens, ids_crc32`` and, if asked, ids."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                if not len(content.as_buffer()):
                    continue  # Spark writes an empty file for an empty table
                reader = pa.ipc.open_file(pa.BufferReader(content.as_buffer()))
                table, place = reader.read_all(), {k.decode(): int(v) for k, v in reader.schema.metadata.items()}
                flat = {n: np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table[n].chunks])
                        for n in ("input_ids", "attention_mask", "document_end")}
                ids = flat["input_ids"][flat["attention_mask"]].astype("<u4")
                stops = np.flatnonzero(flat["document_end"]) + 1
                starts = np.concatenate([[0], stops[:-1]])
                doc_ids = pa.concat_arrays([c.flatten() for c in table["ended_documents"].chunks])
                count = len(stops)
                columns = {"doc_id": doc_ids, "task": pa.array(np.full(count, place["task"], np.int32)),
                           "file": pa.array(np.full(count, place["file"], np.int32)),
                           "place": pa.array(np.arange(count, dtype=np.int32)), "file_start": pa.array(starts.astype(np.int64)),
                           "n_tokens": pa.array((stops - starts).astype(np.int64)),
                           "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, stops)], pa.int64())}
                if with_ids:
                    columns["input_ids"] = pa.ListArray.from_arrays(
                        pa.array(np.append(starts, stops[-1:]).astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    return (spark.read.format("binaryFile").load(folder).select("content")
            .mapInArrow(documents, "doc_id long, task int, file int, place int, file_start long, n_tokens long, ids_crc32 long"
                        + ", input_ids array<int>" * with_ids))


def document_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document of ``folder`` lies in the token stream: ``doc_id, start, n_tokens, ids_crc32``."""
    found = staged(read_token_files(spark, folder), "token-index")
    before = Window.orderBy("task", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = (found.groupBy("task", "file").agg(F.sum("n_tokens").alias("_tokens"))  # one row per file
             .select("task", "file", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_start")))
    return (found.join(files, ["task", "file"])
            .select("doc_id", (F.col("_start") + F.col("file_start")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as Arrow token files (word-end BPE, id 1 closes a document) and index them from the files."""
    folder = unique_subdir(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer, end_id=1)
    return document_token_index(spark, folder)
