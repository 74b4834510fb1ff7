"""SimHash near-duplicates, found through the anchor points of a covering code.

Two fingerprints with at most four differing bits differ in at most one of the
first 23 bits, or in at most one of the next 23, or not at all in the other 18.
The anchors of a 23-bit block are the codewords of the binary Golay code: every
block value lies within 3 bits of exactly one. If two values differ in one bit,
the anchor of the first is within 3 + 1 bits of the second. So each fingerprint
goes to every anchor within covering radius plus threshold (5.3 on average of
4096), and the fingerprints that meet at an anchor are compared on all 64 bits.
In the last block every value is its own anchor, with radius and threshold 0.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probestats.llm.components import connected_components
from probestats.llm.staging import staged, with_row_ids
from probestats.operators.partitioning import spread_for_python

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GOLAY = 0b101011100011  # generator polynomial of the binary Golay code of length 23, whose covering radius is 3
_BLOCK, _RADIUS = 23, 3


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, ASCII letters in lower case; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 32_768):
        part = hashes[start:start + 32_768]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, key: str = "doc_id") -> DataFrame:
    """``key, fingerprint`` (a signed 64-bit number) of every row of ``docs``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=[key, "fingerprint"])

    return spread_for_python(docs.select(key, "text")).mapInArrow(hashed, f"{key} long, fingerprint long")


def _remainders(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit values by the generator: equal for values that differ by a codeword."""
    left = values.astype(np.int64)
    for bit in range(_BLOCK - 1, 10, -1):
        left = np.where(left >> bit & 1, left ^ (_GOLAY << (bit - 11)), left)
    return left


def _steps_to_anchors(distance: int) -> tuple[np.ndarray, np.ndarray]:
    """For each remainder, the bit patterns of ``distance`` bits or fewer that lead to a codeword: starts, patterns."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(distance + 1) for bits in combinations(range(_BLOCK), n)])
    remainders = _remainders(patterns)
    order = np.argsort(remainders, kind="stable")
    return np.searchsorted(remainders[order], np.arange(2049)), patterns[order]


def anchored(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """Replicate each ``fingerprint`` to its anchors: ``anchor, fingerprint``."""
    # What is left of the distance when every block differs by more than its threshold must exceed max_distance.
    spare = max(0, max_distance - 2)
    thresholds = (spare - spare // 2, spare // 2)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = [_steps_to_anchors(_RADIUS + t) for t in thresholds]
        for batch in batches:
            prints = batch.column(0).to_numpy()
            bits = prints.view(np.uint64)
            anchors, owners = [(bits >> np.uint64(2 * _BLOCK)).astype(np.int64)], [prints]
            for block, (starts, patterns) in enumerate(steps, start=1):
                value = (bits >> np.uint64((block - 1) * _BLOCK) & np.uint64((1 << _BLOCK) - 1)).astype(np.int64)
                own = _remainders(value)
                count = starts[own + 1] - starts[own]
                nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                anchors.append((block << _BLOCK) | np.repeat(value, count) ^ patterns[np.repeat(starts[own], count) + nth])
                owners.append(np.repeat(prints, count))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(anchors)), pa.array(np.concatenate(owners))],
                                             names=["anchor", "fingerprint"])

    return distinct.select("fingerprint").mapInArrow(replicate, "anchor long, fingerprint long")


def linked_to(group: np.ndarray, prints: np.ndarray, max_distance: int) -> np.ndarray:
    """For rows sorted by ``group``, the first row of the same group that each is linked to, over any number of links."""
    parent = np.arange(len(prints))
    first, lag = np.arange(len(prints)), 0
    while len(first):
        lag += 1
        first = first[first < len(prints) - lag]
        first = first[group[first] == group[first + lag]]
        near = first[np.bitwise_count(prints[first] ^ prints[first + lag]) <= max_distance]
        a, b = parent[near], parent[near + lag]
        while len(apart := np.flatnonzero(a != b)):
            near = near[apart]
            np.minimum.at(parent, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while not np.array_equal(further := parent[parent], parent):
                parent = further
            a, b = parent[near], parent[near + lag]
    return parent


def near_links(distinct: DataFrame, max_distance: int = 4, block_rows: int = 10_000) -> DataFrame:
    """Edges ``u, v`` that connect all fingerprints within ``max_distance`` bits: at most one for each row of an anchor.

    The fingerprints of a crowded anchor are dealt into slices of about
    ``block_rows``, and every two slices are compared in a task of their own.
    """
    rows = anchored(distinct, max_distance)
    slices = (rows.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("slices")).where("slices > 1"))
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("slices", F.lit(1)))
    other = F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))
    tasks = (rows.join(slices, "anchor", "left").select("anchor", "fingerprint", own.alias("own"), other.alias("other"))
             .select(F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)

        def edges(rows: np.ndarray) -> pa.RecordBatch:
            parent = linked_to(rows[0], rows[1].view(np.uint64), max_distance)
            linked = np.flatnonzero(parent != np.arange(len(parent)))
            return pa.RecordBatch.from_arrays([pa.array(rows[1][linked]), pa.array(rows[1][parent[linked]])], names=["u", "v"])

        for batch in batches:
            held = np.concatenate([held, [batch.column(0).to_numpy(), batch.column(1).to_numpy()]], axis=1)
            whole = int(np.searchsorted(held[0], held[0][-1])) if held.size else 0  # the last block may go on
            if whole:
                yield edges(np.ascontiguousarray(held[:, :whole]))
                held = held[:, whole:]
        if held.size:
            yield edges(np.ascontiguousarray(held))

    return tasks.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "u long, v long")


def near_duplicate_groups(prints: DataFrame, max_distance: int = 4, key: str = "doc_id") -> DataFrame:
    """Add ``component_id``, the smallest ``key`` of all rows reachable over near fingerprints, to stored ``prints``.

    Null keys take part but are never the smallest, unless a component has no other.
    """
    distinct = staged(prints.groupBy("fingerprint").agg(F.min(key).alias("_least")), "fingerprints")
    roots = connected_components(near_links(distinct, max_distance))
    rooted = (distinct.join(roots.select(F.col("u").alias("fingerprint"), F.col("v").alias("_root")), "fingerprint", "left")
              .withColumn("_root", F.coalesce("_root", "fingerprint")))
    least = rooted.groupBy("_root").agg(F.min("_least").alias("component_id"))
    return (prints.join(rooted.join(least, "_root").select("fingerprint", "component_id"), "fingerprint")
            .select(key, "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, all columns unchanged.

    Repeated rows count as copies of each other; of equal or missing ids any one stays. An empty table stays empty.
    """
    rows, row = with_row_ids(docs, "near-dedup-docs")
    prints = staged(fingerprints(rows, shingle_words, row), "row-fingerprints")
    groups = near_duplicate_groups(prints, max_distance, row)
    first = (groups.join(rows.select(row, "doc_id"), row).groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("_first")))
    return rows.join(first.select(F.col(f"_first.{row}").alias(row)), row, "left_semi").drop(row)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, over 4-word shingles and at most 4 differing bits."""
    prints = staged(fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet")), "document-fingerprints")
    return (near_duplicate_groups(prints)
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
