"""How far the sources of a language differ in the words they use, and by which words.

Each source of a language has smoothed word shares in parts per billion. Two
sources are compared over all terms of the language at once: terms are dealt
into blocks, and in a block every source keeps one bitset of term numbers for
each count it has. Two bitsets joined by AND hold the terms with one pair of
counts; their number times the divergence of that pair is all that is summed,
so terms with equal counts cost nothing more. Terms that a source lacks are
the complement of its bitsets.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from probestats.llm import words
from probestats.llm.staging import staged
from probestats.llm.words import BEYOND_ASCII, LETTERS, word_table

for _module in (words, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

_BLOCK_TERMS = 2048
_HELD_TERMS = 1_000_000  # distinct terms that a task holds before it passes them on


def term_counts(docs: DataFrame) -> DataFrame:
    """Partial counts ``lang, term, sources, counts, in_docs`` of ``docs`` (``lang, source, text``), one row per task and term."""
    table = word_table(LETTERS + BEYOND_ASCII)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, sources in held.items():
                rows: dict[bytes, tuple[list, list, list]] = {}
                for source, (occurrences, documents) in sources.items():
                    for term, n in occurrences.items():
                        row = rows.get(term)
                        if row is None:
                            row = rows[term] = ([], [], [])
                        row[0].append(source)
                        row[1].append(n)
                        row[2].append(documents[term])
                terms = list(rows)
                for i in range(0, len(terms), 20_000):
                    part = [rows[t] for t in terms[i:i + 20_000]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(part), pa.string()), pa.array(terms[i:i + 20_000], pa.binary()).cast(pa.string()),
                         *[pa.array([row[k] for row in part], pa.list_(kind)) for k, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]],
                        names=["lang", "term", "sources", "counts", "in_docs"])

        held: dict = defaultdict(lambda: defaultdict(lambda: (Counter(), Counter())))
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary())):
                terms = text.as_py().translate(table).split()
                occurrences, documents = held[lang][source]
                occurrences.update(terms)
                documents.update(set(terms))
            if sum(len(o) for sources in held.values() for o, _ in sources.values()) > _HELD_TERMS:
                yield from passed_on()
                held.clear()
        yield from passed_on()

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, term string, sources array<string>, counts array<long>, in_docs array<long>")


def _share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in parts per billion, as an exact whole number; 1 where a language keeps no term."""
    return F.expr(f"""1 + coalesce(cast(1000000000 as decimal(10,0)) * cast({count} + 2 as decimal(20,0))
                               div nullif(cast({total} + 2 * {terms} as decimal(20,0)), 0), 0)""")


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Triangular discrimination of two shares, rounded down."""
    return (p - q) ** 2 // (p + q)


def count_bitsets(terms: np.ndarray, owners: np.ndarray, counts: np.ndarray, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One bitset of term numbers for each (owner, count): the owners and counts, ascending, and the bitsets as rows."""
    levels, row = np.unique(np.stack([owners, counts]), axis=1, return_inverse=True)
    bits = np.zeros((levels.shape[1], -(-n_terms // 64)), np.uint64)
    np.bitwise_or.at(bits, (row.ravel(), terms >> 6), np.uint64(1) << (terms & 63).astype(np.uint64))
    return levels[0], levels[1], bits


def block_divergences(lang: tuple, block: pa.Table) -> pa.Table:
    """Divergence of every two sources of a language over the terms of one block.

    Rows are ``source, term, n, share``; a row without a term gives a source's share of the terms that it lacks.
    """
    columns = {name: block[name].combine_chunks() for name in ("source", "term", "n", "share")}
    coded = {name: columns[name].dictionary_encode() for name in ("source", "term")}
    sources, names = coded["source"].indices.to_numpy(), coded["source"].dictionary
    present = columns["term"].is_valid().to_numpy(zero_copy_only=False)
    terms = coded["term"].indices.filter(columns["term"].is_valid()).to_numpy().astype(np.int64)
    n, share = columns["n"].to_numpy(), columns["share"].to_numpy()
    n_terms = len(coded["term"].dictionary)

    owners, levels, bits = count_bitsets(terms, sources[present], n[present], n_terms)
    shares = dict(zip(zip(sources.tolist(), n.tolist()), share.tolist()))
    level_share = np.array([shares[key] for key in zip(owners.tolist(), levels.tolist())], np.int64)
    everything = np.bitwise_or.reduce(bits, axis=0) if len(bits) else np.zeros(0, np.uint64)
    spans = np.searchsorted(owners, np.arange(len(names) + 1))
    rows, row_share, row_owner = [], [], []
    for i in range(len(names)):  # the bitset of count zero is the complement of the others
        own = bits[spans[i]:spans[i + 1]]
        rows += [own, (everything & ~np.bitwise_or.reduce(own, axis=0) if len(own) else everything)[None, :]]
        row_share += [level_share[spans[i]:spans[i + 1]], [shares[i, 0]]]
        row_owner += [np.full(len(own) + 1, i)]
    bits, level_share, owners = np.concatenate(rows), np.concatenate(row_share).astype(np.int64), np.concatenate(row_owner)

    total = np.zeros((len(names), len(names)), np.int64)
    starts = np.searchsorted(owners, np.arange(len(names) + 1))
    for i in range(len(names)):
        own = slice(starts[i], starts[i + 1])
        for start in range(starts[i + 1], len(bits), 2048):
            other = slice(start, min(start + 2048, len(bits)))
            cells = np.zeros((own.stop - own.start, other.stop - other.start), np.int64)
            for word in range(bits.shape[1]):
                cells += np.bitwise_count(bits[own, word, None] & bits[None, other, word])
            value = (cells * divergence(level_share[own, None], level_share[None, other])).sum(axis=0)
            np.add.at(total[i], owners[other], value)
    total += total.T
    one, two = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.array([lang[0].as_py()] * len(one), pa.string()), "source": names.take(pa.array(one)),
                     "item": names.take(pa.array(two)), "value": total[one, two]})


def source_divergences(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` of ``docs`` (``text, lang, source``).

    Part ``pair`` compares a source with every other one of its language, over
    all terms that at least ``least_docs`` documents of the language use. Part
    ``term`` lists the ``top_terms`` terms that a source uses more than its
    language does, by how much they set it apart. Ranks start at 1, greatest
    value first, then by item. Missing texts, languages and sources are empty
    ones. A language without such terms has pairs of value 0 and no terms.
    Repeated rows count each time. An empty table stays empty.
    """
    known = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    parts = term_counts(known).repartition("lang", "term")
    term = Window.partitionBy("lang", "term")
    kept = staged(
        parts.select("lang", "term", F.inline(F.arrays_zip("sources", "counts", "in_docs")))
        .groupBy("lang", "term", F.col("sources").alias("source")).agg(F.sum("counts").alias("n"), F.sum("in_docs").alias("_docs"))
        .withColumns({"_docs": F.sum("_docs").over(term), "lang_n": F.sum("n").over(term),
                      "_first": F.row_number().over(term.orderBy("source")) == 1})
        .where(F.col("_docs") >= least_docs).drop("_docs"), "divergence-terms")

    langs = kept.groupBy("lang").agg(F.count_if("_first").alias("_terms"), F.sum("n").alias("_lang_total"))
    used = kept.groupBy("lang", "source").agg(F.sum("n").alias("_total"))
    groups = staged(known.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left")
                    .na.fill(0, ["_total", "_terms", "_lang_total"]), "divergence-groups")
    blocks = max(1, -(-(groups.agg(F.max("_terms")).first()[0] or 0) // _BLOCK_TERMS))

    shared = kept.join(groups, ["lang", "source"]).withColumn("share", _share("n", "_total", "_terms"))
    lacking = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"),
                            _share("0", "_total", "_terms").alias("share"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"))
    pairs = (shared.select("lang", "source", "term", "n", "share", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("_block"))
             .unionByName(lacking).groupBy("lang", "_block")
             .applyInArrow(block_divergences, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    terms = (shared.withColumn("_lang_share", _share("lang_n", "_lang_total", "_terms")).where("share > _lang_share")
             .select("lang", "source", F.col("term").alias("item"),
                     F.expr("(share - _lang_share) * (share - _lang_share) div (share + _lang_share)").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("int")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(*columns)
            .unionByName(terms.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= top_terms).select(*columns)))


def corpus_source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source of the documents against the others of its language, and the ten terms that mark it."""
    return source_divergences(spark.read.parquet(f"{data_dir}/documents.parquet"))
