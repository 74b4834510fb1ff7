"""Find benchmark passages in training documents, even where single words were replaced.

A spaced seed hashes four words and ignores a fixed position between them. With
the two masks below, any 12 aligned words of which at most three differ share
at least one seed. For items of 5 to 11 words, of which a quarter may differ,
three more masks are needed to promise the same. Seeds of all documents are joined with the benchmark's, and
around each hit the two texts are laid side by side and compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Positions that a seed reads; the others may hold any word.
MASKS = ((0, 1, 2, 4), (0, 2, 3, 4))
#: Read as well when the benchmark has items shorter than the window.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 5), (0, 1, 3, 4))
_LEAST_WORDS = 5


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words in lower case, split at ASCII white space."""
    return F.transform(F.array_remove(F.split(F.lower(text), "[ \\t-\\r]+"), ""), lambda w: F.xxhash64(w))


def _seeds(rows: DataFrame, words: str, kept: list[str], masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """One row per seed: ``kept``, ``seed`` and ``at``, the word it starts at. A mask that ends behind the text reads what is there."""
    reach = min(mask[-1] for mask in masks)
    starts = F.slice(words, 1, F.greatest(F.size(words) - reach, F.lit(0)))

    def seeds_of(number: int) -> Column:
        return F.transform(starts, lambda _, i: F.xxhash64(F.lit(number), *[F.get(F.col(words), i + o) for o in masks[number]]))

    return (rows.withColumn("_seeds", F.concat(*map(seeds_of, range(len(masks))))).withColumn("_count", F.greatest(F.size(words) - reach, F.lit(1)))
            # The outer form: a plain one adds a filter below, which would hash all words again for every seed.
            .select(*kept, "_count", F.posexplode_outer("_seeds").alias("_nth", "seed"))
            .select(*kept, "seed", (F.col("_nth") % F.col("_count")).alias("at")))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 12, min_equal: int = 9,
                       block_words: int = 100_000) -> DataFrame:
    """Overlaps of ``docs`` (``doc_id, text``) with ``benchmark`` (``item_id, text``).

    One row per document text and item: ``doc_id, text_hash, item_id, equal_words, item_words, starts_at``, where
    ``min_equal`` of some ``window`` aligned words are equal. An item shorter than the window needs the same share of
    its words, and at least five words. ``starts_at`` is the document word at which the item would begin.
    Null and empty texts overlap with nothing; repeated rows give one.

    The benchmark's seeds are sent to every task. Their size is measured first, and a larger benchmark goes out in
    blocks of about ``block_words`` words, each held against all documents.
    """
    items = (benchmark.select("item_id", word_hashes(F.col("text")).alias("_item_words")).where(F.size("_item_words") >= _LEAST_WORDS)
             .distinct().withColumn("_item", F.xxhash64("item_id", "_item_words")))
    total, shortest = items.agg(F.sum(F.size("_item_words")), F.min(F.size("_item_words"))).first()
    blocks = max(1, -(-(total or 0) // block_words))
    masks = MASKS + SHORT_MASKS if shortest and shortest < window else MASKS

    texts = docs.select("doc_id", F.md5("text").alias("text_hash"), word_hashes(F.col("text")).alias("_words"))
    seeds = _seeds(texts, "_words", ["doc_id", "text_hash", "_words"], masks)
    starts_at = F.col("at") - F.col("_item_at")
    found = []
    for block in range(blocks):
        own = items.where(F.pmod("_item", F.lit(blocks)) == block)
        own_seeds = (_seeds(own.withColumn("_length", F.size("_item_words")), "_item_words", ["_item", "_length"], masks)
                     .withColumnRenamed("at", "_item_at"))
        # A task holds all hits of a document at once, so each takes along only the words that the item would lie on.
        beside = F.slice("_words", F.greatest(starts_at, F.lit(0)) + 1, F.col("_length"))
        found.append(seeds.join(F.broadcast(own_seeds), "seed")
                     .select("doc_id", "text_hash", "_item", starts_at.alias("starts_at"), beside.alias("_beside"))
                     .join(F.broadcast(own), "_item").drop("_item"))
    hits = reduce(DataFrame.unionByName, found)

    before = F.least("starts_at", F.lit(0))  # an item may begin before the document does
    equal = F.transform("_item_words", lambda w, i: F.when(F.get(F.col("_beside"), i + before) == w, 1).otherwise(0))
    width = F.least(F.size("_item_words"), F.lit(window))

    def total(words: Column) -> Column:
        return F.aggregate(words, F.lit(0), lambda a, b: a + b)

    # An array of one, so that the comparison is made once and not for every window.
    laid = F.transform(F.array(equal), lambda e: F.struct(
        total(e).alias("equal_words"), F.size(e).alias("item_words"), F.col("starts_at").alias("starts_at"),
        F.array_max(F.transform(F.sequence(F.lit(1), F.size(e) - width + 1), lambda i: total(F.slice(e, i, width)))).alias("best")))
    return (hits.select("doc_id", "text_hash", "item_id", width.alias("_width"), F.get(laid, F.lit(0)).alias("_laid"))
            .where(F.col("_laid.best") * window >= min_equal * F.col("_width"))
            .groupBy("doc_id", "text_hash", "item_id").agg(F.max("_laid").alias("_laid"))
            .select("doc_id", "text_hash", "item_id", "_laid.equal_words", "_laid.item_words", "_laid.starts_at"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage, with all their columns."""
    leaked = benchmark_overlaps(docs, benchmark).select(F.col("text_hash").alias("_leaked")).distinct()
    return docs.join(leaked, F.md5(docs["text"]) == leaked["_leaked"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and how much of it is there."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{table}.parquet") for table in ("documents", "benchmark"))
    return benchmark_overlaps(docs, benchmark).drop("text_hash")
