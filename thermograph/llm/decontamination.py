"""Benchmark decontamination with built-in Spark expressions only.

Documents are searched for benchmark items in two steps. An item-sized window is
laid wherever a document has five words in a row in common with an item; a
window without such a run has similarity 0, so none is missed. Then the exact
similarity of the weighted five-word shingles of window and item decides. No
fingerprint stands between the two steps, so edited copies of any length are
found as surely as exact ones.

Defined results for unusual rows: a null or empty text holds no item; items of
fewer than five words are too common to be evidence and never match; repeated
documents and items are reported once a pair; rows without an id are not
searched and are kept; extra columns are ignored by :func:`find_items` and kept
by :func:`without_items`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.text import bind, saved, table, words

NGRAM = 5
THRESHOLD = 0.8
BROADCAST_WORDS = 2_000_000  # a larger benchmark is joined by shuffling


def shingles(word_list: Column) -> Column:
    """Hash of every run of five words, in order; none for a shorter text."""
    runs = bind(word_list, lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - NGRAM), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(NGRAM)))))
    return F.when(F.size(word_list) >= NGRAM, runs).otherwise(F.array().cast("array<bigint>"))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle lists; a shingle weighs as often as it occurs."""
    times = lambda x, held: F.size(F.filter(held, lambda y: y == x))
    total = lambda pick: F.aggregate(F.array_union(a, b), F.lit(0),
                                     lambda s, x: s + pick(times(x, a), times(x, b)))
    return total(F.least) / total(F.greatest)


def most_similar(a: Column, b: Column) -> Column:
    """A quick upper bound of :func:`similarity`: every shingle of one list alone adds to the union only."""
    alone = F.size(F.array_except(a, b)) + F.size(F.array_except(b, a))
    shared = F.least(F.size(a), F.size(b))
    return F.try_divide(shared, shared + alone)


def find_items(documents: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows (doc_id, item_id, start, similarity): the best window of each item in each document.

    ``start`` counts words from 0.
    """
    known = items.select("item_id", words(F.col("text")).alias("item")).where(F.size("item") >= NGRAM) \
        .withColumn("length", F.size("item")).dropDuplicates(["item_id", "item"])
    known = saved(known.withColumn("item", shingles(F.col("item"))).withColumn("version", F.xxhash64("item")), "items")
    size = known.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    small = F.broadcast if size <= BROADCAST_WORDS else lambda frame: frame

    runs = known.select("version", "length", F.posexplode("item").alias("offset", "run")).distinct()
    # the outer form keeps Spark from hashing every text twice, once to see whether it has any run
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", words(F.col("text")).alias("w"))
    placed = texts.select("doc_id", F.posexplode_outer(shingles(F.col("w"))).alias("at", "run"))
    found = placed.join(small(runs), "run") \
        .select("doc_id", (F.col("at") - F.col("offset")).alias("at"), "length", "version")
    start = F.greatest(F.lit(0), F.least(F.col("at"), F.size("w") - F.col("length")))
    windows = texts.join(saved(found.distinct(), "runs"), "doc_id") \
        .select("doc_id", "version", start.alias("start"), F.slice("w", start + 1, F.col("length")).alias("window")) \
        .distinct()
    met = windows.join(small(known.select("version", "item_id", "item")), "version")
    both = F.struct(shingles(F.col("window")).alias("a"), F.col("item").alias("b"))
    exact = lambda x: F.when(most_similar(x["a"], x["b"]) >= threshold, similarity(x["a"], x["b"]))
    return met.withColumn("similarity", bind(both, exact)) \
        .where(F.col("similarity") >= threshold).groupBy("doc_id", "item_id") \
        .agg(F.max(F.struct("similarity", -F.col("start"))).alias("best")) \
        .select("doc_id", "item_id", (-F.col("best.col2")).alias("start"), "best.similarity")


def without_items(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return documents.join(find_items(documents, items, **options).select("doc_id").distinct(), "doc_id", "left_anti") \
        .select(*documents.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document repeats."""
    return find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
