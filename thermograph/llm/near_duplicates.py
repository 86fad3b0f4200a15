"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding.

Every text is signed where it is read. Equal texts are represented by their
smallest document id; representatives that share a band value are compared on
their full five-word sets, and connected links form a class. Texts are shuffled
only if they share a band value with another one.

Defined results for unusual rows: a null text is like no other, so its document
is alone in its class; texts without words are alike only if equal; a text of
fewer than five words is one run of words; repeated rows with one id belong to
one class; rows without an id have no class and no links; extra columns are
ignored by :func:`similar_documents` and kept by :func:`keep_one_of_each`.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.bitmaps import possibly_in
from thermograph.llm.components import connected_components
from thermograph.llm.shingles import Signer, choose_bands, ngram_hashes, word_hashes
from thermograph.llm.similarity import cells, links
from thermograph.llm.text import saved, table

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.999


def _signed(documents: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    def sign(batches):
        signer = Signer(bands, rows)
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "same": [hashlib.md5(t.encode("utf-8", "surrogatepass")).digest() for t in batch["text"]],
                "bands": [signer.sign(ngram_hashes(word_hashes(t), n)) for t in batch["text"]]})

    known = documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    return known.mapInPandas(sign, "doc_id long, same binary, bands array<long>")


def _with_sets(documents: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """The full n-gram sets of the wanted document ids."""
    def gather(batches):
        for batch in batches:
            yield pd.DataFrame({"id": batch["doc_id"], "grams": [
                np.unique(ngram_hashes(word_hashes(t), n)).astype("<u8").tobytes() for t in batch["text"]]})

    known = documents.select("doc_id", "text").where("text IS NOT NULL")
    return possibly_in(known, wanted, "doc_id").join(wanted, "doc_id", "left_semi") \
        .mapInPandas(gather, "id long, grams binary")


def similar_documents(documents: DataFrame, n: int = NGRAM, threshold: float = THRESHOLD,
                      recall: float = RECALL) -> DataFrame:
    """One row per document row: doc_id, class_id and n_links.

    ``class_id`` is the smallest id in the document's class. ``n_links`` counts
    the different texts that are at least ``threshold`` similar to its own.
    """
    bands, rows = choose_bands(threshold, recall)
    signed = saved(_signed(documents, n, bands, rows), "signed")
    texts = signed.groupBy("same").agg(F.min("doc_id").alias("id"))
    single = signed.join(texts, (signed.same == texts.same) & (signed.doc_id == texts.id)) \
        .select("id", "bands").dropDuplicates(["id"])
    placed = saved(cells(single), "cells")
    sets = _with_sets(documents, placed.select(F.col("id").alias("doc_id")).distinct(), n).dropDuplicates(["id"])
    members = placed.join(sets.join(single, "id"), "id")
    found = saved(links(members, threshold), "links")
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = texts.join(roots, "id", "left").join(counts, "id", "left").select(
        "same", F.coalesce("root", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    alike = signed.select("doc_id", "same").join(classes, "same").select("doc_id", "class_id", "n_links")
    alone = documents.where("doc_id IS NULL OR text IS NULL") \
        .select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return alike.union(alone)


def keep_one_of_each(documents: DataFrame, **options) -> DataFrame:
    """The documents without near duplicates: the smallest id of each class stays, once.

    Rows without an id stay, as nothing tells them apart.
    """
    classes = similar_documents(documents, **options).where("doc_id IS NOT NULL")
    ids = saved(classes.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.count("*").alias("times"))
                .where("doc_id = class_id").select("doc_id", "times"), "kept")
    once = documents.join(ids.where("times = 1"), "doc_id", "left_semi")
    repeated = documents.join(ids.where("times > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.union(repeated).union(documents.where("doc_id IS NULL"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class and number of similar texts of every document."""
    return similar_documents(table(spark, data_dir, "documents"))
