"""Language-model scoring: a bigram Katz model learned from the corpus it scores.

Bigram counts are discounted by Good-Turing. What a context loses goes to words
not seen after it, in proportion to their unigram probability; its backoff
weight is computed exactly, so every context's distribution sums to one.
Unigrams are discounted alike, and their loss goes to the unknown word.

The model is never whole in one place. Texts are encoded in shards of
half a million tokens. Each shard asks for the counts of its distinct words and bigrams, the
count tables are summed in partitions by hash, and each shard gets back only
its own part. An n-gram therefore travels once a shard and not once a token,
as the compressed distance to the one before it.

Defined results for unusual rows: a null or empty text is one end token; rows
without an id are learned from; repeated rows count and score one by one; if no
row is held in for learning, every word is unknown; extra columns are ignored.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.shingles import ngram_hashes, word_hashes
from thermograph.llm.text import saved, table

END = np.uint64(1)  # closes a text, and is the context of its first word
DISCOUNTED = 5  # counts up to this one are discounted by Good-Turing
SHARD_TOKENS = 500_000  # bounds what a task holds at once
KEYS_PER_BUCKET = 1_000_000
TEXTS = 1 << 20  # more than a shard can hold; a text's number is its shard's times this, plus its place
SHARDS = "shard long, n_tokens long, doc_id array<long>, held_out array<boolean>, sizes binary, tokens binary, vocabulary binary"
SCORED = ("text long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, seen double, "
          "context long, times long, kept double, lower double")


def _pack(values: np.ndarray, kind: str) -> bytes:
    """Compressed numbers: the lowest byte of each, then the next one, as high bytes are mostly alike."""
    data = np.ascontiguousarray(values, kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize)
    return zlib.compress(data.T.tobytes(), 1)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_keys(keys: np.ndarray) -> bytes:
    """Sorted hashes, as distances."""
    return _pack(np.diff(keys, prepend=np.uint64(0)), "<u8")


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, "<u8"), dtype=np.uint64)


def encode(documents: DataFrame, held_out: Column) -> DataFrame:
    """Shards of texts as numbers into a vocabulary of their own; only ASCII letters are lower-cased."""
    columns = [c.split()[0] for c in SHARDS.split(", ")]

    def shard(name, texts, ids, out) -> pd.DataFrame:
        vocabulary, tokens = np.unique(np.concatenate(texts), return_inverse=True)
        row = (name, len(tokens), ids, out, _pack([len(t) for t in texts], "<i4"), _pack(tokens, "<i4"),
               _pack_keys(vocabulary))
        return pd.DataFrame([row], columns=columns)

    def pack(batches):
        name = TaskContext.get().partitionId() << 20
        for batch in batches:
            texts, ids, out, size = [], [], [], 0
            for doc, text, held in zip(batch["doc_id"], batch["text"], batch["held_out"]):
                words = word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
                if size and size + len(words) > SHARD_TOKENS:
                    yield shard(name, texts, ids, out)
                    name, texts, ids, out, size = name + 1, [], [], [], 0
                texts.append(np.append(words, END))
                ids.append(None if doc is None else int(doc))
                out.append(held)
                size += len(words) + 1
            if texts:
                yield shard(name, texts, ids, out)
                name += 1

    rows = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text", held_out.alias("held_out"))
    return rows.mapInPandas(pack, SHARDS)


class _Shard:
    """A decoded shard: tokens, their contexts, and the distinct bigrams."""

    def __init__(self, row):
        self.sizes, self.tokens = _unpack(row["sizes"], "<i4"), _unpack(row["tokens"], "<i4")
        self.vocabulary = _unpack_keys(row["vocabulary"])
        self.row = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.learned = ~np.array(row["held_out"], bool)[self.row]
        self.contexts = np.roll(self.tokens, 1)  # a text's last token is the end, the next one's first context
        pairs, self.pair = np.unique(self.contexts.astype(np.int64) << 32 | self.tokens, return_inverse=True)
        self.first, self.second = pairs >> 32, pairs & 0xFFFFFFFF
        words = self.vocabulary
        self.bigrams = ngram_hashes(np.stack([words[self.first], words[self.second]], 1).ravel(), 2)[::2] \
            if len(pairs) else words[:0]


def _dealt(keys: np.ndarray, buckets: int):
    """(bucket, places of its keys in ascending order) of every bucket, a range of hashes, that has keys."""
    order = np.argsort(keys)
    bucket = (keys[order] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    names, starts = np.unique(bucket, return_index=True)
    return zip(names.tolist(), np.split(order, starts[1:]))


def count_ngrams(shards: DataFrame, buckets: int) -> DataFrame:
    """Rows (n, bucket, shard, counts, spectrum): learned counts of each shard's distinct n-grams.

    A count is given times four; two is added where no other shard holds the
    n-gram, and one for a single shard of those that hold it, its owner.
    ``spectrum`` tells, once a bucket, how many n-grams occur 1, 2, ... times,
    and last the number of distinct ones and their total.
    """
    def ask(batches):
        for batch in batches:
            for row in batch.to_dict("records"):
                s, out = _Shard(row), []
                for n, keys, used in ((1, s.vocabulary, s.tokens), (2, s.bigrams, s.pair)):
                    counts = np.bincount(used[s.learned], minlength=len(keys))
                    out += [(n, bucket, row["shard"], _pack_keys(keys[at]), _pack(counts[at], "<i4"))
                            for bucket, at in _dealt(keys, buckets)]
                yield pd.DataFrame(out, columns=["n", "bucket", "shard", "keys", "counts"])

    def total(group: pd.DataFrame) -> pd.DataFrame:
        keys = [_unpack_keys(k) for k in group["keys"]]
        ends = np.cumsum([len(k) for k in keys])
        keys, counts = np.concatenate(keys), np.concatenate([_unpack(c, "<i4") for c in group["counts"]])
        _, first, place = np.unique(keys, return_index=True, return_inverse=True)
        sums = np.zeros(len(first), np.int64)
        np.add.at(sums, place, counts)
        answers = (4 * sums + 2 * (np.bincount(place) == 1))[place]
        answers[first] += 1
        spectrum = np.bincount(np.minimum(sums, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1:DISCOUNTED + 2]
        spectrum = [*spectrum.tolist(), int((sums > 0).sum()), int(sums.sum())]
        return pd.DataFrame({"n": group["n"], "bucket": group["bucket"], "shard": group["shard"],
                             "counts": [_pack(a, "<i8") for a in np.split(answers, ends[:-1])],
                             "spectrum": [spectrum] + [None] * (len(group) - 1)})

    asked = shards.mapInPandas(ask, "n int, bucket int, shard long, keys binary, counts binary")
    return asked.groupBy("n", "bucket").applyInPandas(
        total, "n int, bucket int, shard long, counts binary, spectrum array<long>")


def discounts(spectrum: list[int]) -> np.ndarray:
    """How much each count 0, 1, ... ``DISCOUNTED`` loses; larger counts lose as much as the last.

    Where the counts of counts are too few for Good-Turing, half a count is lost.
    """
    lost = [0.0]
    for r in range(1, DISCOUNTED + 1):
        here, above = spectrum[r - 1], spectrum[r]
        loss = r - (r + 1) * above / here if here else 0.5
        lost.append(loss if 0 < loss < r else 0.5)
    return np.array(lost)


def score(documents: DataFrame, held_out: Column) -> DataFrame:
    """Rows (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score); scores are log10 probabilities.

    ``base_score`` is that of a unigram model with one added to every count.
    """
    shards = saved(encode(documents, held_out), "shards")
    tokens = shards.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    buckets = int(tokens // KEYS_PER_BUCKET + 8)
    counts = saved(count_ngrams(shards, buckets), "ngrams")
    spectra = {n: [0] * (DISCOUNTED + 3) for n in (1, 2)}
    for n, *sums in counts.where("spectrum IS NOT NULL").groupBy("n").agg(
            *(F.sum(F.col("spectrum")[k]) for k in range(DISCOUNTED + 3))).collect():
        spectra[n] = sums
    distinct, total = spectra[1][-2:]
    loss = {n: discounts(s) for n, s in spectra.items()}
    left = lambda n, c: c - loss[n][np.minimum(c, DISCOUNTED)]
    # the unknown word's probability is all that known words lose
    small = sum(loss[1][r] * spectra[1][r - 1] for r in range(1, DISCOUNTED + 1))
    lost = small + loss[1][DISCOUNTED] * (distinct - sum(spectra[1][:DISCOUNTED]))
    unknown = lost / total if total else 1.0

    def rate(shard: pa.Table, answers: pa.Table) -> pa.Table:
        row, answers = shard.to_pylist()[0], answers.to_pandas().sort_values("bucket")
        s, count, sole, owned = _Shard(row), {}, None, None
        for n, keys in ((2, s.bigrams), (1, s.vocabulary)):
            found = np.empty(len(keys), np.int64)
            found[np.argsort(keys)] = np.concatenate([_unpack(c, "<i8") for c in answers["counts"][answers["n"] == n]])
            count[n], sole = found >> 2, found & 2 > 0
            owned = found & 1 > 0 if n == 2 else owned
        one, two = count[1], count[2]
        single = np.where(one > 0, left(1, one) / max(total, 1), unknown)
        # what this shard's own bigrams take from their contexts' weights
        mine = owned & (two > 0)
        # as floats, because bincount gives integers where there are no pairs
        gather = lambda values: np.bincount(s.first[mine], weights=values[mine], minlength=len(one)).astype(float)
        kept, lower = gather(left(2, two) / np.maximum(one[s.first], 1)), gather(single[s.second])
        with np.errstate(divide="ignore", invalid="ignore"):
            pair = np.where(two > 0, np.log10(left(2, two) / one[s.first]), np.log10(single[s.second]))
            weight = np.log10((1 - kept) / (1 - lower))
        # a word that no other shard has gets its weight here, others are summed over the shards
        back = (two[s.pair] == 0) & (one[s.contexts] > 0)
        seen = pair[s.pair] + np.where(back & sole[s.contexts], weight[s.contexts], 0)
        back &= ~sole[s.contexts]
        which, times = np.unique(s.row[back].astype(np.int64) << 32 | s.contexts[back], return_counts=True)
        some = np.flatnonzero((kept > 0) & ~sole)
        add = lambda values: np.bincount(s.row, weights=values, minlength=len(s.sizes))
        base = np.log10((one + 1) / (total + distinct + 1))
        name, text = s.vocabulary.view(np.int64), row["shard"] * TEXTS
        return pa.concat_tables([
            pa.table({"text": text + np.arange(len(s.sizes)), "doc_id": pa.array(row["doc_id"], pa.int64()),
                      "held_out": pa.array(row["held_out"], pa.bool_()), "n_tokens": s.sizes.astype(np.int64),
                      "n_known": add(one[s.tokens] > 0).astype(np.int64), "base_score": add(base[s.tokens]),
                      "seen": add(seen)}),
            pa.table({"text": text + (which >> 32), "context": name[which & 0xFFFFFFFF], "times": times}),
            pa.table({"context": name[some], "kept": kept[some], "lower": lower[some]})], promote_options="default")

    answers = counts.select("shard", "n", "bucket", "counts").groupBy("shard")
    parts = saved(shards.groupBy("shard").cogroup(answers).applyInArrow(rate, SCORED), "scored")
    backoff = parts.where("kept IS NOT NULL").groupBy("context").agg(F.sum("kept").alias("k"), F.sum("lower").alias("l")) \
        .select("context", F.log10((1 - F.col("k")) / (1 - F.col("l"))).alias("weight"))
    further = parts.where("times IS NOT NULL").select("text", "context", "times").join(backoff, "context") \
        .groupBy("text").agg(F.sum(F.col("times") * F.col("weight")).alias("more"))
    return parts.where("n_tokens IS NOT NULL").join(further, "text", "left").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"),
        "base_score", (F.col("seen") + F.coalesce("more", F.lit(0.0))).alias("score"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text; a seventh of the ids is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score(table(spark, data_dir, "documents"), held_out)
