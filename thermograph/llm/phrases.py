"""Phrase mining: short runs of words that stand together more often than their parts would.

Counting runs over a prefix-free parse. A text is cut wherever a trigger word
stands, a word whose hash alone decides, so copied passages give the same chunks.
Every chunk also holds the first words of the next one, so no phrase is lost at a
cut. The distinct chunks form a dictionary with the number of times each occurs.
Phrases are counted once in each distinct chunk, weighted by that number, and only
where they start before the overlap, so nothing counts twice.

Phrases are counted level by level: one can only be frequent if both phrases of
one word less inside it are. A bitmap of fixed size holds the hashes of those. It
may let rare phrases through, which are then counted and dropped, so counts are
exact however full it is.

Defined results for unusual rows: a null text has no words; a null language
counts as ``und``; repeated rows count each time; ties rank by count and then by
the phrase's bytes; very long texts are counted whole; an empty table gives an
empty result; extra columns, whatever their names, are ignored.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thermograph.llm.shingles import ngram_hashes, span_hashes
from thermograph.llm.text import saved, table

MAX_WORDS = 3
MIN_COUNT = 10
COVERED_PERCENT = 50  # a phrase goes if a longer one around it is that frequent
TOP = 2000
NO_LANGUAGE = "und"
CHUNK_WORDS = 32  # on average
BITMAP_BITS = 1 << 25
BYTES_AT_ONCE = 1 << 22
ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
ENDS_WORD = ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word in UTF-8 bytes."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], ENDS_WORD[data], [True]))))
    return edges[::2], edges[1::2]


def parse(documents: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """The dictionary: rows (lang, chunk, own, n).

    ``own`` is the number of words before the overlap, ``n`` how often the chunk occurs.
    """
    def cut(batches):
        for batch in batches:
            langs, chunks, owns = [], [], []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                text = text.encode().lower()  # A to Z only
                data = np.frombuffer(text, np.uint8)
                starts, ends = _words(data)
                if not len(starts):
                    continue
                trigger = span_hashes(data, starts, ends) % np.uint64(CHUNK_WORDS) == 0
                first = np.concatenate(([0], np.flatnonzero(trigger[1:]) + 1))
                after = np.concatenate((first[1:], [len(starts)]))
                last = np.minimum(after + max_words - 1, len(starts)) - 1
                chunks += [text[a:b].decode() for a, b in zip(starts[first].tolist(), ends[last].tolist())]
                owns += (after - first).tolist()
                langs += [lang] * len(first)
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(chunks, pa.string()),
                                              pa.array(owns, pa.int32())], ["lang", "chunk", "own"])

    texts = documents.where(F.col("text").isNotNull()) \
        .select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    return texts.mapInArrow(cut, "lang string, chunk string, own int").groupBy("lang", "chunk", "own") \
        .agg(F.count("*").alias("n"))


def _slot(phrases: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """The bit of every phrase, from hashes of its words and of its language."""
    return (phrases ^ lang) % np.uint64(BITMAP_BITS)


def _lang_hash(lang: str) -> np.uint64:
    data = np.frombuffer(lang.encode() or b" ", np.uint8)
    return span_hashes(data, np.array([0]), np.array([len(data)]))[0]


def _frequent(phrases: DataFrame, size: int) -> np.ndarray:
    """Bitmap of the phrases' hashes, ``BITMAP_BITS`` long whatever their number."""
    def slots(batches):
        for batch in batches:
            langs = batch["lang"].to_pylist()
            names = {lang: _lang_hash(lang) for lang in set(langs)}
            data = np.frombuffer("\n".join(batch["phrase"].to_pylist()).encode(), np.uint8)
            runs = ngram_hashes(span_hashes(data, *_words(data)), size)[::size]  # every phrase has ``size`` words
            found = _slot(runs, np.array([names[lang] for lang in langs], np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], ["slot"])

    rows = phrases.select("lang", "phrase").mapInArrow(slots, "slot long") \
        .groupBy(F.expr("cast(slot div 8 as int)").alias("byte")) \
        .agg(F.bit_or(F.expr("shiftleft(1, cast(slot % 8 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    bitmap[rows["byte"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap


def _count(rows: list[tuple[str, str, int, int]], size: int, frequent: np.ndarray | None) -> pa.RecordBatch:
    """Phrases of ``size`` words in distinct chunks, summed by language and phrase."""
    langs, chunks, owns, weights = zip(*rows)
    names = {lang: _lang_hash(lang) for lang in set(langs)}
    chunks = [chunk.encode() for chunk in chunks]
    text = b"\n".join(chunks) + b"\n"  # a line break ends every piece
    data = np.frombuffer(text, np.uint8)
    starts, ends = _words(data)
    ends_at = np.cumsum([len(chunk) + 1 for chunk in chunks])
    chunk = np.searchsorted(ends_at, starts, side="right")
    place = np.arange(len(starts)) - np.searchsorted(chunk, chunk)
    piece = np.cumsum(ENDS_PIECE[data])[starts]
    words = span_hashes(data, starts, ends)
    lang = np.array([names[x] for x in langs], np.uint64)[chunk]
    count = max(0, len(starts) - size + 1)
    wanted = (place < np.array(owns)[chunk])[:count] & (piece[:count] == piece[size - 1:])
    if frequent is not None and count:
        slot = _slot(ngram_hashes(words, size - 1), lang[:len(words) - size + 2])
        known = (frequent[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
        wanted &= known[:-1] & known[1:]
    at = np.flatnonzero(wanted)
    _, first, which = np.unique(ngram_hashes(words, size)[at] ^ lang[at], return_index=True, return_inverse=True)
    total = np.bincount(which, np.array(weights)[chunk[at]], len(first)).astype(np.int64)
    at = at[first]
    phrases = [b" ".join(text[a:b].split()).decode() if size > 1 else text[a:b].decode()
               for a, b in zip(starts[at].tolist(), ends[at + size - 1].tolist())]
    return pa.RecordBatch.from_arrays([pa.array([langs[c] for c in chunk[at].tolist()], pa.string()),
                                       pa.array(phrases, pa.string()), pa.array(total)], ["lang", "phrase", "n"])


def count_phrases(dictionary: DataFrame, size: int, frequent: np.ndarray | None = None) -> DataFrame:
    """Rows (lang, phrase, n): how often each phrase of ``size`` words occurs in the parsed texts.

    With ``frequent``, phrases with a part outside that bitmap are left out.
    """
    bitmap = dictionary.sparkSession.sparkContext.broadcast(frequent)

    def count(batches):
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("lang", "chunk", "own", "n"))):
                rows.append(row)
                held += len(row[1])
                if held > BYTES_AT_ONCE:
                    yield _count(rows, size, bitmap.value)
                    rows, held = [], 0
        if rows:
            yield _count(rows, size, bitmap.value)

    return dictionary.mapInArrow(count, "lang string, phrase string, n long") \
        .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def mine_phrases(documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """Rows (lang, phrase, a, l, r, n, score) of all phrases of two words or more that stand for themselves.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut, ``n``
    the language's words. ``score`` is a * a / (l * r) in millionths, rounded down.
    """
    dictionary = saved(parse(documents, max_words), "chunks")
    words = saved(count_phrases(dictionary, 1), "phrases")
    levels = [words.where(F.col("n") >= min_count)]
    for size in range(2, max_words + 1):
        counted = count_phrases(dictionary, size, _frequent(levels[-1], size - 1))
        levels.append(saved(counted.where(F.col("n") >= min_count), "phrases"))
    known = reduce(DataFrame.union, levels)
    candidates = reduce(DataFrame.union, levels[1:]).withColumnRenamed("n", "a")
    split = candidates.withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = split.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))) \
        .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"),
                part(F.col("k") + 1, F.size("words") - F.col("k")).alias("tail"))
    side = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    score = F.expr("cast(1000000 * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) as decimal(38,0))"
                   " div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    scored = cuts.join(side("head", "l"), ["lang", "head"]).join(side("tail", "r"), ["lang", "tail"]) \
        .withColumn("score", score).groupBy("lang", "phrase", "a") \
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = split.where(F.size("words") > 2).select("lang", "a", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1), lambda m: F.transform(
            F.sequence(F.lit(1), F.size("words") - m + 1), lambda i: part(i, m))))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return scored.join(longer, ["lang", "phrase"], "left") \
        .where(F.col("around").isNull() | (100 * F.col("around") < COVERED_PERCENT * F.col("a"))) \
        .join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's strongest phrases, ranked from 1."""
    mined = mine_phrases(table(spark, data_dir, "documents")).withColumn("share", F.xxhash64("phrase") % 64)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for keys in (["lang", "share"], ["lang"]):  # the best of each share first, so no task ranks a whole language
        mined = mined.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))) \
            .where(F.col("rank") <= TOP)
    return mined.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
