"""Periodic runs: stretches of a text that repeat one short phrase over and over.

A run is a stretch of consecutive words with smallest period ``p`` that holds
at least ``MIN_REPEATS`` periods and cannot be made longer on either side. Runs
are found by internal pattern matching. Words are cut into blocks of 1, 2, 4, ...
words; each block asks for its next and previous occurrence. A suffix array
keeps all occurrences of a block side by side, and a wavelet tree over it answers
both questions without listing them. Occurrences of a block inside a run form a
progression, so a neighbour within one block length gives the run's period, and
every long enough run holds such a block. The ends follow from the longest common
extensions of two words one period apart.

A text never leaves its row: Spark deals out the texts, and each task searches
many texts at once as one sequence whose words count as different in different
texts.

Defined results for unusual rows: a null or empty text has no words and no runs;
repeated rows are searched one by one, each with its own result; runs that overlap
or tie are all reported; a very long text is searched whole; an empty table gives
an empty result; extra columns, whatever their names, are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MIN_WORDS = 6
MIN_REPEATS = 4  # the block search is complete from four periods on
WORDS_AT_ONCE = 1 << 17
SCHEMA = "doc_id long, n_words long, runs array<struct<start:int,length:int,period:int>>, collapsed string"
RUN = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())])
RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])


class Factors:
    """Ranks of all stretches of 2**k symbols (``levels[k]``), and the suffix array ``order``.

    Equal stretches share a rank: the place of the first of them in ``order``.
    The last level has no equal stretches.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        new = np.concatenate(([True], np.diff(symbols[self.order]) != 0))
        rank = np.empty(n, np.int64)
        rank[self.order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        self.levels = [rank]
        self.sizes = [np.bincount(rank, minlength=n)]
        shared = np.flatnonzero(self.sizes[0][rank] > 1)
        while len(shared):
            ahead = shared + (1 << len(self.levels) - 1)
            key = rank[shared] * (n + 1) + np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
            by_key = np.argsort(key, kind="stable")
            key, moved = key[by_key], shared[by_key]
            old, place = rank[moved], np.arange(len(moved))
            first = lambda new: np.maximum.accumulate(np.where(np.concatenate(([True], new)), place, 0))
            group = first(np.diff(old) != 0)
            self.order[old + place - group] = moved
            rank = rank.copy()
            rank[moved] = old + first(np.diff(key) != 0) - group
            self.levels.append(rank)
            self.sizes.append(np.bincount(rank, minlength=n))
            shared = moved[self.sizes[-1][rank[moved]] > 1]

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many symbols agree from ``a`` and ``b`` > ``a`` on, or before them."""
        total, n = np.zeros_like(a), len(self.order)
        for k in range(len(self.levels) - 2, -1, -1):
            shift = -total - (1 << k) if back else total
            inside = (a + shift >= 0) & (b + shift < n)
            i, j = np.where(inside, a + shift, 0), np.where(inside, b + shift, 0)
            total = total + ((inside & (self.levels[k][i] == self.levels[k][j])).astype(np.int64) << k)
        return total


class WaveletTree:
    """Order statistics over any range of a sequence of small whole numbers."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(len(values)).bit_length()) - 1, -1, -1):
            high = (values >> bit) & 1
            ones = np.concatenate(([0], np.cumsum(high)))
            zeros = len(values) - ones[-1]
            self.levels.append((bit, ones, zeros))
            values = np.concatenate((values[high == 0], values[high == 1]))

    def below(self, lo: np.ndarray, hi: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers in places ``lo`` to ``hi`` (exclusive) are less than ``value``."""
        found = np.zeros_like(lo)
        for bit, ones, zeros in self.levels:
            a, b, high = ones[lo], ones[hi], (value >> bit) & 1 == 1
            found += np.where(high, hi - lo - b + a, 0)
            lo, hi = np.where(high, zeros + a, lo - a), np.where(high, zeros + b, hi - b)
        return found

    def smallest(self, lo: np.ndarray, hi: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The number with ``k`` smaller ones before it in places ``lo`` to ``hi``."""
        value = np.zeros_like(lo)
        for bit, ones, zeros in self.levels:
            a, b = ones[lo], ones[hi]
            low = hi - lo - b + a
            high = k >= low
            value |= high.astype(np.int64) << bit
            k = np.where(high, k - low, k)
            lo, hi = np.where(high, zeros + a, lo - a), np.where(high, zeros + b, hi - b)
        return value


def periodic_runs(symbols: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs of a sequence, by start and then period."""
    n = len(symbols)
    if n < min_words:
        return np.empty((0, 3), np.int64)
    factors = Factors(symbols)
    tree = None
    # the window of a block of one word is its next word
    starts, periods = [np.flatnonzero(symbols[1:] == symbols[:-1])], []
    periods.append(np.ones_like(starts[0]))
    for k in range(1, len(factors.levels) - 1):
        size = 1 << k
        block = np.arange(0, n - size + 1, size)
        lo = factors.levels[k][block]
        hi = lo + factors.sizes[k][lo]
        block, lo, hi = (x[hi - lo > 1] for x in (block, lo, hi))
        if not len(block):
            continue
        tree = tree or WaveletTree(factors.order)
        place = tree.below(lo, hi, block)
        for step in (1, -1):
            there = (place + step >= 0) & (place + step < hi - lo)
            other = tree.smallest(lo[there], hi[there], place[there] + step)
            first, period = np.minimum(other, block[there]), np.abs(other - block[there])
            near = (period <= size) & (2 * period > size)
            starts.append(first[near])
            periods.append(period[near])
    first, period = np.concatenate(starts), np.concatenate(periods)
    start = first - factors.common(first, first + period, back=True)
    length = first + period + factors.common(first, first + period) - start
    long = length >= np.maximum(min_words, MIN_REPEATS * period)
    found = np.unique(np.stack((start, period, length), axis=1)[long], axis=0)
    return found[:, [0, 2, 1]]


def _search(ids: list, texts: list[list[bytes]], min_words: int) -> pa.RecordBatch:
    """One row a text; ``texts`` holds their words."""
    following, symbols = count(), []
    for words in texts:
        number = defaultdict(following.__next__)  # the same word in another text is another symbol
        symbols += map(number.__getitem__, words)
    found = periodic_runs(np.array(symbols, np.int64), min_words)
    ends = np.cumsum([len(words) for words in texts])
    cut = np.searchsorted(found[:, 0], ends)
    rows, begin, a = [], 0, 0
    for doc, words, end, b in zip(ids, texts, ends.tolist(), cut.tolist()):
        runs = found[a:b] - [begin, 0, 0]
        if len(runs):
            kept = np.ones(len(words), bool)
            for start, length, period in runs.tolist():
                kept[start + period:start + length] = False
            left = [words[i] for i in np.flatnonzero(kept)]
        else:
            left = words
        rows.append((doc, len(words), [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()],
                     b" ".join(left).decode()))
        begin, a = end, b
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), RESULT)], schema=RESULT)


def find_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Rows (doc_id, n_words, runs, collapsed), one for every row of ``documents``.

    Words are numbered from 0. ``collapsed`` is the text with the first period of
    every run only, its words joined by one space.
    """
    def search(batches):
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids.append(doc)
                texts.append((text or "").encode().split())  # at ASCII white space
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE:
                    yield _search(ids, texts, min_words)
                    ids, texts, size = [], [], 0
            if ids:
                yield _search(ids, texts, min_words)

    return documents.select("doc_id", "text").mapInArrow(search, SCHEMA)
