"""Periodic runs against a version that tries every period at every word."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.test_corpus import ODD, WORD, documents
from thermograph.llm.repetitions import find_runs, periodic_runs


def all_runs(words) -> list[tuple[int, int, int]]:
    """(start, length, period) by start and then period."""
    found, n = [], len(words)
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            length = j + p - i
            repeats = lambda q: all(words[i + k] == words[i + k + q] for k in range(length - q))
            if length >= max(6, 4 * p) and not any(repeats(q) for q in range(1, p)):
                found.append((i, length, p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    draw = random.Random(1)
    for _ in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 4])) for _ in range(draw.randrange(90))]
        for _ in range(draw.randrange(3)):  # repeated tails inside repeated tails
            if words:
                a = draw.randrange(len(words))
                p = 1 + draw.randrange(1 + (len(words) - a) // 4)
                words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
        assert [tuple(r) for r in periodic_runs(np.array(words, np.int64)).tolist()] == all_runs(words)


def test_runs_of_odd_texts(spark):
    texts = ODD + [(20, "x " + "la li \n" * 9 + "y"), (21, "no " * 5), (22, "no " * 5), (2 ** 60 + 1, "  \x85 " * 4),
                   (23, "go " * 20000)]
    rows = find_runs(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    got = sorted((r.doc_id or 0, r.n_words, tuple(tuple(x) for x in r.runs), r.collapsed) for r in rows)
    want = []
    for i, t in texts:
        words = WORD.findall(t or "")
        runs = all_runs(words) if len(words) < 1000 else [(0, 20000, 1)] * (i == 23)
        cut = {k for s, n, p in runs for k in range(s + p, s + n)}
        want.append((i or 0, len(words), tuple(runs), " ".join(w for k, w in enumerate(words) if k not in cut)))
    assert got == sorted(want)
    assert find_runs(documents(spark, texts).limit(0)).count() == 0
