"""Phrase mining against counts of all phrases in memory."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tests.llm.test_corpus import SCHEMA
from thermograph.llm.phrases import mine_phrases, parse

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def pieces(text: str | None):
    for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
        yield re.findall(r"[^\x20\x09]+", piece)


def strongest(rows, longest: int, least: int) -> set[tuple]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for words in pieces(text):
            for m in range(1, longest + 1):
                counts["und" if lang is None else lang].update(tuple(words[i:i + m]) for i in range(len(words) - m + 1))
    out = set()
    for lang, c in counts.items():
        n = sum(k for p, k in c.items() if len(p) == 1)
        around = Counter()
        for p, k in c.items():
            if k >= least:
                for m in range(2, len(p)):
                    for i in range(len(p) - m + 1):
                        around[p[i:i + m]] = max(around[p[i:i + m]], k)
        for p, a in c.items():
            if len(p) > 1 and a >= least and 2 * around[p] < a:
                score, _, l, r = min((10 ** 6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]])
                                     for k in range(1, len(p)))
                out.add((lang, " ".join(p), a, l, r, n, score))
    return out


def test_phrases_equal_brute_force(spark):
    draw = random.Random(2)
    words = ["New", "york", "city", "of", "the", "Été", "a" * 3000, "x-y", "\x1c", "in"]
    text = lambda: "".join(draw.choices(words, range(10, 0, -1))[0] + draw.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"])
                           for _ in range(draw.randrange(120)))
    rows = [(draw.choice(["en", "de", None, "und", ""]), text()) for _ in range(60)]
    rows += [("en", rows[0][1])] * 30 + [("en", None), (None, ""), ("fr", " .,"), ("en", "the city of " * 5000)]
    table = spark.createDataFrame([(i, t, lang, None, 0, "x", "y") for i, (lang, t) in enumerate(rows)], SCHEMA)
    for longest in (2, 3, 4):
        got = [tuple(r) for r in mine_phrases(table, longest, 10).collect()]
        assert len(got) == len(set(got)) and set(got) == strongest(rows, longest, 10)
    assert mine_phrases(table.limit(0)).count() == 0


def test_copies_share_chunks(spark):
    draw = random.Random(3)
    text = " ".join(str(draw.randrange(10 ** 6)) for _ in range(2000))
    table = spark.createDataFrame([(i, f"{i} {text} {i}", "en", None, 0, "x", "y") for i in range(50)], SCHEMA)
    distinct, every = parse(table).selectExpr("count(*)", "sum(n)").first()
    assert 10 * distinct < every
