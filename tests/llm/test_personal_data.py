"""Personal data: strong patterns against plain expressions, weak ones by planted examples.

All persons, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.test_corpus import ODD, documents
from thermograph.llm.personal_data import STRONG, find_personal_data, label_model, strong_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str):
    found = [(kind, *m.span()) for kind, p in PLAIN.items() for m in re.finditer(p, text) if holds(kind, m[0])]
    return sorted(found, key=lambda s: (s[1], STRONG.index(s[0])))


def test_strong_spans_equal_plain_expressions():
    draw = random.Random(4)
    parts = ["1", "22", "4111111111111111", "+1", ".", "@", "a.b", " ", "-", "(", "x", "255", "300", "00", "é", "٣"]
    for _ in range(20000):
        text = "".join(draw.choices(parts, k=draw.randrange(25)))
        assert strong_spans(text) == plain_spans(text)


@pytest.mark.parametrize("text", ["a" * 10 ** 6, "1" * 10 ** 6, "1." * 300000, "Ab " * 200000, "+1 " * 200000, "@a." * 200000])
def test_long_texts_take_linear_time(text):
    strong_spans(text)


PLANTED = {
    "Please call 030 123 4567 today": ["030 123 4567"],
    "signed by Mr John Smith at home": ["Mr John Smith"],
    "account DE89 3704 0044 0532 0130 00 in Berlin": ["DE89 3704 0044 0532 0130 00"],
    "mail jane.doe [at] example [dot] org now": ["jane.doe [at] example [dot] org"],
    "tel (415) 555 1234, or +1 (415) 555-1234": ["(415) 555 1234", "+1 (415) 555-1234"],
    "version 12 34 56 on page 2024-01-02": [],
    "under the Apache License and Public Domain": [],
}


def test_weak_candidates(spark):
    texts = list(PLANTED)
    rows = find_personal_data(documents(spark, [(i, texts[i % len(texts)]) for i in range(5 * len(texts))])).collect()
    assert len(rows) == 5 * len(texts)
    for r in rows:
        text = texts[r.doc_id % len(texts)]
        assert [text[s.start:s.end] for s in r.spans] == PLANTED[text]


def test_votes_that_agree_weigh_more():
    counts = {("a", "+++0"): 500, ("a", "+000"): 50, ("a", "---0"): 500, ("a", "-00+"): 20, ("a", "0000"): 10}
    likely = label_model(counts)
    assert likely["a", "+++0"] > 0.95 and likely["a", "---0"] < 0.05
    assert likely["a", "+000"] > likely["a", "0000"] > likely["a", "---0"]


def test_odd_texts(spark):
    found = find_personal_data(documents(spark, ODD + [(2 ** 60 + 1, "a@b.c")]))
    assert sorted((r.doc_id or 0, len(r.spans)) for r in found.collect()) == \
        sorted([(i or 0, 0) for i, _ in ODD] + [(2 ** 60 + 1, 1)])
    assert find_personal_data(documents(spark, ODD).limit(0)).count() == 0
