"""Personal data: strong patterns, and weak candidates judged by labelers that vote.

E-mail, network, card and phone patterns are strict enough to be reported wherever
they match. Other candidates - phone numbers as dialled at home, names, bank
accounts, addresses written out to fool robots - need more. Four labelers vote on
every span: its form, a gazetteer, the words before it, and its neighbours. No
span has a known label, so expectation-maximisation estimates from the agreement of
the votes how reliable each labeler is and how likely every combination of votes is
personal. These probabilities train a logistic classifier on the votes, the
shape of the span and the words before it; it decides about the weak candidates.

Texts are scanned once, in their rows. Only counts of vote combinations (a few
hundred at most) and a sample of at most ``SAMPLE`` spans reach the driver.

Defined results for unusual rows: a null or empty text has no spans; repeated rows
are scanned one by one; of weak candidates that overlap, the first and longest
counts; very long texts are scanned whole; an empty table gives an empty
result; extra columns, whatever their names, are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.text import saved, table

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
NETWORK = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WEAK = {
    "home_phone": re.compile(r"(?<![\w+.(/-])\(?[0-9]{2,5}\)?(?:[\x20/.-][0-9]{2,4}){2,3}(?![\w/-]|[.,][0-9])"),
    "name": re.compile(r"\b[A-Z][^\W\d_A-Z]++(?:\x20[A-Z][^\W\d_A-Z]++){1,2}"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?\b"),
    "written_email": re.compile(r"\b[\w.+-]{1,64}\x20?[\[(]at[\])]\x20?[\w-]{1,63}(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]{1,63})+", re.I),
}
STRONG = ("email", "ip", "card", "phone")
KINDS = (*STRONG, *WEAK)

# Common given names in English, Spanish, German and French.
GIVEN_NAMES = frozenset("""
    James Mary John Patricia Robert Jennifer Michael Linda William Elizabeth David Barbara Richard Susan Joseph Jessica
    Thomas Sarah Charles Karen Emma Olivia Daniel Anna Laura Peter Paul Mark George Alice
    Antonio Carmen José María Manuel Ana Francisco Isabel Juan Lucía Javier Pablo Carlos Elena Miguel Sofía
    Hans Ursula Klaus Monika Wolfgang Petra Jürgen Sabine Dieter Renate Stefan Katrin Andreas Heike Lukas Lena
    Jean Marie Pierre Nathalie Michel Isabelle Philippe Sylvie Alain Catherine Nicolas Camille Louis Chloé Hugo Manon
""".split())
# Words that often stand right before each kind of personal data, and before numbers or names that are not.
CUES = {
    "email": "email e-mail mail contact write kontakt correo courriel",
    "ip": "ip address host from client login",
    "card": "card visa mastercard credit karte tarjeta carte",
    "phone": "phone tel telephone call mobile cell fax telefon teléfono téléphone",
    "name": "mr mrs ms dr name named herr frau señor señora monsieur madame sincerely",
    "iban": "iban account konto cuenta compte",
}
CUES = {kind: frozenset(words.split()) for kind, words in CUES.items()}
CUES |= {"home_phone": CUES["phone"], "written_email": CUES["email"]}
OTHER_CUES = frozenset("version isbn order invoice page section figure chapter item total license part no nr".split())
LABELERS = ("form", "gazetteer", "cue", "neighbour")
NEAR = 200  # characters between spans that support each other

SAMPLE = 20_000
FEATURES = 1 << 12
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                  ("votes", pa.string()), ("features", pa.list_(pa.int32()))])
SPAN_TYPE = "struct<kind:string,start:int,end:int,votes:string,features:array<int>>"


def _checksum(digits: str) -> bool:
    """Luhn's check of card numbers."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def strong_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all strong patterns, by start and then kind."""
    spans, done = [], 0
    for m in DOMAIN.finditer(text):  # from the @ outwards, so long words are read once
        start = done + len(text[done:m.start()].rstrip(LOCAL))
        if start < m.start():
            spans.append(("email", start, m.end()))
            done = m.end()
    small = lambda part: len(part := part.lstrip("0")) <= 3 and int(part or 0) <= 255
    spans += [("ip", *m.span()) for m in NETWORK.finditer(text) if all(map(small, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _checksum(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _form(kind: str, span: str) -> int:
    """Whether the span is built as such data must be."""
    if kind == "iban":
        code = span.replace(" ", "")
        return 1 if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1 else -1
    if kind == "home_phone":
        groups = re.findall("[0-9]+", span)
        date = len(groups) == 3 and "(" not in span and all(len(g) in (2, 4) and int(g) < 2100 for g in groups)
        return -1 if date or not 7 <= sum(map(len, groups)) <= 12 else 1 if span[0] in "(0" or len(groups[-1]) == 4 else 0
    return 0 if kind == "name" else 1


def _gazetteer(kind: str, span: str) -> int:
    """Whether lists of names and reserved numbers know the span."""
    if kind in ("name", "email", "written_email"):
        return int(bool(GIVEN_NAMES & {w.capitalize() for w in re.findall(r"[^\W\d_]+", span)}))
    if kind == "ip":
        return -1 if span.startswith(("0.", "10.", "127.", "192.168.")) else 0
    return int(span[0] in "3456") if kind == "card" else 0


def find_candidates(text: str | None) -> list[dict]:
    """All strong and weak spans of a text with their votes and features, by start."""
    text = text or ""
    spans = strong_spans(text)
    starts, reach = [s[1] for s in spans], [0, *accumulate((s[2] for s in spans), max)]
    for kind, pattern in WEAK.items():  # where no strong span lies
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if reach[bisect_left(starts, m.end())] <= m.start()]
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    numbers = [s[1] for s in spans if s[0] != "name"]
    found = []
    for kind, a, b in spans:
        span, before = text[a:b], re.findall(r"[^\W_][\w-]*", text[max(0, a - 40):a].lower())[-3:]
        others = bisect_left(numbers, b + NEAR) - bisect_left(numbers, a - NEAR) - (kind != "name")
        cue = 1 if CUES[kind] & set(before) else -1 if OTHER_CUES & set(before) else 0
        if kind == "name" and span.split()[0].lower() in CUES[kind]:
            cue = 1
        votes = (_form(kind, span), _gazetteer(kind, span), cue, int(others > 0))
        if kind == "name" and max(votes[1:3]) < 1:
            continue  # two capitalised words alone are no candidate
        shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]+", lambda d: str(len(d[0])), span))[:24]
        signs = [kind, *(f"{kind} {name} {vote}" for name, vote in zip(LABELERS, votes)), f"{kind} {shape}",
                 *(f"before {word}" for word in before)]
        found.append({"kind": kind, "start": a, "end": b, "votes": "".join("-0+"[v + 1] for v in votes),
                      "features": [crc32(s.encode()) % FEATURES for s in signs]})
    return found


def label_model(counts: dict[tuple[str, str], int], rounds: int = 50) -> dict[tuple[str, str], float]:
    """How likely a span with given (kind, votes) is personal, learned from how often each combination occurs.

    Labelers are taken to err independently. A small prior says that each is
    right more often than wrong, so rare votes keep their meaning.
    """
    keys = list(counts)
    n = np.array([counts[k] for k in keys], float)
    kinds = np.unique([k for k, _ in keys], return_inverse=True)[1]
    votes = np.eye(3)[[["-0+".index(v) for v in votes] for _, votes in keys]]  # combination, labeler, vote
    belief = np.array([[0.40, 0.45, 0.15], [0.05, 0.45, 0.50]])  # of -, 0 and + for others and for personal data
    odds = np.einsum("kjv,v->k", votes, np.log(belief[1] / belief[0]))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-odds))
        weight = np.stack([(1 - p) * n, p * n])
        seen = np.einsum("yk,kjv->yjv", weight, votes) + 20 * belief[:, None, :]
        rates = np.log(seen / seen.sum(axis=2, keepdims=True))
        share = np.stack([np.bincount(kinds, w) + 2 for w in weight])
        odds = np.log(share[1] / share[0])[kinds] + np.einsum("kjv,jv->k", votes, rates[1] - rates[0])
    return dict(zip(keys, (1 / (1 + np.exp(-odds))).tolist()))


def train_classifier(features: list[list[int]], labels: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic classifier for soft labels between 0 and 1."""
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    column = np.concatenate(features).astype(int)
    weights = np.zeros(FEATURES)
    scale = 1 / np.sqrt(np.bincount(column, minlength=FEATURES) + 1.0)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.bincount(row, weights[column], len(features))))
        gradient = np.bincount(column, (labels - p)[row], FEATURES) - 0.1 * weights
        weights += scale * np.clip(scale * gradient, -1, 1)
    return weights


def find_personal_data(documents: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Rows (doc_id, spans), one for every row of ``documents``: personal data by start and then kind.

    A span has ``kind``, ``start`` and ``end``; positions count code points, ends are
    exclusive. The classifier learns from at most ``sample`` strong and as many weak spans.
    """
    def scan(batches):
        for batch in batches:
            spans = [find_candidates(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(SPAN))], ["doc_id", "spans"])

    found = saved(documents.select(F.col("doc_id").cast("long"), "text")
                  .mapInArrow(scan, f"doc_id long, spans array<{SPAN_TYPE}>"), "personal-data")
    each = found.select("doc_id", F.explode("spans").alias("span")).select("doc_id", "span.*")
    strong = F.col("kind").isin(*STRONG)
    report = found.select("doc_id", F.transform("spans", lambda s: F.struct(s["kind"], s["start"], s["end"])).alias("spans"))
    counts = {(r["kind"], r["votes"]): r["count"] for r in each.groupBy("kind", "votes").count().collect()}
    if all(kind in STRONG for kind, _ in counts):
        return report
    likely = label_model(counts)
    order = [F.xxhash64("doc_id", "start"), "doc_id", "start", "kind"]
    rows = [r for part in (strong, ~strong) for r in each.where(part).orderBy(*order).limit(sample).collect()]
    weights = train_classifier([r["features"] for r in rows], np.array([likely[r["kind"], r["votes"]] for r in rows]))

    def decide(batches):
        for batch in batches:
            kept = []
            for spans in batch["spans"].to_pylist():
                end, out = 0, []
                for s in spans:
                    weak = s["kind"] not in STRONG
                    if not weak or s["start"] >= end and weights[s["features"]].sum() > 0:
                        out.append({k: s[k] for k in ("kind", "start", "end")})
                        end = max(end, s["end"]) if weak else end
                kept.append(out)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(kept, pa.list_(pa.struct(list(SPAN)[:3])))],
                                             ["doc_id", "spans"])

    return found.mapInArrow(decide, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many spans of each strong kind, a digest of them, and all spans."""
    found = find_personal_data(table(spark, data_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, STRONG),
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*STRONG))), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
