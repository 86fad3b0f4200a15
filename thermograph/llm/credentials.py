"""Secret scans: single secrets, and credentials whose parts lie apart.

Strong patterns are reported wherever they stand. Weak candidates - a long
mixed-case key, an account name, a service address - mean little alone. They
are linked by an interval join: each part reaches over a scope around it, and a
weak candidate is reported only when the scopes of complementary parts overlap:
a key with an access identifier, or an account with both an assigned secret and
an address.

The join runs inside each text, over parts sorted by position, so no text
leaves its row. Defined results for unusual rows: a null or empty text has no
spans; repeated rows are scanned one by one; extra columns are ignored by
:func:`find_secrets` and kept by :func:`redact`.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.text import table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KEY = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
ACCOUNT = re.compile(r"\b(?:user(?:name)?|login|account)\x20*[:=]\x20*[\"']?([\w.@-]{3,})", re.IGNORECASE | re.ASCII)
ENDPOINT = re.compile(r"\b(?:https?|s3|ftp|postgres(?:ql)?|mysql|mongodb|redis)://[^\s\"'<>]+", re.ASCII)
KINDS = ("assign", "access", "hex", "key", "account", "endpoint")
SCOPE = 400  # characters between parts that may belong together
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _matches(text: str) -> dict[str, list[tuple[int, int]]]:
    found = {
        "assign": [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6],
        "access": [m.span() for m in ACCESS.finditer(text) if m.end() - m.start() >= 20],
        "hex": [m.span() for m in HEX.finditer(text)],
    }
    if found["access"]:
        found["key"] = [m.span() for m in KEY.finditer(text)
                        if re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]) and re.search("[0-9]", m[0])]
    if found["assign"] and "://" in text:
        found["account"] = [m.span() for m in ACCOUNT.finditer(text)]
        found["endpoint"] = [m.span() for m in ENDPOINT.finditer(text)]
    return found


def _near(span: tuple[int, int], others: list[tuple[int, int]], scope: int) -> bool:
    """Whether any of the sorted, disjoint spans comes within ``scope`` of ``span``."""
    first = bisect_left(others, span[0] - scope, key=lambda o: o[1])
    return first < bisect_right(others, span[1] + scope, key=lambda o: o[0])


def secret_spans(text: str | None, scope: int = SCOPE) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind."""
    found = _matches(text or "")
    spans = [(kind, *s) for kind in ("assign", "access", "hex") for s in found[kind]]
    spans += [("key", *s) for s in found.get("key", []) if _near(s, found["access"], scope)]
    accounts, endpoints = found.get("account", []), found.get("endpoint", [])
    linked = lambda s, other: _near(s, found["assign"], scope) and _near(s, other, scope)
    spans += [("account", *s) for s in accounts if linked(s, endpoints)]
    spans += [("endpoint", *s) for s in endpoints if linked(s, accounts)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, spans): every secret of every whole text.

    Positions count code points and ends are exclusive.
    """
    @F.pandas_udf(SPANS)
    def spans_of(text: pd.Series) -> pd.Series:
        return text.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)])

    return documents.select("doc_id", spans_of("text").alias("spans"))


def redact(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with each run of overlapping secrets replaced by ``mark``.

    Where a column ``n_chars`` exists it is set to the new length of changed texts.
    """
    @F.pandas_udf("string")
    def clean(text: pd.Series) -> pd.Series:
        def one(t):
            out, end = [], 0
            for _, a, b in secret_spans(t):
                if a >= end:
                    out += [t[end:a], mark]
                end = max(end, b)
            return t if not out else "".join(out) + t[end:]
        return text.map(one, na_action="ignore")

    redacted = documents.withColumn("text", clean("text"))
    if "n_chars" in documents.columns:
        redacted = redacted.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.char_length("text").cast("long"))
                                       .otherwise(F.col("n_chars")))
    return redacted


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each strong kind, a digest of their spans, and all spans."""
    found = find_secrets(table(spark, data_dir, "documents"))
    strong = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(strong), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
