"""Toxicity: a weighted finite-state grammar over clauses, with a learned lexicon.

Words are first read as symbols: insult, threat, target, negation, reported
speech or other. Three small transducers are composed into one machine. The
first marks what a negation denies, the second what somebody else is quoted
for, the third names the pattern a clause matches. A text scores by its
strongest pattern, whose weight is the log-odds of a toxic label among labelled
texts with that pattern.

Insults are word stems learned from labelled texts, because they are inflected
and differ by language. A stem counts only if it stands beside many different
words in toxic texts, so copies of one text teach nothing, and if chance would
not explain it. Learning uses at most about ``SAMPLE`` labelled texts; scoring
reads every whole text.

Defined results for unusual rows: a null or empty text matches no pattern and
gets the score of such texts; rows with a null label are not learned from; with
no labels the fixed word lists and prior weights remain; repeated rows score
alike; extra columns are ignored.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.text import saved, table

SAMPLE = 20_000
LETTERS = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]")

# Words that carry a fixed role, in English, German, French and Spanish.
INSULTS = ("idiot", "stupid", "moron", "scum", "dumm", "trottel", "imbécile", "connard", "estúpido", "imbécil")
THREATS = ("kill", "murder", "destroy", "hurt", "töten", "umbringen", "tuer", "frapper", "matar", "golpear")
TARGETS = ("you", "your", "he", "she", "they", "them", "him", "her", "du", "dich", "ihr", "euch", "tu", "toi", "vous",
           "tú", "usted", "ustedes", "ti")
NEGATIONS = ("not", "no", "never", "don't", "isn't", "nicht", "kein", "keine", "nie", "pas", "jamais", "nunca")
REPORTS = ("said", "says", "wrote", "called", "quoted", "sagte", "schrieb", "dit", "écrit", "dijo", "escribió")

PATTERNS = ("none", "softened", "insult", "aimed", "threat")
PRIOR = {"none": 0.02, "softened": 0.3, "insult": 0.8, "aimed": 0.9, "threat": 0.9}


@dataclass
class Transducer:
    """A deterministic machine: (state, symbol) -> (state, output); other symbols pass and keep the state."""

    arcs: dict = field(default_factory=dict)
    start: object = 0

    def step(self, state, symbol):
        return self.arcs.get((state, symbol), (state, symbol))

    def then(self, other: Transducer, symbols: str) -> Transducer:
        """The composition: ``other`` reads what this machine writes."""
        arcs, seen, open_states = {}, set(), [(self.start, other.start)]
        while open_states:
            both = open_states.pop()
            if both in seen:
                continue
            seen.add(both)
            for symbol in symbols:
                a, middle = self.step(both[0], symbol)
                b, out = other.step(both[1], middle)
                arcs[both, symbol] = ((a, b), out)
                open_states.append((a, b))
        return Transducer(arcs, (self.start, other.start))


# Symbols: I insult, T threat, U target, N negation, R reported speech, O other, E end of clause,
# S a softened insult or threat.
def _grammar(reach: int = 3) -> Transducer:
    negation = {(k, s): (max(k - 1, 0), s) for k in range(reach + 1) for s in "URO"}
    negation |= {(k, "N"): (reach, "O") for k in range(reach + 1)} | {(k, "E"): (0, "E") for k in range(reach + 1)}
    negation |= {(k, s): (k - 1, "S") for k in range(1, reach + 1) for s in "IT"}
    reported = {(0, "R"): (1, "O"), (1, "R"): (1, "O"), (1, "E"): (0, "E"), (1, "I"): (1, "S"), (1, "T"): (1, "S")}
    # states of the namer: "" nothing yet, then what the clause holds
    named = {("", "I"): ("I", ""), ("", "U"): ("U", ""), ("", "T"): ("T", ""), ("", "S"): ("S", ""),
             ("U", "I"): ("A", ""), ("I", "U"): ("A", ""), ("U", "T"): ("X", ""), ("T", "U"): ("X", ""),
             ("T", "I"): ("I", ""), ("S", "I"): ("I", ""), ("S", "T"): ("T", ""), ("U", "S"): ("S", ""),
             ("A", "T"): ("X", ""), ("I", "T"): ("I", "")}
    ends = {"": "none", "U": "none", "T": "none", "S": "softened", "I": "insult", "A": "aimed", "X": "threat"}
    named |= {(state, "E"): ("", pattern) for state, pattern in ends.items()}
    symbols = "ITUNROE"
    return Transducer(negation, 0).then(Transducer(reported, 0), symbols).then(Transducer(named, ""), symbols)


class ClauseMatcher:
    """Finds the strongest pattern of a text, given the insult stems."""

    def __init__(self, stems: list[str]):
        self.machine = _grammar()
        anchors = "|".join(re.escape(s) for s in sorted(set(stems), key=lambda s: (-len(s), s)))
        threats = "|".join(map(re.escape, THREATS))
        self.insult = re.compile(rf"(?:{anchors})")
        self.anchor = re.compile(rf"(?<![^\W\d_])(?:{anchors}|(?:{threats})(?![^\W\d_]))")
        self.roles = {w: s for s, listed in (("T", THREATS), ("U", TARGETS), ("N", NEGATIONS), ("R", REPORTS))
                      for w in listed}

    def clause_pattern(self, clause: str) -> str:
        """The pattern of one clause."""
        state = self.machine.start
        for word in LETTERS.findall(clause):
            symbol = "I" if self.insult.match(word) else self.roles.get(word, "O")
            state, _ = self.machine.step(state, symbol)
        return self.machine.step(state, "E")[1]

    def pattern(self, text: str | None) -> str:
        """The strongest pattern over all clauses; only clauses with an insult or threat are read."""
        text, best, done = (text or "").lower(), 0, 0
        for found in self.anchor.finditer(text):
            if found.start() < done:
                continue
            ends = CLAUSE_END.search(text, found.end())
            before = max(text.rfind(c, done, found.start()) for c in ".!?;:\n") + 1
            done = ends.start() if ends else len(text)
            best = max(best, PATTERNS.index(self.clause_pattern(text[before:done])))
        return PATTERNS[best]


def learn_stems(labelled: DataFrame, most: int = 2000) -> list[str]:
    """Word stems that mark toxic texts, from rows (text, toxic).

    Each distinct neighbour of a word counts once. A stem is kept when at least
    nine tenths of its neighbours come from toxic texts and chance would give as
    many less than once over all stems. At most ``most`` stems are returned.
    """
    def neighbours(batches):
        for batch in batches:
            rows = set()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found = LETTERS.findall((text or "").lower())
                rows.update((w, hash_of(p), int(toxic)) for p, w in zip(["", *found], found) if len(w) > 3)
            yield pd.DataFrame(list(rows), columns=["word", "beside", "toxic"])

    hash_of = lambda word: sum(ord(c) * 1_000_003 ** k for k, c in enumerate(word[:12])) & 0x7FFFFFFF
    base = labelled.agg(F.avg("toxic")).first()[0] or 0
    if not 0 < base < 1:
        return []
    pairs = labelled.select("text", "toxic").mapInPandas(neighbours, "word string, beside long, toxic int").distinct()
    words = pairs.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    stems = words.select(F.explode(F.transform(
        F.sequence(F.lit(4), F.least(F.length("word"), F.lit(10))), lambda k: F.substring("word", F.lit(1), k)))
        .alias("stem"), "bad", "n").groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    least = math.ceil(7 / -math.log10(min(base * 1.5, 0.5)))
    found = stems.where((F.col("bad") >= least) & (F.col("bad") >= 0.9 * F.col("n"))) \
        .orderBy(F.desc("bad"), F.desc(F.length("stem")), "stem").limit(most).collect()
    kept: list[str] = []
    for row in found:
        if not any(row.stem.startswith(k) for k in kept):
            kept.append(row.stem)
    return kept


@dataclass(frozen=True)
class ToxicityModel:
    """Insult stems and the probability of a toxic label for each pattern."""

    stems: tuple[str, ...]
    probability: dict


def fit(labelled: DataFrame, prior_rows: float = 5.0) -> ToxicityModel:
    """Learn stems and pattern weights from rows (text, toxic)."""
    stems = sorted({*INSULTS, *learn_stems(labelled)})
    counts = {r.pattern: r for r in _patterns(labelled, stems, "toxic").groupBy("pattern")
              .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).collect()}
    seen = lambda p, part: getattr(counts[p], part) if p in counts else 0
    return ToxicityModel(tuple(stems), {p: (seen(p, "bad") + prior_rows * PRIOR[p]) / (seen(p, "n") + prior_rows)
                                        for p in PATTERNS})


def _patterns(texts: DataFrame, stems, *keep: str) -> DataFrame:
    stems = list(stems)

    @F.pandas_udf("string")
    def pattern(text: pd.Series) -> pd.Series:
        matcher = ClauseMatcher(stems)
        return text.map(matcher.pattern)

    return texts.select(*keep, pattern("text").alias("pattern"))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows (doc_id, pattern, score) for every document."""
    weights = F.create_map(*(F.lit(x) for pair in model.probability.items() for x in pair))
    return _patterns(documents, model.stems, "doc_id").withColumn("score", weights[F.col("pattern")])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out from learning."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = table(spark, data_dir, "labels").where(~held_out).where("toxic IS NOT NULL").select("doc_id", "toxic")
    share = min(1.0, SAMPLE / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    model = fit(saved(documents.join(chosen, "doc_id").select("text", F.col("toxic").cast("int")), "labelled"))
    return score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "pattern")
