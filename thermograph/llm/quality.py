"""Quality rules: a threshold table compiled into one Spark projection.

Every rule bounds one measure of a text. The measures are built-in Spark
expressions, so the whole table becomes a single projection without a shuffle.

Defined results for unusual rows: a null or empty text has no words and fails
the length rule; a ratio without a denominator is 0; repeated rows are judged
one by one; extra columns are ignored by :func:`judge` and kept by
:func:`keep_good`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.text import bind, table, unused_name, words

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "be", "are", "this", "by",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "ein", "eine", "für", "nicht", "auf", "im",
    "le", "la", "les", "des", "et", "est", "un", "une", "du", "que", "dans", "pour", "qui", "sur", "pas",
    "el", "los", "las", "de", "y", "en", "por", "con", "una", "para", "se", "su", "del", "es",
)


@dataclass(frozen=True)
class Rule:
    """Keep a text only if ``low <= measure <= high``; a missing bound is open."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("n_words", low=50),
    Rule("repeated_word_ratio", high=0.5),
    Rule("mean_word_length", low=2, high=20),
    Rule("symbol_ratio", high=0.1),
    Rule("stop_word_ratio", low=0.01),
    Rule("duplicate_line_ratio", high=0.6),
)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines")


def _repeated_words(word_list: Column) -> Column:
    """Number of words inside three-word windows that occur more than once.

    Windows are compared by 64-bit hash. Only texts that repeat one are sorted
    by (hash, position), which brings equal windows together.
    """
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(placed, lambda s: F.filter(
            s, lambda x, k: F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))))
        return F.size(F.array_distinct(F.flatten(
            F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    hashes = bind(word_list, lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))
    return F.when(F.size(word_list) > 3, bind(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)


def with_measures(frame: DataFrame, text: str, name: str) -> DataFrame:
    """Add a struct column ``name`` with every measure that rules may bound."""
    body, m = F.coalesce(F.col(text), F.lit("")), F.col(name)
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(0.0)
    frame = frame.withColumn(name, F.struct(words(F.col(text)).alias("words"), lines.alias("lines")))
    frame = frame.withColumn(name, F.struct(
        F.size(m["words"]).cast("long").alias("n_words"),
        F.char_length(F.array_join(m["words"], "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size(m["lines"]) - F.size(F.array_distinct(m["lines"]))).cast("long").alias("n_dup_lines"),
        _repeated_words(m["words"]).cast("long").alias("n_repeat_words"),
        F.size(F.filter(m["words"], lambda x: x.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size(m["lines"]).cast("long").alias("n_lines")))
    return frame.withColumn(name, F.struct(
        *(m[c].alias(c) for c in COUNTS),
        share(m["word_chars"], m["n_words"]).alias("mean_word_length"),
        share(m["n_symbols"], m["n_words"]).alias("symbol_ratio"),
        share(m["n_stop_words"], m["n_words"]).alias("stop_word_ratio"),
        share(m["n_dup_lines"], m["n_lines"]).alias("duplicate_line_ratio"),
        share(m["n_repeat_words"], m["n_words"]).alias("repeated_word_ratio")))


def passes(measures: Column, rules=RULES) -> Column:
    """The threshold table as one boolean expression over the measures."""
    verdict = F.lit(True)
    for rule in rules:
        value = measures[rule.measure]
        if rule.low is not None:
            verdict &= value >= rule.low
        if rule.high is not None:
            verdict &= value <= rule.high
    return verdict


def judge(documents: DataFrame, rules=RULES) -> DataFrame:
    """One row per document: its measures and whether every rule holds."""
    measured = with_measures(documents.select("doc_id", "text"), "text", "measures")
    m = F.col("measures")
    return measured.select("doc_id", "measures.*", passes(m, rules).alias("kept"))


def keep_good(documents: DataFrame, rules=RULES) -> DataFrame:
    """The documents that every rule accepts, with all their columns."""
    name = unused_name(documents, "measures")
    return with_measures(documents, "text", name).where(passes(F.col(name), rules)).drop(name)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document; ``base_failed`` tells short and repetitive texts apart from the rest."""
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (F.col("kept") & ~base_failed).alias("kept"),
        "mean_word_length", "symbol_ratio", "stop_word_ratio", "duplicate_line_ratio")
