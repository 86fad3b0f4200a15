"""URL filters: explicit rules first, then an empirical-Bayes host reputation.

Labelled pages say how often a host serves unwanted text. A host with few
labels is unreliable on its own, so its rate is shrunk towards that of its
registered domain, which is shrunk towards its suffix and the whole crawl. Each
level is beta-binomial: the parent's posterior mean is the prior mean, and the
prior's weight is fitted from how much the children really differ. A page is
blocked when even the lower posterior bound of its host exceeds the limit.

Labels belong to documents, and a page takes the label of the document whose
text it shows. Lines and pairs of neighbouring lines are compared by hash, so
menus and advertisements around the text do not matter. A line that many
documents repeat counts for the first of them only, so it is compared once.

Defined results for unusual rows: a null URL, or one without ``://``, has an
empty host and path and shares the reputation of all such pages; repeated rows
and repeated page ids are judged one by one; with no labels at all every
unmatched page is allowed; extra columns are ignored.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.text import WHITE_SPACE, bind, saved, table

# Explicit rules: verdict and host/path prefix; the longest that fits wins.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

SHOWN = 0.5  # share of a document's lines that a page must hold to show the document
UNSEEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
INLINE = r"(?i)</?(?:a|b|i|u|em|strong|span|small|code|font|mark|sub|sup)(?:\s[^>]*)?>"
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&#39;": "'", "&#x27;": "'",
            "&amp;": "&"}  # the ampersand last, so nothing is decoded twice


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``; ASCII letters lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct (verdict, rule) of the longest fitting rule, or null.

    A rule fits its host and every subdomain when the path starts with the rule's path.
    """
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found)


def _shrunk(counts: DataFrame, key: str, parent_mean: Column) -> DataFrame:
    """Posterior mean and weight of each ``key`` under its parent's mean.

    The prior weight comes from the method of moments: when the children's
    rates spread no more than chance would spread them, the prior is strong.
    Children without labels tell nothing about it and get the parent's mean.
    """
    counts = counts.withColumn("parent_mean", parent_mean)
    p, n, bad = F.col("parent_mean"), F.col("n"), F.col("bad")
    chance = p * (1 - p)
    labelled = lambda value: F.sum(F.when(n > 0, value))
    spread, noise, room = labelled(n * F.pow(bad / n - p, 2)), labelled(chance), labelled((n - 1) * chance)
    extra = F.when(room > 0, (spread - noise) / room)
    weight = counts.agg(F.when(extra > 0, F.least(F.greatest(1 / extra - 1, F.lit(1.0)), F.lit(1000.0)))
                        .otherwise(1000.0)).scalar()
    return counts.withColumn("weight", weight).select(
        key, ((bad + F.col("weight") * p) / (n + F.col("weight"))).alias("mean"),
        (n + F.col("weight")).alias("strength"))


def host_reputation(outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """Rows (host, mean, strength, lower) from one row (host, bad) a page.

    ``lower`` is the posterior bound that the true rate of unwanted pages
    exceeds with the confidence of ``z`` standard deviations. ``bad`` is null for
    pages without a label; a host of such pages alone is rated by its domain,
    suffix or the whole crawl. The counts are
    reduced per host before any other step, so a host with many pages costs no more.
    """
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")) \
        .withColumn("domain", F.substring_index("host", ".", -2)) \
        .withColumn("suffix", F.substring_index("host", ".", -1))
    total = hosts.agg(F.try_divide(F.sum("bad"), F.sum("n"))).scalar()
    count = lambda *keys: hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    under = lambda level, key: level.select(key, F.col("mean").alias("above"))
    suffixes = _shrunk(count("suffix"), "suffix", total)
    domains = _shrunk(count("domain", "suffix").join(under(suffixes, "suffix"), "suffix"), "domain", F.col("above"))
    rated = _shrunk(hosts.join(under(domains, "domain"), "domain"), "host", F.col("above"))
    mean, strength = F.col("mean"), F.col("strength")
    return rated.withColumn("lower", mean - z * F.sqrt(mean * (1 - mean) / (strength + 1)))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES, limit: float = 0.3) -> DataFrame:
    """Verdict for every page: the longest fitting rule's, else by host reputation.

    ``outcomes`` has (page_id, bad) with bad 0 or 1, at most once a page.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = split.select("page_id", "host").join(outcomes.select("page_id", "bad"), "page_id", "left")
    reputation = host_reputation(judged).select("host", "mean", "lower")
    ruled = matching_rule(F.col("host"), F.col("path"), rules)
    return split.join(reputation, "host", "left").withColumn("ruled", ruled).select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce(F.col("ruled.verdict"), F.when(F.col("lower") > limit, "block").otherwise("allow")).alias("verdict"),
        F.col("mean").alias("unwanted_rate"), F.col("lower").alias("unwanted_lower_bound"))


def page_text(html: Column) -> Column:
    """The text of a page; every tag but those inside a line starts a new line."""
    text = F.regexp_replace(F.regexp_replace(html, UNSEEN, "\n"), INLINE, "")
    text = F.regexp_replace(text, "<[^>]*>", "\n")
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def line_marks(text: Column) -> Column:
    """Distinct (mark, size) of every line and every two neighbouring lines; white space counts as one space."""
    tidy = lambda line: F.trim(F.regexp_replace(line, WHITE_SPACE, " "))
    lines = F.array_remove(F.transform(F.split(F.coalesce(text, F.lit("")), "[\r\n]+"), tidy), "")
    mark = lambda *parts: F.struct(F.xxhash64(*parts).alias("mark"), sum(
        F.coalesce(F.char_length(p), F.lit(0)) for p in parts).cast("long").alias("size"))
    # the last line has no neighbour, and its pair equals the line alone
    return bind(lines, lambda held: F.array_distinct(F.flatten(F.transform(
        held, lambda line, k: F.array(mark(line), mark(line, F.get(held, k + 1)))))))


def page_outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (page_id, bad) of the pages that show a labelled document.

    ``labels`` has (doc_id, bad), once a document. Of several documents the one
    with the most text on the page counts.
    """
    known = documents.select("doc_id", line_marks(F.col("text")).alias("marks")).join(labels, "doc_id")
    whole = F.aggregate("marks", F.lit(0).cast("long"), lambda total, m: total + m["size"])
    owners = known.select("doc_id", "bad", whole.alias("whole"), F.explode("marks.mark").alias("mark")) \
        .groupBy("mark").agg(F.min(F.struct("doc_id", "whole", "bad")).alias("owner"))
    shown = pages.select("page_id", F.inline(line_marks(page_text(F.col("html"))))) \
        .join(saved(owners, "line-owners"), "mark").dropDuplicates(["page_id", "mark"])
    return shown.groupBy("page_id", "owner").agg(F.sum("size").alias("held")) \
        .where(F.col("held") >= SHOWN * F.col("owner.whole")).groupBy("page_id") \
        .agg(F.max(F.struct("held", -F.col("owner.doc_id"), F.col("owner.bad").alias("bad"))).alias("best")) \
        .select("page_id", "best.bad")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page; a page counts as unwanted if the text it shows is labelled toxic or of low quality."""
    labels = table(spark, data_dir, "labels").groupBy("doc_id") \
        .agg(F.max(F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).otherwise(0)).alias("bad"))
    pages = table(spark, data_dir, "pages")
    return filter_urls(pages, saved(page_outcomes(pages, table(spark, data_dir, "documents"), labels), "outcomes"))
