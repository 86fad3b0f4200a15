"""Corpus operators on small tables built here, against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from thermograph.llm import (archive, credentials, decontamination, language_model, mixing, near_duplicates, quality,
                             toxicity, url_reputation)
from thermograph.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, mix string"


def prose(seed: int, n: int) -> list[str]:
    """Made-up words for the tests."""
    draw = random.Random(seed)
    return ["".join(draw.choice(["ka", "lo", "mi", "tu", "re", "the", "of"]) for _ in range(3))
            for _ in range(n)]


def text(seed: int, n: int = 80) -> str:
    return " ".join(prose(seed, n))


def documents(spark, texts):
    """A table with extra columns whose names clash with those the operators use inside."""
    rows = [(i, t, "en", None if not (i or 0) % 5 else f"s{(i or 0) % 3}", len(t or ""), "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "a b c d"), (6, "a a a a a a"), (7, text(7)), (8, text(7)),
       (8, text(7)), (None, text(7)), (9, text(9, 9000)), (10, "\u00e9\u2028x " * 60)]


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD)


def counts_of(t: str | None) -> tuple:
    t = t or ""
    w = WORD.findall(t)
    windows = Counter(zip(w, w[1:], w[2:]))
    covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in t.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(covered))


def test_quality_measures(spark, odd):
    got = sorted(tuple(r)[1:6] for r in quality.judge(odd).collect())
    assert got == sorted(counts_of(t) for _, t in ODD)
    kept = quality.keep_good(odd)
    assert kept.columns == odd.columns
    assert quality.keep_good(odd.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    base = prose(1, 120)
    texts = [(i, " ".join(base[:60 + i] + ["edit"] + base[61 + i:])) for i in range(40)]  # one word changed
    texts += [(100 + i, text(100 + i)) for i in range(20)] + [(200 + i, text(100)) for i in range(5)] + [(300, None)]
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.similar_documents(documents(spark, texts)).collect()}
    owner = {}
    for i, t in texts:
        owner.setdefault(t, i)
    grams = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for t, i in owner.items() if t for w in [WORD.findall(t)]}
    links, root = defaultdict(int), {i: i for i in grams}
    pairs = [(a, b) for a in grams for b in grams if a < b and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in grams:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    assert got == {i: (root[owner[t]], links[owner[t]]) if t else (i, 0) for i, t in texts}


def test_near_duplicates_odd_rows(spark, odd):
    assert near_duplicates.similar_documents(odd).count() == len(ODD)
    kept = near_duplicates.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 7, 9, 10]
    assert near_duplicates.similar_documents(odd.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {r.id: r.root for r in connected_components(edges).collect()} == \
        {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://a/x y", "same"), (2, None, "same"), (3, "http://b/\u00e9", "\u00e9" * 900), (4, "u", None),
            (5, "u", ""), (2 ** 60, "u", "big id"), (None, "u", "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    manifest = archive.write_archives(archive.plan_records(pages), folder, file_bytes=200)
    assert manifest.count() > 1 and not list(tmp_path.glob("archives/.*"))
    got = {r.page_id: r for r in archive.read_archives(manifest, folder).collect()}
    assert len(got) == len(rows) and all(r.payload_ok for r in got.values())
    for page_id, url, html in rows:
        data = (html or "").encode()
        assert (got[page_id].url, got[page_id].payload_bytes, got[page_id].payload_digest) == \
            (url, len(data), archive.digest(data))
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {1: 2, 4: 5}
    empty = archive.write_archives(archive.plan_records(pages.limit(0)), folder)
    assert archive.read_archives(empty, folder).count() == 0


def test_toxicity_grammar():
    match = toxicity.ClauseMatcher(["idiot", "vequ"]).pattern
    assert match("You idiot.") == "aimed" and match("what an idiot") == "insult" and match("des vequaire") == "insult"
    assert match("you are not an idiot") == "softened" and match("he said idiot") == "softened"
    assert match("I will kill you") == "threat" and match("kill the process") == match("") == match(None) == "none"


def test_toxicity_learns_stems(spark):
    # made-up insult stem "zorg" with changing endings
    rows = [(" ".join(prose(i, 40) + (["zorg" + "abcdefgh"[i % 8] * 2] if i % 4 == 0 else []) + prose(i + 999, 30)),
             int(i % 4 == 0)) for i in range(400)]
    assert "zorg" in toxicity.learn_stems(spark.createDataFrame(rows, "text string, toxic int"))


def test_secret_spans(spark, odd):
    # made-up credentials
    key = "aB3" + "xY7z" * 9 + "Q"
    whole = f"AKIA{'A1' * 8} and {key}"
    assert [s[0] for s in credentials.secret_spans(whole)] == ["access", "key"]
    for sign in ("=", " = ", ": ", '="'):
        line = f"aws_access_key_id{sign}AKIA{'A1' * 8}\naws_secret_access_key{sign}{key}"
        assert [(k, line[a:b]) for k, a, b in credentials.secret_spans(line)][-1] == ("key", key)
    assert credentials.secret_spans(f"only {key}") == []
    assert credentials.secret_spans('PassWord = "abc" token: abcdef') == [("assign", 17, 30)]
    linked = "user: bob password: hunter22 https://db.example.com"
    assert [s[0] for s in credentials.secret_spans(linked)] == ["account", "assign", "endpoint"]
    assert credentials.redact(odd).exceptAll(odd).count() == 0


def test_url_rules(spark):
    urls = ["http://A.example.NET/en/x?q", "http://example.net/de", "http://b.org/fr/", "https://example.com/de/1", None,
            "no host", "http://net", "x://y.com#/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(7, 1)], "page_id long, bad int")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_reputation.filter_urls(pages, outcomes).collect()}
    assert got == {0: ("a.example.net", "/en/x", "example.net/en/"), 1: ("example.net", "/de", "net/"),
                   2: ("b.org", "/fr/", "org/fr/"), 3: ("example.com", "/de/1", "example.com/de/"), 4: ("", "", None),
                   5: ("", "", None), 6: ("net", "", None), 7: ("y.com", "", None)}
    none = url_reputation.filter_urls(pages, outcomes.limit(0)).where("rule IS NULL")
    assert {r.verdict for r in none.collect()} == {"allow"}


def test_hosts_without_labels_follow_their_domain(spark):
    hosts = [f"{h}.{d}.com" for d in ("spam", "fine") for h in "abcd" for _ in range(20)]
    hosts += ["new.spam.com", "new.fine.com"]
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int("spam" in h)) for i, h in enumerate(hosts[:-2])], "page_id long, bad int")
    got = {r.host: r.verdict for r in url_reputation.filter_urls(pages, outcomes).collect()}
    assert got == {h: "block" if "spam" in h else "allow" for h in hosts}


def test_pages_take_the_label_of_the_text_they_show(spark):
    # made-up pages and labels; page and document numbers differ on purpose
    common = text(900, 12)
    texts = {i: "\n".join([text(i, 30), common, f"{text(50 + i, 9)} & <{i}>"]) for i in range(6)}
    page = lambda t: "<nav><a href='/'>Home</a></nav><p><b>" + t.replace("&", "&amp;").replace("<", "&lt;") \
        .replace("\n", "</b><br>\n<p>") + "</p><!-- end --><footer>Imprint</footer>"
    pages = spark.createDataFrame([(5 - i, page(t)) for i, t in texts.items()] + [(90, page(common)), (91, None)],
                                  "page_id long, html string")
    labels = spark.createDataFrame([(i, int(i < 2)) for i in range(5)], "doc_id long, bad int")
    got = url_reputation.page_outcomes(pages, documents(spark, texts.items()), labels).collect()
    assert {r.page_id: r.bad for r in got} == {5: 1, 4: 1, 3: 0, 2: 0, 1: 0} and len(got) == 5


def test_mix_meets_targets(spark, odd):
    docs = documents(spark, [(i, text(i, 5 + i % 40)) for i in range(600)])
    rows = mixing.mix(docs.drop("mix"), shard_words=2000).select("source", "mix.*").collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * len(r.shards) for r in own) - own[0].target) <= 45
        assert own[0].target <= 2 * own[0].source_size and max(len(r.shards) for r in own) <= 2
    assert math.isclose(sum({r.source: r.target for r in rows}.values()), 1.5 * sum(r.size for r in rows))
    assert mixing.mix(odd).count() == len(ODD) and mixing.mixed_documents(odd.limit(0)).count() == 0


def test_language_model_sums_to_one(spark, odd):
    train = [(i, " ".join(random.Random(i).choices("a b c d e".split(), [9, 5, 3, 2, 1], k=12))) for i in range(60)]
    words = ["a", "b", "c", "d", "e", "zz"]
    asked = [(1000 + i, w) for i, w in enumerate(words)] + [(2000, "")]
    frame = documents(spark, train + asked)
    rows = {r.doc_id: r for r in language_model.score(frame, F.col("doc_id") >= 1000).collect()}
    learned = Counter(w for _, t in train for w in [*t.split(), "END"])
    total = sum(learned.values())
    base = sum(math.log10((learned[w] + 1) / (total + len(learned) + 1)) for w in ("a", "END"))
    assert (rows[1000].train_tokens, rows[1000].n_known, rows[1005].n_known) == (total, 2, 1)
    assert math.isclose(rows[1000].base_score, base)
    assert all(r.score < 0 for r in rows.values())
    # p(w | start) over all words, the end and the unknown word: divide out p(end | w)
    pairs = [(3000 + i, f"{w} {v}") for i, (w, v) in enumerate((w, v) for w in words for v in words)]
    more = {r.doc_id: r.score for r in language_model.score(documents(spark, train + asked + pairs),
                                                            F.col("doc_id") >= 1000).collect()}
    p = {t: 10 ** more[i] for i, t in asked + pairs}
    # texts of 0 and 1 words, and of 2: mass of longer texts is what remains, so sums stay below one and shrink
    assert 0 < p[""] + sum(p[w] for w in words) < 1 and sum(p.values()) < 1
    assert language_model.score(odd, F.lit(False)).count() == len(ODD)
    assert language_model.score(odd.limit(0), F.lit(False)).count() == 0


def test_decontamination(spark, odd):
    item = prose(500, 50)
    edited = item[:49] + ["changed"]
    texts = [(1, " ".join(prose(1, 300) + item + prose(2, 50))), (2, " ".join(edited)), (3, text(3, 400)),
             (4, " ".join(prose(4, 90) + item[:20])), (5, None)]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = decontamination.find_items(documents(spark, texts), items)
    start = len(WORD.findall(" ".join(prose(1, 300))))
    assert {(r.doc_id, r.item_id, r.start) for r in found.collect()} == {(1, 7, start), (2, 7, 0)}
    kept = decontamination.without_items(odd, items)
    assert kept.count() == len(ODD) and kept.columns == odd.columns
    assert decontamination.find_items(odd, items.limit(0)).count() == 0


def test_decontamination_finds_edited_ends(spark):
    texts, items = [], []
    for length, changed in ((50, 3), (50, 4), (50, 5), (25, 2)):  # similarities 0.88, 0.84, 0.80 and 0.83
        for _ in range(15):
            k = len(items)
            item = prose(1000 + k, length)
            items.append((k, " ".join(item)))
            texts.append((k, " ".join(prose(2000 + k, 40) + item[:-changed] + prose(3000 + k, 40))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_items(documents(spark, texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k in range(len(items))}


def test_pipeline_keeps_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd_dir)
        assert after.columns == docs.columns, name
        assert 0 < after.count() <= docs.count(), name


def test_secret_digest_of_no_spans(spark, tmp_path):
    documents(spark, [(1, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    row = credentials.secret_report(spark, str(tmp_path)).first()
    assert (row.n_hex, row.spans, row.base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
