"""Fingerprints, word differences between sources and ranked search against brute force,
and the results of the query functions on a small table."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus import documents, frame
from lendlake.llm import divergence, pages, search, sharding, simhash, spots, suffixes, urls

LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS_AND_DIGITS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Terms of 7 to 25 bytes that share their beginnings, made up for the test.
ALIKE = " ".join(f"{'interpolation' * 2}"[:n] + x for n in (7, 8, 9, 15, 16, 17, 24) for x in ("", "a", "é", "aa"))


def terms(pattern: re.Pattern, text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in pattern.findall(text or "")]


def corpus_rows() -> list[tuple]:
    rows = documents() + [(900 + i, f"{ALIKE} Ümlaut ÜMLAUT", None if i % 2 else "de", None if i % 3 else "x", 0, None) for i in range(7)]
    return [*rows, (950, "12 34 .", "fr", "numbers", 0, None), (951, None, "fr", "other", 0, None)]


def test_source_divergence(spark):
    rows, least, top = corpus_rows(), 3, 5
    counts: dict[tuple, Counter] = {}
    df: dict[str, Counter] = {}
    for _, text, lang, source, *_ in rows:
        found = terms(LETTERS, text)
        counts.setdefault((lang or "", source or ""), Counter()).update(found)
        df.setdefault(lang or "", Counter()).update(set(found))
    want = set()
    for lang in df:
        kept = [t for t, n in df[lang].items() if n >= least]
        groups = {s: counts[x, s] for x, s in counts if x == lang}
        whole = sum((Counter(c) for c in groups.values()), Counter())
        share = {
            s: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept} for s, c in [*groups.items(), (None, whole)]
        }
        for s, c in groups.items():
            pairs = sorted((-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in groups if o != s)
            more = sorted((share[None][t] - share[s][t], t.encode()) for t in kept if c[t] and share[s][t] > share[None][t])
            for part, found in (("pair", pairs), ("term", more[:top])):
                want |= {(lang, s, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(found)}
    got = divergence.source_divergence(frame(spark, rows), least, top).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_many_sources_are_compared_in_parts(spark, monkeypatch):
    rows = corpus_rows()
    want = {tuple(r) for r in divergence.source_divergence(frame(spark, rows), 3).collect()}
    monkeypatch.setattr(divergence, "SOURCES", 2)
    monkeypatch.setattr(divergence, "TERMS", 50)
    assert {tuple(r) for r in divergence.source_divergence(frame(spark, rows), 3).collect()} == want


@pytest.mark.parametrize("leaf,levels,queries", [(256, 200, 2_000), (2, 200, 3), (3, 2, 2_000)])
def test_ranked_search(spark, monkeypatch, leaf, levels, queries):
    for name, value in {"LEAF": leaf, "LEVELS": levels, "QUERIES": queries}.items():
        monkeypatch.setattr(search, name, value)
    rows = corpus_rows()
    asked = [(1, rows[2][1]), (2, f"{rows[3][1][:90]} {rows[3][1][:90]}"), (3, None), (4, "unheard-of"), (5, ALIKE), (6, "A a"), (7, " ".join(t[1] or "" for t in rows[:40]))]
    docs = [(r[0], Counter(terms(LETTERS_AND_DIGITS, r[1]))) for r in rows]
    docs = [(i, c, c.total()) for i, c in docs if c]
    n_all, df = sum(n for *_, n in docs), Counter(t for _, c, _ in docs for t in c)
    want = []
    for item, text in asked:
        found = []
        for doc_id, c, n in docs:
            m = 75 + 25 * n * len(docs) // n_all
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(LETTERS_AND_DIGITS, text) if c[t])
            found += [(-score, doc_id)] if score else []
        want += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:20])]
    got = search.ranked_documents(spark.createDataFrame(asked, "item_id long, text string"), frame(spark, rows)).collect()
    assert sorted(tuple(r) for r in got) == want


def test_fingerprints_tell_texts_apart(spark):
    rows = documents()
    texts = {r[0]: r[1] or "" for r in rows}
    prints = {r.doc_id: r.f for r in frame(spark, rows).select("doc_id", spots.fingerprint(F.col("text")).alias("f")).collect()}
    assert all((prints[a] == prints[b]) == (texts[a] == texts[b]) for a in prints for b in prints if len(texts[a].split()) > 3)
    text = "the quick brown fox of old runs to a far green hill and the lake"
    pairs = [(text, text), (text, text.replace("green", "grey")), (text, "nothing alike here at all"), ("", ""), (None, "")]
    made = spark.createDataFrame(pairs, "a string, b string").select(*[spots.fingerprint(F.col(c)).alias(c) for c in "ab"])
    got = [tuple(r) for r in made.select(spots.likeness(F.col("a"), F.col("b")), spots.likeness(F.col("a"), F.col("b"), 0.8)).collect()]
    # The text has three chains, and one of them holds the changed word.
    assert got[0] == (1.0, 1.0) and 0.3 < got[1][0] < 1 and got[1][1] == 0.0 and got[2:] == [(0.0, 0.0), (1.0, 1.0), (1.0, 1.0)]


def test_results_of_the_query_functions(spark, tmp_path):
    rows = corpus_rows()
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    root = str(tmp_path)
    shards = sharding.sharded_documents(spark, root).collect()
    assert len(shards) == len(rows) and {r.law for r in shards} <= {"bytes", "rows", "key"} and all(0 <= r.shard < 24 for r in shards)
    assert all((r.grown_shard is None) == (r.law != "key") for r in shards)
    cut = {r.doc_id: r for r in suffixes.cut_documents(spark, root).collect()}
    whole = next(r for r in rows if r[1] and r[0] in cut and not cut[r[0]].n_removed)
    assert cut[whole[0]].kept_sha256 == hashlib.sha256(whole[1].encode()).hexdigest() and cut[whole[0]].n_bytes == len(whole[1].encode())
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in simhash.linked_documents(spark, root).collect())


def test_empty_tables_and_clashing_names(spark):
    empty = frame(spark, [])
    assert divergence.source_divergence(empty).count() == 0
    asked = spark.createDataFrame([(1, "amber")], "item_id long, text string")
    assert search.ranked_documents(asked, empty).count() == search.ranked_documents(asked.limit(0), frame(spark)).count() == 0
    assert sharding.interleaved_shards(empty, 3).count() == 0
    assert pages.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
    named = frame(spark).selectExpr("*", "1 AS n", "'x' AS term", "2 AS score", "3 AS terms", "4 AS place", "5 AS rank")
    assert divergence.source_divergence(named, 3).count() == divergence.source_divergence(frame(spark), 3).count()
    assert search.ranked_documents(asked, named).count() == search.ranked_documents(asked, frame(spark)).count()
