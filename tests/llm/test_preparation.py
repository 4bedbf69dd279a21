"""Sharding, tokenising, packing, page extraction, URL and quality filters."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from conftest import plan_text
from corpus import SCHEMA, documents, frame, passage
from lendlake.llm import bpe, packing, pages, quality, sharding, urls

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_BPE, WORD_BPE = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "word_bpe_49k.json")
# Made up for the tests, as is the page below.
ODD_TEXTS = [
    "", " ", "a  b", "a\n  b\t\tc ", " x", "x\n", "a<|endoftext|>b <|endoftext|>", "aaaaaaaaaa aaaa", "don't we're I'LL", "日本語 🙂🙂",
    "12345 678", "\x1c a\x1cb", "x​z 　y", "a\r\nb", "----------------", "İi. Å.", "<|STARTOFTEXT|> <|startoftext|>.", None,
]


def random_texts(n: int = 1_500) -> list[str]:
    rng = random.Random(9)
    letters = "aeiouAEI \n\tst'rnl.,!🙂éÉß1290-=<|>́"
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 90))) for _ in range(n)]


def test_shards_are_even_and_mixed(spark):
    rows = [(i, str(i) if i % 5 else None, "en", f"s{0 if i % 2 else i % 11}" if i % 13 else None, 0, None) for i in range(3_000)]
    rows += rows[:7]
    placed = sharding.interleaved_shards(frame(spark, rows), 7)
    assert "EvalPython" not in plan_text(placed)
    found = placed.collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.size == len(rows[r.doc_id][1] or "") + 8 and r.text_crc32 == zlib.crc32((rows[r.doc_id][1] or "").encode())
    assert len(slots) == 7 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    mixture = Counter((r.shard, r.source) for r in found)
    for source, n in Counter(r[3] for r in rows).items():
        assert all(abs(mixture[shard, source] - n / 7) <= 2 for shard in slots)


def test_sources_of_one_row_spread_over_shards(spark):
    rows = [(i, str(i), "en", f"site{i}" if i % 3 == 0 else f"s{i % 2}", 0, None) for i in range(6_000)]
    found = sharding.interleaved_shards(frame(spark, rows), 8).collect()
    single = Counter(r.shard for r in found if r.source.startswith("site"))
    large = Counter((r.shard, r.source) for r in found if not r.source.startswith("site"))
    assert all(abs(single[shard] - 250) < 75 for shard in range(8))
    assert all(abs(large[shard, source] - 250) < 75 for shard in range(8) for source in ("s0", "s1"))


def test_byte_bpe_equals_the_library(spark):
    tokenizer, own = Tokenizer.from_file(BYTE_BPE), bpe.ByteBpe(BYTE_BPE)
    texts = [*ODD_TEXTS, *random_texts(), *(r[1] for r in documents())]
    for text, ids in zip(texts, own.encode_batch(texts)):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, np.int32).tolist() == want, text
        assert own.decode(want) == tokenizer.decode(want, skip_special_tokens=False)
    rows = frame(spark)
    ids = rows.select("text", bpe.encode(rows.text, BYTE_BPE).alias("ids"))
    assert all(r.back == (r.text or "") for r in ids.select("text", bpe.decode(ids.ids, BYTE_BPE).alias("back")).collect())


def test_word_ids_equal_the_library():
    tokenizer, own = Tokenizer.from_file(WORD_BPE), packing.WordIds(WORD_BPE)
    for text in [*ODD_TEXTS, *random_texts()]:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(own.of_text(text), "<u4").tolist() == [*want, 0], text


def test_packing_fills_sequences(spark):
    rows = documents(n=400)
    found = packing.packed_texts(frame(spark, rows), WORD_BPE, capacity=256).collect()
    own = packing.WordIds(WORD_BPE)
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = own.of_text(text)
        want.update((doc_id, n, at // 4, len(ids[at : at + 1024]) // 4, zlib.crc32(ids[at : at + 1024])) for n, at in enumerate(range(0, len(ids), 1024)))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == want
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert len(sequences) <= 1.02 * packing.sequences_needed(np.array([r.length for r in found]), 256) + 1
    assert packing.packed_texts(spark.createDataFrame([], SCHEMA), WORD_BPE).count() == 0


def test_bound_never_exceeds_a_packing():
    rng = random.Random(3)
    for _ in range(200):
        lengths = np.array(sorted((rng.randint(1, 50) for _ in range(rng.randint(1, 40))), reverse=True))
        assert packing.sequences_needed(lengths, 50) <= packing.best_fit(lengths, 50).max() + 1
    assert packing.sequences_needed(np.array([26] * 9), 50) == 9
    assert packing.sequences_needed(np.array([17] * 9), 50) == 5


ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- ad --><div class="top ad">Buy</div>
<article><h1>Head &amp; tail</h1><p>One <b>bo</b>ld<br>line&nbsp;here <p>Two &lt;3<div class="share">Share</div>
<form><p>Name</p></form><section id="comments"><p>Nice!</p></section></article><footer>&copy; me</footer>"""


def test_main_text_of_pages(spark):
    menu = " ".join(f"menu{i}" for i in range(30))
    rows = [(1, "http://a.b/1", ARTICLE), (2, None, None), (3, "http://a.b/3", ""), (4, "x", "<p>Plain text &amp"), (5, "x", "<nav>only</nav>")]
    rows += [(10 + i, f"http://h.i/{i}", f"<div>{menu}</div><p>Own words {' '.join(f'w{i}x{k}' for k in range(9))}</p>") for i in range(3)]
    rows += [(20, "http://other.i/", f"<div>{menu}</div>")]
    got = {r.page_id: r.text for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "Head & tail\nOne bold line here\nTwo <3"
    assert (got[2], got[3], got[4], got[5]) == ("", "", "Plain text &", "")
    assert all("menu" not in got[10 + i] and got[10 + i].endswith(f"w{i}x8") for i in range(3))
    assert got[20] == menu  # nothing on its own host repeats it


@pytest.mark.parametrize(
    "html,text",
    [
        ('<article class="post has-comments"><p>One.</p></article>', "One."),
        ('<div class="page no-sidebar"><article>One.</article></div>', "One."),
        ('<div class="widget"><main>One.</main></div>', "One."),
        ('<article><p>One.</p><ul><li class="share">Share<li>Two</ul><p>Three.</p></article>', "One.\nTwo\nThree."),
        ("<article><p>One.</p><aside>Advert<p>Two.</p></article><footer>x</footer>", "One.\nTwo."),
        ('<article><div class="related-work">One.</div><p class="ad-hoc">Two.</p></article>', "One.\nTwo."),
        ("<main><p>A long text of its own.</p><article>Teaser</article></main>", "A long text of its own.\nTeaser"),
        ('<main><article>One.</article><section class="comments"><article>Not me</article></section></main>', "One."),
        ('<article>One.<article class="comment">x</article><div class="cookie-banner">y</div><div id="comments-area">z</div></article>', "One."),
        ("<div>" * 3_000 + "deep", "deep"),
    ],
)
def test_articles_are_kept_whole(html, text):
    """Pages made up for the test: marks that only look like boilerplate, and open elements."""
    assert "\n".join(pages.page_blocks(html)[0]) == text


def test_page_that_repeats_itself_keeps_its_text(spark):
    words = " ".join(f"word{i}" for i in range(40))
    rows = [(1, "http://h.i/1", f"<p>{words}</p><p>{words}</p>"), (2, "http://h.i/2", "<p>Other</p>")]
    got = {r.page_id: r.text for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: f"{words}\n{words}", 2: "Other"}


@pytest.mark.parametrize("large_host", [pages.LARGE_HOST, 700, 0])
def test_all_pages_of_a_host_tell_what_it_repeats(spark, monkeypatch, large_host):
    """Pages made up for the test: one menu on marked and unmarked pages, and one article
    that two pages mark and a third copies without a mark."""
    monkeypatch.setattr(pages, "LARGE_HOST", large_host)
    menu, article = (" ".join(f"{word}{i}" for i in range(40)) for word in ("menu", "news"))
    marked = f"<div>{menu}</div><article>{article}</article>"
    rows = [(1, "http://h.i/1", marked), (2, "http://h.i/2", marked), (3, "http://h.i/3", f"<div>{menu}</div><p>Own words</p>")]
    rows += [(4, "http://h.i/4", f"<p>{article}</p>"), (5, "http://other.i/", marked)]
    found = pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    got = {r.page_id: (r.text, r.n_repeated) for r in found}
    assert got == {1: (article, 40), 2: (article, 40), 3: ("Own words", 40), 4: (article, 0), 5: (article, 0)}


def test_texts_of_large_hosts_stay_where_they_are_stored(spark, monkeypatch):
    """Pages made up for the test: only the places of repeated words move to the texts."""
    monkeypatch.setattr(pages, "LARGE_HOST", 0)
    rows = [(i, "http://h.i/", "<p>" + " ".join(f"w{k}" for k in range(30 + i)) + "</p>") for i in range(3)]
    found = pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.n_repeated for r in found.collect()} == {0: 30, 1: 31, 2: 31}
    assert "Bucketed: true" in found._jdf.queryExecution().executedPlan().toString()


def test_repeated_words_by_brute_force():
    rng = np.random.default_rng(4)
    shared = rng.integers(0, 5, 60).astype(np.uint64)
    # Made-up streams of few different tokens that share stretches of several lengths.
    streams = [np.concatenate([rng.integers(0, 5, n), shared[a:b]]).astype(np.uint64) for n, a, b in [(9, 0, 60), (0, 5, 30), (40, 7, 31), (3, 20, 50), (0, 0, 0)]]
    strings = Counter(s[i : i + pages.TOKENS].tobytes() for s in streams for i in range(len(s) - pages.TOKENS + 1))
    for stream, got in zip(streams, pages.repeated_words(streams), strict=True):
        want = np.zeros(len(stream), bool)
        for i in range(len(stream) - pages.TOKENS + 1):
            want[i : i + pages.TOKENS] |= strings[stream[i : i + pages.TOKENS].tobytes()] > 1
        assert (got == want).all()


def test_url_rules_and_templates(spark):
    cases = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://a.net/de/1": ("a.net", "/de/1", "net/", "block"),
        "http://anet/de/": ("anet", "/de/", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.org/fr/x#y/z": ("a.org", "/fr/x", "org/fr/", "allow"),
        "example.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url) for i, url in enumerate(cases)]
    judged = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"))
    assert "EvalPython" not in plan_text(judged)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert got == dict(enumerate(cases.values()))


def test_templates_follow_the_labels(spark):
    """Labels made up for the test: one section of a host is bad, the other good."""
    rows = [(i, f"http://h.xyz/{'spam' if i % 2 else 'news'}/{i}", None if i % 5 else i % 2 == 0) for i in range(200)]
    pages_ = spark.createDataFrame(rows, "page_id long, url string, good boolean")
    got = urls.judge_urls(pages_, rules=(), good=pages_.good).collect()
    assert all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in got)


def test_rule_counts_by_brute_force():
    for _, text, *_ in [*documents(), (0, "a b c d e\n\na b c d e\n \nx # $% a b c d e", 0)]:
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        want = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert quality.count_text(text)[:5] == want


def test_forest_tells_junk_on_unseen_rows(spark):
    """Clean texts, and texts full of symbols or shouting, made up for the test."""
    rng = random.Random(6)
    texts = []
    for i in range(1_200):
        text = passage(rng, rng.randint(3, 8))
        bad = i % 8 == 0
        texts.append((i, (text.replace(" ", "*** ") if i % 16 else text.upper().replace(" ", "!! ")) if bad else text, "en", "s", 0, None))
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 8 != 0)) for i in range(600)] + [(None, 1), (7, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good_documents(docs, labels).collect()}
    unseen = range(600, 1_200)
    assert all(i in kept for i in unseen if i % 8) and sum(i in kept for i in unseen if i % 8 == 0) <= 3
    assert quality.keep_good_documents(docs, labels.limit(0)).count() == 1_200


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_stages(spark, folder):
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns and 0 < docs.count() <= before
    packed = corpus_pipeline.run(spark, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
