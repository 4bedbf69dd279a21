"""Near-duplicate, passage and byte-string removal against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from corpus import SCHEMA, documents, frame, groups, passage
from lendlake.llm import sentences, simhash, suffixes, vectors


def near_copies(n: int = 120) -> list[tuple]:
    """Rows of SCHEMA with one text in many versions that differ in one or two places."""
    rng = random.Random(8)
    text = passage(rng, 12)
    versions = []
    for _ in range(n):
        version = text
        for at in rng.sample(range(len(text)), rng.choice([1, 2])):
            version = version[:at] + rng.choice("%&/()=") + version[at + rng.choice([0, 1]) :]
        versions.append(version)
    return [(i, v, "en", "s", len(v), None) for i, v in enumerate([*versions, versions[0], passage(rng)])]


@pytest.mark.parametrize("rows,large_bucket", [(documents(), 512), (documents(), 1), (near_copies(), 1), (near_copies(), 20)])
def test_repeated_strings_are_cut_as_by_brute_force(spark, monkeypatch, rows, large_bucket):
    monkeypatch.setattr(suffixes, "LARGE_BUCKET", large_bucket)
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = Counter()
    for row, t in zip(rows, texts):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        spans = sum(1 for i in range(len(t)) if gone[i] and (i == 0 or not gone[i - 1]))
        want[row[0], len(t), spans, bytes(b for b, g in zip(t, gone) if not g)] += 1
    got = suffixes.without_repeated_strings(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_spans, bytes(r.kept)) for r in got) == want


def test_two_stage_order_is_suffix_order():
    rng = random.Random(2)
    for _ in range(60):
        length, letters = rng.choice([8, 13, 40]), rng.choice(["a", "ab", "abcd"])
        texts = ["".join(rng.choice(letters) for _ in range(rng.randint(length, 90))) for _ in range(5)]
        texts.append(texts[0])
        raw = np.frombuffer("".join(texts).encode(), np.uint8)
        stops = np.cumsum([len(t) for t in texts])
        starts = stops - [len(t) for t in texts]
        order = suffixes.suffix_order(raw, starts, stops - length + 1, stops, length)
        strings = [raw[i : i + length].tobytes() for i in order]
        # Equal strings must be neighbours.
        assert sum(a != b for a, b in zip(strings, strings[1:])) == len(set(strings)) - 1


def brute_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark):
    rows = documents()
    prints = {r[0]: brute_fingerprint(r[1]) for r in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = groups(prints, links)
    got = simhash.near_duplicates(frame(spark)).collect()
    assert len(got) == len(rows)
    assert all(r.fingerprint % (1 << 64) == prints[r.doc_id] and r.component_id == want[r.doc_id] for r in got)
    kept = simhash.keep_one_of_each_group(frame(spark))
    assert kept.columns == frame(spark).columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_anchors_find_every_close_pair(spark):
    """Random fingerprints with neighbours at 0 to 4 bits, made up for the test."""
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(150)]
    for p in prints[:150]:
        prints += [p ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 3, 4)]
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in set(prints)]
    links = [(r.a, r.b) for r in simhash.fingerprint_links(spark.createDataFrame(signed, "print long"), 2).collect()]
    near = [(a[0], b[0]) for a, b in combinations(signed, 2) if ((a[0] ^ b[0]) % (1 << 64)).bit_count() <= 2]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in links)
    assert groups([s[0] for s in signed], links) == groups([s[0] for s in signed], near)


def test_large_anchor_groups_are_split(monkeypatch):
    """Fingerprints that agree in the bits of one anchor, made up for the test."""
    rng = random.Random(6)
    prints = list({rng.getrandbits(18) << 46 | 1 << rng.randrange(46) for _ in range(2_500)})
    prints += [p ^ (1 << rng.randrange(64)) for p in prints[:300]]
    prints = list(set(prints))
    array = np.array(prints, np.uint64)
    link = lambda found: groups(prints, [(int(a), int(b)) for x, y in found for a, b in zip(x, y)])
    assert link(simhash.split_forest(array, 2)) == link(simhash.forest(array, 2))


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(7)
    one, two, three = passage(rng), passage(rng), passage(rng)
    made = [(5, one), (5, one), (5, two), (6, two), (None, three), (None, three), (8, three), (9, one), (None, None), (None, "")]
    kept = simhash.keep_one_of_each_group(frame(spark, [(i, t, "en", "s", 0, None) for i, t in made])).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(5, one), (5, two), (8, three), (0, "")])


def test_shared_passages_stay_once(spark):
    rows = documents()
    rng = random.Random(8)
    shared = passage(rng, 7)
    rows += [(900 + i, f"{passage(rng, 2)} {shared} {passage(rng, 2)}", "en", "s", 0, None) for i in range(4)]
    rows += [(None, shared, "en", "s", 0, None)]
    got = sentences.without_repeated_passages(frame(spark, rows))
    assert got.columns == frame(spark).columns
    texts = {r.doc_id: r.text for r in got.collect()}
    assert [shared in texts[900 + i] for i in range(4)] == [True, False, False, False]
    assert all(not any(s in texts[901 + i] for s in shared.split(". ")) for i in range(3))
    assert texts[None] == shared
    before = {r[0]: r[1] for r in rows}
    # Texts that share nothing are left alone.
    alone = [i for i in range(3, 60)]
    assert all(texts[i] == before[i] for i in alone)


def test_passages_shared_in_mid_sentence_stay_once(spark):
    """Word sequences without full stops, made up for the test."""
    rng = random.Random(12)
    words = lambda n: [f"{rng.choice('bdfgklmnprst')}{rng.randrange(100_000)}" for _ in range(n)]
    rows, shared = [], {}
    for length in range(51, 81):
        passage_words = words(length)
        for offset in (3, 11, 24, 38):
            shared[len(rows)] = passage_words
            rows.append((len(rows), " ".join(words(offset) + passage_words + words(30 - offset % 7)), "en", "s", 0, None))
    texts = {r.doc_id: r.text for r in sentences.without_repeated_passages(frame(spark, rows)).collect()}
    for doc_id, text, *_ in rows:
        own = set(text.split()) - set(shared[doc_id])
        left = texts[doc_id].split()
        assert own <= set(left)
        if doc_id % 4 == 0:
            assert texts[doc_id] == text
        else:
            assert len(left) - len(own) <= 2 * sentences.REACH


def test_runs_are_whole_units_and_any_long_shared_stretch_holds_one():
    """Sentences of 1 to 40 words around a shared stretch, made up for the test."""
    rng = random.Random(13)
    words = lambda n: [f"w{rng.randrange(10**6)}" + "." * (rng.random() < rng.choice((0.02, 0.1, 0.3))) for _ in range(n)]
    for _ in range(400):
        shared = words(sentences.MIN_WORDS + 3 * sentences.REACH)
        texts = [words(rng.randrange(40)) + shared + words(rng.randrange(40)) for _ in range(2)]
        found = []
        for text in texts:
            start, length, key = sentences.runs(" ".join(text))
            ends = {0, len(text)} | {i for i, word in enumerate(text, 1) if word[-1] == "."}
            assert length.min() >= sentences.MIN_WORDS and length.max() < sentences.MIN_WORDS + sentences.REACH
            places = set(start.tolist()) | set((start + length).tolist())
            # Every sentence that is far enough from one end of the text begins a run or ends one.
            assert ends <= places or len(text) < 2 * sentences.MIN_WORDS
            found.append({k: text[s : s + n] for s, n, k in zip(start.tolist(), length.tolist(), key.tolist())})
        common = found[0].keys() & found[1].keys()
        assert common and all(found[0][k] == found[1][k] for k in common)


def brute_force(rows):
    """Each text without the words of runs whose words occur at an earlier place; runs are
    compared as words, not by hash."""
    first, again = {}, {}
    for doc_id, text in sorted(rows):
        words = text.split()
        for start, length, _ in zip(*sentences.runs(text)):
            run = tuple(words[start : start + length])
            if first.setdefault(run, (doc_id, start)) != (doc_id, start):
                again.setdefault(doc_id, set()).update(range(start, start + length))
    return {i: [w for at, w in enumerate(t.split()) if at not in again.get(i, ())] for i, t in rows}


def test_passages_go_as_by_brute_force(spark):
    rng = random.Random(14)
    pool = [passage(rng, rng.randint(1, 7)) for _ in range(12)]
    rows = [(i, " ".join(rng.choice(pool) if rng.random() < 0.4 else passage(rng, 2) for _ in range(6))) for i in range(80)]
    rows += [(80, rows[3][1]), (81, " ".join(["so"] * 90)), (82, "One. " * 60), (83, pool[0] + "\n" + pool[0])]
    got = sentences.without_repeated_passages(frame(spark, [(i, t, "en", "s", 0, None) for i, t in rows])).collect()
    assert {r.doc_id: r.text.split() for r in got} == brute_force(rows)


def test_large_cells_are_compared_in_bounded_steps(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LARGE_CELL", 40)
    rows = [(1, i, b"") for i in range(400)] + [(2, i, b"") for i in range(30)]
    steps = {}
    for r in vectors.bounded_cells(spark.createDataFrame(rows, "cell long, id long, raw binary")).collect():
        steps.setdefault(r.cell, set()).add(r.id)
    assert steps.pop(2) == set(range(30))
    assert max(map(len, steps.values())) < 80
    assert {pair for ids in steps.values() for pair in combinations(sorted(ids), 2)} == set(combinations(range(400), 2))


@pytest.mark.parametrize("large_cell", [8_192, 16])
def test_vectors_link_as_by_brute_force(spark, monkeypatch, large_cell):
    """Random vectors with close neighbours, copies and odd rows, made up for the test."""
    monkeypatch.setattr(vectors, "LARGE_CELL", large_cell)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(80, 24))
    near = base[:40] + rng.normal(size=(40, 24)) * 0.1
    hub = base[0] + rng.normal(size=(60, 24)) * 0.08
    every = [v.tolist() for v in (*base, *near, *hub, base[3], base[3])]
    rows = [(i, v, i % 80 % 3 if i < 120 else 0) for i, v in enumerate(every)]
    rows += [(500, None, 1), (501, [0.0] * 24, 1), (502, [float("nan")] * 24, 1), (503, every[0], None), (504, [None] * 24, 1), (505, [1.0, 2.0], 1), (506, [], 1)]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and (i < 500 or i == 505)}
    label = {i: x for i, _, x in rows}
    links = [
        (a, b) for a, b in combinations(usable, 2)
        if label[a] == label[b] and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= 0.98
    ]
    degree, want = Counter(i for link in links for i in link), groups([r[0] for r in rows], links)
    got = vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert len(got) == len(rows) and len(links) > 300
    assert all((r.n_links, r.component_id, r.kept) == (degree[r.vec_id], want[r.vec_id], want[r.vec_id] == r.vec_id) for r in got)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).count() == 0
    assert sentences.without_repeated_passages(empty).count() == 0
    assert suffixes.without_repeated_strings(empty).count() == 0
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
