"""Small made-up texts with copies, shared passages and odd rows for the tests."""

from __future__ import annotations

import random

WORDS = "amber basil cedar delta ember flint grove haven islet jolly karst lemon maple noble ocean pearl quill raven sable tulip".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, note string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(100)) for _ in range(words)).capitalize() + "."


def passage(rng: random.Random, sentences: int = 6) -> str:
    return " ".join(sentence(rng, rng.randint(8, 16)) for _ in range(sentences))


def documents(seed: int = 3, n: int = 60) -> list[tuple]:
    """Rows of SCHEMA: ordinary texts, exact and near copies, passages that several
    texts share, NULL, empty and blank texts, a long one, runs of one letter, and a
    repeated row."""
    rng = random.Random(seed)
    shared = passage(rng)
    texts: list[str | None] = [passage(rng, rng.randint(2, 9)) for _ in range(n)]
    texts += [texts[0]] * 5 + [texts[1].replace("a", "e", 1), texts[2] + " Coda."]
    texts += [f"{passage(rng, 3)} {shared} {passage(rng, 2)}" for _ in range(6)]
    texts += [None, "", "  \n\t ", "a", "a" * 900, "ab" * 400, "é🙂" * 150, "a  b\n\n c ", "\n".join(passage(rng) for _ in range(80))]
    rows = [(i, t, "en", f"src{i % 7 if i % 3 else 0}", len(t or ""), None) for i, t in enumerate(texts)]
    return [*rows, rows[4]]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)


def groups(nodes, links) -> dict:
    """The smallest node that links reach from each node, by brute force."""
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found
