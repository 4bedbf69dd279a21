"""Fingerprints of texts from their spots: short chains of content words that follow a
common word.

Articles, prepositions and the like stand all over running text but hardly in menus,
tables or lists, so the words after them are typical of what a text says. The fingerprint
holds the hash of each different chain. It grows with the text, and two of them tell what
share of their chains the texts have in common.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# The most common function words of English, German, French and Spanish.
COMMON_WORDS = frozenset(
    "the of and to a in is that it for was on with as be by are at this from "
    "der die und in den von zu das sich mit des auf für ist im nicht dem ein eine als "
    "de la le et les en des un du une que est pour par dans avec qui pas sur au "
    "el y los las se del por con no una su para es al lo".split()
)
CHAIN = 2
WORD = re.compile(r"\w+")


def chain_hashes(text: str, common: frozenset[str] = COMMON_WORDS, chain: int = CHAIN) -> np.ndarray:
    """The sorted 32-bit hashes of the text's different chains: `chain` content words after
    each common word and at the beginning, or after every word of a text without common
    ones, as in other languages. A text with fewer content words has the hash of the text
    itself instead, so that only equal ones are alike."""
    content, spots = [], {0}
    for word in WORD.findall(text.lower()):
        if word in common:
            spots.add(len(content))
        else:
            content.append(word)
    if len(spots) == 1:
        spots = range(len(content))
    chains = {" ".join(content[at : at + chain]) for at in spots if at + chain <= len(content)} or {text}
    return np.unique(np.array([xxhash.xxh32_intdigest(c.encode()) for c in chains], "<u4"))


def text_fingerprint(text: str | None, common: frozenset[str] = COMMON_WORDS, chain: int = CHAIN) -> str:
    """The fingerprint of one text, for use within a task (see `fingerprint`)."""
    return base64.b64encode(chain_hashes(text or "", common, chain).tobytes()).decode()


def fingerprint(text: Column, common: frozenset[str] = COMMON_WORDS, chain: int = CHAIN) -> Column:
    """The fingerprint of a text column, as text (base64). Equal texts have equal ones;
    NULL counts as empty."""

    @F.arrow_udf("string")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([text_fingerprint(t.as_py(), common, chain) for t in batch], pa.string())

    return of(text)


def shared_part(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """The Jaccard similarity of two sets of hashes, or 0 if it is below `least`. It can't
    exceed the ratio of their sizes, so sets of too different size are not compared."""
    few, many = sorted((len(a), len(b)))
    if not few or few < least * many:
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    similarity = both / (few + many - both)
    return similarity if similarity >= least else 0.0


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """How alike two fingerprints are, from 0 to 1: the chains that both texts hold, among
    all of either; 0 below `least`. NULL is like nothing."""

    @F.arrow_udf("double")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hashes = lambda value: np.frombuffer(base64.b64decode(value.as_py() or ""), "<u4")
        for first, second in batches:
            yield pa.array([shared_part(hashes(x), hashes(y), least) for x, y in zip(first, second)], pa.float64())

    return compare(a, b)
