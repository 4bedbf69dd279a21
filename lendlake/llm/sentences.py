"""Removing passages that repeat across the corpus, by runs of consecutive sentences.

A text is a sequence of units: its sentences and lines. Sentences of more than REACH
words are cut into several units, at places that the neighbouring words decide: of any
REACH neighbouring gaps between words of the sentence, the one whose two words have the
smallest hash. Texts that share a stretch of words so share its units, even where it
begins and ends in mid-sentence at other offsets.

The fewest consecutive units that hold MIN_WORDS words, counted forward and backward from
every border between units, are its runs. They have fewer than MIN_WORDS + REACH words, and
any MIN_WORDS + 3 * REACH shared words hold a whole one.

Runs are hashed and joined over the whole corpus. The first place of each run, by doc_id
and position, is kept; every unit that lies in any other place of a repeated run is
removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.anchors import BASE, PLACE_BITS, powers, scattered
from lendlake.llm.tables import table, unused
from lendlake.session import stored_copy

WORD = re.compile(r"\S+\s*")
MIN_WORDS = 25
REACH = 8
# A run's place: its first word, its length, and some bits of its text's hash, which tell
# rows apart that share a doc_id.
LENGTH_BITS, TEXT_BITS = 6, 20
# Runs that a task holds before it passes them on.
RUNS_AT_ONCE = 1 << 16


def sentence_borders(text: str) -> tuple[list[str], np.ndarray]:
    """The words of a text, and the places among them where a sentence or line starts
    or the text ends."""
    words, lines = [], [0]
    for line in text.split("\n"):
        words += line.split()
        lines.append(len(words))
    stops = [at for at, word in enumerate(words, 1) if word[-1] in ".!?"]
    return words, np.unique(np.array(lines + stops, np.int64))


def word_borders(hashes: np.ndarray, sentences: np.ndarray) -> np.ndarray:
    """The place with the smallest hash of its two words in any REACH neighbouring gaps
    between words of one sentence."""
    pairs = scattered(hashes[:-1] * np.uint64(BASE) + hashes[1:])
    if len(pairs) < REACH:
        return np.zeros(0, np.int64)
    order = (pairs >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(1, len(hashes), dtype=np.uint64)
    least = order[: len(order) - REACH + 1]
    for ahead in range(1, REACH):
        least = np.minimum(least, order[ahead : len(least) + ahead])
    # No sentence may end within the stretch of gaps.
    gaps = np.arange(1, len(least) + 1)
    within = np.searchsorted(sentences, gaps) == np.searchsorted(sentences, gaps + REACH)
    return np.unique((least[within] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64))


def runs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length in words and hash of every run of a text; how words are spaced
    is ignored."""
    words, sentences = sentence_borders(text)
    n = len(words)
    if n < MIN_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
    units = np.union1d(sentences, word_borders(hashes, sentences))
    first, last = units[units <= n - MIN_WORDS], units[units >= MIN_WORDS]
    start = np.concatenate([first, units[np.searchsorted(units, last - MIN_WORDS, "right") - 1]])
    end = np.concatenate([units[np.searchsorted(units, first + MIN_WORDS)], last])
    start, length = np.divmod(np.unique(start << LENGTH_BITS | (end - start)), 1 << LENGTH_BITS)
    power, inverse = powers(max(1 << 16, 1 << n.bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(hashes * power[:n]))
    return start, length, scattered((sums[start + length] - sums[start]) * inverse[start])


def text_mark(text: str) -> int:
    return xxhash.xxh32_intdigest(text) >> (32 - TEXT_BITS)


def hashed_runs(docs: DataFrame) -> DataFrame:
    """(hash, doc_id, place) of every run of `docs` (doc_id, text)."""

    def as_batch(ids: list, places: list, keys: list) -> pa.RecordBatch:
        columns = [np.concatenate(keys).view(np.int64), np.concatenate(ids), np.concatenate(places)]
        return pa.record_batch([pa.array(c) for c in columns], ["hash", "doc_id", "place"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = ([], [], []), 0
            for doc_id, text in zip(batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)):
                text = text.as_py()
                first, length, key = runs(text)
                if len(key):
                    place = (first << LENGTH_BITS | length) << TEXT_BITS | text_mark(text)
                    for values, value in zip(held, (np.full(len(key), doc_id), place, key)):
                        values.append(value)
                    size += len(key)
                if size >= RUNS_AT_ONCE:
                    yield as_batch(*held)
                    held, size = ([], [], []), 0
            if size:
                yield as_batch(*held)

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(hashed, "hash long, doc_id long, place long")


def without_places(text: Column, places: Column) -> Column:
    """The text without the words of the runs at `places` (array<long> or NULL)."""

    @F.arrow_udf("string")
    def kept(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, removed in batches:
            yield pa.array([remove(t.as_py(), r.values.to_numpy() if r.is_valid else None) for t, r in zip(texts, removed)], pa.string())

    return kept(text, places)


def remove(text: str | None, places: np.ndarray | None) -> str | None:
    if text is None or places is None:
        return text
    places = places[places & ((1 << TEXT_BITS) - 1) == text_mark(text)] >> TEXT_BITS
    if not len(places):
        return text
    pieces = WORD.findall(text)
    pieces[0] = text[: len(text) - sum(map(len, pieces))] + pieces[0]
    start, length = np.divmod(places, 1 << LENGTH_BITS)
    change = np.bincount(start, minlength=len(pieces) + 1) - np.bincount(start + length, minlength=len(pieces) + 1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    kept, at = [], 0
    for first, end in edges.reshape(-1, 2).tolist():
        kept += pieces[at:first]
        at = end
    return "".join(kept + pieces[at:])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """`docs` with the repeated passages gone from column `text`, everything else as it
    was. A text that only repeats others becomes empty; no row is dropped. NULL texts
    and rows with a NULL doc_id stay as they are. Rows that agree in doc_id and text
    count as one document. An empty table gives no rows."""
    first = stored_copy(
        hashed_runs(docs)
        .groupBy("hash")
        .agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("hash", "first"),
        "repeated-runs",
    )
    again = hashed_runs(docs).join(first, "hash").where(F.struct("doc_id", "place") != F.col("first"))
    places, place_of = unused(docs, "places"), unused(docs, "place_of")
    removed = stored_copy(
        again.groupBy(F.col("doc_id").alias(place_of)).agg(F.collect_set("place").alias(places)), "removed-runs"
    )
    joined = docs.join(removed, F.col("doc_id") == F.col(place_of), "left")
    text = without_places(F.col("text"), F.col(places))
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the passages gone that an earlier place already holds;
    `n_chars` counts what is left."""
    docs = without_repeated_passages(table(spark, sf_dir, "documents"))
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))
