"""SimHash near-duplicates by anchor points of a covering code.

A document's fingerprint has 64 bits, one for each position that is set in more than
half of its word shingles' hashes. Documents whose fingerprints differ in few bits
are linked, and links chain into groups.

Linked fingerprints are found without comparing all pairs. Anchors are the words of
a covering code over 46 of the bits: two binary Golay codes of 23 bits, each with
every word within 3 bits of exactly one codeword, so every fingerprint has an anchor
within 6 bits. A fingerprint that differs from it in at most `max_bits` bits lies
within 6 + `max_bits` of that same anchor. Every distinct fingerprint is therefore
sent to all anchors within that distance, and compared there in all 64 bits.

Copies collapse to one fingerprint before anything is replicated. Within an anchor
only links that join something new are kept (a spanning forest), so a large group of
close fingerprints gives as many links as it has members, not as it has pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.tables import hex16, shuffle_partitions, table, unused
from lendlake.operators.components import components
from lendlake.session import stored_copy

HASH_SEED = 42
# The binary Golay code: multiples of this polynomial, 23 bits, 12 of them free.
GOLAY, LENGTH, FREE, RADIUS = 0b101011100011, 23, 12, 3
HALF = (1 << LENGTH) - 1
# Anchors with up to this many fingerprints are compared together, all at once.
SMALL_GROUP = 8
# Fingerprints at one anchor that are compared without splitting them further.
LARGE_GROUP = 512
VOTE_BLOCK = 1 << 16


def simhash(text: bytes, words_per_shingle: int) -> int:
    """The fingerprint of one text: words are runs without ASCII white space, A-Z
    lower-cased; fewer words than a shingle make one shingle; no words give zero."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    n = len(words) - words_per_shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, VOTE_BLOCK):
        bits = np.unpackbits(hashes[at : at + VOTE_BLOCK].view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n).view(np.uint64)[0])


def fingerprint(text: Column, words_per_shingle: int) -> Column:
    """The 64-bit fingerprint of a text column as a (signed) long; NULL gives zero."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            raw = (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.cast(pa.large_binary()))
            found = np.fromiter((simhash(t, words_per_shingle) for t in raw), np.uint64, len(batch))
            yield pa.array(found.view(np.int64))

    return fingerprints(text)


def syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word by the Golay polynomial, zero for codewords."""
    rest = words.astype(np.uint32)
    for bit in range(LENGTH - 1, LENGTH - FREE - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ np.uint32(GOLAY << (bit - LENGTH + FREE)), rest)
    return rest


@lru_cache(maxsize=2)
def differences(most: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each weight up to `most`: the words of that weight in order of their
    syndrome, with each syndrome's start and count. Adding to a word those of its own
    syndrome leads to every codeword at that distance."""
    words = np.arange(1 << LENGTH, dtype=np.uint32)
    weights = np.bitwise_count(words)
    found = []
    for weight in range(most + 1):
        own = words[weights == weight]
        rest = syndromes(own)
        own = own[np.argsort(rest, kind="stable")]
        count = np.bincount(rest, minlength=1 << (LENGTH - FREE))
        found.append((own, np.cumsum(count) - count, count))
    return found


def near_anchors(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(anchor, index of the fingerprint) for every anchor within the covering radius
    plus `max_bits` of each fingerprint. An anchor is 24 bits shifted left once; the
    lowest bit is 0 for the fingerprint's own, nearest anchor."""
    halves = [(prints & HALF).astype(np.uint32), (prints >> LENGTH & HALF).astype(np.uint32)]
    rests = [syndromes(h) for h in halves]
    reach = 2 * RADIUS + max_bits
    tables = differences(reach)
    for first in range(reach + 1):
        for second in range(reach + 1 - first):
            (words1, start1, count1), (words2, start2, count2) = tables[first], tables[second]
            n2 = count2[rests[1]]
            n = count1[rests[0]] * n2
            index = np.repeat(np.arange(len(prints)), n)
            k = np.arange(len(index)) - np.repeat(np.cumsum(n) - n, n)
            i, j = np.divmod(k, n2[index])
            code1 = halves[0][index] ^ words1[start1[rests[0]][index] + i]
            code2 = halves[1][index] ^ words2[start2[rests[1]][index] + j]
            anchor = (code1 >> (LENGTH - FREE)).astype(np.int64) << FREE | code2 >> (LENGTH - FREE)
            yield anchor << 1 | (max(first, second) > RADIUS), index


def forest(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that span each group of fingerprints chained by at most `max_bits`
    differing bits. A fingerprint leaves the search once it is reached."""
    left = prints
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found = left[near]
                left = left[~near]
                waiting.extend(found)
                yield np.full(len(found), at), found


def split_forest(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """`forest` of a large group. The bits that the code does not cover are cut into one part
    more than bits may differ. Two near fingerprints agree in one of the parts, so only
    those that do are compared."""
    width = (64 - 2 * LENGTH) // (max_bits + 1)
    if len(prints) <= LARGE_GROUP or not width:
        yield from forest(prints, max_bits)
        return
    for part in range(max_bits + 1):
        value = prints >> np.uint64(2 * LENGTH + part * width) & np.uint64((1 << width) - 1)
        order = np.argsort(value, kind="stable")
        for group in np.split(prints[order], np.flatnonzero(np.diff(value[order])) + 1):
            yield from forest(group, max_bits)


def links_at_anchors(anchors: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among fingerprints that share an anchor, from rows sorted by anchor.
    A pair meets at the own anchor of each, so anchors that are nobody's are skipped."""
    group = anchors >> 1
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    sizes = np.diff(np.append(starts, len(group)))
    useful = (sizes > 1) & (anchors[starts] & 1 == 0)
    small = useful & (sizes <= SMALL_GROUP)
    kept = np.repeat(small, sizes)
    g, p = group[kept], prints[kept]
    for apart in range(1, SMALL_GROUP):
        near = (g[apart:] == g[:-apart]) & (np.bitwise_count(p[apart:] ^ p[:-apart]) <= max_bits)
        yield p[apart:][near], p[:-apart][near]
    for start, size in zip(starts[useful & ~small], sizes[useful & ~small]):
        yield from split_forest(prints[start : start + size], max_bits)


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column `print`) that differ in at
    most `max_bits` bits, enough to connect every two that a chain of such connects."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(every), 1 << 12):
                block = every[at : at + (1 << 12)]
                for anchor, index in near_anchors(block, max_bits):
                    yield pa.record_batch([pa.array(anchor.astype(np.int32)), pa.array(block[index].view(np.int64))], ["anchor", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_anchors, kept_prints = np.zeros(0, np.int32), np.zeros(0, np.uint64)

        def found(anchors: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            for a, b in links_at_anchors(anchors, prints, max_bits) if len(anchors) else ():
                if len(a):
                    yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            anchors = np.concatenate([kept_anchors, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([kept_prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            if not len(anchors):
                continue
            # The last anchor's rows may go on in the next batch.
            whole = int(np.searchsorted(anchors, anchors[-1] >> 1 << 1))
            yield from found(anchors[:whole], prints[:whole])
            kept_anchors, kept_prints = anchors[whole:], prints[whole:]
        yield from found(kept_anchors, kept_prints)

    spark = prints.sparkSession
    anchored = prints.mapInArrow(replicate, "anchor int, print long")
    dealt = anchored.repartition(shuffle_partitions(spark), F.shiftright("anchor", 1)).sortWithinPartitions("anchor")
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of every row of `docs` (doc_id, text).

    Returns doc_id, `fingerprint` (long) and `component_id`, the smallest doc_id that
    links of at most `max_bits` differing bits reach, the row's own included. Texts
    without words, NULL ones too, share fingerprint zero. Rows with a NULL doc_id keep
    their row and link others; their group's id is NULL only if it holds no other id.
    Other columns are ignored; an empty table gives no rows.
    """
    marked = stored_copy(docs.select("doc_id", fingerprint(F.col("text"), words_per_shingle).alias("fingerprint")), "fingerprints")
    classes = stored_copy(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    links = fingerprint_links(classes.select(F.col("fingerprint").alias("print")), max_bits)
    reached = components(links, "simhash")
    grouped = classes.join(reached, classes["fingerprint"] == reached["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    grouped = stored_copy(grouped, "fingerprint-groups")
    smallest = stored_copy(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "fingerprint-smallest")
    named = stored_copy(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-names")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group, for
    three-word shingles and at most two differing bits."""
    return near_duplicates(table(spark, sf_dir, "documents")).select("doc_id", hex16(F.col("fingerprint")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """`docs` without near-duplicates: of each group the row with the smallest doc_id
    stays (NULL last), with all columns; of several such rows, any one. Rows are told apart
    by a number of their own, so a doc_id may repeat or be NULL."""
    row = unused(docs, "row")
    docs = stored_copy(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(docs.select(F.col(row).alias("doc_id"), "text"), words_per_shingle, max_bits).select(
        F.col("doc_id").alias(row), F.col("component_id").alias("group")
    )
    # Most groups have one row. Only those with more need to know their rows' ids.
    several = groups.groupBy("group").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("group")
    members = stored_copy(groups.join(several, "group").join(docs.select(row, "doc_id"), row), "near-duplicates")
    first = members.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).getField(row).alias(row))
    dropped = members.select(row).join(first.select(row), row, "left_anti")
    return docs.join(dropped, row, "left_anti").drop(row)
