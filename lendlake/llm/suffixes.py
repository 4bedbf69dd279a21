"""Removing byte strings that occur elsewhere in the corpus, by two-stage suffix sorting.

A byte is removed if a string of LENGTH bytes that covers it also starts at another
place, in another text or the same one. All places whose string occurs twice lie next
to each other in the order of the suffixes, so one comparison with the neighbours
finds them.

Sorting every suffix of the corpus would move hundreds of bytes for each byte of text.
Equal strings have the same anchor (see `anchors`), so suffixes are first dealt into
buckets by their anchor. Buckets with a single place hold nothing that repeats, and
runs of suffixes that are equal as a whole are copies of each other; neither needs
sorting. The rest, mostly where a copied passage begins or ends, is sorted within each
bucket: suffixes smaller than their successor directly, all others by scanning the
sorted ones bucket by bucket and placing each one's predecessor.

A bucket with very many different runs is first cut into smaller ones. Equal strings lie at
the same distance from their anchor, so runs are halved by distance, and halves that share
the bytes common to all their strings stay together. Halves that are equal as a whole
become one. So a group of near copies needs a few pieces for each difference, not one for
each string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.anchors import KEY, Block
from lendlake.llm.groups import whole_groups
from lendlake.llm.tables import shuffle_partitions, table, unused
from lendlake.session import stored_copy

LENGTH = 200
# Texts whose hashes are worked out at once.
BLOCK_BYTES = 1 << 20
# A run of suffixes as one number: first start, number of starts, some bits of the
# text's hash, which tell rows apart that share a doc_id.
COUNT_BITS, TEXT_BITS = 8, 20
# Runs that are sorted together, if no bucket has more.
SORTED_ROWS = 2_048
# Different runs that are sorted in one bucket; more are cut into smaller buckets.
LARGE_BUCKET = 512
# The widest range of distances from an anchor when such a bucket is first cut.
WIDEST = 128


def text_mark(text: bytes) -> int:
    return xxhash.xxh32_intdigest(text) >> (32 - TEXT_BITS)


def unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first start, number of starts, text mark) of packed places."""
    run = place >> TEXT_BITS
    return run >> COUNT_BITS, run & ((1 << COUNT_BITS) - 1), place & ((1 << TEXT_BITS) - 1)


def as_bytes(text: str | bytes | None) -> bytes:
    return text.encode() if isinstance(text, str) else text or b""


def squeezed(text: Column) -> Column:
    """The bytes of a text or binary column, compressed for the shuffle; NULL as empty."""

    @F.arrow_udf("binary")
    def squeeze(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield pa.array([packer.compress(as_bytes(t.as_py())) for t in batch], pa.binary())

    return squeeze(text)


def anchored_runs(docs: DataFrame) -> DataFrame:
    """Runs of neighbouring suffixes with one anchor, over all texts: doc_id, place,
    the anchor's hash and the hash of all bytes that the run's strings cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            held, size, first = [], 0, 0
            for at, text in enumerate(batch.column(1)):
                held.append(as_bytes(text.as_py()))
                size += len(held[-1])
                if size >= BLOCK_BYTES or at == batch.num_rows - 1:
                    block = Block(held)
                    row, start, last, anchor = block.anchored(LENGTH)
                    content = block.hashes(start, last + LENGTH) + (last - start).astype(np.uint64)
                    marks = np.array([text_mark(t) if len(t) >= LENGTH else 0 for t in held], np.int64)
                    place = ((start - block.starts[row]) << COUNT_BITS | (last - start + 1)) << TEXT_BITS | marks[row]
                    columns = [ids.take(pa.array(row + first)), pa.array(place), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))]
                    yield pa.record_batch(columns, ["doc_id", "place", "anchor", "content"])
                    held, size, first = [], 0, at + 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, place long, anchor long, content long")


def eight_bytes(raw: np.ndarray) -> np.ndarray:
    """At each place, the next eight bytes as a number that sorts like them."""
    padded = np.append(raw, np.zeros(8, np.uint8)).astype(np.uint64)
    total = np.zeros(len(raw), np.uint64)
    for i in range(8):
        total = total << np.uint64(8) | padded[i : i + len(raw)]
    return total


def sorted_directly(places: np.ndarray, keys: np.ndarray, length: int) -> np.ndarray:
    """Places in the order of the `length` bytes that start there."""
    order = places[np.argsort(keys[places], kind="stable")]
    # Ranges of places that are equal so far are sorted again by their next bytes.
    same = np.append(False, keys[order[1:]] == keys[order[:-1]])
    for depth in range(8, length, 8):
        tied = same | np.append(same[1:], False)
        if not tied.any():
            break
        rows = np.flatnonzero(tied)
        group = np.cumsum(~same[rows])
        key = keys[np.minimum(order[rows] + depth, len(keys) - 1)]
        moved = np.lexsort((key, group))
        order[rows] = order[rows][moved]
        key, group = key[moved], group[moved]
        same[rows] = np.append(False, (key[1:] == key[:-1]) & (group[1:] == group[:-1]))
    return order


def suffix_order(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, stops: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The places from each `starts` up to before its `ends`, in the order of the
    `length` bytes there. Each such stretch's text goes on to its `stops`.

    Stage one sorts the places whose suffix is smaller than its successor. Stage two
    goes through the order by first byte; the place before each one found, if its own
    suffix is larger, is the next in the bucket of its own byte."""
    n = len(raw)
    successor = np.append(raw[1:], 255).astype(np.int16)
    successor[stops - 1] = 256
    step = np.sign(successor - raw)
    # Equal bytes take the direction of the next change.
    change = np.minimum.accumulate(np.where(step != 0, np.arange(n), n - 1)[::-1])[::-1]
    smaller = step[change] > 0
    # Places that are wanted, and those after them up to one that is sorted directly.
    next_smaller = np.minimum.accumulate(np.where(smaller, np.arange(n), n - 1)[::-1])[::-1]
    edges = np.zeros(n + 1, np.int64)
    edges[starts] += 1
    edges[next_smaller[ends - 1] + 1] -= 1
    used = np.cumsum(edges[:-1]) > 0
    wanted = np.zeros(n + 1, np.int64)
    wanted[starts] += 1
    np.subtract.at(wanted, ends, 1)
    wanted = np.cumsum(wanted[:-1]) > 0

    direct = sorted_directly(np.flatnonzero(smaller & used), eight_bytes(raw), length)
    bounds = np.searchsorted(raw[direct], np.arange(257))
    # Whether the place before this one is to be placed by it.
    induces = np.append(False, used[:-1] & ~smaller[:-1] & used[1:])
    arrived: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        wave = np.concatenate(arrived[byte]) if arrived[byte] else direct[:0]
        found = []
        while len(wave):
            found.append(wave)
            wave = wave[induces[wave]] - 1
            wave = wave[raw[wave] == byte]
        found.append(direct[bounds[byte] : bounds[byte + 1]])
        bucket = np.concatenate(found)
        if not len(bucket):
            continue
        order.append(bucket)
        before = bucket[induces[bucket]] - 1
        before = before[raw[before] > byte]
        if len(before):
            before = before[np.argsort(raw[before], kind="stable")]
            first = raw[before]
            cuts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
            for part, to in zip(np.split(before, cuts[1:]), first[cuts]):
                arrived[to].append(part)
    order = np.concatenate(order) if order else direct
    return order[wanted[order]]


def repeated_places(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, stops: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each place of `raw`, whether the `length` bytes there start at another of
    the wanted places too: neighbours in suffix order share a prefix of that length."""
    order = suffix_order(raw, starts, ends, stops, length)
    keys = eight_bytes(raw)
    pairs = np.arange(len(order) - 1) if len(order) else np.zeros(0, np.int64)
    for depth in [*range(0, length - 8, 8), length - 8]:
        pairs = pairs[keys[order[pairs] + depth] == keys[order[pairs + 1] + depth]]
    repeated = np.zeros(len(raw), bool)
    repeated[order[pairs]] = repeated[order[pairs + 1]] = True
    return repeated


def bucket_rows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of each run of `wanted` (doc_id, runs), and for those of large buckets the
    distance from the run's first start to its anchor, `reach`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for doc_id, raw, runs in zip(*(batch.column(i) for i in range(3))):
                doc_id, raw = doc_id.as_py(), opener.decompress(raw.as_py())
                places, anchors, copies, large = (runs.values.field(i).to_numpy(zero_copy_only=False) for i in range(4))
                start, count, mark = unpack(places)
                for i in np.flatnonzero(mark == text_mark(raw)):
                    text = raw[start[i] : start[i] + count[i] - 1 + LENGTH]
                    reach = anchor_place(text, anchors[i]) if large[i] else None
                    rows.append((int(anchors[i]), doc_id, int(places[i]), int(copies[i]), text, reach))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["bucket", "doc_id", "place", "copies", "raw", "reach"])

    texts = docs.select("doc_id", squeezed(F.col("text")).alias("raw"))
    joined = texts.join(wanted.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of")))
    return joined.select("doc_id", "raw", "runs").mapInArrow(cut, "bucket long, doc_id long, place long, copies long, raw binary, reach long")


def anchor_place(text: bytes, anchor: np.int64) -> int:
    """The first place of a run's text whose KEY bytes have the hash `anchor`."""
    keys = Block([text]).hashes(slice(0, len(text) - KEY + 1), slice(KEY, len(text) + 1))
    return int(np.argmax(keys.view(np.int64) == anchor))


def halved(runs: DataFrame, width: int) -> DataFrame:
    """Runs (bucket, doc_id, place, copies, raw, reach) cut where the distance to the anchor
    is a multiple of `width`. The new bucket is that of the bytes which all strings at these
    distances share, so strings in different buckets differ."""
    bits = lambda c, low, n: F.shiftright(c, low).bitwiseAND(F.lit((1 << n) - 1))
    place, reach = F.col("place"), F.col("reach")
    last = reach - bits(place, TEXT_BITS, COUNT_BITS) + 1
    parts = runs.withColumn("last", last).withColumn("part", F.explode(F.sequence(F.floor(F.col("last") / width), F.floor(reach / width))))
    near = F.col("part") * width
    far = near + width - 1
    parts = parts.withColumn("to", F.least(far, reach)).withColumn("count", F.col("to") - F.greatest(near, F.col("last")) + 1)
    shared = F.substring("raw", (reach - near + 1).cast("int"), F.lit(LENGTH - width + 1))
    start = F.shiftright(place, TEXT_BITS + COUNT_BITS) + reach - F.col("to")
    return parts.select(
        F.xxhash64("bucket", "part", shared).alias("bucket"), "doc_id",
        (F.shiftleft(F.shiftleft(start, COUNT_BITS) + F.col("count"), TEXT_BITS) + bits(place, 0, TEXT_BITS)).alias("place"), "copies",
        F.substring("raw", (reach - F.col("to") + 1).cast("int"), (F.col("count") - 1 + LENGTH).cast("int")).alias("raw"), F.col("to").alias("reach"),
    )


def cut_buckets(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs of large buckets (see `halved`) as runs of buckets that are small enough to be
    sorted, and the places found to repeat on the way (doc_id, place)."""
    small, repeated = runs.select("bucket", "doc_id", "place", "raw").limit(0), runs.select("doc_id", "place").limit(0)
    width = WIDEST
    while width and not runs.isEmpty():
        halves = stored_copy(halved(runs, width), "halved-runs")
        # Equal halves become one, which still stands for all its copies.
        equal = ["bucket", "reach", "raw"]
        merged = stored_copy(halves.groupBy(*equal).agg(F.sum("copies").alias("copies"), F.min(F.struct("doc_id", "place")).alias("first")), "merged-runs")
        copied = merged.where("copies > 1").select(*equal)
        repeated = repeated.unionByName(halves.where("copies = 1").join(copied, equal, "left_semi").select("doc_id", "place"))
        sizes = stored_copy(merged.groupBy("bucket").agg(F.count(F.lit(1)).alias("different")).where("different > 1"), "cut-buckets")
        mixed = merged.join(sizes, "bucket").select("bucket", "first.doc_id", "first.place", "copies", "raw", "reach", "different")
        small = small.unionByName(mixed.where(F.col("different") <= LARGE_BUCKET).select(*small.columns))
        runs = mixed.where(F.col("different") > LARGE_BUCKET).drop("different")
        width //= 2
    return small, repeated


def repeats_in_buckets(rows: DataFrame) -> DataFrame:
    """(doc_id, place) of the repeated stretches of runs with text, bucket by bucket."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, _ in whole_groups(batches, SORTED_ROWS):
            texts = held["raw"].to_pylist()
            raw = np.frombuffer(b"".join(texts), np.uint8)
            stops = np.cumsum([len(t) for t in texts])
            starts = stops - [len(t) for t in texts]
            ends = stops - LENGTH + 1
            repeated = np.append(repeated_places(raw, starts, ends, stops), False)
            change = np.diff(np.append(np.int8(0), repeated.astype(np.int8)))
            change[starts[repeated[starts]]] = 1
            first = np.flatnonzero(change == 1)
            run = np.searchsorted(stops, first, "right")
            # A stretch ends where the flag falls or its run's last start is reached.
            falls = np.flatnonzero(~repeated)
            last = np.minimum(falls[np.searchsorted(falls, first)], ends[run])
            begin, _, mark = unpack(held["place"].to_numpy()[run])
            place = ((begin + first - starts[run]) << COUNT_BITS | (last - first)) << TEXT_BITS | mark
            yield pa.record_batch([held["doc_id"].combine_chunks().take(pa.array(run)), pa.array(place)], ["doc_id", "place"])

    dealt = rows.repartition(shuffle_partitions(rows.sparkSession), "bucket").sortWithinPartitions("bucket")
    return dealt.select("bucket", "doc_id", "place", "raw").mapInArrow(sort, "doc_id long, place long")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, places) of all suffixes of `docs` (doc_id, text; the text may be binary)
    whose first LENGTH bytes also start at another place."""
    runs = stored_copy(anchored_runs(docs), "suffix-runs")
    shared = stored_copy(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    runs = stored_copy(runs.join(shared, "anchor"), "shared-runs")
    contents = stored_copy(
        runs.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "place")).alias("first")),
        "run-contents",
    )
    copied = stored_copy(contents.where("copies > 1").select("anchor", "content"), "copied-runs")
    copies = runs.join(copied, ["anchor", "content"]).select("doc_id", "place")

    buckets = stored_copy(
        contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("different")).where("different > 1"), "mixed-anchors"
    )
    wanted = (
        contents.join(buckets, "anchor")
        .groupBy("first.doc_id")
        .agg(F.collect_list(F.struct("first.place", "anchor", "copies", (F.col("different") > LARGE_BUCKET).alias("large"))).alias("runs"))
    )
    rows = stored_copy(bucket_rows(docs, wanted), "suffix-buckets")
    small, repeated = cut_buckets(rows.where("reach IS NOT NULL").select(*rows.columns))
    found = repeats_in_buckets(rows.where("reach IS NULL").select("bucket", "doc_id", "place", "raw").unionByName(small))
    return copies.unionByName(found).unionByName(repeated).groupBy("doc_id").agg(F.collect_set("place").alias("places"))


def covered_bytes(size: int, mark: int, places: np.ndarray) -> np.ndarray:
    """For each byte of a text of that size and mark, whether a string at one of `places`
    covers it."""
    start, count, marks = unpack(places)
    own = marks == mark
    start, end = start[own], (start + count - 1 + LENGTH)[own]
    return np.cumsum(np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:-1] > 0


def kept_bytes(raw: bytes, places: np.ndarray | None) -> tuple[bytes, int]:
    """What is left of a text without the strings at `places`, and how many separate
    stretches were removed."""
    if places is None or len(raw) < LENGTH:
        return raw, 0
    gone = covered_bytes(len(raw), text_mark(raw), places)
    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0])
    return np.frombuffer(raw, np.uint8)[~gone].tobytes(), spans


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text and others) with what is left of each text, as bytes, since
    a cut may fall inside a character: columns `kept` (binary), `n_bytes` of the whole
    text and `n_spans` removed are added (with underscores if the names are taken).

    NULL texts count as empty and texts under LENGTH bytes stay whole. Repeated rows
    are copies of each other, so both lose their text. An empty table gives no rows.
    """
    names = {name: unused(docs, name) for name in ("kept", "n_bytes", "n_spans")}
    raw, places, place_of, result = (unused(docs, name) for name in ("raw", "places", "place_of", "result"))

    @F.arrow_udf("kept binary, n_bytes long, n_spans long")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        opener = zstandard.ZstdDecompressor()
        for texts, found in batches:
            texts = [opener.decompress(t.as_py()) for t in texts]
            kept = [kept_bytes(t, p.values.to_numpy() if p.is_valid else None) for t, p in zip(texts, found)]
            columns = [pa.array([k for k, _ in kept], pa.binary()), pa.array([len(t) for t in texts], pa.int64()), pa.array([s for _, s in kept], pa.int64())]
            yield pa.StructArray.from_arrays(columns, ["kept", "n_bytes", "n_spans"])

    found = stored_copy(repeated_runs(docs), "repeated-strings").select(F.col("doc_id").alias(place_of), F.col("places").alias(places))
    others = [c for c in docs.columns if c != "text"]
    texts = docs.select(*others, squeezed(F.col("text")).alias(raw))
    joined = texts.join(found, F.col("doc_id").eqNullSafe(F.col(place_of)), "left").withColumn(result, cut(F.col(raw), F.col(places)))
    return joined.select(*others, *[F.col(f"{result}.{name}").alias(to) for name, to in names.items()])


def cut_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the bytes that strings of 200 bytes found elsewhere
    cover, as counts and a digest of what is left."""
    cut = without_repeated_strings(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
