"""Packing documents into training sequences of fixed length, nearly without gaps.

Every document becomes its token ids and a closing id 0; longer ones are cut into
full sequences and a rest. Pieces are dealt evenly over partitions, and each one packs
its own by best-fit decreasing. Dual feasible functions give a lower bound on the
sequences that any packing of those pieces needs. A partition that meets its bound is
certified: only its emptiest sequence, left over by rounding, is opened again. One
that misses it also opens as many more of its emptiest sequences as it is above the
bound, and as many again. The opened sequences' pieces are exchanged between
partitions and packed anew, in ever fewer partitions down to one, which then holds a
few pieces for each partition before it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendlake.llm.tables import shuffle_partitions, table
from lendlake.session import stored_copy

END = b"\0\0\0\0"
# Distinct words whose token ids a Python worker keeps, about 130 bytes each. Fewer take
# less memory and more time.
KEPT_WORDS = 1_250_000
# Partitions whose opened sequences meet in one partition of the next round.
MERGED = 32
PIECE = "array<struct<piece int, start long, length long, ids_crc32 long>>"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, opened boolean"


class WordIds(dict):
    """Token ids of words as little-endian unsigned 32-bit integers. For tokenizers
    that drop white space, a text's ids are those of its words one after another."""

    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        super().__init__()
        self.kept_words = kept_words
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.kept_words:
            self.clear()
        if word[-1:] in b".," and word[-2:-1].islower():
            # Letters and punctuation never share a token.
            found = self[word[:-1]] + self[word[-1:]]
        else:
            found = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = found
        return found

    def of_text(self, text: str | None) -> bytes:
        """A text's ids and the closing one. The tokenizer must ignore case, but for
        its special tokens, which are written with `<|`."""
        raw = (text or "").encode()
        words = raw.split() if b"<|" in raw else raw.lower().split()
        return b"".join(map(self.__getitem__, words)) + END


@lru_cache(maxsize=2)
def word_ids(path: str, kept_words: int) -> WordIds:
    return WordIds(path, kept_words)


def cut(text: Column, path: str, capacity: int, kept_words: int = KEPT_WORDS) -> Column:
    """The pieces of a text column, of at most `capacity` tokens by the tokenizer file
    at `path`, which must drop white space and case. NULL and empty texts give one piece that
    holds the closing id only."""

    @F.arrow_udf(PIECE)
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = word_ids(path, kept_words)
        for batch in batches:
            ends, rows = [0], []
            for text in batch:
                ids = known.of_text(text.as_py())
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
                ends.append(len(rows))
            piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 4).T
            columns = [pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)]
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids_crc32"]))

    return pieces(text)


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that hold pieces of these lengths, the best of
    two families of dual feasible functions. The first rounds lengths over
    capacity - e up to a whole sequence and drops those under e, for each e up to half
    the capacity; the second rounds to multiples of 1 / k, for small k."""
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    rows, tokens = np.cumsum(count), np.cumsum(count * size)
    e = np.arange(capacity // 2 + 1)
    below = np.where(e > 0, tokens[np.maximum(e - 1, 0)], 0)
    middle = tokens[capacity - e] - below
    best = int(np.max((rows[-1] - rows[capacity - e]) + -(-middle // capacity)))
    for k in range(1, 21):
        whole = (k + 1) * size % capacity == 0
        # In units of 1 / (k * capacity), to stay with whole numbers.
        value = np.where(whole, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, int(-(-np.sum(count * value) // (k * capacity))))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece by best fit, for lengths in falling order. Sequences
    are kept by free space; the bits of one integer tell which spaces there are."""
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, opened, placed = 0, 0, []
    for length in lengths.tolist():
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = free[space].pop()
            if not free[space]:
                spaces ^= 1 << space
        else:
            space, sequence = capacity, opened
            opened += 1
        placed.append(sequence)
        left = space - length
        if left:
            if not free[left]:
                spaces |= 1 << left
            free[left].append(sequence)
    return np.array(placed, np.int64)


def pack_partition(rows: pa.Table, capacity: int, first_id: int, last_round: bool) -> pa.Table:
    """Pack one partition's pieces. Pieces marked `opened` go on to the next round."""
    rows = rows.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
    lengths = rows["length"].to_numpy()
    sequence = best_fit(lengths, capacity)
    order = np.argsort(sequence, kind="stable")
    ordered = lengths[order]
    before = np.cumsum(ordered) - ordered
    starts = np.flatnonzero(np.append(True, np.diff(sequence[order]) > 0))
    offset = np.empty_like(lengths)
    offset[order] = before - np.repeat(before[starts], np.diff(np.append(starts, len(order))))
    filled = np.bincount(sequence, weights=lengths)
    opened = np.zeros(len(filled), bool)
    if not last_round:
        above = len(filled) - sequences_needed(lengths, capacity)
        emptiest = np.argsort(filled, kind="stable")[: 1 + 2 * above]
        opened[emptiest[filled[emptiest] < capacity]] = True
    for name, values in (("sequence_id", sequence + first_id), ("offset", offset), ("opened", opened[sequence])):
        rows = rows.append_column(name, pa.array(values))
    return rows


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (doc_id, piece, start, length, ids_crc32) a `sequence_id` and
    its `offset` there. Lengths must lie in 1 to `capacity`. Repeated rows are packed
    one by one; an empty table gives no rows."""

    def packed(round_number: int, last_round: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [b for b in batches if b.num_rows]
            if held:
                first_id = round_number << 56 | TaskContext.get().partitionId() << 34
                yield from pack_partition(pa.Table.from_batches(held), capacity, first_id, last_round).to_batches()

        return run

    partitions, round_number, done = shuffle_partitions(pieces.sparkSession), 0, None
    while True:
        dealt = pieces.repartition(partitions, F.xxhash64(F.lit(round_number), "doc_id", "piece", "ids_crc32"))
        result = stored_copy(dealt.mapInArrow(packed(round_number, partitions == 1), PACKED), "packed")
        closed = result.where("NOT opened").drop("opened")
        done = closed if done is None else done.unionByName(closed)
        if partitions == 1:
            return done
        pieces = result.where("opened").drop("sequence_id", "offset", "opened")
        partitions, round_number = -(-partitions // MERGED), round_number + 1


def packed_texts(docs: DataFrame, tokenizer: str, capacity: int = 2048, kept_words: int = KEPT_WORDS) -> DataFrame:
    """Cut and pack the texts of `docs` (doc_id, text); other columns are ignored. Each
    Python worker keeps the token ids of up to `kept_words` distinct words."""
    pieces = docs.select(F.col("doc_id").cast("long"), F.explode(cut(F.col("text"), tokenizer, capacity, kept_words)).alias("p")).select("doc_id", "p.*")
    return pack(pieces, capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return packed_texts(table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
