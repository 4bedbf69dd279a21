"""Byte-level BPE encoding over a trie of distinct words, and decoding.

The encoding of a text's prefix is fixed by its last token: if that token is `t`,
the rest is the encoding of the prefix without `t`. So each trie node, which stands
for one prefix, keeps only its last token, found among the vocabulary's entries that
end there. The right entry is the one that may follow the last token of the node
where it starts, that is, no merge ever joins the two. Words are inserted in sorted
order and walked depth first, so a prefix that many words share is worked out once.

Words come from the tokenizer's split pattern, which never lets a token cross a
word; finished words are kept for the lifetime of the Python worker, up to a bound,
since natural text repeats them.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.tables import table

# The split pattern of the public byte-level BPE vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Distinct chunks, words and token pairs a worker keeps before it starts afresh.
KEPT = 1_500_000
# Characters whose words are held at once.
BLOCK_CHARS = 1 << 20
DECODED_ROWS = 256
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable stand-in letters of byte-level vocabularies: printable Latin-1
    bytes stand for themselves, the others for letters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for one byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.bytes_of = {i: b for b, i in self.ids.items()} | {i: s.encode() for s, i in self.special.items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            pair = self.ids[left], self.ids[right]
            self.merges[pair] = rank
            self.parts.setdefault(self.ids[left + right], (rank, *pair))
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.follows: dict[tuple[int, int], bool] = {}
        self.edges: dict[int, tuple[list, list]] = {}
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def edge(self, token: int) -> tuple[list, list]:
        """The symbols at the token's right and left end while it is being merged,
        oldest first, each with the rank of the merge that ends it."""
        if token not in self.edges:
            sides = []
            for side in (2, 1):
                seen, ends, now = [], NEVER, token
                while True:
                    seen.append((now, ends))
                    if now not in self.parts:
                        break
                    ends, now = self.parts[now][0], self.parts[now][side]
                sides.append(seen[::-1])
            self.edges[token] = tuple(sides)
        return self.edges[token]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether no merge joins two neighbouring tokens across their border. Merges
        run by rank and, at equal rank, from left to right; so one at the border comes
        after one inside `left` of the same rank and before one inside `right`."""
        key = left, right
        if key not in self.follows:
            a, b, i, j = self.edge(left)[0], self.edge(right)[1], 0, 0
            while True:
                rank = self.merges.get((a[i][0], b[j][0]), NEVER)
                if rank < a[i][1] and rank <= b[j][1] and rank != NEVER:
                    free = False
                    break
                if a[i][1] == NEVER == b[j][1]:
                    free = True
                    break
                if a[i][1] <= b[j][1]:
                    i += 1
                else:
                    j += 1
            if len(self.follows) >= KEPT:
                self.follows.clear()
            self.follows[key] = free
        return self.follows[key]

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Token ids (native 32-bit integers) of every distinct word. Sorted order makes the walk over the
        trie depth first: the states of the current path are a stack, cut back to the
        prefix a word shares with the one before it."""
        ids, follows, may_follow = self.ids, self.follows, self.may_follow
        lasts: list[int] = []  # the last token of the prefix of each length, and its start
        starts: list[int] = []
        before, out = b"", {}
        for word in sorted(set(words)):
            size, shared = len(word), 0
            for one, other in zip(before, word):
                if one != other:
                    break
                shared += 1
            del lasts[shared:], starts[shared:]
            start = starts[-1] if shared else 0
            for end in range(shared + 1, size + 1):
                # Only one entry fits; most often it starts where the last one did, or later.
                first = start
                while True:
                    token = ids.get(word[start:end])
                    if token is not None:
                        if not start:
                            break
                        pair = lasts[start - 1], token
                        if follows[pair] if pair in follows else may_follow(*pair):
                            break
                    if start >= first:
                        start += 1
                        if start == end:
                            start = first - 1
                    else:
                        start -= 1
                lasts.append(token)
                starts.append(start)
            tokens, end = [], len(word)
            while end:
                tokens.append(lasts[end - 1])
                end = starts[end - 1]
            out[word] = array("i", tokens[::-1]).tobytes()
            before = word
        return out

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as native 32-bit integers. Where every white-space
        character stands alone, a space and what follows it up to the next one is split
        alike everywhere, so such chunks are looked up whole."""
        rows: list[list[tuple[bool, list[str]]]] = []
        for text in texts:
            row = []
            for part in self.split_special.split(text or "") if self.split_special else [text or ""]:
                if part in self.special:
                    row.append((False, [part]))
                elif len(" ".join(part.split())) != len(part):  # white space in runs or at an end
                    row.append((False, WORDS.findall(part)))
                elif part:
                    first, *rest = part.replace("\n", " \n").split(" ")
                    row += [(False, WORDS.findall(first)), (True, rest)]
            rows.append(row)
        self.learn({c for row in rows for spaced, chunks in row if spaced for c in chunks}, {w for row in rows for spaced, words in row if not spaced for w in words})
        return [b"".join([b"".join(map((self.chunks if spaced else self.words).__getitem__, part)) for spaced, part in row]) for row in rows]

    def learn(self, chunks: set[str], words: set[str]) -> None:
        """Make the ids of these chunks, which follow a space or start with a line
        break, and of these words known."""
        if len(self.chunks) + len(self.words) > KEPT:
            self.chunks.clear()
            self.words.clear()
        new = {c for c in chunks if c not in self.chunks}
        # A full stop or comma after letters is a word of its own.
        closed = {c for c in new if c[-1:] in (".", ",") and c[:-1].isalpha()}
        bases = (new - closed).union(c[:-1] for c in closed)
        split = {
            c: [f" {c}"] if c.isalpha() else WORDS.findall(c if c[:1] == "\n" else f" {c}") for c in bases if c not in self.chunks
        }
        missing = [w for w in words | {".", ","} if w not in self.words]
        found = self.encode_words(w.encode() for w in chain(missing, *split.values()) if w not in self.special)
        self.words |= {w: np.int32(self.special[w]).tobytes() if w in self.special else found[w.encode()] for w in missing}
        self.chunks |= {c: b"".join([found[w.encode()] for w in ws]) for c, ws in split.items()}
        self.chunks |= {c: self.chunks[c[:-1]] + self.words[c[-1]] for c in closed}

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteBpe:
    return ByteBpe(path)


def blocks(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about BLOCK_CHARS characters."""
    block, held = [], 0
    for text in texts:
        block.append(text.as_py())
        held += len(block[-1] or "")
        if held >= BLOCK_CHARS:
            yield block
            block, held = [], 0
    if block:
        yield block


def id_lists(rows: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def encode(text: Column, path: str) -> Column:
    """Token ids (array<int>) of a text column by the byte-level BPE vocabulary file
    at `path`, which every executor must hold. NULL and empty texts give no ids."""

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = tokenizer(path)
        for block in (block for batch in batches for block in blocks(batch)):
            yield id_lists(bpe.encode_batch(block))

    return ids_of(text)


def decode(ids: Column, path: str) -> Column:
    """The text of an array<int> column of token ids; NULL ids give an empty text."""

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = tokenizer(path)
        for batch in batches:
            for at in range(0, len(batch), DECODED_ROWS):
                rows = batch.slice(at, DECODED_ROWS)
                yield pa.array([bpe.decode(ids.values.to_numpy().tolist()) if ids.is_valid else "" for ids in rows], pa.string())

    return text_of(ids)


def round_trip(text: Column, path: str) -> Column:
    """A text column encoded and decoded again, as a struct (ids, decoded)."""

    @F.arrow_udf("ids array<int>, decoded string")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = tokenizer(path)
        for block in (block for batch in batches for block in blocks(batch)):
            rows = bpe.encode_batch(block)
            decoded = pa.array([bpe.decode(memoryview(row).cast("i")) for row in rows], pa.string())
            yield pa.StructArray.from_arrays([id_lists(rows), decoded], ["ids", "decoded"])

    return there_and_back(text)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as token counts and digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = table(spark, sf_dir, "documents").select("doc_id", round_trip(F.col("text"), path).alias("t"))
    return docs.select(
        "doc_id",
        F.size("t.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
